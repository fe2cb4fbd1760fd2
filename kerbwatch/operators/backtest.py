"""Backtest detectors by injecting synthetic surges of known size and location into the real log.

The log has no labelled surges, so the injected ones serve as ground truth. Surges are added to the
window counts rather than the raw events, so the log is aggregated only once, regardless of how
many sizes and detectors are evaluated.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from kerbwatch.functions import clock
from kerbwatch.operators import autoregression, metrics, scoring
from kerbwatch.operators.scoring import Detector
from kerbwatch.operators.seasonal import SAME_HOUR_DETECTOR, score_by_hour
from kerbwatch.session import staged

# Takes gap-filled ``dropoff_count`` series per zone and returns windows with an ``upper_bound``.
Scorer = Callable[[DataFrame], DataFrame]


def skip_empty_windows(scorer: Scorer) -> Scorer:
    """Wrap ``scorer`` so that it only scores windows with at least one drop-off."""
    return lambda series: scorer(series.filter("dropoff_count > 0"))


SCORERS: Mapping[str, Scorer] = {
    "mean": skip_empty_windows(scoring.score),
    "filled": scoring.score,
    "seasonal": skip_empty_windows(partial(score_by_hour, detector=SAME_HOUR_DETECTOR)),
    "autoregressive": skip_empty_windows(autoregression.score),
}


@dataclass(frozen=True)
class SurgeInjection:
    """Settings for where to inject surges and how many drop-offs to add to each of their ``windows``.

    A zone with at least ``min_windows`` non-empty windows gets a surge on each UTC date on which it
    has a drop-off and whose day of the month is divisible by ``every_days``. The start hour is the
    day of the month modulo 24, to spread surges across the day. Each size is a separate trial.
    """

    sizes: Sequence[int] = (5, 40)
    windows: int = 4
    every_days: int = 3
    min_windows: int = Detector.min_history

    def __post_init__(self) -> None:
        if not 1 <= self.windows <= clock.HOUR // clock.WINDOW_SECONDS:
            raise ValueError("a planted surge lasts between one window and an hour")
        if min(self.sizes, default=0) < 1 or self.every_days < 1:
            raise ValueError("sizes and every_days must be positive")


def inject_surges(
    events: DataFrame, injection: SurgeInjection = SurgeInjection()
) -> DataFrame:
    """Return each zone's gap-filled series with injected surges, once per ``surge_size``.

    ``minutes_in`` is the offset from the surge's first window, or null outside an injected surge.
    """
    series = metrics.fill_gaps(metrics.window_counts(events), events).withColumns(
        {
            "date": clock.utc_date("window_time"),
            "minute": clock.minute_of_day("window_time"),
        }
    )
    window_minutes = clock.WINDOW_SECONDS // clock.MINUTE
    with_activity = series.selectExpr(
        "*",
        "count_if(dropoff_count > 0) OVER (PARTITION BY zone) AS busy_windows",
        "bool_or(dropoff_count > 0) OVER (PARTITION BY zone, date) AS is_busy_day",
        f"minute div {window_minutes} * {window_minutes} - dayofmonth(date) % 24 * 60 AS offset",
    )
    is_injected = (
        f"is_busy_day AND dayofmonth(date) % {injection.every_days} = 0"
        f" AND offset >= 0 AND offset < {injection.windows * window_minutes}"
    )
    trials = with_activity.filter(
        f"busy_windows >= {injection.min_windows}"
    ).withColumn("surge_size", explode(lit(sorted(set(injection.sizes)))))
    return trials.selectExpr(
        "zone",
        "surge_size",
        "window_time",
        f"dropoff_count + if({is_injected}, surge_size, 0) AS dropoff_count",
        f"if({is_injected}, offset, NULL) AS minutes_in",
    )


def backtest(
    events: DataFrame,
    scorers: Mapping[str, Scorer] = SCORERS,
    injection: SurgeInjection = SurgeInjection(),
) -> DataFrame:
    """Return detection metrics for each zone, ``surge_size`` and ``detector``.

    An alarm is a window above its ``upper_bound``. ``planted`` counts the injected surges,
    ``caught`` counts those with an alarm, and ``mean_delay`` is the mean detection delay in minutes.
    ``other_alarms`` counts alarms outside injected surges. Injected drop-offs remain in the
    detectors' history, and a surge during the warm-up period counts as missed.
    """
    trials = staged(inject_surges(events, injection))
    # Use a composite zone key so that scorers treat each trial as an independent series.
    series = trials.selectExpr(
        "struct(zone, surge_size) AS zone", "* EXCEPT (zone, surge_size)"
    )

    def detect_alarms(name: str) -> DataFrame:
        alarms = scorers[name](series).filter("dropoff_count > upper_bound")
        date = clock.utc_date("window_time").alias("date")
        return alarms.select("zone.*", lit(name).alias("detector"), date, "minutes_in")

    keys = ["zone", "surge_size", "detector"]
    alarms_by_day = reduce(DataFrame.union, map(detect_alarms, scorers)).groupBy(
        *keys, "date"
    )
    daily = alarms_by_day.agg(
        expr("min(minutes_in) delay"), expr("count_if(minutes_in IS NULL) others")
    )
    outcomes = daily.groupBy(*keys).agg(
        expr("count(delay) AS caught"),
        expr("sum(others) AS other_alarms"),
        expr("avg(delay) AS mean_delay"),
    )
    injected_counts = trials.groupBy("zone", "surge_size").agg(
        expr("count_if(minutes_in = 0) planted")
    )
    detector_trials = injected_counts.withColumn(
        "detector", explode(lit(list(scorers)))
    )
    return detector_trials.join(outcomes, keys, "left").fillna(
        0, ["caught", "other_alarms"]
    )
