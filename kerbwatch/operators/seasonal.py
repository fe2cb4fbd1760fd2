"""Anomaly scoring with daily seasonality, so that a regular rush hour isn't flagged as a surge.

Like the baseline detector, both methods use only past data: later windows never change a score.
"""

from pyspark.sql import DataFrame

from kerbwatch.functions import clock
from kerbwatch.operators import scoring
from kerbwatch.operators.scoring import BY_ZONE_AND_TIME, Detector

# An hour has twelve windows, so one day of history is enough to score it.
SAME_HOUR_DETECTOR = Detector(min_history=12)

_BY_HOUR_AND_DAY = "PARTITION BY zone, _hour ORDER BY _day"


def _with_calendar(series: DataFrame) -> DataFrame:
    return series.withColumns(
        {
            "_day": clock.period_number("window_time", clock.DAY),
            "_hour": clock.hour_of_day("window_time"),
        }
    )


def history_days(detector: Detector) -> int:
    """Return the lookback, in days, used to estimate each hour's seasonal component."""
    return max(1, detector.max_history * detector.window_seconds // clock.DAY)


def _trailing_mean(value: str, over: str, span: int, unit: str) -> str:
    total = scoring.trailing_aggregate(f"sum({value})", over, span, unit)
    count = scoring.trailing_aggregate(f"count({value})", over, span, unit)
    return f"try_divide({total}, {count})"


def score_by_hour(
    series: DataFrame, detector: Detector, value: str = "dropoff_count"
) -> DataFrame:
    """Score each window against the same UTC hour on previous days within the lookback period."""
    history = scoring.with_history_stats(
        _with_calendar(series), value, history_days(detector), _BY_HOUR_AND_DAY, "RANGE"
    )
    return scoring.with_band(history, value, detector).drop("_day", "_hour")


def score_decomposed(
    series: DataFrame, detector: Detector, value: str = "dropoff_count"
) -> DataFrame:
    """Decompose a gap-free series into ``trend``, ``season`` and a ``remainder`` that is scored.

    This is a one-sided, moving-average form of STL (Cleveland et al., 1990). The trend is the mean
    of the preceding day, and the seasonal component is the mean detrended value for the same hour
    on previous days. Like STL it runs twice: the second fit uses values clipped to the first fit's
    prediction interval, so that a one-off surge isn't learned as daily seasonality.
    """
    return decompose_two_pass(series, detector, value).drop(
        "first_trend", "first_remainder", "calmed"
    )


def decompose_two_pass(
    series: DataFrame, detector: Detector, value: str = "dropoff_count"
) -> DataFrame:
    """Like ``score_decomposed``, but keep ``first_trend``, ``first_remainder`` and ``calmed``."""
    calendar_series = _with_calendar(series)
    first_fit = _decompose(
        calendar_series.selectExpr("*", f"{value} AS _fitted"), detector, value
    )
    clipped = first_fit.selectExpr(
        *calendar_series.columns,
        "trend AS first_trend",
        "remainder AS first_remainder",
        f"least(greatest({value}, lower_bound), upper_bound) AS _fitted",
    )
    second_fit = _decompose(clipped, detector, value)
    return second_fit.drop("_day", "_hour").withColumnRenamed("_fitted", "calmed")


def _decompose(series: DataFrame, detector: Detector, value: str) -> DataFrame:
    windows_per_day = max(1, clock.DAY // detector.window_seconds)
    trend = _trailing_mean("_fitted", BY_ZONE_AND_TIME, windows_per_day, "ROWS")
    season = _trailing_mean(
        "_fitted - trend", _BY_HOUR_AND_DAY, history_days(detector), "RANGE"
    )
    components = (
        series.selectExpr("*", f"coalesce({trend}, _fitted) AS trend")
        .selectExpr("*", f"coalesce({season}, 0) AS season")
        .selectExpr("*", f"{value} - trend - season AS remainder")
    )
    history = scoring.with_history_stats(components, "remainder", detector.max_history)
    return scoring.with_band(
        history, value, detector, forecast="trend + season + history_mean"
    )
