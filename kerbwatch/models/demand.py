"""Demand models fitted on the event log: an hourly forecast and an upper band for sparse counts.

Each model is a table with one row per zone and UTC hour of the day. Fitting is an aggregation and
scoring is a join, so both scale to any number of zones. Days are numbered from the epoch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kerbwatch.functions import clock
from kerbwatch.operators import metrics
from kerbwatch.session import staged
from kerbwatch.sources.schemas import WINDOW_KEY

FORECAST_MODEL_SCHEMA = {
    "zone": "string",
    "hour": "int",
    "baseline": "double",
    "forecast": "double",
}
BAND_MODEL_SCHEMA = {"zone": "string", "hour": "int", "upper_bound": "double"}

MIN_DROPOFFS = 100
MIN_WINDOWS = 100
BAND_QUANTILE = 0.99

_ANSCOMBE_OFFSET = 3 / 8
_PRIOR_WINDOWS = 24
# Weight of the fleet-wide band width, as an equivalent number of a zone's own windows.
_FLEET_WEIGHT = 2000


def get_day_range(events: DataFrame) -> tuple[int, int]:
    """Return the first and last UTC epoch day in ``events``, or (0, 0) if it is empty."""
    day = clock.period_number("event_ts", clock.DAY)
    first_day, last_day = events.agg(F.min(day), F.max(day)).first()
    return first_day or 0, last_day or 0


def filter_day_range(events: DataFrame, first_day: int, end_day: int) -> DataFrame:
    """Return the events from ``first_day`` (inclusive) to ``end_day`` (exclusive)."""
    start, end = (
        f"timestamp_seconds({day * clock.DAY})" for day in (first_day, end_day)
    )
    return events.filter(f"event_ts >= {start} AND event_ts < {end}")


def _with_hour(windows: DataFrame) -> DataFrame:
    return windows.withColumn("hour", clock.hour_of_day("window_time"))


def fit_forecast(events: DataFrame, num_days: int) -> DataFrame:
    """Estimate each zone's typical drop-offs per hour of the day from ``num_days`` days of events.

    Counts are averaged on a square-root scale (Anscombe, 1948), which stabilises their variance and
    keeps surges from inflating the estimate. Each hour is smoothed with its two adjacent hours.
    ``baseline`` is the zone's overall hourly mean, the benchmark for the forecast.
    """
    transformed_zero = f"sqrt({_ANSCOMBE_OFFSET})"
    hourly_stats = (
        _with_hour(metrics.window_counts(events, clock.HOUR))
        .groupBy("zone", "hour")
        .agg(
            expr("sum(dropoff_count) AS dropoffs"),
            expr(
                f"sum(sqrt(dropoff_count + {_ANSCOMBE_OFFSET}) - {transformed_zero}) / {max(num_days, 1)} AS lift"
            ),
        )
    )
    zone_stats = hourly_stats.groupBy("zone").agg(
        expr("sum(dropoffs) AS dropoffs"),
        expr("map_from_entries(collect_list(struct(hour, lift))) AS lifts"),
    )
    smoothed_lift = " + ".join(
        f"{weight} * coalesce(lifts[pmod(hour + {offset}, 24)], 0)"
        for offset, weight in ((-1, 0.25), (0, 0.5), (1, 0.25))
    )
    return (
        zone_stats.filter(f"dropoffs >= {MIN_DROPOFFS}")
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .selectExpr(
            "zone",
            "hour",
            f"dropoffs / {24 * max(num_days, 1)} AS baseline",
            f"greatest(pow({transformed_zero} + {smoothed_lift}, 2) - {_ANSCOMBE_OFFSET}, 0) AS forecast",
        )
    )


def forecast_day(model: DataFrame, events: DataFrame, day: int) -> DataFrame:
    """Return the forecast for each hour of ``day`` with the ``actual`` drop-offs in ``events``."""
    hourly_counts = metrics.window_counts(
        filter_day_range(events, day, day + 1), clock.HOUR
    )
    return model.join(_with_hour(hourly_counts), ["zone", "hour"], "left").selectExpr(
        "zone",
        f"timestamp_seconds({day * clock.DAY}L + hour * {clock.HOUR}) AS hour_start",
        "coalesce(dropoff_count, 0) AS actual",
        "baseline",
        "forecast",
    )


def fit_bands(events: DataFrame, quantile: float = BAND_QUANTILE) -> DataFrame:
    """Fit an upper bound per zone and hour that covers ``quantile`` of the non-empty windows.

    An hour's level is its mean count, shrunk towards the zone mean. The band width is estimated
    empirically from leave-one-day-out residuals. Each zone's width is a weighted average of its
    own and the fleet-wide width, where its own weight grows with its number of windows.
    """
    windows = _with_hour(metrics.window_counts(events)).withColumn(
        "day", clock.period_number("window_time", clock.DAY)
    )
    over_zone, over_hour, over_day = (
        f"OVER (PARTITION BY {keys})"
        for keys in ("zone", "zone, hour", "zone, hour, day")
    )
    pooled_stats = windows.selectExpr(
        "*",
        f"count(*) {over_zone} AS zone_windows",
        f"avg(dropoff_count) {over_zone} AS zone_level",
    ).selectExpr(
        "*",
        f"sum(dropoff_count) {over_hour} + {_PRIOR_WINDOWS} * zone_level AS total",
        f"count(*) {over_hour} + {_PRIOR_WINDOWS} AS weight",
        f"sum(dropoff_count) {over_day} AS own_total",
        f"count(*) {over_day} AS own_weight",
    )
    residuals = staged(
        pooled_stats.filter(f"zone_windows >= {MIN_WINDOWS}").selectExpr(
            "zone",
            "hour",
            "zone_level",
            "total / weight AS level",
            "(total - own_total) / (weight - own_weight) AS unseen_level",
            "(dropoff_count - unseen_level) / sqrt(unseen_level) AS error",
        )
    )
    width_sql = f"percentile_approx(error, {quantile})"
    zone_stats = residuals.groupBy("zone").agg(
        expr("max(zone_level) AS zone_level"),
        expr("map_from_entries(collect_set(struct(hour, level))) AS levels"),
        expr(f"{width_sql} AS own_width"),
        expr(f"count(*) / (count(*) + {_FLEET_WEIGHT}) AS trust"),
    )
    return (
        zone_stats.withColumn("fleet_width", residuals.selectExpr(width_sql).scalar())
        .selectExpr("*", "trust * own_width + (1 - trust) * fleet_width AS width")
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .selectExpr(
            "zone", "hour", "width", "coalesce(levels[hour], zone_level) AS level"
        )
        .selectExpr(
            "zone", "hour", "greatest(level + width * sqrt(level), 1) AS upper_bound"
        )
    )


def score_with_bands(model: DataFrame, events: DataFrame) -> DataFrame:
    """Return the non-empty windows of the zones in ``model``, with upper bound and surge flag."""
    with_bounds = _with_hour(metrics.window_counts(events)).join(
        model, ["zone", "hour"]
    )
    return with_bounds.selectExpr(
        *WINDOW_KEY,
        "dropoff_count",
        "upper_bound",
        "dropoff_count > upper_bound AS is_surge",
    )
