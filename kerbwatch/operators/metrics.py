"""Drop-off metrics per zone and tumbling window. Windows are identified by ``window_time``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from kerbwatch.functions import clock
from kerbwatch.functions.clock import WINDOW_SECONDS
from kerbwatch.sources.schemas import WINDOW_KEY


def filter_dropoffs(events: DataFrame) -> DataFrame:
    """Return only the drop-off events."""
    return events.filter("event_type = 'dropoff'")


def windowed_dropoffs(events: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Return the drop-off events with their ``window_time``."""
    return filter_dropoffs(events).withColumn(
        "window_time", clock.window_time("event_ts", seconds)
    )


def window_counts(events: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Compute ``dropoff_count`` per zone and non-empty window; cheaper than ``window_metrics``."""
    by_window = windowed_dropoffs(events, seconds).groupBy(*WINDOW_KEY)
    return by_window.agg(expr("count(*) AS dropoff_count"))


def vehicle_aggregates() -> list[Column]:
    """Return the expressions that pre-aggregate one vehicle's drop-offs within a window."""
    return [expr("count(*) AS dropoffs"), expr("sum(battery_level) AS battery_total")]


def window_aggregates(vehicles: str = "count(vehicle_id)") -> list[Column]:
    """Return expressions that merge partial aggregates per window. The mean is truncated."""
    return [
        expr("sum(dropoffs) AS dropoff_count"),
        expr("int(sum(battery_total) div sum(dropoffs)) AS avg_battery_level"),
        expr(f"{vehicles} AS unique_vehicles"),
    ]


def aggregate_by_vehicle(events: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Pre-aggregate drop-offs by zone, window and vehicle to spread skewed windows across tasks."""
    by_vehicle = windowed_dropoffs(events, seconds).groupBy(*WINDOW_KEY, "vehicle_id")
    return by_vehicle.agg(*vehicle_aggregates())


def window_metrics(events: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Compute drop-offs, mean battery level and distinct vehicles per zone and non-empty window."""
    return (
        aggregate_by_vehicle(events, seconds)
        .groupBy(*WINDOW_KEY)
        .agg(*window_aggregates())
    )


def with_window_bounds(windows: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Add ``window_start`` and ``window_end`` columns before ``window_time``."""
    return windows.select(
        "zone",
        clock.window_start("window_time", seconds).alias("window_start"),
        clock.window_end("window_time", seconds).alias("window_end"),
        *(name for name in windows.columns if name != "zone"),
    )


def fill_gaps(
    windows: DataFrame, events: DataFrame, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Fill missing windows with zero counts for each UTC day on which a zone has any event.

    Days without events are skipped, so an outlier timestamp can't produce years of empty windows.
    """
    if clock.DAY % seconds:
        raise ValueError(f"windows of {seconds} seconds don't divide a day")
    zone_days = events.select(
        "zone", clock.period_number("event_ts", clock.DAY).alias("day")
    ).distinct()
    step_ms, day_ms = seconds * 1000, clock.DAY * 1000
    # Repartition before the explode: the input is small, but each day expands into many windows.
    grid = (
        zone_days.repartition(events.sparkSession.sparkContext.defaultParallelism)
        .selectExpr(
            "*", f"explode(sequence({step_ms - 1}, {day_ms - 1}, {step_ms})) AS millis"
        )
        .selectExpr("zone", f"timestamp_millis(day * {day_ms} + millis) AS window_time")
    )
    count_columns = [
        name for name in ("dropoff_count", "unique_vehicles") if name in windows.columns
    ]
    return grid.join(windows, WINDOW_KEY, "left").fillna(0, count_columns)


def period_summary(
    events: DataFrame,
    first_window: int,
    last_window: int,
    seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Summarise activity per zone over an inclusive window range; the log's first window is 0."""
    numbered = events.withColumn("window_no", clock.period_number("event_ts", seconds))
    log_stats = numbered.selectExpr(
        "struct(count(*) AS events, min(window_no) AS start)"
    ).scalar()
    flagged = numbered.withColumn("log", log_stats).selectExpr(
        "*",
        f"window_no - log.start BETWEEN {first_window} AND {last_window} AS in_period",
        "in_period AND event_type = 'dropoff' AS is_dropoff",
    )
    return flagged.groupBy("zone").agg(
        expr("max(log.events) AS total_events"),
        expr("count_if(in_period) AS period_events"),
        expr("count_if(is_dropoff) AS period_dropoffs"),
        expr(
            "coalesce(avg(battery_level) FILTER (WHERE is_dropoff), 0) AS avg_dropoff_battery"
        ),
    )
