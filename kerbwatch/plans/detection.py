"""Queries for window metrics, anomaly scoring and surge analysis."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbwatch.functions import clock
from kerbwatch.jobs import detection as jobs
from kerbwatch.operators import (
    autoregression,
    baselines,
    metrics,
    scoring,
    seasonal,
    surges,
)
from kerbwatch.operators.backtest import backtest
from kerbwatch.operators.scoring import Detector
from kerbwatch.operators.seasonal import SAME_HOUR_DETECTOR
from kerbwatch.session import new_scratch_path, staged
from kerbwatch.sources.inputs import read_table
from kerbwatch.sources.schemas import SCORED_WINDOW, WINDOW_METRICS

HOURLY_DETECTOR = Detector(window_seconds=clock.HOUR, min_history=24, max_history=48)
BATTERY_DETECTOR = Detector(confidence=95)
SWEPT_CONFIDENCES = (95, 99, 99.9, 99.999)

_COUNT_COLUMNS = ("zone", "window_time", "dropoff_count")
_BAND_COLUMNS = ("forecast_value", "upper_bound", "lower_bound", "is_anomaly")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_events")


def _load_events_and_surges(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    events = _read_events(spark, data_dir)
    return events, staged(surges.surge_windows(events))


def zone_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate drop-offs, mean battery level and distinct vehicles per zone and 5-minute window."""
    return metrics.with_window_bounds(
        metrics.window_metrics(_read_events(spark, data_dir))
    )


def zone_window_metrics_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window metrics with zero counts for the empty windows of each active day."""
    events = _read_events(spark, data_dir)
    return metrics.fill_gaps(metrics.window_metrics(events), events)


def incremental_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store metrics for on-time events, then update them incrementally with late-arriving events."""
    events = _read_events(spark, data_dir)
    deadline = clock.add_seconds("window_end", clock.SLACK_SECONDS)
    windowed_events = events.withColumn("window_end", clock.window_end("event_ts"))
    store = jobs.MetricsStore(spark, new_scratch_path(spark, "metrics"))
    store.apply_load(windowed_events.filter(col("published_ts") < deadline), load_no=1)
    store.apply_load(windowed_events.filter(col("published_ts") >= deadline), load_no=2)
    return store.table.read().selectExpr(
        *WINDOW_METRICS,
        "CASE WHEN last_load = 1 THEN 'kept' WHEN first_load = 2 THEN 'added'"
        " ELSE 'revised' END AS load_result",
    )


def surge_period_summary(
    spark: SparkSession, data_dir: str, first_window: int = 287, last_window: int = 290
) -> DataFrame:
    """Summarize each zone's activity in a period, by default the 20 minutes after the first warm-up."""
    return metrics.period_summary(
        _read_events(spark, data_dir), first_window, last_window
    )


def running_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, mean and standard deviation of each window's history, including warm-up."""
    counts = metrics.window_counts(_read_events(spark, data_dir))
    return scoring.with_history_stats(counts, "dropoff_count", Detector().max_history)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every window with a 99.999% prediction interval for the monitoring chart."""
    windows = metrics.window_metrics(_read_events(spark, data_dir))
    return scoring.score(windows, scoring.CHART_DETECTOR).selectExpr(*SCORED_WINDOW)


def zone_anomalies(
    spark: SparkSession, data_dir: str, detector: Detector = Detector()
) -> DataFrame:
    """Store and return windows with drop-offs above the zone's prediction interval (default 99.9%)."""
    output_path = new_scratch_path(spark, "surges")
    return jobs.detect_surges(
        _read_events(spark, data_dir), output_path, detector
    ).read()


def materialize_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load an event table in the catalog, and return the surge table derived from it."""
    prefix = f"fleet_{uuid.uuid4().hex}_"
    location = new_scratch_path(spark, "catalog")
    return spark.table(
        jobs.detect_in_catalog(_read_events(spark, data_dir), prefix, location)
    )


def anomaly_scores_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly counts against only the last 48 hourly windows, so bounds track recent demand."""
    hourly_counts = metrics.window_counts(
        _read_events(spark, data_dir), HOURLY_DETECTOR.window_seconds
    )
    return scoring.score(hourly_counts, HOURLY_DETECTOR).selectExpr(
        *_COUNT_COLUMNS, "history_size", *_BAND_COLUMNS
    )


def zone_anomalies_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect surges with empty windows zero-filled, so low-traffic zones warm up within a day."""
    events = _read_events(spark, data_dir)
    scored = scoring.score(metrics.fill_gaps(metrics.window_counts(events), events))
    return scoring.filter_surges(scored).selectExpr(
        *_COUNT_COLUMNS, "forecast_value", "upper_bound"
    )


def seasonal_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window against the same hour of the previous 24 days."""
    counts = metrics.window_counts(_read_events(spark, data_dir))
    scored = seasonal.score_by_hour(counts, SAME_HOUR_DETECTOR).filter(
        "forecast_value IS NOT NULL"
    )
    return scored.selectExpr(
        *_COUNT_COLUMNS,
        "history_size",
        "forecast_value",
        "upper_bound",
        "dropoff_count > upper_bound AS is_surge",
    )


def stl_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each zone's gap-filled series into trend, daily seasonality and a scored remainder."""
    events = _read_events(spark, data_dir)
    series = metrics.fill_gaps(metrics.window_counts(events), events)
    scored = seasonal.score_decomposed(series, Detector(seasonal=True))
    return scored.selectExpr(
        *_COUNT_COLUMNS, "trend", "season", "remainder", *_BAND_COLUMNS
    )


def autoregressive_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window against an AR(1) forecast based on the zone's previous count."""
    counts = metrics.window_counts(_read_events(spark, data_dir))
    return autoregression.score(counts).selectExpr(*_COUNT_COLUMNS, *_BAND_COLUMNS)


def detector_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each detector on synthetic surges: detections, delay and other alarms per zone."""
    return backtest(_read_events(spark, data_dir))


def battery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows with an anomalously low mean battery level, whether or not they are surges."""
    windows = metrics.window_metrics(_read_events(spark, data_dir))
    scored = scoring.score(windows, BATTERY_DETECTOR, "avg_battery_level")
    low_battery_windows = scored.filter("avg_battery_level < lower_bound")
    return low_battery_windows.selectExpr(
        *WINDOW_METRICS, "forecast_value", "lower_bound"
    )


def zone_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's current baseline and the count that would trigger its next alert."""
    return baselines.current_baselines(
        metrics.window_counts(_read_events(spark, data_dir))
    )


def robust_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's baseline, iteratively trimming past surges until none remain."""
    return baselines.trimmed_baselines(
        metrics.window_counts(_read_events(spark, data_dir))
    )


def confidence_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the surges detected in each zone at four confidence levels."""
    counts = metrics.window_counts(_read_events(spark, data_dir))
    return baselines.surges_by_confidence(counts, SWEPT_CONFIDENCES)


def surge_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which surges appear or disappear when late or duplicate events are excluded."""
    return surges.compare_delivery_scenarios(_read_events(spark, data_dir))


def surge_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive surge windows into episodes with their length, peak and distinct vehicles."""
    return surges.group_into_episodes(*_load_events_and_surges(spark, data_dir))


def surge_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each surge's distribution of ride origins with the zone's overall distribution."""
    return surges.compute_origin_shares(*_load_events_and_surges(spark, data_dir))


def surge_swap_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each surge's scooters with a critically low battery by swap priority."""
    return surges.rank_swap_candidates(*_load_events_and_surges(spark, data_dir))


def post_surge_redistribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each surge's scooters by pickup outcome over the next six hours."""
    return surges.count_pickup_outcomes(*_load_events_and_surges(spark, data_dir))
