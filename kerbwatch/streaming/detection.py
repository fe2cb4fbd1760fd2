"""Streaming detection: aggregate and score event-time windows, and group alerts into incidents."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, window

from kerbwatch.functions import clock
from kerbwatch.functions.clock import SLACK_SECONDS, WINDOW_SECONDS
from kerbwatch.operators import alerts, metrics, scoring
from kerbwatch.operators.keyed import anti_join_null_safe
from kerbwatch.operators.scoring import Detector
from kerbwatch.session import cached
from kerbwatch.sources import schemas
from kerbwatch.sources.schemas import WINDOW_KEY
from kerbwatch.sources.tables import AppendLog, BatchLog, StreamTable, Table
from kerbwatch.streaming import history, seasonal
from kerbwatch.streaming.job import StreamJob, foreach_batch, foreach_batch_with_id

VEHICLE_SHARDS = 16


def aggregate_closed_windows(
    events: DataFrame,
    seconds: int = WINDOW_SECONDS,
    slack_seconds: int = SLACK_SECONDS,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Return a stream of window metrics. Each window is emitted once, then evicted from state.

    A window closes when the watermark passes its end, and later rows for it are dropped. Events of
    any type advance the watermark, which is delayed by ``slack_seconds``. Vehicles are hashed into
    ``VEHICLE_SHARDS`` sets, which bounds the state rows per window and spreads a skewed window over
    that many tasks. ``carried`` is a stream of the per-vehicle aggregates that windows accumulated
    before ``events`` began.
    """
    inputs = events.selectExpr(
        "event_ts",
        "zone",
        "vehicle_id",
        "if(event_type = 'dropoff', 1L, 0L) AS dropoffs",
        "bigint(battery_level) AS battery_total",
    )
    if carried is not None:
        carried_with_ts = carried.withColumn(
            "event_ts", clock.window_start("window_time", seconds)
        )
        inputs = inputs.union(carried_with_ts.select(inputs.columns))
    watermarked = inputs.withWatermark("event_ts", f"{slack_seconds} seconds")
    # A plain filter would be pushed below the watermark, and pickups would no longer advance it.
    dropoffs = watermarked.selectExpr(
        "*", "explode(if(dropoffs > 0, array(true), NULL)) AS kept"
    )
    shard = expr(f"pmod(hash(vehicle_id), {VEHICLE_SHARDS}) AS shard")
    shard_totals = dropoffs.groupBy(
        window("event_ts", f"{seconds} seconds"), "zone", shard
    ).agg(
        expr("sum(dropoffs) AS dropoffs"),
        expr("sum(battery_total) AS battery_total"),
        expr("size(collect_set(vehicle_id)) AS vehicles"),
    )
    windows = shard_totals.groupBy("window", "zone").agg(
        *metrics.window_aggregates("sum(vehicles)")
    )
    return windows.withColumn("window_time", clock.window_time("window.start", seconds))


def measure_windows(
    events: DataFrame,
    root: str,
    seconds: int = WINDOW_SECONDS,
    slack_seconds: int = SLACK_SECONDS,
    carried: DataFrame | None = None,
) -> StreamJob:
    """Append each closed window's metrics to the ``windows`` table."""
    table = StreamTable(events.sparkSession, f"{root}/windows", schemas.WINDOW_METRICS)
    closed_windows = aggregate_closed_windows(events, seconds, slack_seconds, carried)
    return StreamJob(
        [table.writer(closed_windows, f"{root}/checkpoints/windows")], table
    )


def count_arrivals(
    events: DataFrame, root: str, seconds: int = WINDOW_SECONDS
) -> StreamJob:
    """Record each micro-batch's drop-off count per window, including late events.

    Run it alongside a job that measures windows under the same ``root`` to use ``late_dropoffs``.
    """
    table = _get_arrivals_log(events.sparkSession, root)

    def append_counts(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            table.unseen(metrics.window_counts(batch_df, seconds), batch_id), batch_id
        )

    table.declare()
    projected = events.select("zone", "event_type", "event_ts")
    return StreamJob(
        [
            foreach_batch_with_id(
                projected, append_counts, f"{root}/checkpoints/arrivals"
            )
        ],
        table,
    )


def late_dropoffs(spark: SparkSession, root: str) -> DataFrame:
    """Count the drop-offs that arrived after their window closed, as (zone, window_time, dropped).

    The count is arrivals minus aggregated drop-offs, so it is exact and survives restarts. A window
    is reported as soon as it, or any later one, has been written.
    """
    window_metrics = StreamTable(
        spark, f"{root}/windows", schemas.WINDOW_METRICS
    ).read()
    is_closed = col("window_time") <= window_metrics.agg(F.max("window_time")).scalar()
    arrivals = _get_arrivals_log(spark, root).read().filter(is_closed)
    signed_counts = arrivals.union(
        window_metrics.selectExpr(*WINDOW_KEY, "-dropoff_count")
    )
    windows = signed_counts.groupBy(*WINDOW_KEY).agg(
        expr("sum(dropoff_count) AS dropped")
    )
    return windows.filter("dropped > 0")


def _get_arrivals_log(spark: SparkSession, root: str) -> BatchLog:
    return BatchLog(spark, f"{root}/arrivals", schemas.ARRIVED_DROPOFFS, WINDOW_KEY)


class InitialState(NamedTuple):
    """A detector's state before its first event; empty by default.

    ``histories`` is the scorer's state table, and ``carried`` is a stream of per-vehicle aggregates
    for open windows. ``begun`` holds the open days and applies only to seasonal detectors.
    """

    histories: DataFrame | None = None
    carried: DataFrame | None = None
    begun: seasonal.OpenDays | None = None


def score_windows(
    events: DataFrame,
    root: str,
    detector: Detector,
    slack_seconds: int,
    initial_state: InitialState = InitialState(),
) -> tuple[StreamJob, DataFrame]:
    """Return the job that writes ``windows``, and a stream of its rows with their forecast band."""
    window_args = detector.window_seconds, slack_seconds
    if detector.seasonal:
        table = StreamTable(
            events.sparkSession, f"{root}/windows", schemas.WINDOW_METRICS
        )
        non_empty = schemas.conform_to_schema(
            aggregate_closed_windows(events, *window_args, initial_state.carried),
            table.schema,
        )
        all_windows = non_empty.unionByName(
            seasonal.generate_window_ticks(events, *window_args, initial_state.begun)
        )
        metrics_job = StreamJob(
            [table.writer(all_windows, f"{root}/checkpoints/windows")], table
        )
        return metrics_job, seasonal.score_decomposed(
            table.follow(), detector, initial_state.histories
        )
    metrics_job = measure_windows(events, root, *window_args, initial_state.carried)
    return metrics_job, history.score(
        metrics_job.output.follow(), detector, initial_state.histories
    )


def chart_scores(
    events: DataFrame,
    root: str,
    detector: Detector = scoring.CHART_DETECTOR,
    slack_seconds: int = SLACK_SECONDS,
) -> StreamJob:
    """Aggregate windows, and append each closed one with its forecast band to ``scores``."""
    metrics_job, scored = score_windows(events, root, detector, slack_seconds)
    schema = schemas.DECOMPOSED_WINDOW if detector.seasonal else schemas.SCORED_WINDOW
    table = StreamTable(events.sparkSession, f"{root}/scores", schema)
    return metrics_job.then(
        StreamJob([table.writer(scored, f"{root}/checkpoints/scores")], table)
    )


def detect_surges(
    events: DataFrame,
    root: str,
    detector: Detector = Detector(),
    slack_seconds: int = SLACK_SECONDS,
    name: str | None = None,
) -> StreamJob:
    """Aggregate windows, and append each closed window that is a surge to the ``surges`` table.

    A seasonal detector also writes the ``scores`` table, which shows its estimated seasonality.
    Given a ``name``, the surges table is registered in the catalog under that name.
    """
    if detector.seasonal:
        upstream_job = chart_scores(events, root, detector, slack_seconds)
        scored = upstream_job.output.follow().filter("dropoff_count > 0")
    else:
        upstream_job, scored = score_windows(events, root, detector, slack_seconds)
    surges = scoring.filter_surges(scored)
    table = StreamTable(events.sparkSession, f"{root}/surges", schemas.SURGE, name=name)
    return upstream_job.then(
        StreamJob([table.writer(surges, f"{root}/checkpoints/surges")], table)
    )


def track_incidents(alert_stream: DataFrame, root: str) -> StreamJob:
    """Maintain one row per run of consecutive surge windows, even if alerts arrive out of order.

    Each micro-batch is appended to an alert log. Its time range in each zone is then extended to
    cover overlapping stored incidents, and the incidents in that range are recomputed from the log.
    """
    spark = alert_stream.sparkSession
    alert_log = AppendLog(spark, f"{root}/alerts", schemas.ALERT, ["alert_id"])
    table = Table(
        spark, f"{root}/incidents", schemas.INCIDENT, ["zone", "first_window_time"]
    )

    def upsert_incidents(batch_df: DataFrame) -> None:
        alert_log.append_unseen(batch_df.distinct())
        batch_ranges = batch_df.groupBy("zone").agg(
            clock.add_seconds("min(window_time)", -WINDOW_SECONDS).alias("since"),
            clock.add_seconds("max(window_time)", WINDOW_SECONDS).alias("until"),
        )
        overlaps = "last_window_time >= since AND first_window_time <= until"
        affected = (
            table.read()
            .join(batch_ranges, "zone")
            .filter(overlaps)
            .drop("since", "until")
        )
        extended_ranges = (
            batch_ranges.union(
                affected.select("zone", "first_window_time", "last_window_time")
            )
            .groupBy("zone")
            .agg(expr("min(since) AS since"), expr("max(until) AS until"))
        )
        with cached(extended_ranges) as ranges:
            candidates = alert_log.read_between(ranges, "since", "until").join(
                ranges, "zone"
            )
            alerts_in_range = candidates.filter("window_time BETWEEN since AND until")
            with cached(alerts.group_into_incidents(alerts_in_range)) as incidents:
                table.upsert(
                    incidents,
                    removed=anti_join_null_safe(affected, incidents, table.keys),
                )

    stage = foreach_batch(
        alerts.filter_surge_alerts(alert_stream),
        upsert_incidents,
        f"{root}/checkpoints/incidents",
    )
    return StreamJob([stage], table)
