"""Queries that run a streaming job over the input tables until all available data is processed.

All existing files are read in the first micro-batch, so none of their rows is treated as late data.
"""

import uuid
from datetime import UTC, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.jobs.backfill import Dispatcher
from kerbwatch.jobs.explanations import Explainer, text_table
from kerbwatch.models.calls import Model
from kerbwatch.models.offline import RULE_AGENT
from kerbwatch.operators import metrics
from kerbwatch.operators.scoring import Detector
from kerbwatch.session import new_scratch_path
from kerbwatch.sources.inputs import read_table, repartition_small_input, stream_table
from kerbwatch.sources.schemas import DECOMPOSED_WINDOW, WINDOW_KEY
from kerbwatch.sources.tables import StreamTable, Table
from kerbwatch.streaming import detection, dispatching, documents, events
from kerbwatch.streaming.handover import Handover
from kerbwatch.streaming.job import StreamJob

# Falls mid-window, during the evening peak.
CUTOVER_TIME = time(18, 2, 30, tzinfo=UTC)


def _read_job_output(job: StreamJob) -> DataFrame:
    job.catch_up()
    return job.output.read()


def _read_repartitioned_stream(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return repartition_small_input(
        stream_table(spark, data_dir, name), read_table(spark, data_dir, name)
    )


def _prepare_vector_search(
    spark: SparkSession, data_dir: str, root: str
) -> tuple[Table, Explainer]:
    messages = repartition_small_input(read_table(spark, data_dir, "event_documents"))
    explainer = Explainer(texts=text_table(spark, root))
    return explainer.load(messages, f"{root}/vectors"), explainer


def _make_roster_loader(spark: SparkSession, data_dir: str) -> dispatching.RosterLoader:
    return partial(read_table, spark, data_dir, "swap_crews")


def _run_pipeline(
    spark: SparkSession, data_dir: str, dispatcher: Dispatcher
) -> DataFrame:
    root = new_scratch_path(spark, "chain")
    vectors, explainer = _prepare_vector_search(spark, data_dir, root)
    job = dispatching.respond_to_events(
        stream_table(spark, data_dir, "ride_events"),
        vectors,
        _make_roster_loader(spark, data_dir),
        root,
        explainer=explainer,
        dispatcher=dispatcher,
    )
    return _read_job_output(job)


def stream_ingest_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of raw upload lines into the typed event table."""
    lines = _read_repartitioned_stream(spark, data_dir, "ride_event_lines")
    return _read_job_output(events.ingest(lines, new_scratch_path(spark, "ingest")))


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events in the event stream."""
    ride_events = stream_table(spark, data_dir, "ride_events")
    return _read_job_output(
        events.deduplicate(ride_events, new_scratch_path(spark, "deduplication"))
    )


def stream_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each scooter's latest zone and battery level from the event stream."""
    ride_events = stream_table(spark, data_dir, "ride_events")
    return _read_job_output(
        events.track_vehicles(ride_events, new_scratch_path(spark, "vehicles"))
    )


def stream_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each closed window of the event stream."""
    ride_events = stream_table(spark, data_dir, "ride_events")
    job = detection.measure_windows(ride_events, new_scratch_path(spark, "windows"))
    return metrics.with_window_bounds(_read_job_output(job))


def stream_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed windows with 99.999% prediction intervals for the live monitoring chart."""
    ride_events = stream_table(spark, data_dir, "ride_events")
    return _read_job_output(
        detection.chart_scores(ride_events, new_scratch_path(spark, "scores"))
    )


def stream_zone_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect surges in the closed windows of the event stream."""
    ride_events = stream_table(spark, data_dir, "ride_events")
    return _read_job_output(
        detection.detect_surges(ride_events, new_scratch_path(spark, "surges"))
    )


def backfill_to_live(
    spark: SparkSession,
    data_dir: str,
    cutover: datetime | None = None,
    detector: Detector = Detector(),
) -> DataFrame:
    """Run a backfill, cut over to the streaming detector and return the catalog score table.

    ``cutover`` defaults to ``CUTOVER_TIME`` on the day at the midpoint of the event time range.
    """
    handover = _run_backfill(spark, data_dir, cutover, detector)
    live_job = handover.score_live(stream_table(spark, data_dir, "ride_events"))
    live_job.then(handover.raise_surges()).catch_up()
    return spark.table(handover.scores.name)


def seasonal_backfill_to_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score table of a streaming detector seeded with seasonality from a backfill."""
    return backfill_to_live(spark, data_dir, detector=Detector(seasonal=True))


def backfill_to_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start the streaming pipeline from a backfill and return its action log."""
    handover = _run_backfill(spark, data_dir, None, Detector())
    vectors, explainer = _prepare_vector_search(spark, data_dir, handover.root)
    ride_events = stream_table(spark, data_dir, "ride_events")
    roster_loader = _make_roster_loader(spark, data_dir)
    job = dispatching.respond_after_backfill(
        handover, ride_events, vectors, roster_loader, explainer
    )
    return _read_job_output(job).drop("hit_scores")


def _run_backfill(
    spark: SparkSession, data_dir: str, cutover: datetime | None, detector: Detector
) -> Handover:
    ride_events = read_table(spark, data_dir, "ride_events")
    root = new_scratch_path(spark, "handover")
    handover = Handover(spark, root, f"fleet_{uuid.uuid4().hex}_", detector)
    handover.backfill(ride_events, cutover or _get_default_cutover(ride_events))
    return handover


def _get_default_cutover(ride_events: DataFrame) -> datetime:
    time_bounds = ride_events.selectExpr(
        "unix_micros(min(event_ts))", "unix_micros(max(event_ts))"
    ).first()
    midpoint = timedelta(microseconds=sum(bound or 0 for bound in time_bounds) // 2)
    return datetime.combine(datetime.fromtimestamp(0, UTC) + midpoint, CUTOVER_TIME)


def stream_stl_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each closed window of the event stream into trend, season and scored remainder."""
    ride_events = stream_table(spark, data_dir, "ride_events")
    root = new_scratch_path(spark, "seasonal")
    detection.detect_surges(ride_events, root, Detector(seasonal=True)).catch_up()
    scores = StreamTable(spark, f"{root}/scores", DECOMPOSED_WINDOW).read()
    score_columns = (
        "trend",
        "season",
        "remainder",
        "upper_bound",
        "lower_bound",
        "is_anomaly",
    )
    return scores.select(*WINDOW_KEY, "dropoff_count", *score_columns)


def stream_surge_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the alert stream into one incident per run of consecutive surge alerts."""
    alerts = stream_table(spark, data_dir, "surge_alerts")
    return _read_job_output(
        detection.track_incidents(alerts, new_scratch_path(spark, "incidents"))
    )


def stream_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the document stream into the vector table."""
    messages = _read_repartitioned_stream(spark, data_dir, "event_documents")
    return _read_job_output(
        documents.index_documents(messages, new_scratch_path(spark, "indexing"))
    )


def stream_enriched_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the surge alert stream with explanations based on the vector table."""
    alerts = stream_table(spark, data_dir, "surge_alerts")
    root = new_scratch_path(spark, "enriched")
    vectors, explainer = _prepare_vector_search(spark, data_dir, root)
    return _read_job_output(
        documents.explain_surges(alerts, vectors, root, explainer)
    ).drop("writer_error")


def stream_dispatch_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dispatch requests sent for the alert stream, one per zone and window."""
    alerts = stream_table(spark, data_dir, "surge_alerts")
    root = new_scratch_path(spark, "outbox")
    sent_requests = _read_job_output(
        dispatching.send_requests(alerts, _make_roster_loader(spark, data_dir), root)
    )
    return sent_requests.drop("crews_needed", "priority", "ops_summary")


def stream_ops_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the append-only action log from the stream of agent responses."""
    calls = stream_table(spark, data_dir, "agent_calls")
    return _read_job_output(
        dispatching.log_agent_actions(calls, new_scratch_path(spark, "actions"))
    )


def stream_dispatch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each surge's response latency from the alert and agent response streams."""
    alerts = stream_table(spark, data_dir, "surge_alerts")
    calls = stream_table(spark, data_dir, "agent_calls")
    return _read_job_output(
        dispatching.track_latency(alerts, calls, new_scratch_path(spark, "latency"))
    )


def stream_events_to_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline (detection, explanation, dispatch) and return its action log."""
    return _run_pipeline(spark, data_dir, Dispatcher()).drop("hit_scores")


def stream_agent_dispatch(
    spark: SparkSession, data_dir: str, agent: Model = RULE_AGENT
) -> DataFrame:
    """Run the pipeline with a tool-calling ``agent`` as the last stage and return its responses."""
    return _run_pipeline(spark, data_dir, Dispatcher(agent))
