"""Streaming dispatch, agent action logging, and the end-to-end pipeline from events to actions."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from kerbwatch.functions.clock import SLACK_SECONDS
from kerbwatch.jobs.backfill import Dispatcher
from kerbwatch.jobs.dispatching import Outbox, send_first_alerts
from kerbwatch.jobs.explanations import Explainer, text_table
from kerbwatch.models.calls import Model
from kerbwatch.operators import agent_answers
from kerbwatch.operators.scoring import Detector
from kerbwatch.sources import schemas
from kerbwatch.sources.schemas import WINDOW_KEY
from kerbwatch.sources.tables import StreamTable, Table
from kerbwatch.streaming.detection import detect_surges
from kerbwatch.streaming.documents import (
    explain_surges,
    append_to_index,
    index_documents,
)
from kerbwatch.streaming.handover import Handover
from kerbwatch.streaming.job import StreamJob, foreach_batch

# Reloads the crew roster so that each micro-batch sees the current version.
RosterLoader = Callable[[], DataFrame]


def send_requests(
    alerts: DataFrame, roster: RosterLoader, root: str, transport: Model | None = None
) -> StreamJob:
    """Send and log a request for the first surge alert of each zone and window."""
    outbox = Outbox(
        alerts.sparkSession, f"{root}/outbox", schemas.ALERT_REQUEST, transport
    )

    def send_batch(batch_df: DataFrame) -> None:
        send_first_alerts(batch_df, roster(), outbox)

    outbox.log.declare()
    return StreamJob(
        [foreach_batch(alerts, send_batch, f"{root}/checkpoints/outbox")], outbox.log
    )


def log_agent_actions(calls: DataFrame, root: str) -> StreamJob:
    """Parse each agent response into sections and append it to the action log."""
    table = StreamTable(
        calls.sparkSession, f"{root}/agent_actions", schemas.AGENT_ACTION
    )
    stage = table.writer(
        agent_answers.with_response_sections(calls), f"{root}/checkpoints/agent_actions"
    )
    return StreamJob([stage], table)


def track_latency(
    alerts: DataFrame, calls: DataFrame, root: str, max_delay: str | None = None
) -> StreamJob:
    """Join the alert and response streams, and append each match once.

    The stream-stream join buffers rows in state. A ``max_delay`` such as ``"2 days"`` sets a
    watermark on both sides, which bounds the state but misses rows that arrive later than that.
    """
    if max_delay is not None:
        alerts = alerts.withWatermark("window_time", max_delay)
        calls = calls.withWatermark("ended_ts", max_delay)
    latencies = agent_answers.compute_response_latencies(alerts, calls)
    table = StreamTable(
        alerts.sparkSession, f"{root}/latencies", dict(latencies.dtypes)
    )
    return StreamJob([table.writer(latencies, f"{root}/checkpoints/latencies")], table)


def respond_to_events(
    events: DataFrame,
    vectors: Table | StreamTable,
    roster: RosterLoader,
    root: str,
    detector: Detector = Detector(),
    explainer: Explainer = Explainer(),
    dispatcher: Dispatcher = Dispatcher(),
    slack_seconds: int = SLACK_SECONDS,
    prefix: str | None = None,
) -> StreamJob:
    """Detect, explain and dispatch surges. Each stage streams independently from its upstream table.

    With a ``prefix``, the tables are registered in the catalog as ``zone_anomalies``,
    ``enriched_anomalies`` and ``ops_actions`` with that prefix, and the stages read them by name.
    """
    surge_name = _prefix_table_name(prefix, "zone_anomalies")
    detection_job = detect_surges(events, root, detector, slack_seconds, surge_name)
    settings = root, explainer, dispatcher, prefix
    return detection_job.then(
        respond_to_surges(detection_job.output.follow(), vectors, roster, *settings)
    )


def respond_after_backfill(
    handover: Handover,
    events: DataFrame,
    vectors: Table | StreamTable,
    roster: RosterLoader,
    explainer: Explainer = Explainer(),
    dispatcher: Dispatcher = Dispatcher(),
) -> StreamJob:
    """Like ``respond_to_events``, but resume from a backfilled ``handover`` with no warm-up.

    Surges that ended before the handover stay in the surge table but are not dispatched.
    """
    detection_job = handover.score_live(events).then(handover.raise_surges())
    settings = handover.root, explainer, dispatcher, handover.prefix
    return detection_job.then(
        respond_to_surges(handover.live_surges(), vectors, roster, *settings)
    )


def respond_to_surges(
    surges: DataFrame,
    vectors: Table | StreamTable,
    roster: RosterLoader,
    root: str,
    explainer: Explainer = Explainer(),
    dispatcher: Dispatcher = Dispatcher(),
    prefix: str | None = None,
) -> StreamJob:
    """Explain and dispatch a stream of ``surges`` from any detector."""
    if prefix is not None:
        dispatcher = replace(dispatcher, log_name=f"{prefix}ops_actions")
    spark = surges.sparkSession
    schema_and_keys = (schemas.ENRICHED_SURGE, WINDOW_KEY)
    enriched_name = _prefix_table_name(prefix, "enriched_anomalies")
    enrichment_job = explain_surges(
        surges, vectors, root, explainer, *schema_and_keys, enriched_name
    )
    actions = dispatcher.actions(spark, root)
    action_log = dispatcher.action_log(spark, root)
    actions.declare()
    action_log.declare()

    def retry_dispatch(waiting: bool = False) -> None:
        dispatcher.retry(enrichment_job.output, roster(), root, waiting)

    def dispatch_batch(batch_df: DataFrame) -> None:
        dispatcher.respond(batch_df, roster(), root)
        retry_dispatch(waiting=True)
        action_log.refresh()

    dispatch_stage = foreach_batch(
        enrichment_job.output.follow(), dispatch_batch, f"{root}/checkpoints/actions"
    )
    return enrichment_job.then(StreamJob([dispatch_stage], actions, [retry_dispatch]))


def maintain_vector_store(
    messages: DataFrame,
    root: str,
    explainer: Explainer = Explainer(),
    prefix: str | None = None,
) -> StreamJob:
    """Stream ``messages`` into the vector table and, if set, the explainer's index and text table.

    With a ``prefix``, the vector table is registered in the catalog as ``<prefix>document_vectors``.
    """
    name = _prefix_table_name(prefix, "document_vectors")
    job = index_documents(messages, root, explainer.embedder, explainer.texts, name)
    return (
        job.then(append_to_index(job.output, explainer.index, root))
        if explainer.index
        else job
    )


def _prefix_table_name(prefix: str | None, table: str) -> str | None:
    return None if prefix is None else prefix + table


def run_live(
    events: DataFrame,
    messages: DataFrame,
    roster: RosterLoader,
    root: str,
    prefix: str = "",
    detector: Detector = Detector(),
    explainer: Explainer = Explainer(),
    dispatcher: Dispatcher = Dispatcher(),
) -> StreamJob:
    """Build the full pipeline as one job, from both feeds to catalog tables named with ``prefix``."""
    explainer = replace(
        explainer, texts=explainer.texts or text_table(events.sparkSession, root)
    )
    indexing_job = maintain_vector_store(messages, root, explainer, prefix)
    response_job = respond_to_events(
        events,
        indexing_job.output,
        roster,
        root,
        detector,
        explainer,
        dispatcher,
        prefix=prefix,
    )
    return indexing_job.then(response_job)
