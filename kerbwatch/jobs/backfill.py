"""End-to-end batch pipeline: surge detection, enrichment and dispatch."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.functions import clock
from kerbwatch.jobs.agents import (
    build_agent_tools,
    answer_pending_surges,
    surge_answers_table,
)
from kerbwatch.jobs.detection import detect_surges
from kerbwatch.jobs.dispatching import Outbox, dispatch_pending_surges
from kerbwatch.jobs.explanations import Explainer
from kerbwatch.models.calls import Model
from kerbwatch.operators.dispatch import decide_dispatch
from kerbwatch.operators.scoring import Detector
from kerbwatch.session import staged
from kerbwatch.sources import schemas
from kerbwatch.sources.schemas import WINDOW_KEY
from kerbwatch.sources.tables import AppendLog, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dispatcher:
    """Final pipeline stage: makes dispatch decisions for enriched surges and delivers requests.

    Without an ``agent``, decisions are rule-based. Without a ``transport``, requests are queued in
    the outbox. Failed agent attempts are retried with exponential backoff, starting at
    ``retry_seconds`` and doubling up to one day. If ``log_name`` is set, the action log is
    registered in the catalog under that name.
    """

    agent: Model | None = None
    transport: Model | None = None
    retry_seconds: float = clock.MINUTE
    log_name: str | None = None

    def actions(self, spark: SparkSession, root: str) -> AppendLog | Table:
        """Return the table under ``root`` of completed or attempted actions per surge."""
        return (
            surge_answers_table(spark, root)
            if self.agent
            else self.action_log(spark, root)
        )

    def action_log(self, spark: SparkSession, root: str) -> AppendLog:
        """Return the append-only log with one row per handled surge."""
        schema = schemas.SURGE_REPORT if self.agent else schemas.SURGE_ACTION
        return AppendLog(
            spark, f"{root}/actions", schema, WINDOW_KEY, name=self.log_name
        )

    def respond(self, enriched_surges: DataFrame, crews: DataFrame, root: str) -> None:
        """Run dispatch for the ``enriched_surges`` that have not been handled yet."""
        spark = enriched_surges.sparkSession
        action_log = self.action_log(spark, root)
        if self.agent is None:
            outbox = Outbox(
                spark, f"{root}/outbox", schemas.SURGE_REQUEST, self.transport
            )
            dispatch_pending_surges(
                enriched_surges, crews, "event_driven", outbox, action_log
            )
        else:
            agent_inputs = enriched_surges.selectExpr(
                *schemas.AGENT_CONTEXT, "unique_vehicles", "event_driven"
            )
            decisions = decide_dispatch(agent_inputs, "event_driven")
            tools = build_agent_tools(crews, root, self.transport)
            answer_pending_surges(
                decisions,
                self.actions(spark, root),
                self.agent,
                tools,
                logged=action_log,
            )

    def retry(
        self,
        enriched_log: AppendLog,
        crews: DataFrame,
        root: str,
        waiting: bool = False,
    ) -> None:
        """Retry the surges in ``enriched_log`` for which the agent failed or hit the round limit.

        If ``waiting`` is true, retry only those whose backoff has elapsed.
        """
        if self.agent is None:
            return
        retryable = (
            self.actions(enriched_log.spark, root).read().filter("error IS NOT NULL")
        )
        if waiting:
            backoff_sql = f"least({self.retry_seconds} * pow(2, least(attempts, 64) - 1), {clock.DAY})"
            retryable = retryable.filter(
                f"unix_millis(now()) - unix_millis(failed_ts) >= 1000 * {backoff_sql}"
            )
        if count := retryable.count():
            log.warning("%d surges are still unanswered, and are tried again", count)
            keys = staged(retryable.select(*WINDOW_KEY))
            self.respond(
                enriched_log.read_around(keys).join(keys, WINDOW_KEY, "semi"),
                crews,
                root,
            )


def backfill(
    events: DataFrame,
    messages: DataFrame,
    crews: DataFrame,
    root: str,
    detector: Detector = Detector(),
    explainer: Explainer = Explainer(),
    dispatcher: Dispatcher = Dispatcher(),
) -> AppendLog | Table:
    """Run each stage on the previous stage's output table, and return the actions table.

    The ``vectors``, ``surges`` and ``enriched`` tables under ``root`` are overwritten. ``outbox``
    and ``actions`` are append-only, so a rerun does not resend requests.
    """
    spark = events.sparkSession
    enriched_table = Table(spark, f"{root}/enriched", schemas.ENRICHED_SURGE)
    actions = dispatcher.actions(spark, root)
    enriched_table.declare()
    actions.declare()

    vectors = explainer.load(messages, f"{root}/vectors")
    surges = detect_surges(events, f"{root}/surges", detector)
    enriched_table.replace(explainer.enrich(surges.read(), vectors.read()))
    dispatcher.respond(enriched_table.read(), crews, root)
    return actions
