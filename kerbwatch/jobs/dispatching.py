"""Send one crew request per surge, and log the action."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbwatch.models.calls import Model, generate
from kerbwatch.operators import dispatch
from kerbwatch.operators.alerts import deduplicate_surge_alerts
from kerbwatch.session import cached, checkpoint_reliably
from kerbwatch.sources import schemas
from kerbwatch.sources.schemas import WINDOW_KEY, Schema
from kerbwatch.sources.tables import AppendLog


class DeliveryError(RuntimeError):
    """Some requests did not reach the dispatch service. Rerunning the job retries only those."""


@dataclass(frozen=True)
class Outbox:
    """A log of dispatch requests, deduplicated by zone and window.

    Without a ``transport``, requests are queued here for the dispatch service to poll. A transport
    is called as ``call(idempotency_key, dispatch_json)`` and returns the service's response.
    Delivery is at-least-once: a failure between sending and logging repeats the call with the same
    key.
    """

    spark: SparkSession
    path: str
    schema: Schema
    transport: Model | None = None

    @property
    def log(self) -> AppendLog:
        """The log of requests and their responses."""
        return AppendLog(self.spark, self.path, self.schema, WINDOW_KEY)

    def send(self, requests: DataFrame) -> None:
        """Send and log the ``requests`` whose zone and window are not already in the outbox."""
        new_requests = self.log.unseen(requests)
        if self.transport is None:
            self.log.append(dispatch.with_queued_response(new_requests))
            return
        keyed_requests = new_requests.withColumn(
            "key", expr("concat(unix_millis(window_time), '/', zone)")
        )
        results = checkpoint_reliably(
            generate(keyed_requests, ["key", "dispatch_json"], self.transport)
        )
        self.log.append(
            results.filter("error IS NULL").withColumnRenamed("answer", "api_response")
        )
        failure_count, sample_error = results.selectExpr(
            "count(error)", "min(error)"
        ).first()
        if failure_count:
            raise DeliveryError(
                f"{failure_count} requests weren't delivered, such as: {sample_error}"
            )

    def with_records(self, surges: DataFrame) -> DataFrame:
        """Join each surge to the request actually sent, which may be from an earlier run."""
        logged_requests = self.log.read_around(surges)
        non_key_cols = [
            name for name in logged_requests.columns if name not in WINDOW_KEY
        ]
        return surges.drop(*non_key_cols).join(logged_requests, WINDOW_KEY)


def send_first_alerts(alerts: DataFrame, crews: DataFrame, outbox: Outbox) -> None:
    """Send a request for the first surge alert per zone and window."""
    outbox.send(
        dispatch.plan_dispatches(
            deduplicate_surge_alerts(alerts), crews, "event_confirmed"
        )
    )


def dispatch_pending_surges(
    surges: DataFrame,
    crews: DataFrame,
    event_flag: str,
    outbox: Outbox,
    action_log: AppendLog,
) -> None:
    """Send a request for each surge that has no action yet, and log the actions."""
    with cached(action_log.unseen(surges)) as pending_surges:
        outbox.send(dispatch.plan_dispatches(pending_surges, crews, event_flag))
        action_log.append(outbox.with_records(pending_surges))


def dispatch_alerts(
    alerts: DataFrame, crews: DataFrame, root: str, transport: Model | None = None
) -> AppendLog:
    """Dispatch crews for the first surge alert per zone and window, and return the action log."""
    spark = alerts.sparkSession
    outbox = Outbox(spark, f"{root}/outbox", schemas.ALERT_REQUEST, transport)
    action_log = AppendLog(spark, f"{root}/actions", schemas.ALERT_ACTION, WINDOW_KEY)
    dispatch_pending_surges(
        deduplicate_surge_alerts(alerts), crews, "event_confirmed", outbox, action_log
    )
    return action_log
