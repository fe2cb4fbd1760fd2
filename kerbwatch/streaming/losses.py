"""Counts of dropped, rejected and failed records for the streaming jobs under one root folder."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_millis,
    unix_micros,
    unix_millis,
)

from kerbwatch.jobs.agents import surge_answers_table
from kerbwatch.jobs.documents import failed_messages_table
from kerbwatch.sources import folders, schemas
from kerbwatch.sources.event_log import Subscription
from kerbwatch.sources.tables import StreamTable, Table

_REJECT_SCHEMAS = {
    "rejected_records": schemas.REJECTED_RECORD,
    "failed_replies": schemas.FAILED_EMBEDDING_RESPONSE,
    "unusable_vectors": schemas.REJECTED_VECTOR,
}
_DROPOFF_SCHEMAS = {
    "arrivals": schemas.ARRIVED_DROPOFFS,
    "windows": schemas.WINDOW_METRICS,
}
# Clock skew tolerance: a file's modification time may precede an earlier batch's by this much.
_OUT_OF_ORDER_MILLIS = 5 * 60_000


@dataclass(frozen=True)
class Losses:
    """Totals since the jobs first started. Failed messages and surges count until a retry succeeds."""

    late_dropoffs: int = 0
    repeated_records: int = 0
    rejected_records: int = 0
    failed_messages: int = 0
    failed_replies: int = 0
    unusable_vectors: int = 0
    unanswered_surges: int = 0

    def __str__(self) -> str:
        return ", ".join(
            f"{count} {name.replace('_', ' ')}" for name, count in vars(self).items()
        )


def count_losses(spark: SparkSession, root: str) -> Losses:
    """Count losses from the stored tables, which works while the jobs run and after any restart."""
    return LossCounter(spark, root).count()


class LossCounter:
    """Maintains running loss totals for repeated polling. Each count reads only the new files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self.tails = {
            name: _NewFileTracker(StreamTable(spark, f"{root}/{name}", schema))
            for name, schema in (_REJECT_SCHEMAS | _DROPOFF_SCHEMAS).items()
        }
        self.totals = Counter()
        self.open_windows = Counter()
        self.closed_until = -(2**62)

    def count(self) -> Losses:
        """Update and return the current totals."""
        for name in _REJECT_SCHEMAS:
            if (new_rows := self.tails[name].fresh()) is not None:
                self.totals[name] += new_rows.count()
        if (arrivals := self.tails["arrivals"].fresh()) is not None:
            self._balance(arrivals, self.tails["windows"].fresh())
        subscription = Subscription.of(self.spark, self.root)
        messages = failed_messages_table(self.spark, self.root)
        answers = surge_answers_table(self.spark, self.root)
        return Losses(
            late_dropoffs=max(self.totals["balance"], 0),
            repeated_records=subscription.repeated() if subscription else 0,
            failed_messages=_count_rows(messages, "status != 'recovered'"),
            unanswered_surges=_count_rows(answers, "error IS NOT NULL"),
            **{name: self.totals[name] for name in _REJECT_SCHEMAS},
        )

    def _balance(self, arrivals: DataFrame, window_metrics: DataFrame | None) -> None:
        """Update the late drop-off count: arrivals for closed windows minus those aggregated in them."""
        window_micros = unix_micros("window_time")
        if window_metrics is not None:
            total, latest_micros = window_metrics.agg(
                F.sum("dropoff_count"), F.max(window_micros)
            ).first()
            if total is not None:
                self.totals["balance"] -= total
                self.closed_until = max(self.closed_until, latest_micros)
        by_window = arrivals.groupBy(greatest(window_micros, lit(self.closed_until)))
        self.open_windows.update(dict(by_window.sum("dropoff_count").collect()))
        for window in [
            micros for micros in self.open_windows if micros <= self.closed_until
        ]:
            self.totals["balance"] += self.open_windows.pop(window)


def _count_rows(table: Table, condition: str) -> int:
    return table.read().filter(condition).count() if table.exists() else 0


class _NewFileTracker:
    """Reads each file of an append-only table once, tracking only the most recent file paths."""

    def __init__(self, table: StreamTable) -> None:
        self.table, self.since, self.latest = table, 0, []

    def fresh(self) -> DataFrame | None:
        """Return the rows written since the last call, or None if the table doesn't exist."""
        if not folders.exists(self.table.spark, self.table.path):
            return None
        path = col("_metadata.file_path")
        modified_at = col("_metadata.file_modification_time")
        recent_rows = self.table.read().filter(
            modified_at >= timestamp_millis(lit(self.since))
        )
        new_rows = recent_rows.filter(~path.isin(self.latest))
        file_mtimes = dict(
            recent_rows.select(path, unix_millis(modified_at)).distinct().collect()
        )
        self.since = max(
            self.since, max(file_mtimes.values(), default=0) - _OUT_OF_ORDER_MILLIS
        )
        self.latest = [
            file_path for file_path, mtime in file_mtimes.items() if mtime >= self.since
        ]
        return new_rows
