"""Run a pipeline of streaming queries, continuously or until all available data is processed."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbwatch.session import SHARED_WORKER_SETTINGS, configured, scratch_scope
from kerbwatch.sources.catalog import TableWriter
from kerbwatch.sources.tables import AppendLog, BatchLog, Stage, StreamTable, Table

# RocksDB keeps state on disk, so it can exceed executor memory, e.g. when a backlog is one batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """Streaming queries ordered from upstream to downstream, and their output table.

    ``recoveries`` are callbacks that run on every start to resume failed or deferred work.
    """

    stages: Sequence[Stage]
    output: Table | AppendLog | BatchLog | StreamTable
    recoveries: Sequence[Callable[[], None]] = ()

    def then(self, downstream: "StreamJob") -> "StreamJob":
        """Chain this job and ``downstream`` into a single job with the latter's output."""
        recoveries = [*self.recoveries, *downstream.recoveries]
        return StreamJob(
            [*self.stages, *downstream.stages], downstream.output, recoveries
        )

    def start(self, interval: str = "1 second") -> list[StreamingQuery]:
        """Start all stages. They run concurrently until they are stopped."""
        return list(self._started(processingTime=interval))

    @contextmanager
    def running(self, interval: str = "1 second") -> Iterator[Callable[[], None]]:
        """Run all stages within the context. Yields a function that blocks until they are idle."""
        queries = []

        def drain() -> None:
            for stage, query in zip(self.stages, queries, strict=True):
                # Wait twice: the first wait may return on a source poll that began before this call.
                query.processAllAvailable()
                query.processAllAvailable()
                _refresh_table(stage)

        with ExitStack() as stack:
            for query in self._started(processingTime=interval):
                stack.callback(query.stop)
                queries.append(query)
            yield drain

    def catch_up(self) -> list[StreamingQuery]:
        """Run the stages sequentially over all available data and return the finished queries."""
        finished_queries = []
        for query, stage in zip(
            self._started(availableNow=True), self.stages, strict=True
        ):
            try:
                query.awaitTermination()
            finally:
                query.stop()
            _refresh_table(stage)
            finished_queries.append(query)
        return finished_queries

    def _started(self, **trigger) -> Iterator[StreamingQuery]:
        for recover in self.recoveries:
            with scratch_scope():
                recover()
        for stage in self.stages:
            with _state_store_defaults(self.output.spark), configured(
                self.output.spark, SHARED_WORKER_SETTINGS
            ):
                query = stage.trigger(**trigger).start()
            yield query


def _refresh_table(stage: Stage) -> None:
    if isinstance(stage, TableWriter):
        stage.refresh()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_SETTINGS`` the user hasn't set, while a query clones the session."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def foreach_batch(
    stream: DataFrame, handler: Callable[[DataFrame], None], checkpoint: str
) -> DataStreamWriter:
    """Build a stage that passes each micro-batch to ``handler``, which must be idempotent.

    Scratch tables created by the handler are removed after each batch.
    """
    return foreach_batch_with_id(
        stream, lambda batch_df, _batch_id: handler(batch_df), checkpoint
    )


def foreach_batch_with_id(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str
) -> DataStreamWriter:
    """Like ``foreach_batch``, but also pass the batch ID, which is stable across retries."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
