"""Spark session setup and shared scratch storage for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from kerbwatch.sources import folders

# Lets streams share compiled code and Python workers instead of each starting its own.
SHARED_WORKER_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **SHARED_WORKER_SETTINGS,
    # Recording the call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# For local sessions. Without Hadoop's native library, each checksum file and each rename by the
# default checkpoint manager spawns a subprocess. See also ``disable_local_checksums``.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# Without this, shuffle files stay on disk until the shuffle dependency is garbage collected.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

ROWS_PER_TASK = 250_000

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("kerbwatch")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if _is_local(spark) and not spark.sparkContext.getConf().contains(
        _SHUFFLE_PARTITIONS
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def disable_local_checksums(spark: SparkSession) -> None:
    """Disable writing checksum files on the local file system.

    Hadoop's raw file system has the same effect, but RocksDB can't save snapshots to it.
    """
    folders.resolve_hadoop_path(spark, "file:///")[0].setWriteChecksum(False)


@contextmanager
def configured(
    spark: SparkSession,
    defaults: Mapping[str, str],
    overrides: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Temporarily apply all ``overrides`` and any ``defaults`` that the user hasn't set."""
    unset_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with ExitStack() as stack:
        for key, value in {**unset_defaults, **(overrides or {})}.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily scale the partition count with the row count ``rows`` to keep tasks small.

    Spark sizes tasks by compressed bytes, but events take about ten times that space in a sort.
    """
    configured_partitions = spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(
        _SHUFFLE_PARTITIONS
    )
    num_partitions = max(int(configured_partitions), math.ceil(rows / ROWS_PER_TASK))
    with configured(
        spark, _PARTITION_SIZE_SETTINGS, {_INITIAL_PARTITIONS: str(num_partitions)}
    ):
        yield


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at 8 MiB, unless the user has configured a size.

    Spark's default limit of 10,000 rows assumes rows much smaller than an embedding vector.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(8 << 20))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """The session's own folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="kerbwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the scratch tables and broadcast variables created in the block when it exits.

    This prevents resource leaks in recurring work such as streaming micro-batches. DataFrames
    built in the block must not be used after it exits.
    """
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def _register_cleanup(cleanup: Callable[[], object]) -> None:
    if (stack := _scope.get()) is not None:
        stack.callback(cleanup)


def broadcast[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a ``value`` of bounded size, destroying it when the active scratch scope exits."""
    broadcast_var = spark.sparkContext.broadcast(value)
    _register_cleanup(broadcast_var.destroy)
    return broadcast_var


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage to avoid recomputation after executor loss."""
    if _scope.get() is not None:
        return staged(rows)
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    Unlike a checkpoint, the table gives the planner accurate size statistics, so Spark picks a
    broadcast join when it is small and a shuffle join otherwise.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "staged")
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, path)
    _register_cleanup(lambda: file_system.delete(hadoop_path, True))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions in the block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
