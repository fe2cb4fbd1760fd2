"""Shared DataFrame helpers for the corpus operators."""

import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from kerbwatch.session import broadcast

ROW_KEY = "struct<doc_id: bigint, text_hash: bigint>"

_SMALL_INPUT_BYTES_PER_CORE = 4 << 20


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(text, lit(""))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a composite join key from the ID and text hash, to handle null or duplicate IDs."""
    return struct(
        col(id_col).cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. Large inputs already split without a shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    return (
        df.repartition(cores)
        if size_bytes < cores * _SMALL_INPUT_BYTES_PER_CORE
        else df
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text), partitioned for expensive per-row work. Null texts become empty."""
    return repartition_if_small(docs).select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in the body reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


def broadcast_cached[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a ``value`` of bounded size and return a getter for use in tasks.

    Each worker deserialises the value once and reuses it across tasks, including any cached state.
    Its class is serialised with it, so executors don't need this package installed.
    """
    broadcast_var = broadcast(spark, {"packed": cloudpickle.dumps(value)})

    def get_value():
        cache = broadcast_var.value
        if "packed" in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]

    return get_value
