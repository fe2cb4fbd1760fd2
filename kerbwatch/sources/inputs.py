"""Readers for input tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.sources.folders import (
    list_input_files,
    require_exists,
    create_stream_reader,
)
from kerbwatch.sources.schemas import INPUTS, to_ddl


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its declared schema."""
    return spark.read.schema(to_ddl(INPUTS[name])).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` as a stream of existing and newly arriving files."""
    require_exists(spark, f"{data_dir}/{name}.parquet")
    # The streaming file source rejects a path to a single file but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return create_stream_reader(spark).schema(to_ddl(INPUTS[name])).parquet(pattern)


def repartition_small_input(
    df: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    A small file is often a single row group, which only one task can read. Larger inputs are
    returned without a shuffle. A stream has no known size, so it is sized from ``reference_df``.
    """
    batch_df = df if reference_df is None else reference_df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        batch_df.rdd.getNumPartitions() < 2 * parallelism
        and 2 * len(list_input_files(batch_df)) < parallelism
    )
    return df.repartition(parallelism) if needs_repartition else df
