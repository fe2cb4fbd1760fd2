"""Number rows in sort order without shuffling a whole table or group to a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from kerbwatch.session import staged


def add_ordered_id(df: DataFrame, *order_cols: str) -> DataFrame:
    """Materialize ``df`` with a ``serial`` id that increases with ``order_cols``, nulls first.

    Rows are evenly range-partitioned, and ids are consecutive within each partition (``range``).
    Tied rows may be split across partitions. ``df`` is computed once, so a retried task numbers
    the same rows.
    """
    row_id = monotonically_increasing_id()
    sorted_df = staged(df.withColumn("serial", row_id)).orderBy(*order_cols, "serial")
    return staged(
        sorted_df.withColumns({"serial": row_id, "range": spark_partition_id()})
    )


def rank_within_groups(df: DataFrame, key_col: str, *order_cols: str) -> DataFrame:
    """Add each row's zero-based ``rank`` among the ``group_size`` rows with the same ``key_col``.

    Null keys form their own group. ``group`` is a numeric id that increases with the key. The
    window over each group processes only one summary row per range partition.
    """
    sorted_df = add_ordered_id(df, key_col, *order_cols).withColumn(
        "run", struct(key_col, "range")
    )
    runs_df = sorted_df.groupBy("run").agg(
        F.min("serial").alias("first"), count("*").alias("size")
    )
    group_window = Window.partitionBy(f"run.{key_col}")
    preceding_count = F.sum("size").over(group_window.orderBy("first")) - col("size")
    offsets_df = runs_df.select(
        "run",
        (preceding_count - col("first")).alias("shift"),
        F.sum("size").over(group_window).alias("group_size"),
        F.min("first").over(group_window).alias("group"),
    )
    rank = (col("serial") + col("shift")).alias("rank")
    return sorted_df.join(staged(offsets_df), "run").select(
        *df.columns, rank, "group_size", "group"
    )
