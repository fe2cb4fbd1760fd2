"""Skew-tolerant deduplication, filtering and row numbering by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, row_number

from kerbwatch.functions import clock
from kerbwatch.session import staged

HOT_KEY_ROWS = 20_000
# Maximum key bitmap size in 64-bit words. Three million keys give about 5% false positives.
SIEVE_WORDS = 1 << 20


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest values in the ``order`` columns for each key."""
    return first_per_key(df, keys, [f"{column} DESC" for column in order])


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by the SQL expressions in ``order``.

    Spark also applies the limit before the shuffle, so each task emits at most one row per key.
    Leading with a hash lets the sorts compare numbers instead of keys with a long common prefix.
    """
    key_sql = ", ".join(keys)
    rank = f"row_number() OVER (PARTITION BY xxhash64({key_sql}), {key_sql} ORDER BY {', '.join(order)})"
    return df.selectExpr("*", f"{rank} AS _rank").filter("_rank = 1").drop("_rank")


def anti_join_null_safe(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other``, using null-safe equality."""
    other_keys = other.selectExpr(*(f"{key} AS _known_{key}" for key in keys))
    join_condition = " AND ".join(f"{key} <=> _known_{key}" for key in keys)
    return df.join(other_keys, expr(join_condition), "left_anti")


def split_by_key_bitmap(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``other`` and rows whose key definitely isn't.

    A bounded-size bitmap of key hashes is broadcast, so neither output is shuffled. Only the first
    output then needs an exact join. The keys must have the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {SIEVE_WORDS}) AS _word"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = other.groupBy(expr(word_index)).agg(expr(f"bit_or({bit_mask}) AS _bits"))
    joined = df.selectExpr("*", word_index).join(broadcast(bitmap), "_word", "left")
    may_match = expr(f"(coalesce(_bits, 0L) & {bit_mask}) != 0")
    return tuple(
        joined.filter(predicate).select(df.columns)
        for predicate in (may_match, ~may_match)
    )


def row_number_by_time(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    output_col: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Number each key's rows from 1 by ``order``, whose first column must be a timestamp.

    A key with more than ``hot_key_rows`` rows is split into one-minute buckets that are numbered in
    separate tasks, each offset by the row count of the preceding buckets. The rows are shuffled
    once, and the output is globally sorted by key and row number.
    """
    hot_keys = df.groupBy(key).count().filter(f"count > {hot_key_rows}").select(key)
    bucketed = df.withColumn("_minute", clock.period_number(order[0], clock.MINUTE))
    minute_counts = (
        bucketed.join(staged(hot_keys), key, "left_semi")
        .groupBy(key, "_minute")
        .count()
    )
    offsets = minute_counts.selectExpr(
        key,
        "_minute",
        f"sum(count) OVER (PARTITION BY {key} ORDER BY _minute) - count AS _offset",
    )
    bucket_window = Window.partitionBy(key, "_offset").orderBy(*order)
    return (
        bucketed.join(staged(offsets), [key, "_minute"], "left")
        .fillna({"_offset": 0})
        .repartitionByRange(key, "_offset")
        .withColumn(output_col, col("_offset") + row_number().over(bucket_window))
        .drop("_minute", "_offset")
    )
