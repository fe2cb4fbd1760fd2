"""Batch sequences of similar length, using length buckets that minimize padding."""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from kerbwatch.session import staged


@dataclass(frozen=True)
class BatchingConfig:
    """Configuration for length-bucketed batching.

    Sequences have up to ``max_length`` tokens and are grouped into up to ``buckets`` buckets.
    Each is padded to its bucket's boundary, and a batch holds up to ``token_budget`` padded tokens.
    """

    max_length: int = 2048
    buckets: int = 16
    token_budget: int = 32_768
    rows_per_shard: int = 4096

    def __post_init__(self):
        if min(self.max_length, self.buckets, self.rows_per_shard) < 1:
            raise ValueError("max_length, buckets and rows_per_shard must be positive")
        if self.token_budget < self.max_length:
            raise ValueError("token_budget must hold a sequence of max_length")


def plan_batches(
    lengths_df: DataFrame, config: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Assign the documents in ``lengths_df`` (doc_id, n_tokens) to batches.

    Documents longer than ``max_length`` are split into multiple sequences, not truncated. Returns
    one row per sequence with doc_id, ``piece``, ``token_start``, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id`` and ``slot``. Batch ids are consecutive from 0, and only a
    bucket's last batch can be partially filled. Sequences are assigned by a hash of the id, so the
    result is independent of input partitioning.

    A null or negative length is treated as 0 and produces one row with a null bucket and batch.
    Rows with null or duplicate ids are assigned normally, each to its own slot.
    """
    sequences_df = staged(_split_into_sequences(lengths_df, config.max_length))
    non_empty_df = sequences_df.filter("n_tokens > 0")
    # Safe to collect: the histogram has at most max_length rows, regardless of corpus size.
    histogram = dict(non_empty_df.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, config.buckets) or [config.max_length]
    bucket_sizes = [0] * len(boundaries)
    for length, count in histogram.items():
        bucket_sizes[np.searchsorted(boundaries, length)] += count
    capacities = [config.token_budget // boundary for boundary in boundaries]
    batch_counts = (
        -(-size // capacity) for size, capacity in zip(bucket_sizes, capacities)
    )

    bucket = F.size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    ranked_df = _rank_within_buckets(
        non_empty_df.withColumn("bucket", bucket), bucket_sizes, config.rows_per_shard
    )
    assigned_df = ranked_df.withColumns(
        {
            "padded_length": _lookup_by_bucket(boundaries),
            "capacity": _lookup_by_bucket(capacities),
            "first_batch": _lookup_by_bucket([0, *accumulate(batch_counts)]),
        }
    ).selectExpr(
        *sequences_df.columns,
        "bucket",
        "padded_length",
        "first_batch + rank div capacity AS batch_id",
        "int(rank % capacity) AS slot",
    )
    return assigned_df.unionByName(
        sequences_df.filter("n_tokens = 0"), allowMissingColumns=True
    )


def build_padded_batches(
    plan_df: DataFrame,
    parts_df: DataFrame,
    pad_id: int,
    config: BatchingConfig = BatchingConfig(),
) -> DataFrame:
    """Build the padded token ids for each batch in ``plan_df``.

    ``parts_df`` is the output of ``tokens.encode_texts``. Returns one row per batch_id with
    ``doc_ids``, ``lengths`` and ``input_ids``, each ordered by slot. Tokens are joined on doc_id,
    so sequences with a null id are dropped, and rows that share an id must have the same text.
    """
    max_length = config.max_length
    token_offset = F.sum(F.size("ids")).over(
        Window.partitionBy("doc_id").orderBy("part")
    ) - F.size("ids")
    deduped_df = (
        parts_df.filter("size(ids) > 0")
        .dropna(subset="doc_id")
        .dropDuplicates(["doc_id", "part"])
    )
    fragments_df = (
        deduped_df.withColumn("first", token_offset)
        .selectExpr(
            "*",
            f"explode(sequence(first div {max_length}, (first + size(ids)) div {max_length})) piece",
        )
        .withColumn("start", greatest(col("piece") * max_length - col("first"), lit(0)))
        .withColumn("end", (col("piece") + 1) * max_length - col("first"))
        .withColumn("ids", expr("slice(ids, int(start + 1), int(end - start))"))
    )
    merged_ids = expr("flatten(sort_array(collect_list(struct(part, ids))).ids) AS ids")
    sequences_df = plan_df.join(
        fragments_df.groupBy("doc_id", "piece").agg(merged_ids), ["doc_id", "piece"]
    )
    padded_ids = concat(
        "ids", array_repeat(lit(pad_id), col("padded_length") - F.size("ids"))
    )
    slots = collect_list(struct("slot", "doc_id", "n_tokens", padded_ids.alias("ids")))
    return (
        sequences_df.groupBy("batch_id")
        .agg(sort_array(slots).alias("slots"))
        .selectExpr(
            "batch_id",
            "slots.doc_id doc_ids",
            "slots.n_tokens lengths",
            "slots.ids input_ids",
        )
    )


def optimal_boundaries(histogram: dict[int, int], max_buckets: int) -> list[int]:
    """Return up to ``max_buckets`` bucket upper bounds that minimize total padding.

    ``histogram`` maps each length to its count. Uses dynamic programming: ``cost[j]`` is the
    minimum padded token count for the j shortest lengths, and each layer allows one more bucket.
    The optimal start of the last bucket is non-decreasing in j, so each layer is computed by
    divide and conquer in O(n log n).
    """
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths.tolist())])
    cost = cum_counts * np.concatenate([[0], lengths])
    layers = [np.zeros(len(cum_counts), int)]
    for _ in range(1, min(max_buckets, len(lengths))):
        prev_cost = cost
        cost = cost.copy()
        starts = np.zeros(len(cum_counts), int)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            lo, hi, min_start, max_start = stack.pop()
            if lo <= hi:
                end = (lo + hi) // 2
                candidates = slice(min_start, min(max_start + 1, end))
                totals = (
                    prev_cost[candidates]
                    + (cum_counts[end] - cum_counts[candidates]) * lengths[end - 1]
                )
                best_start = min_start + int(totals.argmin())
                cost[end], starts[end] = totals.min(), best_start
                stack += [
                    (lo, end - 1, min_start, best_start),
                    (end + 1, hi, best_start, max_start),
                ]
        layers.append(starts)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(int(lengths[end - 1]))
        end = layers.pop()[end]
    return boundaries[::-1]


def _split_into_sequences(lengths_df: DataFrame, max_length: int) -> DataFrame:
    totals_df = lengths_df.selectExpr(
        "doc_id", "greatest(bigint(n_tokens), 0) AS total"
    )
    piece_expr = (
        f"explode(sequence(0, greatest(total - 1, 0) div {max_length})) AS piece"
    )
    return totals_df.selectExpr("*", piece_expr).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_length} AS token_start",
        f"int(least(total - piece * {max_length}, {max_length})) AS n_tokens",
    )


def _lookup_by_bucket(values: list[int]):
    return lit(values)[col("bucket")]


def _rank_within_buckets(
    sequences_df: DataFrame, bucket_sizes: list[int], rows_per_shard: int
) -> DataFrame:
    """Rank each bucket's rows from 0 without shuffling a whole bucket to a single task.

    Rows are numbered within hash shards. Each shard's offset is the total row count of the
    preceding shards. That prefix sum is also computed in two stages, within and across shard groups.
    """
    num_shards = _lookup_by_bucket(
        [size // rows_per_shard + 1 for size in bucket_sizes]
    )
    hashed_df = sequences_df.withColumn("draw", xxhash64("doc_id", "piece", "n_tokens"))
    hashed_df = hashed_df.withColumn("shard", pmod("draw", num_shards))
    counts_df = hashed_df.groupBy("bucket", "shard").count()
    counts_df = counts_df.withColumn("group", expr(f"shard div {rows_per_shard}"))

    def count_preceding(order_col: str, *partition_cols: str):
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("count")

    groups_df = counts_df.groupBy("bucket", "group").agg(F.sum("count").alias("count"))
    groups_df = groups_df.select(
        "bucket", "group", count_preceding("group", "bucket").alias("earlier")
    )
    shard_offset = (col("earlier") + count_preceding("shard", "bucket", "group")).alias(
        "base"
    )
    offsets_df = counts_df.join(groups_df, ["bucket", "group"]).select(
        "bucket", "shard", shard_offset
    )
    shard_window = Window.partitionBy("bucket", "shard").orderBy(
        "draw", "doc_id", "piece"
    )
    numbered_df = hashed_df.withColumn("number", row_number().over(shard_window) - 1)
    return numbered_df.join(offsets_df, ["bucket", "shard"]).withColumn(
        "rank", expr("base + number")
    )
