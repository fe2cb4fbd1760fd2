"""Test that length buckets minimize padding and batches cover every token within the token budget."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from kerbwatch.llm import queries
from kerbwatch.llm.packing import (
    BatchingConfig,
    build_padded_batches,
    optimal_boundaries,
    plan_batches,
)
from tests.llm.support import sort_rows


def count_padded_tokens(histogram: dict[int, int], boundaries) -> int:
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


def assert_valid_plan(plan: list, lengths: list[tuple], config: BatchingConfig):
    expected = [
        (
            doc_id,
            start // config.max_length,
            start,
            min(total - start, config.max_length),
        )
        for doc_id, total in ((doc_id, max(n or 0, 0)) for doc_id, n in lengths)
        for start in range(0, total or 1, config.max_length)
    ]
    assert sort_rows(row[:4] for row in plan) == sort_rows(expected)
    assert all((row.batch_id is None) == (row.n_tokens == 0) for row in plan)
    non_empty_rows = [row for row in plan if row.n_tokens]
    boundaries = optimal_boundaries(
        Counter(row.n_tokens for row in non_empty_rows), config.buckets
    )
    batches = defaultdict(list)
    for row in non_empty_rows:
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        assert row.padded_length == boundaries[row.bucket]
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, padded_length), slots in batches.items():
        capacity = config.token_budget // padded_length
        assert sorted(slots) == list(range(len(slots))) and len(slots) <= capacity
        assert len(slots) == capacity or (batch_id + 1, padded_length) not in batches


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    boundaries = optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, [*c, max_length]) for c in candidates
    )


def test_plan_handles_edge_cases_and_skewed_bucket(spark):
    rng = random.Random(1)
    lengths = [(n, 7 if n % 2 else rng.randint(1, 150)) for n in range(400)]
    lengths += [
        (400, None),
        (401, 0),
        (402, -3),
        (403, 64),
        (404, 50_000),
        (None, 5),
        (None, 5),
        (1, 7),
    ]
    lengths_df = spark.createDataFrame(lengths, "doc_id bigint, n_tokens bigint")
    lengths_df = lengths_df.selectExpr(
        "*", "'own' AS bucket", "'own' AS piece", "'own' AS total"
    )
    config = BatchingConfig(
        max_length=64, buckets=4, token_budget=200, rows_per_shard=8
    )
    plan = plan_batches(lengths_df, config).collect()
    assert_valid_plan(plan, lengths, config)
    assert sort_rows(plan_batches(lengths_df.repartition(5), config)) == sort_rows(plan)
    assert plan_batches(lengths_df.limit(0), config).count() == 0


def test_padded_batches_place_each_sequence_in_planned_slot(spark):
    token_ids = {1: list(range(1, 41)), 2: [7, 8, 9], 3: [], 4: list(range(100, 116))}
    parts = [
        (doc_id, part, ids[11 * part : 11 * part + 11])
        for doc_id, ids in [*token_ids.items(), (2, token_ids[2])]
        for part in range(len(ids) // 11 + 1)
    ]
    lengths = [
        (doc_id, len(ids)) for doc_id, ids in [*token_ids.items(), (2, token_ids[2])]
    ]
    config = BatchingConfig(max_length=16, buckets=2, token_budget=32)
    plan = plan_batches(
        spark.createDataFrame(lengths, "doc_id bigint, n_tokens int"), config
    )
    parts_df = spark.createDataFrame(parts, "doc_id bigint, part int, ids array<int>")
    batches = {
        row.batch_id: row
        for row in build_padded_batches(plan, parts_df, 0, config).collect()
    }
    sequences = plan.dropna().collect()
    assert sum(len(batch.doc_ids) for batch in batches.values()) == len(sequences) == 6
    for row in sequences:
        ids = token_ids[row.doc_id][row.token_start :][: row.n_tokens]
        padding = [0] * (row.padded_length - len(ids))
        assert [field[row.slot] for field in batches[row.batch_id][1:]] == [
            row.doc_id,
            len(ids),
            ids + padding,
        ]


def test_sample_corpus_plan_is_valid_with_low_padding(spark, data_dir):
    plan = queries.length_batches(spark, data_dir).collect()
    lengths = (
        queries.token_counts(spark, data_dir).select("doc_id", "n_tokens").collect()
    )
    assert_valid_plan(plan, lengths, BatchingConfig())
    assert sum(row.n_tokens for row in plan) > 0.9 * sum(
        row.padded_length or 0 for row in plan
    )
