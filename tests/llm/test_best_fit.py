"""Test that histogram-based packing matches best-fit decreasing and preserves every token."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from kerbwatch.llm import best_fit, encoders, queries
from kerbwatch.llm.best_fit import (
    ID_TYPE,
    tokenize_and_chunk,
    pack,
    plan_slots,
    assemble_sequences,
)
from kerbwatch.llm.encoders import load_encoder
from tests.llm.support import (
    EDGE_CASE_FRAGMENTS,
    EDGE_CASE_TEXTS,
    sort_rows,
    make_corpus_df,
    make_random_text,
    sample,
    load_reference_encoder,
)


@pytest.fixture(scope="module")
def byte_level():
    return load_encoder(queries.TOKENIZER), load_reference_encoder(queries.TOKENIZER)


def reference_best_fit(lengths, capacity: int) -> list[list[int]]:
    bins, free_space = [], []
    for length in sorted(lengths, reverse=True):
        candidates = [(free, n) for n, free in enumerate(free_space) if free >= length]
        if not candidates:
            bins.append([])
            free_space.append(capacity)
        best_bin = min(candidates, default=(capacity, -1))[1]
        bins[best_bin].append(length)
        free_space[best_bin] -= length
    return bins


def reference_chunks(rows, encode, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = [*encode(text or ""), 2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    np.array(ids[start:end], ID_TYPE),
                )
            )
    return [(*metadata, ids.tobytes()) for *metadata, ids in chunks]


def get_sequence_chunks(packed_rows) -> list[list]:
    """Return each sequence's chunks in order, asserting that there are no gaps or overlaps."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        sequences[row.sequence_id].append(row)
    assert list(sequences) == list(range(len(sequences)))
    return list(sequences.values())


def assert_best_fit(packed_rows, capacity: int) -> None:
    actual = [
        [row.length for row in chunks] for chunks in get_sequence_chunks(packed_rows)
    ]
    assert actual == reference_best_fit([row.length for row in packed_rows], capacity)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_matches_best_fit_decreasing(lengths):
    sequences = defaultdict(list)
    for slots in plan_slots(Counter(lengths), 20):
        for n in range(slots.count):
            sequence = sequences[slots.first_sequence + n // slots.each]
            assert sum(sequence) == slots.first_offset + n % slots.each * slots.length
            sequence.append(slots.length)
    assert [sequences[n] for n in range(len(sequences))] == reference_best_fit(
        lengths, 20
    )


def find_min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    placements = [
        (*loads[:n], load + first, *loads[n + 1 :]) for n, load in enumerate(loads)
    ]
    feasible = (
        new_loads
        for new_loads in [*placements, (*loads, first)]
        if max(new_loads) <= capacity
    )
    return min(find_min_bin_count(rest, capacity, new_loads) for new_loads in feasible)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 12), max_size=8))
def test_lower_bound_is_between_volume_bound_and_optimum(lengths):
    bound = best_fit.sequence_count_lower_bound(Counter(lengths), 12)
    assert sum(lengths) / 12 <= bound <= find_min_bin_count(lengths, 12)


def test_unusable_capacity_increases_lower_bound(spark):
    chunks_df = spark.range(12).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id < 6, 7L, 4L) length"
    )
    packed_df = pack(chunks_df, 10)
    assert best_fit.compute_packing_stats(packed_df, 10) == (9, 9, 66)
    assert best_fit.compute_packing_stats(packed_df.limit(0), 10) == (0, 0, 0)


def test_plan_stays_small_for_a_trillion_chunks():
    rng = random.Random(1)
    histogram = {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}
    plan = plan_slots(histogram)
    assert len(plan) < 5000 and sum(slots.count for slots in plan) == sum(
        histogram.values()
    )


@settings(deadline=None, max_examples=400)
@given(st.lists(EDGE_CASE_TEXTS))
def test_cached_token_ids_match_reference_encoder(byte_level, texts):
    encoder, reference_encode = byte_level
    assert [ids.tolist() for ids in encoder.ids_of(texts)] == list(
        map(reference_encode, texts)
    )


@pytest.mark.parametrize(
    "name", [queries.TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_ids_are_unaffected_by_small_cache_and_text_splitting(monkeypatch, name):
    for limit, value in {
        "_CACHE_BITS": 3,
        "_POOL_IDS": 50,
        "_PART_LENGTH": 100,
    }.items():
        monkeypatch.setattr(encoders, limit, value)
    rng = random.Random(2)
    encoder = load_encoder(name)
    reference_encode = load_reference_encoder(name)
    texts = [
        "",
        make_random_text(1, 400),
        "a" * 300,
        make_random_text(2, 5),
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=900)),
    ]
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.ids_of(texts)] == list(
            map(reference_encode, texts)
        )


def test_chunks_packs_and_assembles_edge_case_rows(spark, byte_level):
    encoder, reference_encode = byte_level
    rows = [(n, make_random_text(n, n * 7 % 40)) for n in range(90)] + [
        (n, "a") for n in range(100, 200)
    ]
    rows += [
        rows[5],
        (5, "other"),
        (None, "x"),
        (None, None),
        (-1, ""),
        (-2, make_random_text(1, 5000)),
    ]
    rows += [(-3, " a" * 31), (-4, " a" * 32), (-5, " a" * 63)]
    chunks_df = tokenize_and_chunk(
        make_corpus_df(spark, rows), encoder, end_id=2, capacity=32
    )
    conflicting_columns = {
        name: lit("own") for name in ("rank", "row", "count", "a.b", "offset")
    }
    packed_df = pack(chunks_df.withColumns(conflicting_columns), 32)
    actual = packed_df.collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        reference_chunks(rows, reference_encode, 32)
    )
    assert {row[5:9] for row in actual} == {("own",) * 4}
    assert_best_fit(actual, 32)
    assert [
        (row.doc_ids, row.ids)
        for row in sorted(assemble_sequences(packed_df).collect())
    ] == [
        ([row.doc_id for row in chunks], b"".join(row.ids for row in chunks))
        for chunks in get_sequence_chunks(actual)
    ]


def test_handles_empty_input_and_rejects_oversized_chunks(spark, byte_level):
    assert pack(
        tokenize_and_chunk(make_corpus_df(spark, []), byte_level[0], end_id=2)
    ).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 4"):
        pack(
            spark.range(1, 9).selectExpr("id AS doc_id", "0 AS piece", "id AS length"),
            4,
        )


def test_matches_reference_on_sample_corpus(spark, data_dir, byte_level):
    expected_chunks = reference_chunks(
        sample(data_dir, "documents", "doc_id", "text"), byte_level[1], 1024
    )
    actual = queries.best_fit_pieces(spark, data_dir).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_chunks
    )
    assert_best_fit(actual, 1024)
    assert sum(row.length for row in actual) > 0.99 * 1024 * len(
        get_sequence_chunks(actual)
    )
