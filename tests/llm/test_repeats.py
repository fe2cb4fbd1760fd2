"""Test prefix-free parsing and repeated substring removal against brute-force references."""

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbwatch.llm import queries, repeats
from kerbwatch.llm.prefix_free import Parser
from kerbwatch.llm.repeats import remove_repeats
from tests.llm.support import (
    sort_rows,
    make_corpus_df,
    edited,
    make_random_text,
    sample,
)

BYTE_FRAGMENTS = st.sampled_from([b"a", b"\0", b"ab", b"\xff", b"abaab"])
TEXTS = st.lists(BYTE_FRAGMENTS, min_size=30, max_size=60).map(b"".join)
REPETITIVE_CORPORA = st.lists(TEXTS, min_size=1, max_size=8)


def brute_force_repeats(rows, min_length: int) -> list[tuple]:
    """Return (doc_id, n_bytes, spans, kept) per row by counting all substrings of `min_length` bytes."""
    texts = [(text or "").encode() for _, text in rows]
    substring_hashes = [
        [hash(t[i : i + min_length]) for i in range(len(t) - min_length + 1)]
        for t in texts
    ]
    counts = Counter(h for doc_hashes in substring_hashes for h in doc_hashes)
    results = []
    for (doc_id, _), text, doc_hashes in zip(rows, texts, substring_hashes):
        repeat_mask = bytearray(len(text))
        for start in (start for start, h in enumerate(doc_hashes) if counts[h] > 1):
            repeat_mask[start : start + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(b for b, masked in zip(text, repeat_mask) if not masked),
            )
        )
    return results


def assert_matches_brute_force(spark, rows, min_length: int, **options):
    result_rows = remove_repeats(
        make_corpus_df(spark, rows), min_length, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, [tuple(span) for span in r.spans], bytes(r.kept))
        for r in result_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force_repeats(rows, min_length))


@settings(deadline=None)
@given(REPETITIVE_CORPORA, st.integers(2, 12))
def test_parse_round_trips_with_bounded_phrase_length(texts, width):
    parser = Parser(width)
    dictionary, symbols, start_offsets = parser.parse(texts)
    assert max(map(len, dictionary)) <= width + parser.max_step
    for text, start, end in zip(
        texts, start_offsets, [*start_offsets[1:], len(symbols)]
    ):
        head, *rest = (dictionary[symbol] for symbol in symbols[start:end])
        assert head + b"".join(phrase[width:] for phrase in rest) == text


@settings(deadline=None)
@given(REPETITIVE_CORPORA, st.integers(2, 12))
def test_suffix_order_matches_naive_sort(texts, width):
    parser = Parser(width)
    texts = [*texts, *(text[:-3] + b"b" for text in texts)]
    order = parser.suffix_order(texts, 1)
    suffixes = [
        texts[text_index][offset:]
        for text_index, offset in zip(order.text, order.offset)
    ]
    assert suffixes == sorted(suffixes)
    for previous, current, lcp in zip(suffixes, suffixes[1:], order.shared[1:]):
        expected_lcp = len(os.path.commonprefix([previous, current]))
        assert (
            lcp == expected_lcp or lcp == 0 and expected_lcp < width + parser.max_step
        )


def test_handles_edge_cases_and_exact_minimum_repeat_length(spark):
    passage = make_random_text(1, 200).encode("ascii", "ignore").decode()
    base = make_random_text(2, 400)
    rows = [
        (1, f"A{passage[:400]}B"),
        (2, f"C{passage[:400]}D{passage[500:899]}E"),
        (3, f"F{passage[500:899]}G"),
        (4, passage[:200]),
        (5, passage[200:400]),
        (6, "z" * 400),
        (7, "y" * 401),
        (8, "ab" * 150_000),
        (9, make_random_text(3, 60_000) + base[:900]),
        *[(10, base)] * 2,
        (10, edited(base, 1, 3)),
        (None, edited(base, 2, 6)),
        (None, make_random_text(4, 100)),
        *[(11, "short and repeated")] * 2,
        (12, None),
        (13, ""),
        (14, "é" + "😀" * 100 + "é"),
        (15, "©" + "😀" * 100 + "è"),
    ]
    assert_matches_brute_force(spark, rows, 400)


def test_finds_frequent_passage_across_salted_blocks(spark):
    rng = random.Random(5)

    def make_random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    rows = [
        (
            n,
            make_random_string("abc", 30)
            + "a passage of 18 by"
            + make_random_string("ab", 40),
        )
        for n in range(120)
    ]
    assert_matches_brute_force(spark, rows, 24, block_phrases=4)


@pytest.mark.parametrize("block_phrases", [2, 4096])
def test_finds_duplicates_within_and_across_tasks_among_partial_matches(
    spark, block_phrases
):
    rng = random.Random(block_phrases)
    fragments = ["".join(rng.choices("abc", k=rng.randrange(3, 40))) for _ in range(60)]
    rows = [
        (n % 150, "".join(rng.choices(fragments, k=rng.randrange(6))))
        for n in range(200)
    ]
    assert_matches_brute_force(
        spark, [*rows, *rows[:9]], 30, block_phrases=block_phrases
    )


def test_excerpts_from_near_duplicates_are_deduplicated(spark, monkeypatch):
    captured_excerpts = []
    original_fn = repeats._sorted_out

    def record_excerpts(excerpts, search):
        captured_excerpts.extend(bytes(row.excerpt) for row in excerpts.collect())
        return original_fn(excerpts, search)

    monkeypatch.setattr(repeats, "_sorted_out", record_excerpts)
    base = make_random_text(7, 2000)
    rows = [(n, edited(base, n, 3)) for n in range(50)]
    assert_matches_brute_force(spark, [*rows, *[rows[0]] * 20], 400)
    assert len(captured_excerpts) == len(set(captured_excerpts))
    assert 0 < sum(map(len, captured_excerpts)) < 0.75 * len(rows) * len(base)


def test_skips_suffix_sort_for_excerpts_with_little_overlap_beyond_prefix(monkeypatch):
    search = repeats._Search(400, 4096, Parser(160))
    base = make_random_text(8, 1000).encode()
    segments = [base[offset : offset + 399] for offset in range(0, len(base), 399)]
    texts = [bytes([separator]).join(segments) for separator in range(1, 9)]
    phrases = search._parsed(
        pa.record_batch({"key": range(8), "text": texts})
    ).to_pylist()
    assert len({phrase["head"] for phrase in phrases}) < len(phrases)
    for phrase in phrases:
        excerpt = texts[phrase["key"]][phrase["start"] :][: phrase["size"]]
        phrase.update(block=0, salted=False, excerpt=excerpt)
    monkeypatch.setattr(
        Parser, "suffix_order", lambda *_: pytest.fail("sorted in vain")
    )
    assert not sum(map(len, search.findings([pa.RecordBatch.from_pylist(phrases)])))


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(make_corpus_df(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force_and_shuffles_texts_once(spark, data_dir):
    result = queries.repeated_substrings(spark, data_dir)
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_repeats(
            sample(data_dir, "documents", "doc_id", "text"), 400
        )
    ]
    assert sort_rows(result) == sort_rows(expected)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange \[key#\d+, text#\d+\]", plan)
