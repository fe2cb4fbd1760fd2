"""Test that chunked tokenization matches the tokenizer libraries' output for the full text."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from kerbwatch.llm import encoders, queries
from kerbwatch.llm.encoders import JsonEncoder, load_encoder
from kerbwatch.llm.tokens import Chunking, count_tokens, encode_texts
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


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=700))) for n in range(30)]
    # Chunk overlaps inside these repetitive runs must be widened before they contain a boundary.
    rows += [
        (30, make_random_text(1, 300) + "a" * 700 + make_random_text(2, 300)),
        (31, " " * 1500),
        (32, "ab" * 1500),
    ]
    return [*rows, (33, None), (34, ""), (35, make_random_text(3, 20_000))]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.tuples(EDGE_CASE_TEXTS, st.integers(0, 9), st.integers(0, 9))))
def test_abridge_preserves_prefix_suffix_and_token_count(byte_level, chunks):
    encoder, encode = byte_level
    for (text, prefix_len, suffix_len), (remaining, n_skipped) in zip(
        chunks, encoder.abridge(chunks), strict=True
    ):
        assert remaining.startswith(text[:prefix_len]) and remaining.endswith(
            text[max(len(text) - suffix_len, 0) :]
        )
        assert len(encode(remaining)) + n_skipped == len(encode(text))


@pytest.mark.parametrize(
    "added, prefix_space",
    [
        ([], False),
        ([], True),
        (["ord", "d,"], False),
        ([AddedToken("ll", single_word=True), AddedToken("<|", lstrip=True)], False),
    ],
)
def test_abridge_respects_tokenizer_settings(byte_level, odd_rows, added, prefix_space):
    tokenizer = Tokenizer.from_buffer(byte_level[0].definition)
    tokenizer.add_tokens(added)
    tokenizer.pre_tokenizer.add_prefix_space = prefix_space
    texts = [text or "" for _, text in odd_rows]
    abridged = JsonEncoder(tokenizer.to_str().encode()).abridge(
        [(text, 0, 0) for text in texts]
    )
    actual = [
        len(tokenizer.encode(remaining)) + n_skipped
        for remaining, n_skipped in abridged
    ]
    assert actual == [len(tokenizer.encode(text)) for text in texts]


def test_cache_collisions_do_not_affect_token_counts(byte_level, monkeypatch):
    monkeypatch.setattr(encoders, "_CACHE_BITS", 2)
    encoder = load_encoder(queries.TOKENIZER)
    encode = byte_level[1]
    # These words differ only at or beyond the end of a cache key, or by NUL bytes.
    similar_words = " ".join(
        "q" * size + suffix
        for size in range(28, 36)
        for suffix in ("", "\0", "zj", "é")
    )
    for text in 2 * [similar_words, make_random_text(1, 500)]:
        [(remaining, n_skipped)] = encoder.abridge([(text, 0, 0)])
        assert len(encode(remaining)) + n_skipped == len(encode(text))


@pytest.mark.parametrize(
    "name", [queries.TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_ids_match_full_text_encoding(spark, odd_rows, name):
    actual = defaultdict(list)
    parts = encode_texts(
        make_corpus_df(spark, odd_rows), load_encoder(name), Chunking(200, 100)
    ).collect()
    for doc_id, _, ids in sorted(parts):
        actual[doc_id] += ids
    encode = load_reference_encoder(name)
    assert actual == {doc_id: encode(text or "") for doc_id, text in odd_rows}
    assert len(parts) > 3 * len(odd_rows)


def test_token_counts_match_reference_on_edge_cases(spark, byte_level, odd_rows):
    encoder, encode = byte_level
    rows = [
        *odd_rows,
        odd_rows[0],
        (0, make_random_text(4, 99)),
        (None, make_random_text(5, 99)),
        (None, make_random_text(6, 99)),
    ]
    counts_df = count_tokens(
        make_corpus_df(spark, rows), encoder, Chunking(600, 100)
    ).drop("n_chunks")
    assert sort_rows(counts_df) == sort_rows(
        (i, len((t or "").encode()), len(encode(t or ""))) for i, t in rows
    )
    assert count_tokens(make_corpus_df(spark, []), encoder).count() == 0


def test_token_counts_match_reference_on_sample_corpus(spark, data_dir, byte_level):
    rows = sample(data_dir, "documents", "doc_id", "text")
    expected = [
        (i, len((t or "").encode()), len(byte_level[1](t or ""))) for i, t in rows
    ]
    actual = queries.token_counts(spark, data_dir).collect()
    assert sort_rows(row[:4] for row in actual) == sort_rows(
        (*row, row[2] > 1024) for row in expected
    )
    assert any(row.n_chunks > 1 for row in actual)
