"""Test syncmer fingerprints: anchor selection, match guarantees and splice edit evaluation."""

import hashlib
import random
import string
from statistics import mean

import pytest
from pyspark.sql.functions import xxhash64

from kerbwatch.llm import queries, syncmers
from kerbwatch.llm.syncmers import (
    Syncmers,
    align_passages,
    compute_fingerprints,
    evaluate_splice_edits,
)
from tests.llm.support import (
    sort_rows,
    make_corpus_df,
    make_random_text,
    sample,
    make_chinese_text,
)


def make_edited_rows(rows) -> list[tuple]:
    """Return (doc_id, text, edited text, next text) for each row."""
    texts = [(doc_id, text or "") for doc_id, text in rows]
    texts.sort(key=lambda row: (row[0] is None, -(row[0] or 0), row[1].encode()))
    return [
        (
            doc_id,
            text,
            text[: len(text) - len(text) // 2] + next_text[: len(text) // 2],
            next_text,
        )
        for (doc_id, text), (_, next_text) in zip(texts, [*texts[1:], texts[0]])
    ]


@pytest.mark.parametrize(
    "scheme", [Syncmers(), Syncmers(9, 2, thinning=1), Syncmers(3, 2)]
)
def test_anchors_are_closed_syncmers_downsampled_by_hash(spark, scheme):
    texts = [
        "é",
        make_random_text(2, 4),
        make_random_text(3, 40),
        make_random_text(1, 400) + "a" * 20,
        make_chinese_text(1, 300),
    ]
    k = scheme.k
    s = scheme.s
    padding = b"\xff" * (scheme.k - 1)
    padded = [padding + text.encode() + padding for text in texts]
    ngrams = {
        (raw[offset : offset + n],)
        for raw in padded
        for n in (k, s)
        for offset in range(len(raw))
    }
    hashes_df = spark.createDataFrame(list(ngrams), "gram binary").select(
        "gram", xxhash64("gram")
    )
    hashes = dict(hashes_df.collect())
    actual = sorted(
        compute_fingerprints(make_corpus_df(spark, enumerate(texts)), scheme).collect()
    )
    for text, raw, row in zip(texts, padded, actual, strict=True):
        sample_rate = max(1 / scheme.thinning, scheme.dense_bytes / len(text.encode()))
        expected = []
        for offset in range(len(raw) - k + 1):
            kmer_hash = hashes[raw[offset : offset + k]]
            smer_hashes = [
                hashes[raw[start : start + s]]
                for start in range(offset, offset + k - s + 1)
            ]
            if (
                min(smer_hashes) in (smer_hashes[0], smer_hashes[-1])
                and kmer_hash / 2**64 + 0.5 <= sample_rate
            ):
                expected.append((offset - len(padding), kmer_hash))
        assert list(map(tuple, row.anchors)) == expected


def test_aligns_shared_substrings_of_guaranteed_length_at_correct_offset(spark):
    source = "".join(random.Random(1).choices(string.ascii_letters, k=130))
    rows = [(0, source), (None, source)]
    rows += [(n, f"{n:02}-{source[n : n + 15]}{n:02}") for n in range(1, 100)]
    fingerprints_df = compute_fingerprints(
        make_corpus_df(spark, [*rows, rows[5]]), Syncmers(thinning=1)
    )
    alignments_df = align_passages(fingerprints_df, min_anchors=1).filter(
        "source_id = 0"
    )
    assert sort_rows(alignments_df.select("doc_id", "shift")) == sort_rows(
        (n, n - 3) for n in range(1, 100)
    )


def test_jaccard_similarity_and_shared_extent(spark):
    text = " ".join(f"w{n}" for n in range(500))
    chinese_text = make_chinese_text(2, 4000)
    pairs = [
        (text, "x y " + text),
        (chinese_text, chinese_text[:2000] + "〇" + chinese_text[2001:]),
    ]
    pairs += [
        ("two short words", "two short ones"),
        (text, make_random_text(2, 100)),
        (None, ""),
    ]
    pairs += [("a" * 9000, "a" * 9000), ("a" * 9000, "b" * 9000), ("a b", "")]
    left = Syncmers().anchors("a")
    right = Syncmers().anchors("b")
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    shifted, changed, short, *others = pairs_df.select(
        syncmers.jaccard_similarity(left, right), syncmers.shared_extent(left, right)
    ).collect()
    assert shifted[0] > 0.9 and shifted[1].shift == 4
    assert shifted[1].first < 100 < len(text) - 100 < shifted[1].last
    assert changed[0] > 0.99 and 0 < short[0] < 1
    assert [(row[0], row[1] is None) for row in others] == [
        (0, True),
        (1, True),
        (1, False),
        (0, True),
        (0, True),
    ]


def test_splice_evaluation_handles_edge_cases_without_python_udfs(spark):
    rows = [(n * n - 50, make_random_text(n, n)) for n in range(100)]
    rows += [
        (2**62, "😀é" * 3 + "x"),
        (3, None),
        (None, "no id"),
        (None, None),
        (4, make_random_text(1, 60_000)),
    ]
    rows += [(5, "twice"), (5, "twice"), (5, "same id")]
    evaluation_df = evaluate_splice_edits(make_corpus_df(spark, rows))
    assert "Python" not in evaluation_df._jdf.queryExecution().executedPlan().toString()
    actual = evaluation_df.collect()
    assert sort_rows(row[:3] for row in actual) == sort_rows(
        (i, len(t), e) for i, t, e, _ in make_edited_rows(rows)
    )
    assert sort_rows(row.anchors for row in actual) == sort_rows(
        row.next_anchors for row in actual
    )


def test_single_document_splices_with_itself_and_empty_input_returns_no_rows(spark):
    assert (
        evaluate_splice_edits(make_corpus_df(spark, [(1, "abcde")])).first().edited
        == "abcab"
    )
    assert evaluate_splice_edits(make_corpus_df(spark, [])).count() == 0


def test_fingerprint_similarity_on_sample_corpus(spark, data_dir):
    actual = {
        row.doc_id: row
        for row in queries.fingerprint_likeness(spark, data_dir).collect()
    }
    expected = make_edited_rows(sample(data_dir, "documents", "doc_id", "text"))
    assert len(actual) == len(expected)
    fingerprint_by_text = {
        text: actual[doc_id].fingerprint for doc_id, text, _, _ in expected
    }

    def compute_jaccard(*fingerprints: str) -> float:
        a, b = (
            {entry.partition(":")[2] for entry in fingerprint.split(",")}
            for fingerprint in fingerprints
        )
        return len(a & b) / len(a | b)

    for doc_id, text, edited_text, next_text in expected:
        row = actual[doc_id]
        assert (row.n_chars, row.edited_sha256) == (
            len(text),
            hashlib.sha256(edited_text.encode()).hexdigest(),
        )
        assert row.fingerprint == fingerprint_by_text[text]
        assert row.near_edited == compute_jaccard(
            row.fingerprint, row.edited_fingerprint
        )
        assert row.near_next == compute_jaccard(
            row.fingerprint, fingerprint_by_text[next_text]
        )
    assert mean(row.near_edited > row.near_next for row in actual.values()) > 0.93
    assert sum(map(len, fingerprint_by_text.values())) < 0.8 * sum(
        map(len, fingerprint_by_text)
    )
