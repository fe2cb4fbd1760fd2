"""Test the compression-based toxicity classifier on synthetic text with injected insults."""

import math
import random
import re
import zlib

import pytest

from kerbwatch.llm import queries, toxicity
from kerbwatch.llm.toxicity import drop_toxic, score_toxicity, train_model
from tests.llm.support import (
    sort_rows,
    make_corpus_df,
    edited,
    make_random_text,
    sample,
)

INSULTS = ["nitwit", "buffoon", "dimwit", "blockhead"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed: int, n_words: int = 150) -> str:
    rng = random.Random(seed)
    words = make_random_text(seed, n_words).split()
    for index in rng.sample(range(n_words), n_words // 40):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (
            n,
            (
                make_toxic_text(n)
                if n % 4 == 0
                else make_random_text(n, 150) + " kindest regards"
            ),
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    # The model must not learn that benign words shared by these near-duplicates are toxic.
    rows += [
        (n, edited(make_toxic_text(0) + " wheelbarrow", n, 1)) for n in range(400, 430)
    ]
    labels += [(n, 1) for n in range(400, 430)]
    rows += [(430, None), (None, "no id"), rows[0]]
    labels += [(430, 0), (None, 1), (1, None), (2, 7), (0, 0), (0, 1), (999, 1)]
    return make_corpus_df(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return train_model(*examples)


def test_class_dictionaries_contain_discriminative_words(model):
    assert all(insult.encode() in model.toxic for insult in INSULTS)
    assert b"regards" in model.ordinary
    assert b"wheelbarrow" not in model.toxic


def test_classifies_unseen_and_edge_case_texts(spark, model):
    clean = [(n, make_random_text(n, 150)) for n in range(1000, 1050)]
    clean += [
        (1, None),
        (2, ""),
        (None, "😀"),
        (3, make_random_text(7, 100_000)),
        (4, "\0\1" * 500),
        clean[0],
    ]
    toxic = [(n, make_toxic_text(n)) for n in range(2000, 2050)]
    toxic += [
        (None, make_toxic_text(5).upper()),
        (6, make_random_text(8, 20_000) + " you nitwit, you buffoon!" * 20),
    ]
    docs = make_corpus_df(spark, clean + toxic)
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert sort_rows(filtered_df) == sort_rows(make_corpus_df(spark, clean))
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(clean + toxic) and all(
        0 <= row.score <= 1 for row in scores
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(examples):
    docs, labels = examples
    small_model = train_model(docs, labels, max_rows=60)
    assert small_model == train_model(
        docs.repartition(5), labels.repartition(2), max_rows=60
    )
    assert train_model(docs, labels, max_bytes=100).toxic == b""


def test_very_long_example_does_not_exhaust_class_sample_budget(spark, examples):
    first_sampled_id = (
        spark.range(1000, 9000).selectExpr("min_by(id, xxhash64(id))").first()[0]
    )
    long_text = (
        (make_toxic_text(1) * 9000).encode()[: (8 << 20) - 99].decode(errors="ignore")
    )
    docs = examples[0].union(make_corpus_df(spark, [(first_sampled_id, long_text)]))
    labels = examples[1].union(
        spark.createDataFrame([(first_sampled_id, 1)], LABEL_SCHEMA)
    )
    unseen_df = make_corpus_df(
        spark, [(n, make_toxic_text(n)) for n in range(2000, 2050)]
    )
    assert drop_toxic(unseen_df, train_model(docs, labels)).isEmpty()


def test_scores_match_sliding_window_reference(spark, model):
    compress_clean, compress_toxic = map(
        toxicity._CompressionGainScorer._compressor, (model.ordinary, model.toxic)
    )

    def compute_reference_score(text: str) -> float:
        data = re.sub(r"[^a-z0-9\x80-\U0010ffff]", " ", f" {text.lower()} ").encode()
        windows = [
            data[offset : offset + 256] + bytes(32)
            for offset in range(0, max(len(data) - 16, 1), 240)
        ]
        gains = [
            len(compress_clean(window)) - len(compress_toxic(window))
            for window in windows
        ]
        toxic_gains, clean_gains = (
            [g * sign * (g * sign >= model.threshold) for g in gains]
            for sign in (1, -1)
        )
        peak_gain = max(
            sum(toxic_gains[start : start + 8]) for start in range(len(toxic_gains))
        )
        densities = (
            sum(toxic_gains) / (len(data) + 256),
            peak_gain / 2048,
            sum(clean_gains) / (len(data) + 256),
        )
        features = [*(math.sqrt(1024 * density) for density in densities), 1]
        return 1 / (1 + math.exp(-math.sumprod(features, model.weights)))

    texts = [
        "",
        "Kindest regards!",
        make_random_text(1, 900),
        make_toxic_text(2),
        make_toxic_text(3, 2000).upper(),
    ]
    actual = sorted(
        score_toxicity(make_corpus_df(spark, enumerate(texts)), model).collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        list(map(compute_reference_score, texts))
    )


def test_held_out_labels_do_not_leak_into_training(spark, examples, root):
    docs, labels = examples
    flipped_labels = labels.selectExpr(
        "doc_id", "abs(toxic - int(crc32(string(doc_id)) % 5 = 0)) toxic"
    )
    for name, df in (("true", labels), ("flipped", flipped_labels)):
        df.write.parquet(f"{root}/{name}/labels.parquet")
    base_model, flipped_model = (
        queries.train_toxicity_model(docs, f"{root}/{name}")
        for name in ("true", "flipped")
    )
    assert base_model == flipped_model


def test_flags_no_documents_when_a_training_class_is_missing(spark, caplog):
    docs = make_corpus_df(spark, [(1, make_toxic_text(1))])
    for labels in ([], [(1, 1)]):
        untrained_model = train_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
        assert drop_toxic(docs, untrained_model).count() == 1
    assert score_toxicity(make_corpus_df(spark, []), untrained_model).count() == 0
    assert "will score alike" in caplog.text


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    labels = {
        i: toxic
        for i, toxic in sample(data_dir, "labels", "doc_id", "toxic")
        if toxic is not None
    }
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.02 * outcomes.count((0, 0))
