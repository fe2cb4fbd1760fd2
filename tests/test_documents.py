"""Tests for notes, event facts, embeddings and the vector store. Texts and replies are synthetic."""

import hashlib
import json
import math
import random
import uuid
from pathlib import Path

import pytest

from kerbwatch.jobs import documents as jobs
from kerbwatch.models.calls import Embedder, Model
from kerbwatch.models.word_hashing import word_count
from kerbwatch.operators import coverage, explain, notes, vector_store
from kerbwatch.plans.documents import model_embeddings
from kerbwatch.plans.documents_sql import MESSAGE_VECTORS
from tests.support import make_alert, assert_same_rows, make_df, collect_rows, values


def make_documents_df(spark, *texts):
    return make_df(
        spark,
        "event_documents",
        [(n, f"doc-{n}", text) for n, text in enumerate(texts)],
    )


def test_parses_id_and_title_from_front_matter(spark):
    cases = {
        "---\ndocument_id: id\ntitle: Fair\n---\n\n Body \n": ("id", "# Fair\n\nBody"),
        "---\r\ntitle: 'T'\r\ndocument_id:  \"a: b\" \r\n---\rA\r\nB": (
            "a: b",
            "# T\n\nA\nB",
        ),
        "---\ntitle: First\nsubtitle: No\n title: No\ntitle: Last\n---": (
            "note.v2",
            "# Last\n\n",
        ),
        "---\ntitle: First\ntitle:\ndocument_id: ''\n---\nBody": ("note.v2", "Body"),
        "---\ntitle: 'Odd\"\n---\nA --- B": ("note.v2", "# 'Odd\"\n\nA --- B"),
        "---\ntitle: A --- B\n---\nBody": ("note.v2", "# A\n\nB\n---\nBody"),
        "---\n---\n Body ": ("note.v2", "Body"),
        "---\ntitle: Unclosed\n": ("note.v2", "---\ntitle: Unclosed\n"),
        "\n---\ntitle: Late\n---\n": ("note.v2", "\n---\ntitle: Late\n---\n"),
        "-----": ("note.v2", "-----"),
        "": ("note.v2", ""),
    }
    parsed_df = notes.parse_notes(
        make_df(spark, "markdown_files", [("note.v2.md", c) for c in cases])
    )
    assert [tuple(row[1:]) for row in parsed_df.collect()] == list(cases.values())


def write_notes(notes_dir: Path, contents: dict[str, str]) -> str:
    for name, content in contents.items():
        (notes_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (notes_dir / name).write_text(content, newline="")
    return str(notes_dir)


def test_load_notes_overwrites_table_and_reports_failures(spark, tmp_path):
    target_path = str(tmp_path / "vectors")
    first_dir = write_notes(
        tmp_path / "first", {"a.md": "Fair", "b.md": "Gala", "c.md": "* * *"}
    )
    assert jobs.load_notes(spark, first_dir, target_path) == jobs.LoadReport(
        cleared=0, found=3, stored=2
    )
    assert values(jobs.failed_notes_table(spark, target_path).read(), "file_path") == [
        "c.md"
    ]

    second_dir = write_notes(tmp_path / "second", {"d.md": "Derby"})
    assert jobs.load_notes(spark, second_dir, target_path) == jobs.LoadReport(
        cleared=2, found=1, stored=1
    )
    assert values(jobs.note_table(spark, target_path).read(), "document_id") == ["d"]


def test_word_count_tokenizes_lowercased_text(spark):
    counts_df = make_documents_df(spark, "İstanbul ΟΔΟΣ a_b").select(
        word_count("document_text")
    )
    assert counts_df.first()[0] == 5


def test_extracts_event_facts_from_edge_case_texts(spark):
    texts = [
        "# Gala \n9:00 PM to 2:00 AM, 12:00 AM-12:30 PM and 1:00 PM; 950 or 12,400+ or 5,000",
        "No heading\n# Late\n13:00 PM to 2:00 PM, 09:00 AM - 1:00 PM, 1:00 pm to 2:00 pm, 1234,567",
        "# Huge\r\n99,999,999,999,999,999,999 between 11:05 AM and 11:05 AM, or 1,000",
    ]
    facts_df = notes.explode_ranges(
        notes.with_event_facts(make_documents_df(spark, *texts), "document_text")
    )
    assert values(
        facts_df, "message_id", "range_no", "event_name", "span.*", "attendance"
    ) == [
        (0, 1, "Gala ", 1260, 120, 12400),
        (0, 2, "Gala ", 0, 750, 12400),
        (1, 0, "doc-1", None, None, None),
        (2, 1, "Huge", 665, 665, None),
    ]


def test_word_hashing_counts_words_in_md5_buckets(spark):
    documents_df = make_documents_df(
        spark, "Café_café 7, 会場", "7!会場 CAFÉ café", "* * *", None
    )
    rows = collect_rows(
        explain.embed_messages(
            documents_df.withColumn("words", word_count("document_text"))
        )
    )

    expected = [0.0] * 1024
    for word, count in {"café": 2, "7": 1, "会場": 1}.items():
        expected[int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % 1024] = (
            count / math.sqrt(6)
        )
    assert rows[0]["embedding"] == rows[1]["embedding"] == pytest.approx(expected)
    assert [row["words"] for row in rows] == [4, 4, 0, 0]
    assert all(row["embedding"] is None and row["error"] for row in rows[2:])


def test_model_retries_failed_calls_and_deduplicates_inputs():
    calls = []

    def flaky_call(text):
        calls.append(text)
        if text == "never" or calls.count(text) < 2:
            raise TimeoutError("slow")
        return f" {text}\n"

    model = Model(flaky_call, attempts=3, retry_seconds=0, threads=2)
    assert model.outcomes([("a",), ("never",), ("a",), (None,)]) == [
        ("a", None),
        (None, "TimeoutError: slow"),
        ("a", None),
        (None, "no input"),
    ]
    assert sorted(calls) == ["a", "a", "never", "never", "never"]


def test_rerun_retries_only_failed_embeddings(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def make_embedder(vectors):
        def embed(text):
            (calls_dir / f"{text}-{uuid.uuid4()}").touch()
            return vectors[text]

        return Embedder(embed, tasks=2, dimensions=2)

    documents_df = make_documents_df(spark, "good", "raises", "short", "nan")
    target_path = str(tmp_path / "vectors")
    faulty_embedder = make_embedder(
        {"good": [1, 0], "short": [1], "nan": [1, math.nan]}
    )
    embeddings_df = jobs.record_embeddings(
        documents_df, target_path, faulty_embedder
    ).read()
    assert (
        values(embeddings_df.filter("error IS NULL"), "chunk") == ["good"]
        and embeddings_df.count() == 4
    )

    working_embedder = make_embedder(dict.fromkeys(["raises", "short", "nan"], (0, 1)))
    embeddings_df = jobs.record_embeddings(
        documents_df, target_path, working_embedder
    ).read()
    assert values(embeddings_df, "embedding", "error") == [([0, 1], None)] * 3 + [
        ([1, 0], None)
    ]
    assert (
        len(list(calls_dir.glob("good-*"))) == 1 and len(list(calls_dir.iterdir())) == 7
    )


def test_model_embeddings_include_every_message(spark, data_dir, sql):
    embeddings_df = model_embeddings(spark, data_dir)
    assert_same_rows(
        embeddings_df.filter("error IS NULL").drop("error"), sql(MESSAGE_VECTORS)
    )
    assert embeddings_df.count() == len(sql("SELECT 1 FROM event_documents"))


def test_vector_validation_reports_first_failed_check_per_row(spark):
    cases = [
        (None, None, None, "no_vector"),
        ("a", "text", [], "wrong_length"),
        ("a", "text", [math.nan] * 3, "wrong_length"),
        ("a", "text", [1, None], "not_finite"),
        ("a", "text", [0, math.nan], "not_finite"),
        ("a", "text", [-math.inf, 0], "not_finite"),
        (None, "text", [0, -0.0], "all_zero"),
        (None, None, [1, 0], "no_id"),
        ("a", None, [1, 0], "no_chunk"),
        ("", "", [0, -1e-30], "ok"),
    ]
    vectors_df = make_df(
        spark, "document_vectors", [(n, *case[:3]) for n, case in enumerate(cases)]
    )
    rows = values(
        vector_store.with_validation_finding(vectors_df, dimensions=2),
        "vector_id",
        "finding",
    )
    assert [finding for _, finding in rows] == [case[3] for case in cases]


def make_embedding_response(*embeddings) -> str:
    return json.dumps({"data": [{"embedding": embedding} for embedding in embeddings]})


def test_parse_replies_classifies_each_outcome(spark):
    cases = [
        (None, make_embedding_response([1]), "no_reply", None),
        (429, make_embedding_response([1]), "http_error", None),
        (200, None, "bad_json", None),
        (200, make_embedding_response([1])[:-1], "bad_json", None),
        (200, make_embedding_response([1]) + "x", "bad_json", None),
        (200, make_embedding_response(), "no_embedding", None),
        (200, '{"data": {"embedding": [1]}}', "no_embedding", None),
        (200, make_embedding_response("[1]"), "no_embedding", None),
        (200, make_embedding_response([1, "2"]), "no_embedding", None),
        (200, make_embedding_response([1, None]), "no_embedding", None),
        (200, make_embedding_response([[1]]), "no_embedding", None),
        (200, make_embedding_response([True]), "no_embedding", None),
        (200, make_embedding_response([]), "ok", []),
        (
            302,
            make_embedding_response([0, 0.5, 2**-20], "ignored"),
            "ok",
            [0, 0.5, 2**-20],
        ),
    ]
    replies_df = make_df(
        spark, "embedding_replies", [(n, 1, *case[:2]) for n, case in enumerate(cases)]
    )
    rows = values(
        vector_store.parse_replies(replies_df), "reply_id", "outcome", "embedding"
    )
    assert [row[1:] for row in rows] == [case[2:] for case in cases]


def test_merge_replies_upserts_documents_without_deleting(spark, root):
    stored_vectors = [
        (1, "a", "old a", [3, 4]),
        (2, "a", "bad a", [0, 0]),
        (3, "b", "old b", [1, 0]),
    ]
    table = jobs.rebuild_clean_vectors(
        make_df(spark, "document_vectors", stored_vectors), root, dimensions=2
    )
    assert values(jobs.rejected_vectors_table(spark, root).read(), "finding") == [
        "all_zero"
    ]

    documents = [
        (1, "a", "new a"),
        (2, "b", "newer b"),
        (3, "b", "newest b"),
        (4, "c", "c"),
    ]
    replies = [
        (1, 1, 502, None),
        (2, 3, 200, make_embedding_response([0, 2])),
        (3, 2, 200, make_embedding_response([9, 9])),
    ]
    replies += [
        (4, 4, 200, make_embedding_response([1, 0])),
        (5, 4, 200, make_embedding_response([0, 0])),
        (6, 99, 200, make_embedding_response([1, 1])),
    ]
    inputs = make_df(spark, "embedding_replies", replies), make_df(
        spark, "event_documents", documents
    )
    for expected_c_change in ("inserted", "replaced"):
        report = jobs.merge_replies(*inputs, root, dimensions=2)
        assert report.failed_replies == 2
        assert dict(report.changes.collect()) == {
            "b": "replaced",
            "c": expected_c_change,
        }
        assert values(table.read(), "chunk", "norm") == [
            ("c", 1),
            ("newest b", 2),
            ("old a", 5),
        ]


@pytest.mark.parametrize("block_rows", [100, 2])
def test_zone_mentions_use_case_insensitive_substring_matching(spark, block_rows):
    names = ["Quay", "quay", "Quay West", "y W", "Ørvé", "Orve", "", "Nowhere"]
    texts = ["At QUAY WEST, by the quay", "ørvé.", "", None]
    zones_df = make_df(
        spark, {"zone": "string"}, [(name,) for name in [*names, "Quay", None]]
    )
    mentions_df = coverage.zone_mentions(
        zones_df, make_documents_df(spark, *texts), block_rows
    )
    assert values(mentions_df, "message_id", "zone") == sorted(
        (n, name)
        for n in range(3)
        for name in names
        if name.lower() in texts[n].lower()
    )


def test_event_candidates_match_brute_force_search(spark):
    rng = random.Random(17)

    def format_time(hour):
        return f"{(hour + 11) % 12 + 1}:04 {'AM' if hour < 12 else 'PM'}"

    event_facts, texts = [], []
    for _ in range(40):
        zone, attendance = rng.choice(["Quay", "Quay", "Park"]), rng.choice(
            [None, 1000, 25000]
        )
        spans = [
            (rng.randrange(24), rng.randrange(24)) for _ in range(rng.randint(0, 3))
        ]
        hours = {
            (start + offset) % 24
            for start, end in spans
            for offset in range((end - start) % 24)
        }
        event_facts.append((zone, attendance, hours))
        ranges = "; ".join(
            f"{format_time(start)} to {format_time(end)}" for start, end in spans
        )
        texts.append(f"{zone.upper()}: {attendance or 0:,} guests; {ranges}")
    zone_hours = [
        (zone, hour) for zone in ("Quay", "Park", "Dock") for hour in range(24)
    ]
    surges = [
        make_alert(n, 12 * hour, zone=zone) for n, (zone, hour) in enumerate(zone_hours)
    ]

    candidates_df = coverage.event_candidates(
        make_df(spark, "surge_alerts", surges), make_documents_df(spark, *texts)
    )
    for row, (zone, hour) in zip(collect_rows(candidates_df), zone_hours, strict=True):
        ranked = sorted(
            (-(attendance or 0), n)
            for n, (event_zone, attendance, hours) in enumerate(event_facts)
            if event_zone == zone and hour in hours
        )
        assert row["candidates"] == len(ranked)
        assert row["document_id"] == (f"doc-{ranked[0][1]}" if ranked else None)
