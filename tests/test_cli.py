"""End-to-end CLI tests, from input files to actions. All records and notes are synthetic."""

import json

import pytest

from kerbwatch.cli import main, named_queries
from tests.support import Inbox, make_alert, make_event_series, values


@pytest.fixture
def run(spark, capsys):
    """Run a command in the shared session, and return its exit code and output."""
    return lambda *args: (main([str(arg) for arg in args]), capsys.readouterr().out)


@pytest.fixture
def fleet(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    Inbox(spark, data_dir, "ride_events").deliver(
        make_event_series([2, 4, 2, 4, 45, 1, 1])
    )
    Inbox(spark, data_dir, "swap_crews").deliver([("c1", "Quay", True)])
    Inbox(spark, data_dir, "surge_alerts").deliver([make_alert(1), make_alert(2)])
    Inbox(spark, data_dir, "event_documents").deliver(
        [(1, "fair", "A fair without times")]
    )
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "gala.md").write_text(
        "---\ntitle: Gala\n---\nQuay, 9:00 PM to 2:00 AM"
    )
    return tmp_path


def test_exported_events_and_notes_produce_an_action(spark, run, fleet):
    assert run("export", fleet / "data", fleet / "export")[0] == 0
    publish_result = run("publish", fleet / "export", fleet / "events")
    assert publish_result == (0, "59 lines: 59 published, 0 failed\n")

    args = ["--events", fleet / "events", "--min-history", 4]
    assert run("detect", fleet / "data", fleet / "surges", *args)[1].startswith(
        "1 surges"
    )
    args += ["--notes", fleet / "notes"]
    assert run("backfill", fleet / "data", fleet / "out", *args)[0] == 0
    actions_df = spark.read.parquet(str(fleet / "out" / "actions"))
    assert values(actions_df, "crew_ids", "move_tasks_suppressed") == [(["c1"], True)]


def test_watch_uploads_searches_loaded_notes(spark, run, fleet, caplog):
    run("export", fleet / "data", fleet / "export")
    (fleet / "export" / "bad.jsonl").write_text("{cut")
    load_result = run("load-notes", fleet / "notes", fleet / "vectors")
    assert load_result == (0, "0 cleared, 1 found, 1 stored, 0 failed\n")
    args = [
        "--uploads",
        fleet / "export",
        "--vectors",
        fleet / "vectors",
        "--min-history",
        4,
    ]
    assert run("watch", fleet / "data", fleet / "out", *args, "--once")[0] == 0
    assert values(
        spark.read.parquet(str(fleet / "out" / "actions")), "event_driven"
    ) == [True]
    rejected_df = spark.read.parquet(str(fleet / "out" / "rejected_records"))
    assert values(rejected_df, "key", "value") == [(b"bad.jsonl", b"{cut")]
    assert "1 rejected records" in caplog.text


def test_watch_consumes_published_log(spark, run, fleet):
    run("export", fleet / "data", fleet / "export")
    assert (
        run("publish", fleet / "export", fleet / "events", "--log", fleet / "log")[0]
        == 0
    )
    args = ["--log", fleet / "log", "--min-history", 4, "--table-prefix", "watched_"]
    assert run("watch", fleet / "data", fleet / "out", *args, "--once")[0] == 0
    assert values(spark.table("watched_ops_actions"), "dropoff_count") == [45]


def test_builds_extends_and_searches_vector_index(spark, run, fleet, caplog):
    data_dir = fleet / "data"
    unit_x = [1.0] + [0.0] * 1023
    unit_y = [0.0, 1.0] + [0.0] * 1022
    stored_vectors = [
        (5, None, None, unit_x),
        (6, None, None, unit_y),
        (7, None, None, [1.0]),
    ]
    replies = [
        (1, 1, 200, json.dumps({"data": [{"embedding": unit_x}]})),
        (2, 1, 429, None),
    ]
    Inbox(spark, str(data_dir), "document_vectors").deliver(stored_vectors)
    Inbox(spark, str(data_dir), "embedding_replies").deliver(replies)
    Inbox(spark, str(data_dir), "question_vectors").deliver([(1, unit_x)])
    assert "leaving out 1 unusable" in run("build-index", data_dir, fleet / "out")[1]
    assert run("stream", "replies", data_dir, fleet / "out", "--once")[0] == 0
    assert "1 failed replies" in caplog.text
    assert run("search", data_dir, fleet / "out", "--output", fleet / "hits")[0] == 0
    hits = values(
        spark.read.parquet(str(fleet / "hits")), "hit_rank", "source", "entry_id"
    )
    assert hits == [(1, "stored", 5), (2, "added", 1), (3, "stored", 6)]


def test_cutover_from_backfill_to_streaming_detector(spark, run, fleet, caplog):
    args = [
        "2025-03-08T00:20:00.010",
        "--min-history",
        4,
        "--table-prefix",
        "handed_",
        "--once",
    ]
    assert run("hand-over", fleet / "data", fleet / "out", *args)[0] == 0
    assert values(spark.table("handed_zone_anomalies"), "dropoff_count") == [45]
    assert "left out" not in caplog.text


def test_compresses_and_searches_vector_store(spark, run, fleet):
    data_dir = fleet / "data"
    unit_x = [1.0] + [0.0] * 1023
    Inbox(spark, str(data_dir), "document_vectors").deliver([(5, "d", "East", unit_x)])
    Inbox(spark, str(data_dir), "question_vectors").deliver([(1, unit_x)])
    assert run("compress", data_dir, fleet / "store", "--extend")[1].startswith(
        "1 vectors, "
    )
    assert "|East" in run("search-codes", data_dir, fleet / "store")[1].replace(" ", "")


def test_resolves_models_by_module_and_attribute(run, fleet):
    paths = [fleet / "data", fleet / "out"]
    module_name = "kerbwatch.models.offline"
    explain_result = run("explain", *paths, "--writer", f"{module_name}:QUOTING_WRITER")
    assert explain_result[1].startswith("2 explained")
    assert run("dispatch", *paths, "--agent", f"{module_name}:RULE_AGENT")[
        1
    ].startswith("1 answered")


@pytest.mark.parametrize("job", ["outbox", "index", "incidents"])
def test_runs_streaming_job_by_name(run, fleet, job):
    assert run("stream", job, fleet / "data", fleet / "out", "--once")[1].startswith(
        "1 rows"
    )


def test_failures_exit_nonzero_and_dry_run_writes_nothing(run, tmp_path):
    upload_path = tmp_path / "upload.jsonl"
    target_path = tmp_path / "events"
    assert run("publish", upload_path, target_path)[0] == 1
    assert run("detect", tmp_path, tmp_path / "surges", "--events", target_path)[0] == 1
    upload_path.write_text('{"event_id": "E1"}\n')
    assert run("publish", upload_path, target_path, "--dry-run")[0] == 0
    assert not target_path.exists()
    assert run("publish", upload_path, target_path) == (
        1,
        "1 lines: 0 published, 1 failed\n",
    )


def test_runs_predefined_query_by_name(spark, run, fleet):
    assert all(query.__doc__ for query in named_queries().values())
    assert (
        run("query", "dispatch_policy", fleet / "data", "--output", fleet / "policy")[0]
        == 0
    )
    assert values(spark.read.parquet(str(fleet / "policy")), "crews_needed") == [3, 3]
