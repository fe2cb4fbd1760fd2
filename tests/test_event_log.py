"""Tests for repeated publishing to an event log with active consumers. All events are synthetic."""

import json
import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from kerbwatch.operators import metrics, resends
from kerbwatch.session import staged
from kerbwatch.sources import event_log, kafka
from kerbwatch.sources.event_log import EventFiles, Subscription
from kerbwatch.sources.kafka import EventTopic, Publication
from kerbwatch.sources.schemas import EVENT, to_ddl
from kerbwatch.sources.tables import StreamTable
from kerbwatch.streaming.detection import count_arrivals, measure_windows
from kerbwatch.streaming.job import StreamJob
from kerbwatch.streaming.losses import Losses, count_losses
from tests.support import (
    timestamp_at,
    make_event,
    make_df,
    count_spark_jobs,
    collect_rows,
    make_event_series,
    values,
)


def make_consumer_job(spark, log: EventFiles, root: str) -> StreamJob:
    events, _ = kafka.decode(log.follow(spark, root))
    return count_arrivals(events, root).then(measure_windows(events, root))


def make_events_df(spark, ids: str):
    return make_df(
        spark, "ride_events", [make_event(event_id=event_id) for event_id in ids]
    )


def get_received_ids(spark, log: EventFiles, root: str) -> str:
    """Return the concatenated IDs of all events delivered to the consumer under ``root``."""
    table = StreamTable(spark, f"{root}/events", EVENT)
    events, _ = kafka.decode(log.follow(spark, root))
    StreamJob([table.writer(events, f"{root}/checkpoints/events")], table).catch_up()
    return "".join(values(table.read(), "event_id"))


def test_running_consumer_processes_extended_upload_without_duplicates(spark, root):
    initial = [
        *make_event_series([2, 3, 3]),
        make_event(timestamp_at(minutes=6)),
        make_event(timestamp_at(minutes=6)),
    ]
    late = [make_event(vehicle_id="late")]
    added = [make_event(timestamp_at(minutes=6)), *make_event_series([4, 1, 1], 3)]
    log = EventFiles(f"{root}/the log")
    job = make_consumer_job(spark, log, root)
    with job.running("200 milliseconds") as drain:
        assert log.publish(make_df(spark, "ride_events", initial)) == Publication(10, 0)
        drain()
        assert values(job.output.read(), "dropoff_count") == [2]
        extended_df = make_df(spark, "ride_events", added + late + initial)
        assert log.publish(extended_df) == Publication(18, 10)
        drain()
    expected = collect_rows(
        metrics.window_metrics(make_df(spark, "ride_events", initial + added))
    )[:-2]
    assert collect_rows(job.output.read()) == expected

    assert log.publish(extended_df) == Publication(18, 18)
    make_consumer_job(spark, log, root).catch_up()
    assert collect_rows(job.output.read()) == expected
    assert count_losses(spark, root) == Losses(late_dropoffs=1, repeated_records=10)


def test_read_order_follows_manifest_and_job_count_does_not_grow_with_slices(
    spark, root
):
    event_rows = [
        *make_event_series([5] * 24),
        make_event(timestamp_at(days=1), event_type="pickup"),
    ]
    random.Random(1).shuffle(event_rows)
    events = make_df(spark, "ride_events", event_rows)
    baseline_jobs = count_spark_jobs(
        spark, lambda: EventFiles(f"{root}/few").publish(events, slice_rows=1000)
    )
    sliced_log = EventFiles(f"{root}/many", options={"maxFilesPerTrigger": "4"})
    assert (
        count_spark_jobs(spark, lambda: sliced_log.publish(events, slice_rows=8))
        <= baseline_jobs
    )

    segments = sorted(Path(sliced_log.path).glob("*/segments/part-*"))
    assert len(segments) >= 16
    for age, segment in enumerate(segments):
        os.utime(segment, (10**9 - age, 10**9 - age))
    job = measure_windows(kafka.decode(sliced_log.follow(spark, root))[0], root)
    (query,) = job.catch_up()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) >= 4
    assert collect_rows(job.output.read()) == collect_rows(
        metrics.window_metrics(events)
    )


def test_each_consumer_receives_only_undelivered_records(spark, root):
    log = EventFiles(f"{root}/log")
    early_root = f"{root}/early"
    late_root = f"{root}/later"
    log.publish(make_events_df(spark, "aab"))
    log.follow(spark, early_root)
    log.publish(make_events_df(spark, "ac"))
    assert get_received_ids(spark, log, late_root) == "ac"
    log.publish(make_events_df(spark, ""))
    log.publish(make_events_df(spark, "aaabcd"))
    assert (
        get_received_ids(spark, log, early_root)
        == get_received_ids(spark, log, late_root)
        == "aaabcd"
    )
    with pytest.raises(ValueError, match="another log"):
        EventFiles(f"{root}/other").follow(spark, early_root)


@pytest.mark.parametrize(
    ("owner", "step"), [(event_log, "_manifest"), (Subscription, "renew")]
)
def test_interrupted_publish_can_be_retried(spark, root, monkeypatch, owner, step):
    log = EventFiles(f"{root}/log")
    log.follow(spark, root)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(owner, step, None)
        log.publish(make_events_df(spark, "ab"))
    log.publish(make_events_df(spark, "ab"))
    assert Subscription.of(spark, root).feed.edition() > 0
    assert get_received_ids(spark, log, root) == "ab"


def test_duplicate_records_are_numbered_in_bounded_bundles(spark):
    ledger, last_sent = spark.createDataFrame([], to_ddl(resends.LEDGER_SCHEMA)), {}
    for publication_no, copies in enumerate([7, 2, 11], start=1):
        records = spark.range(copies).selectExpr("binary('same') AS digest")
        bundles = staged(resends.bundle_records(records, ledger, bundle_copies=3))
        assert max(values(bundles, "copies")) <= 3
        expected = Counter(
            last_sent.get(copy_index, resends.NEVER_SENT)
            for copy_index in range(copies)
        )
        assert (
            Counter(values(resends.unbundle_records(bundles), "last_sent")) == expected
        )
        ledger = resends.update_ledger(bundles, publication_no)
        last_sent |= dict.fromkeys(range(copies), publication_no)


def test_heavily_duplicated_record_is_written_by_multiple_tasks(spark, root):
    skewed_df = make_events_df(spark, "a").selectExpr(
        "*", "explode(sequence(1, 30000))"
    )
    assert EventFiles(root).publish(skewed_df) == Publication(30_000, 0)
    rows_per_file = (
        spark.read.parquet(f"{root}/*/segments").groupBy("_metadata.file_name").count()
    )
    assert max(values(rows_per_file, "count")) < 15_000


def test_publish_leaves_no_shuffled_records_on_disk(spark, root):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    events = make_events_df(spark, "a").selectExpr(
        "*", "explode(sequence(1, 20000)) AS n"
    )
    events = events.selectExpr("* EXCEPT (event_id)", "md5(string(n)) AS event_id")
    existing_files = list_shuffle_files()
    log = EventFiles(f"{root}/log")
    assert log.publish(events) == Publication(20_000, 0)
    written_df = spark.read.parquet(f"{log.path}/*/segments").select("key", "value")
    assert collect_rows(written_df) == collect_rows(kafka.encode(events))
    assert (
        sum(file.stat().st_size for file in list_shuffle_files() - existing_files)
        < 50_000
    )


def test_topic_with_ledger_skips_already_published_records(spark, root, monkeypatch):
    topic = EventTopic("unused", ledger=root)
    sent_ids = []

    def fake_save(writer, **_options):
        sent_ids.extend(
            json.loads(row.value)["event_id"] for row in writer._df.collect()
        )

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    assert topic.publish(make_events_df(spark, "ab")) == Publication(2, 0)
    assert topic.publish(make_events_df(spark, "aabc")) == Publication(4, 2)
    assert "".join(sent_ids) == "abac"
