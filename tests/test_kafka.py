"""Tests for event topic records. The Kafka connector and Avro codec are optional Spark packages."""

import json

import pytest
from pyspark.sql.functions import from_json, lit, spark_partition_id, to_json
from kerbwatch.operators import metrics
from kerbwatch.operators.slices import slice_by_event_time
from kerbwatch.sources import kafka
from kerbwatch.sources.event_log import EventFiles
from kerbwatch.sources.schemas import EVENT, to_ddl
from kerbwatch.streaming.detection import measure_windows
from tests.support import timestamp_at, make_event, make_df, collect_rows, values


def test_json_records_are_keyed_by_rider_and_round_trip(spark):
    # The email address and the corrupt record are synthetic test data.
    events = make_df(
        spark,
        "ride_events",
        [make_event(), make_event(timestamp_at(days=1), rider_email="é@example.test")],
    )
    corrupt_df = spark.sql("SELECT binary('k') AS key, binary('{cut') AS value")
    records = kafka.encode(events)
    assert values(records, "string(key)") == ["rider@example.test", "é@example.test"]
    decoded_df, rejected_df = kafka.decode(records.union(corrupt_df))
    assert collect_rows(decoded_df) == collect_rows(events.drop("published_ts"))
    assert values(rejected_df, "key", "value", "reject_reason") == [
        (b"k", b"{cut", "malformed")
    ]


def test_schema_registry_header_is_magic_byte_and_schema_id(spark):
    framed_df = spark.range(1).select(
        kafka.add_header(lit(b"\x00\xff"), 258).alias("value")
    )
    assert tuple(framed_df.select("value", kafka.strip_header("value")).first()) == (
        b"\x00\x00\x00\x01\x02\x00\xff",
        b"\x00\xff",
    )


def test_decodes_only_records_with_expected_schema_id(spark, monkeypatch):
    # Stub the optional Avro codec with JSON. The corrupt records are synthetic test data.
    monkeypatch.setattr(
        kafka, "to_avro", lambda event, _: to_json(event).cast("binary")
    )
    monkeypatch.setattr(
        kafka,
        "from_avro",
        lambda record, *_: from_json(record.cast("string"), to_ddl(EVENT)),
    )
    events = make_df(spark, "ride_events", [make_event()])
    malformed_sql = "explode(array(X'', X'0000', X'0100000007', X'0000000007FF', NULL))"
    corrupt_df = spark.sql(f"SELECT binary('k') AS key, {malformed_sql} AS value")
    records = kafka.encode(events, 7).union(kafka.encode(events, 8)).union(corrupt_df)
    decoded_df, rejected_df = kafka.decode(records, 7)
    assert sorted(values(rejected_df, "reject_reason")) == [
        *["malformed"] * 5,
        "other_schema",
    ]
    assert (
        collect_rows(decoded_df)
        == collect_rows(kafka.decode(rejected_df, 8)[0])
        == collect_rows(events.drop("published_ts"))
    )
    with pytest.raises(ValueError, match="id of a schema"):
        kafka.encode(events, 2**32)


def make_events_by_rider(spark):
    """Build an hour of events for two riders with one spike, ordered by rider as in a table."""
    seconds = [*range(0, 3600, 50), *[1800] * 60]
    event_rows = [
        make_event(timestamp_at(seconds=n), rider_email=rider)
        for rider in "ab"
        for n in seconds
    ]
    return make_df(
        spark,
        "ride_events",
        [*event_rows, make_event(timestamp_at(hours=2), event_type="pickup")],
    )


def test_published_log_is_consumed_in_micro_batches_without_late_rows(spark, root):
    events = make_events_by_rider(spark)
    log = EventFiles(f"{root}/log", options={"maxFilesPerTrigger": "1"})
    log.publish(events.limit(3))
    for allowed_batch_counts in (range(5, 20), [0]):
        log.publish(events, slice_rows=70)
        job = measure_windows(kafka.decode(log.follow(spark, root))[0], root)
        (query,) = job.catch_up()
        assert (
            sum(progress.numInputRows > 0 for progress in query.recentProgress)
            in allowed_batch_counts
        )
        assert collect_rows(job.output.read()) == collect_rows(
            metrics.window_metrics(events)
        )


def test_skewed_minute_is_partitioned_by_rider_across_tasks(spark):
    slices = list(
        slice_by_event_time(
            kafka.encode_with_metadata(make_events_by_rider(spark)), task_rows=10
        )
    )
    assert [
        (slice_df.count(), slice_df.rdd.getNumPartitions()) for slice_df in slices
    ] == [(72, 1), (124, 13), (69, 1)]
    assert slices[1].select("key", spark_partition_id()).distinct().count() == 2
