"""Tests for stored tables: atomic replacement, upserts and idempotent appends."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from kerbwatch.jobs.detection import MetricsStore, detect_in_catalog
from kerbwatch.operators import surges
from kerbwatch.operators.scoring import Detector
from kerbwatch.session import (
    checkpoint_reliably,
    get_scratch_root,
    scratch_scope,
    staged,
)
from kerbwatch.sources import catalog, tables
from kerbwatch.sources.tables import AppendLog, Table
from kerbwatch.sources.versions import VersionedFolder
from tests.support import timestamp_at, make_df, collect_rows, make_event_series, values

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}
KEY_TIME_SCHEMA = {"key": "string", "window_time": "timestamp"}


def read_key_values(table):
    return values(table.read(), "key", "value")


def test_failed_replace_preserves_existing_rows(spark, root):
    table = Table(spark, root, KEY_VALUE_SCHEMA)
    assert not table.exists() and read_key_values(table) == []
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    snapshot_df = table.read()

    with pytest.raises(SparkRuntimeException, match="halfway"):
        table.replace(
            spark.range(1).selectExpr("id AS key", "raise_error('halfway') AS value")
        )
    assert read_key_values(table) == [("a", 1)]

    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    assert read_key_values(table) == [("b", 2)]
    assert values(snapshot_df, "key") == ["a"]
    replaced_version, failed_version = (
        Path(folder).name for folder in table.versions.superseded()
    )
    assert (replaced_version, failed_version) == ("00000001-full", "00000002-full")


def test_latest_upsert_wins_before_and_after_compaction(spark, root, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_VERSIONS", 3)
    table = Table(spark, root, KEY_VALUE_SCHEMA, ["key"])
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1), (None, 1)]))
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 9), ("c", 9), (None, 9)]))
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [("a", 2)]),
        removed=make_df(spark, KEY_VALUE_SCHEMA, [("b", 1), ("c", 9)]),
    )
    assert read_key_values(table) == [(None, 9), ("a", 2)]

    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("b", 3)]))
    assert len(table.versions.live()) == 1
    assert read_key_values(table) == [(None, 9), ("a", 2), ("b", 3)]


def test_small_upserts_do_not_rewrite_base_or_list_versions(spark, root, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_VERSIONS", 3)
    table = Table(spark, root, KEY_VALUE_SCHEMA, ["key"])
    table.replace(spark.range(50_000).selectExpr("id AS key", "0 AS value"))
    base_version = table.versions.current()
    monkeypatch.delattr(VersionedFolder, "_begun")
    for n in range(1, 8):
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [("0", n)]),
            removed=make_df(spark, KEY_VALUE_SCHEMA, [(str(n), 0)]),
        )
        assert (
            table.versions.current() == base_version and len(table.versions.live()) <= 3
        )
    assert values(table.read().filter("key < 9"), "key", "value") == [
        ("0", 7),
        ("8", 0),
    ]


def test_upsert_requires_key_columns(spark, root):
    with pytest.raises(ValueError, match="no keys"):
        Table(spark, root, KEY_VALUE_SCHEMA).upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [])
        )


def test_append_log_skips_existing_keys_and_prunes_partitions(spark, root):
    log = AppendLog(spark, root, KEY_TIME_SCHEMA, ["key"], period_days=1)
    log.append_unseen(
        make_df(
            spark,
            KEY_TIME_SCHEMA,
            [("a", timestamp_at(days=0)), ("b", timestamp_at(days=5))],
        )
    )
    batch_df = make_df(
        spark,
        KEY_TIME_SCHEMA,
        [("a", timestamp_at(days=0)), ("c", timestamp_at(days=9))],
    )
    assert len(log.read_around(batch_df).inputFiles()) == 1
    for _ in range(2):
        log.append_unseen(batch_df)
        assert values(log.read(), "key") == ["a", "b", "c"]


def test_declare_preserves_rows_and_rejects_conflicting_table(spark, root):
    log = AppendLog(spark, f"{root}/log", KEY_TIME_SCHEMA, ["key"])
    log.declare()
    assert log.read().isEmpty()
    log.append_unseen(make_df(spark, KEY_TIME_SCHEMA, [("a", timestamp_at())]))
    log.declare()
    assert values(log.read(), "key") == ["a"]
    with pytest.raises(ValueError, match="another table"):
        AppendLog(spark, log.path, KEY_VALUE_SCHEMA, ["key"]).declare()
    with pytest.raises(ValueError, match="another table"):
        Table(spark, log.path, KEY_TIME_SCHEMA).replace(log.read())


def test_catalog_detection_is_idempotent_and_incremental(spark, root):
    events_df = make_df(spark, "ride_events", make_event_series([3, 3, 9]))
    for _ in range(2):
        table_name = detect_in_catalog(
            events_df, "once_", f"{root}/it's here", Detector(min_history=2)
        )
        assert values(spark.table(table_name), "dropoff_count") == [9]
        assert spark.table("once_ride_events").count() == 15
    extended_df = make_df(spark, "ride_events", make_event_series([3, 3, 9, 3, 90]))
    detect_in_catalog(
        extended_df, "once_", f"{root}/it's here", Detector(min_history=2)
    )
    assert values(spark.table(table_name), "dropoff_count") == [9, 90]


def test_catalog_surges_are_recomputed_on_late_events(spark, root):
    detector = Detector(min_history=2)
    events = make_event_series([3, 3, 90, 3])
    for batch in (
        events[:11],
        events[:50],
        events[40:],
        make_event_series([80], vehicle_id="late"),
    ):
        table_name = detect_in_catalog(
            make_df(spark, "ride_events", batch), "revised_", root, detector
        )
        expected_df = surges.detect(spark.table("revised_ride_events"), detector)
        assert collect_rows(spark.table(table_name)) == collect_rows(expected_df)
        if batch == events[40:]:
            assert values(spark.table(table_name), "dropoff_count") == [90]
    assert spark.table(table_name).isEmpty()


def test_catalog_events_are_counted_once_across_retries_and_direct_inserts(
    spark, root, monkeypatch
):
    detector = Detector(min_history=2)
    events = make_event_series([3, 3, 9, 3, 90])
    loads = []
    original_apply_load = MetricsStore.apply_load

    def fail_after_second_load(store, events_df, load_no):
        loads.append((load_no, events_df.count()))
        original_apply_load(store, events_df, load_no)
        if len(loads) == 2:
            raise OSError("stopped before the load was marked as done")

    def run_detection(batch):
        return detect_in_catalog(
            make_df(spark, "ride_events", batch), "tallied_", root, detector
        )

    monkeypatch.setattr(MetricsStore, "apply_load", fail_after_second_load)
    run_detection(events[:10])
    with pytest.raises(StreamingQueryException, match="stopped before"):
        run_detection(events[:30])
    catalog.insert_into(
        make_df(spark, "ride_events", events[30:]), "tallied_ride_events"
    )
    assert values(spark.table(run_detection([])), "dropoff_count") == [9, 90]
    assert loads == [(0, 10), (1, 20), (1, 20), (2, 78)]


def test_empty_catalog_has_no_surges(spark, root):
    assert spark.table(
        detect_in_catalog(make_df(spark, "ride_events", []), "none_", root)
    ).isEmpty()


def test_rejects_table_name_registered_at_another_location(spark, root):
    AppendLog(
        spark, f"{root}/50% it's", KEY_TIME_SCHEMA, ["key"], name="contested"
    ).declare()
    with pytest.raises(ValueError, match="another table"):
        AppendLog(
            spark, f"{root}/other", KEY_TIME_SCHEMA, ["key"], name="contested"
        ).declare()
    with pytest.raises(ValueError, match="another table"):
        catalog.replace_table_as(spark.range(1), "contested", f"{root}/other")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    scratch_dir = Path(get_scratch_root(spark).removeprefix("file:"))
    unscoped_df = staged(spark.range(2))
    initial_paths = set(scratch_dir.glob("staged-*"))
    with pytest.raises(OSError), scratch_scope():
        outer_df = checkpoint_reliably(spark.range(3))
        with scratch_scope():
            staged(outer_df)
        assert (
            outer_df.count() == 3
            and len(set(scratch_dir.glob("staged-*")) - initial_paths) == 1
        )
        raise OSError
    assert (
        set(scratch_dir.glob("staged-*")) == initial_paths and unscoped_df.count() == 2
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
