"""Test streaming jobs over multiple batches of synthetic input, restarting after each batch."""

import json
import os
import random
import time
from itertools import batched
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from kerbwatch.jobs.backfill import Dispatcher, backfill
from kerbwatch.jobs.documents import failed_messages_table, index_messages
from kerbwatch.jobs.explanations import Explainer, text_table
from kerbwatch.jobs.indexing import MESSAGE_ENTRY_SCHEMA, StoredIndex
from kerbwatch.models.calls import Embedder, Model
from kerbwatch.models.offline import RULE_AGENT
from kerbwatch.models.word_hashing import WORD_HASHING, word_hashing
from kerbwatch.operators import alerts as alert_rules
from kerbwatch.operators import metrics, seasonal, surges
from kerbwatch.operators.scoring import Detector
from kerbwatch.session import get_scratch_root
from kerbwatch.sources.folders import FILE_AGE_SETTING
from kerbwatch.sources.schemas import (
    DECOMPOSED_WINDOW,
    ENRICHED_SURGE,
    EVENT,
    WINDOW_KEY,
)
from kerbwatch.sources.tables import AppendLog, Table
from kerbwatch.streaming import detection, dispatching, documents, events
from kerbwatch.streaming.job import STATE_SETTINGS
from kerbwatch.streaming.losses import LossCounter, count_losses
from tests.support import (
    GALA_DOCUMENT,
    MILLISECOND,
    Inbox,
    make_alert,
    assert_same_rows,
    timestamp_at,
    call,
    crash_after,
    make_event,
    make_df,
    collect_rows,
    make_event_series,
    values,
    wait_until,
    window_time,
)


def feed(inbox: Inbox, batches, build_job):
    """Process each batch with a new job to simulate a restart, and return the final output."""
    for batch in batches:
        job = build_job(inbox.deliver(batch).stream())
        job.catch_up()
    return job.output.read()


def test_ingest_routes_lines_to_events_or_quarantine(spark, root):
    valid_line = json.dumps(
        {name: make_event()[name] for name in EVENT} | {"event_ts": 5}
    )
    batches = [
        [(1, "a", valid_line), (2, "a", " ")],
        [(3, "b", valid_line[:9]), (4, "b", valid_line)],
    ]
    inbox = Inbox(spark, root, "ride_event_lines")
    assert values(
        feed(inbox, batches, lambda s: events.ingest(s, root)), "line_id"
    ) == [1, 4]
    assert values(spark.read.parquet(f"{root}/quarantine"), "line_id") == [3]


def test_deduplication_handles_late_duplicates_and_crash_recovery(
    spark, root, monkeypatch
):
    inbox = Inbox(spark, root, "ride_events").deliver(
        [make_event(), make_event(), make_event(zone="quay")]
    )
    crash_after(
        monkeypatch, AppendLog, "append", events.deduplicate(inbox.stream(), root)
    )
    batches = [
        [make_event(timestamp_at(days=400))],
        [
            make_event(published_ts=timestamp_at(days=401)),
            make_event(timestamp_at(days=-9)),
        ],
    ]
    deduplicated_df = feed(
        inbox, batches, lambda stream: events.deduplicate(stream, root)
    )
    assert collect_rows(deduplicated_df) == collect_rows(
        inbox.read().drop("published_ts").distinct()
    )
    assert deduplicated_df.count() == 4


def test_late_event_does_not_overwrite_vehicle_state(spark, root):
    batches = [
        [
            make_event(timestamp_at(hours=2), event_type="pickup"),
            make_event(vehicle_id="V2", event_type="pickup"),
        ],
        [
            make_event(timestamp_at(hours=1)),
            make_event(vehicle_id="V2", battery_level=29),
            make_event(vehicle_id=""),
        ],
        [
            make_event(timestamp_at(hours=3), event_type="reserve"),
            make_event(vehicle_id="V2", battery_level=30),
        ],
    ]
    inbox = Inbox(spark, root, "ride_events")
    states_df = feed(inbox, batches, lambda stream: events.track_vehicles(stream, root))
    assert values(states_df, "vehicle_id", "event_ts", "is_parked", "needs_swap") == [
        ("V1", timestamp_at(hours=2), False, False),
        ("V2", timestamp_at(), True, True),
    ]


def make_window_count_job(stream, root):
    return detection.count_arrivals(stream, root).then(
        detection.measure_windows(stream, root)
    )


def test_stream_reads_file_with_old_modification_time(spark, root):
    inbox = Inbox(spark, root, "agent_calls").deliver([call(1, None)])
    dispatching.log_agent_actions(inbox.stream(), root).catch_up()
    month_ago = time.time() - 30 * 86_400
    os.utime(
        inbox.deliver([call(2, None)]).folder / "1.parquet", (month_ago, month_ago)
    )
    job = dispatching.log_agent_actions(inbox.stream(), root)
    job.catch_up()
    assert values(job.output.read(), "call_id") == [1, 2]


def test_stream_skips_files_older_than_max_file_age(spark, root, request):
    spark.conf.set(FILE_AGE_SETTING, "20d")
    request.addfinalizer(lambda: spark.conf.unset(FILE_AGE_SETTING))
    inbox = Inbox(spark, root, "agent_calls")
    for file_index, age_days in enumerate([0, 30, 10]):
        mtime = time.time() - age_days * 86_400
        os.utime(
            inbox.deliver([call(age_days, None)]).folder / f"{file_index}.parquet",
            (mtime, mtime),
        )
        job = dispatching.log_agent_actions(inbox.stream(), root)
        job.catch_up()
    assert values(job.output.read(), "call_id") == [0, 10]


def test_high_volume_window_keeps_one_rocksdb_state_row_per_shard(spark, root):
    inbox = Inbox(spark, root, "ride_events").deliver(make_event_series([500]))
    (query,) = detection.measure_windows(inbox.stream(), root).catch_up()
    state_operators = query.lastProgress.stateOperators
    assert sum(op.numRowsTotal for op in state_operators) == detection.VEHICLE_SHARDS
    assert all("rocksdbSstFileSize" in op.customMetrics for op in state_operators)
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_any_event_type_advances_watermark_and_late_rows_are_dropped(spark, root):
    inbox = Inbox(spark, root, "ride_events")
    close_ts = timestamp_at(minutes=5, seconds=5)

    def process_batch(*records):
        job = make_window_count_job(inbox.deliver(records).stream(), root)
        job.catch_up()
        dropped_count = count_losses(spark, root).late_dropoffs
        return (
            values(job.output.read(), "dropoff_count", "unique_vehicles"),
            dropped_count,
        )

    assert process_batch(
        make_event(), make_event(close_ts - MILLISECOND, event_type="pickup")
    ) == ([], 0)
    assert process_batch(make_event(), make_event(close_ts, event_type="pickup")) == (
        [(2, 1)],
        0,
    )
    assert process_batch(make_event(vehicle_id="late")) == ([(2, 1)], 1)

    queries = make_window_count_job(inbox.stream(), root).start("200 milliseconds")
    try:
        inbox.deliver([make_event(vehicle_id="late")] * 5)
        wait_until(lambda: count_losses(spark, root).late_dropoffs == 6, queries)
    finally:
        for query in queries:
            query.stop()


def test_running_totals_of_late_rows_read_each_file_once(spark, root):
    inbox = Inbox(spark, root, "ride_events")
    counter = LossCounter(spark, root)
    totals = []
    for batch in (
        make_event_series([2, 3, 1]),
        make_event_series([4, 1, 1, 1, 1]),
        make_event_series([0, 0, 2, 1]),
    ):
        make_window_count_job(inbox.deliver(batch).stream(), root).catch_up()
        totals.append(counter.count().late_dropoffs)
    assert totals == [0, 4, 6] and counter.count() == count_losses(spark, root)
    assert values(detection.late_dropoffs(spark, root), "dropped") == [2, 4]
    assert all(
        counter.tails[name].fresh().isEmpty() for name in ("arrivals", "windows")
    )


@pytest.mark.parametrize(
    "detector",
    [
        Detector(min_history=3, max_history=6, confidence=90),
        Detector(min_history=4, max_history=7, confidence=90, autoregressive=True),
    ],
    ids=["mean", "autoregressive"],
)
def test_streaming_surge_detection_matches_batch(spark, root, detector):
    rng = random.Random(29)
    records = [
        event
        for zone in ("Quay", "Park", "")
        for event in make_event_series(
            [rng.choice([0, 1, 2, 3, 12]) for _ in range(60)], zone=zone
        )
    ]
    records = sorted(records, key=lambda event: event["event_ts"]) + [
        make_event(timestamp_at(days=1), event_type="pickup")
    ]
    inbox = Inbox(spark, root, "ride_events")
    surges_df = feed(
        inbox,
        batched(records, 251),
        lambda s: detection.detect_surges(s, root, detector),
    )
    expected = collect_rows(surges.detect(inbox.read(), detector))
    assert len(expected) > 5
    assert collect_rows(surges_df) == expected


def test_streaming_seasonal_detection_matches_batch(spark, root):
    rng = random.Random(37)
    detector = Detector(3600, 8, 72, 99, seasonal=True)
    zone_hours = [
        (zone, hour) for zone in ("Quay", "Park") for hour in range(7, 24 * 6 + 3)
    ]
    records = [
        event
        for zone, hour in zone_hours
        if zone == "Quay" or hour // 24 not in (2, 6) and 9 < hour % 24 < 15
        for event in make_event_series(
            [rng.choice([0, 1, 2, 3] * 9 + [25])], 12 * hour, zone=zone
        )
    ]
    records.append(
        make_event(
            timestamp_at(days=6, hours=9, seconds=5), zone="Pier", event_type="pickup"
        )
    )
    records.sort(key=lambda event: event["event_ts"])
    inbox = Inbox(spark, root, "ride_events")
    batches = batched(records, len(records) // 3 + 1)
    surges_df = feed(
        inbox, batches, lambda stream: detection.detect_surges(stream, root, detector)
    )
    assert_same_rows(surges_df, collect_rows(surges.detect(inbox.read(), detector)))
    assert not surges_df.isEmpty()

    filled_df = metrics.fill_gaps(
        metrics.window_metrics(inbox.read(), 3600), inbox.read(), 3600
    )
    expected = collect_rows(
        seasonal.score_decomposed(filled_df, detector).selectExpr(*DECOMPOSED_WINDOW)
    )
    closed_windows = [
        row for row in expected if row["window_time"] < timestamp_at(days=6, hours=9)
    ]
    assert_same_rows(spark.read.parquet(f"{root}/scores"), closed_windows)


def test_alert_filling_gap_merges_adjacent_incidents(spark, root, monkeypatch):
    inbox = Inbox(spark, root, "surge_alerts")
    alerts_with_gap = [
        make_alert(1, 0),
        make_alert(2, 1),
        make_alert(3, 3),
        make_alert(4, 3),
        make_alert(5, 2, is_surge=False),
    ]
    incidents_df = feed(
        inbox, [alerts_with_gap], lambda stream: detection.track_incidents(stream, root)
    )
    assert values(incidents_df, "alerts", "windows") == [(2, 1), (2, 2)]

    inbox.deliver([make_alert(6, 2, dropoff_count=99)])
    crash_after(
        monkeypatch, Table, "upsert", detection.track_incidents(inbox.stream(), root)
    )
    incidents_df = feed(
        inbox, [[]], lambda stream: detection.track_incidents(stream, root)
    )
    assert values(incidents_df, *incidents_df.columns) == [
        ("Quay", window_time(0), window_time(3), 5, 4, 99, 19)
    ]


def test_incidents_are_independent_of_arrival_order(spark, root):
    rng = random.Random(31)
    start_windows = [0, 5 * 288 - 10, 40_000]
    alerts = [
        make_alert(
            n, rng.choice(start_windows) + rng.randrange(20), zone=rng.choice("AB")
        )
        for n in range(90)
    ]
    inbox = Inbox(spark, root, "surge_alerts")
    batches = [alerts[:60], alerts[60:88], alerts[88:]]
    incidents_df = feed(
        inbox, batches, lambda stream: detection.track_incidents(stream, root)
    )
    assert collect_rows(incidents_df) == collect_rows(
        alert_rules.group_into_incidents(inbox.read())
    )


def test_surge_explanation_uses_documents_available_at_arrival(
    spark, root, monkeypatch
):
    document_inbox = Inbox(spark, root, "event_documents")
    alert_inbox = Inbox(spark, root, "surge_alerts")
    vector_table = documents.index_documents(document_inbox.stream(), root).output
    first_job = documents.explain_surges(
        alert_inbox.deliver([make_alert(1)]).stream(), vector_table, root
    )
    crash_after(monkeypatch, AppendLog, "append", first_job)

    batches = [[GALA_DOCUMENT], [(8, "blank", "* * *"), (9, *GALA_DOCUMENT[1:])]]
    indexed_df = feed(
        document_inbox, batches, lambda stream: documents.index_documents(stream, root)
    )
    assert values(indexed_df, "message_id") == [7, 9]
    enriched_df = feed(
        alert_inbox,
        [[make_alert(2)]],
        lambda s: documents.explain_surges(s, vector_table, root),
    )
    assert values(enriched_df, "alert_id", "event_driven") == [(1, False), (2, True)]


def with_simulated_outage(func, outage_marker: Path):
    """Wrap ``func`` to raise ``TimeoutError`` while the ``outage_marker`` file exists."""

    def call_service(text):
        if outage_marker.exists():
            raise TimeoutError("the service is down")
        return func(text)

    return call_service


def test_embeddings_that_failed_during_outage_are_retried_on_restart(spark, root):
    outage_marker = Path(root, "outage")
    document_inbox = Inbox(spark, root, "event_documents")
    embedder = Embedder(with_simulated_outage(WORD_HASHING.call, outage_marker))

    def run_indexing():
        job = documents.index_documents(document_inbox.stream(), root, embedder)
        job.catch_up()
        statuses = values(
            failed_messages_table(spark, root).read(), "message_id", "status"
        )
        return values(job.output.read(), "message_id"), [
            status for _, status in statuses
        ]

    outage_marker.touch()
    document_inbox.deliver([GALA_DOCUMENT, (8, "blank", "* * *"), (9, "none", None)])
    assert run_indexing() == ([], ["waiting", "waiting", "rejected"])
    outage_marker.unlink()
    assert (
        run_indexing() == run_indexing() == ([7], ["recovered", "rejected", "rejected"])
    )
    assert count_losses(spark, root).failed_messages == 2


def test_document_with_invalid_embedding_is_retried(spark, root):
    document_inbox = Inbox(spark, root, "event_documents").deliver([GALA_DOCUMENT])
    zero_embedder = Embedder(lambda _: [0] * 1024)
    for embedder, status in [(zero_embedder, "waiting"), (WORD_HASHING, "recovered")]:
        job = documents.index_documents(document_inbox.stream(), root, embedder)
        job.catch_up()
        assert values(failed_messages_table(spark, root).read(), "status") == [status]
    assert values(job.output.read(), "message_id") == [7]


def test_scratch_tables_are_cleaned_up_and_text_table_is_backfilled(spark, root):
    document_inbox = Inbox(spark, root, "event_documents")
    alert_inbox = Inbox(spark, root, "surge_alerts")
    documents.index_documents(
        document_inbox.deliver([GALA_DOCUMENT]).stream(), root
    ).catch_up()
    scratch_dir = Path(get_scratch_root(spark).removeprefix("file:"))
    initial_paths = set(scratch_dir.iterdir())
    explainer = Explainer(texts=text_table(spark, root))
    document_inbox.deliver([(8, "fair", "A fair")])
    indexing_job = dispatching.maintain_vector_store(
        document_inbox.stream(), root, explainer
    )
    alert_stream = alert_inbox.deliver([make_alert()]).stream()
    job = indexing_job.then(
        documents.explain_surges(alert_stream, indexing_job.output, root, explainer)
    )
    job.catch_up()
    assert values(job.output.read(), "top_chunk_1", "top_chunk_2") == [
        (GALA_DOCUMENT[2], "A fair")
    ]
    assert set(scratch_dir.iterdir()) <= initial_paths


def test_unanswered_surge_is_counted_and_retried_with_backoff(spark, root):
    crews_df = make_df(spark, "swap_crews", [])
    looping_agent = Model(lambda _: '{"tool": "dither"}')
    vector_table = index_messages(
        make_df(spark, "event_documents", [GALA_DOCUMENT]), f"{root}/vectors"
    )
    enriched_log = AppendLog(spark, f"{root}/enriched", ENRICHED_SURGE, WINDOW_KEY)
    enriched_log.append(
        Explainer().enrich(
            make_df(spark, "surge_alerts", [make_alert()]), vector_table.read()
        )
    )
    Dispatcher(looping_agent).respond(enriched_log.read(), crews_df, root)
    actions_table = Dispatcher(looping_agent).actions(spark, root)
    assert values(actions_table.read(), "outcome") == ["round_limit"]
    assert count_losses(spark, root).unanswered_surges == 1

    def retry_and_get_attempts(elapsed_minutes, agent):
        failed_ts_expr = f"now() - INTERVAL {elapsed_minutes} MINUTES AS failed_ts"
        actions_table.upsert(
            actions_table.read().selectExpr("* EXCEPT (failed_ts)", failed_ts_expr)
        )
        dispatcher = Dispatcher(agent, retry_seconds=3600, log_name="patient_actions")
        dispatcher.retry(enriched_log, crews_df, root, waiting=True)
        return values(actions_table.read(), "attempts")[0]

    assert [
        retry_and_get_attempts(minutes, Model(int)) for minutes in (50, 70, 70)
    ] == [1, 2, 2]
    assert retry_and_get_attempts(130, RULE_AGENT) == 3
    assert count_losses(spark, root).unanswered_surges == 0
    assert values(spark.table("patient_actions"), "api_response") == [
        '{"status":"queued"}'
    ]


def test_surge_is_dispatched_on_restart_after_agent_failure(spark, root):
    outage_marker = Path(root, "outage")
    crews_df = make_df(spark, "swap_crews", [("c1", "Quay", True)])
    vector_table = index_messages(
        make_df(spark, "event_documents", [GALA_DOCUMENT]), f"{root}/vectors"
    )
    ride_inbox = Inbox(spark, root, "ride_events").deliver(
        make_event_series([2, 4, 2, 4, 20, 3, 3])
    )
    dispatcher = Dispatcher(
        Model(with_simulated_outage(RULE_AGENT.call, outage_marker))
    )
    job = dispatching.respond_to_events(
        ride_inbox.stream(),
        vector_table,
        lambda: crews_df,
        root,
        Detector(min_history=4),
        dispatcher=dispatcher,
    )
    outage_marker.touch()
    job.catch_up()
    assert values(job.output.read(), "outcome") == ["failed"]
    outage_marker.unlink()
    job.catch_up()
    assert values(job.output.read(), "outcome") == ["answered"]
    assert values(spark.read.parquet(f"{root}/outbox"), "window_time") == [
        window_time(4)
    ]


def test_live_pipeline_retrieves_new_documents_and_populates_catalog_tables(
    spark, root
):
    document_inbox = Inbox(spark, root, "event_documents")
    ride_inbox = Inbox(spark, root, "ride_events")
    crews_df = make_df(spark, "swap_crews", [])
    index = StoredIndex(spark, f"{root}/index", MESSAGE_ENTRY_SCHEMA)
    settings = "grown_", Detector(min_history=4, confidence=95), Explainer(index=index)
    for document, counts, first_window in [
        ((1, "fair", "A fair"), [2, 4, 2, 4, 20, 3, 3], 0),
        (GALA_DOCUMENT, [90, 1, 1], 9),
    ]:
        streams = (
            ride_inbox.deliver(make_event_series(counts, first_window)).stream(),
            document_inbox.deliver([document]).stream(),
        )
        dispatching.run_live(*streams, lambda: crews_df, root, *settings).catch_up()
        for name in (
            "document_vectors",
            "zone_anomalies",
            "enriched_anomalies",
            "ops_actions",
        ):
            assert spark.table(f"grown_{name}").count() == 1 + bool(first_window)
    actions_df = spark.table("grown_ops_actions")
    assert values(actions_df, "hit_message_ids", "event_driven") == [
        ([1], False),
        ([7, 1], True),
    ]


def test_vector_table_rejects_mismatched_embedding_dimensions(spark, root):
    document_inbox = Inbox(spark, root, "event_documents").deliver([GALA_DOCUMENT])
    embedding_stage, _ = documents.index_documents(
        document_inbox.stream(), root, word_hashing(8)
    ).stages
    embedding_stage.trigger(availableNow=True).start().awaitTermination()
    with pytest.raises(StreamingQueryException, match="1024 values"):
        documents.index_documents(document_inbox.stream(), root).catch_up()


def test_each_window_is_dispatched_once_using_roster_at_dispatch_time(
    spark, root, monkeypatch
):
    crew_inbox = Inbox(spark, root, "swap_crews")
    alert_inbox = Inbox(spark, root, "surge_alerts")

    def build_job(stream):
        return dispatching.send_requests(stream, crew_inbox.read, root)

    crew_inbox.deliver([("c2", "Quay", True)])
    alert_inbox.deliver([make_alert(2), make_alert(1)])
    crash_after(monkeypatch, AppendLog, "append", build_job(alert_inbox.stream()))
    crew_inbox.deliver([("c1", "Quay", True)])
    requests_df = feed(
        alert_inbox,
        [[make_alert(1), make_alert(3, 90_000)], [make_alert(4, unique_vehicles=1)]],
        build_job,
    )
    assert values(requests_df, "alert_id", "crew_ids") == [
        (1, ["c2"]),
        (3, ["c1", "c2"]),
    ]


def test_agent_action_log_is_append_only(spark, root):
    inbox = Inbox(spark, root, "agent_calls")
    batches = [[call(1, "API Response:\nok")], [call(2, None)]]
    actions_df = feed(
        inbox, batches, lambda stream: dispatching.log_agent_actions(stream, root)
    )
    assert values(actions_df, "call_id", "api_response") == [(1, "ok"), (2, None)]


@pytest.mark.parametrize("max_delay", [None, "1 day"])
def test_alerts_join_agent_calls_regardless_of_arrival_order(spark, root, max_delay):
    alert_inbox = Inbox(spark, root, "surge_alerts")
    call_inbox = Inbox(spark, root, "agent_calls")

    def make_call(call_id, alert_id, latency_ms):
        return call(
            call_id, None, alert_id, ended_ts=window_time(0) + latency_ms * MILLISECOND
        )

    for new_alerts, new_calls in [
        (
            [make_alert(1)],
            [make_call(1, 2, 0), make_call(2, 2, -1), make_call(3, 2, 60_000)],
        ),
        ([make_alert(2)], [make_call(4, 1, 3_600_000), make_call(5, 1, 3_600_001)]),
    ]:
        streams = (
            alert_inbox.deliver(new_alerts).stream(),
            call_inbox.deliver(new_calls).stream(),
        )
        job = dispatching.track_latency(*streams, root, max_delay)
        job.catch_up()
    assert values(job.output.read(), "call_id", "latency_ms", "within_minute") == [
        (1, 0, True),
        (3, 60_000, False),
        (4, 3_600_000, False),
    ]


def test_streaming_pipeline_produces_same_actions_as_backfill(spark, root):
    detector = Detector(min_history=4, confidence=95)
    documents_df = make_df(spark, "event_documents", [GALA_DOCUMENT])
    crews_df = make_df(spark, "swap_crews", [("c1", "Quay", True)])
    vector_table = index_messages(documents_df, f"{root}/vectors")
    inbox = Inbox(spark, root, "ride_events")

    def build_pipeline():
        return dispatching.respond_to_events(
            inbox.stream(), vector_table, lambda: crews_df, root, detector
        )

    queries = build_pipeline().start("500 milliseconds")
    try:
        inbox.deliver(make_event_series([2, 4, 2, 4, 20, 3, 3]))
        wait_until(
            lambda: any(
                progress.numInputRows for progress in queries[-1].recentProgress
            ),
            queries,
        )
    finally:
        for query in queries:
            query.stop()
    assert values(build_pipeline().output.read(), "dropoff_count") == [20]

    inbox.deliver(make_event_series([3, 90, 1, 1], first_window=40))
    build_pipeline().catch_up()
    expected = collect_rows(
        backfill(inbox.read(), documents_df, crews_df, f"{root}/batch", detector).read()
    )
    assert [row["event_driven"] for row in expected] == [True, False]
    assert collect_rows(build_pipeline().output.read()) == expected
