"""Tests for state handover from a backfill to the streaming detector. All events are synthetic."""

import random
from dataclasses import replace
from datetime import datetime

import pytest

from kerbwatch.operators import metrics, seasonal, surges
from kerbwatch.operators.scoring import Detector
from kerbwatch.plans import detection, streams
from kerbwatch.sources.inputs import read_table
from kerbwatch.sources.schemas import WINDOW_METRICS
from kerbwatch.sources.tables import AppendLog
from kerbwatch.streaming.handover import Handover
from kerbwatch.streaming.losses import count_losses
from tests.support import (
    Inbox,
    assert_same_rows,
    timestamp_at,
    crash_after,
    make_event,
    make_df,
    collect_rows,
    make_event_series,
    values,
    wait_until,
)

SCORED_COLUMNS = [*WINDOW_METRICS, "history_size", "upper_bound", "lower_bound"]


@pytest.mark.parametrize("autoregressive", [False, True])
def test_live_scores_match_batch_after_crash_and_restart(
    spark, root, monkeypatch, autoregressive
):
    rng = random.Random(41)
    detector = Detector(300, 4, 9, 90, autoregressive=autoregressive)
    window_spans = {"Quay": (0, 40), "Park": (0, 12), "Pier": (22, 18), "": (17, 23)}
    event_rows = [
        event
        for zone, (first_window, length) in window_spans.items()
        for event in make_event_series(
            [rng.choice([3, 4, 5, 14]) for _ in range(length)], first_window, zone=zone
        )
    ]
    # The cutover falls between one vehicle's two drop-offs, and Park is idle until the last batch.
    cutover = timestamp_at(minutes=100, milliseconds=2)
    event_rows += [
        make_event(cutover, vehicle_id="V0"),
        *make_event_series([30], 38, zone="Park"),
    ]
    event_rows.append(make_event(timestamp_at(days=1), event_type="pickup"))
    live_events = sorted(
        (e for e in event_rows if e["event_ts"] >= cutover), key=lambda e: e["event_ts"]
    )
    handover = Handover(spark, root, f"relay_{autoregressive}_", detector)
    handover.backfill(make_df(spark, "ride_events", event_rows), cutover)
    assert set(values(spark.table(handover.scores.name), "phase")) == {"backfill"}

    inbox = Inbox(spark, root, "ride_events").deliver(live_events[:150])
    crash_after(monkeypatch, AppendLog, "append", handover.score_live(inbox.stream()))
    handover.raise_surges().catch_up()
    handover.score_live(inbox.deliver(live_events[150:]).stream()).then(
        handover.raise_surges()
    ).catch_up()

    events_df = make_df(spark, "ride_events", event_rows)
    scores = spark.table(handover.scores.name)
    expected = surges.score(metrics.window_metrics(events_df), detector)
    assert collect_rows(scores.select(SCORED_COLUMNS)) == collect_rows(
        expected.select(SCORED_COLUMNS)
    )
    assert all(
        (row["window_time"] < cutover) == (row["phase"] == "backfill")
        for row in collect_rows(scores)
    )
    surge_rows = collect_rows(spark.table(handover.surges.name))
    assert surge_rows == collect_rows(surges.detect(events_df, detector))
    assert ("Park", 30) in {(row["zone"], row["dropoff_count"]) for row in surge_rows}


@pytest.mark.parametrize(
    "until",
    [timestamp_at(days=4, hours=12, milliseconds=1), timestamp_at(days=4, seconds=2)],
)
def test_seasonal_detector_matches_batch_after_handover(spark, root, until):
    rng = random.Random(43)
    detector = Detector(3600, 8, 72, 99, seasonal=True)
    # On the cutover day, Park goes idle, Pier resumes, and Mill appears for the first time.
    hours_by_zone = {
        "Quay": range(7, 130),
        "Park": range(60, 104),
        "Pier": [*range(30, 70), *range(112, 126)],
        "Mill": range(110, 126),
    }
    event_rows = [
        event
        for zone, active_hours in hours_by_zone.items()
        for hour in active_hours
        for event in make_event_series(
            [rng.choice([0, 2, 3, 4] * 5 + [25])], 12 * hour, zone=zone
        )
    ]
    event_rows += [
        make_event(timestamp_at(days=4), zone="Park"),
        make_event(timestamp_at(hours=130, seconds=5), event_type="pickup"),
    ]
    live_events = sorted(
        (e for e in event_rows if e["event_ts"] >= until), key=lambda e: e["event_ts"]
    )
    events_df = make_df(spark, "ride_events", event_rows)
    inbox = Inbox(spark, root, "ride_events")
    handover = Handover(spark, root, f"season_{until.hour}_", detector)
    handover.backfill(events_df, until)
    for batch in (live_events[:9], live_events[9:]):
        handover.score_live(inbox.deliver(batch).stream()).catch_up()
    handover.raise_surges().catch_up()

    columns = [*SCORED_COLUMNS, "trend", "season", "remainder"]
    filled_df = metrics.fill_gaps(
        metrics.window_metrics(events_df, 3600), events_df, 3600
    )
    expected = collect_rows(
        seasonal.score_decomposed(filled_df, detector).select(columns)
    )
    closed_windows = [
        row for row in expected if row["window_time"] < timestamp_at(hours=130)
    ]
    assert_same_rows(handover.scores.read().select(columns), closed_windows)
    assert_same_rows(
        handover.surges.read(), collect_rows(surges.detect(events_df, detector))
    )
    assert set(values(handover.scores.read().filter("is_surge"), "phase")) == {
        "backfill",
        "live",
    }


def test_seasonal_handover_matches_batch_on_sample_data(spark, data_dir):
    actual = streams.seasonal_backfill_to_live(spark, data_dir)
    expected = detection.stl_anomaly_scores(spark, data_dir).drop(
        "forecast_value", "is_anomaly"
    )
    max_window_time = max(values(actual, "window_time"))
    closed_windows = [
        row for row in collect_rows(expected) if row["window_time"] <= max_window_time
    ]
    assert_same_rows(actual.select(expected.columns), closed_windows)
    assert set(values(actual, "phase")) == {"backfill", "live"}


def test_actions_after_handover_match_streaming_only_pipeline(spark, data_dir):
    cutover = streams._get_default_cutover(read_table(spark, data_dir, "ride_events"))
    all_actions = collect_rows(streams.stream_events_to_actions(spark, data_dir))
    post_cutover_actions = [row for row in all_actions if row["window_time"] >= cutover]
    assert 0 < len(post_cutover_actions) < len(all_actions)
    assert_same_rows(streams.backfill_to_actions(spark, data_dir), post_cutover_actions)


def test_running_job_reads_scores_and_exposes_surges_by_table_name(spark, root):
    handover = Handover(spark, root, "running_", Detector(min_history=2))
    (query,) = handover.raise_surges().start("200 milliseconds")
    try:
        assert spark.table("running_zone_anomalies").isEmpty()
        handover.backfill(
            make_df(spark, "ride_events", make_event_series([3, 3, 9, 3, 3])),
            timestamp_at(days=1),
        )
        wait_until(lambda: spark.table("running_zone_anomalies").count() == 1, [query])
    finally:
        query.stop()


def test_skips_backfilled_events_and_counts_late_events(spark, root):
    inbox = Inbox(spark, root, "ride_events")
    handover = Handover(spark, root, "overlap_")
    handover.backfill(
        inbox.deliver(make_event_series([3, 5, 1, 1])).read(),
        timestamp_at(minutes=5, milliseconds=2),
    )
    for batch in ([], [make_event(timestamp_at(minutes=6)), make_event()]):
        events = inbox.deliver(batch).stream()
        handover.count_arrivals(events).then(handover.score_live(events)).catch_up()
    assert values(handover.scores.read(), "dropoff_count") == [3, 5]
    assert count_losses(spark, root).late_dropoffs == 1


def test_live_job_requires_backfill_with_matching_settings(spark, root):
    inbox = Inbox(spark, root, "ride_events")
    handover = Handover(spark, root, "strict_")
    with pytest.raises(FileNotFoundError):
        handover.score_live(inbox.stream())
    with pytest.raises(ValueError, match="time zone"):
        handover.backfill(inbox.read(), datetime(2025, 3, 8))
    for _ in range(2):
        handover.backfill(inbox.read(), timestamp_at())
    with pytest.raises(ValueError, match="another time"):
        handover.backfill(inbox.read(), timestamp_at(hours=1))
    with pytest.raises(ValueError, match="other settings"):
        replace(handover, detector=Detector(max_history=300)).score_live(inbox.stream())
