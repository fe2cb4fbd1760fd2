"""Tests for window metrics, incremental loads, and event log data quality checks."""

import random
from datetime import UTC, datetime, timedelta

from kerbwatch.jobs.detection import MetricsStore
from kerbwatch.operators import log_quality, metrics
from kerbwatch.sources.schemas import METRICS
from tests.support import (
    MILLISECOND,
    START,
    WINDOW,
    timestamp_at,
    make_event,
    make_df,
    collect_rows,
    values,
    window_time,
)


def test_windows_are_half_open_on_both_sides_of_the_epoch(spark):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    event_rows = [
        make_event(window_time(0)),
        make_event(timestamp_at(minutes=5)),
        make_event(epoch - MILLISECOND),
        make_event(epoch - WINDOW),
    ]
    counts = metrics.window_counts(make_df(spark, "ride_events", event_rows))
    assert values(counts, "window_time", "dropoff_count") == [
        (epoch - MILLISECOND, 2),
        (window_time(0), 1),
        (window_time(1), 1),
    ]


def test_truncates_mean_battery_and_counts_distinct_vehicles(spark):
    event_rows = [
        make_event(battery_level=19),
        make_event(battery_level=20),
        make_event(event_type="Dropoff"),
        make_event(zone="", battery_level=-1, vehicle_id=""),
        make_event(zone="", battery_level=-2),
    ]
    metrics_df = metrics.window_metrics(make_df(spark, "ride_events", event_rows))
    assert values(metrics_df, "zone", *METRICS) == [("", 2, -1, 2), ("Quay", 2, 19, 1)]


def test_fills_gaps_only_on_days_with_events(spark):
    events = make_df(
        spark,
        "ride_events",
        [make_event(), make_event(timestamp_at(days=400), event_type="pickup")],
    )
    filled_rows = values(
        metrics.fill_gaps(metrics.window_metrics(events), events), *METRICS
    )
    assert filled_rows == [(0, None, 0)] * (2 * 288 - 1) + [(1, 50, 1)]


def test_period_is_numbered_from_earliest_event_across_zones(spark):
    event_rows = [
        make_event(timestamp_at(minutes=4), zone="Park"),
        make_event(timestamp_at(minutes=10), battery_level=10),
        make_event(timestamp_at(minutes=19), battery_level=15),
        make_event(timestamp_at(minutes=19), event_type="pickup"),
        make_event(timestamp_at(minutes=20)),
    ]
    summary = metrics.period_summary(make_df(spark, "ride_events", event_rows), 2, 3)
    assert values(summary, *summary.columns) == [
        ("Park", 5, 0, 0, 0.0),
        ("Quay", 5, 3, 2, 12.5),
    ]


def test_incremental_load_updates_only_affected_windows_and_is_idempotent(spark, root):
    first_load = [make_event(battery_level=10), make_event(timestamp_at(minutes=5))]
    second_load = [
        make_event(battery_level=21),
        make_event(vehicle_id="V2"),
        make_event(timestamp_at(days=30)),
    ]
    store = MetricsStore(spark, root)
    expected = collect_rows(
        metrics.window_metrics(make_df(spark, "ride_events", first_load + second_load))
    )
    store.apply_load(make_df(spark, "ride_events", first_load), load_no=1)
    for load, load_no in [(second_load, 2), (second_load, 2), (first_load, 1)]:
        store.apply_load(make_df(spark, "ride_events", load), load_no)
        assert (
            collect_rows(store.table.read().drop("first_load", "last_load")) == expected
        )
        assert spark.read.parquet(store.table.versions.live()[-1]).count() == 2


def test_late_arrivals_match_reference_implementation(spark):
    rng = random.Random(5)
    event_rows = []
    for n in range(500):
        published_ts = timestamp_at(seconds=rng.randrange(0, 3600, 5))
        delay = timedelta(seconds=rng.choice([0, 5, 10, 60, 400, -20]))
        event_rows.append(
            make_event(
                published_ts - delay, event_id=f"{n:03d}", published_ts=published_ts
            )
        )
    expected = []
    for event in event_rows:
        prior_event_times = [
            e["event_ts"]
            for e in event_rows
            if e["published_ts"] < event["published_ts"]
        ]
        window_end = START + ((event["event_ts"] - START) // WINDOW + 1) * WINDOW
        if prior_event_times and window_end <= max(prior_event_times) - timedelta(
            seconds=5
        ):
            expected.append(
                (
                    event["event_id"],
                    window_end,
                    max(prior_event_times) - timedelta(seconds=5),
                )
            )

    late_df = log_quality.late_arrivals(make_df(spark, "ride_events", event_rows))
    assert values(late_df, "event_id", "window_end", "watermark_ts") == expected
