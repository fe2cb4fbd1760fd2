"""Tests for ride-level surge analysis and fleet movement metrics."""

import random
import statistics
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from kerbwatch.operators import fleet, metrics, surges
from kerbwatch.plans.fleet import approx_unique_vehicles
from tests.support import (
    START,
    WINDOW,
    timestamp_at,
    make_event,
    make_df,
    collect_rows,
    make_event_series,
    values,
    window_time,
)


def test_non_surge_window_ends_episode(spark):
    events_df = make_df(spark, "ride_events", make_event_series([5, 7, 7, 1, 6]))
    episodes_df = surges.group_into_episodes(
        events_df, metrics.window_counts(events_df).filter("dropoff_count > 1")
    )
    assert values(episodes_df.drop("zone"), *episodes_df.columns[1:]) == [
        (
            timestamp_at(minutes=0),
            timestamp_at(minutes=15),
            3,
            19,
            7,
            window_time(1),
            7,
        ),
        (
            timestamp_at(minutes=20),
            timestamp_at(minutes=25),
            1,
            6,
            6,
            window_time(4),
            6,
        ),
    ]


def test_swap_ranking_uses_latest_reading_per_vehicle(spark):
    readings = [
        ("charged", 0, 5),
        ("charged", 1, 30),
        ("tie", 0, 29),
        ("tie", 0, 40),
        ("", 0, 1),
    ]
    readings += [("B", 0, 29), ("broken", 0, -1)]
    records = [
        make_event(timestamp_at(seconds=s), vehicle_id=v, battery_level=level)
        for v, s, level in readings
    ]
    events_df = make_df(spark, "ride_events", records)
    ranked_df = surges.rank_swap_candidates(events_df, metrics.window_counts(events_df))
    assert values(ranked_df, "swap_order", "vehicle_id") == [
        (1, "broken"),
        (2, "B"),
        (3, "tie"),
    ]


def test_pickup_outcomes_match_python_reference(spark):
    rng = random.Random(13)
    boundary_offsets = [
        timedelta(microseconds=micros) for micros in (-1001, -1000, -500, 0)
    ]
    records = [
        make_event(
            timestamp_at(hours=rng.randrange(0, 90, 2)) + rng.choice(boundary_offsets),
            event_type=rng.choice(["pickup", "dropoff"]),
            zone=rng.choice("ABC"),
            vehicle_id=rng.choice(["", "shared", "shared", "shared", *"uvwxyz"]),
        )
        for _ in range(500)
    ]
    parked_vehicles = {}
    for dropoff in (e for e in records if e["event_type"] == "dropoff"):
        window_key = dropoff["zone"], window_time(
            (dropoff["event_ts"] - START) // WINDOW
        )
        parked_vehicles.setdefault(window_key, set()).update(
            {dropoff["vehicle_id"]} - {""}
        )

    events_df = make_df(spark, "ride_events", records)
    outcome_rows = collect_rows(
        surges.count_pickup_outcomes(events_df, metrics.window_counts(events_df))
    )
    assert len(outcome_rows) == len(parked_vehicles)
    for row in outcome_rows:
        zone, window_ts = row["zone"], row["window_time"]
        first_pickups = {}
        for e in sorted(records, key=lambda e: (e["event_ts"], e["zone"] != zone)):
            wait = (e["event_ts"] - window_ts).total_seconds()
            if (
                e["event_type"] == "pickup"
                and e["vehicle_id"] in parked_vehicles[zone, window_ts]
            ):
                if 0 < wait <= 6 * 3600:
                    first_pickups.setdefault(e["vehicle_id"], (e["zone"], wait))
        waits = [
            wait for pickup_zone, wait in first_pickups.values() if pickup_zone == zone
        ]
        assert (
            row["vehicles"]
            == len(parked_vehicles[zone, window_ts])
            == len(first_pickups) + row["unseen"]
        )
        assert (row["ridden_away"], row["moved"]) == (
            len(waits),
            len(first_pickups) - len(waits),
        )
        assert row["mean_wait_seconds"] == pytest.approx(
            statistics.mean(waits) if waits else None
        )


def test_dayparts_use_local_time_across_dst_transition(spark):
    zones = [
        ("Fjord", "A", "Europe/Oslo"),
        ("Crater", "B", "Moon/Base"),
        ("Flat", "C", None),
    ]
    before_dst, after_dst = (
        datetime(2025, 3, day, 5, 30, tzinfo=UTC) for day in (29, 30)
    )
    records = [
        make_event(before_dst, zone="Fjord"),
        make_event(after_dst, zone="Fjord"),
    ]
    records += [
        make_event(timestamp_at(hours=23), zone=zone)
        for zone in ("Crater", "Flat", "Unlisted")
    ]
    events_df = make_df(spark, "ride_events", records)
    profile_df = fleet.daypart_profile(
        events_df, make_df(spark, "service_zones", zones)
    )
    assert values(profile_df, "zone", "daypart", "zone_share") == [
        ("Crater", "late night", 1.0),
        ("Fjord", "morning commute", 0.5),
        ("Fjord", "off-peak", 0.5),
        ("Flat", "late night", 1.0),
        ("Unlisted", "late night", 1.0),
    ]


def test_zone_shares_match_transition_matrix_powers(spark):
    routes = ["AB", "AB", "AA", "BC", "BA", "CD", "AX", "XA"]
    records = [
        make_event(origin_zone=origin, destination_zone=destination)
        for origin, destination in routes
    ]
    zones_df = make_df(
        spark, "service_zones", [(name, "City", None) for name in "ABCDE"]
    )
    transitions_df = fleet.compute_zone_transitions(
        make_df(spark, "ride_events", records), zones_df
    )
    share_rows = collect_rows(fleet.project_zone_shares(transitions_df, (1, 3, 10)))

    matrix = np.array(
        [[1 / 3, 2 / 3, 0, 0], [0.5, 0, 0.5, 0], [0, 0, 0, 1], [0, 0, 0, 1]]
    )
    assert len(share_rows) == 10
    for row in share_rows:
        matrix_index = "ABCD".index(row["start_zone"]), "ABCD".index(row["end_zone"])
        for ride_count in (1, 3, 10):
            expected_shares = np.linalg.matrix_power(matrix, ride_count)
            assert row[f"share_{ride_count}"] == pytest.approx(
                expected_shares[matrix_index]
            )


def test_approx_distinct_counts_handle_high_cardinality_and_empty_strings(spark):
    events_df = spark.range(120_000).selectExpr(
        "'dropoff' AS event_type",
        "'Quay' AS zone",
        "timestamp_seconds(id) AS event_ts",
        "string(id % 100000) AS vehicle_id",
        "'' AS rider_email",
    )
    assert values(
        fleet.estimated_reach(events_df), "period", "dropoffs", "vehicles", "riders"
    ) == [
        ("1970-01-01", 86_400, pytest.approx(86_400, rel=0.05), 1),
        ("1970-01-02", 33_600, pytest.approx(33_600, rel=0.05), 1),
        ("all", 120_000, pytest.approx(100_000, rel=0.05), 1),
    ]


def test_approx_distinct_counts_are_within_tolerance_on_sample_data(
    spark, data_dir, sql
):
    exact_rows = sql(
        """SELECT zone, coalesce(day, 'all') AS period, count(*) AS dropoffs,
                  count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT rider_email) AS riders
           FROM (SELECT *, event_ts::DATE::TEXT AS day FROM ride_events)
           WHERE event_type = 'dropoff' GROUP BY zone, ROLLUP (day) ORDER BY zone, period"""
    )
    for row, expected in zip(
        collect_rows(approx_unique_vehicles(spark, data_dir)), exact_rows, strict=True
    ):
        for name in ("vehicles", "riders"):
            expected[name] = pytest.approx(expected[name], rel=0.05, abs=2)
        assert row == expected
