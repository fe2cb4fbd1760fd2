"""Tests for dispatch rules, crew bookings and the outbox."""

import json
import random
import uuid
from datetime import timedelta

import pytest

from kerbwatch.functions import reports
from kerbwatch.jobs.backfill import Dispatcher, backfill
from kerbwatch.jobs.dispatching import DeliveryError, dispatch_alerts
from kerbwatch.models.calls import Model
from kerbwatch.operators import dispatch
from kerbwatch.operators.crew_bookings import book_crews
from kerbwatch.operators.scoring import Detector
from kerbwatch.plans.dispatch import crew_schedule, ops_reports
from kerbwatch.plans.dispatch_sql import REQUESTS, WORKLOADS
from tests.support import (
    GALA_DOCUMENT,
    make_alert,
    assert_same_rows,
    make_df,
    collect_rows,
    make_event_series,
    values,
)

CREWS = [
    ("c2", "Quay", True),
    ("C9", "Quay", True),
    ("c1", "Quay", False),
    ("c0", "Quay", None),
    ("c3", None, True),
    ("c4", "quay", True),
]


def run_dispatch_planning(spark, alerts):
    inputs = make_df(spark, "surge_alerts", alerts), make_df(spark, "swap_crews", CREWS)
    return dispatch.plan_dispatches(*inputs, "event_confirmed")


def test_computes_workload_and_priority(spark):
    cases = {
        (40, 19, None): (33, 3, True, "high"),
        (10, 70, None): (3, 1, False, "normal"),
        (10, 30, False): (7, 1, False, "normal"),
        (10, 29, False): (8, 1, True, "high"),
        (15, -1, None): (15, 1, True, "high"),
        (99, 131, True): (0, 1, False, "high"),
    }
    alerts = [
        make_alert(
            n,
            unique_vehicles=vehicles,
            avg_battery_level=level,
            event_confirmed=confirmed,
        )
        for n, (vehicles, level, confirmed) in enumerate(cases)
    ]
    columns = "alert_id", "estimated_swaps", "crews_needed", "is_critical", "priority"
    assert [
        row[1:] for row in values(run_dispatch_planning(spark, alerts), *columns)
    ] == list(cases.values())


def test_slots_use_only_available_crews_with_exact_zone_match(spark):
    slots_df = dispatch.explode_crew_slots(run_dispatch_planning(spark, [make_alert()]))
    assert values(slots_df, "crew_slot", "crew_id") == [(1, "C9"), (2, "c2"), (3, None)]


def test_request_and_summary_handle_special_characters_in_zone(spark):
    zone = 'L\'Été "100%" \\ 🛴\nNorth'
    (row,) = collect_rows(run_dispatch_planning(spark, [make_alert(zone=zone)]))
    expected_request = {
        "action": "dispatch_battery_crew",
        "zone": zone,
        "reason": "Dropoff surge",
        "estimated_swaps_needed": 33,
        "crews": [],
        "move_tasks_suppressed": False,
        "suppression_reason": None,
    }
    assert row["dispatch_json"] == json.dumps(
        expected_request, ensure_ascii=False, separators=(",", ":")
    )
    assert len(row["ops_summary"].splitlines()) == 3


def test_report_sections_round_trip(spark, data_dir, sql):
    expected_requests = {row["alert_id"]: row["dispatch_json"] for row in sql(REQUESTS)}
    reports_df = ops_reports(spark, data_dir).withColumnRenamed(
        "ops_summary", "summary"
    )
    rows = collect_rows(reports_df.withColumns(reports.extract_sections("report")))
    assert {row["alert_id"]: row["dispatch_json"] for row in rows} == expected_requests
    for row in rows:
        request = json.loads(row["dispatch_json"])
        crews_line, moves_line, swaps_line = row["summary"].split("\n")
        assert (row["ops_summary"], row["api_response"]) == (
            row["summary"],
            '{"status":"queued"}',
        )
        assert row["crews_sent"] == len(request["crews"])
        assert request["zone"] in crews_line and str(row["crews_sent"]) in crews_line
        assert ("SUPPRESSED" in moves_line) == request["move_tasks_suppressed"]
        assert f"{request['estimated_swaps_needed']} swaps" in swaps_line


def reference_bookings(surges: list[dict], crews: list[tuple]) -> list[dict]:
    available_at, bookings = {}, []
    for surge in sorted(surges, key=lambda row: row["window_time"]):
        now, crews_needed = surge["window_time"], surge["crews_needed"]
        zone_crews = sorted(
            crew
            for crew, zone, available in crews
            if available and zone == surge["zone"]
        )
        assigned = [crew for crew in zone_crews if available_at.get(crew, now) <= now][
            :crews_needed
        ]
        available_at |= dict.fromkeys(assigned, now + timedelta(minutes=30))
        demand = {name: surge[name] for name in ("zone", "window_time", "crews_needed")}
        bookings.append(
            demand | {"crew_ids": assigned, "shortfall": crews_needed - len(assigned)}
        )
    return bookings


DEMAND_SCHEMA = {"zone": "string", "window_time": "timestamp", "crews_needed": "bigint"}


def test_crew_is_released_after_exactly_30_minutes(spark):
    surges = [
        make_alert(window=w, crews_needed=n)
        for w, n in [(0, 1), (1, 3), (5, 1), (6, 2)]
    ]
    bookings_df = book_crews(
        make_df(spark, DEMAND_SCHEMA, surges), make_df(spark, "swap_crews", CREWS)
    )
    assert [
        (row["crew_ids"], row["shortfall"]) for row in collect_rows(bookings_df)
    ] == [
        (["C9"], 0),
        (["c2"], 2),
        ([], 1),
        (["C9"], 1),
    ]


def test_booking_state_persists_across_record_batches(spark):
    rng = random.Random(19)
    surges = [
        make_alert(window=window, zone=zone, crews_needed=rng.randint(1, 3))
        for zone, count in [("Quay", 25_000), ("quay", 50), ("Park", 50)]
        for window in rng.sample(range(count + count // 10), count)
    ]
    bookings_df = book_crews(
        make_df(spark, DEMAND_SCHEMA, surges), make_df(spark, "swap_crews", CREWS)
    )
    assert_same_rows(bookings_df, reference_bookings(surges, CREWS))


def test_sample_schedule_matches_reference_implementation(spark, data_dir, sql):
    crews = [tuple(row.values()) for row in sql("FROM swap_crews")]
    assert_same_rows(
        crew_schedule(spark, data_dir), reference_bookings(sql(WORKLOADS), crews)
    )


def make_recording_transport(output_dir, refused_zone=None) -> Model:
    """Build a fake dispatch service that writes each accepted request's key to its own file."""
    output_dir.mkdir(exist_ok=True)

    def post(key, request):
        if json.loads(request)["zone"] == refused_zone:
            raise ConnectionError("refused")
        (output_dir / uuid.uuid4().hex).write_text(key)
        return '{"status":"accepted"}'

    return Model(post)


def test_retries_only_failed_deliveries(spark, tmp_path):
    received_dir = tmp_path / "received"
    root = str(tmp_path / "dispatch")
    alerts = [
        make_alert(2),
        make_alert(1, is_surge=False),
        make_alert(3),
        make_alert(4, zone="Park"),
    ]
    alerts_df = make_df(spark, "surge_alerts", alerts)
    crews_df = make_df(spark, "swap_crews", CREWS)
    with pytest.raises(DeliveryError, match="1 requests"):
        dispatch_alerts(
            alerts_df,
            crews_df,
            root,
            make_recording_transport(received_dir, refused_zone="Park"),
        )

    for _ in range(2):
        empty_crews_df = make_df(spark, "swap_crews", [])
        actions_df = dispatch_alerts(
            alerts_df, empty_crews_df, root, make_recording_transport(received_dir)
        ).read()
        assert values(actions_df, "alert_id", "crew_ids", "api_response") == [
            (2, ["C9", "c2"], '{"status":"accepted"}'),
            (4, [], '{"status":"accepted"}'),
        ]
    assert sorted(
        path.read_text().split("/")[1] for path in received_dir.iterdir()
    ) == ["Park", "Quay"]


def test_backfill_dispatches_injected_surges_idempotently(spark, tmp_path):
    events = make_event_series([2, 4, 2, 4, 45], battery_level=15) + make_event_series(
        [1, 1, 1, 1, 9], 60, zone="Park"
    )
    inputs = (
        make_df(spark, "ride_events", events),
        make_df(spark, "event_documents", [GALA_DOCUMENT]),
        make_df(spark, "swap_crews", CREWS),
    )
    root = str(tmp_path / "chain")
    dispatcher = Dispatcher(transport=make_recording_transport(tmp_path / "received"))
    for _ in range(2):
        actions_df = backfill(
            *inputs, root, Detector(min_history=4), dispatcher=dispatcher
        ).read()
        assert values(
            actions_df, "zone", "hit_message_ids", "move_tasks_suppressed", "crew_ids"
        ) == [
            ("Park", [7], False, []),
            ("Quay", [7], True, ["C9", "c2"]),
        ]
    assert len(list((tmp_path / "received").iterdir())) == 2
