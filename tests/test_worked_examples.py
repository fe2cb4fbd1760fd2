"""Tests for the built-in queries, using small synthetic inputs and hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from kerbwatch.plans import detection, dispatch, documents, fleet, retrieval, streams
from tests.support import (
    GALA_DOCUMENT,
    MILLISECOND,
    Inbox,
    make_alert,
    timestamp_at,
    call,
    make_event,
    make_event_series,
    values,
    window_time,
)

ZONES = [("Quay", "Harbour", None), ("Park", "Harbour", None), ("Pier", "Cove", None)]


@pytest.fixture
def run(spark, root):
    """Provide a helper that writes input tables and returns a query's rows as sorted tuples."""

    def run_query(query, **tables):
        for table_name, records in tables.items():
            Inbox(spark, root, table_name).deliver(records)
        result_df = query(spark, root)
        return values(result_df, *result_df.columns)

    return run_query


def make_pickup_event(event_ts=timestamp_at(), **fields):
    return make_event(event_ts, event_type="pickup", **fields)


def make_padded_vector(*leading_values):
    return [*map(float, leading_values), *[0.0] * (1024 - len(leading_values))]


def test_net_flow(run):
    events = [
        make_pickup_event(),
        make_pickup_event(),
        make_event(timestamp_at(hours=1) - MILLISECOND),
        make_event(timestamp_at(hours=3)),
        make_event(event_type="x"),
    ]
    assert run(fleet.zone_net_flow, ride_events=events) == [
        ("Quay", timestamp_at(), 2, 1, -1, -1),
        ("Quay", timestamp_at(hours=3), 0, 1, 1, 0),
    ]


def test_detection_queries_on_single_surge_after_warm_up(run):
    # The 286 baseline windows have mean 2 and standard deviation about 1, so 6 has a z-score of 3.99.
    surge_events = make_event_series([4], 286, battery_level=49, origin_zone="Pier")
    late_event = make_event(
        timestamp_at(minutes=5 * 286),
        vehicle_id="late",
        published_ts=timestamp_at(days=1, hours=5),
    )
    events = [
        *make_event_series([1, 3] * 143),
        *surge_events,
        surge_events[0],
        late_event,
        make_pickup_event(timestamp_at(days=1, hours=1), zone="Park"),
    ]
    surge_key = ("Quay", window_time(286))
    assert run(detection.surge_origins, ride_events=events) == [
        (*surge_key, "Park", 1, 1 / 6, 573 / 578),
        (*surge_key, "Pier", 5, 5 / 6, 5 / 578),
    ]
    assert run(detection.confidence_sweep) == [
        ("Quay", level, 1, surge_count, surge_count)
        for level, surge_count in [("95", 1), ("99", 1), ("99.9", 1), ("99.999", 0)]
    ]
    assert run(detection.surge_stability) == [(*surge_key, True, False, False)]
    assert run(detection.battery_anomalies) == [(*surge_key, 6, 49, 5, 50.0, 50.0)]
    margin = 4.4171734135 * math.sqrt(286 / 285 * (1 + 1 / 286))
    *_, warm_up_row, scored_row = run(streams.stream_anomaly_scores)
    assert warm_up_row[5:] == (None, None, None, False)
    assert scored_row[2:] == pytest.approx((6, 49, 5, 2, 2 + margin, 2 - margin, False))


def test_single_dropoff_on_zero_baseline_is_surge_only_after_warm_up(run):
    events = [*make_event_series([1], 286), *make_event_series([1], 285, zone="Park")]
    assert run(detection.zone_anomalies_filled, ride_events=events) == [
        ("Quay", window_time(286), 1, 0, 0)
    ]


def test_vector_index_drift_and_refresh(run):
    messages = [
        (1, "a", "old"),
        (2, "a", "new"),
        (3, "b", None),
        (4, "c", "x"),
        (5, None, "y"),
    ]
    stored_vectors = [
        (1, "a", "new", None),
        (2, "a", "New", None),
        (3, "b", None, None),
        (4, "d", "z", None),
    ]
    assert run(
        documents.vector_index_drift,
        event_documents=messages,
        document_vectors=stored_vectors,
    ) == [
        ("a", 2, 2, 2, "stale"),
        ("b", 3, 3, 1, "current"),
        ("c", 4, None, 0, "missing"),
        ("d", None, 4, 1, "orphan"),
    ]
    assert [row[:3] for row in run(documents.vector_index_refresh)] == [
        (2, "a", "new"),
        (4, "c", "x"),
    ]


def test_coverage_counts_current_documents_once(run):
    messages = [
        (1, "a", "Park"),
        (2, "a", "QUAYSIDE quay"),
        (3, None, "Park"),
        (4, "b", None),
    ]
    alerts = [
        make_alert(1),
        make_alert(2, zone="Park"),
        make_alert(3, zone="Park"),
        make_alert(4, zone="Pier", is_surge=None),
    ]
    tables = {
        "service_zones": ZONES,
        "event_documents": messages,
        "surge_alerts": alerts,
    }
    assert run(documents.knowledge_coverage, **tables) == [
        ("Park", "Harbour", 0, 1, True),
        ("Pier", "Cove", 0, 0, False),
        ("Quay", "Harbour", 1, 1, False),
    ]


def test_retrieval_quality_and_active_events(run):
    tables = {
        "surge_alerts": [
            make_alert(1, 11),
            make_alert(2, 24),
            make_alert(3, 11, is_surge=False),
        ],
        "question_vectors": [
            (1, make_padded_vector(1)),
            (2, make_padded_vector(0, 1)),
            (3, make_padded_vector(1)),
        ],
        "document_vectors": [
            (1, "gala", GALA_DOCUMENT[2], make_padded_vector(3, 4)),
            (2, "gala", None, make_padded_vector(1)),
        ],
    }
    assert run(retrieval.retrieval_quality, **tables) == [
        ("Quay", 2, 1, 2, 2, pytest.approx(0.9))
    ]
    assert run(retrieval.active_events) == [
        (1, 2, 1, 1, "Night Gala", 59, 21 * 60, 2 * 60, 12_400)
    ]


def test_savings_use_first_alert_per_surge(run):
    alerts = [
        make_alert(1, event_confirmed=True),
        make_alert(2, event_confirmed=True, unique_vehicles=9),
    ]
    alerts += [
        make_alert(3, 1),
        make_alert(4, 30 * 288, zone="quay"),
        make_alert(5, 2, is_surge=False),
    ]
    assert run(
        dispatch.suppressed_move_savings, surge_alerts=alerts, service_zones=ZONES
    ) == [
        ("Harbour", date(2025, 3, 1), 2, 1, 40, 600, 1000),
        ("unknown", date(2025, 4, 1), 1, 0, 0, 0, 0),
    ]


def test_latest_action_does_not_forward_fill_nulls(run):
    calls = [
        call(1, "API Response:\nok", window=1),
        call(2, None, window=1),
        call(3, "later call"),
    ]
    assert run(dispatch.latest_action_per_zone, agent_calls=calls) == [
        ("Quay", 2, window_time(1), 41, 19, "A fair", None, None, None, 3)
    ]


def test_vehicle_location_comes_from_latest_event(run):
    later_ts = timestamp_at(days=2)
    minute = timedelta(minutes=1)
    events = [
        make_event(battery_level=29),
        make_event(battery_level=30),
        make_pickup_event(),
        make_event(vehicle_id="V2"),
    ]
    events += [
        make_event(vehicle_id=""),
        make_pickup_event(timestamp_at(minutes=5), vehicle_id="V3"),
    ]
    events += [
        make_pickup_event(later_ts, zone="Park", battery_level=90),
        make_event(later_ts + minute, zone="Pier"),
    ]
    events += [
        make_pickup_event(later_ts + 5 * minute, vehicle_id="V3"),
        make_pickup_event(later_ts + 10 * minute, vehicle_id="V2"),
    ]
    assert run(fleet.battery_availability, ride_events=events) == [
        ("Park", window_time(576), 0, 0, 0),
        ("Pier", window_time(576), 1, 0, 1),
        ("Quay", window_time(0), 2, 1, 1),
        ("Quay", window_time(1), 2, 1, 1),
        ("Quay", window_time(577), 1, 0, 1),
        ("Quay", window_time(578), 0, 0, 0),
    ]
    assert run(fleet.vehicle_service_log) == [
        ("V1", timestamp_at(), "Quay", 29, later_ts, "Park", 90, True, True)
    ]
