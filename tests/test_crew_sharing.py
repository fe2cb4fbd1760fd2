"""Tests for city-wide crew allocation, checked against a brute-force search of all assignments."""

from collections import defaultdict
from datetime import timedelta
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from kerbwatch.operators.crew_sharing import Crew, CrewDemand, match_crews, share_crews
from kerbwatch.plans.dispatch import city_crew_sharing
from kerbwatch.sources.schemas import WINDOW
from tests.support import make_df, collect_rows, values, window_time

DECISION_SCHEMA = {**WINDOW, "crews_needed": "bigint", "is_critical": "boolean"}


def compute_allocation_cost(demands, teams) -> tuple[int, int, int]:
    """Return the counts of unfilled crew slots, unstaffed critical surges and borrowed crews."""
    pairs = list(zip(demands, teams, strict=True))
    return (
        sum(demand.crews - len(team) for demand, team in pairs),
        sum(demand.is_critical and not team for demand, team in pairs),
        sum(crew.zone != demand.zone for demand, team in pairs for crew in team),
    )


def find_min_allocation_cost(demands, crews) -> tuple[int, int, int]:
    assignments = product(range(-1, len(demands)), repeat=len(crews))
    allocations = (
        [
            [crew for crew, demand_index in zip(crews, assignment) if demand_index == n]
            for n in range(len(demands))
        ]
        for assignment in assignments
    )
    feasible = (
        teams
        for teams in allocations
        if all(len(team) <= d.crews for d, team in zip(demands, teams))
    )
    return min(compute_allocation_cost(demands, teams) for teams in feasible)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.sampled_from("abcd"), st.tuples(st.integers(0, 3), st.booleans())
    ),
    st.lists(st.sampled_from("abce"), max_size=5),
)
def test_crew_assignment_is_optimal(demand_by_zone, home_zones):
    demands = [CrewDemand(zone, *demand) for zone, demand in demand_by_zone.items()]
    crews = [Crew(f"c{n}", zone) for n, zone in enumerate(home_zones)]
    teams = match_crews(demands, crews)
    assigned = [crew for team in teams for crew in team]
    assert len(assigned) == len(set(assigned))
    assert all(len(team) <= demand.crews for demand, team in zip(demands, teams))
    assert compute_allocation_cost(demands, teams) == find_min_allocation_cost(
        demands, crews
    )


def test_crews_stay_in_their_city_and_are_released_after_30_minutes(spark):
    zones_df = make_df(
        spark, "service_zones", [("Quay", "Port", None), ("Park", "Port", None)]
    )
    roster = [
        ("q1", "Quay", True),
        ("q2", "Quay", True),
        ("off", "Park", None),
        ("x", None, True),
    ]
    surges = [
        *[("Quay", 0, 2, False), ("Park", 0, 3, True), ("Port", 0, 1, True)],
        *[("Park", 5, 1, True), ("Park", 6, 2**40, False), ("Quay", 40, 1, False)],
    ]
    decisions_df = make_df(
        spark,
        DECISION_SCHEMA,
        [(zone, window_time(n), *demand) for zone, n, *demand in surges],
    )
    allocations_df = share_crews(
        decisions_df, make_df(spark, "swap_crews", roster), zones_df
    )
    assert values(
        allocations_df, "window_time", "zone", "crew_ids", "borrowed", "city_shortfall"
    ) == [
        (window_time(0), "Park", ["q2"], 1, 3),
        (window_time(0), "Port", [], 0, 1),
        (window_time(0), "Quay", ["q1"], 0, 3),
        (window_time(5), "Park", [], 0, 1),
        (window_time(6), "Park", ["q1", "q2"], 2, 2**40 - 2),
        (window_time(40), "Quay", ["q1"], 0, 0),
    ]
    assert share_crews(
        decisions_df.limit(0), make_df(spark, "swap_crews", []), zones_df
    ).isEmpty()


def test_sample_crews_are_never_double_booked_or_idle_with_unmet_demand(
    spark, data_dir, sql
):
    city_by_zone = {row["zone"]: row["city"] for row in sql("FROM service_zones")}
    crews_by_city, rows_by_window_city, available_at = (
        defaultdict(dict),
        defaultdict(list),
        {},
    )
    for crew in sql("FROM swap_crews WHERE available AND zone IS NOT NULL"):
        crews_by_city[city_by_zone.get(crew["zone"], (crew["zone"],))][
            crew["crew_id"]
        ] = crew["zone"]
    rows = collect_rows(city_crew_sharing(spark, data_dir))
    surges = sql("SELECT DISTINCT zone, window_time FROM surge_alerts WHERE is_surge")
    assert len(rows) == len(surges)
    for row in sorted(rows, key=lambda row: row["window_time"]):
        rows_by_window_city[
            row["window_time"], city_by_zone.get(row["zone"], (row["zone"],))
        ].append(row)

    for (now, city), allocations in rows_by_window_city.items():
        available = {
            crew for crew in crews_by_city[city] if available_at.get(crew, now) <= now
        }
        assigned = [crew for row in allocations for crew in row["crew_ids"]]
        total_demand = sum(row["crews_needed"] for row in allocations)
        assert (
            len(set(assigned) & available)
            == len(assigned)
            == min(len(available), total_demand)
        )
        for row in allocations:
            assert row["city_shortfall"] == total_demand - len(assigned)
            assert row["borrowed"] == sum(
                crews_by_city[city][c] != row["zone"] for c in row["crew_ids"]
            )
        available_at |= dict.fromkeys(assigned, now + timedelta(minutes=30))
    assert any(row["borrowed"] for row in rows)
