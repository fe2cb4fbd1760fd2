"""Respond to surges by dispatching battery-swap crews instead of move tasks.

Event attendees ride the scooters away afterwards, so relocating them is unnecessary. The scooters
only need enough charge for the return trip.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, regexp_replace, size, trunc

from kerbwatch.functions import clock
from kerbwatch.functions.text import format_template

CRITICAL_BATTERY = 30
SWAPS_PER_CREW = 15
MOVE_COST_DOLLARS = (15, 25)

# Constants defined by the dispatch service's protocol.
ACTION = "dispatch_battery_crew"
EVENT_REASON = "Event-driven surge"
PLAIN_REASON = "Dropoff surge"
SUPPRESSION_REASON = (
    "Event-driven surge - scooters will redistribute naturally post-event"
)
QUEUED_REPLY = '{"status":"queued"}'
DELIVERED_STATUSES = ("accepted", "queued")

_SUMMARY = (
    "Battery swap crews sent to {zone} for its drop-off surge: {crews}.\n"
    "{moves}\n"
    "About {swaps} swaps are needed at an average battery level of {battery}%."
)
_MOVES_SUPPRESSED = (
    "Move tasks are SUPPRESSED: riders will take the scooters away after the event."
)
_MOVES_ALLOWED = "Move tasks stay allowed: no event is known to have caused this surge."


def _ceil_div(dividend: str, divisor: int) -> str:
    return f"(({dividend}) + pmod(-({dividend}), {divisor})) div {divisor}"


def with_workload(surges: DataFrame, swaps_per_crew: int = SWAPS_PER_CREW) -> DataFrame:
    """Add ``estimated_swaps`` and ``crews_needed``, rounded up in exact integer arithmetic."""
    charge_deficit = (
        "unique_vehicles * (100 - least(greatest(avg_battery_level, 0), 100))"
    )
    return surges.selectExpr(
        "*",
        f"{_ceil_div(charge_deficit, 100)} AS estimated_swaps",
        f"greatest({_ceil_div('estimated_swaps', swaps_per_crew)}, 1) AS crews_needed",
    )


def decide_dispatch(
    surges: DataFrame, event_flag: str, swaps_per_crew: int = SWAPS_PER_CREW
) -> DataFrame:
    """Add ``is_critical``, ``move_tasks_suppressed``, ``priority`` and the workload columns.

    ``event_flag`` names the boolean column marking event-driven surges; null is treated as false.
    """
    prioritised = surges.selectExpr(
        "*",
        f"avg_battery_level < {CRITICAL_BATTERY} AS is_critical",
        f"{event_flag} IS TRUE AS move_tasks_suppressed",
        "if(is_critical OR move_tasks_suppressed, 'high', 'normal') AS priority",
    )
    return with_workload(prioritised, swaps_per_crew)


def with_roster(df: DataFrame, crews: DataFrame) -> DataFrame:
    """Add ``roster``: the sorted ids of the available crews in each row's zone, or an empty array.

    ``crews`` is a dimension table that doesn't grow with event volume. It is aggregated to one row
    per zone first, so the join never duplicates rows of ``df``.
    """
    crews_by_zone = crews.filter("available").groupBy("zone")
    rosters = crews_by_zone.agg(expr("sort_array(collect_list(crew_id)) AS roster"))
    joined = df.join(rosters, "zone", "left")
    return joined.selectExpr(*df.columns, "coalesce(roster, array()) AS roster")


def with_crews(decisions: DataFrame, crews: DataFrame) -> DataFrame:
    """Add ``crew_ids``: the zone's first available crews, up to ``crews_needed``."""
    return with_roster(decisions, crews).selectExpr(
        "* EXCEPT (roster)",
        "slice(roster, 1, int(least(crews_needed, size(roster)))) AS crew_ids",
    )


def explode_crew_slots(assignments: DataFrame) -> DataFrame:
    """Return one row per required crew, with its ``crew_slot`` and ``crew_id`` (null if unfilled)."""
    slots = assignments.selectExpr(
        "*", "explode(sequence(1, int(crews_needed))) AS crew_slot"
    )
    return slots.selectExpr("*", "try_element_at(crew_ids, crew_slot) AS crew_id")


def _request_json() -> Column:
    return expr(f"""to_json(
            struct(
                '{ACTION}' AS action,
                zone,
                if(move_tasks_suppressed, '{EVENT_REASON}', '{PLAIN_REASON}') AS reason,
                estimated_swaps AS estimated_swaps_needed,
                transform(
                    crew_ids, id -> struct(id AS crew_id, zone AS assigned_zone, priority)
                ) AS crews,
                move_tasks_suppressed,
                if(move_tasks_suppressed, '{SUPPRESSION_REASON}', NULL) AS suppression_reason),
            map('ignoreNullFields', 'false'))""")


def _ops_summary() -> Column:
    return format_template(
        _SUMMARY,
        zone=regexp_replace("zone", r"\R", " "),
        crews=size("crew_ids"),
        moves=expr(
            f"if(move_tasks_suppressed, '{_MOVES_SUPPRESSED}', '{_MOVES_ALLOWED}')"
        ),
        swaps="estimated_swaps",
        battery="avg_battery_level",
    )


def plan_dispatches(surges: DataFrame, crews: DataFrame, event_flag: str) -> DataFrame:
    """Add the dispatch decision, assigned crews, ``dispatch_json`` payload and ``ops_summary``."""
    assignments = with_crews(decide_dispatch(surges, event_flag), crews)
    return assignments.withColumns(
        {"ops_summary": _ops_summary(), "dispatch_json": _request_json()}
    )


def with_queued_response(requests: DataFrame) -> DataFrame:
    """Add the ``api_response`` for requests queued in the outbox."""
    return requests.withColumn("api_response", lit(QUEUED_REPLY))


def move_savings(surges: DataFrame, zones: DataFrame, event_flag: str) -> DataFrame:
    """Estimate dollar savings from moves avoided in event-driven surges, per city and UTC month."""
    surges_with_city = surges.join(zones, "zone", "left").fillna({"city": "unknown"})
    month = trunc(clock.utc_date("window_time"), "month").alias("month_start")
    monthly_totals = surges_with_city.groupBy("city", month).agg(
        expr("count(*) AS surges"),
        expr(f"count_if({event_flag}) AS event_surges"),
        expr(f"sum(if({event_flag}, unique_vehicles, 0)) AS moves_avoided"),
    )
    min_cost, max_cost = MOVE_COST_DOLLARS
    return monthly_totals.selectExpr(
        "*",
        f"{min_cost} * moves_avoided AS saving_low",
        f"{max_cost} * moves_avoided AS saving_high",
    )
