"""DuckDB reference SQL for the dispatch queries."""

from kerbwatch.plans.detection_sql import SURGES
from kerbwatch.plans.events_sql import json_object_sql
from kerbwatch.plans.retrieval_sql import SURGE_ALERTS, enrich_surges_sql

_FIRST_ALERTS = f"""
{SURGE_ALERTS} QUALIFY alert_id = min(alert_id) OVER (PARTITION BY zone, window_time)
"""


def _dispatch_plan_sql(surges_sql: str, event_flag_col: str = "event_confirmed") -> str:
    return f"""
SELECT *, '{{"status":"queued"}}' AS api_response,
       to_json({{
           'action': 'dispatch_battery_crew',
           'zone': zone,
           'reason': if(move_tasks_suppressed, 'Event-driven surge', 'Dropoff surge'),
           'estimated_swaps_needed': estimated_swaps,
           'crews': list_transform(
               crew_ids, lambda id: {{'crew_id': id, 'assigned_zone': zone, 'priority': priority}}),
           'move_tasks_suppressed': move_tasks_suppressed,
           'suppression_reason': CASE WHEN move_tasks_suppressed
               THEN 'Event-driven surge - scooters will redistribute naturally post-event' END
       }})::TEXT AS dispatch_json
FROM (
    SELECT *, avg_battery_level < 30 AS is_critical,
           coalesce({event_flag_col}, false) AS move_tasks_suppressed,
           if(is_critical OR move_tasks_suppressed, 'high', 'normal') AS priority,
           ceil(unique_vehicles * (100 - greatest(0, least(100, avg_battery_level))) / 100)::BIGINT
               AS estimated_swaps,
           greatest(1, ceil(estimated_swaps / 15))::BIGINT AS crews_needed,
           coalesce(roster[:crews_needed], []) AS crew_ids
    FROM ({surges_sql})
    LEFT JOIN (
        SELECT zone, list(crew_id ORDER BY crew_id) AS roster
        FROM swap_crews WHERE available GROUP BY zone
    ) USING (zone)
)
"""


def _extract_section_sql(header: str, end_pattern: str, fenced: bool = True) -> str:
    whitespace = r"E' \t\r\n\f'"
    body = rf"trim(regexp_extract(response, '(?s){header}[^\S\n]*(\n.*?|){end_pattern}', 1), {whitespace})"
    if fenced:
        body = f"trim(regexp_replace(regexp_replace({body}, '^```json', ''), '```$', ''), {whitespace})"
    return f"nullif({body}, '')"


WORKLOADS = f"""
SELECT zone, window_time, dropoff_count, avg_battery_level, unique_vehicles, estimated_swaps,
       crews_needed
FROM ({_dispatch_plan_sql(_FIRST_ALERTS)})
"""

DECISIONS = f"""
SELECT alert_id, zone, window_time, is_critical, move_tasks_suppressed, priority, estimated_swaps,
       crews_needed
FROM ({_dispatch_plan_sql(SURGE_ALERTS)})
"""

CREW_SLOTS = f"""
SELECT alert_id, crew_slot, zone, crew_ids[crew_slot] AS crew_id, priority
FROM (
    SELECT *, unnest(generate_series(1, crews_needed))::INT AS crew_slot
    FROM ({_dispatch_plan_sql(SURGE_ALERTS)})
)
"""

REQUESTS = f"SELECT alert_id, dispatch_json FROM ({_dispatch_plan_sql(SURGE_ALERTS)})"

SENT_REQUESTS = f"""
SELECT alert_id, zone, window_time, dispatch_json, api_response FROM ({_dispatch_plan_sql(_FIRST_ALERTS)})
"""

MOVE_SAVINGS = f"""
SELECT coalesce(city, 'unknown') AS city,
       date_trunc('month', window_time AT TIME ZONE 'UTC')::DATE AS month_start,
       count(*) AS surges, count(*) FILTER (event_confirmed) AS event_surges,
       coalesce(sum(unique_vehicles) FILTER (event_confirmed), 0)::BIGINT AS moves_avoided,
       15 * moves_avoided AS saving_low, 25 * moves_avoided AS saving_high
FROM ({_FIRST_ALERTS}) LEFT JOIN service_zones USING (zone)
GROUP BY 1, 2
"""

_PARSED_RESPONSES = rf"""
SELECT *,
       {_extract_section_sql("Operations Summary:", r"\n\nDispatch JSON:", fenced=False)} AS ops_summary,
       {_extract_section_sql("Dispatch JSON:", r"\n\nAPI Response:")} AS dispatch_json,
       {_extract_section_sql("API Response:", "$")} AS api_response,
       {json_object_sql("dispatch_json")} AS request,
       {json_object_sql("api_response")} AS reply
FROM agent_calls
"""

RESPONSE_SECTIONS = f"SELECT call_id, ops_summary, dispatch_json, api_response FROM ({_PARSED_RESPONSES})"

AGENT_ACTIONS = f"""
SELECT call_id, zone, window_time, dropoff_count, avg_battery_level, anomaly_reason, ops_summary,
       dispatch_json, api_response
FROM ({_PARSED_RESPONSES})
"""

LATEST_ACTIONS = f"""
SELECT zone, * EXCLUDE (zone), count(*) OVER (PARTITION BY zone) AS actions
FROM ({AGENT_ACTIONS})
QUALIFY row_number() OVER (PARTITION BY zone ORDER BY window_time DESC, call_id DESC) = 1
"""

_RULES = {
    "action_ok": "(request ->> 'action') = 'dispatch_battery_crew'",
    "zone_ok": "json_type(request, 'zone') = 'VARCHAR' AND (request ->> 'zone') = alert.zone",
    "swaps_ok": """json_type(request, 'estimated_swaps_needed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND try_cast(request ->> 'estimated_swaps_needed' AS DOUBLE)
            BETWEEN floor(swaps) AND ceil(swaps)""",
    "moves_ok": """(event_confirmed IS NOT TRUE
        OR (request -> 'move_tasks_suppressed')::TEXT = 'true')""",
    "crews_ok": "alert.avg_battery_level >= 30 OR json_array_length(request, 'crews') > 0",
}
_RULE_CHECK_COLUMNS = ", ".join(
    f"if(request IS NULL OR swaps IS NULL, NULL, coalesce({rule}, false)) AS {name}"
    for name, rule in _RULES.items()
)

RULE_AUDIT_RESULTS = f"""
SELECT call_id, (ops_summary || dispatch_json || api_response) IS NOT NULL AS has_sections,
       request IS NOT NULL AS json_valid, {_RULE_CHECK_COLUMNS}
FROM ({_PARSED_RESPONSES})
LEFT JOIN (
    SELECT *, unique_vehicles * (100 - avg_battery_level) / 100 AS swaps FROM surge_alerts
) AS alert USING (alert_id)
"""

CREW_LOADS = f"""
WITH named AS (
    SELECT DISTINCT call_id, zone, window_time, crew ->> 'crew_id' AS crew_id
    FROM (SELECT *, unnest(request -> '$.crews[*]') AS crew FROM ({_PARSED_RESPONSES}))
    WHERE json_type(crew, '$.crew_id') = 'VARCHAR'
)
SELECT crew_id, count(*) AS calls, count(DISTINCT (named.zone, window_time)) AS surges,
       max(window_time) AS last_window_time, count(roster.crew_id) > 0 AS on_roster,
       CASE WHEN count(roster.zone) > 0 THEN count(*) FILTER (named.zone != roster.zone) END
           AS out_of_zone
FROM named LEFT JOIN swap_crews AS roster USING (crew_id)
GROUP BY crew_id
"""

UNDELIVERED_SURGES = f"""
SELECT zone, window_time, surge.alert_id, count(call_id) AS calls, max(call_id) AS last_call_id,
       last(api_response ORDER BY call_id) AS last_reply
FROM ({_FIRST_ALERTS}) AS surge LEFT JOIN ({_PARSED_RESPONSES}) USING (zone, window_time)
GROUP BY zone, window_time, surge.alert_id
HAVING count(*) FILTER ((reply ->> 'status') IN ('accepted', 'queued')) = 0
"""

_ORDER_STRING_COLUMNS = ", ".join(
    f"CASE json_type(item, '$.{key}') WHEN 'VARCHAR' THEN item ->> '$.{key}' END AS {key}"
    for key in ("assigned_zone", "priority")
)

WORK_ORDERS = f"""
SELECT call_id, item ->> '$.crew_id' AS crew_id, item_no, zone, window_time, ended_ts AS ordered_ts,
       {_ORDER_STRING_COLUMNS}
FROM (
    SELECT *, unnest(request -> '$.crews[*]') AS item,
           generate_subscripts((request -> '$.crews[*]'), 1)::INT AS item_no
    FROM ({_PARSED_RESPONSES})
    WHERE (reply ->> 'status') IN ('accepted', 'queued')
      AND (request ->> 'action') = 'dispatch_battery_crew'
)
WHERE json_type(item, '$.crew_id') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY call_id, crew_id ORDER BY item_no) = 1
"""

# The queries below omit the free-text columns.

ALERT_ACTIONS = f"""
SELECT zone, window_time, alert_id, estimated_swaps, crews_needed, crew_ids, priority,
       move_tasks_suppressed, dispatch_json, api_response
FROM ({_dispatch_plan_sql(_FIRST_ALERTS)})
"""

SURGE_ACTIONS = f"""
SELECT zone, window_time, dropoff_count, avg_battery_level, unique_vehicles, expected_dropoffs,
       hit_message_ids, event_driven, estimated_swaps, crews_needed, crew_ids, priority,
       move_tasks_suppressed, dispatch_json, api_response
FROM ({_dispatch_plan_sql(enrich_surges_sql(SURGES, "zone, window_time"), "event_driven")})
"""
