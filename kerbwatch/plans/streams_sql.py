"""DuckDB SQL for the expected final tables of the streaming jobs."""

from kerbwatch.plans.detection_sql import (
    CHART_SCORES,
    CLASSIFIED_WINDOWS,
    SURGES,
    WINDOW_METRICS,
)
from kerbwatch.plans.dispatch_sql import ALERT_ACTIONS, SURGE_ACTIONS

_WINDOW_CLOSED_PREDICATE = """window_time + INTERVAL 1 MILLISECOND
    <= (SELECT max(event_ts) FROM ride_events) - INTERVAL 5 SECOND"""

VEHICLE_STATES = """
SELECT vehicle_id, zone, battery_level, event_ts, event_type = 'dropoff' AS is_parked,
       is_parked AND battery_level < 30 AS needs_swap
FROM ride_events
WHERE event_type IN ('pickup', 'dropoff') AND vehicle_id != ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY vehicle_id ORDER BY event_ts DESC, is_parked DESC, battery_level, zone)
"""

CLOSED_WINDOW_METRICS = f"FROM ({WINDOW_METRICS}) WHERE {_WINDOW_CLOSED_PREDICATE}"

CLOSED_SCORES = f"FROM ({CHART_SCORES}) WHERE {_WINDOW_CLOSED_PREDICATE}"

CLOSED_SURGES = f"FROM ({SURGES}) WHERE {_WINDOW_CLOSED_PREDICATE}"

CLOSED_SURGE_ACTIONS = f"FROM ({SURGE_ACTIONS}) WHERE {_WINDOW_CLOSED_PREDICATE}"

SCORES_BY_PHASE = f"""
SELECT *, if(epoch_ms(window_time) < (
           SELECT floor((epoch_ms(min(event_ts)) + epoch_ms(max(event_ts))) / 2 / 86400000)
                  * 86400000 + epoch(TIME '18:02:30') * 1000
           FROM ride_events
       ), 'backfill', 'live') AS phase
FROM ({CLASSIFIED_WINDOWS})
WHERE {_WINDOW_CLOSED_PREDICATE}
"""

INCIDENTS = """
WITH marked AS (
    SELECT *, coalesce(window_time > lag(window_time) OVER by_time + INTERVAL 5 MINUTE, true) opens
    FROM surge_alerts WHERE is_surge
    WINDOW by_time AS (PARTITION BY zone ORDER BY window_time)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY zone ORDER BY window_time) AS incident FROM marked
)
SELECT zone, min(window_time) AS first_window_time, max(window_time) AS last_window_time,
       count(*) AS alerts, count(DISTINCT window_time) AS windows,
       max(dropoff_count) AS peak_count, min(avg_battery_level) AS lowest_battery
FROM numbered
GROUP BY zone, incident
"""

OUTBOX = f"SELECT * EXCLUDE (crews_needed, priority) FROM ({ALERT_ACTIONS})"

LATENCIES = """
SELECT call_id, alert_id, alert.zone, alert.window_time,
       epoch_ms(ended_ts) - epoch_ms(alert.window_time) AS latency_ms,
       latency_ms < 60000 AS within_minute, alert.avg_battery_level < 30 AS is_critical
FROM agent_calls JOIN surge_alerts AS alert USING (alert_id)
WHERE is_surge AND latency_ms BETWEEN 0 AND 3600000
"""
