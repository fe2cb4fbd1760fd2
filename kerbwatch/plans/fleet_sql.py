"""DuckDB reference SQL for the fleet queries."""


def daypart_sql(hour: str) -> str:
    """Build SQL that maps ``hour`` to its daypart label."""
    return f"""CASE WHEN {hour} BETWEEN 7 AND 9 THEN 'morning commute'
                WHEN {hour} BETWEEN 11 AND 13 THEN 'midday'
                WHEN {hour} BETWEEN 17 AND 19 THEN 'evening'
                WHEN {hour} BETWEEN 20 AND 22 THEN 'nightlife'
                WHEN {hour} IN (23, 0, 1) THEN 'late night'
                ELSE 'off-peak' END"""


DAYPART_PROFILES = f"""
WITH local AS (
    SELECT zone, battery_level, hour(timezone(coalesce(known.name, 'UTC'), event_ts)) AS local_hour
    FROM ride_events
    LEFT JOIN service_zones USING (zone)
    LEFT JOIN pg_timezone_names() AS known ON known.name = time_zone
    WHERE event_type = 'dropoff'
)
SELECT zone, {daypart_sql("local_hour")} AS daypart, count(*) AS dropoffs,
       count(*) / sum(count(*)) OVER (PARTITION BY zone) AS zone_share,
       avg(battery_level) AS mean_battery, count(*) FILTER (battery_level < 30) AS critical_dropoffs
FROM local
GROUP BY zone, daypart
"""

NET_FLOWS = """
SELECT *, sum(net_arrivals) OVER (PARTITION BY zone ORDER BY hour_start)::BIGINT AS running_net
FROM (
    SELECT zone, time_bucket(INTERVAL 1 HOUR, event_ts) AS hour_start,
           count(*) FILTER (event_type = 'pickup') AS pickups,
           count(*) FILTER (event_type = 'dropoff') AS dropoffs,
           dropoffs - pickups AS net_arrivals
    FROM ride_events
    WHERE event_type IN ('pickup', 'dropoff')
    GROUP BY zone, hour_start
)
"""

SHARES_AFTER_RIDES = """
WITH RECURSIVE rides AS (
    SELECT origin_zone AS here, destination_zone AS there
    FROM ride_events
    WHERE event_type = 'dropoff' AND origin_zone IN (SELECT zone FROM service_zones)
      AND destination_zone IN (SELECT zone FROM service_zones)
), moves AS MATERIALIZED (
    SELECT here, there, count(*) / sum(count(*)) OVER (PARTITION BY here) AS chance
    FROM rides GROUP BY here, there
), walk AS (
    SELECT zone AS start_zone, zone AS end_zone, 0 AS step, 1::DOUBLE AS share
    FROM (SELECT here AS zone FROM moves UNION SELECT there FROM moves)
    UNION ALL
    SELECT start_zone, coalesce(there, end_zone), step + 1, sum(share * coalesce(chance, 1))
    FROM walk LEFT JOIN moves ON here = end_zone
    WHERE step < 10
    GROUP BY ALL
)
SELECT start_zone, end_zone, sum(if(step = 1, share, 0)) AS share_1,
       sum(if(step = 3, share, 0)) AS share_3, sum(if(step = 10, share, 0)) AS share_10
FROM walk
WHERE step IN (1, 3, 10)
GROUP BY ALL
"""

_VEHICLE_EVENTS = (
    "FROM ride_events WHERE event_type IN ('pickup', 'dropoff') AND vehicle_id != ''"
)

PARKED_VEHICLES = f"""
WITH states AS (
    {_VEHICLE_EVENTS}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY vehicle_id, event_ts ORDER BY event_type, battery_level, zone)
), stays AS (
    SELECT *, lead(event_ts) OVER (PARTITION BY vehicle_id ORDER BY event_ts) AS left_ts FROM states
), windows AS (
    SELECT DISTINCT zone, time_bucket(INTERVAL 5 MINUTE, event_ts) + INTERVAL 5 MINUTE AS window_end
    FROM ({_VEHICLE_EVENTS})
)
SELECT windows.zone, window_end - INTERVAL 1 MILLISECOND AS window_time,
       count(vehicle_id) AS parked, count(*) FILTER (battery_level < 30) AS critical,
       parked - critical AS ready
FROM windows
LEFT JOIN (FROM stays WHERE event_type = 'dropoff') AS stay
    ON stay.zone = windows.zone AND event_ts < window_end
    AND window_end <= coalesce(left_ts, 'infinity')
GROUP BY windows.zone, window_end
"""

SERVICED_STAYS = f"""
WITH states AS (
    {_VEHICLE_EVENTS}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY vehicle_id, event_ts, event_type ORDER BY battery_level, zone)
)
SELECT vehicle_id, event_ts AS dropoff_ts, zone AS dropoff_zone, battery_level AS dropoff_battery,
       lead(event_ts) OVER ride AS pickup_ts, lead(zone) OVER ride AS pickup_zone,
       lead(battery_level) OVER ride AS pickup_battery,
       pickup_zone != zone AS was_moved, pickup_battery > battery_level AS was_swapped
FROM states
WINDOW ride AS (PARTITION BY vehicle_id ORDER BY event_ts, event_type DESC)
QUALIFY event_type = 'dropoff' AND lead(event_type) OVER ride = 'pickup'
    AND (was_moved OR was_swapped)
"""
