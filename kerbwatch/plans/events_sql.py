"""DuckDB reference SQL for the event queries, run against views named after the input tables."""

from kerbwatch.sources.schemas import EVENT

_FIELDS = ", ".join(EVENT)

# Column type -> (accepted JSON types, SQL template that parses the text or returns null).
_TYPE_PARSERS = {
    "string": ("'VARCHAR'", "{text}"),
    "int": ("'BIGINT', 'UBIGINT'", "try_cast({text} AS INT)"),
    "double": (
        "'BIGINT', 'UBIGINT', 'DOUBLE'",
        "CASE WHEN isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END",
    ),
    "timestamp": (
        "'BIGINT', 'UBIGINT'",
        "CASE WHEN try_cast({text} AS BIGINT) BETWEEN -62135596800000 AND 253402300799999"
        " THEN epoch_ms(try_cast({text} AS BIGINT)) AT TIME ZONE 'UTC' END",
    ),
}


def _typed_field_sql(name: str) -> str:
    json_types, cast_template = _TYPE_PARSERS[EVENT[name]]
    value = cast_template.format(text=f"(object ->> '$.{name}')")
    return f"CASE WHEN json_type(object, '$.{name}') IN ({json_types}) THEN {value} END AS {name}"


def _first_matching_field_sql(condition: str) -> str:
    return f"CASE {' '.join(f'WHEN {condition.format(name)} THEN {name!r}' for name in EVENT)} END"


def json_object_sql(text: str) -> str:
    """Build SQL that returns ``text`` if it is a JSON object, and null otherwise."""
    return f"CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\\s*[{{]') THEN {text} END"


def window_end(ts: str, duration: str = "5 MINUTE") -> str:
    """Build SQL for the end of the tumbling window containing ``ts``."""
    return f"(time_bucket(INTERVAL {duration}, {ts}) + INTERVAL {duration})"


def window_time(ts: str, duration: str = "5 MINUTE") -> str:
    """Build SQL for the last millisecond of the tumbling window containing ``ts``."""
    return f"({window_end(ts, duration)} - INTERVAL 1 MILLISECOND)"


LOGGED_EVENTS = f"SELECT {_FIELDS} FROM ride_events"

DISTINCT_EVENTS = f"SELECT DISTINCT {_FIELDS} FROM ride_events"

DROPOFFS = f"""
SELECT *, {window_time("event_ts")} AS window_time FROM ride_events WHERE event_type = 'dropoff'
"""

WINDOWED_DROPOFFS = f"""
SELECT zone, window_time, event_ts, vehicle_id, battery_level FROM ({DROPOFFS})
"""

CLASSIFIED_LINES = rf"""
SELECT *,
       {_first_matching_field_sql("(object ->> '$.{0}') IS NULL")} AS missing,
       {_first_matching_field_sql("{0} IS NULL")} AS unusable,
       CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
            WHEN object IS NULL THEN 'malformed'
            WHEN missing IS NOT NULL THEN 'missing_field'
            WHEN unusable IS NOT NULL THEN 'wrong_type'
            ELSE 'valid' END AS verdict
FROM (
    SELECT *, {", ".join(_typed_field_sql(name) for name in EVENT)}
    FROM (SELECT *, {json_object_sql("line")} AS object FROM ride_event_lines)
)
"""

VALID_LINES = (
    f"SELECT line_id, {_FIELDS} FROM ({CLASSIFIED_LINES}) WHERE verdict = 'valid'"
)

REJECTED_LINES = f"""
SELECT line_id, file_name, line, verdict AS reject_reason,
       CASE verdict WHEN 'missing_field' THEN missing WHEN 'wrong_type' THEN unusable END field_name
FROM ({CLASSIFIED_LINES})
WHERE verdict NOT IN ('valid', 'blank')
"""

COUNTS_PER_FILE = f"""
SELECT file_name,
       count(*) FILTER (verdict = 'blank') AS blank,
       count(*) - blank AS total,
       count(*) FILTER (verdict = 'valid') AS success,
       total - success AS failed,
       count(DISTINCT event_id) FILTER (verdict = 'valid') AS distinct_events,
       min(event_ts) FILTER (verdict = 'valid') AS first_event_ts,
       max(event_ts) FILTER (verdict = 'valid') AS last_event_ts,
       failed = 0 AS is_clean
FROM ({CLASSIFIED_LINES})
GROUP BY file_name
"""

MERGED_EVENTS = f"""
WITH stored AS (
    SELECT {_FIELDS} FROM ride_events
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_id ORDER BY published_ts DESC, {" DESC, ".join(EVENT)} DESC)
), updates AS (
    SELECT {_FIELDS} FROM ({VALID_LINES})
    QUALIFY line_id = max(line_id) OVER (PARTITION BY event_id)
), changes AS (
    FROM updates EXCEPT FROM stored
)
SELECT *, 'unchanged' AS merge_result FROM stored ANTI JOIN changes USING (event_id)
UNION ALL
SELECT *, if(event_id IN (SELECT event_id FROM stored), 'updated', 'inserted') FROM changes
"""

DAILY_QUALITY_METRICS = """
SELECT (event_ts AT TIME ZONE 'UTC')::DATE AS event_date,
       count(*) AS events,
       count(*) - count(DISTINCT event_id) AS repeated_ids,
       count(*) FILTER (event_type NOT IN ('pickup', 'dropoff')) AS unknown_types,
       count(*) FILTER (zone NOT IN (SELECT zone FROM service_zones)) AS unknown_zones,
       count(*) FILTER (zone != CASE event_type
           WHEN 'pickup' THEN origin_zone WHEN 'dropoff' THEN destination_zone END) zone_mismatches,
       count(*) FILTER (battery_level NOT BETWEEN 0 AND 100) AS bad_batteries,
       count(*) FILTER (vehicle_id = '') AS empty_vehicles
FROM ride_events
GROUP BY event_date
"""

ARRIVALS = f"""
SELECT *, {window_end("event_ts")} AS window_end,
       max(event_ts) OVER (
           ORDER BY epoch_us(published_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_before
FROM ride_events
"""

LATE_EVENTS = f"""
SELECT event_id, event_type, zone, event_ts, published_ts, window_end,
       newest_before - INTERVAL 5 SECOND AS watermark_ts
FROM ({ARRIVALS})
WHERE window_end <= watermark_ts
"""

DROPPED_BY_WATERMARK_DELAY = f"""
SELECT zone, slack_seconds, count(*) AS dropoffs,
       count(*) FILTER (window_end + to_seconds(slack_seconds) <= newest_before) AS lost_dropoffs,
       lost_dropoffs / dropoffs AS lost_share
FROM (SELECT *, unnest([0, 5, 60, 600, 3600]) AS slack_seconds FROM ({ARRIVALS}))
WHERE event_type = 'dropoff'
GROUP BY zone, slack_seconds
"""
