"""DuckDB SQL for the retrieval queries' expected results, using brute-force vector search."""

from kerbwatch.plans.documents_sql import (
    MESSAGE_VECTORS,
    covers_minute_sql,
    event_facts_sql,
    hashed_vectors_sql,
    minute_of_day_sql,
    is_valid_vector_sql,
)
from kerbwatch.plans.fleet_sql import daypart_sql

SURGE_ALERTS = "FROM surge_alerts WHERE is_surge"

_WINDOW_TIME_UTC = "window_time AT TIME ZONE 'UTC'"
_CLOCK_12H = f"strftime({_WINDOW_TIME_UTC}, '%-I:%M %p')"
_QUESTION = f"""'Massive scooter dropoff surge detected in ' || zone || ' at ' || {_CLOCK_12H}
    || '. What events, games, concerts are happening in ' || zone
    || ' that would cause mass arrival of people?'"""


def _nearest_neighbors_sql(
    queries_sql: str, query_id: str, targets_sql: str, target_id: str
) -> str:
    return f"""
WITH asking AS MATERIALIZED (SELECT {query_id}, embedding::DOUBLE[] AS vector FROM ({queries_sql})),
     stored AS MATERIALIZED (SELECT *, embedding::DOUBLE[] AS vector FROM ({targets_sql})),
     pairs AS MATERIALIZED (
         SELECT {query_id}, {target_id},
                round(list_cosine_similarity(asking.vector, stored.vector), 6) AS score
         FROM asking, stored
     )
SELECT ranked.*, document_id, chunk
FROM (
    SELECT *, row_number() OVER best_first::INT AS hit_rank
    FROM pairs
    WINDOW best_first AS (PARTITION BY {query_id} ORDER BY score DESC, {target_id})
    QUALIFY hit_rank <= 3
) AS ranked
JOIN stored USING ({target_id})
"""


def _question_vectors_sql(surges_sql: str) -> str:
    return hashed_vectors_sql(
        f"SELECT DISTINCT {_QUESTION} AS question FROM ({surges_sql})", "question"
    )


def _text_hits_sql(surges_sql: str) -> str:
    hits_sql = _nearest_neighbors_sql(
        _question_vectors_sql(surges_sql), "question", MESSAGE_VECTORS, "message_id"
    )
    questions_sql = f"SELECT *, {_QUESTION} AS question FROM ({surges_sql})"
    return f"FROM ({questions_sql}) JOIN ({hits_sql}) USING (question)"


def enrich_surges_sql(surges_sql: str, join_key: str) -> str:
    """Build SQL adding search hits and an active-event flag to surges unique by ``join_key``."""
    top_chunk_columns = ", ".join(
        f"max(chunk) FILTER (hit_rank = {i}) AS top_chunk_{i}" for i in (1, 2, 3)
    )
    return f"""
SELECT * EXCLUDE (ids, active), coalesce(ids, []) AS hit_message_ids,
       coalesce(active, false) AS event_driven
FROM ({surges_sql}) LEFT JOIN (
    SELECT {join_key}, {top_chunk_columns}, list(message_id ORDER BY hit_rank) FILTER (range_no <= 1) AS ids,
           bool_or({covers_minute_sql(minute_of_day_sql("window_time"))}) AS active
    FROM ({event_facts_sql(_text_hits_sql(surges_sql), "chunk")})
    GROUP BY {join_key}
) USING ({join_key})
"""


_STORED_HITS = _nearest_neighbors_sql(
    f"FROM question_vectors WHERE {is_valid_vector_sql('embedding')}",
    "alert_id",
    f"FROM document_vectors WHERE {is_valid_vector_sql('embedding')}",
    "vector_id",
)
_SURGE_HITS = f"FROM ({_STORED_HITS}) JOIN ({SURGE_ALERTS}) USING (alert_id)"

NEAREST_VECTORS = (
    f"SELECT alert_id, hit_rank, vector_id, document_id, score FROM ({_STORED_HITS})"
)

_FLAT_COLUMNS = ", ".join(
    f"any_value({field}) FILTER (hit_rank = {rank}) AS top_{name}_{rank}"
    for rank in (1, 2, 3)
    for name, field in (
        ("document", "document_id"),
        ("chunk", "chunk"),
        ("score", "score"),
    )
)

FLAT_HITS = f"""
SELECT alert_id, count(hit_rank)::INT AS hit_count, {_FLAT_COLUMNS}
FROM question_vectors LEFT JOIN ({_STORED_HITS}) USING (alert_id)
GROUP BY alert_id
"""

ACTIVE_EVENTS = f"""
SELECT alert_id, hit_rank, range_no, vector_id, event_name,
       {minute_of_day_sql("window_time")} AS surge_minute, start_minute, end_minute, attendance
FROM ({event_facts_sql(_SURGE_HITS, "chunk")})
WHERE {covers_minute_sql("surge_minute")}
"""

RETRIEVAL_QUALITY = f"""
WITH hits AS (
    SELECT *, contains(lower(chunk), lower(zone)) AS on_topic,
           count(document_id) OVER (PARTITION BY alert_id, document_id) AS copies
    {_SURGE_HITS}
)
SELECT zone, count(DISTINCT alert_id) AS questions,
       count(*) FILTER (on_topic AND hit_rank = 1) AS first_on_topic,
       count(DISTINCT alert_id) FILTER (on_topic) AS any_on_topic,
       count(DISTINCT alert_id) FILTER (copies > 1) AS with_repeats,
       avg(score) FILTER (hit_rank = 1) AS mean_top_score
FROM hits
GROUP BY zone
"""

CLOCK_LABELS = f"""
SELECT alert_id, {_CLOCK_12H} AS clock_12h, strftime({_WINDOW_TIME_UTC}, '%H:%M') AS clock_24h,
       {daypart_sql(f"hour({_WINDOW_TIME_UTC})")} AS daypart,
       daypart || ' hours' || CASE daypart
           WHEN 'morning commute' THEN ' (7:00 AM - 10:00 AM)'
           WHEN 'midday' THEN ' (11:00 AM - 2:00 PM)'
           WHEN 'evening' THEN ' (5:00 PM - 8:00 PM)'
           WHEN 'nightlife' THEN ' (8:00 PM - 11:00 PM)'
           WHEN 'late night' THEN ' (11:00 PM - 2:00 AM)'
           ELSE '' END AS period
{SURGE_ALERTS}
"""

UPLIFTS = f"""
SELECT alert_id, dropoff_count, expected_dropoffs,
       round(1000 * (dropoff_count - forecast) / forecast) / 10 AS uplift_pct,
       100 * trunc((dropoff_count - forecast) / forecast) AS whole_uplift_pct
FROM (SELECT *, nullif(expected_dropoffs, 0) AS forecast {SURGE_ALERTS})
"""

DESCRIPTIONS = f"""
SELECT alert_id, daypart, uplift_pct,
       format('Massive scooter dropoff surge detected in {{0}} at {{1}} ({{2}}) during {{3}}.'
              || ' Expected: {{4}} dropoffs, Actual: {{5}} dropoffs (+{{6}}%). Average battery'
              || ' level of parked scooters: {{7}}%. What events, games, concerts, or gatherings'
              || ' are happening in {{0}} that would cause a mass arrival of people?',
              zone, clock_12h, clock_24h, period, coalesce(alert.expected_dropoffs::TEXT, 'n/a'),
              alert.dropoff_count, coalesce(printf('%.1f', uplift_pct), 'n/a'), avg_battery_level)
           AS description
FROM surge_alerts AS alert JOIN ({CLOCK_LABELS}) USING (alert_id) JOIN ({UPLIFTS}) USING (alert_id)
"""

QUESTIONS = f"SELECT alert_id, {_QUESTION} AS question {SURGE_ALERTS}"

EMBEDDED_QUESTIONS = f"""
SELECT alert_id, question, embedding
FROM ({QUESTIONS}) JOIN ({_question_vectors_sql(SURGE_ALERTS)}) USING (question)
"""

NEAREST_MESSAGES = f"""
SELECT alert_id, hit_rank, question, message_id, document_id, score {_text_hits_sql(SURGE_ALERTS)}
"""

# The queries below omit the free-form text columns.

PROMPT_CONTEXTS = rf"""
SELECT alert_id,
       coalesce(string_agg(
           printf(E'Document %d (Score: %.6f):\nSource: %s\n%s\n\n',
                  hit_rank, score, coalesce(document_id, ''), coalesce(chunk, '')),
           '' ORDER BY hit_rank), '') AS context
FROM ({SURGE_ALERTS})
SEMI JOIN question_vectors USING (alert_id)
LEFT JOIN ({_STORED_HITS}) USING (alert_id)
GROUP BY alert_id
"""

ENRICHED_ALERTS = f"""
SELECT alert_id, zone, window_time, dropoff_count, expected_dropoffs, avg_battery_level,
       unique_vehicles, top_chunk_1, top_chunk_2, top_chunk_3, event_driven
FROM ({enrich_surges_sql(SURGE_ALERTS, "alert_id")})
"""
