"""DuckDB reference SQL for the document queries."""

from kerbwatch.plans.events_sql import json_object_sql

_ATTENDANCE_PATTERN = r"(?:^|\D)(\d{1,3}(?:,\d{3})+)(?:\D|$)"
# DuckDB has no regex lookbehind, so each digit sequence is prefixed with a marker instead.
_TIME_PATTERN = r"\x01(1[0-2]|[1-9]):\x01([0-5]\d) (AM|PM)"
_TIME_RANGE_PATTERN = f"{_TIME_PATTERN}(?: and | to | - |-){_TIME_PATTERN}"


def is_valid_vector_sql(vector: str) -> str:
    """Build a SQL predicate checking that ``vector`` has 1,024 finite values, not all zero."""
    return f"""(len({vector}) = 1024 AND len(list_filter({vector}, lambda x: isfinite(x))) = 1024
        AND len(list_filter({vector}, lambda x: x != 0)) > 0)"""


def hashed_vectors_sql(source_sql: str, text_col: str) -> str:
    """Build SQL that adds the ``token_count`` and hashed ``embedding`` of ``text_col``."""
    return rf"""
SELECT * EXCLUDE (positions, counts), coalesce(len(positions), 0) AS token_count,
       sqrt(list_dot_product(counts, counts)) AS length,
       CASE WHEN length > 0 THEN list_transform(counts, lambda c: (c / length)::FLOAT) END embedding
FROM (
    SELECT * EXCLUDE (tally),
           list_transform(range(1024), lambda i: coalesce(tally[i], 0)::DOUBLE) AS counts
    FROM (
        SELECT *, list_transform(regexp_extract_all(lower({text_col}), '[\pL\pN]+'),
                                 lambda word: ('0x' || md5(word)[:8])::BIGINT % 1024) AS positions,
               list_histogram(positions) AS tally
        FROM ({source_sql})
    )
)
"""


def event_facts_sql(source_sql: str, text_col: str) -> str:
    """Build SQL that adds the event facts parsed from ``text_col``, one row per time range."""

    def parse_minute_sql(group: int) -> str:
        hours, minutes, am_pm = (
            f"regexp_extract_all(marked, '{_TIME_RANGE_PATTERN}', {group + offset})[range_no]"
            for offset in range(3)
        )
        return f"({hours}::INT % 12 + if({am_pm} = 'PM', 12, 0)) * 60 + {minutes}::INT"

    return rf"""
SELECT * EXCLUDE (marked, ranges),
       if(starts_with({text_col}, '# '), regexp_extract({text_col}, '^# ([^\r\n]*)', 1), document_id)
           AS event_name,
       {parse_minute_sql(1)} AS start_minute,
       {parse_minute_sql(4)} AS end_minute,
       try_cast(replace(regexp_extract({text_col}, '{_ATTENDANCE_PATTERN}', 1), ',', '') AS BIGINT) AS attendance
FROM (
    SELECT *, unnest(generate_series(least(ranges, 1), ranges))::INT AS range_no
    FROM (
        SELECT *, regexp_replace({text_col}, '(\d+)', chr(1) || '\1', 'g') AS marked,
               len(regexp_extract_all(marked, '{_TIME_RANGE_PATTERN}')) AS ranges
        FROM ({source_sql})
    )
)
"""


def minute_of_day_sql(ts: str) -> str:
    """Build SQL for the UTC minute of day of ``ts``."""
    return f"(epoch_ms({ts}) // 60000 % 1440)::INT"


def covers_minute_sql(minute: str) -> str:
    """Build a SQL predicate checking that ``minute`` is in ``[start_minute, end_minute)``.

    The range may wrap past midnight.
    """
    return f"""if(start_minute <= end_minute, {minute} >= start_minute AND {minute} < end_minute,
        {minute} >= start_minute OR {minute} < end_minute)"""


_CURRENT_DOCUMENTS = """
FROM event_documents
WHERE document_id IS NOT NULL
QUALIFY message_id = max(message_id) OVER (PARTITION BY document_id)
"""

HASHED_MESSAGES = f"""
SELECT message_id, document_id, token_count, embedding
FROM ({hashed_vectors_sql("FROM event_documents", "document_text")})
"""

MESSAGE_VECTORS = f"""
SELECT message_id, document_id, document_text AS chunk, embedding
FROM ({hashed_vectors_sql("FROM event_documents", "document_text")})
WHERE token_count > 0
"""

CURRENT_VECTORS = (
    f"FROM ({MESSAGE_VECTORS}) SEMI JOIN ({_CURRENT_DOCUMENTS}) USING (message_id)"
)

PARSED_EMBEDDING_RESPONSES = f"""
SELECT reply_id, message_id, outcome, len(embedding)::INT AS dimensions, embedding
FROM (
    SELECT *,
           CASE WHEN http_status IS NULL THEN 'no_reply'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN object IS NULL THEN 'bad_json'
                WHEN json_type(object, '$.data[0].embedding') = 'ARRAY' AND list_has_all(
                    ['DOUBLE', 'BIGINT', 'UBIGINT'], json_type(object, '$.data[0].embedding[*]')
                ) THEN 'ok'
                ELSE 'no_embedding' END AS outcome,
           CASE WHEN outcome = 'ok' THEN try_cast(object -> '$.data[0].embedding' AS FLOAT[]) END
               AS embedding
    FROM (SELECT *, {json_object_sql("body")} AS object FROM embedding_replies)
)
"""

VALIDATED_VECTORS = f"""
SELECT document_id, vector_id, chunk, embedding,
       sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS norm
FROM document_vectors
WHERE document_id IS NOT NULL AND chunk IS NOT NULL AND {is_valid_vector_sql("embedding")}
QUALIFY vector_id = max(vector_id) OVER (PARTITION BY document_id)
"""

MERGED_VECTORS = f"""
WITH updates AS (
    SELECT document_id, document_text, embedding
    FROM ({PARSED_EMBEDDING_RESPONSES}) JOIN event_documents USING (message_id)
    WHERE {is_valid_vector_sql("embedding")} AND document_id IS NOT NULL AND document_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY message_id DESC, reply_id DESC) = 1
)
SELECT document_id, coalesce(document_text, chunk) AS chunk,
       coalesce(updates.embedding, stored.embedding) AS embedding,
       CASE WHEN chunk IS NULL THEN 'inserted' WHEN document_text IS NULL THEN 'kept'
            ELSE 'replaced' END AS merge_result
FROM ({VALIDATED_VECTORS}) AS stored FULL JOIN updates USING (document_id)
"""

VECTOR_STORE_AUDIT = """
SELECT CASE WHEN embedding IS NULL THEN 'no_vector'
            WHEN len(embedding) != 1024 THEN 'wrong_length'
            WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 1024 THEN 'not_finite'
            WHEN len(list_filter(embedding, lambda x: x != 0)) = 0 THEN 'all_zero'
            WHEN document_id IS NULL THEN 'no_id'
            WHEN chunk IS NULL THEN 'no_chunk'
            ELSE 'ok' END AS finding,
       count(*) AS stored_rows, count(DISTINCT document_id) AS documents,
       min(len(embedding))::INT AS min_dimensions, max(len(embedding))::INT AS max_dimensions
FROM document_vectors
GROUP BY finding
"""

STORE_DRIFT = f"""
WITH stored AS (
    SELECT document_id, vector_id, chunk, count(*) OVER (PARTITION BY document_id) AS copies
    FROM document_vectors
    WHERE document_id IS NOT NULL
    QUALIFY vector_id = max(vector_id) OVER (PARTITION BY document_id)
)
SELECT document_id, message_id, vector_id, coalesce(copies, 0) AS stored_copies,
       CASE WHEN vector_id IS NULL THEN 'missing' WHEN message_id IS NULL THEN 'orphan'
            WHEN document_text IS DISTINCT FROM chunk THEN 'stale' ELSE 'current' END AS sync_status
FROM ({_CURRENT_DOCUMENTS}) FULL JOIN stored USING (document_id)
"""

EVENT_FACTS = f"""
SELECT message_id, range_no, document_id, event_name, start_minute, end_minute, attendance
FROM ({event_facts_sql("FROM event_documents", "document_text")})
"""

ZONE_COVERAGE = f"""
SELECT *, surge_windows > 0 AND documents = 0 AS uncovered
FROM (
    SELECT zone, city,
           (SELECT count(*) FROM ({_CURRENT_DOCUMENTS})
            WHERE contains(lower(document_text), lower(listed.zone))) AS documents,
           (SELECT count(DISTINCT window_time) FROM surge_alerts
            WHERE is_surge AND zone = listed.zone) AS surge_windows
    FROM service_zones AS listed
)
"""

EVENT_CANDIDATES = f"""
WITH named AS MATERIALIZED (
    SELECT * EXCLUDE (document_text)
    FROM (SELECT DISTINCT zone FROM surge_alerts)
    JOIN ({event_facts_sql(_CURRENT_DOCUMENTS, "document_text")})
      ON contains(lower(document_text), lower(zone))
), matches AS (
    SELECT DISTINCT alert_id, message_id, document_id, event_name, attendance
    FROM surge_alerts JOIN named USING (zone)
    WHERE {covers_minute_sql(minute_of_day_sql("window_time"))}
)
SELECT alert_id, count(message_id) OVER (PARTITION BY alert_id) AS candidates,
       document_id, event_name, attendance
FROM surge_alerts LEFT JOIN matches USING (alert_id)
WHERE is_surge
QUALIFY 1 = row_number() OVER (
    PARTITION BY alert_id ORDER BY attendance DESC NULLS LAST, message_id)
"""
