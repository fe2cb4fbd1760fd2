"""Compare the built-in queries with their DuckDB reference SQL on the sample tables."""

import pytest

from kerbwatch.plans import (
    dispatch,
    dispatch_sql,
    retrieval,
    retrieval_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows

# Maps each query to its reference SQL and the free-text columns that the SQL omits.
PROMPT_QUERIES = {
    retrieval.rag_prompts: (retrieval_sql.PROMPT_CONTEXTS, ["prompt"]),
    retrieval.enriched_anomalies: (retrieval_sql.ENRICHED_ALERTS, ["anomaly_reason"]),
    streams.stream_enriched_anomalies: (
        retrieval_sql.ENRICHED_ALERTS,
        ["anomaly_reason"],
    ),
    dispatch.dispatch_battery_crews: (dispatch_sql.ALERT_ACTIONS, ["ops_summary"]),
    dispatch.events_to_actions: (
        dispatch_sql.SURGE_ACTIONS,
        ["anomaly_reason", "ops_summary"],
    ),
    streams.stream_events_to_actions: (
        streams_sql.CLOSED_SURGE_ACTIONS,
        ["anomaly_reason", "ops_summary"],
    ),
}


@pytest.mark.parametrize("query", PROMPT_QUERIES)
def test_query_matches_reference_sql_except_free_text_columns(
    spark, data_dir, sql, query
):
    reference_sql, text_columns = PROMPT_QUERIES[query]
    result_df = query(spark, data_dir)
    expected = sql(reference_sql)
    assert expected
    assert_same_rows(result_df.drop(*text_columns), expected)
    assert all(
        text and text == text.strip()
        for row in result_df[text_columns].collect()
        for text in row
    )
