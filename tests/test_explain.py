"""Tests for surge descriptions and explanations. Documents and model responses are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException

from kerbwatch.functions import wording
from kerbwatch.jobs.explanations import (
    NO_DOCUMENTS_ERROR,
    Explainer,
    enrich_alerts,
    record_answers,
)
from kerbwatch.models.calls import Embedder, Model
from kerbwatch.operators import explain
from kerbwatch.plans import retrieval
from kerbwatch.plans.retrieval_sql import ACTIVE_EVENTS, DESCRIPTIONS, FLAT_HITS
from tests.support import make_alert, make_df, collect_rows, values

NOTES = [
    (
        1,
        "gala",
        "# Night Gala\n\nAt the Quay from 9:00 PM to 2:00 AM, with 12,400 guests.",
    ),
    (2, None, "Rowing in the Park between 6:00 AM and 8:00 AM."),
    (3, "blank", "* * *"),
]
WINDOWS_PER_HOUR = 12


def run_enrichment(spark, root, alerts, notes=NOTES, **explainer_kwargs):
    inputs = make_df(spark, "surge_alerts", alerts), make_df(
        spark, "event_documents", notes
    )
    return collect_rows(
        enrich_alerts(*inputs, root, Explainer(**explainer_kwargs)).read()
    )


def test_dayparts_change_on_the_hour(spark):
    alerts = [make_alert(hour, hour * WINDOWS_PER_HOUR + 11) for hour in range(24)]
    rows = collect_rows(
        explain.with_description(make_df(spark, "surge_alerts", alerts))
    )
    assert [row["daypart"] for row in rows] == (
        ["late night"] * 2
        + ["off-peak"] * 5
        + ["morning commute"] * 3
        + ["off-peak"]
        + ["midday"] * 3
        + ["off-peak"] * 3
        + ["evening"] * 3
        + ["nightlife"] * 3
        + ["late night"]
    )
    descriptions = [row["description"] for row in rows]
    assert (
        "12:59 AM (00:59) during late night hours (11:00 PM - 2:00 AM)."
        in descriptions[0]
    )
    assert "4:59 PM (16:59) during off-peak hours." in descriptions[16]


def test_uplift_rounds_half_away_from_zero_and_handles_zero_forecast(spark):
    cases = [(41, 3), (17, 16), (15, 16), (5, 0), (5, None)]
    alerts = [
        make_alert(n, dropoff_count=c, expected_dropoffs=e)
        for n, (c, e) in enumerate(cases)
    ]
    described_df = explain.with_description(make_df(spark, "surge_alerts", alerts))
    rows = collect_rows(
        described_df.withColumn("whole", wording.uplift_pct(whole_multiples=True))
    )
    assert [row["uplift_pct"] for row in rows] == [1266.7, 6.3, -6.3, None, None]
    assert [row["whole"] for row in rows] == [1200, 0, 0, None, None]
    assert (
        "Expected: n/a dropoffs, Actual: 5 dropoffs (+n/a%)." in rows[4]["description"]
    )


def test_time_range_spanning_midnight_explains_only_surges_within_it(spark, root):
    alerts = [make_alert(1, 11), make_alert(2, 24), make_alert(3, 80)]
    alerts += [make_alert(4, is_surge=False), make_alert(5, is_surge=None)]
    in_range, out_of_range, unnamed = run_enrichment(spark, root, alerts)

    assert [row["event_driven"] for row in (in_range, out_of_range, unnamed)] == [
        True,
        False,
        True,
    ]
    assert {in_range["top_chunk_1"], in_range["top_chunk_2"]} == {
        NOTES[0][2],
        NOTES[1][2],
    }
    assert in_range["top_chunk_3"] is None
    for substring in ("Night Gala", "12,400", "9:00 PM to 2:00 AM", "19%"):
        assert substring in in_range["anomaly_reason"]
    assert out_of_range["anomaly_reason"].startswith("No event was found")
    assert "an unnamed event, from 6:00 AM to 8:00 AM" in unnamed["anomaly_reason"]
    assert run_enrichment(spark, root, alerts) == [in_range, out_of_range, unnamed]


def test_surges_are_retained_when_there_are_no_documents(spark, root):
    (row,) = run_enrichment(spark, root, [make_alert()], notes=[])
    assert (row["top_chunk_1"], row["event_driven"]) == (None, False)


def test_clock_times_use_configured_time_zone(spark, root):
    local_midnight_alert = make_alert(window=4 * WINDOWS_PER_HOUR)
    (row,) = run_enrichment(
        spark, root, [local_midnight_alert], time_zone="America/Halifax"
    )
    assert "Night Gala" in row["anomaly_reason"]


def test_custom_models_are_used_for_retrieval_and_generation(spark, root):
    def fake_generate(prompt):
        if "in Park" in prompt:
            raise TimeoutError("slow")
        return f"  {prompt.split('Source: ')[1].split()[0]}\n"

    embedder = Embedder(lambda text: ["Quay" in text, "Park" in text], dimensions=2)
    alerts = [make_alert(1), make_alert(2, 50, zone="Park")]
    succeeded, failed = run_enrichment(
        spark, root, alerts, embedder=embedder, writer=Model(fake_generate)
    )
    assert succeeded["anomaly_reason"] == "gala"
    assert failed["top_chunk_1"] == NOTES[1][2]
    assert failed["anomaly_reason"].startswith("No event was found")
    assert (succeeded["writer_error"], failed["writer_error"]) == (
        None,
        "TimeoutError: slow",
    )


def test_query_embedding_error_fails_the_job(spark, root):
    embedder = Embedder(lambda text: [1 / ("surge" not in text)], dimensions=1)
    with pytest.raises(SparkRuntimeException, match="a question failed"):
        run_enrichment(spark, root, [make_alert()], embedder=embedder)


def test_only_failed_prompts_are_retried(spark, root):
    alerts = make_df(spark, "surge_alerts", [make_alert(1), make_alert(2)])
    prompts = alerts.selectExpr("*", "string(alert_id) AS prompt")
    initial_df = record_answers(
        prompts, root, Model(lambda prompt: {"1": " first "}[prompt])
    ).read()
    assert values(initial_df, "anomaly_reason", "error") == [
        (None, "KeyError: '2'"),
        ("first", None),
    ]
    retried_df = record_answers(prompts, root, Model(lambda prompt: "second")).read()
    assert values(retried_df, "anomaly_reason", "error") == [
        ("first", None),
        ("second", None),
    ]


def test_prompt_sections_are_in_order(spark, data_dir, sql):
    descriptions = {row["alert_id"]: row["description"] for row in sql(DESCRIPTIONS)}
    for alert_id, context, prompt in retrieval.rag_prompts(spark, data_dir).collect():
        assert prompt.endswith(
            f"USER QUERY: {descriptions[alert_id]}\n\nRETRIEVED DOCUMENTS:\n{context}"
            "Provide only the reason, no additional text."
        )


def test_each_surge_is_explained_from_its_retrieved_documents(spark, data_dir, sql):
    top_chunks = {row["alert_id"]: row["top_chunk_1"] for row in sql(FLAT_HITS)}
    ids_with_hits = {row["alert_id"] for row in sql(FLAT_HITS) if row["hit_count"]}
    explanations = collect_rows(retrieval.model_explanations(spark, data_dir))
    assert len(explanations) == len(sql(DESCRIPTIONS))
    for row in explanations:
        if top_chunks.get(row["alert_id"]):
            assert row["anomaly_reason"].split('"')[1] in top_chunks[row["alert_id"]]
        elif row["alert_id"] in ids_with_hits:
            assert row["anomaly_reason"].startswith("No document")
        else:
            assert (row["anomaly_reason"], row["error"]) == (None, NO_DOCUMENTS_ERROR)


def test_reasons_name_the_top_ranked_active_event(spark, data_dir, sql):
    events_by_rank_desc = sql(f"FROM ({ACTIVE_EVENTS}) ORDER BY hit_rank DESC")
    event_names = {
        row["alert_id"]: row["event_name"] or "an unnamed event"
        for row in events_by_rank_desc
    }
    ids_with_hits = {row["alert_id"] for row in sql(FLAT_HITS) if row["hit_count"]}
    rows = retrieval.anomaly_reasons(spark, data_dir).collect()
    for alert_id, event_driven, reason, has_hits in rows:
        assert (event_driven, has_hits) == (
            alert_id in event_names,
            alert_id in ids_with_hits,
        )
        fallback = "No event was found" if has_hits else "No documents were retrieved"
        assert event_names.get(alert_id, fallback) in reason


def test_alert_without_documents_is_retried_once_it_has_a_prompt(spark, root):
    alerts = make_df(spark, "surge_alerts", [make_alert(1)])
    writer = Model(lambda prompt: "a fair")
    for prompt_sql, expected in (
        ("string(NULL)", (None, NO_DOCUMENTS_ERROR)),
        ("'why?'", ("a fair", None)),
    ):
        table = record_answers(
            alerts.selectExpr("*", f"{prompt_sql} AS prompt"), root, writer
        )
        assert values(table.read(), "anomaly_reason", "error") == [expected]
