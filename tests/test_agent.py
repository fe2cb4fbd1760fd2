"""Tests for running a dispatch agent and auditing its responses. All agent turns are synthetic."""

import json

import pytest

from kerbwatch.functions import reports
from kerbwatch.jobs.agents import dispatch_by_agent
from kerbwatch.models.calls import Model
from kerbwatch.models.offline import RULE_AGENT
from kerbwatch.operators import agent_answers
from kerbwatch.plans.dispatch import agent_dispatch
from kerbwatch.plans.dispatch_sql import SENT_REQUESTS
from kerbwatch.plans.streams import stream_agent_dispatch
from kerbwatch.plans.streams_sql import CLOSED_SURGE_ACTIONS
from kerbwatch.sources.schemas import REPORT_SECTIONS
from tests.support import make_alert, call, make_df, collect_rows, values

CREWS = [("c1", "Quay", True), ("c2", None, True)]


def make_agent_response(request="{}", reply="{}", summary="Done.") -> str:
    return f"Operations Summary:\n{summary}\n\nDispatch JSON:\n{request}\n\nAPI Response:\n{reply}"


def make_agent_calls_df(spark, *responses):
    return make_df(
        spark,
        "agent_calls",
        [call(n, response) for n, response in enumerate(responses)],
    )


def test_extracts_sections_from_edge_case_responses(spark):
    cases = {
        make_agent_response("{1}", "{2}", "A\nB\nC"): ("A\nB\nC", "{1}", "{2}"),
        make_agent_response("```json\n{1}\n```", "```json {2}```\n"): (
            "Done.",
            "{1}",
            "{2}",
        ),
        "Sure. Operations Summary: no\n"
        + make_agent_response().replace(":\n", ": \t\n"): ("Done.", "{}", "{}"),
        make_agent_response(summary="", request="```json\n```"): (None, None, "{}"),
        make_agent_response().replace("\n", "\r\n"): (None, None, "{}"),
        make_agent_response().replace("Dispatch JSON:", "**Dispatch JSON:**"): (
            None,
            None,
            "{}",
        ),
        "Operations Summary:\nA\n\nDispatch JSON:\n{": ("A", None, None),
        "x" * 50_000
        + make_agent_response(summary="y" * 50_000): ("y" * 50_000, "{}", "{}"),
        None: (None, None, None),
    }
    rows = values(
        agent_answers.with_response_sections(make_agent_calls_df(spark, *cases)),
        "call_id",
        *REPORT_SECTIONS,
    )
    assert [row[1:] for row in rows] == list(cases.values())


def test_single_line_summary_option_rejects_multiline_summaries(spark):
    calls_df = make_agent_calls_df(
        spark,
        make_agent_response(summary="One"),
        make_agent_response(summary="One\nTwo"),
    )
    sections_df = calls_df.withColumns(
        reports.extract_sections("response", single_line_summary=True)
    )
    assert values(sections_df, "ops_summary") == [None, "One"]


def test_audit_accepts_only_correctly_typed_fields(spark):
    valid_request = {
        "action": "dispatch_battery_crew",
        "zone": "7",
        "estimated_swaps_needed": 32.5,
        "crews": [None],
        "move_tasks_suppressed": True,
    }
    mistyped_request = {
        name: json.dumps(value) for name, value in valid_request.items()
    } | {"zone": 7}
    calls = [
        call(1, make_agent_response(json.dumps(valid_request))),
        call(2, make_agent_response(json.dumps(mistyped_request))),
        call(
            3,
            make_agent_response(
                json.dumps(valid_request | {"estimated_swaps_needed": 34, "crews": []}),
                "",
            ),
        ),
        call(4, make_agent_response(json.dumps(valid_request) + "!")),
        call(5, make_agent_response(json.dumps(valid_request)), alert_id=99),
    ]
    alerts_df = make_df(
        spark, "surge_alerts", [make_alert(zone="7", event_confirmed=True)]
    )
    audit_df = agent_answers.audit_rules(
        make_df(spark, "agent_calls", calls), alerts_df
    )
    assert values(audit_df, *audit_df.columns) == [
        (1, True, True, True, True, True, True, True),
        (2, True, True, False, False, False, False, False),
        (3, False, True, True, True, False, True, False),
        (4, True, False, None, None, None, None, None),
        (5, True, True, None, None, None, None, None),
    ]


def test_crew_load_counts_a_crew_once_per_call(spark):
    crew_entries = [
        {"crew_id": crew_id} for crew_id in ("c1", "c1", "c2", "ghost", 7, None)
    ] + ["c1", None]
    response = make_agent_response(json.dumps({"zone": 7, "crews": crew_entries}))
    calls = [call(1, response), call(2, response), call(3, response, zone="Park")]
    crews_df = make_df(spark, "swap_crews", CREWS)
    crew_load_df = agent_answers.summarize_crew_load(
        make_df(spark, "agent_calls", calls), crews_df
    )
    assert values(
        crew_load_df, "crew_id", "calls", "surges", "on_roster", "out_of_zone"
    ) == [
        ("c1", 3, 2, True, 1),
        ("c2", 3, 2, True, None),
        ("ghost", 3, 2, False, None),
    ]


def test_surge_counts_as_delivered_if_any_call_was_delivered(spark):
    alerts_df = make_df(
        spark,
        "surge_alerts",
        [make_alert(1, 0), make_alert(2, 1), make_alert(3, 1), make_alert(4, 2)],
    )
    calls = [
        call(
            1, make_agent_response(reply='{"status": "queued"}'), alert_id=99, window=0
        ),
        call(2, None, window=0),
        call(3, make_agent_response(reply='{"status": "Accepted"}'), window=1),
        call(4, None, window=1),
    ]
    undelivered_df = agent_answers.find_undelivered_surges(
        alerts_df, make_df(spark, "agent_calls", calls)
    )
    assert values(undelivered_df, *undelivered_df.columns[2:]) == [
        (2, 2, 4, None),
        (4, 0, None, None),
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [(agent_dispatch, SENT_REQUESTS), (stream_agent_dispatch, CLOSED_SURGE_ACTIONS)],
    ids=["alerts", "chain"],
)
def test_offline_agent_requests_match_rule_based_dispatch(
    spark, data_dir, sql, query, statement
):
    def parse_requests(rows):
        return {
            (r["zone"], r["window_time"]): json.loads(r["dispatch_json"]) for r in rows
        }

    actual = collect_rows(query(spark, data_dir))
    expected = sql(statement)
    assert {(row["outcome"], row["rounds"], row["api_response"]) for row in actual} == {
        ("answered", 3, '{"status":"queued"}')
    }
    assert len(actual) == len(expected)
    assert parse_requests(actual) == parse_requests(expected)


def test_enforces_agent_guardrails_and_retries_unanswered_surges(spark, root):
    def make_dispatch_call(zone, note):
        request = {"action": "dispatch_battery_crew", "zone": zone, "note": note}
        return {"tool": "send_dispatch", "arguments": request}

    tool_calls_by_zone = {
        "endless": [{"tool": "list_crews"}] * 9,
        "twice": [make_dispatch_call("twice", 1), make_dispatch_call("twice", 2)],
        "stray": [make_dispatch_call("elsewhere", 1), {"tool": "move_scooters"}],
        "chatty": [{"tool": "notify_staff", "arguments": {"message": "Crowded"}}],
    }

    def scripted_agent(transcript):
        messages = json.loads(transcript)
        tool_calls = tool_calls_by_zone[json.loads(messages[1]["content"])["zone"]]
        results = [
            message["content"] for message in messages if message["role"] == "tool"
        ]
        return (
            json.dumps(tool_calls[len(results)])
            if len(results) < len(tool_calls)
            else " ".join(results)
        )

    zones = [*tool_calls_by_zone, "crashing"]
    alerts_df = make_df(
        spark,
        "surge_alerts",
        [make_alert(n, zone=zone) for n, zone in enumerate(zones)],
    )
    crews_df = make_df(spark, "swap_crews", CREWS)
    responses_df = dispatch_by_agent(
        alerts_df, crews_df, root, Model(scripted_agent), max_rounds=4
    ).read()

    assert values(responses_df, "zone", "outcome", "rounds") == [
        ("chatty", "answered", 2),
        ("crashing", "failed", 1),
        ("endless", "round_limit", 4),
        ("stray", "answered", 3),
        ("twice", "answered", 3),
    ]
    assert (
        values(responses_df.filter("zone = 'stray'"), "response")[0].count('"error"')
        == 2
    )
    (sent_request,) = values(spark.read.parquet(f"{root}/outbox"), "dispatch_json")
    assert json.loads(sent_request) == make_dispatch_call("twice", 1)["arguments"]
    assert values(spark.read.parquet(f"{root}/notices"), "message") == ["Crowded"]

    responses_df = dispatch_by_agent(alerts_df, crews_df, root, RULE_AGENT).read()
    assert values(responses_df, "outcome") == ["answered"] * 5
    assert values(spark.read.parquet(f"{root}/outbox"), "zone") == [
        "crashing",
        "endless",
        "twice",
    ]
