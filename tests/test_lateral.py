"""Tests for lateral rules that filter or explode rows, and work orders. Agent responses are synthetic."""

import json
import random

import pytest

from kerbwatch.cli import main
from kerbwatch.jobs.work_orders import (
    CREW_ORDERS_RULE,
    failed_calls_table,
    record_work_orders,
)
from kerbwatch.operators.agent_answers import with_response_sections
from kerbwatch.operators.lateral import PythonRule, SqlRule, expand
from kerbwatch.sources.tables import StreamTable
from kerbwatch.streaming.job import StreamJob
from tests.support import Inbox, call, make_df, collect_rows, values

NUMBER_SCHEMA = {"id": "bigint", "number": "int"}
DIVISOR_SCHEMA = {"divisor": "int", "label": "string"}
RULES = {
    "python": PythonRule(
        lambda number: (
            (d, f"{d}|{number}") for d in range(2, number or 0) if number % d == 0
        ),
        ["number"],
        DIVISOR_SCHEMA,
    ),
    "sql": SqlRule(
        "transform(filter(sequence(2, 99), d -> d < number AND number % d = 0),"
        " d -> struct(d, concat(d, '|', number)))",
        DIVISOR_SCHEMA,
    ),
}


def make_agent_response(request, reply='{"status": "accepted"}') -> str:
    return f"Operations Summary:\nDone.\n\nDispatch JSON:\n{request}\n\nAPI Response:\n{reply}"


def make_dispatch_request(crews) -> str:
    return json.dumps({"action": "dispatch_battery_crew", "zone": 7, "crews": crews})


@pytest.mark.parametrize("kind", RULES)
@pytest.mark.parametrize("keep_empty", [False, True])
def test_expand_matches_reference_implementation(spark, kind, keep_empty):
    rng = random.Random(3)
    records = [(n // 2, rng.choice([None, *range(60)])) for n in range(200)] + [
        (None, 12)
    ] * 2
    expected = [
        (*record, *rule_output, None)
        for record in records
        for rule_output in list(RULES["python"].call(record[1]))
        or [(None, None)] * keep_empty
    ]
    actual = expand(make_df(spark, NUMBER_SCHEMA, records), RULES[kind], keep_empty)
    assert collect_rows(actual) == collect_rows(
        make_df(spark, {**NUMBER_SCHEMA, **DIVISOR_SCHEMA, "error": "string"}, expected)
    )


@pytest.mark.parametrize("kind", RULES)
def test_rule_supports_streaming_without_shuffle(spark, root, kind, capsys):
    inbox = Inbox(spark, root, "agent_calls").deliver([call(6, None), call(7, None)])

    def apply_rule(calls):
        return expand(calls.selectExpr("int(call_id) AS number"), RULES[kind])

    table = StreamTable(spark, f"{root}/divisors", DIVISOR_SCHEMA)
    StreamJob(
        [table.writer(apply_rule(inbox.stream()), f"{root}/checkpoint")], table
    ).catch_up()
    assert values(table.read(), "label") == ["2|6", "3|6"]
    apply_rule(inbox.read()).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_rejects_rule_with_conflicting_column_name(spark):
    with pytest.raises(ValueError, match="number"):
        expand(
            make_df(spark, NUMBER_SCHEMA, []),
            SqlRule("array(struct(1))", {"Number": "int"}),
        )


def test_only_delivered_dispatches_create_one_order_per_crew_id(spark, root):
    valid_crew = {"crew_id": "c1", "assigned_zone": "Quay", "priority": 1}
    crews = [
        "c9",
        None,
        valid_crew,
        {"crew_id": 7},
        {"crew_id": "c1"},
        {"crew_id": "", "priority": "p"},
    ]
    responses = [
        make_agent_response(make_dispatch_request(crews)),
        make_agent_response(
            make_dispatch_request([valid_crew]), '{"status": "Accepted"}'
        ),
        make_agent_response(make_dispatch_request([valid_crew]) + "}"),
        make_agent_response(make_dispatch_request(valid_crew)),
        make_agent_response(make_dispatch_request(json.dumps([valid_crew]))),
        make_agent_response(json.dumps({"action": "move", "crews": [valid_crew]})),
        None,
    ]
    calls = make_df(
        spark, "agent_calls", [call(n, text) for n, text in enumerate(responses)]
    )
    for _ in range(2):
        orders = record_work_orders(calls, root).read()
        assert values(orders, "call_id", *CREW_ORDERS_RULE.columns) == [
            (0, "", 6, None, "p"),
            (0, "c1", 3, "Quay", None),
        ]
    assert (
        expand(with_response_sections(calls), CREW_ORDERS_RULE, keep_empty=True).count()
        == 8
    )


def test_call_is_quarantined_when_custom_rule_fails(spark, root):
    def extract_crew_ids(request):
        for item in json.loads(request)["crews"]:
            yield item if item == "bare" else (item["crew_id"],)

    crew_lists = [[{"crew_id": "c1"}] * 2, [], [{"crew_id": "c2"}, {}], ["bare"]]
    calls = [
        call(n, make_agent_response(make_dispatch_request(crews)))
        for n, crews in enumerate(crew_lists)
    ]
    rule = PythonRule(extract_crew_ids, ["dispatch_json"], {"crew": "string"})
    orders = record_work_orders(make_df(spark, "agent_calls", calls), root, rule).read()
    assert values(orders, "call_id", "zone", "crew") == [(0, "Quay", "c1")] * 2
    failed_df = failed_calls_table(spark, root).read()
    assert values(failed_df, "call_id", "split(error, ':')[0]") == [
        (2, "KeyError"),
        (3, "TypeError"),
    ]


def test_work_orders_cli_command(spark, root, capsys):
    Inbox(spark, root, "agent_calls").deliver(
        [call(1, make_agent_response(make_dispatch_request([{"crew_id": "c"}])))]
    )
    assert main(["work-orders", root, f"{root}/orders"]) == 0
    assert capsys.readouterr().out.startswith("1 work orders")
