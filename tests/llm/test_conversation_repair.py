"""Test conversation repair against a reference edit-script search. All chat turns are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import lit

from kerbwatch.llm.conversation_repair import repair_conversations
from kerbwatch.llm.turn_grammar import END, START, EditCosts, SuffixGraph
from tests.llm.plain import find_min_cost_repair, repairs
from tests.llm.support import sort_rows
from tests.support import make_df

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def make_conversations_df(spark, rows):
    conflicting_columns = (
        "key",
        "serial",
        "range",
        "first",
        "audit",
        "position",
        "fault",
    )
    return make_df(spark, TURN_SCHEMA, rows).withColumns(
        {name: lit("own") for name in conflicting_columns}
    )


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(11)
    roles = [*["user", "assistant"] * 4, "system", "tool", "agent", "User", "", None]
    endings = [".", ".", "!", "?\n ", "", "…", ".\N{NO-BREAK SPACE}"]

    def make_text() -> str | None:
        message = f"Line {rng.randrange(40)}{rng.choice(endings)}"
        return rng.choice([*[message] * 9, "Again.", None, "", " \t\v\r\n"])

    turn_counts = {
        **{conv_id: rng.randrange(1, 9) for conv_id in range(-5, 90)},
        90: 600,
        None: 3,
    }
    rows = [
        (
            conv_id,
            rng.choice([*[turn] * 8, None, 3 * turn]),
            rng.choice(roles),
            make_text(),
        )
        for conv_id, num_turns in turn_counts.items()
        for turn in range(num_turns)
    ]
    rows += [(91, None, "user", "Same.")] * 70 + [
        (92, 0, "user", "long " * 200_000 + "end.")
    ]
    return [*rows, *rows[:20]]


def test_finds_optimal_script_for_short_signatures_and_solves_each_suffix_once():
    signatures = [
        "".join(symbols) + END
        for size in range(5)
        for symbols in product("suaoUAx", repeat=size)
    ]
    graph = SuffixGraph()
    for signature in sorted(signatures, key=lambda signature: signature[::-1]):
        turns = [
            (symbol.lower(), "" if symbol == "x" else f"{n}{'.' * symbol.islower()}")
            for n, symbol in enumerate(signature[:-1])
        ]
        assert (
            graph.solve(signature)[START]
            == find_min_cost_repair(turns, exhaustive=True)[:2]
        )
    assert graph.nodes == len(signatures)


@pytest.mark.parametrize("stretch_rows", [1, 5, 256])
def test_edge_case_repairs_match_reference_for_any_chunk_size(spark, stretch_rows):
    rows = make_edge_case_rows()
    result = repair_conversations(
        make_conversations_df(spark, rows), stretch_rows=stretch_rows
    )
    expected = repairs(rows)
    assert sort_rows(result.report) == sort_rows(
        report for report, _ in expected.values()
    )
    assert sort_rows(
        result.turns.select("conv_id", "position", "role", "text")
    ) == sort_rows(
        (conv_id, position, *turn)
        for conv_id, (_, repaired) in expected.items()
        for position, turn in enumerate(repaired)
    )


def test_repairs_with_custom_edit_costs(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi!"),
        (1, 5, "user", "Anyone?"),
    ]
    rows += [
        (1, 6, "assistant", "Yes."),
        (2, -(2**63), "user", "So"),
        (2, 2**63 - 1, None, None),
    ]
    result = repair_conversations(
        make_conversations_df(spark, rows), EditCosts(insert=1, delete=2)
    )
    assert sort_rows(result.report) == [
        (1, 3, 0, 0, 0, 1, 1, "KKIKK"),
        (2, None, 1, 0, 1, 1, 4, "DD"),
    ]
    assert sort_rows(result.turns.drop("conv_id")) == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "Hi!", "K", 1),
        (2, "assistant", "", "I", None),
        (3, "user", "Anyone?", "K", 5),
        (4, "assistant", "Yes.", "K", 6),
    ]


def test_handles_empty_input_and_rejects_invalid_costs(spark):
    result = repair_conversations(make_conversations_df(spark, []))
    assert result.report.isEmpty() and result.turns.isEmpty()
    with pytest.raises(ValueError):
        EditCosts(insert=0)
