"""Repair conversation structure: blank, duplicate and truncated turns, and incorrect roles.

The text column is read once to flag faults and again to populate the repaired turns; all
intermediate steps use narrow rows. These are sorted into balanced ranges and split into *segments*
of bounded length, so even a very long conversation is distributed across tasks. The distinct
segment signatures are solved together on the ``turn_grammar`` suffix graph, with each task handling
one range of the graph.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    desc,
    expr,
    left,
    length,
    lit,
    reverse,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from kerbwatch.llm.ranks import add_ordered_id
from kerbwatch.llm.rows import text_or_empty
from kerbwatch.llm.tuples import map_tuples
from kerbwatch.llm.turn_grammar import (
    DOOMED,
    END,
    STATES,
    EditCosts,
    SuffixGraph,
    find_best_repair,
)
from kerbwatch.session import staged

FAULTS = ("blank", "duplicate", "truncated")

_SPACES = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_PREFIX_LENGTH = 64
# Number of salt values for the join key, to avoid skew when many segments share a signature.
_LANES = 256


@dataclass(frozen=True)
class RepairResult:
    """A per-conversation fault report and the repaired turns.

    ``report`` has one row per conv_id: the ``gaps`` in its turn numbers, a count for each of
    ``FAULTS``, the number of ``illegal`` adjacent role pairs, and the repair's ``cost`` and
    ``audit``. ``turns`` has the repaired rows as (conv_id, position, role, text, edit, turn), where
    ``turn`` is the original turn number, or null for an inserted row.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), stretch_rows: int = 256
) -> RepairResult:
    """Repair rows of (conv_id, turn, role, text) with the minimum edit cost.

    A repaired conversation is either empty, or an optional system turn followed by user/assistant
    pairs; roles are identified by their first letter. Each row is kept (K), assigned a new role (R)
    or deleted (D), and an empty turn may be inserted (I) anywhere. The audit string lists these edit
    codes; cost ties are broken by its ASCII order. Each row gets the first fault that applies:

    - ``blank``: the text is only ASCII whitespace. The row is deleted.
    - ``duplicate``: an earlier row in the conversation has the same role and text. It is deleted.
    - ``truncated``: the text doesn't end in ``.``, ``!`` or ``?``, ignoring trailing whitespace.

    Rows are ordered by turn (nulls first), then role, the first 64 characters of the text, and its
    digest. A null role or text is treated as empty. Rows with a null conv_id are dropped, other
    columns are ignored, and empty input gives empty results. ``gaps`` is null if it overflows 64
    bits. ``stretch_rows`` caps the segment size and never affects results. ``turns`` is read twice.
    """
    if stretch_rows < 1:
        raise ValueError("stretch_rows must be positive")
    keyed = _add_dedup_key(turns)
    flagged = _flag_faults(keyed)
    segments = _split_into_segments(flagged, stretch_rows)
    audits = staged(
        _audit_segments(segments, costs).join(segments, ["conv_id", "first"])
    )
    return RepairResult(
        _build_report(flagged, audits), _apply_repairs(keyed, flagged, audits)
    )


def _add_dedup_key(turns: DataFrame) -> DataFrame:
    """Drop null conv_ids, fill null roles and texts, and add a deduplication ``key``."""
    id_cols = (col(name).cast("bigint") for name in ("conv_id", "turn"))
    rows = turns.select(
        *id_cols, *(text_or_empty(name).alias(name) for name in ("role", "text"))
    )
    content = concat_ws(":", "conv_id", length("role"), "role", "text")
    return rows.filter("conv_id IS NOT NULL").withColumn(
        "key", unhex(sha2(content, 256))
    )


def _flag_faults(keyed: DataFrame) -> DataFrame:
    """Drop the text and add a ``serial`` row number and a nullable ``fault`` column."""
    last_char = right(rtrim("text", lit(_SPACES)), lit(1)).alias("ending")
    prefix = left("text", lit(_PREFIX_LENGTH)).alias("opening")
    narrow = keyed.select("conv_id", "turn", "role", prefix, "key", last_char)
    ordered = add_ordered_id(narrow, "conv_id", "turn", "role", "opening", "key")
    key_stats = ordered.groupBy("key").agg(
        expr("min(serial) AS original"), expr("count(*) n")
    )
    fault = (
        when(col("ending") == "", "blank")
        .when(col("serial") > col("original"), "duplicate")
        .when(~col("ending").isin(*_SENTENCE_ENDS), "truncated")
    )
    joined = ordered.join(staged(key_stats.filter("n > 1")), "key", "left")
    return staged(
        joined.select("conv_id", "turn", "role", "key", "serial", fault.alias("fault"))
    )


def _split_into_segments(flagged: DataFrame, stretch_rows: int) -> DataFrame:
    """Return (conv_id, first, roles, signature) per segment; ``first`` is its starting serial."""
    encoded = flagged.selectExpr(
        "*",
        "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o') AS initial",
        f"CASE WHEN fault IS NULL THEN initial WHEN fault = 'truncated' THEN upper(initial)"
        f" ELSE '{DOOMED}' END AS symbol",
    )
    grouped = encoded.groupBy("conv_id", expr(f"serial div {stretch_rows}"))
    segments = grouped.agg(
        expr("sort_array(collect_list(struct(serial, initial, symbol))) AS rows")
    )
    return staged(
        segments.selectExpr(
            "conv_id",
            "rows[0].serial AS first",
            "array_join(rows.initial, '') AS roles",
            "array_join(rows.symbol, '') AS signature",
        )
    )


def _audit_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Return (conv_id, first, cost, audit) for each segment of a conversation's optimal repair."""

    def combine_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, conv_rows in groupby(rows, itemgetter(0)):
            solved = (
                (
                    segment,
                    {
                        sink: _unpack_solutions(*solution)
                        for _, _, sink, *solution in candidates
                    },
                )
                for segment, candidates in groupby(conv_rows, itemgetter(0, 1))
            )
            yield from (
                (*segment, cost, audit)
                for segment, cost, audit in find_best_repair(solved)
            )

    is_last = col("first") == F.max("first").over(Window.partitionBy("conv_id"))
    sinks = when(is_last, lit([END])).otherwise(lit([str(state) for state in STATES]))
    exploded = segments.withColumn("sinks", sinks).selectExpr(
        "*", "explode(sinks) AS sink"
    )
    salted = exploded.selectExpr(
        "*", "signature || sink AS word", f"pmod(xxhash64(first), {_LANES}) AS lane"
    )
    candidates = salted.join(staged(_solve_repairs(salted, costs)), ["word", "lane"])
    descending = candidates.repartition("conv_id").sortWithinPartitions(
        "conv_id", desc("first")
    )
    return map_tuples(
        descending.select("conv_id", "first", "sink", "costs", "audits"),
        combine_segments,
        "conv_id bigint, first bigint, cost bigint, audit string",
    )


def _solve_repairs(salted: DataFrame, costs: EditCosts) -> DataFrame:
    """Return (word, lane, costs, audits), with both arrays indexed by grammar state.

    A cost is null if the sink is unreachable. Two tasks share only the graph nodes on the single
    path at the boundary between their ranges.
    """

    def solve_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        graph = SuffixGraph(costs)
        for word, salts in rows:
            state_costs, audits = zip(*graph.solve(word))
            yield word, salts, [
                None if cost == math.inf else cost for cost in state_costs
            ], audits

    distinct = salted.groupBy("word").agg(collect_set("lane").alias("lanes"))
    schema = (
        "word string, lanes array<bigint>, costs array<bigint>, audits array<string>"
    )
    solved = map_tuples(distinct.orderBy(reverse("word")), solve_partition, schema)
    return solved.selectExpr("word", "explode(lanes) AS lane", "costs", "audits")


def _unpack_solutions(costs: list[int | None], audits: list[str]) -> tuple:
    return tuple(
        (math.inf if cost is None else cost, audit)
        for cost, audit in zip(costs, audits)
    )


def _build_report(flagged: DataFrame, audits: DataFrame) -> DataFrame:
    span = "CAST(max(turn) AS decimal(20, 0)) - min(turn) + 1"
    fault_counts = flagged.groupBy("conv_id").agg(
        expr(f"try_cast(coalesce({span}, 0) - count(DISTINCT turn) AS bigint) AS gaps"),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULTS),
    )
    parts = sort_array(collect_list(struct("first", "roles", "audit"))).alias("parts")
    repairs = audits.groupBy("conv_id").agg(F.sum("cost").alias("cost"), parts)
    return fault_counts.join(repairs, "conv_id").selectExpr(
        *fault_counts.columns,
        "bigint(regexp_count(array_join(parts.roles, ''), '(?!su|ua|au).(?=.)')) AS illegal",
        "cost",
        "array_join(parts.audit, '') AS audit",
    )


def _apply_repairs(
    keyed: DataFrame, flagged: DataFrame, audits: DataFrame
) -> DataFrame:
    """Apply the edits. Roles are assigned from the end, where valid ones always alternate."""

    def length_without(edit: str, audit_expr: str) -> str:
        return f"length(replace({audit_expr}, '{edit}'))"

    row_count = length_without("D", "audit")
    with_offsets = audits.selectExpr(
        "*",
        f"sum({row_count}) OVER (PARTITION BY conv_id ORDER BY first) - {row_count} AS earlier",
        f"sum({row_count}) OVER (PARTITION BY conv_id) AS total",
    )
    edits = with_offsets.repartition("first").selectExpr(
        "*", "posexplode(split(audit, '')) AS (n, edit)"
    )
    output_rows = edits.filter("edit != 'D'").selectExpr(
        "conv_id",
        f"earlier + {length_without('D', 'left(audit, n)')} AS position",
        "if((total - position) % 2 = 0, 'user', 'assistant') AS due",
        "edit",
        f"first + {length_without('I', 'left(audit, n)')} AS serial",
    )
    inserted = output_rows.filter("edit = 'I'").selectExpr(
        "conv_id",
        "position",
        "due AS role",
        "'' AS text",
        "edit",
        "bigint(NULL) AS turn",
    )
    return inserted.union(
        output_rows.filter("edit != 'I'")
        .join(flagged.drop("conv_id"), "serial")
        .join(keyed.select("key", "text").dropDuplicates(["key"]), "key")
        .selectExpr(
            "conv_id", "position", "if(edit = 'K', role, due)", "text", "edit", "turn"
        )
    )
