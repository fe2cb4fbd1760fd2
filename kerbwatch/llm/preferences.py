"""Format preference pairs as a prompt and two loss-masked completions, using only SQL expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    isnotnull,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from kerbwatch.llm.rows import let, text_or_empty

SIDES = ("chosen", "rejected")

_MASK_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening role \\n text closing \\n``. Defaults to ChatML.

    The loss mask covers the text and closing marker of each ``trained_role`` turn.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def __post_init__(self):
        if min(len(self.opening), len(self.closing)) < 2:
            raise ValueError(
                "markers need two characters or more, so that they can be defused"
            )

    def clean(self, turns: Column) -> Column:
        """Drop null turns, fill null fields, and escape embedded markers with a zero-width space."""
        escape_pattern = "|".join(
            f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
            for marker in (self.opening, self.closing)
        )

        def escape_markers(value: Column) -> Column:
            has_marker = value.contains(self.opening) | value.contains(self.closing)
            escaped = regexp_replace(value, escape_pattern, "\N{ZERO WIDTH SPACE}")
            return when(has_marker, escaped).otherwise(value)

        def clean_turn(turn: Column) -> Column:
            role = escape_markers(coalesce(turn["role"], lit(self.missing_role)))
            return struct(
                role.alias("role"),
                escape_markers(text_or_empty(turn["text"])).alias("text"),
            )

        return coalesce(transform(F.filter(turns, isnotnull), clean_turn), array())

    def render(self, turns: Column) -> Column:
        """Render already cleaned ``turns`` as a single string."""
        opening = lit(self.opening)
        closing = lit(self.closing + "\n")
        rendered_turns = transform(
            turns,
            lambda turn: concat(
                opening, turn["role"], lit("\n"), turn["text"], closing
            ),
        )
        return array_join(rendered_turns, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask spans of ``render(turns)`` as end-exclusive code point offsets."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["position"] + len(self.opening) + length(turn["role"]) + 1
            end = start + length(turn["text"]) + len(self.closing)
            span = struct(start.alias("start"), end.alias("end"))
            appended = array_append(acc["spans"], span)
            spans = when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return struct((end + 1).alias("position"), spans.alias("spans"))

        initial = struct(
            lit(0).alias("position"), array().cast(_MASK_SCHEMA).alias("spans")
        )
        return aggregate(turns, initial, accumulate_spans)["spans"]


def format_pairs(
    pairs_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render (pair_id, chosen, rejected) rows, where each side is an array of (role, text) turns.

    ``prompt`` contains the first ``prompt_turns`` turns, which both sides share, and is excluded
    from the loss. ``chosen`` and ``rejected`` become the remaining completions, each with a
    ``_mask`` column of loss spans. No rows are dropped: ``status`` is ``identical`` if the sides
    are equal, ``no_answer`` if a side has nothing to train on, ``no_prompt`` if there is no common
    prefix, and otherwise ``ok``.

    Null conversations and texts are treated as empty, null turns are skipped, and null roles
    default to the template's ``missing_role``. The id is passed through, so it may be null or
    duplicated.
    """
    compared_df = _compare_sides(pairs_df.select("pair_id", *SIDES), template)
    return _render_pairs(compared_df.withColumn("status", _pair_status()), template)


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Group (pair_id, side, turn, role, text) rows into one row per pair and apply ``format_pairs``.

    The sides are aligned by position, so turn numbers only need to increase. Turns are ordered by
    ``turn``, then role, then text, nulls first. Rows are deduplicated before the shuffle, so a task
    collects no more data for a pair than its output row contains. Rows with a null pair_id or an
    invalid side are dropped, and empty input returns no rows.
    """
    turn = struct("turn", "role", "text")
    side_aggs = (
        sort_array(collect_set(when(col("side") == s, turn))).alias(s) for s in SIDES
    )
    valid_df = turns_df.filter(col("pair_id").isNotNull() & col("side").isin(*SIDES))
    return format_pairs(valid_df.groupBy("pair_id").agg(*side_aggs), template)


def _compare_sides(pairs_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Clean both sides, count their common leading turns, and find each side's last answer."""

    def find_last_answer(side: str) -> Column:
        answer_indices = transform(
            side, lambda turn, i: when(turn["role"] == template.trained_role, i)
        )
        return coalesce(array_max(answer_indices), lit(-1))

    turn_matches = zip_with(
        *SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    first_mismatch = array_position(array_append(turn_matches, False), False)
    return pairs_df.withColumns(
        {side: template.clean(col(side)) for side in SIDES}
    ).withColumns(
        {
            "prompt_turns": (first_mismatch - 1).cast("int"),
            "differs": col("chosen") != col("rejected"),
            **{f"last_{side}": find_last_answer(side) for side in SIDES},
        }
    )


def _pair_status() -> Column:
    chosen_has_answer, rejected_has_answer = (
        col(f"last_{side}") >= col("prompt_turns") for side in SIDES
    )
    return (
        when(~col("differs"), "identical")
        .when(~(chosen_has_answer & rejected_has_answer), "no_answer")
        .when(col("prompt_turns") == 0, "no_prompt")
        .otherwise("ok")
    )


def _render_pairs(pairs_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_completion(side: str) -> Column:
        def render_with_mask(turns: Column) -> Column:
            text = template.render(turns)
            mask = template.mask(turns)
            return struct(text.alias(side), mask.alias(f"{side}_mask"))

        return let(
            F.slice(side, col("prompt_turns") + 1, size(side)), render_with_mask
        ).alias(side)

    prompt = template.render(F.slice("chosen", 1, col("prompt_turns"))).alias("prompt")
    nested_df = pairs_df.select(
        "pair_id", "status", "prompt_turns", prompt, *map(render_completion, SIDES)
    )
    return nested_df.select(
        "pair_id", "status", "prompt_turns", "prompt", "chosen.*", "rejected.*"
    )
