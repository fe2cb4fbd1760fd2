"""Tests for validating, publishing, merging and exporting events. Lines are synthetic, many corrupt."""

import json
import math
import random

import pytest

from kerbwatch.functions.strict_json import parse_object
from kerbwatch.operators import keyed
from kerbwatch.session import configured
from kerbwatch.sources.schemas import EVENT
from tests.support import START, timestamp_at, make_event, make_df, values

EVENT_PAYLOAD = {name: make_event()[name] for name in EVENT} | {
    "event_ts": int(START.timestamp() * 1000)
}
VALID_LINE = json.dumps(EVENT_PAYLOAD)


def make_json_line(**fields) -> str:
    return json.dumps(EVENT_PAYLOAD | fields)


def make_line_with_raw_field(field_name: str, raw_value: str) -> str:
    """Return a JSON line with ``raw_value`` inserted verbatim as the value of ``field_name``."""
    return make_json_line(**{field_name: "@@"}).replace('"@@"', raw_value)


def make_upload_df(spark, lines):
    return make_df(
        spark,
        "ride_event_lines",
        [(n, "a.jsonl", line) for n, line in enumerate(lines)],
    )


def reference_validation(line: str):
    def reject_constant(constant):
        raise ValueError(constant)

    def matches_type(value, column_type):
        if column_type == "string":
            return type(value) is str
        if column_type == "double":
            return type(value) in (int, float) and math.isfinite(value)
        if column_type == "int":
            return type(value) is int and -(2**31) <= value < 2**31
        return type(value) is int and -62135596800000 <= value < 253402300800000

    try:
        record = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return "malformed" if line.strip() else "blank", None
    if not isinstance(record, dict):
        return "malformed", None
    errors = [("missing_field", name) for name in EVENT if record.get(name) is None]
    errors += [
        ("wrong_type", name)
        for name in EVENT
        if not matches_type(record.get(name), EVENT[name])
    ]
    return errors[0] if errors else ("valid", None)


def test_duplicate_json_keys_keep_last_value_at_any_depth(spark):
    cases = {
        r'{"a":[{"k":1,"j":{"k":0},"\u006b" : "}\":{"},{"k":3}]}': ('}":{', "0", "3"),
        '{"a":{"k":1,"k":2},"a":[{"k":4}]}': ("4", None, None),
        '{"a":[{"k":1,"k":2}]} x': (None, None, None),
    }
    parsed_df = make_upload_df(spark, list(cases)).withColumn(
        "found", parse_object("line", ["a"])
    )
    extract_exprs = (
        f"try_variant_get(found.a, '${path}', 'string')"
        for path in ("[0].k", "[0].j.k", "[1].k")
    )
    assert {
        line: tuple(extracted)
        for line, *extracted in parsed_df.selectExpr("line", *extract_exprs).collect()
    } == cases


def test_saturated_key_bitmap_preserves_all_rows(spark, monkeypatch):
    monkeypatch.setattr(keyed, "SIEVE_WORDS", 1)
    ids_df = spark.range(200).selectExpr("nullif(id, 0) AS id")
    candidate_ids, unmatched_ids = (
        values(split_df, "id")
        for split_df in keyed.split_by_key_bitmap(ids_df, ids_df.limit(40), ["id"])
    )
    assert set(candidate_ids) > {None, *range(1, 40)}
    assert (
        len(candidate_ids + unmatched_ids)
        == len({*candidate_ids, *unmatched_ids})
        == 200
    )
