"""Compare manifests with a reference Merkle tree built level by level. All documents are synthetic."""

import pytest
from pyspark.sql.functions import lit

from kerbwatch.llm.manifest import (
    Layout,
    build_manifest,
    diff_against_manifest,
    compute_merkle_root,
    verify,
)
from kerbwatch.llm.ranks import add_ordered_id, rank_within_groups
from kerbwatch.llm.time_forward import MessageQueue
from tests.llm.plain import hash_leaf, manifest_of
from tests.llm.support import sort_rows, make_random_text
from tests.support import make_df

DOCUMENT_SCHEMA = dict(
    zip(Layout.fields, ["bigint", "string", "string", "bigint", "string"])
)


def make_documents_df(spark, rows):
    conflicting_columns = (
        "leaf",
        "root",
        "proof",
        "tag",
        "digest",
        "rank",
        "serial",
        "found",
    )
    return make_df(spark, DOCUMENT_SCHEMA, rows).withColumns(
        {name: lit("own") for name in conflicting_columns}
    )


def collect_entries(manifest) -> list[tuple]:
    return sort_rows(
        (*row[:-1], [tuple(step) for step in row.proof]) for row in manifest.collect()
    )


def make_edge_case_rows() -> list[tuple]:
    sizes = {
        None: 4,
        "": 1,
        "hot": 244,
        "a,b_c": 2,
        "Z": 3,
        "é": 9,
        "😀": 10,
        "ｚ": 27,
        "-": 28,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 37 % 401 - 9, source, "en", n, make_random_text(n, 4))
        for n, source in enumerate(sources)
    ]
    rows += [
        (None, "Z", None, None, None),
        (None, "Z", "", 0, ""),
        (500, "Z", "-", -1, "-"),
    ]
    return [
        *rows,
        rows[7],
        (*rows[8][:4], "Another text"),
        (501, "é", "de", 1, "long " * 300_000),
    ]


@pytest.fixture
def many_ranges(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.mark.parametrize(("fanout", "band_levels"), [(3, 8), (3, 2), (2, 3)])
def test_manifest_matches_reference_on_edge_cases_across_layouts(
    spark, many_ranges, fanout, band_levels
):
    rows = make_edge_case_rows()
    layout = Layout(fanout=fanout, band_levels=band_levels)
    manifest = build_manifest(make_documents_df(spark, rows), layout)
    assert collect_entries(manifest) == sort_rows(manifest_of(rows, fanout))
    verification_df = verify(make_documents_df(spark, rows), manifest, layout)
    assert sort_rows(verification_df.select("verified")) == [(True,)] * len(rows)


def test_only_modified_and_unknown_rows_fail_verification(spark):
    rows = [(n, "ab"[n % 2], "en", 5, f"text\n{n}") for n in range(12)]
    manifest = build_manifest(make_documents_df(spark, rows))
    modified_rows = [
        *rows[:3],
        (3, "b", "en", 5, "text3"),
        (4, "b", *rows[4][2:]),
        (5, "b", None, 5, None),
    ]
    modified_rows += [(99, *rows[0][1:]), (None, *rows[0][1:])]
    actual = {
        row.doc_id: row
        for row in verify(make_documents_df(spark, modified_rows), manifest).collect()
    }
    assert {doc_id for doc_id, row in actual.items() if row.verified} == {0, 1, 2}
    assert (
        actual[3].leaf == hash_leaf(rows[3]) and actual[3].folded_root != actual[3].root
    )
    assert tuple(actual[99]) == (99, None, None, None, None, None, False) and len(
        actual
    ) == len(modified_rows)


def test_missing_and_duplicated_rows_change_root_and_appear_in_diff(spark):
    rows = [(n, "ab"[n % 2], "en", 5, f"text {n}") for n in range(8)]
    rows += [rows[0], (None, "a", None, None, "no id")]
    manifest = build_manifest(make_documents_df(spark, rows))
    assert (
        compute_merkle_root(make_documents_df(spark, rows[::-1]))
        == manifest.first().root
    )
    assert diff_against_manifest(make_documents_df(spark, rows), manifest).isEmpty()

    incomplete_df = make_documents_df(spark, [*rows[:7], rows[1]])
    assert all(row.verified for row in verify(incomplete_df, manifest).collect())
    assert compute_merkle_root(incomplete_df) != manifest.first().root
    modified_rows = [
        *rows[:6],
        rows[1],
        (*rows[6][:4], None),
        (*rows[9][:4], ""),
        (99, *rows[0][1:]),
    ]
    assert sort_rows(
        diff_against_manifest(make_documents_df(spark, modified_rows), manifest)
    ) == sort_rows(
        [
            (0, 0, 1, 0),
            (1, 0, 0, 1),
            (6, 1, 0, 0),
            (7, 0, 1, 0),
            (99, 0, 0, 1),
            (None, 0, 1, 1),
        ]
    )


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    row = (1, None, None, None, None)
    leaf = hash_leaf(row)
    empty_df = make_documents_df(spark, [])
    assert collect_entries(build_manifest(make_documents_df(spark, [row]))) == [
        (1, None, 0, leaf, leaf, leaf, [])
    ]
    assert (
        verify(empty_df, build_manifest(empty_df)).isEmpty()
        and compute_merkle_root(empty_df) is None
    )


def test_queue_merges_stored_and_sent_messages_and_rejects_late_sends():
    queue = MessageQueue([((1,), "a"), ((1,), "b"), ((5,), "c")])
    delivered = []
    for label, messages in queue:
        delivered.append((*label, "".join(messages)))
        if label == (1,):
            for target, message in [(7, "z"), (5, "y"), (3, "x"), (5, "w")]:
                queue.send((target,), message)
    assert delivered == [(1, "ab"), (3, "x"), (5, "cyw"), (7, "z")]
    with pytest.raises(ValueError):
        queue.send((7,), "late")


def test_ranks_skewed_key_with_tied_rows_across_range_partitions(spark, many_ranges):
    df = spark.range(900).selectExpr("if(id < 800, NULL, id % 3) AS key", "0 AS same")
    assert (
        max(
            row[1]
            for row in add_ordered_id(df, "key").groupBy("range").count().collect()
        )
        < 200
    )
    sizes = {None: 800, 0: 33, 1: 33, 2: 34}
    assert sort_rows(
        rank_within_groups(df, "key", "same").select("key", "rank", "group_size")
    ) == sort_rows(
        (key, rank, size) for key, size in sizes.items() for rank in range(size)
    )
