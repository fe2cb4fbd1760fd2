"""Tests for the physical plan properties that matter for performance at scale."""

import random
import re

import pytest

from kerbwatch.jobs.documents import index_messages
from kerbwatch.operators import explain, notes, search, surges
from kerbwatch.plans import learning, retrieval
from kerbwatch.sources.inputs import read_table
from tests.support import Inbox, make_alert


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df, mode="simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return get_physical_plan


def test_detection_scans_five_columns_once_without_python_udfs(spark, data_dir, plan):
    plan_text = plan(
        surges.detect(read_table(spark, data_dir, "ride_events")), "formatted"
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert len(read_schema.split(",")) == 5
    assert "EqualTo(event_type,dropoff)" in plan_text
    assert len(re.findall(r"\) Exchange", plan_text)) == 3
    assert "Python" not in plan_text


def test_filter_on_model_output_does_not_duplicate_model_call(spark, data_dir, plan):
    embedded_df = explain.embed_messages(read_table(spark, data_dir, "event_documents"))
    assert plan(embedded_df.filter("error IS NULL")).count("call_model") == 1


def test_latest_documents_applies_window_group_limit_before_shuffle(
    spark, data_dir, plan
):
    plan_text = plan(
        notes.get_latest_documents(read_table(spark, data_dir, "event_documents"))
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_text)


def test_exact_search_repartitions_documents_only_to_avoid_a_single_task(
    spark, data_dir, root, plan
):
    def get_search_input_plan(input_dir):
        return plan(retrieval.vector_search_exact(spark, input_dir)).split(
            "MapInArrow"
        )[1]

    for name in ("question_vectors", "document_vectors"):
        read_table(spark, data_dir, name).repartition(4).write.parquet(
            f"{root}/{name}.parquet"
        )
    assert "Exchange" not in get_search_input_plan(root)
    assert "Exchange RoundRobin" in get_search_input_plan(data_dir)


def test_blockwise_search_shuffles_each_side_once(spark, data_dir, plan):
    questions_df = search.filter_usable_vectors(
        read_table(spark, data_dir, "question_vectors"), "alert_id"
    )
    targets_df = search.filter_usable_vectors(
        read_table(spark, data_dir, "document_vectors"), "vector_id"
    )
    plan_text = plan(
        search.find_nearest_neighbours(questions_df, targets_df, block_rows=3)
    )
    assert plan_text.split("FlatMapCoGroupsInArrow")[1].count("Exchange") == 2


def test_text_lookup_broadcasts_small_hit_set_without_shuffling_corpus(spark, root):
    texts = [random.Random(n).randbytes(2000).hex(" ", 50) for n in range(60)]
    vectors = [[n + 1.0, 1.0] + [0.0] * 1022 for n in range(60)]
    document_inbox = Inbox(spark, root, "event_documents").deliver(
        zip(range(60), texts, texts)
    )
    Inbox(spark, root, "document_vectors").deliver(
        zip(range(60), "d" * 60, texts, vectors)
    )
    Inbox(spark, root, "question_vectors").deliver([(1, vectors[0])])
    alerts_df = Inbox(spark, root, "surge_alerts").deliver([make_alert(1)]).read()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        for result_df in (
            explain.enrich(
                alerts_df,
                index_messages(document_inbox.read(), f"{root}/vectors").read(),
            ),
            retrieval.top_hits_wide(spark, root),
            learning.learned_document_search(spark, root),
        ):
            assert result_df.collect()
            final_plan = (
                result_df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .split("Initial Plan")[0]
            )
            nodes = re.findall(
                r"Exchange|\w+Join|FileScan.*(?:chunk|document_text)#", final_plan
            )
            (scan_index,) = (
                n for n, node in enumerate(nodes) if node.startswith("FileScan")
            )
            assert nodes[scan_index - 1] == "BroadcastHashJoin"
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
