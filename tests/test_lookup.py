"""Tests for file pruning in ID lookups and for the compressed vector search built on them."""

import random
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pytest

from kerbwatch.jobs import code_index
from kerbwatch.jobs.compression import CompressedStore
from kerbwatch.jobs.explanations import Explainer
from kerbwatch.operators.quantization import Quantizer
from kerbwatch.plans.retrieval import compressed_vector_search
from kerbwatch.plans.retrieval_sql import NEAREST_VECTORS
from kerbwatch.sources import lookup
from kerbwatch.sources.lookup import LookupTable
from kerbwatch.sources.schemas import MESSAGE_TEXT
from kerbwatch.streaming.documents import explain_surges
from tests.support import (
    GALA_DOCUMENT,
    Inbox,
    make_alert,
    make_df,
    collect_rows,
    values,
)
from tests.vectors import (
    make_questions_df,
    make_clustered_vectors,
    collect_hits,
    brute_force_hits,
    recall_at_k,
    store,
    l2_normalize,
)

NAME_SCHEMA = {"id": "bigint", "name": "string"}


def make_names_df(spark, ids, name="first"):
    return make_df(spark, NAME_SCHEMA, [(row_id, name) for row_id in ids])


def get_input_files(df) -> list[Path]:
    return [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]


def test_lookup_reads_one_file_per_id_with_sparse_ids(spark, root, monkeypatch):
    rng = random.Random(5)
    ids = [-(2**63), 2**63 - 1, *(rng.randrange(-(2**62), 2**62) for _ in range(300))]
    table = LookupTable(spark, root, NAME_SCHEMA, rows_per_range=10, rows_per_page=2)
    assert table.around(make_names_df(spark, [1])).isEmpty()
    table.replace(make_names_df(spark, [*ids, None]))
    assert (
        values(table.read(), "id") == sorted(ids)
        and len(get_input_files(table.read())) == 31
    )

    keys_df = make_names_df(spark, [*ids[:3], ids[0], None])
    assert values(table.around(keys_df), "id") == sorted(ids[:3])
    assert len(get_input_files(table.around(keys_df))) == 3
    for limit_name, expected_file_count in (
        ("MAX_PUSHED_IDS", 3),
        ("MAX_PRUNING_IDS", 31),
    ):
        monkeypatch.setattr(lookup, limit_name, 2)
        assert len(get_input_files(table.around(keys_df))) == expected_file_count
        assert values(
            table.around(keys_df).join(keys_df, "id", "semi"), "id"
        ) == sorted(ids[:3])


def test_append_skips_existing_ids_and_compacts_small_ranges(spark, root, monkeypatch):
    monkeypatch.setattr(lookup, "_SPARE_RANGES", 2)
    table = LookupTable(spark, root, NAME_SCHEMA, rows_per_range=100)
    for batch_no, ids in enumerate([[], [5, 1], [5, 9], [5], [3, 7], [2]]):
        table.append_unseen(make_names_df(spark, ids, str(batch_no)))
    assert (
        values(table.read(), "concat(id, ':', name)")
        == "1:1 2:5 3:4 5:1 7:4 9:2".split()
    )
    assert len(get_input_files(table.read())) == 2


def test_single_surge_batch_reads_only_files_containing_its_hits(spark, root):
    messages = make_df(
        spark,
        "event_documents",
        [GALA_DOCUMENT, *((n, None, f"w{n}") for n in range(10, 70))],
    )
    explainer = Explainer(
        texts=LookupTable(spark, f"{root}/texts", MESSAGE_TEXT, rows_per_range=4)
    )
    vectors = explainer.load(messages, f"{root}/vectors")
    alerts = Inbox(spark, root, "surge_alerts").deliver([make_alert()])
    full_scan_df = Explainer().enrich(alerts.read(), vectors.read())

    hit_ids = full_scan_df.selectExpr("explode(hit_message_ids) AS message_id")
    pruned_files = set(get_input_files(explainer.texts.read())) - set(
        get_input_files(explainer.texts.around(hit_ids))
    )
    assert len(pruned_files) >= 13
    for file in pruned_files:
        file.write_text("deliberately corrupted for the test")
    job = explain_surges(alerts.stream(), vectors, root, explainer)
    job.catch_up()
    assert collect_rows(job.output.read()) == collect_rows(
        full_scan_df.select(*job.output.schema)
    )


def make_topic_vectors(count: int, seed: int, dimensions: int = 128) -> np.ndarray:
    """Generate synthetic embeddings, each a noisy sum of three randomly chosen topic vectors."""
    topics = np.random.default_rng(0).normal(size=(60, dimensions))
    rng = np.random.default_rng(seed)
    mixtures = topics[rng.integers(60, size=(count, 3))].sum(axis=1)
    return (mixtures + rng.normal(0.3, 0.5, mixtures.shape)).astype(np.float32)


def test_quantized_search_has_high_recall_and_reads_an_eighth_of_the_bytes(
    spark, root, monkeypatch
):
    targets = make_topic_vectors(12_000, seed=1)
    queries = make_topic_vectors(60, seed=2)
    compressed = CompressedStore(
        spark, root, Quantizer(128, sample_rows=3000), rows_per_range=50
    )
    size = compressed.build(store(spark, targets))
    assert size.vectors == 12_000 and size.code_bytes < size.vector_bytes / 16

    hits_df = compressed.search(make_questions_df(spark, queries))
    assert recall_at_k(hits_df, queries, targets) >= 0.9
    cosines = l2_normalize(queries) @ l2_normalize(targets).T
    hit_rows = collect_rows(hits_df)
    assert all(
        abs(r["score"] - cosines[r["alert_id"], r["vector_id"]]) < 1e-6
        for r in hit_rows
    )
    assert (
        np.mean([abs(row["estimated_score"] - row["score"]) for row in hit_rows])
        <= 0.05
    )
    assert {row["code_bytes"] for row in hit_rows} == {18}

    scanned_files = []
    original_around = LookupTable.around

    def track_scanned_files(table, wanted):
        scanned_files.extend(get_input_files(scan := original_around(table, wanted)))
        return scan

    monkeypatch.setattr(LookupTable, "around", track_scanned_files)
    assert (
        compressed.search(make_questions_df(spark, queries[:1]), limit=10).count() == 3
    )
    bytes_read = (
        size.code_bytes
        + size.codebook_bytes
        + sum(file.stat().st_size for file in scanned_files)
    )
    assert (
        len(scanned_files) <= 13
        and bytes_read <= (size.vector_bytes + size.text_bytes) / 8
    )


def test_empty_store_can_be_extended_and_duplicates_rank_by_id(spark, root):
    targets = np.concatenate([make_topic_vectors(20, seed=3, dimensions=16)] * 4)
    queries = [*make_topic_vectors(3, seed=4, dimensions=16), 2 * targets[0]]
    invalid_rows = [
        (-1, None, None, [0.0] * 16),
        (-2, None, None, [1.0]),
        (-3, None, None, None),
    ]
    compressed = CompressedStore(spark, root, Quantizer(16))
    queries_df = make_questions_df(spark, [*queries, None])
    assert (
        compressed.build(make_df(spark, "document_vectors", invalid_rows)).vectors == 0
    )
    assert compressed.search(queries_df).isEmpty()
    for num_vectors in (1, 80):
        compressed.extend(store(spark, targets[:num_vectors]))
    assert collect_hits(compressed.search(queries_df, limit=80)) == brute_force_hits(
        queries, targets
    )


def test_query_reads_only_codes_of_probed_cells_even_when_skewed(
    spark, root, monkeypatch
):
    monkeypatch.setattr(code_index, "_SHELVES", "ceil(cell_size / 500)")
    targets = make_clustered_vectors(4000, seed=1, copies=2000)
    queries = make_clustered_vectors(40, seed=2)
    compressed = CompressedStore(spark, root, Quantizer(16, 2), scanned_codes=400)
    assert compressed.build(store(spark, targets)).vectors == 6000
    assert (
        recall_at_k(
            compressed.search(make_questions_df(spark, queries)), queries, targets
        )
        >= 0.9
    )

    code_counts = []
    original_around = LookupTable.around

    def track_scanned_codes(table, wanted):
        scan = original_around(table, wanted)
        if table.key == "shelf":
            code_counts.append(values(scan.groupBy("shelf").count(), "count"))
        return scan

    monkeypatch.setattr(LookupTable, "around", track_scanned_codes)
    assert collect_hits(
        compressed.search(make_questions_df(spark, targets[:1]))
    ) == brute_force_hits(targets[:1], targets)
    assert compressed.search(make_questions_df(spark, -targets[:1])).count() == 3
    skewed_counts, typical_counts = code_counts
    assert (
        sum(skewed_counts) > 2000
        and max(skewed_counts) < 600
        and 400 <= sum(typical_counts) < 1000
    )


def test_growing_store_retrains_and_recovers_from_failed_extend(
    spark, root, monkeypatch
):
    targets = make_clustered_vectors(1500, seed=3)
    queries = make_clustered_vectors(40, seed=4)
    compressed = CompressedStore(spark, root, Quantizer(16, 2), scanned_codes=200)
    for num_vectors in (1, 1000):
        compressed.extend(store(spark, targets[:num_vectors]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(code_index.CodeIndex, "add_unseen", lambda *_: 1 / 0)
        compressed.extend(store(spark, targets))
    assert compressed.size().vectors == 1000
    for batch in (targets, []):
        compressed.extend(store(spark, batch))
    assert compressed.size().vectors == 1500
    assert (
        recall_at_k(
            compressed.search(make_questions_df(spark, queries), limit=20),
            queries,
            targets,
        )
        >= 0.9
    )


def test_compressed_search_returns_exact_hits_and_chunks_on_sample_data(
    spark, data_dir, sql
):
    actual = collect_rows(compressed_vector_search(spark, data_dir))
    chunks_sql = "(SELECT vector_id, chunk FROM document_vectors)"
    expected = sql(
        f"FROM ({NEAREST_VECTORS}) JOIN {chunks_sql} USING (vector_id) ORDER BY 1, 2"
    )
    assert [{name: row[name] for name in expected[0]} for row in actual] == expected
    assert (
        np.mean([abs(row["estimated_score"] - row["score"]) for row in actual]) <= 0.05
    )
