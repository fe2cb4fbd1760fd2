"""Tests that per-task memory stays bounded regardless of row count. All data is synthetic."""

import mmap
import os
import tracemalloc
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from kerbwatch import session
from kerbwatch.functions import matrices
from kerbwatch.models.calls import Embedder, Model, embed, generate
from kerbwatch.models.word_hashing import word_hashing
from kerbwatch.operators import blocks, cells, index, search, vehicles
from kerbwatch.sources.tables import StreamTable
from kerbwatch.streaming import zone_state
from kerbwatch.streaming.job import StreamJob
from tests.support import make_event, make_df, values
from tests.vectors import (
    make_questions_df,
    make_clustered_vectors,
    collect_hits,
    brute_force_hits,
    store,
    l2_normalize,
)

MIB = 1 << 20
# Keep a reference to each memory pool: it must outlive every buffer allocated from it.
COUNTING_POOLS = []


def measure_peak_memory(func):
    """Call ``func`` and return its result and the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def measure_peak_memory_with_arrow(func):
    """Like ``measure_peak_memory``, but also include the peak bytes allocated by Arrow."""
    original_pool = pa.default_memory_pool()
    COUNTING_POOLS.append(pool := pa.proxy_memory_pool(original_pool))
    pa.set_memory_pool(pool)
    try:
        result, peak_bytes = measure_peak_memory(func)
        return result, peak_bytes + pool.max_memory()
    finally:
        pa.set_memory_pool(original_pool)


def make_batched_table(**columns):
    return pa.Table.from_batches(pa.table(columns).to_batches(100))


def test_embed_splits_large_input_into_batches(spark):
    class BatchSizeEmbedder(Embedder):
        def outcomes(self, inputs):
            return [(np.float32([int(text), len(inputs)]), None) for (text,) in inputs]

    texts_df = spark.range(5000, numPartitions=1).selectExpr("id", "string(id) AS text")
    rows = values(
        embed(texts_df, "text", BatchSizeEmbedder(None)),
        "id",
        "embedding[0]",
        "embedding[1]",
    )
    assert [(row_id, embedded_id) for row_id, embedded_id, _ in rows] == [
        (n, n) for n in range(5000)
    ]
    assert max(batch_size for _, _, batch_size in rows) <= 1024


@pytest.mark.parametrize("block_rows", [700, 1000])
def test_compare_all_pairs_covers_every_pair_in_bounded_chunks(spark, block_rows):
    def make_comparison(build_side):
        return lambda probe_side: pa.table(
            {
                "pairs": [len(build_side) * len(probe_side)],
                "size": [max(build_side.nbytes, probe_side.nbytes)],
            }
        )

    wide_df = spark.range(1000, numPartitions=1).selectExpr(
        "rpad(string(id), 65536) AS text"
    )
    schema = StructType().add("pairs", "long").add("size", "long")
    result_df = blocks.compare_all_pairs(
        wide_df, wide_df, make_comparison, schema, block_rows
    )
    ((pair_count, max_chunk_bytes),) = values(result_df, "sum(pairs)", "max(size)")
    assert pair_count == 1000 * 1000 and max_chunk_bytes < 25 * MIB


@pytest.mark.parametrize("block_rows", [40, 1000])
def test_chunked_search_matches_brute_force_including_ties(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(blocks, "PIECE_BYTES", 500)
    targets = make_clustered_vectors(100, seed=1, copies=50)
    queries = np.concatenate([make_clustered_vectors(60, seed=2), targets[:1]])
    hits_df = search.find_nearest_neighbours(
        make_questions_df(spark, queries), store(spark, targets), block_rows=block_rows
    )
    assert collect_hits(hits_df) == brute_force_hits(queries, targets)


def test_top_k_matches_does_not_materialize_all_targets():
    targets = np.random.default_rng(0).standard_normal((30_000, 128), np.float32)
    targets[[9_000, 20_000, 29_000]] = targets[0]
    embeddings = matrices.to_lists(targets)
    (positions, scores), peak_bytes = measure_peak_memory(
        lambda: matrices.top_k_matches(embeddings[:5], embeddings, 3)
    )
    hits = [
        (q, r + 1, positions[q, r], scores[q, r]) for q, r in np.ndindex(scores.shape)
    ]
    assert hits == brute_force_hits(targets[:5], targets)
    assert peak_bytes < targets.nbytes


def test_bisecting_large_cell_does_not_copy_vectors():
    vectors = np.random.default_rng(0).standard_normal((16_000, 128), np.float32)
    vectors[::2] += 5
    unit_vectors = matrices.to_unit_vectors(matrices.to_lists(vectors))
    for input_vectors in (
        unit_vectors,
        matrices.LazyUnitVectors(matrices.to_lists(vectors)),
    ):
        halves, peak_bytes = measure_peak_memory(
            partial(index.halves, input_vectors, np.arange(len(vectors)))
        )
        assert sorted(sorted(set(half % 2)) for half in halves) == [[0], [1]]
        assert peak_bytes < vectors.nbytes


def test_availability_scales_tasks_with_event_count_and_preserves_conf(
    spark, monkeypatch
):
    events = [make_event(vehicle_id=f"V{n}", zone=f"Zone {n}") for n in range(240)]
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    with session.configured(spark, no_coalesce_conf):
        original_conf = spark.conf.getAll
        availability_df = vehicles.availability(make_df(spark, "ride_events", events))
        assert spark.conf.getAll == original_conf
    assert len(availability_df.inputFiles()) == 12
    assert values(availability_df, "parked") == [1] * 240


@pytest.mark.parametrize("block_rows", [1, 1000])
def test_worker_releases_memory_after_comparison(spark, block_rows):
    def get_rss_bytes(pid):
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * mmap.PAGESIZE

    def compare(_probe_side):
        buffers = [pa.repeat(1.0, MIB // 8) for _ in range(64)]
        return pa.table(
            {
                "worker": [os.getpid()],
                "peak": [get_rss_bytes("self")],
                "n": [len(buffers)],
            }
        )

    schema = StructType().add("worker", "long").add("peak", "long").add("n", "long")
    left_df = spark.range(2, numPartitions=1)
    right_df = spark.range(1, numPartitions=1)
    rows = blocks.compare_all_pairs(
        left_df, right_df, lambda _build_side: compare, schema, block_rows
    ).collect()
    assert rows and all(
        get_rss_bytes(pid) < peak_bytes - n * MIB / 2 for pid, peak_bytes, n in rows
    )


def test_chunk_search_avoids_redundant_vector_copies():
    vectors = np.random.default_rng(0).standard_normal((4000, 512), np.float32)
    vectors[[900, 2000, 3900]] = vectors[0]
    ids = np.random.default_rng(1).permutation(len(vectors))
    targets = make_batched_table(
        vector_id=ids, embedding=matrices.to_lists(vectors[ids])
    )
    compare = search.top_k_comparison(3)(
        make_batched_table(n=range(5), embedding=matrices.to_lists(vectors[:5]))
    )
    hits, peak_bytes = measure_peak_memory_with_arrow(
        lambda: compare(targets).to_pylist()
    )
    expected = [
        (n, target, score)
        for n, _, target, score in brute_force_hits(vectors[:5], vectors)
    ]
    assert [tuple(hit.values()) for hit in hits] == expected
    assert peak_bytes < 2.5 * vectors.nbytes


def test_streams_share_python_workers_in_default_session(spark, root):
    def emit_daemon_pid(batches):
        for _ in batches:
            yield pa.record_batch({"pool": [os.getppid()]})

    default_session = spark.newSession()
    conf_key = "spark.sql.artifact.isolation.enabled"
    default_session.conf.unset(conf_key)
    spark.range(1).write.parquet(f"{root}/inbox")
    stream_df = default_session.readStream.schema("id long").parquet(f"{root}/inbox")
    pids_df = stream_df.mapInArrow(emit_daemon_pid, "pool long")
    tables = [
        StreamTable(default_session, f"{root}/{n}", {"pool": "bigint"})
        for n in range(2)
    ]
    stages = [
        table.writer(pids_df, f"{root}/checkpoints/{n}")
        for n, table in enumerate(tables)
    ]
    StreamJob(stages, tables[-1]).catch_up()
    (first_pid,), (second_pid,) = (values(table.read(), "pool") for table in tables)
    assert first_pid == second_pid
    assert default_session.conf.get(conf_key, None) is None


def test_iter_leaf_batches_does_not_copy_large_cell():
    vectors = np.random.default_rng(0).standard_normal((16_000, 128), np.float32)
    cell = pa.table(
        {"vector_id": range(len(vectors)), "embedding": matrices.to_lists(vectors)}
    )

    def iter_assigned_ids():
        for batch in index._iter_leaf_batches(cell, "vector_id"):
            ids = batch["vector_id"].to_pylist()
            assert np.array_equal(matrices.to_matrix(batch["embedding"]), vectors[ids])
            assert batch["leaf_size"].sum().as_py() == len(ids)
            yield from ids

    assigned_ids, peak_bytes = measure_peak_memory_with_arrow(
        lambda: sorted(iter_assigned_ids())
    )
    assert assigned_ids == list(range(len(vectors)))
    assert peak_bytes < vectors.nbytes


@pytest.mark.parametrize("limit", [1, 100, 500, 100_000])
def test_nearest_leaves_stops_at_candidate_limit(limit):
    centroids = make_clustered_vectors(300, seed=1, copies=30)
    query_vectors = make_clustered_vectors(20, seed=1)
    leaf_sizes = np.random.default_rng(0).integers(
        1, index.LEAF_ROWS + 1, len(centroids)
    )
    leaves = make_batched_table(
        leaf=range(330), leaf_size=leaf_sizes, embedding=matrices.to_lists(centroids)
    )
    queries = make_batched_table(
        asker=range(20), embedding=matrices.to_lists(query_vectors)
    )
    expected = []
    candidate_counts = np.zeros(len(query_vectors))
    for query_id, _, leaf, score in brute_force_hits(
        query_vectors, centroids, len(centroids)
    ):
        if candidate_counts[query_id] < limit:
            expected.append((query_id, leaf, leaf_sizes[leaf], score))
        candidate_counts[query_id] += leaf_sizes[leaf]
    make_comparison = index._nearest_leaves(limit)
    assert [
        tuple(hit.values()) for hit in make_comparison(queries)(leaves).to_pylist()
    ] == expected
    assert (
        len(make_comparison(queries)(leaves[:0]))
        == len(make_comparison(queries[:0])(leaves))
        == 0
    )


def test_wide_rows_are_split_into_blocks_by_byte_size(spark, monkeypatch):
    def make_comparison(build_side):
        return lambda probe_side: pa.table(
            {"held": [len(build_side)], "passing": [len(probe_side)]}
        )

    monkeypatch.setattr(blocks, "BLOCK_BYTES", 30_000, raising=False)
    wide_df = spark.range(2000, numPartitions=1).selectExpr(
        "sha2(string(id), 512) AS text"
    )
    schema = StructType().add("held", "long").add("passing", "long")
    result_df = blocks.compare_all_pairs(
        wide_df, wide_df, make_comparison, schema, search.BLOCK_ROWS
    )
    ((pair_count, max_block_rows),) = values(
        result_df, "sum(held * passing)", "max(greatest(held, passing))"
    )
    assert pair_count == 2000 * 2000 and max_block_rows < 1000


def test_float32_normalization_avoids_float64_copy():
    vectors = np.random.default_rng(0).standard_normal((4000, 512), np.float32)
    embeddings = matrices.to_lists(vectors)
    unit_vectors, peak_bytes = measure_peak_memory(
        lambda: matrices.to_unit_vectors_float32(embeddings)
    )
    assert np.array_equal(
        unit_vectors, matrices.to_unit_vectors(embeddings).astype(np.float32)
    )
    assert peak_bytes < 1.2 * vectors.nbytes


def test_stream_disables_artifact_isolation_unless_explicitly_set(spark, root):
    default_session = spark.newSession()
    conf_key = "spark.sql.artifact.isolation.enabled"
    writer = SimpleNamespace(start=partial(default_session.conf.get, conf_key))
    stage = SimpleNamespace(trigger=lambda **_: writer)
    job = StreamJob([stage], StreamTable(default_session, root, {"id": "bigint"}))
    default_session.conf.unset(conf_key)
    assert job.start() == ["false"]
    default_session.conf.set(conf_key, "true")
    assert job.start() == ["true"]


@pytest.mark.parametrize("earlier", [0, 7])
def test_zone_backlog_is_processed_in_time_ordered_chunks(spark, root, earlier):
    def rank_windows(state, windows):
        ranks = windows["micros"].rank(method="dense").astype("int64") + sum(state)
        return windows.assign(place=ranks, given=len(windows)), [int(ranks.max())]

    metric_exprs = (
        "id AS dropoff_count",
        "1 AS avg_battery_level",
        "1L AS unique_vehicles",
    )
    duplicated_ids_df = spark.range(50_000, 0, -1, 2).union(
        spark.range(1, 50_001, 1, 2)
    )
    backlog_df = duplicated_ids_df.selectExpr(
        "'Quay' AS zone", "timestamp_seconds(id) AS window_time", *metric_exprs
    )
    backlog_df.write.parquet(f"{root}/inbox")
    stream_df = spark.readStream.schema(backlog_df.schema).parquet(f"{root}/inbox")
    initial_state_df = (
        spark.sql(f"SELECT 'Quay' AS zone, array({earlier}L) AS seen")
        if earlier
        else None
    )
    added_columns = {"place": "bigint", "given": "bigint"}
    ranked_df = zone_state.apply_with_zone_state(
        stream_df,
        rank_windows,
        added_columns,
        {"seen": "array<bigint>"},
        initial_state_df,
    )
    table = StreamTable(spark, f"{root}/numbered", dict(ranked_df.dtypes))
    StreamJob([table.writer(ranked_df, f"{root}/checkpoint")], table).catch_up()
    correct_count_expr = (
        f"count_if(zone = 'Quay' AND place = dropoff_count + {earlier})"
    )
    ((row_count, correct_count, max_chunk_rows),) = values(
        table.read(), "count(*)", correct_count_expr, "max(given)"
    )
    assert row_count == correct_count == 100_000 and max_chunk_rows < 40_000

    next_window_df = spark.range(50_001, 50_002).selectExpr(
        "'Quay'", "timestamp_seconds(id)", *metric_exprs
    )
    next_window_df.toDF(*backlog_df.columns).write.parquet(f"{root}/inbox", "append")
    StreamJob([table.writer(ranked_df, f"{root}/checkpoint")], table).catch_up()
    assert values(table.read(), "count(*)", correct_count_expr) == [(100_001, 100_001)]


def test_rescoring_many_tied_targets_avoids_float64_copy():
    vectors = np.random.default_rng(0).standard_normal((4000, 512), np.float32)
    vectors[500:] = vectors[0]
    embeddings = matrices.to_lists(vectors)
    (positions, scores), peak_bytes = measure_peak_memory(
        lambda: matrices.top_k_matches(embeddings[:5], embeddings, 3)
    )
    hits = [
        (q, r + 1, positions[q, r], scores[q, r]) for q, r in np.ndindex(scores.shape)
    ]
    assert hits == brute_force_hits(vectors[:5], vectors)
    assert peak_bytes < 1.5 * vectors.nbytes


def test_generate_limits_batch_bytes_for_long_prompts(spark):
    class BatchBytesModel(Model):
        def outcomes(self, inputs):
            return [(str(sum(len(prompt) for (prompt,) in inputs)), None)] * len(inputs)

    ids_df = spark.newSession().range(1000, numPartitions=1)
    prompts_df = ids_df.selectExpr("rpad(string(id), 32768) AS prompt")
    answers_df = generate(prompts_df, ["prompt"], BatchBytesModel(None))
    ((answer_count, max_batch_bytes),) = values(
        answers_df, "count(answer)", "max(bigint(answer))"
    )
    assert answer_count == 1000 and max_batch_bytes < 10 * MIB


def test_embedder_memory_does_not_grow_with_vocabulary():
    def embed_batch(embedder, batch_id):
        texts = [(f"scooter {batch_id}x{n}" + "y" * 10_000,) for n in range(100)]
        return np.array([vector for vector, _ in embedder.outcomes(texts)])

    def matches_fresh_embedder():
        reused_embedder = word_hashing(16)
        return all(
            (embed_batch(reused_embedder, n) == embed_batch(word_hashing(16), n)).all()
            for n in range(64)
        )

    all_match, peak_bytes = measure_peak_memory(matches_fresh_embedder)
    assert all_match and peak_bytes < 32 * MIB


def test_targets_are_searched_in_place():
    vectors = np.random.default_rng(0).standard_normal((4000, 1024), np.float32)
    vectors[[900, 2000, 3900]] = vectors[0]
    ids = np.random.default_rng(1).permutation(len(vectors))
    targets = make_batched_table(
        vector_id=ids, embedding=matrices.to_lists(vectors[ids])
    )
    compare = search.top_k_comparison(3)(
        make_batched_table(n=range(5), embedding=matrices.to_lists(vectors[:5]))
    )
    hits, peak_bytes = measure_peak_memory_with_arrow(
        lambda: compare(targets).to_pylist()
    )
    expected = [
        (n, target, score)
        for n, _, target, score in brute_force_hits(vectors[:5], vectors)
    ]
    assert [tuple(hit.values()) for hit in hits] == expected
    assert peak_bytes < 1.5 * vectors.nbytes


def test_cell_assignment_does_not_copy_centroid_per_vector():
    vectors = np.random.default_rng(0).standard_normal((4000, 512), np.float32)
    anchors, centroids = map(matrices.to_lists, (vectors[:150], vectors[150:300]))
    block = make_batched_table(
        cell_id=range(150), cell_size=[1] * 150, anchor=anchors, centre=centroids
    )
    embeddings = matrices.to_lists(vectors)
    assignments, peak_bytes = measure_peak_memory_with_arrow(
        lambda: cells._assign_cells(embeddings, block)
    )
    expected_cell_ids = (
        (l2_normalize(vectors) @ l2_normalize(vectors[:150]).T).round(6).argmax(axis=1)
    )
    assert assignments.field("cell_id").to_pylist() == expected_cell_ids.tolist()
    expected_similarities = (
        l2_normalize(vectors) * l2_normalize(vectors[150 + expected_cell_ids])
    ).sum(axis=1)
    assert assignments.field("similarity").to_numpy() == pytest.approx(
        expected_similarities, abs=1e-12
    )
    assert peak_bytes < 1.5 * vectors.nbytes


def test_sorting_queries_does_not_copy_vectors():
    vectors = np.random.default_rng(0).standard_normal((16_000, 512), np.float32)
    ids = np.random.default_rng(1).permutation(len(vectors))
    queries = make_batched_table(n=ids, embedding=matrices.to_lists(vectors[ids]))
    targets = make_batched_table(
        vector_id=range(5), embedding=matrices.to_lists(vectors[:5])
    )
    hits, peak_bytes = measure_peak_memory_with_arrow(
        lambda: search.top_k_comparison(1)(queries)(targets)
    )
    expected = [
        (n, target, score)
        for n, _, target, score in brute_force_hits(vectors, vectors[:5], 1)
    ]
    assert [tuple(hit.values()) for hit in hits.to_pylist()] == expected
    assert peak_bytes < 0.6 * vectors.nbytes
