"""Test exact search, cell clustering and the approximate index against a NumPy reference."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbwatch.functions import matrices
from kerbwatch.jobs import indexing
from kerbwatch.operators import cells, index, search
from kerbwatch.plans import retrieval
from kerbwatch.plans.retrieval_sql import NEAREST_VECTORS
from kerbwatch.session import staged
from kerbwatch.sources.inputs import read_table
from tests.support import assert_same_rows, collect_rows, values
from tests.vectors import (
    DIMENSIONS,
    make_questions_df,
    make_clustered_vectors,
    collect_hits,
    brute_force_hits,
    store,
    l2_normalize,
)


@pytest.mark.parametrize(("block_rows", "k"), [(1000, 3), (25, 3), (25, 12)])
def test_broadcast_and_blockwise_exact_search_match_brute_force(spark, block_rows, k):
    targets = make_clustered_vectors(100, seed=1, copies=50)
    questions = np.concatenate(
        [make_clustered_vectors(60, seed=2), 4 * targets[:1], -targets[:1]]
    )
    targets_df = store(spark, targets).drop("chunk").repartition(3)
    hits_df = search.find_nearest_neighbours(
        make_questions_df(spark, questions), targets_df, k, block_rows=block_rows
    )
    assert collect_hits(hits_df) == brute_force_hits(questions, targets, k)


def test_float32_prefilter_does_not_change_hits():
    base_vectors = make_clustered_vectors(3000, seed=8, copies=500)
    jitter = (
        np.random.default_rng(9).normal(1, 2e-3, (1000, DIMENSIONS)).astype(np.float32)
    )
    targets = np.concatenate([base_vectors[1] * jitter, base_vectors])
    questions = np.concatenate([base_vectors[:2], make_clustered_vectors(600, seed=10)])
    positions, scores = matrices.top_k_matches(
        *map(matrices.to_lists, (questions, targets)), k=3
    )
    hits = [
        (q, r + 1, positions[q, r], scores[q, r]) for q, r in np.ndindex(scores.shape)
    ]
    assert hits == brute_force_hits(questions, targets)


def test_sparse_and_dense_vectors_rank_identically():
    rng = np.random.default_rng(11)
    dense = matrices.normalise(rng.random((3050, 40)) * (rng.random((3050, 40)) < 0.1))
    sparse = pa.array(
        [[{"term": -t, "weight": w} for t, w in enumerate(v) if w] for v in dense]
    )
    dense_lists = matrices.to_lists(dense)
    np.testing.assert_array_equal(
        matrices.top_k_matches(sparse[:50], sparse[50:], 3, matrices.SparseTargets),
        matrices.top_k_matches(dense_lists[:50], dense_lists[50:], 3),
    )


def test_rounded_score_ties_are_broken_by_lower_id(spark):
    targets_df = store(spark, [[1, 1e-4], [1, 0]])
    hits_df = search.find_nearest_neighbours(
        make_questions_df(spark, [[1, 0]]), targets_df
    )
    assert collect_hits(hits_df) == [(0, 1, 0, 1.0), (0, 2, 1, 1.0)]


@pytest.mark.parametrize("block_rows", [1000, 1])
def test_search_returns_no_hits_when_either_input_is_empty(spark, block_rows):
    vectors = [[1, 0], [0, 1]]
    for questions, targets in [(vectors, []), ([], vectors)]:
        hits_df = search.find_nearest_neighbours(
            make_questions_df(spark, questions),
            store(spark, targets),
            block_rows=block_rows,
        )
        assert collect_hits(hits_df) == []


def assert_converged(members: list[dict], vectors):
    unit_vectors = l2_normalize(vectors)
    cell_ids = np.array([row["cell_id"] for row in members])
    used_cells, assignments = np.unique(cell_ids, return_inverse=True)
    max_cells = math.ceil(math.sqrt(len(members)))
    assert used_cells.min() >= 0 and used_cells.max() < max_cells <= 2 * len(used_cells)

    similarities = (
        unit_vectors
        @ l2_normalize(
            [unit_vectors[cell_ids == cell].mean(axis=0) for cell in used_cells]
        ).T
    )
    assigned_similarities = similarities[np.arange(len(members)), assignments]
    assert [row["similarity"] for row in members] == pytest.approx(
        assigned_similarities, abs=1e-6
    )
    assert [row["cell_size"] for row in members] == np.bincount(assignments)[
        assignments
    ].tolist()
    assert np.mean(similarities.max(axis=1) <= assigned_similarities + 0.001) >= 0.95


def test_clustering_converges_and_assigns_duplicates_to_same_cell(spark, root):
    vectors = make_clustered_vectors(400, seed=3, copies=200)
    members = collect_rows(
        indexing.write_cells(store(spark, vectors), root, DIMENSIONS)
    )
    assert_converged(members, vectors)
    assert len({row["cell_id"] for row in [members[0], *members[400:]]}) == 1


def test_clustering_converges_with_centroids_in_multiple_blocks(spark):
    vectors = make_clustered_vectors(120, seed=3)
    vectors_df = store(spark, vectors)
    assert_converged(
        collect_rows(
            cells.with_cell(vectors_df, cells.fit_cells(vectors_df, block_rows=6))
        ),
        vectors,
    )


def test_clustering_converges_on_sample_data(spark, data_dir):
    vectors_df = search.filter_usable_vectors(
        read_table(spark, data_dir, "document_vectors"), "vector_id"
    )
    members = collect_rows(retrieval.vector_index_cells(spark, data_dir))
    assert_converged(members, [row["embedding"] for row in collect_rows(vectors_df)])


def test_skewed_cell_is_split_into_bounded_leaves(spark):
    vectors_df = store(spark, make_clustered_vectors(50, seed=4, copies=500))
    members = collect_rows(
        index.partition_into_leaves(
            cells.with_cell(vectors_df, cells.fit_cells(vectors_df)), 200
        )
    )
    leaf_sizes = Counter(row["leaf_id"] for row in members)
    assert [row["vector_id"] for row in members] == list(range(550))
    assert max(leaf_sizes.values()) <= index.LEAF_ROWS
    assert {
        row["leaf_id"]: row["leaf_size"] for row in members if row["position"] == 1
    } == leaf_sizes


def test_index_achieves_high_recall_within_candidate_limit(spark, root):
    targets = make_clustered_vectors(4000, seed=5, copies=2000)
    questions = make_clustered_vectors(80, seed=6)
    indexing.build_index(store(spark, targets), root, DIMENSIONS)
    vector_index = indexing.open_index(spark, root)
    questions_df = make_questions_df(spark, questions)
    scores = (l2_normalize(questions) @ l2_normalize(targets).T).round(6)
    top_k_thresholds = np.sort(scores, axis=1)[:, -3]

    candidates_df = index.candidates(questions_df, vector_index, block_rows=7)
    candidate_rows = values(
        candidates_df, "alert_id", "candidate_no", "vector_id", "score"
    )
    assert [row[:2] for row in candidate_rows] == [
        (q, n) for q in range(80) for n in range(1, 501)
    ]
    assert all(
        abs(score - scores[alert_id, vector_id]) < 1e-9
        for alert_id, _, vector_id, score in candidate_rows
    )

    hits = collect_hits(index.search_index(questions_df, vector_index))
    true_positives = sum(
        score >= top_k_thresholds[alert_id] - 1e-9 for alert_id, _, _, score in hits
    )
    assert len(hits) == 240 and true_positives >= 0.9 * 240

    exact_hits_df = search.find_nearest_neighbours(questions_df, store(spark, targets))
    low_limit_row, high_limit_row = collect_rows(
        index.recall_by_limit(questions_df, vector_index, exact_hits_df, (5, 500))
    )
    assert low_limit_row["found_hits"] < high_limit_row["found_hits"] == true_positives


def test_search_is_exact_when_limit_covers_index_with_many_cells(spark):
    targets = make_clustered_vectors(900, seed=12)
    questions = make_clustered_vectors(10, seed=13)
    vectors_df = store(spark, targets).select("vector_id", "embedding")
    coarse_cells = cells.fit_coarse_cells(vectors_df, 60)
    assert coarse_cells.table.count() > 50
    vector_index = index.SearchIndex(
        coarse_cells,
        staged(index.partition_into_leaves(cells.with_cell(vectors_df, coarse_cells))),
    )
    hits_df = index.search_index(
        make_questions_df(spark, questions), vector_index, k=900, limit=5000
    )
    assert collect_hits(hits_df) == brute_force_hits(questions, targets, 900)


def test_empty_index_extends_incrementally_without_duplicates(spark, root):
    targets = make_clustered_vectors(1500, seed=14, copies=200)
    questions = make_clustered_vectors(40, seed=15)
    stored_index = indexing.StoredIndex(spark, root, dimensions=DIMENSIONS)
    vectors_df = store(spark, targets)
    stored_index.build(vectors_df.limit(0))
    stored_index.extend(vectors_df.filter("vector_id < 100"))
    initial_cell_count = stored_index.open().cells.table.count()
    stored_index.extend(vectors_df.filter("vector_id >= 50"))
    members = collect_rows(stored_index.open().members)
    assert stored_index.open().cells.table.count() > initial_cell_count
    assert [row["vector_id"] for row in members] == list(range(1700))
    leaf_sizes = Counter(row["leaf_id"] for row in members)
    assert max(leaf_sizes.values()) <= index.LEAF_ROWS
    assert {
        row["leaf_id"]: row["leaf_size"] for row in members if row["position"] == 1
    } == leaf_sizes
    hits = collect_hits(stored_index.search(make_questions_df(spark, questions)))
    exact_hits = brute_force_hits(questions, targets)
    assert sum(hit in exact_hits for hit in hits) >= 0.9 * len(exact_hits)


def test_empty_vector_store_builds_empty_index(spark, root):
    indexing.build_index(store(spark, []), root, DIMENSIONS)
    vector_index = indexing.open_index(spark, root)
    questions_df = make_questions_df(spark, make_clustered_vectors(2, seed=7))
    hits_df = index.search_index(questions_df, vector_index)
    assert collect_hits(hits_df) == []
    assert tuple(
        index.recall_by_limit(questions_df, vector_index, hits_df, [20]).first()
    ) == (20, 2, 0, 0, None)


def test_approximate_search_is_exact_on_small_index(spark, data_dir, sql):
    assert_same_rows(
        retrieval.vector_search_approx(spark, data_dir), sql(NEAREST_VECTORS)
    )


def test_recall_grows_with_candidate_limit(spark, data_dir, sql):
    recall_rows = collect_rows(retrieval.vector_search_recall(spark, data_dir))
    assert [row["num_candidates"] for row in recall_rows] == [20, 100, 500]
    assert {row["exact_hits"] for row in recall_rows} == {len(sql(NEAREST_VECTORS))}
    assert (
        0
        < recall_rows[0]["recall"]
        <= recall_rows[1]["recall"]
        <= recall_rows[2]["recall"]
        == 1
    )
