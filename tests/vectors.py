"""Synthetic test vectors and brute-force nearest-neighbour search in NumPy."""

import numpy as np
import pytest

from tests.support import make_df, values

DIMENSIONS = 16


def make_clustered_vectors(count: int, seed: int, copies: int = 0) -> np.ndarray:
    """Generate vectors of varying norm around 30 directions, then append ``copies`` of the first."""
    cluster_directions = np.random.default_rng(0).normal(size=(30, DIMENSIONS))
    rng = np.random.default_rng(seed)
    vectors = cluster_directions[rng.integers(30, size=count)]
    vectors += rng.normal(0, 0.5, (count, DIMENSIONS))
    vectors *= rng.uniform(0.1, 10, (count, 1))
    return np.concatenate([vectors, vectors[:1].repeat(copies, axis=0)]).astype(
        np.float32
    )


def l2_normalize(vectors) -> np.ndarray:
    matrix = np.array(vectors, dtype=float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def store(spark, vectors):
    return make_df(
        spark, "document_vectors", [(n, None, None, v) for n, v in enumerate(vectors)]
    )


def make_questions_df(spark, vectors):
    return make_df(spark, "question_vectors", list(enumerate(vectors)))


def brute_force_hits(queries, targets, k=3):
    scores = (l2_normalize(queries) @ l2_normalize(targets).T).round(6)
    return [
        (query_id, rank, target_id, pytest.approx(query_scores[target_id], abs=1e-9))
        for query_id, query_scores in enumerate(scores)
        for rank, target_id in enumerate(
            np.argsort(-query_scores, kind="stable")[:k], start=1
        )
    ]


def collect_hits(hits_df):
    return values(hits_df, "alert_id", "hit_rank", "vector_id", "score")


def recall_at_k(hits_df, queries, targets, k=3) -> float:
    """Return the fraction of the ``k`` hits per query that reach the exact k-th best score."""
    kth_scores = np.sort(
        (l2_normalize(queries) @ l2_normalize(targets).T).round(6), axis=1
    )[:, -k]
    hit_scores = values(hits_df, "alert_id", "score")
    return sum(
        score >= kth_scores[query_id] - 1e-9 for query_id, score in hit_scores
    ) / (k * len(queries))


def assert_well_clustered(assignments: list[dict], vectors) -> None:
    """Assert n distinct vectors form about sqrt(n) cells, none oversized, with members near their centroids."""
    unit_vectors = l2_normalize(vectors)
    cell_ids = np.array([row["cell_id"] for row in assignments])
    distinct_vector_ids = np.unique(np.array(vectors), axis=0, return_inverse=True)[1]
    distinct_cell_ids, cell_indices = np.unique(cell_ids, return_inverse=True)
    k = np.sqrt(distinct_vector_ids.max() + 1)
    assert k / 2 <= len(distinct_cell_ids) <= 2 * k
    assert (
        max(
            len(set(distinct_vector_ids[cell_ids == cell_id]))
            for cell_id in distinct_cell_ids
        )
        <= 4 * k
    )
    assert [row["cell_size"] for row in assignments] == np.bincount(cell_indices)[
        cell_indices
    ].tolist()

    similarities = (
        unit_vectors
        @ l2_normalize(
            [
                unit_vectors[cell_ids == cell_id].mean(axis=0)
                for cell_id in distinct_cell_ids
            ]
        ).T
    )
    closer_centroid_counts = (
        similarities
        > similarities[np.arange(len(cell_indices)), cell_indices, None] + 1e-9
    ).sum(axis=1)
    assert np.mean(closer_centroid_counts <= 2) >= 0.9
