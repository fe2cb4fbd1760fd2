"""Approximate vector search using product quantisation (Jégou, Douze and Schmid, 2011).

Each vector is normalised, mean-centred and split into short subvectors, each stored as the index
of the nearest of 256 centroids. Centroids have smaller norms than the subvectors they represent,
so scores for close matches would be underestimated. As in RaBitQ (Gao and Long, 2024), each code
therefore includes a correction factor, based on the vector's exact and estimated dot product with
itself.

Codes are only used to select candidates, which are reranked by full-vector cosine similarity.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, xxhash64

from kerbwatch.functions.matrices import (
    DenseTargets,
    Vectors,
    rounded_row_cosines,
    to_matrix,
    to_unit_vectors,
)
from kerbwatch.functions.vectors import DIMENSIONS, norm
from kerbwatch.operators.blocks import compare_groups
from kerbwatch.operators.index import compare_routed_groups
from kerbwatch.operators.search import (
    BLOCK_ROWS,
    TOP_K,
    top_k_comparison,
    find_nearest_neighbours,
    pair_schema,
    rank_hits,
)
from kerbwatch.sources.schemas import to_ddl

SHORTLIST_SIZE = 50
CODEBOOK_SCHEMA = {"part": "int", "mean": "array<float>", "centroids": "array<float>"}

_NUM_CENTROIDS = 256
_TRAINING_PASSES = 8
_FACTOR_DTYPE = np.dtype("<f2")
_MAX_FACTOR = 4
# A nearby query correlates less with the quantisation error than with the reconstructed vector, so
# an undamped correction factor would overestimate the score.
_DAMPING = 0.8


@dataclass(frozen=True)
class Quantizer:
    """Product quantiser using one byte per ``width`` values, trained on about ``sample_rows``."""

    dimensions: int = DIMENSIONS
    width: int = 8
    sample_rows: int = 8192

    def __post_init__(self) -> None:
        if min(self.width, self.sample_rows) < 1 or self.dimensions % self.width:
            raise ValueError(
                "width must divide the dimensions, and sample_rows be positive"
            )

    def fit(self, vectors: DataFrame) -> DataFrame:
        """Train ``Codebook`` rows from (id, valid ``embedding``), fitting subspaces in parallel."""
        width = self.width
        num_subspaces = self.dimensions // self.width

        def fit_subspace(sample: pa.Table) -> pa.Table:
            sample = sample.sort_by("lot")
            norms = sample["norm"].to_numpy()[:, None]
            points = (to_matrix(sample["piece"]) / norms).astype(np.float32)
            mean = points.mean(axis=0)
            centroids = _k_means(points - mean).ravel()
            return pa.table(
                {"part": sample["part"][:1], "mean": [mean], "centroids": [centroids]}
            )

        hashed = vectors.select(xxhash64(vectors.columns[0]).alias("lot"), "embedding")
        sampled = hashed.filter(
            f"pmod(lot, {max(vectors.count(), 1)}) < {self.sample_rows}"
        )
        starts_sql = f"sequence(1, {self.dimensions}, {width})"
        split_sql = (
            f"transform({starts_sql}, start -> slice(embedding, start, {width}))"
        )
        subvectors = sampled.withColumn("norm", norm("embedding")).selectExpr(
            "lot", "norm", f"posexplode({split_sql}) AS (part, piece)"
        )
        num_partitions = min(
            num_subspaces, vectors.sparkSession.sparkContext.defaultParallelism
        )
        by_subspace = subvectors.repartitionById(num_partitions, "part").groupBy("part")
        return by_subspace.applyInArrow(fit_subspace, to_ddl(CODEBOOK_SCHEMA))


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    scores = points @ centroids.T
    scores -= np.einsum("ij,ij->i", centroids, centroids) / 2
    return scores.argmax(axis=1)


def _k_means(points: np.ndarray) -> np.ndarray:
    """Cluster shuffled ``points``, seeded from the first distinct ones. Centroids may repeat."""
    distinct_indices = np.sort(np.unique(points, axis=0, return_index=True)[1])
    centroids = points[np.resize(distinct_indices, _NUM_CENTROIDS)]
    for _ in range(_TRAINING_PASSES):
        labels = _nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=_NUM_CENTROIDS)
        totals = np.stack(
            [np.bincount(labels, values, _NUM_CENTROIDS) for values in points.T], axis=1
        )
        centroids[sizes > 0] = totals[sizes > 0] / sizes[sizes > 0, None]
    return centroids


@dataclass(frozen=True)
class Codebook:
    """Per-subspace ``mean`` and ``centroids``: about 1 KiB per dimension regardless of store size.

    The codebook of an empty vector store has no subspaces.
    """

    mean: np.ndarray
    centroids: np.ndarray

    @classmethod
    def from_rows(cls, rows: DataFrame) -> "Codebook":
        """Build a codebook from the rows returned by ``Quantizer.fit``."""
        subspaces = rows.toArrow().sort_by("part")
        mean = to_matrix(subspaces["mean"])
        shape = len(mean), _NUM_CENTROIDS, mean.shape[1]
        return cls(mean, to_matrix(subspaces["centroids"]).reshape(shape))

    def encode(self, vectors: Vectors) -> pa.Array:
        """Encode each vector as one byte per subvector plus a two-byte correction factor."""
        residuals = (
            to_unit_vectors(vectors).reshape(-1, *self.mean.shape) - self.mean
        ).astype(np.float32)
        subspace_labels = map(
            _nearest_centroids, residuals.swapaxes(0, 1), self.centroids
        )
        centroid_ids = np.stack(list(subspace_labels), axis=1).astype(np.uint8)
        exact, estimated = (
            np.einsum("ijk,ijk->i", residuals, x)
            for x in (residuals, self._parts(centroid_ids))
        )
        ratios = exact / np.maximum(estimated, exact / _MAX_FACTOR).clip(
            np.finfo(np.float32).tiny
        )
        codes = np.hstack(
            [
                centroid_ids,
                (ratios**_DAMPING).astype(_FACTOR_DTYPE)[:, None].view(np.uint8),
            ]
        )
        return pa.array(map(bytes, codes), pa.binary())

    def decode(self, codes: Vectors) -> np.ndarray:
        """Decode each code to a row whose dot product with a unit vector estimates their cosine."""
        code_dtype = np.dtype(
            [("numbers", np.uint8, (len(self.mean),)), ("factor", _FACTOR_DTYPE)]
        )
        unpacked = np.frombuffer(b"".join(codes.to_pylist()), code_dtype)
        residuals = self._parts(unpacked["numbers"]) * unpacked["factor"][:, None, None]
        return (
            (residuals + self.mean)
            .reshape(len(unpacked), self.mean.size)
            .astype(np.float64)
        )

    def _parts(self, centroid_ids: np.ndarray) -> np.ndarray:
        return self.centroids[np.arange(len(self.mean)), centroid_ids]


def encode_vectors(vectors: DataFrame, codebook: Codebook) -> DataFrame:
    """Replace each ``embedding``, which must be valid, with its quantised ``code``."""

    @arrow_udf("binary")
    def encode(embeddings: pa.Array) -> pa.Array:
        return codebook.encode(embeddings)

    return vectors.withColumn("code", encode("embedding")).drop("embedding")


def shortlist(
    queries: DataFrame,
    codes: DataFrame,
    codebook: Codebook,
    size: int = SHORTLIST_SIZE,
    block_rows: int = BLOCK_ROWS,
    visits: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``size`` candidates for each query by ``estimated_score``.

    Given materialised ``visits`` (query id, cell_id), each query probes only its listed cells. A
    task decodes each block of codes once for all its queries and scores it with one matrix product.
    """
    columns = codes.columns[0], "length(code) AS code_bytes", "code AS embedding"
    layout = partial(DenseTargets, to_rows=codebook.decode)
    if visits is None:
        hits = find_nearest_neighbours(
            queries, codes.selectExpr(*columns), size, layout, block_rows
        )
    else:
        targets = codes.selectExpr(*columns, "cell_id")
        comparison = top_k_comparison(size, layout)
        pairs = compare_routed_groups(
            visits, queries, targets, "cell_id", comparison, block_rows
        )
        hits = rank_hits(pairs, queries.columns[:1], codes.columns[0], size)
    clamped_score_sql = "greatest(least(score, 1), -1) AS estimated_score"
    return hits.selectExpr("* EXCEPT (score, hit_rank)", clamped_score_sql)


def rerank_candidates(
    candidates: DataFrame,
    queries: DataFrame,
    vectors: DataFrame,
    k: int = TOP_K,
    block_pairs: int = BLOCK_ROWS // 4,
) -> DataFrame:
    """Rescore materialised ``candidates`` with full ``vectors`` and keep the top ``k`` per query.

    Queries are hash-partitioned into blocks of about ``block_pairs`` candidates. A vector is sent
    to a block only once, however many queries need it, so popular documents don't cause skew.
    """
    query_id = queries.columns[0]
    vector_id = vectors.columns[0]

    def score_candidates(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        query_rows = query_block.drop_columns("wanted").take(
            pc.list_parent_indices(query_block["wanted"])
        )
        vector_rows = vector_block.take(
            pc.index_in(pc.list_flatten(query_block["wanted"]), vector_block[vector_id])
        )
        cosines = rounded_row_cosines(query_rows["embedding"], vector_rows["embedding"])
        return pa.table(
            {
                query_id: query_rows[query_id],
                vector_id: vector_rows[vector_id],
                "score": cosines,
            }
        )

    block_sql = (
        f"pmod(xxhash64({query_id}), {candidates.count() // block_pairs + 1}) AS block"
    )
    candidate_ids = candidates.groupBy(query_id).agg(
        collect_list(vector_id).alias("wanted")
    )
    query_blocks = queries.join(candidate_ids, query_id).selectExpr(
        query_id, "embedding", "wanted", block_sql
    )
    vector_blocks = vectors.join(
        candidates.selectExpr(vector_id, block_sql).distinct(), vector_id
    )
    schema = pair_schema(queries.select(query_id), vectors.select(vector_id))
    scored = compare_groups(
        query_blocks,
        vector_blocks,
        ["block"],
        lambda query_block: partial(score_candidates, query_block),
        schema,
    )
    return rank_hits(scored, [query_id], vector_id, k).join(
        candidates, [query_id, vector_id]
    )
