"""Cluster vectors into cells with spherical k-means (Dhillon and Modha, 2001).

Centroids are stored in a DataFrame and broadcast one bounded-size block at a time. Clustering has
two levels: vectors are first partitioned by their nearest seed, so that each task handles only a
few cells and its partial sums stay small.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit

from kerbwatch.functions.matrices import (
    top_k_matches,
    row_cosines,
    row_views,
    to_lists,
    to_matrix,
    to_unit_vectors,
)
from kerbwatch.operators.search import BLOCK_ROWS
from kerbwatch.session import broadcast, cached, limit_arrow_batch_size, staged

CELL_SCHEMA = {
    "cell_id": "int",
    "cell_size": "bigint",
    "anchor": "array<float>",
    "centre": "array<float>",
}

_MIN_REASSIGNMENT_GAIN = 0.0009
_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
_ASSIGNMENT_SCHEMA = (
    "closeness double, cell_id int, cell_size bigint, similarity double"
)
_SUMS_SCHEMA = "cell_id int, size bigint, total array<double>"


@dataclass(frozen=True)
class Cells:
    """A clustering that assigns each vector to the cell with the nearest ``anchor``.

    ``table`` also holds the ``cell_size`` and centroid (``centre``) of each non-empty cell. The
    centroids approach the anchors as the clustering converges. Cell ids are less than ``id_limit``,
    and up to ``block_rows`` cells are broadcast at a time.
    """

    table: DataFrame
    id_limit: int
    block_rows: int = BLOCK_ROWS

    def moved(self) -> "Cells":
        """Return a copy with each cell's anchor set to its centroid."""
        return replace(self, table=self.table.withColumn("anchor", col("centre")))


def cell_id_predicate(cell_ids: Iterable[int]) -> str:
    """Return a SQL predicate matching rows whose ``cell_id`` is in ``cell_ids``."""
    id_list = ", ".join(map(str, sorted(cell_ids)))
    return f"cell_id IN ({id_list})" if id_list else "false"


def fit_coarse_cells(
    vectors: DataFrame, num_cells: int, block_rows: int = BLOCK_ROWS
) -> Cells:
    """Cluster valid ``embedding`` vectors into at most ``num_cells`` cells, in two iterations.

    Each iteration reads ``vectors``, so it should be cached.
    """
    points = vectors.select("embedding")
    return _recompute_cell_stats(
        points,
        _recompute_cell_stats(
            points, _sample_seed_cells(points, num_cells, block_rows)
        ).moved(),
    )


def fit_cells(
    vectors: DataFrame, tolerance: float = 0.045, block_rows: int = BLOCK_ROWS
) -> Cells:
    """Cluster n valid ``embedding`` vectors into at most ceil(sqrt(n)) cells.

    Iterates until the fraction of vectors that are significantly closer to another cell's centroid
    than to their own is at most ``tolerance``.
    """
    num_vectors = vectors.count()
    seeds = _sample_seed_cells(
        vectors.select("embedding"),
        num_vectors and math.isqrt(num_vectors - 1) + 1,
        block_rows,
    )
    partitioned = with_cell(vectors.select("embedding"), seeds).hint(
        "rebalance", "cell_id"
    )
    with cached(
        partitioned.sortWithinPartitions("cell_id").select("embedding")
    ) as points:
        cells = _recompute_cell_stats(points, seeds)
        while True:
            # The convergence check costs as much as an iteration, so run it after every second one.
            cells = _recompute_cell_stats(
                points, _recompute_cell_stats(points, cells.moved()).moved()
            )
            assigned = with_cell(points, cells).selectExpr(
                "embedding", "similarity AS own"
            )
            reassigned = with_cell(assigned, cells.moved()).filter(
                f"similarity - own > {_MIN_REASSIGNMENT_GAIN}"
            )
            if reassigned.count() <= tolerance * num_vectors:
                return cells


def with_cell(vectors: DataFrame, cells: Cells) -> DataFrame:
    """Add ``cell_id``, ``cell_size`` and the cosine ``similarity`` to the cell's centroid."""
    assigned = vectors.withColumn(
        "_best", lit(None).cast(f"struct<{_ASSIGNMENT_SCHEMA}>")
    )
    for start_id in range(0, cells.id_limit, cells.block_rows):
        in_block = col("cell_id").between(start_id, start_id + cells.block_rows - 1)
        block = cells.table.filter(in_block).toArrow().sort_by("cell_id")
        if len(block):
            candidates = _with_nearest_cell(
                staged(assigned) if start_id else assigned, block
            )
            best_match_sql = (
                "if(_best.closeness >= _found.closeness, _best, _found) AS _best"
            )
            assigned = candidates.selectExpr(*vectors.columns, best_match_sql)
    return assigned.selectExpr(*vectors.columns, "_best.*").drop("closeness")


def _with_nearest_cell(vectors: DataFrame, block: pa.Table) -> DataFrame:
    limit_arrow_batch_size(vectors.sparkSession)
    block_broadcast = broadcast(vectors.sparkSession, block)

    @arrow_udf(_ASSIGNMENT_SCHEMA)
    def find_nearest_cell(embeddings: pa.Array) -> pa.Array:
        return _assign_cells(embeddings, block_broadcast.value)

    return vectors.withColumn(
        "_found", find_nearest_cell.asNondeterministic()("embedding")
    )


def _assign_cells(embeddings: pa.Array, block: pa.Table) -> pa.Array:
    """Assign each vector to the cell with the nearest anchor in ``block``."""
    nearest, anchor_scores = top_k_matches(embeddings, block["anchor"], 1)
    nearest_cells = block.select(["cell_id", "cell_size"]).take(nearest[:, 0])
    cosines = row_cosines(embeddings, row_views(block["centre"])[nearest[:, 0]])
    fields = [
        anchor_scores[:, 0],
        nearest_cells["cell_id"],
        nearest_cells["cell_size"],
        cosines.clip(-1, 1),
    ]
    assignments = pa.table(fields, ["closeness", "cell_id", "cell_size", "similarity"])
    return assignments.to_struct_array().combine_chunks()


def _sample_seed_cells(points: DataFrame, num_cells: int, block_rows: int) -> Cells:
    """Sample up to ``num_cells`` distinct directions by lowest hash, independent of row order."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest_hashes = np.ones(num_cells)
        for batch in batches:
            unit_vectors = to_unit_vectors(batch["embedding"])
            projection = unit_vectors @ np.random.default_rng(0).normal(
                size=unit_vectors.shape[1]
            )
            hashes, indices = np.unique(
                np.rint(projection * 1e9) * _GOLDEN_RATIO % 1, return_index=True
            )
            lowest_hashes = np.unique(np.concatenate([lowest_hashes, hashes]))[
                :num_cells
            ]
            in_sample = hashes <= lowest_hashes[-1]
            yield batch.take(indices[in_sample]).append_column(
                "lot", pa.array(hashes[in_sample])
            )

    limit_arrow_batch_size(points.sparkSession)
    candidates = points.mapInArrow(
        sample_partition, "embedding array<float>, lot double"
    ).groupBy("lot")
    seeds = (
        candidates.agg(expr("min(embedding) AS anchor")).orderBy("lot").limit(num_cells)
    )
    table = seeds.selectExpr(
        "row_number() OVER (ORDER BY lot) - 1 AS cell_id",
        "0L cell_size",
        "anchor",
        "anchor centre",
    )
    return Cells(staged(table), num_cells, block_rows)


def update_centres(previous_cells: DataFrame, reassignments: DataFrame) -> DataFrame:
    """Return (cell_id, cell_size, centre) after moving vectors from cell ``source`` to ``cell_id``.

    New vectors have a null ``source``. ``previous_cells`` holds the existing source and target
    cells, so the update is incremental and reads no other members. Empty cells are dropped.
    """
    deltas_sql = "inline(array(struct(cell_id, 1L AS size), struct(source AS cell_id, -1L AS size)))"
    deltas = _partial_sums(
        reassignments.selectExpr("embedding", deltas_sql).filter("cell_id IS NOT NULL")
    )
    previous_sums = previous_cells.selectExpr(
        "cell_id", "cell_size", "transform(centre, x -> cell_size * 1D * x)"
    )
    return _compute_centres(deltas.union(previous_sums))


def _recompute_cell_stats(points: DataFrame, cells: Cells) -> Cells:
    """Recompute each cell's size and centroid from its members, keeping the anchors fixed."""
    centroids = _compute_centres(
        _partial_sums(with_cell(points, cells).selectExpr("*", "1L AS size"))
    )
    table = centroids.join(cells.table.select("cell_id", "anchor"), "cell_id").select(
        *CELL_SCHEMA
    )
    return replace(cells, table=staged(table))


def _partial_sums(members: DataFrame) -> DataFrame:
    """Sum the unit vectors of ``members`` by cell within each batch, weighted by ``size``."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_ids = batch["cell_id"].to_numpy()
            sizes = batch["size"].to_numpy()
            weighted = to_unit_vectors(batch["embedding"])
            weighted *= sizes[:, None]
            yield from _sum_by_cell(cell_ids, sizes, weighted).to_batches()

    limit_arrow_batch_size(members.sparkSession)
    return members.select("cell_id", "size", "embedding").mapInArrow(
        sum_batches, _SUMS_SCHEMA
    )


def _compute_centres(partial_sums: DataFrame) -> DataFrame:
    """Merge partial sums into centroids incrementally, so a task holds only one sum per cell."""

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = []
        for batch in batches:
            combined = pa.Table.from_batches([*merged, batch])
            cell_ids = combined["cell_id"].to_numpy()
            sizes = combined["size"].to_numpy()
            sums = _sum_by_cell(cell_ids, sizes, to_matrix(combined["total"]))
            merged = sums.cast(batch.schema).to_batches()
        yield from merged

    sums = (
        partial_sums.repartition("cell_id")
        .mapInArrow(merge_sums, _SUMS_SCHEMA)
        .filter("size > 0")
    )
    return sums.selectExpr(
        "cell_id",
        "size AS cell_size",
        "transform(total, x -> float(x / size)) AS centre",
    )


def _sum_by_cell(
    cell_ids: np.ndarray, sizes: np.ndarray, totals: np.ndarray
) -> pa.Table:
    """Sum ``sizes`` and ``totals`` by cell, returning one row per cell."""
    order = np.argsort(cell_ids, kind="stable")
    unique_ids, starts = np.unique(cell_ids[order], return_index=True)
    summed = np.array(
        [totals[indices].sum(axis=0) for indices in np.split(order, starts[1:])]
    )
    sizes = np.add.reduceat(sizes[order], starts)
    return pa.table({"cell_id": unique_ids, "size": sizes, "total": to_lists(summed)})
