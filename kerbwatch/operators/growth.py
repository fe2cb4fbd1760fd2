"""Incrementally update and rebalance the cells of a search index without a full rebuild.

New vectors are assigned to their nearest cell, and its centroid is updated. Oversized cells are
split, and when there are too many cells the smallest are closed. As in SPFresh (Xu et al., 2023),
only the members of those cells and of the new cells' neighbours are considered for reassignment.
The cost therefore scales with the size of the incoming batch rather than the size of the index.

A cell's *load* is its count of distinct vectors, because a split can't separate duplicates.
Planning uses one load per cell, and the cell count is roughly the square root of the vector count.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, xxhash64
from pyspark.sql.types import StructType

from kerbwatch.functions.matrices import (
    normalise,
    to_unit_vectors_float32,
    sort_table,
    to_lists,
)
from kerbwatch.operators.cells import (
    CELL_SCHEMA,
    cell_id_predicate,
    update_centres,
    with_cell,
)
from kerbwatch.operators.index import (
    LEAF_ROWS,
    SearchIndex,
    halves,
    rebuild_changed_leaves,
)
from kerbwatch.operators.keyed import first_per_key, anti_join_null_safe
from kerbwatch.operators.search import find_nearest_neighbours
from kerbwatch.session import staged

# Loads are null after a full build and are computed by the first incremental update.
LOADED_CELL_SCHEMA = {**CELL_SCHEMA, "cell_load": "bigint"}

# Split threshold and hard limit for a cell's load, as multiples of the target load.
SPLIT_LOAD, MAX_LOAD = 1.6, 3
# Bounds on the cell count, as multiples of the count in a fresh build.
MIN_CELLS, MAX_CELLS = 0.6, 1.6
# Number of neighbouring cells per new cell whose members may be reassigned.
NEIGHBOURS = 4

# A single task fits a cell's new centroids, from a sample of at most about 32 MiB.
_MAX_PARTS, _SAMPLES_PER_PART = 128, 64
_REFINEMENT_PASSES = 5
_MAX_REGROUPINGS = 8

CellLoads = dict[int, int]


@dataclass(frozen=True)
class IndexShape:
    """Sizing policy that targets ``density`` * sqrt(n) cells for n distinct vectors.

    The default makes the cell count equal the number of full leaves per cell, which keeps builds
    cheap. A density of 1 gives smaller cells, so searches read less data.
    """

    density: float = LEAF_ROWS**-0.5

    def __post_init__(self) -> None:
        if not 0 < self.density <= 1:
            raise ValueError("density must be above 0 and at most 1")

    def cells_for(self, num_vectors: int) -> int:
        """Return the target cell count for ``num_vectors`` distinct vectors."""
        return math.ceil(self.density * math.sqrt(num_vectors))

    def splits(self, loads: CellLoads, threshold: float = SPLIT_LOAD) -> dict[int, int]:
        """Return the number of parts for each cell above ``threshold`` times the target load."""
        total = sum(loads.values())
        target_load = total / self.cells_for(total)
        return {
            cell: round(load / target_load)
            for cell, load in loads.items()
            if load > threshold * target_load
        }

    def surplus(self, loads: CellLoads) -> list[int]:
        """Return the smallest cells to close if the cell count exceeds its maximum.

        Closing them leaves a count halfway between the target and the maximum.
        """
        target_count = self.cells_for(sum(loads.values()))
        if len(loads) <= MAX_CELLS * target_count:
            return []
        retained_count = math.floor((1 + MAX_CELLS) / 2 * target_count)
        return sorted(loads, key=lambda cell: (-loads[cell], cell))[retained_count:]

    def tolerates(self, loads: CellLoads) -> bool:
        """Return whether the cell count and the largest load are within their limits."""
        target_count = self.cells_for(sum(loads.values()))
        return MIN_CELLS <= len(loads) / target_count <= MAX_CELLS and not self.splits(
            loads, MAX_LOAD
        )


@dataclass(frozen=True)
class IndexChange:
    """The ``members`` and ``cells`` to upsert, and the keys of the stored rows to delete."""

    members: DataFrame
    cells: DataFrame
    departures: DataFrame
    closed_cells: DataFrame


def grow_index(
    index: SearchIndex, vectors: DataFrame, shape: IndexShape = IndexShape()
) -> IndexChange | None:
    """Return the changes that add valid ``vectors`` to ``index``, or None if no id is new."""
    new_vectors = _filter_new_vectors(index, vectors)
    if new_vectors.isEmpty():
        return None
    pending = _PendingIndex(index, new_vectors)
    for _ in range(_MAX_REGROUPINGS):
        splits = shape.splits(pending.loads)
        surplus = shape.surplus(pending.loads)
        if not splits and not surplus:
            break
        previous_max_load = max(pending.loads.values())
        pending.regroup(splits, surplus)
        if shape.tolerates(pending.loads) or (
            splits and max(pending.loads.values()) >= previous_max_load
        ):
            break
    if not shape.tolerates(pending.loads) and (
        remaining_splits := shape.splits(pending.loads)
    ):
        pending.deal_out(remaining_splits)
    return pending.change()


def _filter_new_vectors(index: SearchIndex, vectors: DataFrame) -> DataFrame:
    """Deduplicate ``vectors`` by id and drop those already indexed.

    Stored ids are filtered to the incoming id range, which skips older rows when ids are monotonic.
    """
    vector_key = index.entry[0]
    fingerprinted = vectors.dropna(subset=vector_key).withColumn(
        "fingerprint", xxhash64("embedding")
    )
    incoming = staged(first_per_key(fingerprinted, [vector_key], ["fingerprint"]))
    id_type = incoming.schema[vector_key].dataType
    existing_ids = index.members.select(vector_key)
    suffixes = (
        [f".{name}" for name in id_type.names]
        if isinstance(id_type, StructType)
        else [""]
    )
    for field_path in (vector_key + suffix for suffix in suffixes):
        bounds = (
            incoming.select(agg_fn(field_path)).scalar() for agg_fn in (F.min, F.max)
        )
        existing_ids = existing_ids.filter(col(field_path).between(*bounds))
    return anti_join_null_safe(
        incoming, staged(existing_ids.join(incoming, vector_key, "semi")), [vector_key]
    )


class _PendingIndex:
    """A stored index together with the cell assignments (``moves``) not yet written."""

    def __init__(self, index: SearchIndex, new_vectors: DataFrame) -> None:
        self.index = index
        self.cells = index.cells
        self.key = index.entry[:1]
        self.columns = [
            *index.entry,
            "embedding",
            "fingerprint",
            "home",
            "leaf_id",
            "cell_id",
        ]
        self.loads: CellLoads = dict(
            self.cells.table.select("cell_id", "cell_load").collect()
        )
        self.touched = {cell for cell, load in self.loads.items() if load is None}
        stored_ids = set(self.loads)
        self.free_ids = (cell_id for cell_id in count() if cell_id not in stored_ids)
        self.moves = self._stored([])

        if stored_ids:
            assigned = with_cell(new_vectors, self.cells)
        else:
            assigned = new_vectors.withColumn("cell_id", lit(next(self.free_ids)))
        id_type = new_vectors.schema[self.key[0]].dataType
        origin_types = {"source": "int", "home": "int", "leaf_id": id_type}
        null_origin_columns = {
            name: lit(None).cast(dtype) for name, dtype in origin_types.items()
        }
        self._take(assigned.withColumns(null_origin_columns), recount=self.touched)

    def members(self, cell_ids: Iterable[int]) -> DataFrame:
        """Return the vectors in the given cells with all pending moves applied."""
        cell_ids = list(cell_ids)
        unmoved = anti_join_null_safe(self._stored(cell_ids), self.moves, self.key)
        return unmoved.union(self.moves.filter(cell_id_predicate(cell_ids)))

    def regroup(self, splits: dict[int, int], surplus: list[int]) -> None:
        """Split and close the given cells, reassigning nearby vectors to their nearest centroid."""
        closed_ids = [*splits, *surplus]
        anchors = self.cells.table.select(*CELL_SCHEMA)
        anchors = anchors.filter(f"NOT {cell_id_predicate(closed_ids)}")
        neighbours = []
        successors = self._heirs(
            {cell: min(num_parts, _MAX_PARTS) for cell, num_parts in splits.items()}
        )
        if successors:
            seeds = staged(_seed_successor_cells(self._with_heirs(successors)))
            queries = seeds.selectExpr("cell_id AS seed_id", "anchor AS embedding")
            hits = find_nearest_neighbours(
                queries,
                anchors.selectExpr("cell_id", "anchor AS embedding"),
                NEIGHBOURS,
            )
            neighbours = [
                row.cell_id for row in hits.select("cell_id").distinct().collect()
            ]
            anchors = anchors.union(
                seeds.selectExpr("cell_id", "0L", "anchor", "anchor")
            )
        id_limit = 1 + max([*self.loads, *(ids[-1] for ids in successors.values())])
        affected = self.members([*closed_ids, *neighbours]).withColumnRenamed(
            "cell_id", "source"
        )
        assigned = with_cell(
            affected, replace(self.cells, table=anchors, id_limit=id_limit)
        )
        self._take(assigned.filter("cell_id != source"))

    def deal_out(self, splits: dict[int, int]) -> None:
        """Split cells by hash-partitioning their members on ``fingerprint``.

        This handles vectors that clustering can't separate, e.g. those differing only in magnitude.
        """
        members = self._with_heirs(self._heirs(splits)).withColumnRenamed(
            "cell_id", "source"
        )
        self._take(
            members.selectExpr(
                "*", "heirs[int(pmod(fingerprint, size(heirs)))] AS cell_id"
            )
        )

    def change(self) -> IndexChange:
        """Return the upserts and deletes that apply the pending changes to the stored index."""
        moves = staged(self.moves)
        return IndexChange(
            members=rebuild_changed_leaves(self.index.within(self.touched), moves),
            cells=self.cells.table.filter(cell_id_predicate(self.touched)),
            departures=moves.filter("home != cell_id").selectExpr(
                *self.key, "home AS cell_id"
            ),
            closed_cells=self.index.cells.table.filter(
                cell_id_predicate(self.touched - self.loads.keys())
            ),
        )

    def _stored(self, cell_ids: Iterable[int]) -> DataFrame:
        return (
            self.index.within(cell_ids)
            .withColumn("home", col("cell_id"))
            .select(self.columns)
        )

    def _heirs(self, splits: dict[int, int]) -> dict[int, list[int]]:
        return {
            cell: list(islice(self.free_ids, num_parts))
            for cell, num_parts in sorted(splits.items())
        }

    def _with_heirs(self, successors: dict[int, list[int]]) -> DataFrame:
        split_plan = {
            "cell_id": pa.array(successors.keys(), pa.int32()),
            "cell_load": [self.loads[cell] for cell in successors],
            "heirs": pa.array(successors.values(), pa.list_(pa.int32())),
        }
        spark = self.moves.sparkSession
        return self.members(successors).join(
            spark.createDataFrame(pa.table(split_plan)), "cell_id"
        )

    def _take(self, new_moves: DataFrame, recount: Iterable[int] = ()) -> None:
        """Move vectors from ``source`` to ``cell_id``; update those cells' centroids and loads."""
        new_moves = staged(new_moves.select(*self.columns, "source"))
        cell_id_rows = (
            new_moves.selectExpr("explode(array(source, cell_id))")
            .dropna()
            .distinct()
            .collect()
        )
        changed_ids = {*recount, *(row[0] for row in cell_id_rows)}
        self.touched = self.touched | changed_ids
        self.moves = anti_join_null_safe(self.moves, new_moves, self.key).union(
            new_moves.drop("source")
        )

        load = count_distinct("fingerprint").alias("cell_load")
        updated_cells = (
            update_centres(
                self.cells.table.filter(cell_id_predicate(changed_ids)), new_moves
            )
            .join(self.members(changed_ids).groupBy("cell_id").agg(load), "cell_id")
            .withColumn("anchor", col("centre"))
        )
        table = staged(
            self.cells.table.filter(
                f"NOT {cell_id_predicate(changed_ids)}"
            ).unionByName(updated_cells)
        )
        self.loads = dict(table.select("cell_id", "cell_load").collect())
        self.cells = replace(self.cells, table=table, id_limit=max(self.loads) + 1)


def _seed_successor_cells(members: DataFrame) -> DataFrame:
    """Return (cell_id, anchor) for each cell's successors, using k-means on sampled members."""

    def fit(cell_sample: pa.Table) -> pa.Table:
        successor_ids = cell_sample["heirs"][0].values
        unit_vectors = to_unit_vectors_float32(
            sort_table(cell_sample, "fingerprint")["embedding"]
        )
        centroids = _fit_balanced_centres(unit_vectors, len(successor_ids))
        return pa.table(
            {"cell_id": successor_ids[: len(centroids)], "anchor": to_lists(centroids)}
        )

    sampled_members = members.filter(
        f"pmod(fingerprint, cell_load) < {_SAMPLES_PER_PART} * size(heirs)"
    )
    sample = sampled_members.select("cell_id", "fingerprint", "heirs", "embedding")
    by_cell = first_per_key(sample, ["cell_id", "fingerprint"], ["cell_id"]).groupBy(
        "cell_id"
    )
    return by_cell.applyInArrow(fit, "cell_id int, anchor array<float>")


def _fit_balanced_centres(unit_vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` centroids, initialised by bisecting the largest cluster to balance sizes."""
    clusters = [np.arange(len(unit_vectors))]
    while len(clusters) < min(k, len(unit_vectors)):
        clusters.sort(key=len)
        clusters += halves(unit_vectors, clusters.pop())
    for _ in range(_REFINEMENT_PASSES):
        centroids = normalise(
            np.array([unit_vectors[cluster].sum(axis=0) for cluster in clusters])
        )
        labels = (unit_vectors @ centroids.T).argmax(axis=1)
        clusters = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    return centroids
