"""Approximate search over a two-level inverted file index (Jégou, Douze and Schmid, 2011).

Vectors are clustered into cells, and each cell is partitioned into small leaves. A query probes its
nearest cells, ranks their leaves by similarity, and takes their members as candidates up to a
limit. Only the candidates are scored, by exact cosine similarity. A vector added to a cell is
assigned to its nearest leaf, and oversized leaves are split. ``growth`` does the same for cells.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from kerbwatch.functions.matrices import LazyUnitVectors, sort_table, to_lists
from kerbwatch.operators.blocks import (
    PIECE_BYTES,
    Comparison,
    compare_groups,
    release_memory,
    salt_skewed_groups,
)
from kerbwatch.operators.cells import Cells, cell_id_predicate
from kerbwatch.operators.keyed import anti_join_null_safe
from kerbwatch.operators.search import (
    BLOCK_ROWS,
    TOP_K,
    top_k_comparison,
    find_nearest_neighbours,
    pair_schema,
    rank_hits,
)
from kerbwatch.session import staged
from kerbwatch.sources.schemas import Schema, to_ddl

NUM_CANDIDATES = 500
LEAF_ROWS = 48
# A query probes at least MIN_CELLS_VISITED cells, and more until they hold CHOICE times its
# candidate limit, so that there are enough leaves to choose from.
MIN_CELLS_VISITED = 8
CHOICE = 4
# Number of query vectors compared with a single cell or leaf at a time.
VISITOR_ROWS = 2048

_PLACEMENT_COLUMNS = (
    "cell_id",
    "fingerprint",
    "leaf_id",
    "position",
    "leaf_size",
    "leaf_centre",
)
_MAX_PUSHDOWN_CELLS = 1000
_CENTRED_ROWS = 1024
_LEAVES_PER_BATCH = 16


def member_schema(entry_schema: Schema) -> Schema:
    """Extend ``entry_schema`` (id column first) with the embedding and placement columns."""
    placement_types = (
        "int",
        "bigint",
        next(iter(entry_schema.values())),
        "int",
        "int",
        "array<float>",
    )
    return {
        **entry_schema,
        "embedding": "array<float>",
        **dict(zip(_PLACEMENT_COLUMNS, placement_types, strict=True)),
    }


@dataclass(frozen=True)
class SearchIndex:
    """An index's cells and its members: one row per indexed vector, stored in cell order.

    Identical vectors have the same ``fingerprint``.
    """

    cells: Cells
    members: DataFrame

    @property
    def entry(self) -> list[str]:
        """The names of the vector id column and the payload columns returned with each hit."""
        return [
            name
            for name in self.members.columns
            if name not in ("embedding", *_PLACEMENT_COLUMNS)
        ]

    def around(self, probes: DataFrame) -> DataFrame:
        """Return a superset of the members of the cells in ``probes``.

        The cell filter is pushed down to the scan only when few enough cells are probed.
        """
        if self.cells.id_limit <= MIN_CELLS_VISITED:
            return self.members
        probed_cells = probes.select("cell_id").distinct().take(_MAX_PUSHDOWN_CELLS + 1)
        if len(probed_cells) > _MAX_PUSHDOWN_CELLS:
            return self.members
        return self.within(row.cell_id for row in probed_cells)

    def within(self, cell_ids: Iterable[int]) -> DataFrame:
        """Return the members of the given cells."""
        return self.members.filter(cell_id_predicate(cell_ids))


def _get_leaf_centres(members: DataFrame) -> DataFrame:
    """Return one row per leaf, with its centroid as the ``embedding``."""
    first_rows = members.filter("position = 1")
    return first_rows.selectExpr(
        "leaf_id", "leaf_size", "leaf_centre AS embedding", "cell_id"
    )


def partition_into_leaves(
    assigned: DataFrame, shard_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Assign each vector from ``with_cell`` a ``leaf_id`` and a ``position`` within that leaf.

    A leaf's first row also stores its ``leaf_size`` and ``leaf_centre``. A cell with more than
    ``shard_rows`` vectors is sharded across several tasks.
    """
    shard = f"pmod(xxhash64({assigned.columns[0]}), ceil(cell_size / {shard_rows})) AS shard"
    return _split_shards(assigned.selectExpr("* EXCEPT (cell_size, similarity)", shard))


def _split_shards(shards: DataFrame) -> DataFrame:
    entry_schema = dict(shards.drop("embedding", "cell_id", "shard").dtypes)
    vector_key = shards.columns[0]
    columns = [*entry_schema, "embedding", "cell_id", "fingerprint"]

    def split_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sort_table(pa.Table.from_batches(batches).select(columns), vector_key)
        if table.nbytes > PIECE_BYTES:
            release_memory()
        yield from _iter_leaf_batches(table, vector_key)

    fingerprinted = shards.withColumn("fingerprint", xxhash64("embedding"))
    return fingerprinted.groupBy("cell_id", "shard").applyInArrow(
        split_shard, to_ddl(member_schema(entry_schema))
    )


def _iter_leaf_batches(table: pa.Table, vector_key: str) -> Iterator[pa.RecordBatch]:
    """Yield a shard's rows with their leaf placement columns, a few leaves per batch."""
    vectors = LazyUnitVectors(table["embedding"])
    for leaves in batched(_bisect(vectors, np.arange(len(table))), _LEAVES_PER_BATCH):
        sizes = np.array([len(leaf) for leaf in leaves], dtype=np.int32)
        leaf_indices = np.repeat(np.arange(len(leaves)), sizes)
        position = np.concatenate(
            [np.arange(1, size + 1, dtype=np.int32) for size in sizes]
        )
        masked_leaf_indices = pa.array(leaf_indices, mask=position > 1)
        centroids = np.array(
            [vectors[leaf].mean(axis=0) for leaf in leaves], dtype=np.float32
        )
        leaf_ids = table[vector_key].take([leaf[0] for leaf in leaves])
        yield from (
            table.take(np.concatenate(leaves))
            .append_column("leaf_id", leaf_ids.take(leaf_indices))
            .append_column("position", pa.array(position))
            .append_column("leaf_size", pa.array(sizes).take(masked_leaf_indices))
            .append_column("leaf_centre", to_lists(centroids).take(masked_leaf_indices))
            .to_batches()
        )


def rebuild_changed_leaves(
    stored: DataFrame, moves: DataFrame, shard_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Rebuild the leaves affected by inserted or reassigned vectors and return all their members.

    ``moves`` has each such vector with its new ``cell_id`` and, if any, its previous cell
    (``home``) and ``leaf_id``. ``stored`` has the existing members of all those cells. A new cell
    has no leaves yet, so its vectors are partitioned into leaves together.
    """
    vector_key = stored.columns[0]
    columns = [
        *(name for name in stored.columns if name not in _PLACEMENT_COLUMNS),
        "cell_id",
    ]
    routes = moves.select(vector_key, "cell_id")
    queries = moves.select(vector_key, "embedding")
    scored = compare_routed_groups(
        routes,
        queries,
        _get_leaf_centres(stored),
        "cell_id",
        top_k_comparison(1),
        VISITOR_ROWS,
    )
    assignments = routes.join(
        rank_hits(scored, [vector_key], "leaf_id", 1), vector_key, "left"
    )
    target_leaves = staged(
        assignments.selectExpr(vector_key, "xxhash64(cell_id, leaf_id) AS leaf")
    )
    source_leaves = moves.filter("home IS NOT NULL").selectExpr(
        vector_key, "xxhash64(home, leaf_id) AS leaf"
    )
    shard_count = expr(f"ceil(count(*) / {shard_rows}) AS shards")
    changed_leaves = staged(
        target_leaves.union(source_leaves).groupBy("leaf").agg(shard_count)
    )
    unmoved = anti_join_null_safe(stored, moves, [vector_key])
    all_members = unmoved.selectExpr(
        *columns, "xxhash64(cell_id, leaf_id) AS leaf"
    ).unionByName(moves.select(columns).join(target_leaves, vector_key))
    shard = f"xxhash64(leaf, pmod(xxhash64({vector_key}), shards)) AS shard"
    return _split_shards(
        all_members.join(changed_leaves, "leaf").selectExpr(*columns, shard)
    )


def halves(
    vectors: np.ndarray | LazyUnitVectors, members: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bisect two or more ``members`` along their direction of greatest spread, at worst 1:3.

    Only the first ``_CENTRED_ROWS`` rows are cached between passes; the rest are re-read each time.
    """
    chunks = np.split(members, range(_CENTRED_ROWS, len(members), _CENTRED_ROWS))
    mean = sum(vectors[chunk].sum(axis=0) for chunk in chunks) / len(members)
    cached_chunk = vectors[chunks[0]] - mean

    def iter_centred() -> Iterator[np.ndarray]:
        yield cached_chunk
        yield from (vectors[chunk] - mean for chunk in chunks[1:])

    farthest = np.concatenate(
        [np.abs(rows).sum(axis=1) for rows in iter_centred()]
    ).argmax()
    (direction,) = vectors[members[[farthest]]] - mean
    for _ in range(4):
        direction = sum(np.sign(rows @ direction) @ rows for rows in iter_centred())
    projections = np.concatenate([rows @ direction for rows in iter_centred()])
    ordered = members[np.argsort(projections, kind="stable")]
    split = np.clip(
        (projections < 0).sum(), max(len(members) // 4, 1), len(members) * 3 // 4
    )
    return ordered[:split], ordered[split:]


def _bisect(vectors: LazyUnitVectors, members: np.ndarray) -> Iterator[np.ndarray]:
    """Recursively bisect ``members`` until each part fits in a leaf."""
    if len(members) <= LEAF_ROWS:
        yield np.sort(members)
        return
    for half in halves(vectors, members):
        yield from _bisect(vectors, half)


def compare_routed_groups(
    routes: DataFrame,
    queries: DataFrame,
    targets: DataFrame,
    group_key: str,
    comparison: Comparison,
    block_rows: int,
) -> DataFrame:
    """Compare each query with the ``targets`` in every group that ``routes`` maps it to."""
    schema = pair_schema(routes.drop(group_key), targets.drop(group_key))
    salted_routes, replicated_targets = salt_skewed_groups(
        routes, targets, group_key, block_rows
    )
    routed_queries = salted_routes.join(queries, queries.columns[0])
    return compare_groups(
        routed_queries, replicated_targets, [group_key, "part"], comparison, schema
    )


def nearest_cells(queries: DataFrame, cells: Cells, min_vectors: int) -> DataFrame:
    """Return enough of each query's nearest cells to cover ``min_vectors`` vectors."""
    query_key = queries.columns[0]
    if 0 < cells.id_limit <= MIN_CELLS_VISITED:
        return queries.selectExpr(
            query_key, f"explode(sequence(0, {cells.id_limit - 1})) AS cell_id"
        )
    smallest_sizes = (
        cells.table.select("cell_size")
        .sort("cell_size")
        .take(min(min_vectors, cells.id_limit))
    )
    num_probes = (
        sum(
            total < min_vectors
            for total in accumulate(row[0] for row in smallest_sizes)
        )
        + 1
    )
    targets = cells.table.selectExpr("cell_id", "cell_size", "anchor AS embedding")
    hits = find_nearest_neighbours(queries, targets, max(num_probes, MIN_CELLS_VISITED))
    preceding_size = f"sum(cell_size) OVER (PARTITION BY {query_key} ORDER BY hit_rank) - cell_size AS before"
    probes = hits.selectExpr("*", preceding_size).filter(
        f"before < {min_vectors} OR hit_rank <= {MIN_CELLS_VISITED}"
    )
    return probes.select(query_key, "cell_id")


def _nearest_leaves(limit: int) -> Comparison:
    """Build a comparison that selects a query's nearest leaves until they cover ``limit`` members.

    The cell's remaining leaves can never be probed, whatever the query's other cells contain.
    """

    def prepare(queries: pa.Table):
        def compare(leaves: pa.Table) -> pa.Table:
            min_cumulative_sizes = np.sort(leaves["leaf_size"].to_numpy()).cumsum()
            num_probes = min(int((min_cumulative_sizes < limit).sum()) + 1, len(leaves))
            pairs = top_k_comparison(num_probes)(queries)(leaves)
            sizes = pairs["leaf_size"].to_numpy().reshape(len(queries), num_probes)
            return pairs.filter((sizes.cumsum(axis=1) - sizes < limit).ravel())

        return compare

    return prepare


def _best_within_limit(limit: int, k: int) -> Comparison:
    """Build a comparison that selects a query's top ``k`` members within the candidate limit."""

    def prepare(queries: pa.Table):
        score_members = top_k_comparison(LEAF_ROWS)(queries)

        def compare(members: pa.Table) -> pa.Table:
            pairs = score_members(members)
            candidate_numbers = pairs["taken"].to_numpy() + pairs["position"].to_numpy()
            within_limit = (candidate_numbers <= limit).reshape(
                len(queries), len(members)
            )
            return pairs.filter(
                (within_limit & (within_limit.cumsum(axis=1) <= k)).ravel()
            )

        return compare

    return prepare


def candidates(
    queries: DataFrame,
    index: SearchIndex,
    limit: int = NUM_CANDIDATES,
    block_rows: int = VISITOR_ROWS,
    best_per_leaf: int = LEAF_ROWS,
) -> DataFrame:
    """Score ``limit`` candidates per query, or the whole index if it is smaller.

    ``queries`` must have a unique id and a valid ``embedding``. Candidates are numbered by
    ``candidate_no``. The scoring task emits only the top ``best_per_leaf`` from each leaf.
    """
    query_key = queries.columns[0]
    cell_probes = staged(nearest_cells(queries, index.cells, CHOICE * limit))
    cell_members = index.around(cell_probes)
    score_window = f"PARTITION BY {query_key} ORDER BY score DESC, leaf_id"
    leaves = _get_leaf_centres(cell_members)
    leaf_probes = staged(
        compare_routed_groups(
            cell_probes, queries, leaves, "cell_id", _nearest_leaves(limit), block_rows
        )
        .selectExpr(
            query_key,
            "leaf_id",
            f"sum(leaf_size) OVER ({score_window}) - leaf_size AS taken",
        )
        .filter(f"taken < {limit}")
    )
    members = cell_members.select(*index.entry, "position", "embedding", "leaf_id")
    comparison = _best_within_limit(limit, best_per_leaf)
    scored = compare_routed_groups(
        leaf_probes, queries, members, "leaf_id", comparison, block_rows
    )
    return scored.selectExpr(
        "* EXCEPT (taken, position)", "taken + position AS candidate_no"
    )


def search_index(
    queries: DataFrame, index: SearchIndex, k: int = TOP_K, limit: int = NUM_CANDIDATES
) -> DataFrame:
    """Return the top ``k`` candidates for each query, with ``score`` and ``hit_rank``."""
    scored = candidates(queries, index, limit, best_per_leaf=k).drop("candidate_no")
    return rank_hits(scored, queries.columns[:1], index.entry[0], k)


def recall_by_limit(
    queries: DataFrame, index: SearchIndex, exact_hits: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Compute recall against ``exact_hits`` per candidate limit, counting score ties as matches."""
    query_key = queries.columns[0]
    thresholds = exact_hits.groupBy(query_key).agg(
        expr("count(*) AS wanted"), expr("min(score) AS bar")
    )
    joined = (
        queries.select(query_key)
        .join(thresholds, query_key, "left")
        .join(candidates(queries, index, max(limits)), query_key, "left")
    )
    per_query = joined.groupBy(query_key).agg(
        expr("coalesce(max(wanted), 0) AS wanted"),
        *(
            expr(f"count_if(score >= bar AND candidate_no <= {n}) AS good_{n}")
            for n in limits
        ),
    )
    totals = ", ".join(
        f"struct({n} AS num_candidates, coalesce(sum(least(good_{n}, wanted)), 0) AS found_hits)"
        for n in limits
    )
    overall = per_query.selectExpr(
        "count(*) AS questions",
        "coalesce(sum(wanted), 0) AS exact_hits",
        f"array({totals}) totals",
    )
    return overall.selectExpr("*", "inline(totals)").selectExpr(
        "num_candidates",
        "questions",
        "exact_hits",
        "found_hits",
        "try_divide(found_hits, exact_hits) AS recall",
    )
