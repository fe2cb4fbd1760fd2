"""Exact nearest-neighbour search by cosine similarity, and helpers for formatting the hits."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from kerbwatch.functions.matrices import (
    DenseTargets,
    Layout,
    top_k_matches,
    sort_and_split_embeddings,
)
from kerbwatch.functions.vectors import DIMENSIONS, is_valid_vector
from kerbwatch.operators.blocks import Comparison, Condenser, compare_all_pairs
from kerbwatch.session import staged

TOP_K = 3
# 64 MiB of 1,024-dimensional vectors.
BLOCK_ROWS = 16_384

# Takes rows with ids and returns the matching documents, possibly along with others.
Lookup = Callable[[DataFrame], DataFrame]


def filter_usable_vectors(
    df: DataFrame, *columns: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Select ``columns`` and ``embedding`` from the rows that have a valid embedding."""
    return df.filter(is_valid_vector("embedding", dimensions)).selectExpr(
        *columns, "embedding"
    )


def pair_schema(queries: DataFrame, targets: DataFrame) -> StructType:
    """Return the scored-pair schema: both sides' columns except ``embedding``, plus ``score``."""
    fields = [
        field
        for field in [*queries.schema, *targets.schema]
        if field.name != "embedding"
    ]
    return StructType(fields).add("score", "double").toNullable()


def top_k_comparison(k: int, layout: Layout = DenseTargets) -> Comparison:
    """Build a comparison that finds each query's top ``k`` targets within a block."""

    def prepare(query_block: pa.Table):
        # Sorting makes similar queries adjacent, and they share the same few dimensions.
        queries, query_vectors = sort_and_split_embeddings(
            query_block, query_block.column_names[0]
        )

        def compare(target_batch: pa.Table) -> pa.Table:
            targets, target_vectors = sort_and_split_embeddings(
                target_batch, target_batch.column_names[0]
            )
            target_indices, scores = top_k_matches(
                query_vectors, target_vectors, k, layout
            )
            query_indices = np.repeat(
                np.arange(len(target_indices)), target_indices.shape[1]
            )
            left = queries.take(query_indices)
            right = targets.take(target_indices.ravel())
            return pa.table(
                [*left.columns, *right.columns, scores.ravel()],
                names=[*left.column_names, *right.column_names, "score"],
            )

        return compare

    return prepare


def _top_k_condenser(k: int, target_id: str) -> Condenser:
    """Build a reducer that keeps each query's top ``k`` pairs. Queries need equal pair counts."""

    def keep_top_k(queries: pa.Table, pairs: pa.Table) -> pa.Table:
        query_id = queries.column_names[0]
        sort_keys = [
            (query_id, "ascending"),
            ("score", "descending"),
            (target_id, "ascending"),
        ]
        sorted_indices = (
            pc.sort_indices(pairs, sort_keys).to_numpy().reshape(len(queries), -1)
        )
        return pairs.take(sorted_indices[:, :k].ravel())

    return keep_top_k


def rank_hits(
    pairs: DataFrame, query_keys: Sequence[str], target_id: str, k: int
) -> DataFrame:
    """Return the top ``k`` pairs per query with ``hit_rank``, breaking ties by lowest target id."""
    window_spec = (
        f"PARTITION BY {', '.join(query_keys)} ORDER BY score DESC, {target_id}"
    )
    ranked = pairs.selectExpr("*", f"row_number() OVER ({window_spec}) AS hit_rank")
    return ranked.filter(f"hit_rank <= {k}")


def find_nearest_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    k: int = TOP_K,
    layout: Layout = DenseTargets,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``k`` nearest targets for each query, with ``score`` and ``hit_rank``.

    Both inputs need a unique id as their first column and a valid ``embedding``; other columns are
    passed through. Blocks are scored in batches by matrix multiplication, and each task emits only
    its top hits.
    """
    schema = pair_schema(queries, targets)
    keep_top_k = _top_k_condenser(k, targets.columns[0])
    pairs = compare_all_pairs(
        queries, targets, top_k_comparison(k, layout), schema, block_rows, keep_top_k
    )
    return rank_hits(pairs, queries.columns[:1], targets.columns[0], k)


def with_documents(
    hits: DataFrame,
    documents: DataFrame | Lookup,
    join_key: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join each hit to its document, including any columns added by ``transform``.

    The hits are materialised first so that Spark knows their size. If they are small enough, it
    broadcasts them and filters documents during the scan instead of shuffling all the text. A
    ``Lookup`` also avoids most of the scan. ``transform`` sees each document once, not once per hit.
    """
    staged_hits = staged(hits)
    candidate_docs = (
        documents if isinstance(documents, DataFrame) else documents(staged_hits)
    )
    return transform(candidate_docs.join(staged_hits, join_key, "left_semi")).join(
        staged_hits, join_key
    )


def collect_hits(hits: DataFrame, query_id: str) -> DataFrame:
    """Group by ``query_id`` and collect the other columns into a ``hits`` array sorted by rank."""
    fields = ", ".join(
        name for name in hits.columns if name not in (query_id, "hit_rank")
    )
    sorted_hits = expr(f"sort_array(collect_list(struct(hit_rank, {fields}))) AS hits")
    return hits.groupBy(query_id).agg(sorted_hits)


def with_hits(queries: DataFrame, hits: DataFrame, query_id: str) -> DataFrame:
    """Add a ``hits`` array to each query, empty if the search found no matches."""
    joined = queries.join(collect_hits(hits, query_id), query_id, "left")
    return joined.selectExpr(*queries.columns, "coalesce(hits, array()) AS hits")


def flatten_hits(fields: dict[str, str], k: int = TOP_K) -> list[str]:
    """Build SQL for ``top_<name>_<rank>`` columns; ``fields`` maps names to fields of ``hits``."""
    return [
        f"try_element_at(hits, {rank}).{field} AS top_{name}_{rank}"
        for rank in range(1, k + 1)
        for name, field in fields.items()
    ]
