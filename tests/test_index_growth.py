"""Tests that an index stays balanced under incremental inserts. All vectors are synthetic."""

from collections import Counter

import numpy as np
import pytest

from kerbwatch.jobs.indexing import StoredIndex
from kerbwatch.operators import index
from kerbwatch.operators.growth import IndexShape, grow_index
from kerbwatch.sources.tables import Table
from kerbwatch.streaming.documents import index_vectors, search_store, get_store_index
from kerbwatch.streaming.losses import count_losses
from tests.support import Inbox, crash_after, collect_rows, values
from tests.vectors import (
    DIMENSIONS,
    make_questions_df,
    assert_well_clustered,
    make_clustered_vectors,
    recall_at_k,
    store,
    l2_normalize,
)


def make_empty_index(spark, path: str, density: float = 1) -> StoredIndex:
    return StoredIndex(spark, path, dimensions=DIMENSIONS, shape=IndexShape(density))


def assert_index_consistent(stored_index: StoredIndex, vectors) -> list[dict]:
    """Assert that each vector is stored once and that cell and leaf metadata match the members."""
    loaded_index = stored_index.open()
    members = collect_rows(loaded_index.members)
    cells = collect_rows(loaded_index.cells.table)
    assert [row["vector_id"] for row in members] == list(range(len(vectors)))
    cell_ids = np.array([row["cell_id"] for row in members])
    unit_vectors = l2_normalize(vectors)
    cell_sizes = {cell["cell_id"]: cell["cell_size"] for cell in cells}
    assert cell_sizes == Counter(cell_ids.tolist())
    for cell in cells:
        cell_mask = cell_ids == cell["cell_id"]
        assert cell["centre"] == pytest.approx(
            unit_vectors[cell_mask].mean(axis=0), abs=1e-3
        )
        assert cell["cell_load"] == len(np.unique(vectors[cell_mask], axis=0))
    leaf_sizes = Counter((row["leaf_id"], row["cell_id"]) for row in members)
    leaf_heads = [row for row in members if row["position"] == 1]
    assert {
        (row["leaf_id"], row["cell_id"]): row["leaf_size"] for row in leaf_heads
    } == leaf_sizes
    assert (
        len(dict(leaf_sizes.keys())) == len(leaf_sizes)
        and max(leaf_sizes.values()) <= index.LEAF_ROWS
    )
    return [row | {"cell_size": cell_sizes[row["cell_id"]]} for row in members]


def test_incremental_index_is_comparable_to_full_rebuild(spark, root):
    targets = make_clustered_vectors(20_000, seed=21)
    queries = make_clustered_vectors(50, seed=22)
    incremental = make_empty_index(spark, f"{root}/grown")
    vectors = store(spark, targets)
    for num_vectors in (5, 600, 20_000):
        incremental.extend(vectors.filter(f"vector_id < {num_vectors}"))
        assert_well_clustered(
            assert_index_consistent(incremental, targets[:num_vectors]),
            targets[:num_vectors],
        )
    assert (
        recall_at_k(
            incremental.search(make_questions_df(spark, queries)), queries, targets
        )
        >= 0.9
    )

    rebuilt = make_empty_index(spark, f"{root}/fresh")
    rebuilt.build(vectors)
    assert (
        0.5
        <= incremental.open().cells.table.count() / rebuilt.open().cells.table.count()
        <= 2
    )

    new_vector_df = make_questions_df(spark, queries[:1]).selectExpr(
        "-1L vector_id", "'' document_id", "embedding"
    )
    assert (
        grow_index(incremental.open(), new_vector_df, incremental.shape).members.count()
        < len(targets) / 5
    )
    assert (
        grow_index(incremental.open(), vectors.drop("chunk"), incremental.shape) is None
    )


def test_index_stays_balanced_with_duplicate_and_collinear_vectors(spark, root):
    clustered = make_clustered_vectors(100, seed=23, copies=700)
    collinear = (
        np.eye(1, DIMENSIONS, dtype=np.float32)
        * np.arange(1, 301, dtype=np.float32)[:, None]
    )
    targets = np.concatenate([clustered, collinear])
    stored_index = make_empty_index(spark, root)
    stored_index.extend(store(spark, targets).union(store(spark, targets[:9])))
    assert_well_clustered(assert_index_consistent(stored_index, targets), targets)


def test_smallest_cells_are_removed_when_cell_count_exceeds_limit(spark, root):
    targets = make_clustered_vectors(900, seed=24)
    vectors = store(spark, targets)
    coarse_index = make_empty_index(spark, root, density=0.3)
    make_empty_index(spark, root).build(vectors.filter("vector_id < 890"))
    assert coarse_index.open().cells.table.count() > 25
    coarse_index.extend(vectors)
    assert (
        6
        <= len(
            {row["cell_id"] for row in assert_index_consistent(coarse_index, targets)}
        )
        <= 14
    )


def test_rebalance_plan_splits_by_target_load_and_removes_smallest_cells():
    shape = IndexShape(density=1)
    assert shape.splits({0: 16, 1: 17, 2: 67}) == {1: 2, 2: 7}
    assert not shape.tolerates({0: 25, 1: 25, 2: 25, 3: 25})
    assert shape.tolerates(dict.fromkeys(range(10), 10))
    assert shape.surplus({0: 1, 1: 3, 2: 1, 3: 2, 4: 2}) == [0, 2]
    with pytest.raises(ValueError):
        IndexShape(density=0)


def test_vector_stream_is_indexed_exactly_once_after_crash(spark, root, monkeypatch):
    inbox = Inbox(spark, root, "document_vectors")
    inbox.deliver(
        [(1, None, None, [1, 0]), (2, None, None, [0, 0]), (3, None, None, None)]
    )
    crash_after(monkeypatch, Table, "upsert", index_vectors(inbox.stream(), root, 2))
    index_vectors(inbox.deliver([(0, None, None, [1, 0])]).stream(), root, 2).catch_up()
    assert values(get_store_index(spark, root, 2).open().cells.table, "cell_size") == [
        2
    ]
    assert values(
        search_store(make_questions_df(spark, [[1, 1]]), root, 2), "entry_id"
    ) == [0, 1]
    assert count_losses(spark, root).unusable_vectors == 2
