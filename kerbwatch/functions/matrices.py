"""NumPy routines that similarity search tasks run on a single block of vectors."""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SCORE_SCALE = 10**6

# Twice the worst-case float32 error in the cosine similarity of 8,192-dimensional vectors.
_SCREENING_MARGIN = 1e-3
_SCREENING_TARGET_THRESHOLD = 1000
# Maximum number of target vectors materialized at once.
_TARGETS_PER_BATCH = 4608
_COPY_CHUNK_ROWS = 128

# An Arrow column, or the result of calling ``row_views`` on one.
Vectors = pa.Array | pa.ChunkedArray | np.ndarray
Selection = np.ndarray | slice


def normalise(matrix: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Scale each row of ``matrix`` to unit L2 norm, leaving all-zero rows unchanged."""
    return np.divide(matrix, _lengths(matrix), out=out)


def _lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the row-wise L2 norms as a column vector, with 1 for all-zero rows."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return np.where(norms > 0, norms, 1)[:, None]


def _precise_norms(matrix: np.ndarray) -> np.ndarray:
    norms = np.empty((len(matrix), 1))
    for chunk in _chunk_slices(len(matrix)):
        norms[chunk] = _lengths(to_matrix(matrix[chunk]).astype(np.float64))
    return norms


def _chunk_slices(num_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _COPY_CHUNK_ROWS)
        for start in range(0, num_rows, _COPY_CHUNK_ROWS)
    )


def to_matrix(vectors: Vectors) -> np.ndarray:
    """Stack vectors of equal dimension as the rows of a matrix."""
    if isinstance(vectors, np.ndarray):
        values = np.concatenate(vectors)
    else:
        values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def row_views(vectors: Vectors) -> np.ndarray:
    """Return a zero-copy view of each vector, for selecting and sorting without copying values."""
    if isinstance(vectors, np.ndarray):
        return vectors
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    return np.fromiter(
        chain.from_iterable(map(to_matrix, chunks)), object, len(vectors)
    )


def to_unit_vectors(vectors: Vectors) -> np.ndarray:
    """Convert ``vectors`` to a float64 matrix with unit-norm rows."""
    matrix = to_matrix(vectors).astype(np.float64)
    return normalise(matrix, out=matrix)


def to_unit_vectors_float32(vectors: Vectors) -> np.ndarray:
    """Return ``to_unit_vectors`` rounded to float32, without allocating the full float64 matrix."""
    matrix = to_matrix(vectors)
    return np.divide(
        matrix, _precise_norms(matrix), out=np.empty(matrix.shape, np.float32)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of ``matrix`` to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sort_table(table: pa.Table, key: str) -> pa.Table:
    """Sort ``table`` by ``key``, copying a float32 ``embedding`` column only once.

    Arrow's built-in sort concatenates such a column's chunks and then builds an index per value.
    """
    vectors = table["embedding"]
    column_index = table.column_names.index("embedding")
    if not len(table) or getattr(vectors.type, "value_type", None) != pa.float32():
        return table.sort_by(key)
    order = pc.sort_indices(table, [(key, "ascending")]).to_numpy()
    matrix = np.empty((len(table), len(vectors[0])), np.float32)
    inverse_order = np.argsort(order)
    for chunk in _chunk_slices(len(table)):
        matrix[inverse_order[chunk]] = to_matrix(vectors[chunk])
    return (
        table.remove_column(column_index)
        .take(order)
        .add_column(column_index, "embedding", to_lists(matrix))
    )


def sort_and_split_embeddings(table: pa.Table, key: str) -> tuple[pa.Table, Vectors]:
    """Sort by ``key`` and return (other columns, embeddings), without copying float32 vectors."""
    vectors = table["embedding"]
    order = pc.sort_indices(table, [(key, "ascending")]).to_numpy()
    is_float32 = getattr(vectors.type, "value_type", None) == pa.float32()
    sorted_vectors = row_views(vectors)[order] if is_float32 else vectors.take(order)
    return table.drop_columns("embedding").take(order), sorted_vectors


class LazyUnitVectors:
    """Lazy version of ``to_unit_vectors`` that materializes only the requested rows."""

    def __init__(self, vectors: Vectors) -> None:
        self._matrix = to_matrix(vectors)

    def __getitem__(self, indices: Selection) -> np.ndarray:
        rows = self._matrix[indices].astype(np.float64)
        return normalise(rows, out=rows)


class DenseTargets:
    """A block of dense vectors to search, skipping dimensions that are zero in every query.

    Targets are ``array<float>`` unless ``to_rows`` is given to convert them to unit vectors. Each
    call upcasts only the values it needs to float64.
    """

    def __init__(
        self, targets: Vectors, to_rows: Callable[[Vectors], np.ndarray] | None = None
    ) -> None:
        self._rows = (to_rows or row_views)(targets)
        self._lengths = (
            np.ones((len(targets), 1)) if to_rows else _precise_norms(self._rows)
        )

    @cached_property
    def _by_dimension(self) -> np.ndarray:
        unit_vectors = np.empty(
            (len(self._rows), len(self._rows[0])), np.float32, order="F"
        )
        for chunk in _chunk_slices(len(unit_vectors)):
            unit_vectors[chunk] = to_matrix(self._rows[chunk]) / self._lengths[chunk]
        return unit_vectors.T

    def rough_cosines(self, queries: Vectors) -> np.ndarray:
        """Compute float32 cosine similarities between ``queries`` and all targets."""
        query_matrix, dims = self._used_part(queries)
        return query_matrix.astype(np.float32) @ self._by_dimension[dims]

    def cosines(self, queries: Vectors, candidates: Selection) -> np.ndarray:
        """Compute float64 cosine similarities between ``queries`` and the candidate targets."""
        query_matrix, dims = self._used_part(queries)
        indices = np.arange(len(self._rows))[candidates]
        cosines = np.empty((len(query_matrix), len(indices)))
        for chunk in _chunk_slices(len(indices)):
            target_matrix = (
                to_matrix(self._rows[indices[chunk]])[:, dims]
                / self._lengths[indices[chunk]]
            )
            cosines[:, chunk] = query_matrix @ target_matrix.T
        return cosines

    @staticmethod
    def _used_part(queries: Vectors) -> tuple[np.ndarray, Selection]:
        query_matrix = to_matrix(queries)
        nonzero_mask = query_matrix.any(axis=0)
        dims = nonzero_mask if nonzero_mask.mean() < 0.5 else slice(None)
        return normalise(query_matrix[:, dims].astype(np.float64)), dims


class SparseTargets:
    """A block of sparse unit vectors to search, given as ``array<struct<term, weight>>``."""

    def __init__(self, targets: Vectors) -> None:
        self._size = len(targets)
        columns = [*pc.list_flatten(targets).flatten(), pc.list_parent_indices(targets)]
        term_order = np.argsort(columns[0].to_numpy())
        self._terms, self._weights, self._owners = (
            col.to_numpy()[term_order] for col in columns
        )

    def rough_cosines(self, queries: Vectors) -> np.ndarray:
        """Compute float32 cosine similarities between ``queries`` and all targets."""
        query_matrix, target_matrix = self._factors(queries, np.float32)
        return query_matrix.T @ target_matrix

    def cosines(self, queries: Vectors, candidates: Selection) -> np.ndarray:
        """Compute float64 cosine similarities between ``queries`` and the candidate targets."""
        query_matrix, target_matrix = self._factors(queries, np.float64)
        return query_matrix.T @ target_matrix[:, candidates]

    def _factors(self, queries: Vectors, dtype: type) -> tuple[np.ndarray, np.ndarray]:
        query_block = SparseTargets(queries)
        terms = np.unique(query_block._terms)
        return query_block._by_term(terms, dtype), self._by_term(terms, dtype)

    def _by_term(self, terms: np.ndarray, dtype: type) -> np.ndarray:
        matrix = np.zeros((len(terms), self._size), dtype=dtype)
        starts, ends = (
            np.searchsorted(self._terms, terms, side) for side in ("left", "right")
        )
        for row, start, end in zip(matrix, starts, ends, strict=True):
            row[self._owners[start:end]] = self._weights[start:end]
        return matrix


Layout = Callable[[Vectors], DenseTargets | SparseTargets]


def row_cosines(left: Vectors, right: Vectors) -> np.ndarray:
    """Compute row-wise cosine similarities, in chunks to limit float64 memory use."""
    cosines = np.empty(len(left))
    for chunk in _chunk_slices(len(left)):
        cosines[chunk] = np.einsum(
            "ij,ij->i", to_unit_vectors(left[chunk]), to_unit_vectors(right[chunk])
        )
    return cosines


def rounded_row_cosines(left: Vectors, right: Vectors) -> np.ndarray:
    """Compute row-wise cosine similarities with the same rounding as ``top_k_matches``."""
    cosines = np.einsum("ij,ij->i", to_unit_vectors(left), to_unit_vectors(right))
    return np.floor(cosines * SCORE_SCALE + 0.5) / SCORE_SCALE


def top_k_matches(
    queries: Vectors, targets: Vectors, k: int, layout: Layout = DenseTargets
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each query's ``k`` nearest targets, by descending score.

    Scores are float64 cosine similarities, rounded to six decimals before ranking; ties go to the
    lower target index. Large target sets are prefiltered in float32, which is faster and leaves the
    result unchanged. Queries and targets are both processed in batches to keep the matrices small.
    """
    indices, scores = _top_k_in_batch(queries, targets[:_TARGETS_PER_BATCH], k, layout)
    for start in range(_TARGETS_PER_BATCH, len(targets), _TARGETS_PER_BATCH):
        batch = targets[start : start + _TARGETS_PER_BATCH]
        batch_indices, batch_scores = _top_k_in_batch(queries, batch, k, layout)
        merged = np.hstack([indices, batch_indices + start]), np.hstack(
            [scores, batch_scores]
        )
        top_k = np.argsort(-merged[1], axis=1, kind="stable")[:, :k]
        indices, scores = (np.take_along_axis(array, top_k, axis=1) for array in merged)
    return indices, scores


def _top_k_in_batch(
    queries: Vectors, targets: Vectors, k: int, layout: Layout
) -> tuple[np.ndarray, np.ndarray]:
    k = min(k, len(targets))
    indices = np.empty((len(queries), k), dtype=np.int32)
    scores = np.empty((len(queries), k))
    if not scores.size:
        return indices, scores
    block = layout(targets)
    use_screening = len(targets) >= _SCREENING_TARGET_THRESHOLD * k
    chunk_size = max(128, min(1024, 2**20 // len(targets)))
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        candidates = (
            _top_k_candidates(block.rough_cosines(queries[chunk]), k)
            if use_screening
            else slice(None)
        )
        top_k, scores[chunk] = _select_top_k(
            block.cosines(queries[chunk], candidates), k
        )
        indices[chunk] = np.arange(len(targets))[candidates][top_k]
    return indices, scores


def _top_k_candidates(approx_scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the columns that may be in any row's top ``k``.

    Columns are grouped round-robin. A row's ``k``-th largest group maximum is a lower bound on its
    ``k``-th largest score, and takes only one pass to find.
    """
    num_groups = 128 * k
    grouped = approx_scores[
        :, : approx_scores.shape[1] // num_groups * num_groups
    ].reshape(len(approx_scores), -1, num_groups)
    threshold = (
        np.partition(grouped.max(axis=1), -k, axis=1)[:, -k, None] - _SCREENING_MARGIN
    )
    return np.flatnonzero((approx_scores >= threshold).any(axis=0))


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    scores *= SCORE_SCALE
    scores += 0.5
    np.floor(scores, out=scores)
    if k > 8:
        indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        return indices, np.take_along_axis(scores, indices, axis=1) / SCORE_SCALE
    rows = np.arange(len(scores))
    indices = np.empty((len(scores), k), dtype=np.int32)
    top_scores = np.empty((len(scores), k))
    for rank in range(k):
        best_columns = indices[:, rank] = scores.argmax(axis=1)
        top_scores[:, rank] = scores[rows, best_columns]
        scores[rows, best_columns] = -np.inf
    return indices, top_scores / SCORE_SCALE
