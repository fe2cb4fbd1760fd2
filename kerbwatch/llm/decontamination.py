"""Benchmark decontamination using size-partitioned MinHash containment search.

A short test item inside a long document has high containment but near-zero Jaccard similarity,
which is what MinHash estimates. As in LSH Ensemble (Zhu et al., 2016), the indexed sets are split
into partitions of similar size, and each partition converts the containment threshold into its own
Jaccard bound and number of hashes. Documents are sketched in windows of the partition's size, so
the bound holds regardless of document length or where the item's shingles occur.

Items often share boilerplate, such as a question template. Each item is therefore sketched from its
rarer shingles, using enough that any leak must contain some, so boilerplate alone produces no
candidates.

The index size is estimated first. A small index is broadcast, and the documents are scanned once
without a shuffle. A large index is built as a table and joined by ``leak_join``.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct

from kerbwatch.llm import arrays
from kerbwatch.llm.containment import (
    LEAKS_SCHEMA,
    Containment,
    Item,
    normalise_text,
    hash_text_shingles,
    shingle_windows,
)
from kerbwatch.llm.leak_join import find_leaks_by_join
from kerbwatch.llm.rows import broadcast_cached, row_key, prepare_texts
from kerbwatch.session import staged

# Worst case: a word starts at every second byte of an item, and its shingle hash adds eight bytes.
_INDEX_BYTES_PER_ITEM = 512
_INDEX_BYTES_PER_BYTE = 5


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: Containment = Containment()
) -> DataFrame:
    """Return one row per document in ``docs`` and item in ``items`` (item_id, text) it contains.

    The columns are doc_id, item_id, shared_shingles, item_shingles and ``containment``, all exact.
    Texts that are null or have no words never match, and empty input gives no rows. Ids are passed
    through, so they may be null, and duplicate rows on either side produce duplicate results.
    """
    return _match_leaks(docs, items, rule).selectExpr(
        "key.doc_id",
        "item_id",
        "shared_shingles",
        "item_shingles",
        "shared_shingles / item_shingles AS containment",
    )


def drop_leaks(
    docs: DataFrame, items: DataFrame, rule: Containment = Containment()
) -> DataFrame:
    """Return the rows of ``docs`` that contain none of the ``items``, unchanged.

    Each row is checked using its own text, so rows with null text are kept, as are uncontaminated
    rows with null or duplicate ids.
    """
    leaked_keys = staged(_match_leaks(docs, items, rule).select("key").distinct())
    rows = docs.select(row_key().alias("key"), struct("*").alias("row"))
    return rows.join(leaked_keys, "key", "anti").select("row.*")


def _match_leaks(docs: DataFrame, items: DataFrame, rule: Containment) -> DataFrame:
    doc_texts = prepare_texts(docs).select(
        row_key().alias("key"), col("text").cast("binary")
    )
    item_texts = items.filter("text IS NOT NULL").selectExpr(
        "bigint(item_id)", "binary(text)"
    )
    estimated_bytes = (
        length("text").cast("bigint") * _INDEX_BYTES_PER_BYTE + _INDEX_BYTES_PER_ITEM
    )
    if (item_texts.agg(F.sum(estimated_bytes)).first()[0] or 0) > rule.block_bytes:
        return find_leaks_by_join(doc_texts, item_texts, rule)
    items_by_width = defaultdict(list)
    for item_id, raw in item_texts.collect():
        text = normalise_text(bytes(raw))
        items_by_width[rule.width(text)].append((item_id, text))
    indexes = [
        _Index(group, width, rule) for width, group in items_by_width.items() if width
    ]
    return doc_texts.mapInArrow(
        partial(_search_batches, broadcast_cached(docs.sparkSession, indexes)),
        LEAKS_SCHEMA,
    )


def _search_batches(
    indexes: Callable[[], list["_Index"]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search batches of (key, text) and yield batches of confirmed leaks."""
    for batch in arrays.split_batches(batches):
        texts = [normalise_text(text) for text in batch["text"].to_pylist()]
        hashed_words = arrays.word_hashes(texts)
        if leaks := [
            leak for index in indexes() for leak in index.leaks(texts, *hashed_words)
        ]:
            doc_indices, *leak_columns = (
                pa.array(column, pa.int64()) for column in zip(*leaks)
            )
            names = ["key", "item_id", "shared_shingles", "item_shingles"]
            yield pa.record_batch(
                [batch["key"].take(doc_indices), *leak_columns], names
            )


class _SizePartitionIndex:
    """MinHash index for shingle sets sized in (window_size / 2, window_size]; one table per hash."""

    def __init__(
        self, window_size: int, shingle_sets: dict[int, np.ndarray], num_hashes: int
    ):
        starts = arrays.sizes_to_offsets(
            [len(shingles) for shingles in shingle_sets.values()]
        )[:-1]
        values = np.stack(
            list(
                arrays.min_hashes(
                    np.concatenate([*shingle_sets.values()]), starts, num_hashes
                )
            )
        )
        order = np.argsort(values)
        self.stretch = window_size
        self.values = np.take_along_axis(values, order, axis=1)
        self.items = np.array(list(shingle_sets), np.int32)[order]

    def candidates(
        self, shingles: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield (document index, item indices) for items sharing a MinHash value with a window."""
        doc_indices, starts = shingle_windows(sizes, self.stretch)
        sketches = arrays.min_hashes(shingles, starts, len(self.values))
        for values, items, sketch in zip(self.values, self.items, sketches):
            lower_bounds = np.searchsorted(values, sketch)
            hits = np.flatnonzero(values.take(lower_bounds, mode="clip") == sketch)
            upper_bounds = np.searchsorted(values, sketch[hits], "right")
            for doc_idx, start, end in set(
                zip(doc_indices[hits].tolist(), lower_bounds[hits], upper_bounds)
            ):
                yield doc_idx, items[start:end].tolist()


class _Index:
    """Size partitions, shingle sets and texts for the items that share a shingle ``width``."""

    def __init__(self, items: list[Item], width: int, rule: Containment):
        self.items = items
        self.width = width
        self.rule = rule
        shingles, sizes = hash_text_shingles(
            *arrays.word_hashes([text for _, text in items]), width
        )
        self.sets = [
            np.unique(item_shingles)
            for item_shingles in np.split(shingles, np.cumsum(sizes)[:-1])
        ]
        unique_shingles, frequencies = np.unique(
            np.concatenate(self.sets), return_counts=True
        )
        sets_by_size = defaultdict(dict)
        num_hashes = defaultdict(int)
        for item_idx, item_shingles in enumerate(self.sets):
            sketch = rule.sketch(
                item_shingles,
                frequencies[np.searchsorted(unique_shingles, item_shingles)],
            )
            sets_by_size[sketch.stretch][item_idx] = sketch.shingles
            num_hashes[sketch.stretch] = max(num_hashes[sketch.stretch], sketch.hashes)
        self.partitions = [
            _SizePartitionIndex(size, sets, num_hashes[size])
            for size, sets in sets_by_size.items()
        ]

    def candidates(
        self, shingles: np.ndarray, sizes: np.ndarray
    ) -> dict[int, set[int]]:
        """Return the candidate item indices, keyed by document index."""
        items_by_doc = defaultdict(set)
        for partition in self.partitions:
            for doc_idx, item_indices in partition.candidates(shingles, sizes):
                items_by_doc[doc_idx].update(item_indices)
        return items_by_doc

    def leaks(
        self, texts: list[bytes], word_hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Filter candidates on the stored shingle hashes, then verify them on the actual words."""
        shingles, sizes = hash_text_shingles(word_hashes, offsets, self.width)
        starts = arrays.sizes_to_offsets(sizes)
        for doc_idx, item_indices in self.candidates(shingles, sizes).items():
            doc_shingles = np.sort(shingles[starts[doc_idx] : starts[doc_idx + 1]])
            hash_matches = [
                self.items[i]
                for i in item_indices
                if self.rule.holds(doc_shingles, self.sets[i])
            ]
            if hash_matches:
                for leak in self.rule.confirmed(
                    texts[doc_idx], hash_matches, self.width
                ):
                    yield doc_idx, *leak
