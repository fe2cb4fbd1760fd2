"""Join-based containment search for benchmarks whose index is too large to broadcast.

Executors sketch the items into a table of *anchors*: the shingles that produce their minhashes.
Documents are sketched per window for every size partition, and a matching anchor yields a candidate
pair. Keying minhashes by shingle limits a document to at most one row per distinct shingle, and a
size-bounded Bloom filter prunes anchors that occur in no item. Regardless of benchmark size, the
documents are scanned twice: once to generate candidates and once to verify them.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from kerbwatch.llm import arrays, containment
from kerbwatch.llm.containment import (
    LEAKS_SCHEMA,
    RARE_SHINGLE_ITEM_THRESHOLD,
    Containment,
    normalise_text,
)
from kerbwatch.llm.rows import ROW_KEY, broadcast_cached, repartition_if_small
from kerbwatch.llm.tuples import map_tuples
from kerbwatch.session import staged

# Maximum number of candidate items joined to a document in a single row.
ITEMS_PER_BUNDLE = 256

# An anchor's low bits select a filter word; the six bits at each offset select a bit in that word.
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)


def find_leaks_by_join(
    texts: DataFrame, items: DataFrame, rule: Containment
) -> DataFrame:
    """Find leaks of ``items`` (item_id, text) in ``texts`` (key, text) as ``LEAKS_SCHEMA`` rows.

    Both text columns must be binary.
    """
    shingled_items = staged(
        _shingle_items(items, rule).withColumn("item", monotonically_increasing_id())
    )
    index = staged(_sketch_items(shingled_items, rule))
    postings = index.select("item", explode("anchors").alias("anchor"))
    pairs = (
        _build_probes(texts, index, rule)
        .join(postings, "anchor")
        .select("key", "item")
        .distinct()
    )

    row_number = F.row_number().over(Window.partitionBy("key").orderBy("item"))
    bundled_pairs = pairs.withColumn(
        "bundle", ceil(row_number / ITEMS_PER_BUNDLE)
    ).join(shingled_items, "item")
    candidates = collect_list(struct("width", "item_id", "text")).alias("candidates")
    bundles = staged(
        bundled_pairs.groupBy("key", "bundle").agg(candidates).drop("bundle")
    )

    def verify_candidates(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, raw_text, bundle in rows:
            text, items_by_width = normalise_text(raw_text), defaultdict(list)
            for item in bundle:
                items_by_width[item["width"]].append((item["item_id"], item["text"]))
            for width, candidate_items in items_by_width.items():
                yield from (
                    (key, *leak)
                    for leak in rule.confirmed(text, candidate_items, width)
                )

    return map_tuples(texts.join(bundles, "key"), verify_candidates, LEAKS_SCHEMA)


def _shingle_items(items: DataFrame, rule: Containment) -> DataFrame:
    """Normalise each item and compute its distinct shingles, dropping items with no words."""

    def shingle_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for item_id, raw_text in rows:
            if width := rule.width(text := normalise_text(raw_text)):
                hashes = arrays.shingle_hashes(arrays.word_hashes([text])[0], width)
                yield item_id, text, width, np.unique(hashes).view(np.int64)

    schema = "item_id bigint, text binary, width int, shingles array<bigint>"
    return map_tuples(repartition_if_small(items), shingle_rows, schema)


def _sketch_items(shingled_items: DataFrame, rule: Containment) -> DataFrame:
    """Compute each item's size partition and anchors, using benchmark-wide shingle frequencies."""

    def sketch_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for item, width, shingles, frequencies in rows:
            sketch = rule.sketch(
                np.array(shingles, np.int64).view(np.uint64), np.array(frequencies)
            )
            is_anchor = _minhash_mask(sketch.shingles, np.array([0]), sketch.hashes)
            yield item, width, sketch.stretch, sketch.hashes, sketch.shingles[
                is_anchor
            ].view(np.int64)

    item_shingles = shingled_items.select(
        "item", "width", explode("shingles").alias("shingle")
    )
    common_shingles = staged(
        item_shingles.groupBy("shingle")
        .count()
        .filter(col("count") > RARE_SHINGLE_ITEM_THRESHOLD)
    )
    with_counts = item_shingles.join(common_shingles, "shingle", "left").fillna(
        {"count": 1}
    )
    shingle_sets = with_counts.groupBy("item", "width").agg(
        sort_array(collect_list(struct("shingle", "count"))).alias("held")
    )
    schema = "item bigint, width int, stretch bigint, hashes int, anchors array<bigint>"
    return map_tuples(
        shingle_sets.select("item", "width", "held.shingle", "held.count"),
        sketch_rows,
        schema,
    )


def _build_probes(texts: DataFrame, index: DataFrame, rule: Containment) -> DataFrame:
    """Return (key, anchor) for each text's distinct anchors that pass the Bloom filter."""
    # Window sizes (``stretch``) are powers of two, so a width has at most a few dozen partitions.
    partitions_by_width = defaultdict(list)
    for width, stretch, num_hashes in (
        index.groupBy("width", "stretch").max("hashes").collect()
    ):
        partitions_by_width[width].append((stretch, num_hashes))
    get_bloom_filter = broadcast_cached(
        texts.sparkSession, _build_bloom_filter(index, rule.block_bytes)
    )

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = arrays.word_hashes(
                [normalise_text(text) for text in batch["text"].to_pylist()]
            )
            for width, partitions in partitions_by_width.items():
                shingles, sizes = containment.hash_text_shingles(*words, width)
                is_anchor = np.zeros(len(shingles), bool)
                for stretch, num_hashes in partitions:
                    is_anchor |= _minhash_mask(
                        shingles,
                        containment.shingle_windows(sizes, stretch)[1],
                        num_hashes,
                    )
                is_candidate = is_anchor & _might_contain(get_bloom_filter(), shingles)
                row_shingles = np.stack(
                    [arrays.segment_indices(sizes)[0], shingles.view(np.int64)]
                )
                row_indices, anchors = np.unique(row_shingles[:, is_candidate], axis=1)
                yield pa.record_batch(
                    {"key": batch["key"].take(row_indices), "anchor": anchors}
                )

    return texts.mapInArrow(extract_anchors, f"key {ROW_KEY}, anchor bigint")


def _minhash_mask(
    shingles: np.ndarray, starts: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Flag the shingles that produce a minhash of their segment. Segments begin at ``starts``."""
    lengths = np.diff(starts, append=len(shingles))
    mask = np.zeros(len(shingles), bool)
    for values in arrays.permute_hashes(shingles, num_hashes):
        mask |= values == np.repeat(np.minimum.reduceat(values, starts), lengths)
    return mask


def _build_bloom_filter(index: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a blocked Bloom filter of all anchors as an array of 64-bit words.

    A saturated filter only produces more false positives.
    """
    anchors = index.select(explode("anchors").alias("anchor"))
    target_word_count = min(anchors.count(), max_bytes // 8)
    words = np.zeros(1 << max(target_word_count.bit_length() - 1, 0), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(anchor, {n}) & 63))"
        for n in _BLOOM_FILTER_SHIFTS
    )
    by_word = anchors.groupBy(expr(f"anchor & {len(words) - 1}").alias("word"))
    word_bits = by_word.agg(expr(f"bit_or({mask_sql}) AS bits")).toArrow()
    words[word_bits["word"].to_numpy()] = word_bits["bits"].to_numpy()
    return words.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    words = bloom_filter[anchors & (len(bloom_filter) - 1)]
    return np.all(
        [words >> (anchors >> shift & 63) & 1 for shift in _BLOOM_FILTER_SHIFTS], axis=0
    )
