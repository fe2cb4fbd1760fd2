"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Tensoring computes two small
collections of half-keys and uses their cross product as table keys (Andoni and Indyk, 2006;
Christiani, 2019). The default 324 tables of 8 minhashes thus need 144 minhashes instead of 2,592.

Documents that share a table key are only candidates. Every link is verified on full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    max_by,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from kerbwatch.functions.matrices import to_lists, to_matrix
from kerbwatch.llm import arrays
from kerbwatch.llm.components import connected_components
from kerbwatch.llm.rows import prepare_texts
from kerbwatch.operators.blocks import Comparison, compare_groups, salt_skewed_groups
from kerbwatch.session import staged

_SKETCH_WORDS = 32
_FIRST_QUOTA = 8
# Candidate groups above this size are worth splitting. Also the document frequency above which a
# shingle in those groups counts as common.
_LARGE_CROWD = 512
_GAPS_SCHEMA = StructType().add("a", "long").add("b", "long").add("gap", "long")
_SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, halves array<bigint>, sketch array<bigint>"


@dataclass(frozen=True)
class TensoredMinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are split into words on ASCII whitespace, with A-Z lower-cased. A text's shingle set holds
    its distinct n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Two sets
    are linked if their Jaccard similarity is at least ``similarity``. A pair at the threshold
    shares no table key with probability at most ``miss_probability``, and more similar pairs are
    missed far less often.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    hashes_per_half: int = 4
    miss_probability: float = 5e-6
    tile_rows: int = 2048

    def __post_init__(self):
        if not 0 < self.similarity <= 1 or not 0 < self.miss_probability < 1:
            raise ValueError("similarity and miss_probability must lie between 0 and 1")
        if min(self.shingle_words, self.hashes_per_half, self.tile_rows) < 1:
            raise ValueError(
                "shingle_words, hashes_per_half and tile_rows must be positive"
            )

    @property
    def collection_size(self) -> int:
        """Number of half-keys per collection. A pair is missed unless it matches in both."""
        mismatch_prob = 1 - self.similarity**self.hashes_per_half
        return (
            math.ceil(math.log(self.miss_probability / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )

    def is_link(self, first: bytes, second: bytes) -> bool:
        """Check the Jaccard threshold exactly, using unhashed words and integer arithmetic."""
        texts = [text.translate(arrays.SPLIT_AT_WHITESPACE) for text in (first, second)]
        first_set, second_set = arrays.exact_shingles(texts, self.shingle_words)
        if not len(first_set) and not len(second_set):
            return texts[0].split() == texts[1].split() != []
        overlap = len(np.intersect1d(first_set, second_set, assume_unique=True))
        return Fraction(
            overlap, len(first_set) + len(second_set) - overlap
        ) >= Fraction(str(self.similarity))


def find_duplicate_groups(
    docs: DataFrame, config: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    ``component_id`` is the minimum id in the connected component, and that document is ``kept``.
    Texts that are null or have no words are never linked. Neither are rows with a null id, which
    are kept with a null component. Rows that share an id count as one document in one component.
    """
    texts = prepare_texts(docs).withColumn("text", col("text").cast("binary"))
    signatures = staged(
        texts.mapInArrow(
            lambda batches: _compute_signatures(batches, config), _SIGNATURE_SCHEMA
        )
    )
    valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    exact_duplicates = _link_identical_sets(valid_signatures)
    representatives = valid_signatures.join(
        exact_duplicates.selectExpr("a AS doc_id", "digest"),
        ["doc_id", "digest"],
        "anti",
    )
    members = _bucket_members(representatives, config)
    sketches = valid_signatures.select("doc_id", "n_shingles", "sketch")
    components = _cluster_duplicates(
        members, exact_duplicates.select("a", "b"), texts, sketches, config
    )
    labelled = _with_component(signatures.select("doc_id", "n_shingles"), components)
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Deduplicate ``docs``, keeping a single row with the minimum id from each duplicate group."""
    duplicate_ids = staged(
        find_duplicate_groups(docs, config).filter("NOT kept").select("doc_id")
    )
    keyed_rows = docs.select("doc_id", struct("*").alias("row")).filter(
        "doc_id IS NOT NULL"
    )
    representatives = keyed_rows.join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(col("row.text").desc())
    )
    deduplicated = (
        representatives.withColumn("number", row_number)
        .filter("number = 1")
        .select("row.*")
    )
    return deduplicated.union(docs.filter("doc_id IS NULL"))


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], config: TensoredMinHash
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        shingle_sets = list(
            _hash_shingle_sets(batch["text"].to_pylist(), config.shingle_words)
        )
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
                "halves": to_lists(_half_keys(shingles, sizes, config)),
                "sketch": to_lists(_parity_sketches(shingles, sizes)),
            }
        )


def _hash_shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    words, offsets = arrays.word_hashes(
        [t.translate(arrays.SPLIT_AT_WHITESPACE) for t in texts]
    )
    shingles = arrays.shingle_hashes(words, width)
    for start, end in pairwise(offsets.tolist()):
        if end - start < width:
            yield arrays.shingle_hashes(words[start:end], max(end - start, 1))
        else:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            yield sorted_shingles[arrays.is_run_start(sorted_shingles)]


def _half_keys(
    shingles: np.ndarray, sizes: np.ndarray, config: TensoredMinHash
) -> np.ndarray:
    """Return both half-key collections concatenated. Each key hashes its position and minhashes."""
    num_keys = 2 * config.collection_size
    starts = arrays.sizes_to_offsets(sizes)[:-1][sizes > 0]
    minhashes = np.stack(
        list(arrays.min_hashes(shingles, starts, num_keys * config.hashes_per_half))
    )
    keys = arrays.mix64(np.arange(1, num_keys + 1, dtype=np.uint64))[:, None]
    for chunk in np.split(minhashes, config.hashes_per_half):
        keys = arrays.mix64(keys ^ chunk)
    half_keys = np.zeros((len(sizes), num_keys), np.int64)
    half_keys[sizes > 0] = keys.view(np.int64).T
    return half_keys


def _parity_sketches(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a parity bitmap for each shingle set.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    num_bits = 64 * _SKETCH_WORDS
    bit_indices = (
        np.repeat(np.arange(len(sizes)) * num_bits, sizes)
        + (shingles >> 32).astype(int) % num_bits
    )
    is_odd = (np.bincount(bit_indices, minlength=len(sizes) * num_bits) & 1).astype(
        bool
    )
    return np.packbits(is_odd).view(np.int64).reshape(len(sizes), _SKETCH_WORDS)


def _link_identical_sets(signatures: DataFrame) -> DataFrame:
    """Return (a, b, digest), linking document a to b, the minimum id with the same shingle set."""
    groups = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("b"), count("*").alias("n")
    )
    duplicate_groups = staged(groups.filter("n > 1").drop("n"))
    pairs = signatures.selectExpr("doc_id AS a", "digest").join(
        duplicate_groups, "digest"
    )
    return staged(pairs.filter("a != b"))


def _bucket_members(signatures: DataFrame, config: TensoredMinHash) -> DataFrame:
    """Return (bucket, doc_id, pivot, size) for documents that share an LSH table key.

    A key can only be shared if both its halves are, so unshared half-keys are dropped before
    pairing. Buckets with identical members are deduplicated. The pivot is the member with the
    most frequent half-keys, which is the least edited among near duplicates.
    """
    half_keys = signatures.select("doc_id", posexplode("halves").alias("place", "half"))
    is_left = col("place") < config.collection_size
    shared_half_keys = (
        half_keys.join(
            staged(half_keys.groupBy("half").count().filter("count > 1")), "half"
        )
        .groupBy("doc_id")
        .agg(
            collect_set(when(is_left, col("half"))).alias("lefts"),
            collect_set(when(~is_left, col("half"))).alias("rights"),
            F.sum("count").alias("centrality"),
        )
    )
    bucket_keys = staged(
        shared_half_keys.select("*", explode("lefts").alias("left"))
        .select("*", explode("rights").alias("right"))
        .select("doc_id", "centrality", xxhash64("left", "right").alias("bucket"))
    )
    buckets = bucket_keys.groupBy("bucket").agg(
        F.max(struct("centrality", col("doc_id").alias("id"))).alias("pivot"),
        count("*").alias("size"),
        F.sum(xxhash64("doc_id").cast("decimal(20, 0)")).alias("roster"),
    )
    distinct_buckets = (
        buckets.filter("size > 1")
        .groupBy("pivot", "size", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    return staged(
        bucket_keys.drop("centrality").join(
            staged(distinct_buckets.drop("roster")), "bucket"
        )
    )


def _cluster_duplicates(
    members: DataFrame,
    links: DataFrame,
    texts: DataFrame,
    sketches: DataFrame,
    config: TensoredMinHash,
) -> DataFrame:
    """Compute the connected components of ``links`` and all near-duplicate pairs within buckets.

    To avoid enumerating every pair, each document is first compared to its most central pivot,
    which links close duplicates in linear time. Only documents left outside their candidate group's
    largest component are compared further. They check their nearest neighbours first, and any
    document that reaches the top-k limit is retried with a larger k.
    """
    doc_pivots = staged(
        members.groupBy("doc_id", "pivot").agg(F.sum("size").alias("mates"))
    )
    candidates = staged(
        doc_pivots.groupBy("doc_id").agg(
            F.max("pivot")["id"].alias("hub"), F.sum("mates").alias("mates")
        )
    )
    texts, sketches = (
        staged(df.join(candidates.hint("shuffle_hash"), "doc_id", "semi").distinct())
        for df in (texts, sketches)
    )
    pivot_pairs = candidates.filter("doc_id != hub").selectExpr(
        "doc_id AS a", "hub AS b"
    )
    links = links.union(_verify_pairs(pivot_pairs, texts, config))
    groups = _split_by_prefixes(
        _build_candidate_groups(members, doc_pivots, candidates), texts, config
    )
    components = connected_components(links)
    top_k = _FIRST_QUOTA
    pending_ids = None
    while pending_ids is None or not pending_ids.isEmpty():
        labelled = staged(_with_component(groups, components))
        queries = (
            _outsiders(labelled)
            if pending_ids is None
            else labelled.join(pending_ids, "doc_id")
        )
        pairs = _nearest_cross_component_pairs(
            queries, labelled, sketches, config, top_k
        )
        distinct_pairs = pairs.selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        ).distinct()
        links = links.union(_verify_pairs(distinct_pairs, texts, config))
        pending_ids = pairs.filter(col("rank") == top_k).selectExpr("a AS doc_id")
        components = connected_components(links)
        top_k = 8 * top_k
    return components


def _build_candidate_groups(
    members: DataFrame, doc_pivots: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return candidate groups as (crowd, doc_id), covering every pair that shares a bucket.

    Similar texts collide in hundreds of overlapping buckets. Connected buckets are merged into one
    group unless that increases the total pair count, in which case each bucket is its own group.
    """
    bucket_components = connected_components(
        doc_pivots.selectExpr("doc_id AS a", "pivot.id AS b")
    )
    labelled = _with_component(candidates, bucket_components)
    density_flags = labelled.groupBy("component").agg(
        expr("pow(count(*), 2) <= sum(double(mates)) AS is_dense")
    )
    dense_members = labelled.join(
        staged(density_flags.filter("is_dense")), "component", "semi"
    )
    merged_groups = staged(dense_members.selectExpr("component AS crowd", "doc_id"))
    sparse_members = members.join(merged_groups, "doc_id", "anti")
    return merged_groups.union(
        staged(sparse_members.select("bucket", "doc_id").distinct())
    )


def _split_by_prefixes(
    groups: DataFrame, texts: DataFrame, config: TensoredMinHash
) -> DataFrame:
    """Split large candidate groups by prefix filtering (Chaudhuri et al., 2006), losing no links.

    With shingles sorted rarest first, linked sets must share one within the first 1 - similarity
    fraction of each. A text whose prefix contains only rare shingles is therefore removed from its
    group and regrouped with the texts that share one. This avoids comparing a site's pages just
    because they use the same template.
    """
    large_groups = staged(
        groups.groupBy("crowd").count().filter(col("count") > _LARGE_CROWD)
    )
    if large_groups.isEmpty():
        return groups
    prefix_fraction = 1 - Fraction(str(config.similarity))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            shingle_sets = list(
                _hash_shingle_sets(batch["text"].to_pylist(), config.shingle_words)
            )
            prefix_lengths = pa.array(
                [
                    math.floor(prefix_fraction * len(hashes)) + 1
                    for hashes in shingle_sets
                ],
                pa.int64(),
            )
            signed_hashes = pa.array(
                [hashes.view(np.int64) for hashes in shingle_sets], pa.list_(pa.int64())
            )
            output_batch = batch.drop_columns("text").append_column(
                "prefix", prefix_lengths
            )
            yield output_batch.append_column("shingles", signed_hashes)

    large_group_members = groups.join(large_groups, "crowd", "semi")
    text_keys = ["doc_id", "version", "prefix"]
    versioned_texts = texts.join(large_group_members, "doc_id", "semi").withColumn(
        "version", xxhash64("text")
    )
    schema = "doc_id bigint, version bigint, prefix bigint, shingles array<bigint>"
    shingled_texts = staged(versioned_texts.mapInArrow(shingle_batches, schema))
    shingles = shingled_texts.select(*text_keys, explode("shingles").alias("shingle"))
    common_shingles = staged(
        shingles.groupBy("shingle").count().filter(col("count") > _LARGE_CROWD)
    )
    rare_shingles = shingles.join(common_shingles, "shingle", "anti").selectExpr(
        "*",
        "count(*) OVER (PARTITION BY shingle) AS holders",
        "min(doc_id) OVER (PARTITION BY shingle) AS holder",
    )
    rank = F.row_number().over(
        Window.partitionBy(*text_keys).orderBy("holders", "shingle")
    )
    prefixes = staged(
        rare_shingles.withColumn("rank", rank)
        .filter("rank <= prefix")
        .groupBy(*text_keys)
        .agg(
            expr("count(*) AS rare"),
            expr("collect_set(nullif(holder, doc_id)) AS mates"),
        )
    )
    common_prefix_texts = shingled_texts.select(*text_keys).join(
        prefixes.filter("rare = prefix"), text_keys, "anti"
    )
    prefix_components = connected_components(
        prefixes.selectExpr("doc_id AS a", "explode(mates) AS b")
    )
    return staged(
        groups.join(large_groups, "crowd", "anti")
        .unionByName(large_group_members.join(common_prefix_texts, "doc_id", "semi"))
        .union(prefix_components.select(xxhash64("component"), "node"))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: TensoredMinHash
) -> DataFrame:
    """Return the ``pairs`` (a, b) whose exact Jaccard similarity meets the threshold."""

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_similar = [
                config.is_link(a.as_py(), b.as_py()) for a, b in zip(*batch.columns[2:])
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    text_pairs = pairs.join(texts.toDF("b", "second"), "b").join(
        texts.toDF("a", "first"), "a"
    )
    text_pairs = text_pairs.select("a", "b", "first", "second")
    return staged(text_pairs.mapInArrow(filter_similar_pairs, "a bigint, b bigint"))


def _outsiders(members: DataFrame) -> DataFrame:
    """Return the ``members`` that are outside their candidate group's largest component."""
    component_sizes = members.groupBy("crowd", "component").count()
    largest_component = max_by("component", struct("count", "component")).alias(
        "component"
    )
    return members.join(
        staged(component_sizes.groupBy("crowd").agg(largest_component)),
        ["crowd", "component"],
        "anti",
    )


def _nearest_cross_component_pairs(
    queries: DataFrame,
    members: DataFrame,
    sketches: DataFrame,
    config: TensoredMinHash,
    top_k: int,
) -> DataFrame:
    """Return (a, b, rank) for each query's ``top_k`` nearest group members in other components.

    Large groups are split into tiles, and each tile emits only its top-k results per query.
    """
    join_sides = (
        df.select("doc_id", "component", "crowd") for df in (queries, members)
    )
    salted_sides = salt_skewed_groups(*join_sides, "crowd", config.tile_rows)
    # Both sides share a lineage, so re-alias the columns to avoid ambiguous self-join references.
    alias_exprs = [
        f"{name} AS {name}"
        for name in ("crowd", "part", "component", *sketches.columns)
    ]
    with_sketches = (
        df.join(sketches, "doc_id").selectExpr(*alias_exprs) for df in salted_sides
    )
    pairs = compare_groups(
        *with_sketches,
        ["crowd", "part"],
        _build_sketch_comparison(config, top_k),
        _GAPS_SCHEMA,
    )
    rank = F.row_number().over(Window.partitionBy("a").orderBy("gap", "b"))
    return staged(
        pairs.distinct().withColumn("rank", rank).filter(col("rank") <= top_k)
    )


def _build_sketch_comparison(config: TensoredMinHash, top_k: int) -> Comparison:
    """Build a comparison that selects each query's ``top_k`` nearest candidates by sketch.

    Sizes and sketches give a lower bound on the symmetric difference, so the distance filter
    produces no false negatives.
    """
    max_distance_ratio = (1 - config.similarity) / (1 + config.similarity)

    def to_arrays(table: pa.Table) -> list[np.ndarray]:
        scalar_columns = (
            table[name].to_numpy() for name in ("doc_id", "component", "n_shingles")
        )
        return [*scalar_columns, to_matrix(table["sketch"]).view(np.uint64)]

    def compare_sketches(queries: pa.Table, members: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(queries) and len(members):
            ids, components, sizes, sketches = to_arrays(members)
            by_word = np.ascontiguousarray(sketches.T)
            for query_id, component, size, sketch in zip(*to_arrays(queries)):
                hamming = np.bitwise_count(by_word ^ sketch[:, None]).sum(
                    axis=0, dtype=np.uint16
                )
                distances = np.maximum(hamming, np.abs(sizes - size))
                is_candidate = (
                    distances <= np.ceil(max_distance_ratio * (sizes + size))
                ) & (components != component)
                indices = np.flatnonzero(is_candidate)
                indices = indices[
                    np.lexsort((ids[indices], distances[indices]))[:top_k]
                ]
                results.append(
                    np.stack(
                        [
                            np.full(len(indices), query_id),
                            ids[indices],
                            distances[indices],
                        ]
                    )
                )
        return pa.table(list(np.concatenate(results, axis=1)), _GAPS_SCHEMA.names)

    return lambda queries: partial(compare_sketches, queries)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))
