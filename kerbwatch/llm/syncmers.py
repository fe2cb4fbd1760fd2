"""Document fingerprinting with closed syncmers (Edgar, 2021), using only SQL expressions.

A k-mer is a closed syncmer if its first or last s-mer has the minimum hash. Selection is
independent of neighbouring k-mers, so a passage has the same anchors at any position, and two texts
that share 2k - s - 1 consecutive bytes are guaranteed to share a syncmer. The k-mers are built from
UTF-8 bytes, so all scripts are handled the same way, whether or not they use spaces.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    element_at,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    size,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from kerbwatch.llm.rows import let, prepare_texts, text_or_empty
from kerbwatch.session import staged

# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
_RANGES_PER_PARTITION = 8


@dataclass(frozen=True)
class Syncmers:
    """Selects ``k``-byte anchors by their ``s``-mers, at about 2 in every k - s + 1 positions.

    A hash threshold downsamples the syncmers to one in ``thinning``, which also depends only on
    the k-mer. Short texts would be left with too few, so their threshold is raised to keep about
    as many syncmers as ``dense_bytes`` of text contain. ``thinning=1`` disables downsampling.
    """

    k: int = 12
    s: int = 8
    thinning: int = 8
    dense_bytes: int = 64

    def __post_init__(self):
        if not 1 <= self.s < self.k or self.thinning < 1:
            raise ValueError(
                "s must be at least 1 and less than k, and thinning at least 1"
            )

    def anchors(self, text: Column | str) -> Column:
        """Return the text's (position, hash) anchors in order, using zero-based byte offsets.

        The text is padded at both ends, so leading positions are negative and even a single
        character has k-mers. Null or empty texts have no anchors. If no syncmer is selected, as can
        happen when a text only repeats a few bytes, the whole text becomes a single anchor.
        """
        padding = lit(_PADDING * (self.k - 1))
        return let(
            concat(padding, text_or_empty(text).cast("binary"), padding), self._anchors
        )

    def _anchors(self, padded: Column) -> Column:
        n_bytes = F.length(padded) - 2 * (self.k - 1)

        def hash_at(pos: Column, length: int) -> Column:
            return xxhash64(substring(padded, pos, length))

        def is_closed_syncmer(pos: Column) -> Column:
            first, *middle, last = (
                hash_at(pos + i, self.s) for i in range(self.k - self.s + 1)
            )
            return least(first, last) <= least(first, *middle, last)

        def select_anchors(max_hash: Column) -> Column:
            starts = sequence(lit(1), n_bytes + self.k - 1)
            selected = F.filter(
                starts,
                lambda pos: (hash_at(pos, self.k) <= max_hash) & is_closed_syncmer(pos),
            )
            return transform(
                selected, lambda pos: _anchor_struct(pos - self.k, hash_at(pos, self.k))
            )

        def apply_fallback(anchors: Column) -> Column:
            fallback = array(_anchor_struct(lit(0), xxhash64(padded)))
            return when(size(anchors) > 0, anchors).otherwise(fallback)

        sample_rate = greatest(lit(1 / self.thinning), self.dense_bytes / n_bytes)
        max_hash = when(
            sample_rate < 1, ((sample_rate - 0.5) * 2.0**64).cast("bigint")
        ).otherwise(2**63 - 1)
        return when(
            n_bytes > 0, let(let(max_hash, select_anchors), apply_fallback)
        ).otherwise(array())


def _anchor_struct(position: Column, anchor_hash: Column) -> Column:
    return struct(position.alias("position"), anchor_hash.alias("hash"))


def serialize_anchors(anchors: Column) -> Column:
    """Format anchors as comma-separated ``position:HASH`` pairs, using each hash's low 32 bits."""

    def format_anchor(anchor: Column) -> Column:
        return concat_ws(":", anchor.position, F.hex(anchor.hash.bitwiseAND(2**32 - 1)))

    return array_join(transform(anchors, format_anchor), ",")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchor hashes, or 1 if neither has anchors."""
    intersection_size = size(array_intersect(left.hash, right.hash))
    union_size = size(array_union(left.hash, right.hash))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def shared_extent(left: Column, right: Column) -> Column:
    """Return the span of the anchors shared by two texts, or null if there are none.

    ``first`` and ``last`` are positions in the left text, using the first occurrence of each hash.
    ``first + shift`` is the position of the first shared anchor in the right text.
    """

    def find_position(anchors: Column, anchor_hash: Column) -> Column:
        return element_at(
            anchors, array_position(anchors.hash, anchor_hash).cast("int")
        ).position

    def compute_extent(shared: Column) -> Column:
        first = find_position(left, shared[0])
        last = find_position(left, element_at(shared, -1))
        shift = find_position(right, shared[0]) - first
        extent = struct(first.alias("first"), last.alias("last"), shift.alias("shift"))
        return when(size(shared) > 0, extent)

    return let(array_intersect(left.hash, right.hash), compute_extent)


def compute_fingerprints(docs: DataFrame, scheme: Syncmers = Syncmers()) -> DataFrame:
    """Return (doc_id, anchors) for every row, regardless of ID. Equal texts have equal anchors."""
    return prepare_texts(docs).select("doc_id", scheme.anchors("text").alias("anchors"))


def align_passages(fingerprints: DataFrame, min_anchors: int = 3) -> DataFrame:
    """Match passages in ``compute_fingerprints`` output to the first document containing them.

    Each anchor is joined to the first occurrence of its hash, so a passage in n documents produces
    n - 1 rows rather than all pairs. Matches with the same position offset (``shift``) aggregate
    into one row (doc_id, source_id, shift, first, last, n_anchors). Rows with null IDs are ignored,
    and duplicate rows are counted once.
    """
    anchors = staged(
        fingerprints.filter("doc_id IS NOT NULL").select("doc_id", inline("anchors"))
    )
    origins = anchors.groupBy("hash").agg(
        F.min(struct("doc_id", "position")).alias("origin"),
        F.max("doc_id").alias("latest"),
    )
    matches = anchors.join(staged(origins.filter("origin.doc_id != latest")), "hash")
    shift = col("origin.position") - col("position")
    return (
        matches.filter("doc_id != origin.doc_id")
        .groupBy(
            "doc_id", col("origin.doc_id").alias("source_id"), shift.alias("shift")
        )
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            count_distinct("position").alias("n_anchors"),
        )
        .filter(col("n_anchors") >= min_anchors)
    )


def evaluate_splice_edits(docs: DataFrame, scheme: Syncmers = Syncmers()) -> DataFrame:
    """Fingerprint each text before and after a large edit, to help tune k and a threshold.

    The second half of each text is replaced with the start of the next one, in descending ID order
    and wrapping around at the end. Null IDs sort last, ties are broken by text, and null texts are
    treated as empty. Returns each row's doc_id, ``n_chars``, ``edited`` text, ``anchors``,
    ``edited_anchors`` and ``next_anchors``.
    """
    range_window = Window.partitionBy("range").orderBy(
        "is_guest", col("rank").desc(), "text"
    )
    df = _partition_by_id_range(docs).withColumn("n_chars", F.length("text"))
    half_length = expr("n_chars div 2").cast("int")
    edited = concat(
        F.left("text", col("n_chars") - half_length),
        F.left(lead("text").over(range_window), half_length),
    )
    df = df.withColumn("edited", edited).withColumn("anchors", scheme.anchors("text"))
    df = df.withColumn("next_anchors", lead("anchors").over(range_window)).filter(
        "NOT is_guest"
    )
    edited_anchors = scheme.anchors("edited").alias("edited_anchors")
    return df.select(
        "doc_id", "n_chars", "edited", "anchors", edited_anchors, "next_anchors"
    )


def _partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Assign rows to balanced ID ranges, copying each range's highest-ID rows into the next range.

    Copies are flagged with ``is_guest``. Every row's successor is then available within its own
    range, so the texts are shuffled only once.
    """
    rank = coalesce(col("doc_id").cast("bigint"), lit(-(2**63))).alias("rank")
    df = docs.select("doc_id", text_or_empty().alias("text"), rank)
    n_ranges = _RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probabilities = _array_literal([i / n_ranges for i in range(1, n_ranges)], "double")
    quantiles, max_rank = df.agg(
        percentile_approx("rank", probabilities, 4 * n_ranges), F.max("rank")
    ).first()
    upper_bounds = sorted({*quantiles, max_rank}) if quantiles else [0]

    bounds_col = _array_literal(upper_bounds, "bigint")
    step_sizes = _array_literal(
        [1 << bit for bit in reversed(range(len(upper_bounds).bit_length()))], "int"
    )

    def advance_binary_search(index: Column, step: Column) -> Column:
        exceeds_bound = get(bounds_col, index + step - 1) < col("rank")
        return when(exceeds_bound, index + step).otherwise(index)

    df = df.withColumn("range", aggregate(step_sizes, lit(0), advance_binary_search))
    is_upper_bound = get(bounds_col, col("range")) == col("rank")
    copy_flags = when(is_upper_bound, lit([False, True])).otherwise(lit([False]))
    df = df.withColumn("is_guest", explode(copy_flags))
    return df.withColumn(
        "range", (col("range") + col("is_guest").cast("int")) % len(upper_bounds)
    )


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal, passing all values to the JVM in a single call."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
