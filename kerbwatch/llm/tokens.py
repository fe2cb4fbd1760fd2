"""Tokenisation of arbitrarily long documents using overlap resynchronisation.

Long documents are split into overlapping chunks, which are encoded with offsets in parallel. Tokens
near a split may be wrong, but adjacent chunks resynchronise at a shared *stable* boundary (see
``encoders``). Splicing them there gives exactly the same tokens as encoding the whole text.
If any overlap has no such boundary, the document is retried with wider overlaps.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    bool_and,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    make_valid_utf8,
    map_keys,
    monotonically_increasing_id,
    try_element_at,
    when,
)

from kerbwatch.llm import arrays
from kerbwatch.llm.encoders import Encoder
from kerbwatch.llm.rows import broadcast_cached, prepare_texts
from kerbwatch.session import staged

_WIDENING = 8
_BOUNDARIES_TYPE = pa.map_(pa.int32(), pa.int32())
_PASSTHROUGH_SCHEMA = "doc_id bigint, n_bytes bigint, row bigint, part int"
_CHUNK_SCHEMA = f"{_PASSTHROUGH_SCHEMA}, head int, tail int, text string"
_ENCODED_SCHEMA = f"{_PASSTHROUGH_SCHEMA}, size int, head map<int, int>, tail map<int, int>, ids array<int>"


@dataclass(frozen=True)
class Chunking:
    """Chunking settings: chunks start every ``stride`` code points and overlap by ``overlap``."""

    stride: int = 16_384
    overlap: int = 128

    def __post_init__(self):
        if not 1 <= self.overlap <= self.stride:
            raise ValueError("overlap must lie between 1 and the stride")

    def widened(self) -> "Chunking":
        """Widen the overlap for a retry. Chunks grow too, so any text eventually fits in one."""
        return Chunking(
            max(self.stride, _WIDENING * self.overlap), _WIDENING * self.overlap
        )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split each text into chunks, recording head and tail overlap lengths in code points."""
        for batch in arrays.split_batches(batches):
            chunks = []
            for row_index, text in enumerate(batch["text"].to_pylist()):
                starts = range(0, max(len(text) - self.overlap, 1), self.stride)
                for part, start in enumerate(starts):
                    end = start + self.stride + self.overlap
                    head = self.overlap * (start > 0)
                    tail = self.overlap * (end < len(text))
                    chunks.append((row_index, part, head, tail, text[start:end]))
            row_indices, *fields = zip(*chunks)
            passthrough = batch.select(["doc_id", "n_bytes", "row"]).take(
                pa.array(row_indices)
            )
            columns = [
                *passthrough.columns,
                *map(pa.array, fields, [pa.int32()] * 3 + [pa.string()]),
            ]
            yield pa.record_batch(
                columns, [*passthrough.column_names, "part", "head", "tail", "text"]
            )


def count_tokens(
    docs: DataFrame, encoder: Encoder, chunking: Chunking = Chunking()
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens, n_chunks) for every row, regardless of ID.

    Null texts are treated as empty.
    """
    unchunked, spliced = _parts(docs, encoder, chunking, with_ids=False)
    spliced_counts = spliced.groupBy("row", "doc_id", "n_bytes").agg(
        F.sum("size"), count("*")
    )
    unchunked_counts = unchunked.selectExpr(
        "doc_id", "n_bytes", "bigint(size) AS n_tokens", "1L AS n_chunks"
    )
    return unchunked_counts.union(spliced_counts.drop("row"))


def encode_texts(
    docs: DataFrame, encoder: Encoder, chunking: Chunking = Chunking()
) -> DataFrame:
    """Return each row's token IDs as (doc_id, part, ids), in consecutive parts numbered from 0.

    A null or empty text produces one part with no tokens. Duplicate rows produce duplicate parts.
    """
    unchunked, spliced = _parts(docs, encoder, chunking, with_ids=True)
    return unchunked.select("doc_id", "part", "ids").union(
        spliced.select("doc_id", "part", "ids")
    )


def _parts(
    docs: DataFrame, encoder: Encoder, chunking: Chunking, with_ids: bool
) -> tuple[DataFrame, DataFrame]:
    """Return single-chunk texts, encoded without a shuffle, and the spliced parts of long texts."""
    get_encoder = broadcast_cached(docs.sparkSession, encoder)

    def encode_chunks(chunks: DataFrame) -> DataFrame:
        return chunks.mapInArrow(
            lambda batches: _encode(batches, get_encoder(), with_ids), _ENCODED_SCHEMA
        )

    texts = prepare_texts(docs).selectExpr(
        "doc_id", "bigint(octet_length(text)) AS n_bytes", "text"
    )
    valid_text = make_valid_utf8("text").alias("text")
    is_long = col("n_bytes") > chunking.stride + chunking.overlap
    chunk_defaults = [lit(0).alias(name) for name in ("part", "head", "tail")]
    short_texts = texts.filter(~is_long).select(
        "doc_id", "n_bytes", expr("0L AS row"), *chunk_defaults, valid_text
    )
    # Once materialised, this surrogate key identifies rows even if doc_id is null or duplicated.
    row_id = monotonically_increasing_id().alias("row")
    pending = staged(
        texts.filter(is_long).select("doc_id", "n_bytes", row_id, valid_text)
    )
    aligned_parts = []
    while True:
        chunks = pending.mapInArrow(chunking.cut, _CHUNK_SCHEMA).repartition(
            "row", "part"
        )
        parts = staged(_trim_chunk_overlaps(encode_chunks(chunks)))
        aligned_parts.append(parts.filter("aligned"))
        failed = parts.filter("NOT aligned AND part = 0")
        if failed.isEmpty():
            return encode_chunks(short_texts), reduce(DataFrame.union, aligned_parts)
        pending = staged(pending.join(failed, "row", "semi"))
        chunking = chunking.widened()


def _encode(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    """Encode each chunk, yielding its token count and the stable boundaries in both overlaps.

    Each boundary maps an offset within the overlap to the number of preceding tokens.
    """
    for batch in arrays.split_batches(batches):
        heads, tails, texts = (
            batch.select(["head", "tail", "text"]).to_pydict().values()
        )
        chunks = [
            (text, 2 * head, 2 * tail) for head, tail, text in zip(heads, tails, texts)
        ]
        encoder_inputs = (
            [(text, 0) for text in texts] if with_ids else encoder.abridge(chunks)
        )
        rows = []
        for head, tail, (text, n_skipped) in zip(heads, tails, encoder_inputs):
            ids, boundaries = encoder.encode(text)
            tail_start = len(text) - tail
            head_boundaries = [(pos, n) for pos, n in boundaries if pos < head]
            tail_boundaries = [
                (pos - tail_start, n + n_skipped)
                for pos, n in boundaries
                if pos >= tail_start
            ]
            overlaps = (
                head_boundaries if head else None,
                tail_boundaries if tail else None,
            )
            rows.append((len(ids) + n_skipped, *overlaps, ids if with_ids else None))
        arrow_types = (
            pa.int32(),
            _BOUNDARIES_TYPE,
            _BOUNDARIES_TYPE,
            pa.list_(pa.int32()),
        )
        passthrough = batch.drop_columns(["head", "tail", "text"])
        columns = [*passthrough.columns, *map(pa.array, zip(*rows), arrow_types)]
        yield pa.record_batch(
            columns, [*passthrough.column_names, "size", "head", "tail", "ids"]
        )


def _trim_chunk_overlaps(chunks: DataFrame) -> DataFrame:
    """Trim both ends of each chunk at the first boundary shared with the adjacent chunk."""
    doc_window = Window.partitionBy("row")
    ordered_window = doc_window.orderBy("part")

    def find_splice_point(
        boundary_col: str, adjacent: Column, default: Column
    ) -> Column:
        offset = array_min(
            array_intersect(
                map_keys(boundary_col), map_keys(adjacent.over(ordered_window))
            )
        )
        return when(col(boundary_col).isNull(), default).otherwise(
            try_element_at(boundary_col, offset)
        )

    trimmed = chunks.withColumns(
        {
            "first": find_splice_point("head", lag("tail"), lit(0)),
            "end": find_splice_point("tail", lead("head"), col("size")),
        }
    ).withColumn("size", col("end") - col("first"))
    return trimmed.select(
        *("doc_id", "n_bytes", "row", "part", "size"),
        F.slice("ids", col("first") + 1, col("size")).alias("ids"),
        bool_and(col("size").isNotNull()).over(doc_window).alias("aligned"),
    )
