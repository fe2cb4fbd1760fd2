"""Best-fit packing of documents into training sequences, planned from a length histogram.

Best-fit decreasing (Ding et al., 2024) puts each chunk, longest first, into the fullest sequence
that can still hold it. Chunks of equal length are interchangeable, as are identically filled
sequences. The plan is therefore computed from counts (Krell et al., 2021), and its size depends
only on the capacity. Each chunk is then assigned a slot by its rank among chunks of the same
length. The result is identical to packing the chunks one at a time.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
)

from kerbwatch.llm import arrays
from kerbwatch.llm.encoders import Encoder
from kerbwatch.llm.ranks import rank_within_groups
from kerbwatch.llm.rows import broadcast_cached, prepare_texts

CAPACITY = 1024
ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class SlotAllocation(NamedTuple):
    """Slots for ``count`` chunks of a given ``length``, starting at rank ``first_rank``.

    Consecutive sequences from ``first_sequence`` get ``each`` chunks, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    each: int
    first_offset: int


class PackingStats(NamedTuple):
    """A packing's sequence count, a lower bound on the optimal count, and its total tokens."""

    sequences: int
    lower_bound: int
    tokens: int


def tokenize_and_chunk(
    docs: DataFrame, encoder: Encoder, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of at most ``capacity``.

    Returns (doc_id, piece, start, length, ids), where ``ids`` holds little-endian uint32 token ids.
    Only documents longer than ``capacity`` are split, and every chunk after the first is full. A
    null or empty text yields one chunk containing only ``end_id``. Document ids are passed through,
    so they may be null, and duplicate rows yield duplicate chunks. Other columns are ignored, and
    an empty input yields no chunks.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    get_encoder = broadcast_cached(docs.sparkSession, encoder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        eos = np.array([end_id], ID_TYPE)
        for batch in arrays.split_batches(batches):
            encoded = get_encoder().ids_of(batch["text"].to_pylist())
            ids = np.concatenate(
                [part for doc in encoded for part in (doc, eos)], dtype=ID_TYPE
            )
            doc_lengths = np.array([len(doc) + 1 for doc in encoded])
            doc_idx, chunk_idx = arrays.segment_indices(-(-doc_lengths // capacity))
            ends = (doc_lengths[doc_idx] - 1) % capacity + 1 + chunk_idx * capacity
            starts = np.maximum(ends - capacity, 0)
            offsets = (
                arrays.sizes_to_offsets(ends - starts) * ID_TYPE.itemsize
            ).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": pa.Array.from_buffers(pa.binary(), len(chunk_idx), buffers),
                }
            )

    return (
        prepare_texts(docs)
        .withColumn("text", make_valid_utf8("text"))
        .mapInArrow(tokenize, _PIECES_SCHEMA)
    )


def plan_slots(
    histogram: Mapping[int, int], capacity: int = CAPACITY
) -> list[SlotAllocation]:
    """Compute the best-fit decreasing plan for ``histogram`` (length: count).

    Sequences are tracked in groups of (free space, first sequence, count), sorted by free space;
    the empty sequences also form a group. Each length splits at most two groups, and a sequence
    holds fewer than sqrt(2c) distinct lengths, so a capacity of c gives at most
    (2c + 1) * sqrt(2c) entries.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    plan = []
    groups = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free, first_seq, group_size = groups.pop(bisect_left(groups, (length,)))
            per_seq = min(free // length, count - rank)
            num_seqs = min(group_size, (count - rank) // per_seq)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    num_seqs * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free,
                )
            )
            insort(groups, (free - per_seq * length, first_seq, num_seqs))
            if num_seqs < group_size:
                insort(groups, (free, first_seq + num_seqs, group_size - num_seqs))
            rank += num_seqs * per_seq
    return plan


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``chunks`` (doc_id, piece, length).

    Sequences are numbered from 0 and filled from offset 0, both without gaps. Chunks of equal
    length are ordered by a hash of their id, which mixes the corpus regardless of input order or
    partitioning. Chunks with null or duplicate ids still get their own slots. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all others are passed through, whatever
    their names. Raises ``ValueError`` if a length is not between 1 and ``capacity``.
    """
    payload = struct(
        *(chunks[f"`{n}`"] for n in chunks.drop("sequence_id", "offset").columns)
    )
    hashed = chunks.select(
        "length", xxhash64("doc_id", "piece").alias("lot"), payload.alias("row")
    )
    ranked = rank_within_groups(hashed, "length", "lot")
    # There are at most `capacity` valid lengths, so one extra row is enough to detect a bad one.
    histogram = dict(ranked.groupBy("length").count().take(capacity + 1))
    slots = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotAllocation._fields)
    )
    plan_df = chunks.sparkSession.createDataFrame(
        pa.table(list(slots.T), SlotAllocation._fields)
    )
    return (
        ranked.join(broadcast(plan_df), "length")
        .filter("rank >= first_rank AND rank < first_rank + count")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def sequence_count_lower_bound(
    histogram: Mapping[int, int], capacity: int = CAPACITY
) -> int:
    """Return a lower bound on the sequences needed to pack ``histogram`` (Martello and Toth, 1990).

    No two chunks longer than half the capacity can share a sequence. Also, when only chunks of at
    least some minimum length are counted, any leftover space below that minimum is wasted.
    """

    def required_space(min_length: int) -> int:
        return sum(
            count * (capacity if capacity - length < min_length else length)
            for length, count in histogram.items()
            if length >= min_length
        )

    num_large_chunks = sum(
        count for length, count in histogram.items() if 2 * length > capacity
    )
    total_space = max(
        (required_space(n) for n in histogram if 2 * n <= capacity), default=0
    )
    return max(num_large_chunks, -(-total_space // capacity))


def compute_packing_stats(packed: DataFrame, capacity: int = CAPACITY) -> PackingStats:
    """Measure how close ``packed`` is to an optimal packing. Returns all zeros for empty input."""
    length_stats = (
        packed.groupBy("length").agg(F.count("*"), F.max("sequence_id")).take(capacity)
    )
    histogram = {length: count for length, count, _ in length_stats}
    return PackingStats(
        sequences=max(
            (max_sequence_id + 1 for *_, max_sequence_id in length_stats), default=0
        ),
        lower_bound=sequence_count_lower_bound(histogram, capacity),
        tokens=sum(length * count for length, count in histogram.items()),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``packed`` chunks from ``tokenize_and_chunk`` into training sequences.

    Returns (sequence_id, doc_ids, lengths, ids). ``lengths`` gives the chunk boundaries that
    attention must not cross. Sequences are not padded.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, binary(''), (so_far, ids) -> so_far || ids) AS ids",
        )
    )
