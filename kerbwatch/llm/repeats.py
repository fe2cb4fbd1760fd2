"""Exact substring deduplication using suffix arrays built by prefix-free parsing.

A single suffix array over the whole corpus would shuffle one row per byte. Instead:

1. Split each text into phrases. A phrase's *excerpt* covers all ``min_bytes`` substrings that start
   in it. Equal substrings contain the same triggers, so their excerpts have the same *head*: the
   section of the parse that starts at their first trigger.
2. Group phrases by head, as narrow rows with a digest of their excerpt. A suffix with a unique
   head cannot be a duplicate, and an excerpt that occurs twice is duplicated in full.
3. When distinct excerpts share a head, send one copy of each to a block. The block prunes excerpts
   that have no sufficiently long match around the head. For the rest, it combines the dictionary
   and parse suffix arrays to sort the text suffixes, which makes duplicates adjacent.
4. Salt skewed heads, which have too many excerpts for one block, across several blocks. Then
   compare digests of their distinct substrings to find duplicates across blocks.

The number of bytes sorted therefore scales with the distinct content, not the total corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    length,
    struct,
    xxhash64,
)

from kerbwatch.llm import arrays
from kerbwatch.llm.prefix_free import Parser, longest_common_prefix_lengths
from kerbwatch.llm.rows import ROW_KEY, row_key, prepare_texts
from kerbwatch.session import staged

_PHRASES_SCHEMA = (
    f"key {ROW_KEY}, start int, size int, step int, head bigint, digest binary,"
    " recurs boolean, varies boolean"
)
_EXCERPTS_SCHEMA = (
    f"key {ROW_KEY}, block bigint, salted boolean, start int, step int, excerpt binary"
)
_FINDINGS_SCHEMA = (
    f"key {ROW_KEY}, start bigint, end bigint, repeated boolean, digest binary"
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
# Excerpt digests are only compared within one head or one pool of phrases.
_DIGEST_BYTES = 12
_PHRASES_PER_POOL = 1 << 18


def remove_repeats(
    docs_df: DataFrame, min_bytes: int = 400, block_phrases: int = 4096
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes, nulls are treated as empty, and matches never cross document
    boundaries. All occurrences are removed, including overlapping ones in the same text. Each row
    is a separate document regardless of its id, so duplicate rows match each other. A task sorts
    about ``block_phrases`` phrases at a time.

    Returns one row per input row with doc_id, ``n_bytes``, the maximal removed ``spans`` (end
    exclusive) and the ``kept`` bytes. Spans can split a multi-byte character, so ``kept`` may not
    be valid UTF-8. Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 5 or block_phrases < 1:
        raise ValueError("min_bytes must be 5 or more, and block_phrases positive")
    search = _Search(min_bytes, block_phrases, Parser(2 * min_bytes // 5))
    texts = prepare_texts(docs_df).select(
        row_key().alias("key"), col("text").cast("binary")
    )
    phrases_df = staged(
        texts.filter(length("text") >= min_bytes).mapInArrow(
            search.phrases, _PHRASES_SCHEMA
        )
    )
    candidates_df = staged(
        _find_shared_prefix_phrases(
            phrases_df.filter("head IS NOT NULL"), block_phrases
        )
    )

    span_exprs = "key", "bigint(start)", "bigint(start) + size AS end"
    spans_df = (
        _sorted_out(_extract_excerpts(texts, candidates_df), search)
        .union(phrases_df.filter("head IS NULL").selectExpr(*span_exprs))
        .union(candidates_df.filter("is_copy").selectExpr(*span_exprs))
    )
    # Pack each span into a single bigint, which is much cheaper to aggregate than a struct.
    doc_spans_df = spans_df.groupBy("key").agg(
        expr("collect_set(shiftleft(start, 32) + `end`) AS spans")
    )
    # This join and the excerpt join reuse the same shuffle of the texts, and neither needs a sort.
    return texts.join(doc_spans_df.hint("shuffle_hash"), "key", "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _find_shared_prefix_phrases(phrases_df: DataFrame, block_phrases: int) -> DataFrame:
    """Return phrases that are duplicated across pools or need to be sorted in a ``block``.

    Heads are salted based on their excerpt counts within pools, so a group exceeds the block size
    by at most one row per pool. Identical excerpts always get the same salt.
    """
    skewed_heads_df = (
        phrases_df.filter("varies")
        .groupBy("head")
        .count()
        .filter(f"count > {block_phrases}")
    )
    salt_counts_df = staged(
        skewed_heads_df.selectExpr("head", f"ceil(count / {block_phrases}) AS salts")
    )
    salted_df = phrases_df.join(salt_counts_df, "head", "left").selectExpr(
        "* EXCEPT (varies, salts)", "pmod(xxhash64(digest), salts) AS salt"
    )
    group_window = "OVER (PARTITION BY head, salt)"
    digest_partition = "PARTITION BY head, salt, digest"
    group_counts_df = salted_df.selectExpr("*", f"count(*) {group_window} AS members")
    copy_counts_df = group_counts_df.filter(
        "members > 1 OR salt IS NOT NULL"
    ).selectExpr(
        "*",
        f"count(*) OVER ({digest_partition}) AS copies",
        f"row_number() OVER ({digest_partition} ORDER BY key, start) = 1 AS is_first",
    )
    group_stats_df = copy_counts_df.selectExpr(
        "*",
        f"count_if(is_first) {group_window} AS excerpts",
        f"bool_or(copies = 1 AND NOT recurs) {group_window} AS has_single",
    )
    needs_sort = "is_first AND (salt IS NOT NULL OR excerpts > 1 AND has_single)"
    shard_expr = f"pmod(xxhash64(head, digest), ceil(excerpts / {block_phrases}))"
    return group_stats_df.selectExpr(
        "key",
        "start",
        "size",
        "step",
        "copies > 1 AND NOT recurs AS is_copy",
        f"if({needs_sort}, xxhash64(head, salt, {shard_expr}), NULL) AS block",
        f"salt IS NOT NULL OR excerpts > {block_phrases} AS salted",
    ).filter("is_copy OR block IS NOT NULL")


def _extract_excerpts(texts: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Extract the excerpt of each candidate assigned to a block, deduplicating texts by row key."""

    def slice_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_keys = set()
        for batch in arrays.split_batches(batches):
            row_by_key = {
                tuple(key.values()): row
                for row, key in enumerate(batch["key"].to_pylist())
            }
            deduped = batch.take(
                pa.array(
                    [row_by_key[key] for key in row_by_key if key not in seen_keys],
                    pa.int32(),
                )
            )
            seen_keys.update(row_by_key)
            full_texts, parent_idx = deduped[
                "text"
            ].to_pylist(), pc.list_parent_indices(deduped["phrases"])
            blocks, salted, starts, sizes, steps = (
                deduped["phrases"].flatten().flatten()
            )
            slices = zip(parent_idx.tolist(), starts.tolist(), sizes.tolist())
            excerpts = pa.array(
                [full_texts[row][start : start + size] for row, start, size in slices],
                pa.binary(),
            )
            columns = [
                deduped["key"].take(parent_idx),
                blocks,
                salted,
                starts,
                steps,
                excerpts,
            ]
            yield pa.record_batch(
                columns, ["key", "block", "salted", "start", "step", "excerpt"]
            )

    phrases = collect_list(struct("block", "salted", "start", "size", "step")).alias(
        "phrases"
    )
    doc_phrases_df = (
        candidates_df.filter("block IS NOT NULL").groupBy("key").agg(phrases)
    )
    return texts.join(doc_phrases_df.hint("shuffle_hash"), "key").mapInArrow(
        slice_excerpts, _EXCERPTS_SCHEMA
    )


def _sorted_out(excerpts: DataFrame, search: "_Search") -> DataFrame:
    """Return the (key, start, end) spans of substrings shared by distinct ``excerpts``."""
    blocks_df = excerpts.repartition("block").sortWithinPartitions("block")
    findings_df = blocks_df.mapInArrow(search.findings, _FINDINGS_SCHEMA)
    partition_key = coalesce(
        "digest", xxhash64("key", "start").cast("string").cast("binary")
    )
    block_counts_df = findings_df.withColumn(
        "blocks", count("digest").over(Window.partitionBy(partition_key))
    )
    return block_counts_df.filter("repeated OR blocks > 1").select(
        "key", "start", "end"
    )


@dataclass(frozen=True)
class _Search:
    """Executor-side parsing and suffix sorting."""

    min_bytes: int
    block_phrases: int
    parser: Parser

    def phrases(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield phrases where a ``min_bytes`` substring can start, deduplicated in bounded pools."""
        pool = []
        for batch in arrays.split_batches(batches):
            pool.append(self._parsed(batch))
            if sum(map(len, pool)) >= _PHRASES_PER_POOL:
                yield from _merge_excerpts(pa.concat_batches(pool))
                pool = []
        if pool:
            yield from _merge_excerpts(pa.concat_batches(pool))

    def findings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block's repeated spans, plus distinct substring digests for salted blocks."""
        for batch in _rebatch_by_block(batches, self.block_phrases // 4 + 1):
            excerpts = batch["excerpt"].to_pylist()
            is_salted = batch["salted"].to_numpy(zero_copy_only=False)
            is_candidate = self._may_repeat(excerpts, batch["step"].to_pylist())
            excerpt_idx, offset, is_first = self._in_order(
                excerpts, np.flatnonzero(is_candidate)
            )
            is_repeated = ~is_first | ~np.roll(is_first, -1)
            yield self._spans(batch, excerpt_idx[is_repeated], offset[is_repeated])

            substring_counts = (
                pc.binary_length(batch["excerpt"]).to_numpy() - self.min_bytes + 1
            )
            pruned_idx, pruned_offset = arrays.segment_indices(
                substring_counts * (is_salted & ~is_candidate)
            )
            needs_digest = is_first & is_salted[excerpt_idx]
            is_repeated = np.pad(is_repeated[needs_digest], (0, len(pruned_idx)))
            excerpt_idx = np.append(excerpt_idx[needs_digest], pruned_idx)
            offset = np.append(offset[needs_digest], pruned_offset)
            digests = [
                xxhash.xxh3_128_digest(excerpts[i][start : start + self.min_bytes])
                for i, start in zip(excerpt_idx.tolist(), offset.tolist())
            ]
            starts = batch["start"].to_numpy()[excerpt_idx] + offset
            keys = batch["key"].take(excerpt_idx)
            yield _build_findings_batch(
                keys, starts, starts + self.min_bytes, is_repeated, digests
            )

    def _may_repeat(self, excerpts: list[bytes], steps: list[int]) -> np.ndarray:
        """Flag excerpts whose longest matches on both sides of the head span at least ``min_bytes``.

        Equal substrings have their head at the same offset, so this filter has no false negatives.
        """
        head_bytes = self.min_bytes - self.parser.max_step
        suffixes = [excerpt[step:] for excerpt, step in zip(excerpts, steps)]
        reversed_prefixes = [
            excerpt[step + head_bytes - 1 :: -1]
            for excerpt, step in zip(excerpts, steps)
        ]
        return (
            longest_common_prefix_lengths(reversed_prefixes)
            + longest_common_prefix_lengths(suffixes)
            - head_bytes
            >= self.min_bytes
        )

    def _in_order(self, excerpts: list[bytes], candidate_idx: np.ndarray):
        """Sort candidate substrings and return excerpt indices, offsets and first-occurrence flags."""
        if not len(candidate_idx):
            return candidate_idx, candidate_idx, np.zeros(0, bool)
        order = self.parser.suffix_order(
            [excerpts[i] for i in candidate_idx.tolist()], self.min_bytes
        )
        return candidate_idx[order.text], order.offset, order.shared < self.min_bytes

    def _parsed(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each phrase's excerpt position, head hash and digest, in text order."""
        texts = batch["text"].to_pylist()
        head_bytes = self.min_bytes - self.parser.max_step
        text_idx, phrase_starts = self.parser.phrase_starts(texts)
        lengths = pc.binary_length(batch["text"]).to_numpy()[text_idx]
        valid_idx = np.flatnonzero(phrase_starts + self.min_bytes <= lengths)
        text_idx, starts, triggers = (
            text_idx[valid_idx],
            phrase_starts[valid_idx],
            phrase_starts[valid_idx + 1],
        )
        ends = np.minimum(triggers - 1 + self.min_bytes, lengths[valid_idx])
        source_texts = [texts[row] for row in text_idx.tolist()]
        head_hashes = [
            xxhash.xxh3_64_intdigest(text[trigger : trigger + head_bytes])
            for text, trigger in zip(source_texts, triggers.tolist())
        ]
        digests = [
            xxhash.xxh3_128_digest(text[start:end])[:_DIGEST_BYTES]
            for text, start, end in zip(source_texts, starts.tolist(), ends.tolist())
        ]
        return pa.record_batch(
            {
                "key": batch["key"].take(text_idx),
                "start": starts.astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "step": (triggers - starts).astype(np.int32),
                "head": np.array(head_hashes, np.uint64).view(np.int64),
                "digest": pa.array(digests, pa.binary()),
            }
        )

    def _spans(self, batch: pa.RecordBatch, excerpt: np.ndarray, offset: np.ndarray):
        """Merge each excerpt's repeated substrings into a single span.

        Substrings that start in the same phrase overlap, so the first and last define the span.
        """
        min_offset = np.full(len(batch), self.min_bytes)
        max_offset = np.full(len(batch), -1)
        np.minimum.at(min_offset, excerpt, offset)
        np.maximum.at(max_offset, excerpt, offset)
        row_idx = np.flatnonzero(max_offset >= 0)
        starts = batch["start"].to_numpy()[row_idx]
        ends = starts + max_offset[row_idx] + self.min_bytes
        keys = batch["key"].take(row_idx)
        is_repeated = np.ones(len(row_idx), bool)
        return _build_findings_batch(
            keys, starts + min_offset[row_idx], ends, is_repeated, [None] * len(row_idx)
        )


def _merge_excerpts(pool: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct excerpt in a pool, plus a null-head row per run of duplicates.

    ``recurs`` flags excerpts that occur more than once in the pool, and ``varies`` flags those
    that share their head with a different excerpt.
    """
    digest_ids = pool["digest"].dictionary_encode().indices.to_numpy()
    first_idx, counts = np.unique(digest_ids, return_index=True, return_counts=True)[1:]
    distinct = pool.take(first_idx).append_column("recurs", pa.array(counts > 1))
    head_ids = distinct["head"].dictionary_encode().indices.to_numpy()
    distinct = distinct.append_column(
        "varies", pa.array(np.bincount(head_ids)[head_ids] > 1)
    )
    yield distinct

    is_duplicate = counts[digest_ids] > 1
    starts = pool["start"].to_numpy()
    continues_run = is_duplicate & np.roll(is_duplicate, 1) & (starts > 0)
    run_starts = np.flatnonzero(is_duplicate & ~continues_run)
    run_ends = np.flatnonzero(is_duplicate & ~np.roll(continues_run, -1))
    sizes = starts[run_ends] + pool["size"].to_numpy()[run_ends] - starts[run_starts]
    run_columns = [
        pool["key"].take(run_starts),
        pa.array(starts[run_starts]),
        pa.array(sizes),
    ]
    null_columns = [
        pa.nulls(len(run_starts), dtype)
        for dtype in distinct.schema.types[len(run_columns) :]
    ]
    yield pa.record_batch([*run_columns, *null_columns], schema=distinct.schema)


def _build_findings_batch(keys, starts, ends, is_repeated, digests) -> pa.RecordBatch:
    columns = [keys, starts, ends, is_repeated, pa.array(digests, pa.binary())]
    return pa.record_batch(columns, ["key", "start", "end", "repeated", "digest"])


def _rebatch_by_block(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup block-sorted rows into batches of about ``batch_size`` without splitting a block."""
    buffer = []
    for batch in batches:
        for offset in range(0, len(batch), batch_size):
            chunk = batch.slice(offset, batch_size)
            last_block_start = int(arrays.run_starts(chunk["block"].to_numpy())[-1])
            if (
                last_block_start
                or buffer
                and buffer[-1]["block"][0] != chunk["block"][0]
            ):
                yield pa.concat_batches([*buffer, chunk.slice(0, last_block_start)])
                buffer = []
            buffer.append(chunk.slice(last_block_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's overlapping or adjacent spans and remove the bytes they cover."""
    for batch in arrays.split_batches(batches):
        texts = batch["text"].to_pylist()
        runs = [[] for _ in texts]
        for row_idx, start, end in _merge_spans(batch["spans"]):
            runs[row_idx].append((start, end))
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("doc_id"),
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(runs, pa.list_(_SPAN_TYPE)),
                "kept": pa.array(map(_bytes_outside_runs, texts, runs), pa.binary()),
            }
        )


def _merge_spans(spans: pa.ListArray) -> Iterator[tuple[int, int, int]]:
    """Merge overlapping or adjacent spans into sorted (row, start, end) tuples.

    Each input span is packed with its start in the upper 32 bits and its end in the lower 32.
    """
    row_offsets = pc.list_parent_indices(spans).to_numpy().astype(np.int64) << 32
    starts, ends = (
        np.sort(row_offsets + bound)
        for bound in np.divmod(spans.flatten().to_numpy(), 1 << 32)
    )
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    row_idx, run_starts = np.divmod(starts[is_run_start], 1 << 32)
    return zip(
        row_idx.tolist(),
        run_starts.tolist(),
        (ends[np.roll(is_run_start, -1)] % (1 << 32)).tolist(),
    )


def _bytes_outside_runs(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for run in runs for bound in run), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
