"""Block nested-loop comparison of two DataFrames, for conditions that have no join key.

A comparison is prepared from a chunk of the build side (``held``) and then applied to chunks of the
streamed side. It returns only its results, so the cross product is never materialised. Blocks are
serialised as compressed Arrow batches (*packs*), and a task deserialises only one chunk of each
side at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbwatch.session import (
    broadcast,
    checkpoint_reliably,
    limit_arrow_batch_size,
    staged,
)

Comparison = Callable[[pa.Table], Callable[[pa.Table], pa.Table]]
Condenser = Callable[[pa.Table, pa.Table], pa.Table]

BLOCK_BYTES = 64 << 20
PIECE_BYTES = 16 << 20
_PACK_ROWS = 128


def compare_all_pairs(
    held: DataFrame,
    streamed: DataFrame,
    prepare: Comparison,
    schema: StructType,
    block_rows: int,
    reduce_results: Condenser = lambda _chunk, results: results,
) -> DataFrame:
    """Compare every ``streamed`` row with every ``held`` row exactly once.

    ``held`` is counted first. If it fits in one block of ``block_rows``, it is broadcast and
    ``streamed`` is scanned without a shuffle. Otherwise, both sides are split into blocks of about
    that size, and each pair of blocks (a tile) is processed as one group. In that case,
    ``reduce_results`` receives each ``held`` chunk with its results and returns the rows to emit.
    For wide rows, a block is also capped at about ``BLOCK_BYTES`` of compressed data.
    """
    limit_arrow_batch_size(held.sparkSession)
    limit_arrow_batch_size(streamed.sparkSession)
    held, held_blocks = _pack_rows(held, block_rows)
    if held_blocks == 0:
        return held.sparkSession.createDataFrame([], schema)
    if held_blocks == 1:
        held_broadcast = broadcast(held.sparkSession, held.toArrow())

        def compare_chunk(streamed_chunk: pa.Table) -> Iterator[pa.RecordBatch]:
            for held_chunk in _unpack_tables(held_broadcast.value):
                yield from prepare(held_chunk)(streamed_chunk).to_batches()

        def compare_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from chain.from_iterable(
                map(compare_chunk, _coalesce_batches(batches))
            )
            release_memory()

        return streamed.mapInArrow(compare_partition, schema)

    def prepare_packs(held_packs: pa.Table):
        def compare_packs(streamed_packs: pa.Table) -> pa.Table:
            if not len(held_packs) or not len(streamed_packs):
                return to_arrow_schema(schema).empty_table()
            results = pa.concat_tables(
                reduce_results(
                    chunk,
                    pa.concat_tables(
                        map(prepare(chunk), _unpack_tables(streamed_packs))
                    ),
                )
                for chunk in _unpack_tables(held_packs)
            )
            release_memory()
            return results

        return compare_packs

    streamed, streamed_blocks = _pack_rows(streamed, block_rows)
    streamed_blocks = max(streamed_blocks, 1)
    parallelism = held.sparkSession.sparkContext.defaultParallelism
    held_blocks = max(held_blocks, parallelism // streamed_blocks)
    # Tiles are compute-heavy for their size, so partition by tile id rather than by data volume.
    num_partitions = min(held_blocks * streamed_blocks, 16 * parallelism)

    def partition_by_tile(
        df: DataFrame, held_block_sql: str, streamed_block_sql: str
    ) -> DataFrame:
        with_block_ids = df.withColumn(
            "_number", monotonically_increasing_id()
        ).selectExpr(
            "*", f"{held_block_sql} AS _held", f"{streamed_block_sql} AS _streamed"
        )
        tile_sql = f"int(_held * {streamed_blocks} + _streamed) AS _tile"
        return with_block_ids.selectExpr(*df.columns, tile_sql).repartitionById(
            num_partitions, "_tile"
        )

    held_tiles = partition_by_tile(
        held, _block_id_sql(held_blocks), _explode_block_ids_sql(streamed_blocks)
    )
    streamed_tiles = partition_by_tile(
        streamed, _explode_block_ids_sql(held_blocks), _block_id_sql(streamed_blocks)
    )
    return compare_groups(held_tiles, streamed_tiles, ["_tile"], prepare_packs, schema)


def compare_groups(
    held: DataFrame,
    streamed: DataFrame,
    keys: list[str],
    prepare: Comparison,
    schema: StructType,
) -> DataFrame:
    """Cogroup both sides by ``keys`` and compare each group, with the key columns dropped."""

    def compare(held_block: pa.Table, streamed_block: pa.Table) -> pa.Table:
        return prepare(held_block.drop_columns(keys))(streamed_block.drop_columns(keys))

    return (
        held.groupBy(*keys)
        .cogroup(streamed.groupBy(*keys))
        .applyInArrow(compare, schema)
    )


def salt_skewed_groups(
    left: DataFrame, right: DataFrame, group_key: str, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, ``part``, to both sides to split large groups into bounded subgroups.

    Within a group, distinct rows are hashed into buckets of about ``block_rows``, and each pair of
    a left and a right bucket gets its own ``part``. The first column of ``right`` must be its id.
    Right rows whose group has no left rows are dropped before the shuffle.
    """

    def count_buckets(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(group_key).agg(
            expr(f"ceil(count(*) / {block_rows}) AS {alias}")
        )

    bucket_counts = staged(
        count_buckets(left, "_rows").join(count_buckets(right, "_columns"), group_key)
    )

    def add_salt(df: DataFrame, row_sql: str, column_sql: str) -> DataFrame:
        bucketed = df.join(bucket_counts, group_key).selectExpr(
            "*", f"{row_sql} AS _row", f"{column_sql} AS _column"
        )
        return bucketed.selectExpr(*df.columns, "_row * _columns + _column AS part")

    return (
        add_salt(
            left,
            f"pmod(xxhash64({', '.join(left.columns)}), _rows)",
            _explode_block_ids_sql("_columns"),
        ),
        add_salt(
            right,
            _explode_block_ids_sql("_rows"),
            f"pmod(xxhash64({right.columns[0]}), _columns)",
        ),
    )


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Spark keeps idle Python workers and reuses them in rotation, so each would otherwise retain
    the peak memory of its largest task.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _pack_rows(df: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` as compressed Arrow batches and return them with the number of blocks."""
    rows_per_pack = min(_PACK_ROWS, math.ceil(block_rows / 16))

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            for offset in range(0, len(batch), rows_per_pack):
                batch_slice = batch.slice(offset, rows_per_pack)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(
                    sink, batch_slice.schema, options=options
                ) as writer:
                    writer.write_batch(batch_slice)
                data = sink.getvalue().to_pybytes()
                yield pa.record_batch(
                    {"size": [len(batch_slice)], "bytes": [len(data)], "pack": [data]}
                )

    packs = checkpoint_reliably(
        df.mapInArrow(serialise_batches, "size bigint, bytes bigint, pack binary")
    )
    num_rows, num_bytes = (
        total or 0 for total in packs.agg(F.sum("size"), F.sum("bytes")).first()
    )
    return packs, math.ceil(max(num_rows / block_rows, num_bytes / BLOCK_BYTES))


def _unpack_tables(packs: pa.Table) -> Iterator[pa.Table]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    readers = (
        pa.ipc.open_stream(pack.as_py(), options=options) for pack in packs["pack"]
    )
    return _coalesce_batches(reader.read_next_batch() for reader in readers)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine ``batches`` into tables of about ``PIECE_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= PIECE_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _block_id_sql(num_blocks: int) -> str:
    """Return SQL that hashes a row to a block. Row ids of a checkpoint are stable across retries."""
    return f"pmod(xxhash64(_number), {num_blocks})"


def _explode_block_ids_sql(num_blocks: int | str) -> str:
    return f"explode(sequence(0L, {num_blocks} - 1L))"
