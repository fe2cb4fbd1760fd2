"""Read WARC records and the digests of their raw bytes in parallel byte-range splits."""

import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from kerbwatch.sources import folders

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "digest": pa.binary(),
    }
)

_BLOCK_BYTES = 1 << 20
_HEADER_BYTES = 4096
_BATCH_RECORDS = 4096
_RECORD_END = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
_GZIP_MEMBER = re.compile(rb"\x1f\x8b\x08")
_FIELD_PATTERNS = [
    re.compile(rb"\r\n%b:[ \t]*([^\r\n]*)" % name, re.IGNORECASE)
    for name in (b"WARC-Record-ID", b"WARC-Target-URI")
]


def read_records(
    spark: SparkSession, folder: str, split_bytes: int = 64 << 20
) -> DataFrame:
    """Return (archive, offset, length, record_id, target_uri, digest) per record under ``folder``.

    Reads ``*.warc`` files and ``*.warc.gz`` files with one gzip member per record. ``archive`` is
    the path relative to the folder, and ``digest`` is the SHA-256 of the record as stored. Each
    task streams the records that start in a split of ``split_bytes``, so neither files nor records
    need to fit in memory.

    Records are located by their version line, because a corrupt file's declared lengths can't be
    trusted. Every byte belongs to one record: data without a version line is appended to the
    previous record, or forms a record without ids at offset 0. An empty file yields one such
    record of zero length, so its loss can be detected too. A folder without archives yields no rows.
    """
    folders.require_exists(spark, folder)
    root_uri = folders.to_absolute_uri(spark, folder).rstrip("/")
    root_depth = len(re.split("/+", root_uri))
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    split_starts_sql = f"explode(sequence(0L, greatest(length - 1, 0), {split_bytes}L))"
    splits = _lengths(files).selectExpr("uri", "length", split_starts_sql)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_system, path = folders.resolve_task_path(root_uri)
            for uri, size, split_start in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                archive = unquote("/".join(re.split("/+", uri)[root_depth:]))
                with file_system.open_input_file(f"{path}/{archive}") as file:
                    split = range(split_start, split_start + split_bytes)
                    records = _read_split_records(
                        file, size, split, archive.endswith(".gz")
                    )
                    for rows in batched(records, _BATCH_RECORDS):
                        columns = [[archive] * len(rows), *map(list, zip(*rows))]
                        yield pa.record_batch(columns, schema=_RECORD_SCHEMA)

    # Split rows are tiny but expensive to process, so set the partition count explicitly.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return splits.repartition(num_partitions).mapInArrow(
        read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


def _lengths(files: DataFrame) -> DataFrame:
    """Return (uri, length) per file. Scans skip empty files, so those come from the listing."""
    uri_sql = "regexp_replace(file_path, '/+', '/') AS uri"
    listing = pa.table(
        {"file_path": pa.array(folders.list_input_files(files), pa.string())}
    )
    scanned_files = files.select("_metadata.file_path", "length").selectExpr(
        uri_sql, "length"
    )
    listed_files = files.sparkSession.createDataFrame(listing).selectExpr(uri_sql)
    return listed_files.join(scanned_files, "uri", "left").fillna({"length": 0})


def _read_split_records(
    file: pa.NativeFile, size: int, split: range, is_gzip: bool
) -> Iterator[tuple]:
    """Yield the records that start in ``split``, reading past its end to finish the last one."""
    record_start = None if size else 0
    fields = _fields(b"")
    digest = hashlib.sha256()
    for offset, header, data in _iter_segments(file, size, split.start, is_gzip):
        if header is not None:
            if record_start is not None:
                yield record_start, offset - record_start, *fields, digest.digest()
            record_start = offset
            fields = _fields(header)
            digest = hashlib.sha256()
        if offset >= split.stop and record_start in (None, offset):
            return
        digest.update(data)
    if record_start is not None:
        yield record_start, size - record_start, *fields, digest.digest()


def _iter_segments(
    file: pa.NativeFile, size: int, start_offset: int, is_gzip: bool
) -> Iterator[tuple[int, bytes | None, bytes]]:
    """Yield (offset, header, bytes) from ``start_offset`` on; a header marks a record's start."""
    for block_offset in range(start_offset, size, _BLOCK_BYTES):
        read_offset = max(block_offset - len(_RECORD_END), 0)
        begin = block_offset - read_offset
        end = min(block_offset + _BLOCK_BYTES, size) - read_offset
        data = file.read_at(min(end + _HEADER_BYTES, size - read_offset), read_offset)
        headers = {begin: None if block_offset else b""}
        for match in (_GZIP_MEMBER if is_gzip else _VERSION_LINE).finditer(data, begin):
            pos = match.start()
            raw_header = data[pos : pos + _HEADER_BYTES]
            header = _decompress_header(raw_header) if is_gzip else raw_header
            at_boundary = (
                is_gzip or read_offset + pos == 0 or data.endswith(_RECORD_END, 0, pos)
            )
            if pos < end and at_boundary and _VERSION_LINE.match(header):
                headers[pos] = header
        for (pos, header), segment_end in zip(
            headers.items(), [*list(headers)[1:], end]
        ):
            yield read_offset + pos, header, data[pos:segment_end]


def _decompress_header(member: bytes) -> bytes:
    """Decompress as much of the WARC header in a gzip member as is readable."""
    decompressor = zlib.decompressobj(wbits=31)
    header = b""
    try:
        while member and not decompressor.eof and _RECORD_END not in header:
            header += decompressor.decompress(member, 128)
            member = (
                decompressor.unconsumed_tail if len(header) < _HEADER_BYTES else b""
            )
    except zlib.error:
        return header
    return header


def _fields(header: bytes) -> list[str | None]:
    matches = (
        pattern.search(header.partition(_RECORD_END)[0]) for pattern in _FIELD_PATTERNS
    )
    return [match[1].decode(errors="replace") if match else None for match in matches]
