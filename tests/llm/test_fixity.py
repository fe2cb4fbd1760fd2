"""Test WARC reading and the Merkle audit on synthetic, deliberately corrupted archives."""

import gzip
import hashlib
import random
from itertools import accumulate
from pathlib import Path

import pytest

from kerbwatch.llm.fixity import (
    FAN_OUT,
    RANGE_BYTES,
    audit_replica,
    build_trees,
    read_trees,
)
from kerbwatch.llm.warc import read_records
from tests.llm.support import sort_rows

RECORD_SCHEMA = "archive string, offset long, length long, record_id string, target_uri string, digest binary"


def record(number: int, size: int = 3000) -> bytes:
    header = (
        f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:{number}>\r\n"
        f"warc-target-uri: https://example.test/{number}\r\nContent-Length: {size}\r\n\r\n"
    )
    return header.encode() + random.Random(number).randbytes(size) + b"\r\n\r\n"


def flip_bit(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def write(folder: Path, archives: dict[str, list[bytes]]) -> str:
    for name, records in archives.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(b"".join(records))
    return str(folder)


@pytest.mark.parametrize("split_bytes", [len(record(0)), 1 << 26])
def test_reads_same_records_for_any_split_size(spark, tmp_path, split_bytes):
    uncompressed = [
        record(0),
        record(1, 0),
        record(2, 1_200_000),
        *map(record, range(3, 9)),
    ]
    archives = {
        "é a+b.warc": uncompressed,
        "deep/b.warc.gz": [gzip.compress(data) for data in uncompressed],
    }
    expected = [
        (
            name,
            offset,
            len(data),
            f"<urn:test:{n}>",
            f"https://example.test/{n}",
            hashlib.sha256(data).digest(),
        )
        for name, records in archives.items()
        for n, (data, offset) in enumerate(
            zip(records, accumulate(map(len, records), initial=0))
        )
    ]
    expected.append(("junk.warc", 0, 4, None, None, hashlib.sha256(b"junk").digest()))
    expected.append(("empty.warc", 0, 0, None, None, hashlib.sha256().digest()))
    folder = write(
        tmp_path,
        {**archives, "junk.warc": [b"junk"], "empty.warc": [], "a.txt": uncompressed},
    )
    actual = read_records(spark, folder, split_bytes).toArrow().to_pylist()
    assert sort_rows(row.values() for row in actual) == sort_rows(expected)


def test_empty_directory_returns_no_records(spark, root):
    assert read_records(spark, root).isEmpty()


def test_audit_locates_each_type_of_corruption(spark, tmp_path):
    intact = [record(n) for n in range(10, 70)]
    record_size = len(intact[0])
    replica = {
        "same.warc": intact,
        "flip.warc": [*intact[:40], flip_bit(intact[40], 900), *intact[41:]],
        "header.warc": [*intact[:5], flip_bit(intact[5], 0), *intact[6:]],
        "cut.warc": [*intact[:58], intact[58][:500]],
        "hole.warc": [*intact[:57], *intact[58:]],
        "longer.warc": [*intact, record(99)],
    }
    primary = {**dict.fromkeys(replica, intact), "lost.warc": intact[:1]}
    primary |= {"empty.warc": [], "lost empty.warc": []}
    replica |= {"empty.warc": [], "stray.warc": intact[:1]}
    for name, archives in (("a", primary), ("b", replica)):
        build_trees(
            read_records(spark, write(tmp_path / name, archives)),
            f"{tmp_path}/{name}-trees",
        )
    report = audit_replica(
        *(read_trees(spark, f"{tmp_path}/{name}-trees") for name in "ab")
    ).collect()
    assert all(
        (row.primary_root == row.replica_root) == (row.finding == "intact")
        for row in report
    )

    def to_record_index(offset: int | None) -> float | None:
        return offset and offset // record_size

    assert sort_rows(
        (
            r.archive,
            r.finding,
            to_record_index(r.offset),
            to_record_index(r.replica_offset),
        )
        for r in report
    ) == sort_rows(
        [
            ("same.warc", "intact", None, None),
            ("flip.warc", "changed", 40, 40),
            ("header.warc", "changed", 4, 4),
            ("header.warc", "missing", 5, None),
            ("cut.warc", "changed", 58, 58),
            ("cut.warc", "missing", 59, None),
            ("hole.warc", "missing", 57, None),
            ("hole.warc", "moved", 58, 57),
            ("hole.warc", "moved", 59, 58),
            ("longer.warc", "extra", 60, 60),
            ("lost.warc", "missing", 0, None),
            ("stray.warc", "extra", 0, 0),
            ("empty.warc", "intact", None, None),
            ("lost empty.warc", "missing", 0, None),
        ]
    )


def test_roots_and_audit_handle_edge_case_rows_and_different_tree_heights(spark, root):
    def make_trees(name: str, rows: list[tuple]):
        records_df = spark.createDataFrame(rows, RECORD_SCHEMA).selectExpr(
            "*", "1 AS hash", "2 AS parent"
        )
        return build_trees(records_df, f"{root}/{name}")

    def hash_leaf(payload: bytes) -> bytes:
        return hashlib.sha256(b"\0" + payload).digest()

    base_rows = [
        ("a", 0, 5, None, None, b"\x01"),
        ("a", RANGE_BYTES, None, None, None, None),
    ]
    large_offset = FAN_OUT**2 * RANGE_BYTES
    edge_case_rows = [
        base_rows[0],
        (None, 0, 1, None, None, b""),
        ("a", None, 1, None, None, b""),
    ]
    shallow_trees = make_trees("low", base_rows)
    deep_trees = make_trees(
        "high", [*base_rows, *edge_case_rows, ("b", large_offset, 1, "id", None, b"")]
    )
    expected_root = hashlib.sha256(
        b"\1" + hash_leaf(b"0:5:01") + hash_leaf(b"%d:null:null" % RANGE_BYTES)
    ).hexdigest()
    assert sort_rows(shallow_trees.roots()) == [("a", expected_root, 2)]
    findings_df = audit_replica(shallow_trees, deep_trees).select(
        "archive", "finding", "offset"
    )
    assert sort_rows(findings_df) == [
        ("a", "intact", None),
        ("b", "extra", large_offset),
    ]
    empty_trees = make_trees("empty", [])
    assert audit_replica(empty_trees, empty_trees).count() == 0
