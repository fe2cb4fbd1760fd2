"""Parquet tables at a path, in the ways that jobs write them.

``Table`` is replaced or upserted, ``AppendLog`` takes each key once, ``StreamTable`` is filled by a
streaming query, and ``BatchLog`` by the handler of its batches. Every write can be repeated after a
failure without losing or doubling rows.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from kerbwatch.functions import clock
from kerbwatch.operators.keyed import (
    greatest_per_key,
    split_by_key_bitmap,
    anti_join_null_safe,
)
from kerbwatch.sources import catalog, folders
from kerbwatch.sources.schemas import Schema, conform_to_schema, to_ddl
from kerbwatch.sources.versions import CHANGES, VersionedFolder

MAX_CHANGE_VERSIONS = 12
_MAX_PUSHDOWN_RANGES = 72

Stage = DataStreamWriter | catalog.TableWriter


@dataclass(frozen=True)
class _DeclaredTable:
    spark: SparkSession
    path: str
    schema: Schema

    def declare(self) -> None:
        """Create the empty table if it is missing; refuse a folder that holds a different one."""
        definition = f"{type(self).__name__}({to_ddl(self.schema)})"
        marker = f"_table-{hashlib.sha256(definition.encode()).hexdigest()[:16]}"
        declared = folders.glob_paths(self.spark, self.path, "_table-*")
        if not declared:
            folders.create_marker(self.spark, f"{self.path}/{marker}")
        elif declared != [marker]:
            raise ValueError(f"{self.path} holds another table than {definition}")

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.schema))
        return reader.parquet(*paths, recursiveFileLookup=True)


@dataclass(frozen=True)
class Table(_DeclaredTable):
    """A table that is replaced whole or, given ``keys``, upserted row by row.

    An upsert writes only the rows it changes. Reading lays them over the last full version.
    Beyond ``MAX_CHANGE_VERSIONS`` live versions the newest are folded together, taking an older one
    along only if they have half its size. So a large table isn't rewritten for small changes.

    Choose ``bulk_changes`` where upserts bring too many keys to broadcast. The full version is then
    scanned twice, but only those of its rows are shuffled that may have changed.
    """

    keys: Sequence[str] = ()
    bulk_changes: bool = False

    @property
    def versions(self) -> VersionedFolder:
        """The table's versions on storage."""
        return VersionedFolder(self.spark, self.path)

    def exists(self) -> bool:
        """Whether any write has been committed."""
        return bool(self.versions.live())

    def required(self) -> Self:
        """This table; raises ``FileNotFoundError`` if nothing has been stored in it."""
        self.versions.current()
        return self

    def read(self) -> DataFrame:
        """The rows as they stand now; later writes don't affect the returned DataFrame."""
        untouched, amended = self.layers()
        return untouched if amended is None else untouched.unionByName(amended)

    def layers(self) -> tuple[DataFrame, DataFrame | None]:
        """The rows of ``read``: those left of the full version, and any upserted since."""
        live = self.versions.live()
        amendments = [folder for folder in live if folder.endswith(CHANGES)]
        base = self._scan(*(folder for folder in live if folder not in amendments))
        if not amendments:
            return base, None
        changes = self._changes(*amendments)
        if self.bulk_changes:
            near, apart = split_by_key_bitmap(base, changes, self.keys)
            untouched = apart.union(anti_join_null_safe(near, changes, self.keys))
        else:
            untouched = anti_join_null_safe(base, changes, self.keys)
        return untouched, self._newest(amendments).filter("NOT _removed").drop(
            "_removed"
        )

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the table's whole contents."""
        self.declare()
        with self.versions.new_version() as folder:
            conform_to_schema(rows, self.schema).write.parquet(folder)

    def upsert(self, rows: DataFrame, removed: DataFrame | None = None) -> DataFrame:
        """Insert or replace ``rows`` and drop the ``removed`` ones, in one step.

        Each key may occur once in the two together. Returns the written rows, read back.
        """
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to upsert by")
        self.declare()
        changes = conform_to_schema(rows, self.schema).withColumn(
            "_removed", lit(False)
        )
        if removed is not None:
            tombstones = conform_to_schema(removed, self.schema).withColumn(
                "_removed", lit(True)
            )
            changes = changes.union(tombstones)
        with self.versions.new_version(CHANGES) as folder:
            changes.write.parquet(folder)
        if len(live := self.versions.live()) > MAX_CHANGE_VERSIONS:
            self._fold(live)
        return self._changes(folder).filter("NOT _removed").drop("_removed")

    def _fold(self, live: list[str]) -> None:
        sizes = [folders.size(self.spark, folder) for folder in live]
        first = len(live) // 2
        while first and sizes[first - 1] <= 2 * sum(sizes[first:]):
            first -= 1
        if not first:
            self.replace(self.read())
            return
        with self.versions.new_version(CHANGES, follows=live[first - 1]) as folder:
            self._newest(live[first:]).write.parquet(folder)

    def _changes(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(
            to_ddl({**self.schema, "_removed": "boolean"})
        ).parquet(*paths)

    def _newest(self, paths: list[str]) -> DataFrame:
        changes = self._changes(*paths)
        if len(paths) == 1:
            return changes
        return greatest_per_key(changes, self.keys, ["_metadata.file_path"])


@dataclass(frozen=True)
class _AppendOnlyTable(_DeclaredTable):
    """Given a ``name``, the table is declared in the catalog, and streams reach it by that."""

    name: str | None = field(default=None, kw_only=True)

    def declare(self) -> None:
        super().declare()
        if self.name:
            catalog.declare_table(self.spark, self.name, self.schema, self.path)

    def refresh(self) -> None:
        """Let the table's session see under its name all rows written so far."""
        if self.name:
            self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        """All rows written so far."""
        return self._scan(self.path)

    def follow(self) -> DataFrame:
        """The table as a stream of its rows, present and future.

        Its files are dated as they are written, so the stream forgets the names of old ones.
        """
        self.declare()
        if self.name:
            return self.spark.readStream.table(self.name)
        reader = self.spark.readStream.schema(to_ddl(self.schema))
        return reader.parquet(self.path, recursiveFileLookup=True)


@dataclass(frozen=True)
class StreamTable(_AppendOnlyTable):
    """A table that one streaming query appends to, exactly once by Spark's own commit log."""

    def writer(self, stream: DataFrame, checkpoint: str) -> Stage:
        """The query that appends ``stream``, ready to be started."""
        self.declare()
        writer = (
            conform_to_schema(stream, self.schema)
            .writeStream.format("parquet")
            .outputMode("append")
        )
        writer = writer.option("checkpointLocation", checkpoint)
        if self.name:
            return catalog.TableWriter(self.spark, writer, self.name)
        return writer.option("path", self.path)


@dataclass(frozen=True)
class BatchLog(_AppendOnlyTable):
    """An append-only table with a folder per batch, so that a repeated batch finds its own rows."""

    keys: Sequence[str]

    def unseen(self, rows: DataFrame, batch: int | str) -> DataFrame:
        """Those of ``rows`` whose key that batch hasn't written yet."""
        folder = f"{self.path}/batch-{batch}"
        if not folders.exists(self.spark, folder):
            return rows
        return anti_join_null_safe(rows, self._scan(folder), self.keys)

    def append(self, rows: DataFrame, batch: int | str) -> None:
        """Add ``rows``, which the caller has taken from ``unseen``."""
        conform_to_schema(rows, self.schema).write.parquet(
            f"{self.path}/batch-{batch}", "append"
        )


@dataclass(frozen=True)
class AppendLog(_AppendOnlyTable):
    """An append-only table that holds each key once, however late or often it is offered.

    Rows are filed in folders of ``period_days`` by ``time_column``, which must be the same for
    equal keys. Looking a batch up then opens only the periods that it touches, and within them
    skips the files of other times. No state is kept in memory.
    """

    keys: Sequence[str]
    time_column: str = "window_time"
    period_days: int = 28

    def read_around(self, rows: DataFrame) -> DataFrame:
        """At least those stored rows that have the same time as one of ``rows``."""
        return self.read_between(rows, self.time_column, self.time_column)

    def read_between(self, spans: DataFrame, start: str, end: str) -> DataFrame:
        """At least those stored rows that lie between ``start`` and ``end`` of one of ``spans``."""
        by_hour = spans.groupBy(clock.period_number(start, clock.HOUR))
        merged = by_hour.agg(
            unix_micros(F.min(start)), unix_micros(F.max(end))
        ).collect()
        period = self.period_days * clock.DAY * 1_000_000
        touched = {
            f"period={number}"
            for _, first, last in merged
            for number in range(first // period, last // period + 1)
        }
        stored = self._scan(
            *(f"{self.path}/{name}" for name in self._periods() if name in touched)
        )
        if not 0 < len(merged) <= _MAX_PUSHDOWN_RANGES:
            return stored
        between = (
            self.time_column
            + " BETWEEN timestamp_micros({1}) AND timestamp_micros({2})"
        )
        return stored.filter(" OR ".join(between.format(*span) for span in merged))

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Those of ``rows`` whose key the log doesn't hold yet."""
        return (
            anti_join_null_safe(rows, self.read_around(rows), self.keys)
            if self._periods()
            else rows
        )

    def append(self, rows: DataFrame) -> None:
        """Add ``rows``, which the caller has taken from ``unseen``."""
        self.declare()
        period = clock.period_number(self.time_column, self.period_days * clock.DAY)
        filed = conform_to_schema(rows, self.schema).withColumn("period", period)
        filed.hint("rebalance", "period").write.partitionBy("period").parquet(
            self.path, "append"
        )
        self.refresh()

    def append_unseen(self, rows: DataFrame) -> None:
        """Add those of ``rows`` that are new. Each key may occur once among them."""
        self.append(self.unseen(rows))

    def _periods(self) -> list[str]:
        return folders.glob_paths(self.spark, self.path, "period=*")
