"""A table that is range-partitioned by id, so that point lookups read little data.

Each partition folder's name holds its min id, max id and row count, so a directory listing is
enough to prune the files that can't contain an id. Files are sorted by id and written in small
pages, which lets the scan use Parquet's page index to skip non-matching pages.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, spark_partition_id

from kerbwatch.operators.keyed import anti_join_null_safe
from kerbwatch.session import scratch_scope, staged
from kerbwatch.sources import folders
from kerbwatch.sources.schemas import Schema, conform_to_schema, to_ddl
from kerbwatch.sources.versions import VersionedFolder

# The maximum number of ids for partition pruning and for page-level pushdown, respectively.
MAX_PRUNING_IDS = 1_000_000
MAX_PUSHED_IDS = 1000
_SPARE_RANGES = 64


class _IdRange(NamedTuple):
    first: int
    last: int
    size: int

    def __str__(self) -> str:
        return "_".join(map(str, self))


@dataclass(frozen=True)
class LookupTable:
    """A table for lookups by the first column of ``schema``, a ``bigint`` id.

    Rows with the same id go to the same range, and rows with a null id are dropped. Each write
    scans its input several times, so the input should come from a stored table. Concurrent writers
    are not supported.
    """

    spark: SparkSession
    path: str
    schema: Schema
    rows_per_range: int = 16_384
    rows_per_page: int = 16

    @property
    def key(self) -> str:
        """The name of the id column."""
        return next(iter(self.schema))

    @property
    def versions(self) -> VersionedFolder:
        """The table's versions on storage."""
        return VersionedFolder(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return bool(self.versions.live())

    def size(self) -> int:
        """Return the table's size on storage in bytes."""
        return folders.size(self.spark, self.versions.current())

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan(*self.versions.live())

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows whose id is in ``keys_df``, for the caller to join with."""
        distinct_ids = keys_df.select(self.key).dropna().distinct()
        ids = np.sort(
            distinct_ids.limit(MAX_PRUNING_IDS + 1).toArrow()[self.key].to_numpy()
        )
        if len(ids) > MAX_PRUNING_IDS:
            return self.read()
        row_counts = {
            f"{folder}/ids={id_range}": id_range.size
            for folder in self.versions.live()
            for id_range in self._ranges(folder)
            if ids.searchsorted(id_range.first)
            < ids.searchsorted(id_range.last, "right")
        }
        df = self._scan(*row_counts)
        num_pages = sum(row_counts.values()) / self.rows_per_page
        if not 0 < len(ids) <= min(MAX_PUSHED_IDS, num_pages):
            return df
        # Use OR, since Parquet would prune pages by only the min and max of a long IN list.
        return df.filter(" OR ".join(f"{self.key} = {id_value}L" for id_value in ids))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        with self.versions.new_version() as folder:
            self._write(df, folder)

    def append_unseen(self, df: DataFrame) -> None:
        """Append the rows of ``df`` whose id isn't in the table yet."""
        with scratch_scope():
            if self.exists():
                df = staged(anti_join_null_safe(df, self.around(df), [self.key]))
            self.append(df)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without checking for existing ids.

        Every call adds new range partitions, which overlap existing ones unless ids are increasing.
        Once there are twice as many as the row count requires, the table is compacted, at an
        amortized cost of one rewritten range per call.
        """
        if not self.exists():
            self.replace(df)
            return
        folder = self.versions.current()
        self._write(df, folder)
        sizes = [id_range.size for id_range in self._ranges(folder)]
        if len(sizes) > 2 * sum(sizes) / self.rows_per_range + _SPARE_RANGES:
            self.replace(self.read())

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _ranges(self, folder: str) -> list[_IdRange]:
        names = folders.glob_paths(self.spark, folder, "ids=*")
        return [
            _IdRange(*map(int, name.removeprefix("ids=").split("_"))) for name in names
        ]

    def _write(self, df: DataFrame, folder: str) -> None:
        """Write ``df`` in ranges computed from the ids alone, so wide rows are shuffled once."""
        df = conform_to_schema(df, self.schema).dropna(subset=self.key)
        range_aggs = F.min(self.key), F.max(self.key), count("*")
        ranges = [_IdRange(*df.select(*range_aggs).first())]
        if not ranges[0].size:
            return
        if (num_partitions := math.ceil(ranges[0].size / self.rows_per_range)) > 1:
            partitioned_ids = df.select(self.key).repartitionByRange(
                num_partitions, self.key
            )
            range_stats = (
                partitioned_ids.groupBy(spark_partition_id()).agg(*range_aggs).collect()
            )
            ranges = sorted(_IdRange(*row[1:]) for row in range_stats)
        upper_bounds = np.array([id_range.last for id_range in ranges])
        names = pa.array(map(str, ranges))

        @arrow_udf("number int, ids string")
        def assign_range(ids: pa.Array) -> pa.Array:
            indices = pa.array(upper_bounds.searchsorted(ids.to_numpy()), pa.int32())
            return pa.StructArray.from_arrays(
                [indices, names.take(indices)], ["number", "ids"]
            )

        with_range = df.withColumn("_range", assign_range(self.key))
        partitioned = with_range.repartitionById(len(ranges), "_range.number")
        sorted_df = partitioned.select(*self.schema, "_range.ids").sortWithinPartitions(
            "ids", self.key
        )
        writer = sorted_df.write.option(
            "parquet.page.row.count.limit", self.rows_per_page
        )
        writer.partitionBy("ids").parquet(folder, "append")
