"""File manifests that fix a stream's read order, regardless of file location or write time.

Spark's file source orders files by modification time, which is arbitrary with parallel writers.
If the directory has a manifest like the file sink's metadata log, the source reads both paths and
times from it instead. A feed is such a manifest, with sequence numbers as modification times.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from kerbwatch.sources import folders

# Defined by Spark's metadata log format. A version with this suffix lists all files so far.
_FOLDER = "_spark_metadata"
_ENDING = ".compact"
_HEADER = "v1"
_FILE_STATUS_DEFAULTS = {
    "isDir": False,
    "blockReplication": 1,
    "blockSize": 1 << 27,
    "action": "add",
}


@dataclass(frozen=True)
class Feed:
    """An append-only file manifest at ``path``. Each version (edition) is written atomically."""

    spark: SparkSession
    path: str

    def declare(self) -> None:
        """Create the feed with an empty version 0 if it doesn't exist."""
        folders.write_if_absent(self.spark, self._file(0), _HEADER)

    def edition(self) -> int:
        """Return the latest version number."""
        names = folders.glob_paths(
            self.spark, f"{self.path}/{_FOLDER}", f"[0-9]*{_ENDING}"
        )
        return max(int(name.removesuffix(_ENDING)) for name in names)

    def add(self, version: int, files: Iterable[tuple[str, int]]) -> None:
        """Write ``version``, if absent, by appending ``files`` (URI, bytes) to the previous one."""
        lines = folders.read_text(self.spark, self._file(version - 1)).split("\n")
        for uri, size in files:
            entry = {
                "path": uri,
                "size": size,
                "modificationTime": len(lines),
                **_FILE_STATUS_DEFAULTS,
            }
            lines.append(json.dumps(entry))
        folders.write_if_absent(self.spark, self._file(version), "\n".join(lines))

    def follow(self, reader: DataStreamReader) -> DataFrame:
        """Stream the Parquet files in the manifest, including those added later."""
        return reader.parquet(self.path, recursiveFileLookup=True)

    def _file(self, version: int) -> str:
        return f"{self.path}/{_FOLDER}/{version}{_ENDING}"
