"""Versioned folders, in which every overwrite or update adds a numbered version.

A version becomes visible once its commit marker is written. Commits are therefore atomic for
readers, a job that fails midway can simply be rerun, and nothing is deleted. Concurrent writers to
the same folder are not supported.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from kerbwatch.sources import folders

FULL = "full"
CHANGES = "changes"

_DIGITS = 8
_VERSION_GLOB = "[0-9]" * _DIGITS
_COMMIT_MARKER = "_COMMITTED"
_PREDECESSOR_PREFIX = "_FOLLOWS-"
_INDEX_DIR = "_numbers"


def number_of(folder: str) -> int:
    """Parse the version number from a version's ``folder`` path."""
    return int(folder.rpartition("/")[2][:_DIGITS])


@dataclass(frozen=True)
class VersionedFolder:
    """Subfolders like ``00000001-full`` and ``00000002-changes`` under ``path``.

    Every number is also noted in a tree of two digits per level. The latest version is thus found
    by four small listings, however many there are.
    """

    spark: SparkSession
    path: str

    @contextmanager
    def new_version(
        self, kind: str = FULL, follows: str | None = None
    ) -> Iterator[str]:
        """Yield the next version's path, and commit it if the block exits without an error.

        If ``follows`` is an earlier live version, the new version supersedes all those in between.
        """
        version = f"{self._last_number() + 1:0{_DIGITS}d}"
        index_path = "/".join(
            version[start : start + 2] for start in range(0, _DIGITS, 2)
        )
        folders.create_marker(self.spark, f"{self.path}/{_INDEX_DIR}/{index_path}")
        folder = f"{self.path}/{version}-{kind}"
        yield folder
        if follows is not None:
            folders.create_marker(
                self.spark, f"{folder}/{_PREDECESSOR_PREFIX}{number_of(follows)}"
            )
        folders.create_marker(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def live(self) -> list[str]:
        """List the latest committed full version and the active changes after it, oldest first."""
        live_versions, version = [], self._last_number()
        while version:
            full_path, changes_path = (
                f"{self.path}/{version:0{_DIGITS}d}-{kind}" for kind in (FULL, CHANGES)
            )
            version -= 1
            if folders.exists(self.spark, f"{full_path}/{_COMMIT_MARKER}"):
                return [full_path, *live_versions]
            if folders.exists(self.spark, f"{changes_path}/{_COMMIT_MARKER}"):
                live_versions.insert(0, changes_path)
                for marker in folders.glob_paths(
                    self.spark, changes_path, f"{_PREDECESSOR_PREFIX}*"
                ):
                    version = int(marker.removeprefix(_PREDECESSOR_PREFIX))
        return live_versions

    def committed(self, min_version: int = 1) -> list[str]:
        """List the committed versions from ``min_version`` onward, live or not, oldest first."""
        candidates = (
            folder for folder in self._begun() if number_of(folder) >= min_version
        )
        return [
            folder
            for folder in candidates
            if folders.exists(self.spark, f"{folder}/{_COMMIT_MARKER}")
        ]

    def superseded(self) -> list[str]:
        """List the versions older than all live ones, which a retention policy can delete."""
        live_versions = self.live()
        return [
            folder
            for folder in self._begun()
            if live_versions and folder < live_versions[0]
        ]

    def current(self) -> str:
        """Return the path of the current snapshot's base version."""
        live_versions = self.live()
        if not live_versions:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return live_versions[0]

    def _last_number(self) -> int:
        segments = []
        while len(segments) < _DIGITS // 2:
            names = folders.glob_paths(
                self.spark, "/".join([self.path, _INDEX_DIR, *segments]), "[0-9]?"
            )
            if not names:
                return max(map(number_of, self._begun()), default=0)
            segments.append(names[-1])
        return int("".join(segments))

    def _begun(self) -> list[str]:
        names = folders.glob_paths(
            self.spark, self.path, f"{_VERSION_GLOB}-{{{FULL},{CHANGES}}}"
        )
        return [f"{self.path}/{name}" for name in names]
