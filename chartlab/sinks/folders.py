"""Atomic commits of numbered partition directories on any file system Spark can write to.

Output is written to a hidden staging directory and then renamed. As with streaming checkpoints,
this requires atomic directory renames and a single writer per directory at a time.
"""

import logging
import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


class Folder:
    """A directory of partitions named `key=number`."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._written: set[tuple[str, int]] = set()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._hadoop_path(self.path))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return (
            self.exists()
            and self._files.getFileStatus(self._hadoop_path(self.path)).isFile()
        )

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def part(self, key: str, number: int) -> str:
        """Return the path of a partition."""
        return f"{self.path}/{key}={number}"

    def numbers(self, key: str) -> list[int]:
        """Return the committed partition numbers for `key` in ascending order."""
        matches = (
            re.fullmatch(r"\w+=(-?\d+)", name) for name in self._names(f"{key}=*")
        )
        return sorted(int(match[1]) for match in matches if match)

    def size(self, key: str, numbers: list[int]) -> int:
        """Return the total size of the given partitions in bytes."""
        paths = (self._hadoop_path(self.part(key, number)) for number in numbers)
        return sum(self._files.getContentSummary(path).getLength() for path in paths)

    def commit(self, key: str, number: int, write: Callable[[str], None]) -> None:
        """Call `write` with a hidden staging directory, then publish it as a partition."""
        staging_dir = f"{self.path}/_staging-{uuid.uuid4().hex}"
        try:
            write(staging_dir)
            self.move_in(staging_dir, key, number)
        finally:
            self._files.delete(self._hadoop_path(staging_dir), True)
        self._written.add((key, number))
        _log.info("stored %s", self.part(key, number))

    def date_in_order(self, staging_dir: str) -> None:
        """Set increasing modification times by file name so streams read the files in order."""
        statuses = self._files.globStatus(self._hadoop_path(f"{staging_dir}/part-*"))
        mtime_ms = 0
        for file_path in sorted(status.getPath().toString() for status in statuses):
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 10**6)
            self._files.setTimes(self._hadoop_path(file_path), mtime_ms, -1)

    def move_in(self, source_dir: str, key: str, number: int) -> None:
        """Rename a fully written directory to a partition, which must not already exist."""
        target = self._hadoop_path(self.part(key, number))
        target_exists = self._files.exists(target)
        if target_exists or not self._files.rename(
            self._hadoop_path(source_dir), target
        ):
            raise RuntimeError(
                f"cannot publish {target}; is another job writing there?"
            )

    def claim(self, owner: "Folder") -> None:
        """Register the `owner` that tracks this directory's batch IDs; raise if it has another.

        A different job, or this one after `owner` is deleted, would restart batch IDs at 0, treat
        the existing batches as its own commits and skip its writes.
        """
        marker = f"_owner{owner._identity()}"
        if set(self._names("_owner_id-*")) - {marker}:
            raise RuntimeError(
                f"{self.path} was written by another job, or {owner.path} has been deleted since;"
                " restore it or write to a new folder"
            )
        self._mark(marker)

    def add_version(self, write: Callable[[str], None]) -> int:
        """Commit the next `version`, starting at 1, and retain the previous for active readers."""
        version = max(self.numbers("version"), default=0) + 1
        self.commit("version", version, write)
        self.discard_own("version", below=version - 1)
        return version

    def discard_own(self, key: str, below: int) -> None:
        """Delete partitions numbered less than `below`, but only those written by this instance."""
        for partition in [p for p in self._written if p[0] == key and p[1] < below]:
            self._files.delete(self._hadoop_path(self.part(*partition)), True)
            self._written.remove(partition)
            _log.info("removed %s", self.part(*partition))

    def _identity(self) -> str:
        if not self._names("_id-*"):
            self._mark(f"_id-{uuid.uuid4().hex}")
        return min(self._names("_id-*"))

    def _mark(self, name: str) -> None:
        self._files.mkdirs(self._hadoop_path(f"{self.path}/{name}"))

    def _names(self, pattern: str) -> list[str]:
        statuses = (
            self._files.globStatus(self._hadoop_path(f"{self.path}/{pattern}")) or []
        )
        return [status.getPath().getName() for status in statuses]
