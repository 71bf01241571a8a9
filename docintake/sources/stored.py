"""Listing, naming and clearing stored folders through the file system that their path names.

A result that is kept at one place is a folder of versions: each run writes its
own and gives it the next number when it is complete.  Readers take the last,
so a rerun replaces the result for them without touching what another run wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that Spark reaches: a mount, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._to_path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def matching(self, pattern: str) -> list[str]:
        """Paths relative to the folder that match ``pattern``, in order; none if the folder is missing."""
        found = self._fs.globStatus(self._at(pattern)) or []
        depth = pattern.count("/") + 1
        return sorted("/".join(f.getPath().toString().split("/")[-depth:]) for f in found)

    def rename(self, old: str, new: str) -> None:
        """Give ``old`` the free name ``new`` inside the folder."""
        if self._fs.exists(self._at(new)) or not self._fs.rename(self._at(old), self._at(new)):
            raise FileExistsError(f"{self.path}/{old} could not be renamed to {new}")

    def stage(self) -> str:
        """A new name for a version that is still being written."""
        return f"_version-{uuid.uuid4().hex}"

    def publish(self, staged: str) -> str:
        """Make a complete ``staged`` version the current one; returns its path."""
        while True:
            last = self.latest()
            new = f"version={int(last.removeprefix('version=')) + 1 if last else 1:09d}"
            try:
                self.rename(staged, new)
                return f"{self.path}/{new}"
            except FileExistsError:  # another run was faster: the next number is free
                if self.latest() == last:
                    raise

    def latest(self) -> str | None:
        """Name of the current version, None before the first."""
        return max(self.matching("version=*"), default=None)

    def clear(self, name: str) -> None:
        """Remove ``name``, which the calling job made in the same run."""
        self._fs.delete(self._at(name), True)
