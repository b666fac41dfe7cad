"""Directory operations on the file system Spark is configured to use."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import chain
from uuid import uuid4

from pyspark.sql import SparkSession

MAX_CONCURRENT_CALLS = 8


class Folder:
    """A directory accessed via the Hadoop FileSystem API. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(root).toString().rstrip("/")

    def _at(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def touch(self, name: str) -> None:
        self._fs.create(self._at(name)).close()

    def names(self, name: str = "") -> Iterator[str]:
        """List the non-hidden entries in a subdirectory, or nothing if it does not exist."""
        statuses = self._fs.listStatus(self._at(name)) if self.exists(name) else ()
        entries = (status.getPath().getName() for status in statuses)
        return (entry for entry in entries if not entry.startswith(("_", ".")))

    def move(self, name: str, target: Folder, new_name: str) -> None:
        if not self._fs.rename(self._at(name), target._at(new_name)):
            raise OSError(
                f"could not move {self.uri}/{name} to {target.uri}/{new_name}"
            )

    def merge_into(self, target: Folder) -> None:
        """Move a partitioned table's files into ``target``. Safe to resume after an interruption.

        Partitions missing from the target are moved as whole directories.
        """

        def merge_partition(partition: str) -> list[str]:
            overlapping_partitions = []
            for entry in self.names(partition):
                name = f"{partition}/{entry}"
                if not target.exists(name):
                    self.move(name, target, name)
                elif "=" in entry:
                    overlapping_partitions.append(name)
            return overlapping_partitions

        pending_dirs = [""]
        with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
            while pending_dirs:
                pending_dirs = list(
                    chain.from_iterable(pool.map(merge_partition, pending_dirs))
                )

    @contextmanager
    def staging_area(self) -> Iterator[str]:
        """Yield a unique subdirectory name and delete that directory only if the block succeeds."""
        name = uuid4().hex
        yield name
        self._fs.delete(self._at(name), True)
