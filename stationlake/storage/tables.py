"""Plain Parquet tables with fault-tolerant partition overwrites, merges and appends.

Spark's dynamic partition overwrite is sufficient for data that can be recomputed from its source.
A change derived from the table's own rows is first fully staged and marked as open, so a failure
during the commit loses no data: the next writer completes it. Concurrent writers to the same
table are not supported.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stationlake.session import settings
from stationlake.storage.folders import Folder

Partitions = Iterable[Sequence[object]]

# File open overhead dominates for small files, so spread even small writes across all cores.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# Skip .crc sidecar files on local and mounted file systems; Parquet has its own checksums.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"


def save(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite an entire Parquet table and return a DataFrame that reads it back."""
    writer = rows.write.options(**_WRITE_OPTIONS).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, "overwrite", partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def by_folder(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns. Spark splits large partitions across tasks."""
    return rows.hint("rebalance", *partition_by)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    stamp: str = "part",
    fmt: str = "parquet",
    **options: str,
) -> None:
    """Overwrite the partitions present in ``rows``, using ``stamp`` as the file name prefix."""
    with settings(rows.sparkSession, _WRITE_SETTINGS if partition_by else {}):
        writer = (
            rows.write.mode("overwrite")
            .options(**_WRITE_OPTIONS)
            .partitionBy(*partition_by)
        )
        writer.options(**options).option("mapreduce.output.basename", stamp).save(
            path, fmt
        )


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at ``path``. Changes are staged in ``changes_path`` or a sibling directory.

    Writes do not repartition their input; see :func:`by_folder`. ``options`` are passed to the
    Parquet writer.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    changes_path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, hash=False)

    def is_new(self) -> bool:
        """Return True if nothing has been written to the table yet."""
        return not any(self._folder.names())

    def read(self) -> DataFrame:
        """Read the table with its declared schema. The result is empty before the first write."""
        return self._read([self.path] if self._folder.exists() else [])

    def read_folders(
        self, partitions: Partitions, with_file: bool = False
    ) -> DataFrame:
        """Read partitions identified by their leading values, without listing any others.

        ``with_file`` adds a ``file`` column with the source file name. Filters on it prune files.
        """
        partition_dirs = filter(self._folder.exists, map(self._folder_name, partitions))
        paths = [f"{self.path}/{name}" for name in partition_dirs]
        file_col = col("_metadata.file_name") if paths else lit("")
        return (
            self._read(paths).withColumn("file", file_col)
            if with_file
            else self._read(paths)
        )

    def overwrite(self, rows: DataFrame, stamp: str = "part") -> None:
        """Overwrite the partitions present in ``rows``, leaving all others unchanged."""
        rows = rows.selectExpr(*self._columns)
        overwrite_partitions(rows, self.path, self.partition_by, stamp, **self.options)

    def clear(self, partitions: DataFrame) -> None:
        """Truncate the given partitions in one job, leaving marker files that readers ignore."""
        markers = partitions.groupBy(*self.partition_by).agg(lit("cleared"))
        overwrite_partitions(
            markers, self.path, self.partition_by, stamp="_cleared", fmt="text"
        )

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        once: str | None = None,
        within: Partitions | None = None,
    ) -> None:
        """Apply ``transform`` to the existing rows and overwrite the partitions in its result.

        An unpartitioned table is overwritten in full. ``within`` limits the input to the given
        partitions. Pass an idempotency key as ``once`` for a change that must not be applied
        twice, such as incrementing counts.
        """

        def build_rows() -> DataFrame:
            return transform(
                self.read() if within is None else self.read_folders(within)
            )

        self._apply("replace", once, build_rows)

    def replace(self, rows: DataFrame) -> None:
        """Like :meth:`overwrite`, but for rows derived from this table after :meth:`recover`."""
        self._apply("replace", None, lambda: rows)

    def append(self, rows: Callable[[], DataFrame], once: str) -> None:
        """Append ``rows()``, using ``once`` as the idempotency key and file name prefix."""
        self._apply("append", once, rows)

    def recover(self) -> None:
        """Finish committing any change staged by an interrupted writer."""
        for marker in self._changes.names("open"):
            self._publish(*marker.split(".", 2))

    def _apply(
        self, mode: str, once: str | None, rows: Callable[[], DataFrame]
    ) -> None:
        self.recover()
        changes = self._changes
        if once is not None and changes.exists(f"done/{once}"):
            return
        with changes.staging_area() as staging_dir:
            self._staged(staging_dir).overwrite(rows(), once or staging_dir)
            changes.touch(f"open/{mode}.{staging_dir}.{once or staging_dir}")
            self._publish(mode, staging_dir, once or staging_dir)

    def _publish(self, mode: str, staging_dir: str, name: str) -> None:
        """Commit staged files. A replace truncates its partitions, then continues as an append."""
        changes = self._changes
        if mode == "replace":
            if not self.is_new():
                self.clear(self._staged(staging_dir).read())
            changes.move(
                f"open/replace.{staging_dir}.{name}",
                changes,
                f"open/append.{staging_dir}.{name}",
            )
        self._folder.create()
        Folder(self.spark, f"{changes.uri}/{staging_dir}").merge_into(self._folder)
        changes.create("done")
        changes.move(f"open/append.{staging_dir}.{name}", changes, f"done/{name}")

    def _staged(self, name: str) -> "StoredTable":
        path = f"{self._changes.uri}/{name}"
        return StoredTable(
            self.spark, path, self.schema, self.partition_by, options=self.options
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        listing_conf = {
            f"{_PARTITION_DISCOVERY_PREFIX}.parallelism": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        if len(self.partition_by) > 2:
            # Start parallel listing near the root of a deep tree, rather than once per wide branch.
            listing_conf[f"{_PARTITION_DISCOVERY_PREFIX}.threshold"] = "4"
        with settings(self.spark, listing_conf):
            reader = self.spark.read.schema(self.schema).option("basePath", self.path)
            return reader.parquet(*paths).select(*self._columns)

    def _folder_name(self, values: Sequence[object]) -> str:
        if not values or not all(
            re.fullmatch(r"[\w-]+", str(value)) for value in values
        ):
            raise ValueError(f"{values!r} does not name a partition")
        return "/".join(
            f"{column}={value}" for column, value in zip(self.partition_by, values)
        )

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _changes(self) -> Folder:
        return Folder(
            self.spark, self.changes_path or f"{self.path.rstrip('/')}.changes"
        )
