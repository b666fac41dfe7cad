"""Compact the landing zone's small files into an archive of a few large files."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stationlake.errors import VerificationFailed
from stationlake.landing.zone import LANDED_OPTIONS, LANDED_SCHEMA, LandingZone
from stationlake.operators.extraction import PARTITION_COLUMNS
from stationlake.session import settings
from stationlake.storage.folders import Folder
from stationlake.storage.tables import StoredTable

ARCHIVE_PARTITION_COLUMNS = ("year", "family")

_ROWS_PER_FILE = 20_000_000
_COPY_SETTINGS = {
    # Each task writes to a single partition directory, so the writer can skip sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # Prevent the union from merging the tasks of inputs with equal partition counts.
    "spark.sql.unionOutputPartitioning": "false",
}


def compact(zone: LandingZone, path: str) -> DataFrame:
    """Compact the landing zone into a new archive partitioned by year and family, and read it back.

    The copy is staged next to ``path`` and moved into place only after its per-extract row counts
    match the source. The landing zone and existing archives are never modified.
    """
    spark = zone.table.spark
    parent_uri, _, name = Folder(spark, path).uri.rpartition("/")
    parent_dir = Folder(spark, parent_uri)
    if parent_dir.exists(name):
        raise FileExistsError(
            f"{path} exists already; give each archive a path of its own"
        )

    landed = zone.read()
    compacted = by_folder(landed, ARCHIVE_PARTITION_COLUMNS)
    with parent_dir.staging_area() as staging_dir:
        staging_table = StoredTable(
            spark,
            f"{parent_uri}/{staging_dir}",
            LANDED_SCHEMA,
            ARCHIVE_PARTITION_COLUMNS,
            options=LANDED_OPTIONS,
        )
        with settings(spark, _COPY_SETTINGS):
            staging_table.overwrite(compacted)
        verify_row_counts(landed, staging_table.read())
        parent_dir.move(staging_dir, parent_dir, name)
    return StoredTable(spark, path, LANDED_SCHEMA, ARCHIVE_PARTITION_COLUMNS).read()


def by_folder(landed: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Coalesce the input so each task writes one large file to a single archive partition.

    Each landing partition maps to one archive partition, so no shuffle is needed. Rows from the
    same source file stay together, which lets archive readers skip pages for other stations.
    """
    partition_dfs = []
    for *values, n_rows in landed.groupBy(*partition_by).count().collect():
        predicates = (
            col(name).eqNullSafe(value) for name, value in zip(partition_by, values)
        )
        partition_df = reduce(
            lambda df, predicate: df.filter(predicate), predicates, landed
        )
        partition_dfs.append(partition_df.coalesce(math.ceil(n_rows / _ROWS_PER_FILE)))
    return (
        reduce(lambda acc, df: acc.union(df), partition_dfs)
        if partition_dfs
        else landed
    )


def verify_row_counts(landed: DataFrame, copy: DataFrame) -> None:
    """Raise :class:`VerificationFailed` if the tables' row counts differ for any extract."""
    signed = landed.withColumn("sign", lit(-1)).unionByName(
        copy.withColumn("sign", lit(1))
    )
    count_diffs = signed.groupBy(*PARTITION_COLUMNS).agg(F.sum("sign").alias("surplus"))
    mismatch = count_diffs.filter(col("surplus") != 0).first()
    if mismatch:
        raise VerificationFailed(
            f"the copy differs from the landing at {mismatch.asDict()}"
        )
