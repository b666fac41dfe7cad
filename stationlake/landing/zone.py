"""The landing zone: a long-format Parquet table partitioned by year, month, family and station.

<root>/year=2025/month=9/family=METEO/station_slug=Plaza_Mayor/*.parquet
<root>/_meta/ledger
<root>/_meta/quarantine/<name>
<root>/_meta/streams/<stream>
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    make_date,
    sequence,
    when,
)

from stationlake.errors import VerificationFailed
from stationlake.functions.naming import MAX_FILE_NAME_LENGTH, build_key_from_slug
from stationlake.landing.ledger import Ledger
from stationlake.operators.extraction import (
    PARTITION_COLUMNS,
    match_readings,
    with_extract_stats,
)
from stationlake.operators.layout import (
    MAX_BROADCAST_BYTES,
    scaled_shuffle_partitions,
    broadcast_if_small,
)
from stationlake.operators.reshape import pivot_parameters
from stationlake.parameters import FAMILIES, FIRST_CODES, POLLUTANT_FAMILY, WEATHER
from stationlake.session import settings
from stationlake.storage import scratch
from stationlake.storage.scratch import write_checkpoint
from stationlake.storage.tables import StoredTable, by_folder, save

LANDED_SCHEMA = (
    "year int, month int, family string, station_slug string, "
    "reading_id bigint, station string, ts timestamp_ntz, parameter string, value double"
)
# Ids and timestamps repeat for each parameter and compress better without dictionary encoding.
LANDED_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary#reading_id": "false",
    "parquet.enable.dictionary#ts": "false",
}
_EXCLUDED_RULES = "spark.sql.optimizer.excludedRules"
_ELIMINATE_SORTS_RULE = "org.apache.spark.sql.catalyst.optimizer.EliminateSorts"
_COPIES_PER_TASK = 100_000
_MAX_PARTITION_PATH_BYTES = 2 * MAX_FILE_NAME_LENGTH + 64


def meta_path(root: str, name: str) -> str:
    """Return a metadata path under ``root`` that is hidden from readers of the data."""
    return f"{root}/_meta/{name}"


def quarantine(rejected: DataFrame, root: str, name: str) -> DataFrame:
    """Save this run's rejected rows, each with its ``reason``."""
    return save(rejected, meta_path(root, f"quarantine/{name}"))


class LandingZone:
    """The landed table at ``root`` and its ledger. Data is always written before its ledger row."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self.table = StoredTable(
            spark,
            root,
            LANDED_SCHEMA,
            PARTITION_COLUMNS,
            meta_path(root, "changes"),
            LANDED_OPTIONS,
        )
        self.ledger = Ledger(spark, meta_path(root, "ledger"))

    def land(self, readings: DataFrame, extracts: DataFrame) -> None:
        """Overwrite each extract's partition. An empty extract clears its partition.

        The extracts must have distinct keys. Other partitions are unchanged. The readings are
        scanned once; ledger counts come from reading back the written data.
        """
        self.table.recover()
        extracts = write_checkpoint(extracts)
        write_id = uuid4().hex
        matched = match_readings(readings, extracts, gather=True)
        with _use_write_settings(self.table.spark):
            self.table.overwrite(_build_landing_rows(matched), write_id)

        stored = self.read_extracts(extracts, with_file=True)
        stats = write_checkpoint(
            _compute_partition_stats(
                stored, col("file").startswith(write_id).alias("fresh")
            )
        )
        if not (stale_partitions := stats.filter(~col("fresh"))).isEmpty():
            # A file committer that ignored the write id would make every partition look stale.
            if stats.filter("fresh").isEmpty() and not matched.isEmpty():
                raise VerificationFailed(
                    f"the files just written to {self.root} cannot be found"
                )
            self.table.clear(stale_partitions)
        extract_stats = extracts.join(
            stats.filter("fresh"), list(PARTITION_COLUMNS), "left"
        )
        self.ledger.record(extract_stats.fillna({"n_rows": 0}))

    def extend(
        self,
        readings: DataFrame,
        extracts: DataFrame,
        writer_id: str,
        batch_id: int,
        get_previous_ids: Callable[[], DataFrame],
    ) -> None:
        """Idempotently append one batch of readings to their extracts' partitions.

        A reading is stored the maximum number of times any single writer has sent it: a writer's
        own duplicates are kept, but rows landed by another are not duplicated. ``get_previous_ids``
        returns the ``reading_id`` of this writer's earlier rows; it is called only if another
        writer wrote to the same partitions.
        """
        self.table.recover()
        matched = match_readings(readings, extracts)
        write_id = f"{writer_id}-{batch_id}"
        added = write_checkpoint(
            with_extract_stats(extracts, matched).filter(col("n_rows") > 0)
        )
        landed = self.read_extracts(added, with_file=True)
        if landed.filter(~col("file").startswith(writer_id)).isEmpty():
            new_readings = match_readings(readings, extracts, gather=True)
            with _use_write_settings(self.table.spark):
                self.table.append(lambda: _build_landing_rows(new_readings), write_id)
        else:

            def build_missing_rows() -> DataFrame:
                new_readings = _exclude_already_landed(
                    matched, landed, get_previous_ids()
                )
                return _build_landing_rows(by_folder(new_readings, PARTITION_COLUMNS))

            n_readings = added.agg(F.sum("n_readings")).first()[0] + self.size(added)
            with _use_write_settings(self.table.spark), scaled_shuffle_partitions(
                self.table.spark, n_readings
            ):
                self.table.append(build_missing_rows, write_id)
            stored = self.read_extracts(added, with_file=True)
            stats = _compute_partition_stats(
                stored.filter(col("file").startswith(f"{write_id}-"))
            )
            added = extracts.join(stats, list(PARTITION_COLUMNS))
        self.ledger.add(added, write_id)

    def read(self) -> DataFrame:
        """Return one row per landed reading and parameter. Filter on partition columns to prune."""
        return self.table.read()

    def read_extracts(self, extracts: DataFrame, with_file: bool = False) -> DataFrame:
        """Read the partitions of the checkpointed extracts, listing files only for their months."""
        months = extracts.groupBy("year", "month").count().collect()
        rows = self.table.read_folders((month[:2] for month in months), with_file)
        # Dynamic partition pruning needs a filter on the other side of the join, even a no-op one.
        partitions = extracts.select(*PARTITION_COLUMNS).filter(col("month") > 0)
        if (
            sum(month["count"] for month in months) * _MAX_PARTITION_PATH_BYTES
            <= MAX_BROADCAST_BYTES
        ):
            partitions = broadcast(partitions)
        return rows.join(partitions, list(PARTITION_COLUMNS), "left_semi")

    def size(self, extracts: DataFrame | None = None) -> int:
        """Estimate the reading count of the given extracts (all by default) from the ledger."""
        entries = self.ledger.read()
        if extracts is not None:
            entries = entries.join(extracts, "landing_key", "left_semi")
        return (entries.agg(F.sum("n_rows")).first()[0] or 0) // len(WEATHER)

    def read_wide(self) -> DataFrame:
        """Pivot to one row per landed ``reading_id``, with both families' values as columns.

        The result is materialized eagerly to shared storage, in tasks sized to aggregate in memory.
        """
        with scaled_shuffle_partitions(self.table.spark, self.size() // len(FAMILIES)):
            wide = pivot_parameters(self.read(), ["reading_id", "station", "ts"])
            return scratch.stored(wide, "wide_readings")

    def discrepancies(self) -> DataFrame:
        """Return the keys whose partition row count differs from the ledger; normally empty."""
        row_counts = (
            self.read().groupBy(*PARTITION_COLUMNS).agg(count("*").alias("n_stored"))
        )
        key = build_key_from_slug(
            make_date("year", "month", lit(1)), "family", "station_slug"
        )
        stored = row_counts.select(key.alias("landing_key"), "n_stored")
        recorded = self.ledger.read().selectExpr("landing_key", "n_rows AS n_recorded")
        compared = recorded.join(stored, "landing_key", "full").fillna({"n_stored": 0})
        return compared.filter("n_recorded IS DISTINCT FROM n_stored")


@contextmanager
def _use_write_settings(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to write :func:`_build_landing_rows` in small tasks, preserving its sort."""
    rules = filter(None, [spark.conf.get(_EXCLUDED_RULES, None), _ELIMINATE_SORTS_RULE])
    with scaled_shuffle_partitions(spark), settings(
        spark, {_EXCLUDED_RULES: ",".join(rules)}
    ):
        yield


def _build_landing_rows(matched: DataFrame) -> DataFrame:
    """Unpivot to one row per value, sorted by the partition columns within each task.

    The writer adds a sort unless it knows the input has that ordering. A broadcast join preserves
    ordering and ``explode`` does not, so this sorts one row per reading instead of one per value.
    """
    values_sql = ", ".join(
        f"({int(family == POLLUTANT_FAMILY)}, {position}, '{code}')"
        for family, codes in FAMILIES.items()
        for position, code in enumerate(codes)
    )
    parameters = matched.sparkSession.sql(
        f"VALUES {values_sql} AS t (pollutant, position, parameter)"
    )
    # The writer also re-sorts if a string partition column is nullable.
    non_null_cols = {
        name: coalesce(name, lit("")) for name in ("family", "station_slug")
    }
    return (
        matched.withColumns(non_null_cols)
        .sortWithinPartitions(*PARTITION_COLUMNS)
        .withColumn("pollutant", (col("family") == POLLUTANT_FAMILY).cast("int"))
        .join(broadcast(parameters), "pollutant")
        .withColumn("value", get("values", "position"))
    )


def _compute_partition_stats(landed: DataFrame, *extra_keys: Column) -> DataFrame:
    return landed.groupBy(*PARTITION_COLUMNS, *extra_keys).agg(
        count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _exclude_already_landed(
    matched: DataFrame, landed: DataFrame, previous_ids: DataFrame
) -> DataFrame:
    """Drop one incoming copy of a reading per stored copy beyond those this writer sent earlier.

    Missing readings are found by id alone, so values are shuffled only for incomplete partitions.
    """
    partition_cols = list(PARTITION_COLUMNS)
    reading_key = [*PARTITION_COLUMNS, "reading_id"]
    existing = landed.filter(col("parameter").isin(*FIRST_CODES)).selectExpr(
        *reading_key, "false AS new"
    )
    sent_counts = previous_ids.groupBy("reading_id").agg(count("*").alias("sent"))
    n_to_skip = col("held") - coalesce("sent", lit(0))
    missing_keys = write_checkpoint(
        existing.union(matched.selectExpr(*reading_key, "true AS new"))
        .groupBy(reading_key)
        .agg(count_if("new").alias("delivered"), count_if(~col("new")).alias("held"))
        .filter(col("delivered") > 0)
        .join(sent_counts.hint("shuffle_hash"), "reading_id", "left")
        .filter(col("delivered") > n_to_skip)
        .select(*reading_key, when(n_to_skip > 0, n_to_skip).alias("ahead"))
    )
    incomplete_partitions = broadcast_if_small(
        write_checkpoint(missing_keys.select(partition_cols).distinct())
    )
    candidates = matched.join(incomplete_partitions, partition_cols, "left_semi")
    compared = write_checkpoint(
        candidates.join(missing_keys.hint("shuffle_hash"), reading_key)
    )
    block = col("block")
    per_task = lit(_COPIES_PER_TASK)
    extra_copies = (
        compared.filter(col("ahead").isNotNull())
        .groupBy(compared.columns)
        .count()
        .filter(col("count") > col("ahead"))
        .withColumn("block", explode(sequence(col("ahead") + 1, "count", per_task)))
        .repartition("reading_id", "block")
        .withColumn(
            "copy", explode(sequence(block, least(block + per_task - 1, "count")))
        )
    )
    new_readings = compared.filter(col("ahead").isNull())
    return new_readings.select(matched.columns).union(
        extra_copies.select(matched.columns)
    )
