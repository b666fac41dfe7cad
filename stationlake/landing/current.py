"""Maintain a table of the latest reading per station and timestamp by upserting deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stationlake import schemas
from stationlake.functions.clock import day_of
from stationlake.operators.catalog import with_rejection_reason
from stationlake.operators.cleaning import deduplicate_readings
from stationlake.operators.days import STATION_DAY, StationDays, distinct_station_days
from stationlake.storage.tables import StoredTable, by_folder, overwrite_partitions


class CurrentReadings:
    """Manages ``root/current`` (partitioned by day) and ``root/quarantine`` (by delivery)."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._table = StoredTable(
            spark, f"{root}/current", f"{schemas.READINGS}, day date", ("day",)
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("day")

    def merge(self, delivery: DataFrame, stations: DataFrame, name: str) -> None:
        """Upsert a delivery, rewriting only the affected day partitions.

        The latest version is kept regardless of arrival order, so deliveries can be replayed,
        merged out of order, or retried after an interrupted merge.
        """
        validated = with_rejection_reason(delivery, stations)
        is_valid = col("reason").isNull()
        rejected = validated.filter(~is_valid).withColumn("delivery", lit(name))
        overwrite_partitions(rejected, f"{self._root}/quarantine", ["delivery"])

        updates = (
            validated.filter(is_valid).drop("reason").withColumn("day", day_of("ts"))
        )
        affected_days = StationDays(distinct_station_days(updates))

        def upsert(existing: DataFrame) -> DataFrame:
            # Rows for other stations in the same partitions are copied without a shuffle.
            unaffected = existing.join(affected_days.rows, STATION_DAY, "left_anti")
            affected = existing.join(affected_days.rows, STATION_DAY, "left_semi")
            return unaffected.unionByName(
                by_folder(deduplicate_readings(affected.unionByName(updates)), ["day"])
            )

        self._table.update(upsert, within=zip(affected_days.dates))
