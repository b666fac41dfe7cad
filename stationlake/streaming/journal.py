"""A journal of the readings a stream has processed, stored in a table instead of the state store.

Without a watermark, this state is unbounded. A table partitioned by month of ``ts`` uses no
executor memory: each batch only appends files and rereads only the days it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stationlake.functions.clock import day_of, month_start
from stationlake.operators.days import STATION_DAY, StationDays, distinct_station_days
from stationlake.operators.layout import scaled_shuffle_partitions
from stationlake.storage.tables import StoredTable, by_folder
from stationlake.streaming.feed import Batch

_PARTITION_COLUMNS = ("month_start", "batch")
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary#reading_id": "false",
}


class Journal:
    """The journal at ``path``, bound to a micro-batch whose schema defines the stored columns."""

    def __init__(self, batch: Batch, path: str) -> None:
        self._number = lit(batch.number).cast("bigint")
        schema = (
            f"{batch.rows.schema.toDDL()}, day date, month_start date, batch bigint"
        )
        self._table = StoredTable(
            batch.spark, path, schema, _PARTITION_COLUMNS, options=_WRITE_OPTIONS
        )

    def add(self, readings: DataFrame) -> None:
        """Write readings to this batch's partitions. A replay overwrites the same partitions."""
        derived_cols = {
            "day": day_of("ts"),
            "month_start": month_start("ts"),
            "batch": self._number,
        }
        entries = by_folder(readings.withColumns(derived_cols), ["month_start"])
        # Sort by day so that later reads can skip the row groups of other days.
        self._table.overwrite(entries.sortWithinPartitions(*_PARTITION_COLUMNS, "day"))

    def add_unseen(self, readings: DataFrame) -> StationDays:
        """Write readings, deduplicated within and across batches, and return the affected days.

        Duplicates share a station and timestamp, so only the matching station-days are scanned.
        """
        days = StationDays(distinct_station_days(readings))
        dedup_keys = ["reading_id", "station"]
        seen = self.read(days).filter(col("batch") < self._number)
        with scaled_shuffle_partitions(
            self._table.spark, readings.count() + seen.count()
        ):
            self.add(
                readings.dropDuplicates(dedup_keys).join(seen, dedup_keys, "left_anti")
            )
        return days

    def read(self, days: StationDays) -> DataFrame:
        """Return the readings for the given station-days, with the ``batch`` that wrote each."""
        entries = self._table.read_folders([month] for month in days.months)
        if days.dates:
            entries = entries.filter(col("day").between(days.dates[0], days.dates[-1]))
        return entries.join(days.rows, STATION_DAY, "left_semi")
