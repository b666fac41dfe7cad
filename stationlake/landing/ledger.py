"""Ingestion ledger with one row per landed storage key, including empty extracts.

A key is ``complete`` if its extract was landed in full. Streaming appends alone do not mark it
complete.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stationlake.storage.tables import StoredTable, by_folder

LEDGER_SCHEMA = (
    "landing_key string, request_id bigint, station string, family string, date_from date, "
    "date_to date, n_rows bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, complete boolean"
)


class Ledger:
    """Tracks landed extracts, since a directory listing cannot distinguish empty from never run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, LEDGER_SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def unrecorded(self, extracts: DataFrame) -> DataFrame:
        """Return the extracts that have never been landed in full."""
        self._table.recover()
        return extracts.join(self.read().filter("complete"), "landing_key", "left_anti")

    def record(self, extract_stats: DataFrame) -> None:
        """Upsert each extract by ``landing_key`` and mark it complete."""

        def upsert(existing: DataFrame) -> DataFrame:
            unchanged = existing.join(extract_stats, "landing_key", "left_anti")
            return by_folder(
                _union_entries(unchanged, extract_stats, complete=True), ()
            )

        self._table.update(upsert)

    def add(self, extract_stats: DataFrame, idempotency_key: str) -> None:
        """Add appended rows to each key's statistics, at most once per ``idempotency_key``."""

        def accumulate(existing: DataFrame) -> DataFrame:
            return (
                _union_entries(existing, extract_stats, complete=False)
                .groupBy("landing_key")
                .agg(
                    *(F.min(name).alias(name) for name in ("date_from", "first_ts")),
                    *(
                        F.max(name).alias(name)
                        for name in ("date_to", "last_ts", "complete")
                    ),
                    *(
                        F.max(name).alias(name)
                        for name in ("request_id", "station", "family")
                    ),
                    F.sum("n_rows").alias("n_rows"),
                )
            )

        self._table.update(accumulate, idempotency_key)


def _union_entries(
    existing: DataFrame, entries: DataFrame, complete: bool
) -> DataFrame:
    entries = entries.withColumn("complete", lit(complete))
    return existing.unionByName(entries, allowMissingColumns=True).select(
        existing.columns
    )
