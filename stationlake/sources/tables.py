"""Readers that load the input tables with explicit schemas."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stationlake import schemas
from stationlake.operators import cleaning
from stationlake.operators.catalog import catalog_readings
from stationlake.parameters import CODES


def readings_scan(
    spark: SparkSession, path: str, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Load readings from Parquet, ORC, JSON or CSV files without schema inference."""
    return spark.read.schema(schemas.READINGS).format(fmt).options(**options).load(path)


@dataclass(frozen=True)
class Dataset:
    """A directory of input tables, each stored as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @cached_property
    def readings(self) -> DataFrame:
        return self.table("readings")

    @cached_property
    def stations(self) -> DataFrame:
        return self.table("stations")

    @cached_property
    def limits(self) -> cleaning.Limits:
        return cleaning.read_limits(self.table("parameter_limits"))

    def catalog_readings(self) -> DataFrame:
        """Return readings with a non-null timestamp and an exact station match in the catalog."""
        return catalog_readings(self.readings, self.stations)

    def clean(self, codes: Sequence[str] = CODES) -> DataFrame:
        """Return the current, in-range values of the given parameters for catalog stations."""
        return cleaning.clean_values(self.catalog_readings(), self.limits, codes)

    def hourly(self, codes: Sequence[str]) -> DataFrame:
        """Return the hourly means of :meth:`clean`."""
        return cleaning.hourly_values(self.clean(codes))
