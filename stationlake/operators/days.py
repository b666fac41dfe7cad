"""Sets of station-days, the granularity at which incremental jobs track changes from new readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_set, date_add, explode

from stationlake.functions.clock import day_of
from stationlake.operators.layout import broadcast_if_small
from stationlake.storage.scratch import write_checkpoint

STATION_DAY = ["station", "day"]


class StationDays:
    """A set of (station, day) pairs: ``rows`` for joins, ``dates`` and ``months`` for pruning."""

    def __init__(self, rows: DataFrame) -> None:
        rows = write_checkpoint(rows)
        self.rows = broadcast_if_small(rows)
        self.dates = sorted(rows.agg(collect_set("day")).first()[0])
        self.months = sorted({day.replace(day=1) for day in self.dates})


def distinct_station_days(readings: DataFrame) -> DataFrame:
    """Return the distinct (station, day) pairs in the readings."""
    return readings.select("station", day_of("ts").alias("day")).distinct()


def expand_to_adjacent_days(
    station_days: DataFrame, before: int = 0, after: int = 0
) -> DataFrame:
    """Expand each station-day to include its adjacent days. The result may contain duplicates."""
    date_range = array(
        *(date_add("day", offset) for offset in range(-before, after + 1))
    )
    return station_days.withColumn("day", explode(date_range))
