"""The backfill plan: one request per station, month and family."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, explode, last_day, lit

from stationlake.errors import InvalidRequest
from stationlake.functions import clock
from stationlake.operators.catalog import stations_with_valid_slugs
from stationlake.operators.extraction import with_landing_location
from stationlake.operators.selection import parse_date_time
from stationlake.parameters import FAMILIES

SUCCESS = "success"
FAILED = "failed"


@dataclass(frozen=True)
class Schedule:
    """An inclusive range of months to extract, with the start and end time for each month.

    The default months are those for which the portal has data.
    """

    first_month: str = "2023-01"
    last_month: str = "2025-11"
    time_from: str = clock.DAY_START
    time_to: str = clock.DAY_END

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise InvalidRequest(f"{self.first_month} is after {self.last_month}")

    @property
    def first(self) -> date:
        return parse_date_time(f"{self.first_month}-01", self.time_from).date()

    @property
    def last(self) -> date:
        return parse_date_time(f"{self.last_month}-01", self.time_to).date()

    def months(self) -> Column:
        """Return an array column with the first day of each scheduled month."""
        return clock.months_covering(lit(self.first), lit(self.last))

    def covers(self, ts: Column) -> Column:
        """Check whether a timestamp falls within one of the monthly ranges."""
        month = clock.month_start(ts)
        return (
            month.between(self.first, self.last)
            & (ts >= clock.span_start(month, lit(self.time_from)))
            & (ts < clock.span_end(last_day(month), lit(self.time_to)))
        )


FULL_SCHEDULE = Schedule()


def backfill_plan(stations: DataFrame, schedule: Schedule = FULL_SCHEDULE) -> DataFrame:
    """Generate requests for contiguous, non-overlapping months per station and family."""
    return (
        stations.select("station", explode(lit(list(FAMILIES))).alias("family"))
        .withColumn("start", explode(schedule.months()))
        .withColumn("bounds", clock.month_bounds("start"))
        .select(
            "station",
            "family",
            "bounds.*",
            lit(schedule.time_from).alias("time_from"),
            lit(schedule.time_to).alias("time_to"),
        )
    )


def planned_extracts(
    stations: DataFrame, schedule: Schedule = FULL_SCHEDULE
) -> DataFrame:
    """Return the plan for stations with a valid slug, with each request's landing location."""
    return with_landing_location(
        backfill_plan(stations_with_valid_slugs(stations), schedule)
    )


def backfill_pending(plan: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Return the planned requests that have no successful attempt, with their ``n_attempts``.

    Attempts are matched on the month of ``date_from``. One success completes a request, even if
    later attempts fail.
    """
    attempts = task_runs.groupBy(
        "station", "family", clock.month_start("date_from").alias("date_from")
    ).agg(
        count("*").alias("n_attempts"),
        count_if(col("run_state") == SUCCESS).alias("n_successes"),
    )
    return (
        plan.join(attempts, ["station", "family", "date_from"], "left")
        .fillna(0, ["n_attempts", "n_successes"])
        .filter(col("n_successes") == 0)
        .drop("n_successes")
    )
