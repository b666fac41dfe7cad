"""Run monthly backfills for one station, all stations, or only the missing extracts."""

import logging
from itertools import batched, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from stationlake.errors import InvalidRequest
from stationlake.landing.zone import LandingZone, quarantine
from stationlake.operators.catalog import with_slugs
from stationlake.operators.extraction import PARTITION_COLUMNS, with_landing_location
from stationlake.parameters import FIRST_CODES, POLLUTANT_FAMILY, WEATHER_FAMILY
from stationlake.plans.backfill import (
    FULL_SCHEDULE,
    Schedule,
    backfill_pending,
    backfill_plan,
    planned_extracts,
)
from stationlake.storage.scratch import write_checkpoint

logger = logging.getLogger(__name__)


def station_backfill(
    readings: DataFrame, root: str, station: str, schedule: Schedule = FULL_SCHEDULE
) -> DataFrame:
    """Backfill all scheduled months for an exact station label and return per-extract statistics.

    Weather is landed and recorded first. If that fails, no pollutant extract is marked complete.
    The label is trusted; for user-supplied names, use ``configured.backfill_configured``.
    """
    spark = readings.sparkSession
    station_df = spark.range(0, 1, numPartitions=1).select(
        lit(station).alias("station")
    )
    station_row = with_slugs(station_df).first()
    if station is None or station_row.slug_problem:
        raise InvalidRequest(f"{station!r} gives no usable storage name")

    zone = LandingZone(spark, root)
    extracts = write_checkpoint(
        with_landing_location(backfill_plan(station_df, schedule))
    )
    station_readings = readings.filter(col("station") == station)
    for family in (WEATHER_FAMILY, POLLUTANT_FAMILY):
        zone.land(station_readings, extracts.filter(col("family") == family))
    return _summarize_extracts(extracts, zone.read_extracts(extracts))


def _summarize_extracts(extracts: DataFrame, landed: DataFrame) -> DataFrame:
    is_first_parameter = col("parameter").isin(*FIRST_CODES)
    aggregations = {
        "n_readings": count_if(is_first_parameter),
        "n_values": count("value"),
        "first_ts": F.min("ts"),
        "last_ts": F.max("ts"),
    }
    stats = landed.groupBy(*PARTITION_COLUMNS).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return (
        extracts.join(stats, list(PARTITION_COLUMNS), "left")
        .select("landing_key", "family", "date_from", "date_to", *aggregations)
        .fillna(0, ["n_readings", "n_values"])
    )


def monthly_backfill(
    readings: DataFrame,
    stations: DataFrame,
    root: str,
    schedule: Schedule = FULL_SCHEDULE,
) -> LandingZone:
    """Backfill all stations and months for both families in one idempotent job."""
    report_skipped_stations(stations, root)
    zone = LandingZone(readings.sparkSession, root)
    zone.land(readings, planned_extracts(stations, schedule))
    return zone


def catch_up(
    readings: DataFrame,
    stations: DataFrame,
    root: str,
    task_runs: DataFrame | None = None,
    schedule: Schedule = FULL_SCHEDULE,
    months_per_step: int = 18,
    max_steps: int | None = None,
) -> int:
    """Land planned extracts with no complete ledger entry and no successful run in ``task_runs``.

    Months are processed oldest first and progress is recorded after each step, so an interruption
    loses at most one step. ``max_steps`` ends the run early, e.g. to fit a maintenance window; the
    next run resumes from there. Returns the number of extracts landed.
    """
    zone = LandingZone(readings.sparkSession, root)
    pending = zone.ledger.unrecorded(planned_extracts(stations, schedule))
    if task_runs is not None:
        pending = backfill_pending(pending, task_runs)
    pending = write_checkpoint(pending)

    counts_by_month = dict(pending.groupBy("date_from").count().collect())
    n_landed = 0
    for months in islice(batched(sorted(counts_by_month), months_per_step), max_steps):
        zone.land(
            readings, pending.filter(col("date_from").between(months[0], months[-1]))
        )
        n_landed += sum(counts_by_month[month] for month in months)
        logger.info("caught up through %s: %d extracts landed", months[-1], n_landed)
    return n_landed


def report_skipped_stations(stations: DataFrame, root: str) -> None:
    """Quarantine stations with invalid or colliding slugs, and log a warning if there are any."""
    validated = with_slugs(stations).withColumnRenamed("slug_problem", "reason")
    n_skipped = quarantine(
        validated.filter(col("reason").isNotNull()), root, "stations"
    ).count()
    if n_skipped:
        logger.warning(
            "%d stations are skipped for their slug; see the quarantine", n_skipped
        )
