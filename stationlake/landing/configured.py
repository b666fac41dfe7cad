"""Run the scheduled backfill for stations configured by user-supplied names.

Extracts are stored under the slug of the raw name. A misspelled name could overwrite another
station's partitions, so every name is resolved and validated before anything is written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, regexp_extract, when

from stationlake.errors import InvalidRequest
from stationlake.functions.naming import has_valid_slug_length, station_slug
from stationlake.functions.rules import first_matching_rule
from stationlake.landing.zone import LandingZone
from stationlake.operators.catalog import resolve_stations
from stationlake.operators.extraction import with_landing_location
from stationlake.parameters import FAMILIES
from stationlake.plans.backfill import FULL_SCHEDULE, Schedule, backfill_plan
from stationlake.storage.scratch import write_checkpoint

LANDED = "landed"


def validate_station_names(
    raw_names: DataFrame, stations: DataFrame, zone: LandingZone
) -> DataFrame:
    """Return the catalog label, ``slug`` and ``status`` for each distinct raw ``station`` name.

    A slug is unusable if it is not a valid directory name, or if it collides with another
    station's slug in the catalog, the input names, or the extracts already landed.
    """
    resolved = resolve_stations(
        raw_names.select("station").dropna().distinct(), stations
    )
    requested = write_checkpoint(
        resolved.withColumn("slug", station_slug("station_text"))
    )
    stored_slug = regexp_extract("landing_key", r"(\w+)\.xlsx$", 1)
    station_slugs = (
        requested.select("slug", "station")
        .union(stations.select(station_slug("station"), "station"))
        .union(zone.ledger.read().select(stored_slug, "station"))
    )
    collision_flags = station_slugs.groupBy("slug").agg(
        (F.min("station") != F.max("station")).alias("shared")
    )
    status = first_matching_rule(
        {
            "unknown_station": col("n_hits") == 0,
            "ambiguous_station": col("n_hits") > 1,
            "unusable_slug": ~has_valid_slug_length("slug") | col("shared"),
        },
        otherwise=LANDED,
    )
    flagged = requested.join(collision_flags, "slug")
    return write_checkpoint(
        flagged.select("station_text", "station", "slug", status.alias("status"))
    )


def backfill_configured(
    raw_names: DataFrame | Sequence[str],
    readings: DataFrame,
    stations: DataFrame,
    root: str,
    schedule: Schedule = FULL_SCHEDULE,
    strict: bool = False,
) -> DataFrame:
    """Backfill the named stations, weather first, and return ``n_rows`` for each slug.

    Rejected names are skipped. With ``strict``, any rejected name aborts the whole run by raising
    :class:`InvalidRequest`.
    """
    spark = readings.sparkSession
    if not isinstance(raw_names, DataFrame):
        raw_names = spark.range(1).select(
            explode(lit(list(raw_names))).alias("station")
        )
    zone = LandingZone(spark, root)
    validated = validate_station_names(raw_names, stations, zone)
    is_valid = col("status") == LANDED
    if strict and (rejected := validated.filter(~is_valid).first()):
        raise InvalidRequest(
            f"cannot land {rejected.station_text!r}: {rejected.status}"
        )

    station_slugs = validated.filter(is_valid).select("station", "slug").distinct()
    plan = backfill_plan(station_slugs.select("station").distinct(), schedule).join(
        station_slugs, "station"
    )
    extracts = write_checkpoint(with_landing_location(plan, named_after="slug"))
    for family in FAMILIES if not extracts.isEmpty() else ():
        zone.land(readings, extracts.filter(col("family") == family))

    row_counts = (
        zone.read_extracts(extracts).groupBy(col("station_slug").alias("slug")).count()
    )
    n_rows = when(is_valid, coalesce("count", lit(0))).alias("n_rows")
    return validated.join(row_counts, "slug", "left").select(*validated.columns, n_rows)
