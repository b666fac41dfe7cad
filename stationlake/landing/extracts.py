"""Land ad hoc extracts, either individually or from a table of raw requests."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, length, lit, nullif, struct

from stationlake.errors import InvalidRequest
from stationlake.functions.clock import DAY_END, DAY_START
from stationlake.functions.naming import (
    MAX_FILE_NAME_LENGTH,
    has_valid_slug_length,
    is_family_name,
)
from stationlake.functions.rules import first_matching_rule
from stationlake.landing.export import export_workbooks
from stationlake.landing.zone import LandingZone, quarantine
from stationlake.operators.catalog import resolve_station
from stationlake.operators.cleaning import get_latest_records
from stationlake.operators.extraction import PARTITION_COLUMNS, with_landing_location
from stationlake.operators.reshape import pivot_parameters
from stationlake.operators.selection import time_range_filter
from stationlake.parameters import family_codes
from stationlake.plans.requests import OK, check_requests
from stationlake.storage.scratch import write_checkpoint


@dataclass(frozen=True)
class Extract:
    """A raw extract request: a full or partial station name, a family and a time range.

    Its storage key uses the start month, the uppercased family and the raw station name's slug.
    Running an invalid request raises :class:`InvalidRequest` before anything is written.
    """

    station: str
    family: str
    date_from: date | str
    date_to: date | str
    time_from: str = DAY_START
    time_to: str = DAY_END


def land_extract(
    readings: DataFrame, stations: DataFrame, root: str, extract: Extract
) -> DataFrame:
    """Land one extract, overwriting any data at its key, and read it back in wide format."""
    selected, plan, plan_row = _prepare_extract(readings, stations, extract)
    zone = LandingZone(readings.sparkSession, root)
    zone.land(selected, plan)

    codes = family_codes(extract.family)
    landed = zone.table.read_folders(
        [[plan_row[column] for column in PARTITION_COLUMNS]]
    )
    # The pivot collapses duplicate readings; joining to one parameter's rows restores them.
    reading_ids = landed.filter(col("parameter") == codes[0]).select("reading_id")
    wide = reading_ids.join(
        pivot_parameters(landed, ["reading_id", "station", "ts"], codes), "reading_id"
    )
    return wide.select(lit(plan_row.landing_key).alias("landing_key"), "*")


def export_extract(
    readings: DataFrame, stations: DataFrame, root: str, extract: Extract
) -> DataFrame:
    """Export one extract as a workbook at its key and read back the file's statistics."""
    selected, plan, _ = _prepare_extract(readings, stations, extract)
    return export_workbooks(selected, plan, root)


def _prepare_extract(
    readings: DataFrame, stations: DataFrame, extract: Extract
) -> tuple[DataFrame, DataFrame, Row]:
    """Validate an extract and return its readings, its single-row plan and the collected row."""
    time_range = (
        extract.date_from,
        extract.date_to,
        extract.time_from,
        extract.time_to,
    )
    in_range = time_range_filter(readings, *time_range)
    label = resolve_station(stations, extract.station)
    request = readings.sparkSession.range(0, 1, numPartitions=1).select(
        lit(label).alias("station"),
        lit(extract.station).alias("station_text"),
        lit(extract.family).cast("string").alias("family"),
        lit(extract.date_from).cast("date").alias("date_from"),
        lit(extract.date_to).cast("date").alias("date_to"),
        lit(extract.time_from).alias("time_from"),
        lit(extract.time_to).alias("time_to"),
    )
    plan = _plan_from_raw_requests(request)
    plan_row = plan.first()
    if plan_row.path_problem:
        raise InvalidRequest(f"cannot store {extract}: {plan_row.path_problem}")
    return in_range.filter(col("station") == label), plan, plan_row


def land_requests(
    requests: DataFrame, readings: DataFrame, stations: DataFrame, root: str
) -> LandingZone:
    """Land a table of raw requests as if they had run sequentially.

    For each key, the valid request with the highest ``request_id`` is used, even if its extract
    is partial or empty. Invalid requests are quarantined with a rejection reason.
    """
    raw_requests = requests.withColumn("as_typed", struct(*requests.columns))
    reason = coalesce(nullif("status", lit(OK)), "path_problem")
    validated = write_checkpoint(
        _plan_from_raw_requests(check_requests(raw_requests, stations)).withColumn(
            "reason", reason
        )
    )
    is_valid = col("reason").isNull()
    quarantine(
        validated.filter(~is_valid).select("as_typed.*", "reason"), root, "requests"
    )

    zone = LandingZone(readings.sparkSession, root)
    latest_requests = get_latest_records(
        validated.filter(is_valid).drop("as_typed"), ["landing_key"], ["request_id"]
    )
    zone.land(readings, latest_requests)
    return zone


def _plan_from_raw_requests(requests: DataFrame) -> DataFrame:
    path_problem = first_matching_rule(
        {
            "bad_family": ~is_family_name("typed_family"),
            "unusable_slug": ~has_valid_slug_length("station_slug"),
            "family_too_long": length("family") > MAX_FILE_NAME_LENGTH - len("family="),
        }
    )
    extracts = with_landing_location(
        requests.withColumn("typed_family", col("family")), "station_text"
    )
    return extracts.withColumn("path_problem", path_problem).drop("typed_family")
