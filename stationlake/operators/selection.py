"""Filter readings by time range, station and parameter family in one scan, without a shuffle."""

import re
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stationlake.errors import InvalidRequest
from stationlake.functions import clock
from stationlake.functions.clock import DAY_END, DAY_START
from stationlake.operators.catalog import resolve_station
from stationlake.parameters import family_codes, value_columns
from stationlake.schemas import MONTH_PARTITION_COLUMN


def parse_date_time(day: date | str, time: str) -> datetime:
    """Parse a ``YYYY-MM-DD`` date and an ``HH:MM`` time, rejecting any other format."""
    text = f"{day} {time}"
    if not re.fullmatch(f"{clock.DATE_PATTERN} {clock.TIME_PATTERN}", text):
        raise InvalidRequest(f"{text!r} is not written as YYYY-MM-DD HH:MM")
    try:
        return datetime.fromisoformat(text)
    except ValueError as error:
        raise InvalidRequest(f"{text!r} is not a real date") from error


def time_range_filter(
    readings: DataFrame,
    date_from: date | str,
    date_to: date | str,
    time_from: str = DAY_START,
    time_to: str = DAY_END,
) -> DataFrame:
    """Filter readings to one continuous time range, including the entire end minute."""
    from_ts = parse_date_time(date_from, time_from)
    to_ts = parse_date_time(date_to, time_to)
    if from_ts > to_ts:
        raise InvalidRequest(f"the range is reversed: {from_ts} is after {to_ts}")
    if MONTH_PARTITION_COLUMN in readings.columns:
        in_months = col(MONTH_PARTITION_COLUMN).between(
            from_ts.date().replace(day=1), to_ts.date()
        )
        readings = readings.filter(in_months)
    start = clock.timestamp_ntz_literal(from_ts)
    end = clock.timestamp_ntz_literal(to_ts) + clock.minutes(1)
    return readings.filter((col("ts") >= start) & (col("ts") < end))


def station_filter(
    readings: DataFrame, stations: DataFrame, station_name: str
) -> DataFrame:
    """Filter readings to the single catalog station matching a full or partial name."""
    return readings.filter(col("station") == resolve_station(stations, station_name))


def parameter_family_select(
    readings: DataFrame, family: str, strict: bool = False
) -> DataFrame:
    """Select the reading ID, station, timestamp and the value columns of one family."""
    codes = family_codes(family, strict)
    return readings.select("reading_id", "station", "ts", *value_columns(codes))


def station_extract(
    readings: DataFrame,
    stations: DataFrame,
    station: str,
    family: str,
    date_from: date | str,
    date_to: date | str,
    time_from: str = DAY_START,
    time_to: str = DAY_END,
) -> DataFrame:
    """Extract the readings for one station, parameter family and time range."""
    in_range = time_range_filter(readings, date_from, date_to, time_from, time_to)
    return station_filter(parameter_family_select(in_range, family), stations, station)


def split_by_arrival(
    df: DataFrame, *cutoffs: str, column: str = "received_at"
) -> list[DataFrame]:
    """Split a DataFrame at the arrival-time cutoffs into consecutive batches covering all rows."""
    past_cutoff = [
        col(column) >= clock.timestamp_ntz_literal(cutoff) for cutoff in cutoffs
    ]
    bounds = pairwise([lit(True), *past_cutoff, lit(False)])
    return [df.filter(after_start & ~after_end) for after_start, after_end in bounds]
