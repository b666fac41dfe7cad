"""Validate, size and merge manual extract requests before they run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    day,
    expr,
    floor,
    last_day,
    lead,
    lit,
    stack,
    upper,
    when,
)

from stationlake.functions import clock
from stationlake.functions.naming import resolve_family, is_family_name
from stationlake.functions.rules import first_matching_rule
from stationlake.operators.catalog import resolve_stations
from stationlake.operators.sequences import merge_spans
from stationlake.parameters import (
    FAMILIES,
    POLLUTANT_FAMILY,
    POLLUTANTS,
    WEATHER,
    value_columns,
)
from stationlake.storage.scratch import write_checkpoint

OK = "ok"

_MINUTES_PER_WEEK = 7 * 24 * 60


def check_requests(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Parse requests, resolve their stations and record the first failed check in ``status``.

    Date strings are parsed and null times are set to their defaults. The range runs from
    ``start`` (inclusive) to ``end`` (exclusive). Malformed input is not trimmed or corrected.
    """

    def parse_time(name: str, default: str) -> Column:
        return clock.null_unless_matches(
            coalesce(name, lit(default)), clock.TIME_PATTERN
        )

    parsed = {
        "date_from": clock.parse_date("date_from"),
        "date_to": clock.parse_date("date_to"),
        "time_from": parse_time("time_from", clock.DAY_START),
        "time_to": parse_time("time_to", clock.DAY_END),
    }
    bounds = {
        "start": clock.span_start("date_from", "time_from"),
        "end": clock.span_end("date_to", "time_to"),
    }
    status = first_matching_rule(
        {
            "bad_date": col("date_from").isNull() | col("date_to").isNull(),
            "bad_time": col("time_from").isNull() | col("time_to").isNull(),
            "reversed": col("start") >= col("end"),
            "bad_family": ~is_family_name("family"),
            "unknown_station": col("n_hits") == 0,
            "ambiguous_station": col("n_hits") > 1,
        },
        otherwise=OK,
    )
    resolved = resolve_stations(requests, stations)
    return resolved.withColumns(parsed).withColumns(bounds).withColumn("status", status)


def valid_requests(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the requests that pass :func:`check_requests`."""
    return check_requests(requests, stations).filter(col("status") == OK)


def request_validation(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each request's status and flag valid requests whose extracts would be misfiled.

    ``family_fallback`` means that weather data would be stored under a misspelt family name.
    If ``whole_month`` is false, the request would overwrite the extract for its first month.
    """
    is_whole_month = (
        (day("date_from") == 1)
        & (col("date_to") == last_day("date_from"))
        & (col("time_from") == clock.DAY_START)
        & (col("time_to") == clock.DAY_END)
    )
    is_valid = col("status") == OK
    return check_requests(requests, stations).select(
        "request_id",
        "status",
        when(is_valid, col("station")).alias("station"),
        when(is_valid, ~upper("family").isin(*FAMILIES)).alias("family_fallback"),
        when(is_valid, is_whole_month).alias("whole_month"),
    )


def requested_spans(valid_df: DataFrame) -> DataFrame:
    """Merge valid requests into a minimal set of spans per station and family.

    Requests with the same start are combined map-side. Merging within each month first leaves
    few spans for the final pass, even for stations with many requests.
    """
    keys = ["station", "family"]
    max_gap = clock.minutes(0)
    spans = (
        valid_df.groupBy("station", resolve_family("family").alias("family"), "start")
        .agg(F.max("end").alias("end"), F.count("*").alias("n_requests"))
        .withColumn("month", clock.month_start("start"))
    )
    for merge_keys in ([*keys, "month"], keys):
        spans = merge_spans(spans, merge_keys, max_gap, n_requests=F.sum("n_requests"))
    return spans.withColumnsRenamed({"start": "span_start", "end": "span_end"})


def request_row_counts(valid_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Count the readings and non-null values that each valid request selects.

    Requests overlap heavily, so this avoids a range join with the readings. Each count is the
    station's cumulative total at the request's end minus the total at its start.
    """
    start = clock.epoch_minute("start")
    end = clock.epoch_minute("end")
    signed_bounds = stack(lit(2), lit(-1), start, lit(1), end).alias("sign", "minute")
    family = resolve_family("family").alias("family")
    bounds = write_checkpoint(
        valid_df.select("request_id", "station", family, signed_bounds)
    )
    totals = _cumulative_totals_before(bounds.select("station", "minute"), readings)
    n_values = when(col("family") == POLLUTANT_FAMILY, col("n_pollutants"))
    return (
        bounds.join(totals, ["station", "minute"])
        .groupBy("request_id", "station")
        .agg(
            F.sum(col("sign") * col("n_readings")).alias("n_readings"),
            F.sum(col("sign") * n_values.otherwise(col("n_weather"))).alias("n_values"),
        )
    )


def _cumulative_totals_before(bounds: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the cumulative counts before each distinct station and minute in ``bounds``."""

    def count_non_null(codes: tuple[str, ...]) -> Column:
        return expr(
            " + ".join(f"int({name} IS NOT NULL)" for name in value_columns(codes))
        )

    counts = {
        "n_readings": lit(1),
        "n_pollutants": count_non_null(POLLUTANTS),
        "n_weather": count_non_null(WEATHER),
    }
    increments = readings.filter(col("ts").isNotNull()).select(
        "station",
        (clock.epoch_minute("ts") + 1).alias("minute"),
        *(count.alias(name) for name, count in counts.items()),
    )
    timeline = (
        increments.unionByName(
            bounds.withColumn("marked", lit(True)), allowMissingColumns=True
        )
        .groupBy("station", "minute")
        .agg(
            F.max("marked").alias("marked"),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts),
        )
        .withColumn("week", floor(col("minute") / _MINUTES_PER_WEEK))
    )
    # Compute running totals per week first, so the station-wide window only processes request
    # bounds and the last row of each week.
    week_window = Window.partitionBy("station", "week").orderBy("minute")
    weekly = timeline.withColumns(
        {
            "ends_week": lead("minute").over(week_window).isNull(),
            **{name: F.sum(name).over(week_window) for name in counts},
        }
    ).filter(col("marked") | col("ends_week"))
    preceding = Window.partitionBy("station").orderBy("minute")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)

    def add_prior_weeks(name: str) -> Column:
        prior_total = F.sum(when(col("ends_week"), col(name))).over(preceding)
        return (col(name) + coalesce(prior_total, lit(0))).alias(name)

    totals = weekly.select("station", "minute", "marked", *map(add_prior_weeks, counts))
    return totals.filter("marked").drop("marked")
