"""Batch processing of extract requests in a single pass over the readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    date_from_unix_date,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    months_between,
    octet_length,
    row_number,
    transform,
    unix_date,
    upper,
    when,
    year,
)

from stationlake.functions import clock
from stationlake.functions.naming import (
    resolve_family,
    build_key_from_slug,
    station_slug,
)
from stationlake.operators.cleaning import get_latest_records
from stationlake.operators.layout import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    get_shuffle_partitions,
)
from stationlake.parameters import (
    FAMILIES,
    POLLUTANT_FAMILY,
    POLLUTANTS,
    WEATHER,
    value_columns,
)
from stationlake.schemas import MONTH_PARTITION_COLUMN
from stationlake.storage.scratch import write_checkpoint

PARTITION_COLUMNS = ("year", "month", "family", "station_slug")

_LOCATION_COLUMNS = ("landing_key", *PARTITION_COLUMNS)
_READING_COLUMNS = ("reading_id", "station", "ts")
_PRECEDENCE = ("request_id", "date_to", "time_to", "date_from", "time_from", "station")
_ROW_OVERHEAD = 128
_STATION_MONTH = ["station", MONTH_PARTITION_COLUMN]
_IN_RANGE = "ts >= start AND ts < end"
_EXTRACTS_PER_BUCKET = 6
# Up to this many partitions, Spark writes shuffle output without buffering or spilling rows.
_BUCKET_PARTITIONS = 200


def with_landing_location(
    requests: DataFrame, named_after: str = "station"
) -> DataFrame:
    """Add the output partition columns and ``landing_key`` to valid requests.

    Each request must have a catalog label in ``station``, a ``family``, two dates and two times.
    """
    enriched_df = requests.withColumns(
        {
            "year": year("date_from"),
            "month": F.month("date_from"),
            "family": upper("family"),
            "station_slug": station_slug(named_after),
        }
    )
    return enriched_df.withColumn(
        "landing_key", build_key_from_slug("date_from", "family", "station_slug")
    )


def match_readings(
    readings: DataFrame, extracts: DataFrame, gather: bool = False
) -> DataFrame:
    """Join each extract to the readings in its range, with the family's ``values`` as an array.

    Extracts are exploded by month, which turns the range join into an equi-join. If any extract
    spans more than 12 months, only the months present in the readings are joined.

    ``gather`` co-locates each station-month for writing; see :func:`_shuffle_and_join_readings`.
    """
    bytes_per_month = (
        octet_length(concat_ws("", *_LOCATION_COLUMNS, "station")) + _ROW_OVERHEAD
    )
    first_month, last_date, max_months, total_bytes_per_month, families = extracts.agg(
        F.min(clock.month_start("date_from")),
        F.max("date_to"),
        F.max(
            months_between(clock.month_start("date_to"), clock.month_start("date_from"))
            + 1
        ),
        F.sum(bytes_per_month),
        collect_set(resolve_family("family")),
    ).first()
    if MONTH_PARTITION_COLUMN in readings.columns:
        readings = readings.filter(
            col(MONTH_PARTITION_COLUMN).between(first_month, last_date)
        )
    readings = readings.withColumn(MONTH_PARTITION_COLUMN, clock.month_start("ts"))

    extract_months_df = split_by_month(
        extracts, readings if max_months and max_months > 12 else None
    )
    is_known_small = (
        not max_months or max_months * total_bytes_per_month <= MAX_BROADCAST_BYTES
    )
    join_side_df = (
        broadcast(extract_months_df)
        if is_known_small
        else broadcast_if_small(extract_months_df)
    )
    # Without a broadcast, the join's own shuffle already co-locates each station-month.
    if gather and join_side_df is not extract_months_df:
        joined_df = _shuffle_and_join_readings(readings, extract_months_df)
    else:
        joined_df = readings.join(join_side_df, _STATION_MONTH)

    values_sql = _family_array_sql("{column}")
    if len(families) == 1:
        values_sql = f"array({', '.join(value_columns(FAMILIES[families[0]]))})"
    return joined_df.filter(_IN_RANGE).selectExpr(
        *_LOCATION_COLUMNS, *_READING_COLUMNS, f"{values_sql} AS values"
    )


def _shuffle_and_join_readings(
    readings: DataFrame, extract_months_df: DataFrame
) -> DataFrame:
    """Shuffle the matching readings, then broadcast-join the output of :func:`split_by_month`.

    Extracts for the same station-month are grouped into small buckets (the ``lane`` column), and a
    reading is shuffled once per matching bucket. This bounds the join fan-out within a task, however
    many extracts overlap. Spark splits a skewed bucket across several tasks.

    ``extract_months_df`` must be small enough to broadcast.
    """
    station_month_window = Window.partitionBy(_STATION_MONTH).orderBy(
        "start", "end", "landing_key"
    )
    bucket_index = ceil(row_number().over(station_month_window) / _EXTRACTS_PER_BUCKET)
    extract_months_df = write_checkpoint(
        extract_months_df.withColumn("turn", bucket_index)
        .withColumn("lane", monotonically_increasing_id())
        .withColumn(
            "lane", F.min("lane").over(Window.partitionBy(*_STATION_MONTH, "turn"))
        )
    )
    buckets_df = extract_months_df.select(*_STATION_MONTH, "lane").distinct()
    ranges_df = extract_months_df.selectExpr("lane AS wanted_in", "start", "end")
    # Each split of a partition writes a file to all its buckets' directories, so keep buckets apart.
    n_partitions = max(
        get_shuffle_partitions(extract_months_df.sparkSession),
        min(extract_months_df.count(), _BUCKET_PARTITIONS),
    )
    return (
        readings.drop("lane", "wanted_in")
        .join(broadcast(buckets_df), _STATION_MONTH)
        .join(
            broadcast(ranges_df), expr(f"lane = wanted_in AND {_IN_RANGE}"), "left_semi"
        )
        .drop(*_STATION_MONTH)
        .hint("rebalance", n_partitions, "lane")
        .join(broadcast(extract_months_df), "lane")
    )


def split_by_month(extracts: DataFrame, readings: DataFrame | None = None) -> DataFrame:
    """Explode each extract into one row per month, limited to the months in ``readings`` if given."""
    months = clock.months_covering("date_from", "date_to")
    if readings is not None:
        available_months = readings.agg(
            collect_set(unix_date(clock.month_start("ts")))
        ).first()[0]
        months = F.filter(
            transform(
                lit(available_months).cast("array<int>"),
                lambda day: date_from_unix_date(day),
            ),
            lambda month: month.between(clock.month_start("date_from"), col("date_to")),
        )
    return extracts.select(
        *_LOCATION_COLUMNS,
        "station",
        clock.span_start("date_from", "time_from").alias("start"),
        clock.span_end("date_to", "time_to").alias("end"),
        explode(months).alias(MONTH_PARTITION_COLUMN),
    )


def explode_values(matched_df: DataFrame) -> DataFrame:
    """Explode :func:`match_readings` output into ``parameter`` and ``value`` rows, keeping nulls."""
    parameter_sql = f"get({_family_array_sql('{code!r}')}, position) AS parameter"
    exploded_df = matched_df.selectExpr("*", "posexplode(values) AS (position, value)")
    return exploded_df.selectExpr(
        *PARTITION_COLUMNS, *_READING_COLUMNS, parameter_sql, "value"
    )


def _family_array_sql(template: str) -> str:
    """Return SQL for an array that renders ``template`` per ``code``/``column`` of the row's family."""
    pollutants_sql, weather_sql = (
        ", ".join(template.format(code=code, column=code.lower()) for code in codes)
        for codes in (POLLUTANTS, WEATHER)
    )
    return f"if(family = '{POLLUTANT_FAMILY}', array({pollutants_sql}), array({weather_sql}))"


def backfill_extract(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the values for all requests in long format, with their output partition columns.

    Requests are deduplicated by landing key, keeping the highest ``request_id`` if present, or else
    the latest end time. The readings are shuffled only if the requests are too large to broadcast.
    """
    order_cols = [name for name in _PRECEDENCE if name in requests.columns]
    extracts = write_checkpoint(
        get_latest_records(with_landing_location(requests), ["landing_key"], order_cols)
    )
    return explode_values(match_readings(readings, extracts))


def with_extract_stats(extracts: DataFrame, matched_df: DataFrame) -> DataFrame:
    """Add ``n_readings``, ``n_rows``, ``first_ts`` and ``last_ts`` without scanning value columns."""
    stats_df = matched_df.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("n_readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    n_parameters = when(col("family") == POLLUTANT_FAMILY, len(POLLUTANTS)).otherwise(
        len(WEATHER)
    )
    return (
        extracts.join(stats_df, list(PARTITION_COLUMNS), "left")
        .fillna({"n_readings": 0})
        .withColumn("n_rows", col("n_readings") * n_parameters)
    )
