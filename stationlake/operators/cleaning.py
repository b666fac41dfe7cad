"""Cleaning of raw readings and aggregation to hourly means.

Both steps use map-side aggregation, so high-volume stations and large numbers of duplicates do
not cause task skew. The output has at most 8,784 rows per station per year regardless of
reporting frequency, so reports can safely use per-station windows or models.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from stationlake.functions import clock
from stationlake.functions.rules import exceeds, sql_double_literal
from stationlake.operators.reshape import unpivot_parameters, render_value_expressions
from stationlake.parameters import CODES, POLLUTANTS, value_columns

READING_KEY = ("ts", "station")
READING_VERSION = ("received_at", "reading_id")


@dataclass(frozen=True)
class Limit:
    """A sensor's valid range and the optional municipal limits on hourly and daily means."""

    low: float
    high: float
    hourly: float | None = None
    daily: float | None = None


Limits = Mapping[str, Limit]


def read_limits(parameter_limits: DataFrame) -> Limits:
    """Collect the limits by parameter code. There is at most one row for each of the 13 codes."""
    rows = parameter_limits.filter(col("code").isin(*CODES)).collect()
    return {
        row.code: Limit(row.low, row.high, row.hourly_limit, row.daily_limit)
        for row in rows
    }


def limits_for(limits: Limits, period: Literal["hourly", "daily"]) -> dict[str, float]:
    """Return the hourly or daily limit for each code that has one, in ``CODES`` order."""
    period_limits = {
        code: getattr(limits[code], period) for code in CODES if code in limits
    }
    return {code: limit for code, limit in period_limits.items() if limit is not None}


def codes_with_limits(limits: Limits) -> Sequence[str]:
    """Return the codes with an hourly or daily limit, or all pollutants if there are none."""
    return (
        list(limits_for(limits, "hourly") | limits_for(limits, "daily")) or POLLUTANTS
    )


def limit_for_parameter(limits: Limits, period: Literal["hourly", "daily"]) -> Column:
    """Return the limit for each row's ``parameter``, or null if it has none."""
    period_limits = limits_for(limits, period)
    when_clauses = " ".join(
        f"WHEN '{code}' THEN {sql_double_literal(period_limits.get(code))}"
        for code in CODES
    )
    return expr(f"CASE parameter {when_clauses} END")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by ``order_cols``."""
    non_key_sql = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    latest_record = expr(
        f"max_by(struct({non_key_sql}), struct({', '.join(order_cols)})) AS winner"
    )
    select_exprs = (name if name in keys else f"winner.`{name}`" for name in df.columns)
    return df.groupBy(*keys).agg(latest_record).selectExpr(*select_exprs)


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the last received reading per station and timestamp, breaking ties by highest id."""
    return get_latest_records(readings, READING_KEY, READING_VERSION)


def valid_value_sql(name: str, limits: Limits) -> str:
    """Return SQL for a value column that replaces values outside the sensor's range with null."""
    limit = limits.get(name.upper())
    if limit is None:
        return sql_double_literal(None)
    low = sql_double_literal(limit.low)
    high = sql_double_literal(limit.high)
    return f"if({name} >= {low} AND {name} <= {high}, {name}, NULL)"


def clean_values(
    readings: DataFrame, limits: Limits, codes: Sequence[str] = CODES
) -> DataFrame:
    """Deduplicate the readings and replace out-of-range values with null.

    A re-sent reading replaces the whole earlier row: its nulls are not filled from older versions.
    """
    value_cols = value_columns(codes)
    deduplicated_df = deduplicate_readings(
        readings.selectExpr(*READING_KEY, *READING_VERSION, *value_cols)
    )
    value_exprs = (f"{valid_value_sql(name, limits)} AS {name}" for name in value_cols)
    return deduplicated_df.selectExpr("reading_id", "station", "ts", *value_exprs)


def mean_values(clean_df: DataFrame, period: Column) -> DataFrame:
    """Compute the arithmetic mean of each value column per station and period."""
    mean_exprs = render_value_expressions(clean_df, "avg({0}) AS {0}")
    return clean_df.groupBy("station", period).agg(*map(expr, mean_exprs))


def hourly_values(clean_df: DataFrame) -> DataFrame:
    """Compute the means per station and ``hour``, as given by :func:`clock.epoch_hour`."""
    return mean_values(clean_df, clock.epoch_hour("ts").alias("hour"))


def hourly_exceedances(hourly: DataFrame, limits: Limits) -> DataFrame:
    """Return the means that exceed their hourly limit, one row per station, hour and parameter."""
    exceeds_limit = exceeds(col("value"), limit_for_parameter(limits, "hourly"))
    return unpivot_parameters(hourly, ["station", "hour"]).filter(exceeds_limit)
