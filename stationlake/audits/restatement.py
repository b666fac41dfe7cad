"""Restatements of published daily means due to late readings, re-sent readings and corrections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    expr,
    posexplode,
    struct,
    when,
)

from stationlake.functions import clock
from stationlake.functions.rules import exceeds
from stationlake.operators import cleaning
from stationlake.operators.cleaning import Limits
from stationlake.operators.reshape import summarize_parameters
from stationlake.parameters import POLLUTANTS, value_columns

MIN_HOURS = 18
MIN_CHANGE = 1e-6


def daily_restatement(
    readings: DataFrame, corrections: DataFrame, limits: Limits
) -> DataFrame:
    """Return daily means that changed after month end, for parameters with a daily limit.

    The published (month-end) and current snapshots are computed in a single pass over the
    readings, which must have a non-null station and timestamp.
    """
    codes = list(cleaning.limits_for(limits, "daily")) or POLLUTANTS
    value_cols = value_columns(codes)
    mean_exprs = (
        expr(f"avg({cleaning.valid_value_sql(name, limits)}) AS {name}")
        for name in value_cols
    )
    hourly = (
        _apply_corrections(
            _get_current_and_published(readings, value_cols), corrections, codes
        )
        .groupBy("station", "published", clock.epoch_hour("ts").alias("hour"))
        .agg(*mean_exprs)
        .withColumn("day", clock.epoch_hour_to_date("hour"))
    )

    def build_daily_mean_sql(condition: str) -> str:
        value = f"if({condition}, {{0}}, NULL)"
        return f"if(count({value}) >= {MIN_HOURS}, avg({value}), NULL)"

    daily = summarize_parameters(
        hourly,
        ["station", "day"],
        published_mean=build_daily_mean_sql("published"),
        final_mean=build_daily_mean_sql("NOT published"),
    )
    published = col("published_mean")
    final = col("final_mean")
    limit = cleaning.limit_for_parameter(limits, "daily")
    has_changed = (published.isNull() != final.isNull()) | (
        F.abs(published - final) > MIN_CHANGE
    )
    return daily.filter(limit.isNotNull() & has_changed).withColumns(
        {
            "published_over": exceeds(published, limit).eqNullSafe(True),
            "final_over": exceeds(final, limit).eqNullSafe(True),
        }
    )


def _get_current_and_published(
    readings: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Return the current reading and the ``published`` one, if any, per station and timestamp."""
    version = struct(*cleaning.READING_VERSION, *value_cols)
    is_on_time = clock.month_start("received_at") <= clock.month_start("ts")
    snapshots = array(F.max(version), F.max(when(is_on_time, version))).alias(
        "editions"
    )
    return (
        readings.groupBy(*cleaning.READING_KEY)
        .agg(snapshots)
        .select("station", "ts", posexplode("editions").alias("edition", "reading"))
        .filter(col("reading").isNotNull())
        .select("station", "ts", (col("edition") == 1).alias("published"), "reading.*")
    )


def _apply_corrections(
    snapshots: DataFrame, corrections: DataFrame, codes: Sequence[str]
) -> DataFrame:
    # Only the latest correction per value and month can apply, which keeps collected arrays small.
    monthly_corrections = corrections.withColumn(
        "month", clock.month_start("issued_at")
    )
    latest = cleaning.get_latest_records(
        monthly_corrections.filter(col("code").isin(*codes)),
        ["reading_id", "code", "month"],
        ["issued_at", "correction_id"],
    )
    revision = struct("month", "code", "new_value")
    revisions = latest.groupBy("reading_id").agg(
        collect_list(revision).alias("revisions")
    )

    def get_corrected_value(code: str) -> Column:
        def is_applicable(entry: Column) -> Column:
            in_snapshot = ~col("published") | (
                entry["month"] <= clock.month_start("ts")
            )
            return (entry["code"] == code) & in_snapshot

        last = array_max(F.filter("revisions", is_applicable))
        return when(last.isNull(), col(code.lower())).otherwise(last["new_value"])

    joined = snapshots.join(revisions, "reading_id", "left")
    return joined.withColumns(
        {code.lower(): get_corrected_value(code) for code in codes}
    )
