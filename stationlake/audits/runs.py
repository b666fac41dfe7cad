"""Status and reliability audits of the monthly extracts, based on scheduler task runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    count,
    count_if,
    floor,
    max_by,
    min_by,
    struct,
    substring_index,
    when,
)

from stationlake.functions import clock
from stationlake.functions.rules import first_matching_rule
from stationlake.operators.layout import broadcast_if_small
from stationlake.operators.sequences import TIME_TOLERANCE, bracket, values_at_ranks
from stationlake.parameters import FAMILIES, POLLUTANT_FAMILY, WEATHER_FAMILY
from stationlake.plans.backfill import FAILED, SUCCESS
from stationlake.storage.scratch import write_checkpoint

_TASK_KEY = ["station", "family"]


def monthly_run_status(task_runs: DataFrame) -> DataFrame:
    """Derive the run status per station and month from the latest attempt for each family.

    The pollutant task depends on the weather task, so a weather failure marks the month ``blocked``.
    """

    def get_latest_state(family: str) -> Column:
        sort_key = when(col("family") == family, struct("started_at", "attempt_id"))
        return max_by("run_state", sort_key).alias(f"{family.lower()}_state")

    weather_state = col("meteo_state")
    pollutant_state = col("contaminante_state")
    status = first_matching_rule(
        {
            "success": (weather_state == SUCCESS) & (pollutant_state == SUCCESS),
            "blocked": weather_state == FAILED,
            "failed": pollutant_state == FAILED,
        },
        otherwise="open",
    )
    return (
        task_runs.filter(col("family").isin(*FAMILIES))
        .groupBy("station", clock.month_start("date_from").alias("month_start"))
        .agg(
            count("*").alias("n_attempts"),
            get_latest_state(WEATHER_FAMILY),
            get_latest_state(POLLUTANT_FAMILY),
        )
        .withColumn("status", status)
    )


def task_reliability(task_runs: DataFrame) -> DataFrame:
    """Report failures, successful run durations and the top error per station and family."""
    succeeded = col("run_state") == SUCCESS
    failed = col("run_state") == FAILED
    duration = when(succeeded, col("ended_at") - col("started_at"))
    runs = task_runs.withColumn("duration", duration)
    totals = runs.groupBy(_TASK_KEY).agg(
        count("*").alias("n_attempts"),
        count_if(succeeded).alias("n_success"),
        count_if(failed).alias("n_failed"),
        F.max("duration").alias("longest"),
        count("duration").alias("n"),
        bracket("duration", 0.5, TIME_TOLERANCE).alias("bracket"),
    )
    median_ranks = {"lower": ceil(col("n") / 2), "upper": floor(col("n") / 2) + 1}
    task_stats = values_at_ranks(
        runs, totals, _TASK_KEY, "duration", count("*"), **median_ranks
    )

    top_errors = (
        runs.filter(failed & col("error_text").isNotNull())
        .groupBy(*_TASK_KEY, substring_index("error_text", "\n", 1).alias("first_line"))
        .count()
        .groupBy(_TASK_KEY)
        .agg(
            min_by("first_line", struct(-col("count"), "first_line")).alias("top_error")
        )
    )
    return task_stats.join(top_errors, _TASK_KEY, "left").select(
        *_TASK_KEY,
        "n_attempts",
        "n_success",
        "n_failed",
        (
            (clock.interval_to_seconds("lower") + clock.interval_to_seconds("upper"))
            / 2
        ).alias("median_seconds"),
        clock.interval_to_seconds("longest").alias("max_seconds"),
        "top_error",
    )


def stale_landings(task_runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Find extracts that are missing readings received after their last successful run."""
    landings = write_checkpoint(
        task_runs.filter((col("run_state") == SUCCESS) & col("started_at").isNotNull())
        .groupBy(*_TASK_KEY, clock.month_start("date_from").alias("month_start"))
        .agg(F.max("started_at").alias("landed_at"))
    )
    arrivals = readings.select(
        "reading_id",
        "station",
        clock.month_start("ts").alias("month_start"),
        "received_at",
    ).distinct()
    is_landed = col("received_at") <= col("landed_at")
    next_month = clock.midnight(add_months("month_start", 1))
    return (
        arrivals.join(broadcast_if_small(landings), ["station", "month_start"])
        .groupBy(landings.columns)
        .agg(
            count_if(is_landed).alias("n_held"),
            count_if(~is_landed).alias("n_missed"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(col("n_missed") > 0)
        .withColumn("ran_early", col("landed_at") < next_month)
    )
