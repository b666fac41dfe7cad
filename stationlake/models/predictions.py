"""Supervised models on hourly means. Each returns predictions only for rows outside its training set."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    day,
    lead,
    lit,
    median,
    sqrt,
    try_divide,
    when,
)

from stationlake.functions import clock
from stationlake.functions.rules import exceeds, sql_double_literal
from stationlake.models.training import (
    SEASONAL_FEATURES,
    fit,
    log_concentration_sql,
    predict_concentration,
    report_metrics,
)
from stationlake.operators.cleaning import Limits, limits_for
from stationlake.storage.scratch import write_checkpoint

TRAIN_BEFORE = "2025-01-01"
WARNING_HOURS = 3
SAFETY_PASSES = 1000
HELD_OUT_DAYS = (5, 10, 15, 20, 25, 30)


def no2_forecast(
    hourly: DataFrame, root: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Forecast hourly NO2 from calendar features and the data available 24 hours earlier.

    The baseline is the value at the same hour on the previous day.
    """
    station_window = Window.partitionBy("station").orderBy("hour")
    examples_df = write_checkpoint(
        hourly.select(
            "station",
            clock.hour_start("hour").alias("hour_start"),
            col("no2").alias("observed"),
            F.max("no2")
            .over(station_window.rangeBetween(-24, -24))
            .alias("day_before"),
            avg("no2").over(station_window.rangeBetween(-47, -24)).alias("recent_mean"),
        ).dropna(subset=["observed", "day_before"])
    )
    features = {
        "same_hour": log_concentration_sql("day_before"),
        "recent": log_concentration_sql("recent_mean"),
        **SEASONAL_FEATURES,
    }
    train_df, test_df = _train_test_split(examples_df, train_before)
    scored_df = predict_concentration(
        train_df, test_df, features, col("day_before"), root
    )
    report_metrics(_compute_rmse_metrics(scored_df, baseline="day_before"), root)
    return scored_df.drop("recent_mean").withColumnRenamed("level", "predicted")


def weather_adjusted_no2(
    hourly: DataFrame, root: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Predict the expected NO2 from station, calendar, wind and temperature features only.

    A sustained gap between observed and expected values indicates a change in emissions. The
    baseline is the station's mean over the training period.
    """
    examples_df = write_checkpoint(
        hourly.dropna(subset=["no2", "vv", "tmp"]).select(
            "station",
            clock.hour_start("hour").alias("hour_start"),
            col("no2").alias("observed"),
            "vv",
            "tmp",
        )
    )
    features = {
        "dilution": log_concentration_sql("vv"),
        "wind": "vv",
        "temperature": "tmp",
    }
    train_df, test_df = _train_test_split(examples_df, train_before)
    scored_df = predict_concentration(train_df, test_df, features, lit(0.0), root)

    station_means_df = train_df.groupBy("station").agg(avg("observed").alias("usual"))
    baseline = coalesce("usual", train_df.select(avg("observed")).scalar())
    eval_df = scored_df.join(station_means_df, "station", "left").withColumn(
        "baseline", baseline
    )
    report_metrics(_compute_rmse_metrics(eval_df, baseline="baseline"), root)
    return scored_df.drop("vv", "tmp").withColumnRenamed("level", "expected")


def pm25_imputation(hourly: DataFrame, root: str) -> DataFrame:
    """Impute missing hourly PM25 from PM10 and the other available measurements.

    Every fifth day is held out of training and also scored, to measure the imputation error.
    """
    examples_df = write_checkpoint(
        hourly.filter(col("pm10").isNotNull())
        .withColumn("hour_start", clock.hour_start("hour"))
        .withColumnRenamed("pm25", "observed")
    )
    features = {
        "coarse": log_concentration_sql("pm10"),
        "coarse_squared": f"pow({log_concentration_sql('pm10')}, 2)",
        "exhaust": log_concentration_sql("no2"),
        "dilution": log_concentration_sql("vv"),
        "humidity": "hr",
    }
    observed = col("observed")
    is_train = observed.isNotNull() & ~day("hour_start").isin(*HELD_OUT_DAYS)
    train_df = examples_df.filter(is_train)
    scored_df = predict_concentration(
        train_df, examples_df.filter(~is_train), features, col("pm10") / 2, root
    )

    def median_absolute_error(prediction_col: str) -> Column:
        return median(F.abs(col(prediction_col) - observed))

    eval_df = scored_df.withColumn("baseline", train_df.select(avg(observed)).scalar())
    metric_cols = {"median_error": "level", "baseline_median_error": "baseline"}
    report_metrics(
        eval_df.agg(
            *(
                median_absolute_error(column).alias(name)
                for name, column in metric_cols.items()
            )
        ),
        root,
    )
    return scored_df.select(
        "station", "hour_start", observed, col("level").alias("estimate")
    )


def exceedance_warning(
    hourly: DataFrame, limits: Limits, root: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability that a station exceeds any hourly limit in the next three hours."""
    hourly_limits = {
        code.lower(): limit for code, limit in limits_for(limits, "hourly").items()
    }
    examples_df = write_checkpoint(_build_warning_examples(hourly, hourly_limits))
    features = {
        "load_now": log_concentration_sql("load"),
        "load_before": log_concentration_sql("previous_load"),
        "above_now": "double(above)",
        "dilution": log_concentration_sql("vv"),
    }
    for name, limit in hourly_limits.items():
        # Values near the limit matter most, so a clipped feature gives that range its own slope.
        low = sql_double_literal(0.7 * limit)
        high = sql_double_literal(1.5 * limit)
        features[f"{name}_level"] = log_concentration_sql(name)
        features[f"{name}_near_limit"] = f"least(greatest({name}, {low}), {high})"
    before_cutoff_df, test_df = _train_test_split(examples_df, train_before)
    # Drop the last hours before the cutoff, as their labels would leak data from the test period.
    label_window_end = col("hour_start") + clock.hours(WARNING_HOURS)
    train_df = before_cutoff_df.filter(
        label_window_end < clock.timestamp_ntz_literal(train_before)
    )

    positive_rate = train_df.select(avg("label")).first()[0] or 0.0
    if 0 < positive_rate < 1:
        model = fit(
            train_df,
            features,
            LogisticRegression(regParam=0.03, maxIter=SAFETY_PASSES),
            root,
        )
        scored_df = model.transform(test_df).withColumn(
            "chance", vector_to_array("probability")[1]
        )
    else:
        scored_df = test_df.withColumn("chance", lit(positive_rate))

    auc = BinaryClassificationEvaluator(rawPredictionCol="chance", numBins=0).evaluate(
        scored_df
    )
    has_both_classes = F.min("label") < F.max("label")
    report_metrics(
        scored_df.agg(when(has_both_classes, auc).alias("area_under_roc")), root
    )
    return scored_df.select(
        "station", "hour_start", "exceeded", col("chance").alias("probability")
    )


def _build_warning_examples(
    hourly: DataFrame, hourly_limits: dict[str, float]
) -> DataFrame:
    """Label each hour where it and the next three all have a mean for some parameter with a limit."""

    def row_max(values: list[Column], data_type: str) -> Column:
        return array_max(array(*values).cast(f"array<{data_type}>"))

    exceedance_flags = [
        exceeds(col(name), lit(limit)) for name, limit in hourly_limits.items()
    ]
    percent_of_limit = [
        100 * try_divide(name, lit(limit)) for name, limit in hourly_limits.items()
    ]
    station_window = Window.partitionBy("station").orderBy("hour")
    window_cols = {
        "exceeded": F.max("above").over(station_window.rowsBetween(1, WARNING_HOURS)),
        "unbroken": lead("hour", WARNING_HOURS).over(station_window)
        == col("hour") + WARNING_HOURS,
        "previous_load": avg("load").over(
            station_window.rangeBetween(-WARNING_HOURS, -1)
        ),
    }
    return (
        hourly.withColumn("above", row_max(exceedance_flags, "boolean"))
        .withColumn("load", row_max(percent_of_limit, "double"))
        .filter(col("above").isNotNull())
        .withColumns(window_cols)
        .filter("unbroken")
        .withColumn("hour_start", clock.hour_start("hour"))
        .withColumn("label", col("exceeded").cast("double"))
    )


def _train_test_split(df: DataFrame, train_before: str) -> tuple[DataFrame, DataFrame]:
    is_train = col("hour_start") < clock.timestamp_ntz_literal(train_before)
    return df.filter(is_train), df.filter(~is_train)


def _compute_rmse_metrics(scored_df: DataFrame, baseline: str) -> DataFrame:
    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("observed")) ** 2))

    return scored_df.agg(
        rmse("level").alias("rmse"), rmse(baseline).alias("baseline_rmse")
    )
