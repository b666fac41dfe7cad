"""Training, persistence and metrics reporting for the supervised models.

Features are SQL expressions saved with the model, so a model loaded from ``root/model`` needs only
Spark to score new data. Test-set metrics are saved to ``root/metrics``.
"""

import logging
from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expm1, expr, greatest, least, lit

from stationlake.errors import NotConverged
from stationlake.functions.rules import sql_double_literal
from stationlake.storage.tables import save

logger = logging.getLogger(__name__)

# Maps each feature name to its SQL expression.
Features = Mapping[str, str]

SEASONAL_FEATURES = {
    "season_sin": "sin(2 * pi() * dayofyear(hour_start) / 365.25)",
    "season_cos": "cos(2 * pi() * dayofyear(hour_start) / 365.25)",
}

# Hour of day, with separate categories for weekdays and weekends. One-hot encoded, like the station.
_TIME_SLOT = "hour(hour_start) + 24 * int(weekday(hour_start) >= 5)"
_RIDGE_PENALTY = 0.005
_MAX_LOG_LEVEL = 50.0


def log_concentration_sql(name: str) -> str:
    """Return SQL that log-transforms a concentration so effects are additive. Preserves nulls."""
    return f"log1p(if({name} < 0, 0, {name}))"


def fit(
    train_df: DataFrame, features: Features, estimator: Estimator, root: str
) -> PipelineModel:
    """Fit and save a pipeline that predicts ``label`` from the features, station and time slot.

    Null features are imputed with the training mean, and an unseen station is treated as an average
    one. If training reaches ``maxIter``, raises ``NotConverged`` without saving the model.
    """
    means = train_df.selectExpr(
        *(f"avg({sql}) AS {name}" for name, sql in features.items())
    ).first()
    imputed_exprs = [
        f"coalesce({sql}, {sql_double_literal(means[name])}, 0) AS {name}"
        for name, sql in features.items()
    ]
    features_sql = ", ".join([f"{_TIME_SLOT} AS slot", *imputed_exprs])
    index_cols = ["station_no", "slot_no"]
    one_hot_cols = ["stations", "slots"]
    stages = [
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
        StringIndexer(
            inputCols=["station", "slot"], outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*features, *one_hot_cols], outputCol="features"),
        estimator,
    ]
    model = Pipeline(stages=stages).fit(train_df)
    if model.stages[-1].summary.totalIterations >= estimator.getMaxIter():
        raise NotConverged(
            f"the model still changes after {estimator.getMaxIter()} passes"
        )
    model.write().overwrite().save(f"{root}/model")
    return model


def predict_concentration(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Features,
    fallback: Column,
    root: str,
) -> DataFrame:
    """Fit a ridge regression on log-scaled ``observed`` and add a predicted ``level`` to ``test_df``.

    Predictions are finite and non-negative. If the training set is empty, ``fallback`` is used.
    """
    if train_df.isEmpty():
        logger.warning("no training cases, so no model is stored in %s", root)
        return test_df.withColumn("level", greatest(fallback, lit(0.0)))
    labelled_df = train_df.withColumn("label", expr(log_concentration_sql("observed")))
    model = fit(labelled_df, features, LinearRegression(regParam=_RIDGE_PENALTY), root)
    concentration = expm1(least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_LEVEL)))
    return model.transform(test_df).select(
        *test_df.columns, concentration.alias("level")
    )


def report_metrics(metrics_df: DataFrame, root: str) -> None:
    """Save and log a single row of evaluation metrics."""
    logger.info(
        "accuracy of %s: %s", root, save(metrics_df, f"{root}/metrics").first().asDict()
    )
