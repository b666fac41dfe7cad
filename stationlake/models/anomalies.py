"""Per-station multivariate anomaly detection on hourly pollutant and weather readings."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, least, pandas_udf

from stationlake.functions.clock import hour_start
from stationlake.functions.rules import MIN_SPREAD
from stationlake.parameters import value_columns
from stationlake.session import register_module_by_value
from stationlake.storage.scratch import write_checkpoint
from stationlake.storage.tables import save

register_module_by_value(__name__)

COMPONENTS = ("PM10", "NO2", "O3", "VV", "TMP", "HR")
MIN_HOURS = 48
MIN_DETERMINANT = 1e-6
# The 99.9th percentile score for normal hours (chi-squared, six degrees of freedom).
ANOMALY_THRESHOLD = 22.46

_VALUE_COLUMNS = value_columns(COMPONENTS)


def fit_station_distributions(vectors: DataFrame) -> DataFrame:
    """Compute ``mean`` and sample ``covariance`` for each station with enough hours and variation."""
    covariances = (
        f"covar_samp({min(a, b)}, {max(a, b)})"
        for a in _VALUE_COLUMNS
        for b in _VALUE_COLUMNS
    )
    station_stats = vectors.groupBy("station").agg(
        count("*").alias("n_hours"),
        array(*map(avg, _VALUE_COLUMNS)).alias("mean"),
        expr(f"array({', '.join(covariances)})").alias("covariance"),
        least(*(expr(f"max({name}) - min({name})") for name in _VALUE_COLUMNS)).alias(
            "spread"
        ),
    )
    has_enough_data = (col("n_hours") >= MIN_HOURS) & (col("spread") >= MIN_SPREAD)
    return station_stats.where(has_enough_data).drop("spread")


def anomaly_scores(hourly: DataFrame, root: str) -> DataFrame:
    """Score each complete hour by its squared Mahalanobis distance from its station's mean.

    The fitted distributions are written to ``root/distributions``. Stations with nearly collinear
    components are not scored, because the distance is not meaningful for them.
    """
    vectors = write_checkpoint(hourly.dropna(subset=_VALUE_COLUMNS))
    whitening = pandas_udf(_compute_whitening_matrices, "array<double>")("covariance")
    distributions = save(fit_station_distributions(vectors), f"{root}/distributions")
    models = distributions.withColumn("whitening", whitening)

    def build_whitening_sql(row: int) -> str:
        return " + ".join(
            f"whitening[{row * len(_VALUE_COLUMNS) + i}] * ({name} - mean[{i}])"
            for i, name in enumerate(_VALUE_COLUMNS[: row + 1])
        )

    score = expr(
        " + ".join(
            f"pow({build_whitening_sql(row)}, 2)" for row in range(len(_VALUE_COLUMNS))
        )
    )
    return (
        vectors.join(models.where(col("whitening").isNotNull()), "station")
        .select("station", hour_start("hour").alias("hour_start"), score.alias("score"))
        .withColumn("unusual", col("score") > ANOMALY_THRESHOLD)
    )


def _compute_whitening_matrices(covariances: pd.Series) -> pd.Series:
    """Return each covariance's inverse Cholesky factor in row-major order; null if near singular."""

    def invert_cholesky(flat_covariance: np.ndarray) -> np.ndarray | None:
        covariance = flat_covariance.reshape(len(_VALUE_COLUMNS), -1)
        if (
            not np.linalg.det(covariance) / covariance.diagonal().prod()
            >= MIN_DETERMINANT
        ):
            return None
        return np.linalg.inv(np.linalg.cholesky(covariance)).ravel()

    return covariances.map(invert_cholesky)
