"""Estimate each sensor's gain and offset relative to the network median."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from stationlake.quality.drift import with_network_median
from stationlake.session import register_module_by_value

register_module_by_value(__name__)

MIN_HOURS = 24
# Residuals above this fraction of the network mean are penalized linearly, not quadratically.
HUBER_THRESHOLD_RATIO = 0.1

_MAX_ITERATIONS = 10_000
_TOLERANCE = 1e-11


def fit_robust_calibration(hourly: DataFrame) -> DataFrame:
    """Fit ``sensor mean = intercept + slope * network median`` per sensor, minimizing Huber loss.

    The fit is robust to spikes and stuck readings. Sensors are fitted in parallel, each on at
    most 8,784 points per year.
    """
    schema = (
        "station string, parameter string, n_hours bigint, "
        "intercept double, slope double, loss double"
    )
    points = with_network_median(hourly, "hour").select(
        "station", "parameter", "network", "value"
    )
    return points.groupBy("station", "parameter").applyInPandas(
        _calibrate_sensor, schema
    )


def _calibrate_sensor(sensor_key: tuple, points: pd.DataFrame) -> pd.DataFrame:
    x = points["network"].to_numpy()
    y = points["value"].to_numpy()
    if len(x) < MIN_HOURS or not x.mean() > 0:
        return pd.DataFrame()
    return pd.DataFrame(
        [
            (
                *sensor_key,
                len(x),
                *fit_huber_regression(x, y, HUBER_THRESHOLD_RATIO * x.mean()),
            )
        ]
    )


def fit_huber_regression(
    x: np.ndarray, y: np.ndarray, threshold: float
) -> tuple[float, float, float]:
    """Fit by iteratively reweighted least squares and return the intercept, slope and mean loss."""
    x_varies = np.ptp(x) > 1e-12 * np.abs(x).max()
    weights, previous_loss = np.ones_like(x), np.inf
    for _ in range(_MAX_ITERATIONS):
        x_mean = np.average(x, weights=weights)
        y_mean = np.average(y, weights=weights)
        weighted_dx = weights * (x - x_mean)
        slope = (
            (weighted_dx * (y - y_mean)).sum() / (weighted_dx * (x - x_mean)).sum()
            if x_varies
            else 0.0
        )
        intercept = y_mean - slope * x_mean
        abs_error = np.abs(y - intercept - slope * x)
        clipped_error = np.minimum(abs_error, threshold)
        loss = np.mean(clipped_error * (abs_error - clipped_error / 2))
        if previous_loss - loss <= _TOLERANCE * loss:
            break
        weights = threshold / np.maximum(abs_error, threshold)
        previous_loss = loss
    return intercept, slope, loss
