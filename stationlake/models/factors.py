"""Source apportionment by positive matrix factorization (Paatero and Tapper, 1994).

Each hour's pollutants are modelled as a non-negative combination of a few source profiles shared
by all stations. Contributions and profiles are fitted by alternating least squares. Each task
solves the contributions for its hours and returns only the partial sums needed to update the
profiles. Missing values have zero weight.
"""

from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, get, lit, posexplode, try_divide, when

from stationlake.errors import NotConverged
from stationlake.functions.clock import hour_start
from stationlake.parameters import POLLUTANTS, value_columns
from stationlake.session import register_module_by_value
from stationlake.storage.scratch import write_checkpoint
from stationlake.storage.tables import save

register_module_by_value(__name__)

# Tracer levels for each source, in multiples of the pollutant's network mean. The fit starts from
# these profiles and is weakly regularized towards them, so each factor still matches its label.
TRACERS = {
    "traffic": {"NO2": 1.0, "CO": 0.7, "SO2": 0.3, "PM25": 0.3, "PM10": 0.2},
    "dust": {"PM10": 1.0, "PM25": 0.8},
    "background": {"O3": 1.0, "CO2": 0.8, "SO2": 0.5, "CO": 0.2},
}

_VALUE_COLUMNS = value_columns(POLLUTANTS)
_TRACER_REGULARIZATION = 0.02
# Downweight hours far above the mean level so that spikes do not distort the profiles.
_FULL_WEIGHT_LEVEL = 4.0
_CONVERGENCE_TOLERANCE = 0.001
_SAFETY_PASSES = 1000


def source_factors(
    hourly: DataFrame, root: str, tracers: Mapping[str, Mapping[str, float]] = TRACERS
) -> DataFrame:
    """Apportion each station-hour's pollution among the sources, and write ``root/profiles``.

    A ``contribution`` of 1 equals the network mean level averaged over the pollutants, and each
    hour's ``share`` values sum to 1. Every hour is returned with its ``n_pollutants``. With fewer
    pollutants than sources the system is underdetermined, so ``contribution`` and ``share`` are null.
    """
    n_pollutants = sum(col(name).isNotNull().cast("int") for name in _VALUE_COLUMNS)
    hours = write_checkpoint(hourly.withColumn("n_pollutants", n_pollutants))
    is_determined = col("n_pollutants") >= len(tracers)
    scales = np.array(
        [abs(mean or 1.0) for mean in hours.agg(*map(avg, _VALUE_COLUMNS)).first()]
    )
    initial_profiles = np.array(
        [[levels.get(code, 0.0) for code in POLLUTANTS] for levels in tracers.values()]
    )
    training_data = hours.filter(is_determined).select(_VALUE_COLUMNS)
    profiles, n_iterations = _fit_profiles(
        training_data, scales, _normalize_profiles(initial_profiles)
    )

    profile_columns = {
        "source": list(tracers),
        **dict(zip(_VALUE_COLUMNS, (profiles * scales).T)),
    }
    save(
        hours.sparkSession.createDataFrame(pa.table(profile_columns)),
        f"{root}/profiles",
    )
    save(
        hours.sparkSession.createDataFrame(pa.table({"passes": [n_iterations]})),
        f"{root}/fit",
    )

    def apportion(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contributions = _solve_contributions(
                *_scaled_concentrations(batch, scales), profiles
            )
            contribution_lists = pa.array(
                contributions.tolist(), pa.list_(pa.float64())
            )
            yield batch.select(["station", "hour", "n_pollutants"]).append_column(
                "mix", contribution_lists
            )

    schema = "station string, hour bigint, n_pollutants int, mix array<double>"
    apportioned = hours.mapInArrow(apportion, schema)
    total = sum(col("mix")[position] for position in range(len(tracers)))
    return apportioned.select(
        "*", posexplode("mix").alias("position", "contribution")
    ).select(
        "station",
        hour_start("hour").alias("hour_start"),
        get(lit(list(tracers)), "position").alias("source"),
        when(is_determined, col("contribution")).alias("contribution"),
        when(is_determined, try_divide("contribution", total)).alias("share"),
        "n_pollutants",
    )


def _fit_profiles(
    values: DataFrame, scales: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, int]:
    """Iterate until the profiles converge, and return them with the iteration count."""
    profiles, n_hours = start, values.count()
    if not n_hours:
        return start, 0
    penalty = _TRACER_REGULARIZATION * n_hours
    for iteration in range(1, _SAFETY_PASSES + 1):
        equations = _build_normal_equations(values, scales, profiles)
        gram = equations[..., :-1] + penalty * np.eye(len(start))
        target = equations[..., -1] + penalty * start.T
        previous = profiles
        profiles = _normalize_profiles(_solve_nnls(gram, target).T)
        if np.abs(profiles - previous).max() < _CONVERGENCE_TOLERANCE:
            return profiles, iteration
    raise NotConverged(
        f"the source profiles still change after {_SAFETY_PASSES} passes"
    )


def _build_normal_equations(
    values: DataFrame, scales: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    """Build the normal equations ``[gram | target]`` for each pollutant's profile coefficients."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            concentrations, is_observed = _scaled_concentrations(batch, scales)
            contributions = _solve_contributions(concentrations, is_observed, profiles)
            weights = (
                is_observed
                / np.maximum(concentrations.max(axis=1) / _FULL_WEIGHT_LEVEL, 1)[
                    :, None
                ]
                ** 2
            )
            gram = np.einsum("np,ni,nj->pij", weights, contributions, contributions)
            sums = np.dstack(
                [gram, (weights * concentrations).T @ contributions]
            ).ravel()
            yield pa.record_batch({"position": np.arange(sums.size), "part": sums})

    partial_sums = values.mapInArrow(
        compute_partial_sums, "position bigint, part double"
    )
    totals = sorted(partial_sums.groupBy("position").sum("part").collect())
    return np.array([total for _, total in totals]).reshape(
        len(_VALUE_COLUMNS), len(profiles), -1
    )


def _scaled_concentrations(
    batch: pa.RecordBatch, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    columns = [batch[name].to_numpy(zero_copy_only=False) for name in _VALUE_COLUMNS]
    concentrations = np.column_stack(columns) / scales
    return np.nan_to_num(concentrations), ~np.isnan(concentrations)


def _solve_contributions(
    concentrations: np.ndarray, is_observed: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    gram = np.tensordot(
        is_observed, np.einsum("ip,jp->pij", profiles, profiles), axes=1
    )
    return _solve_nnls(gram + 1e-9 * np.eye(len(profiles)), concentrations @ profiles.T)


def _solve_nnls(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve a batch of small non-negative least-squares systems by enumerating source subsets."""
    n_systems, n_sources = target.shape
    best = np.zeros((n_systems, n_sources))
    best_gain = np.zeros(n_systems)
    for subset_size in range(1, n_sources + 1):
        for subset in map(list, combinations(range(n_sources), subset_size)):
            candidate = np.zeros((n_systems, n_sources))
            sub_gram = gram[:, subset][..., subset]
            candidate[:, subset] = np.linalg.solve(sub_gram, target[:, subset, None])[
                ..., 0
            ]
            gain = np.where(
                (candidate >= 0).all(axis=1), (candidate * target).sum(axis=1), 0
            )
            improved = gain > best_gain
            best[improved], best_gain[improved] = candidate[improved], gain[improved]
    return best


def _normalize_profiles(profiles: np.ndarray) -> np.ndarray:
    return profiles / np.maximum(profiles.mean(axis=1, keepdims=True), 1e-12)
