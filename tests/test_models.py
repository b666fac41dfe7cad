"""Test the models against brute-force references, synthetic ground truth and held-out data."""

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stationlake.errors import NotConverged
from stationlake.functions import clock
from stationlake.models import anomalies, factors, predictions, queries
from stationlake.models.calibration import fit_huber_regression
from stationlake.models.groups import station_correlations
from stationlake.models.neighbours import TARGET_RECALL, plan_cell_probes, similar_days
from stationlake.models.profiles import day_profile_clusters, day_profiles
from stationlake.parameters import POLLUTANTS, value_columns
from stationlake.sources.tables import Dataset
from stationlake.storage.scratch import write_checkpoint
from tests.build import collect_sorted
from tests.compare import assert_same_rows, view

STATION_HOUR_KEY = ["station", "hour_start"]


@cache
def hourly_means(tables):
    return view("hourly", tables).pivot(
        index=STATION_HOUR_KEY, columns="parameter", values="value"
    )


def shift_hours(series, hours):
    """Return each station's value `hours` hours later, aligned to the original index."""
    station, start = (series.index.get_level_values(name) for name in STATION_HOUR_KEY)
    shifted_index = pd.MultiIndex.from_arrays(
        [station, start + pd.Timedelta(hours=hours)]
    )
    return pd.Series(series.reindex(shifted_index).to_numpy(), series.index)


def to_hourly_pandas(df):
    return df.toArrow().to_pandas().set_index(STATION_HOUR_KEY).sort_index()


def filter_from_2025(pdf):
    return pdf[pdf.index.get_level_values("hour_start") >= "2025"]


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def read_metrics(spark, root):
    return spark.read.parquet(f"{root}/metrics").first()


def make_profiles_df(spark, days, values):
    columns = {
        "station": [f"S{i}" for i in range(len(days))],
        "day": pa.array(np.asarray(days, "datetime64[D]")),
        "profile": pa.array(list(values), pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def test_forecast_beats_previous_day_baseline(spark, small_tables, root):
    no2 = hourly_means(small_tables).NO2
    expected = filter_from_2025(
        pd.DataFrame({"observed": no2, "day_before": shift_hours(no2, -24)}).dropna()
    )
    actual = to_hourly_pandas(
        predictions.no2_forecast(Dataset(spark, small_tables).hourly(["NO2"]), root)
    )
    assert actual.index.equals(expected.index)
    np.testing.assert_allclose(actual[expected.columns], expected)

    errors = rmse(actual.predicted - actual.observed), rmse(
        actual.day_before - actual.observed
    )
    assert (actual.predicted >= 0).all()
    assert errors[0] <= 0.95 * errors[1]
    assert tuple(read_metrics(spark, root)) == pytest.approx(errors)


def test_forecast_has_no_leakage_from_last_24_hours(spark, small_tables, root):
    hourly = Dataset(spark, small_tables).hourly(["NO2"])
    original = predictions.no2_forecast(hourly, root)
    last_hour = clock.timestamp_ntz_literal(
        to_hourly_pandas(original).index.get_level_values("hour_start").max()
    )
    is_recent = clock.hour_start("hour") > last_hour - clock.hours(24)
    doubled = hourly.withColumn("no2", col("no2") * when(is_recent, 2).otherwise(1))
    perturbed = predictions.no2_forecast(doubled, root)
    assert_same_rows(
        perturbed.select(*STATION_HOUR_KEY, "predicted"),
        original.select(*STATION_HOUR_KEY, "predicted"),
    )


def test_weather_model_beats_station_mean_baseline(spark, small_tables, root):
    samples = hourly_means(small_tables).dropna(subset=["NO2", "VV", "TMP"])
    hourly = Dataset(spark, small_tables).hourly(["NO2", "VV", "TMP"])
    actual = to_hourly_pandas(predictions.weather_adjusted_no2(hourly, root))
    assert actual.index.equals(filter_from_2025(samples).index)

    train = samples.NO2.drop(actual.index)
    station_means = (
        train.groupby("station")
        .mean()
        .reindex(actual.index.get_level_values("station"))
    )
    baseline_rmse = rmse(
        station_means.fillna(train.mean()).to_numpy() - actual.observed
    )
    model_rmse = rmse(actual.expected - actual.observed)
    assert model_rmse <= 0.85 * baseline_rmse
    assert tuple(read_metrics(spark, root)) == pytest.approx(
        (model_rmse, baseline_rmse)
    )

    new_station = spark.sql(
        "SELECT 'new' AS station, timestamp_ntz'2026-01-05 08:00' AS hour_start, "
        "explode(array(0.5D, 6D)) AS vv, double(NULL) AS tmp"
    )
    calm, windy = PipelineModel.load(f"{root}/model").transform(new_station).collect()
    assert calm.prediction > windy.prediction


def test_imputation_beats_mean_baseline_without_holdout_leakage(
    spark, small_tables, root
):
    samples = hourly_means(small_tables).dropna(subset=["PM10"])
    is_holdout = samples.index.get_level_values("hour_start").day % 5 == 0
    result = queries.pm25_imputation(spark, small_tables)
    actual = to_hourly_pandas(result)
    assert actual.index.equals(samples[is_holdout | samples.PM25.isna()].index)
    assert np.isfinite(actual.estimate).all() and (actual.estimate >= 0).all()
    baseline_error = (samples.PM25[~is_holdout].mean() - actual.observed).abs().median()
    assert (actual.estimate - actual.observed).abs().median() <= 0.7 * baseline_error

    hourly = Dataset(spark, small_tables).hourly(["PM10", "PM25", "NO2", "VV", "HR"])
    factor = when(F.day(clock.epoch_hour_to_date("hour")) % 5 == 0, 9).otherwise(1)
    perturbed = predictions.pm25_imputation(
        hourly.withColumn("pm25", col("pm25") * factor), root
    )
    assert_same_rows(perturbed.drop("observed"), result.drop("observed"))


def test_warnings_rank_upcoming_exceedances_first(spark, small_tables, root):
    dataset = Dataset(spark, small_tables)
    limits = pd.Series(
        {code: limit.hourly for code, limit in dataset.limits.items()}
    ).dropna()
    means = hourly_means(small_tables)[limits.index].dropna(how="all")
    exceeds_limit = (means.round(9) > limits).any(axis=1).astype(float)
    future_exceedances = pd.concat(
        [shift_hours(exceeds_limit, hours) for hours in (1, 2, 3)], axis=1
    ).dropna()
    expected = filter_from_2025(future_exceedances.any(axis=1))

    hourly = dataset.hourly([*limits.index, "VV"])
    actual = to_hourly_pandas(
        predictions.exceedance_warning(hourly, dataset.limits, root)
    )
    assert actual.index.equals(expected.index)
    assert (actual.exceeded.to_numpy() == expected.to_numpy()).all()
    assert actual.probability.between(0, 1).all()
    n_positives = actual.exceeded.sum()
    n_negatives = (~actual.exceeded).sum()
    auc = (
        actual.probability.rank()[actual.exceeded].mean() - (n_positives + 1) / 2
    ) / n_negatives
    assert auc >= 0.8
    assert read_metrics(spark, root).area_under_roc == pytest.approx(auc, abs=0.005)


def test_holdout_values_do_not_leak_into_earlier_warnings_or_expected_no2(
    spark, small_tables, root
):
    dataset = Dataset(spark, small_tables)
    hourly = write_checkpoint(dataset.hourly([*POLLUTANTS, "VV", "TMP"]))
    hours = sorted({hour for (hour,) in collect_sorted(hourly, "hour")})
    cutoff_hour = hours[-30]
    tripled = col("no2") * when(col("hour") > cutoff_hour, 3).otherwise(1)

    def run_models(means):
        warnings = predictions.exceedance_warning(means, dataset.limits, root)
        earlier_warnings = warnings.where(
            clock.epoch_hour("hour_start") <= cutoff_hour
        ).drop("exceeded")
        return earlier_warnings, predictions.weather_adjusted_no2(means, root).drop(
            "observed"
        )

    for original, perturbed in zip(
        run_models(hourly), run_models(hourly.withColumn("no2", tripled))
    ):
        assert_same_rows(perturbed, original)


def test_models_handle_empty_training_data(spark, awkward_tables, root):
    dataset = Dataset(spark, awkward_tables)
    day_filter = clock.epoch_hour_to_date("hour") == "2025-06-30"
    hourly = dataset.hourly([*POLLUTANTS, "VV", "TMP", "HR"]).where(day_filter)
    for result in (
        predictions.weather_adjusted_no2(hourly, root),
        predictions.pm25_imputation(hourly, root),
        predictions.exceedance_warning(hourly, dataset.limits, root),
    ):
        predicted = to_hourly_pandas(result).iloc[:, -1]
        assert len(predicted) and (predicted >= 0).all()

    empty_df = hourly.where("hour < 0")
    assert predictions.no2_forecast(hourly, root).count() == 0
    assert predictions.exceedance_warning(empty_df, dataset.limits, root).count() == 0
    assert anomalies.anomaly_scores(hourly, root).count() == 0
    assert similar_days(day_profiles(empty_df)).count() == 0
    assert day_profile_clusters(day_profiles(empty_df), root).count() == 0
    assert factors.source_factors(empty_df, root).count() == 0


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_anomaly_scores_are_squared_mahalanobis_distances(spark, request, tables):
    tables = request.getfixturevalue(tables)
    scores = []
    for _, vectors in (
        hourly_means(tables)[list(anomalies.COMPONENTS)].dropna().groupby("station")
    ):
        if len(vectors) >= 48 and np.linalg.det(vectors.corr()) >= 1e-6:
            centred = vectors - vectors.mean()
            weighted = centred.to_numpy() @ np.linalg.inv(vectors.cov())
            scores.append((centred * weighted).sum(axis=1))
    expected = pd.concat(scores)
    actual = to_hourly_pandas(queries.anomaly_scores(spark, tables))
    assert actual.index.equals(expected.index)
    np.testing.assert_allclose(actual.score, expected, rtol=1e-9)
    assert (actual.unusual == (actual.score > 22.46)).all()


def test_anomaly_scores_skip_stations_with_constant_or_collinear_features(
    spark, awkward_tables, root
):
    hourly = Dataset(spark, awkward_tables).hourly(anomalies.COMPONENTS)
    hr = when(col("station") == "007", 50.0).otherwise(col("tmp") * 2 - col("vv"))
    assert anomalies.anomaly_scores(hourly.withColumn("hr", hr), root).count() == 0


def huber_loss(x, y, intercept, slope):
    error = np.abs(y - intercept - slope * x)
    delta = x.mean() / 10
    return np.where(error <= delta, error**2 / 2, delta * (error - delta / 2)).mean()


def loss_lower_bound(x, y, intercept, slope):
    """Return a dual lower bound on the Huber loss of any linear fit; tight near the optimum."""
    delta = x.mean() / 10
    design = np.column_stack([np.ones_like(x), x])
    dual = np.clip(y - intercept - slope * x, -delta, delta)
    dual -= design @ np.linalg.lstsq(design, dual)[0]
    dual /= max(1, np.abs(dual).max() / delta)
    return np.mean(dual * y - dual**2 / 2)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_calibration_minimises_huber_loss(spark, request, tables):
    tables = request.getfixturevalue(tables)
    sensors = view("network_hours", tables).groupby(["station", "parameter"])
    fits = queries.robust_calibration(spark, tables).collect()
    assert len(fits) == (sensors.size() >= 24).sum() > 0
    for fit in fits:
        points = sensors.get_group((fit.station, fit.parameter))
        loss_args = (
            points.network.to_numpy(),
            points.value.to_numpy(),
            fit.intercept,
            fit.slope,
        )
        assert fit.n_hours == len(points)
        assert fit.loss == pytest.approx(huber_loss(*loss_args))
        assert fit.loss <= 1.001 * loss_lower_bound(*loss_args) + 1e-12


def test_huber_regression_handles_outliers_and_constant_predictor():
    x = np.linspace(10, 50, 200)
    y = np.where(np.arange(200) % 20 == 0, 900, 2 + 1.5 * x)
    assert fit_huber_regression(x, y, 3.0)[:2] == pytest.approx((2, 1.5), abs=0.3)
    assert fit_huber_regression(
        np.full(30, 0.1), np.full(30, 7.0), 0.01
    ) == pytest.approx((7, 0, 0))


def assert_nearest_earlier_days(profiles):
    profiles_by_key = (
        profiles.toArrow().to_pandas().set_index(["station", "day"]).profile
    )
    vectors = np.stack(profiles_by_key)
    days = profiles_by_key.index.get_level_values("day").to_numpy()
    actual = similar_days(profiles, recall=1).toArrow().to_pandas().sort_values("rank")
    assert (actual.similar_day < actual.day).all()
    assert not actual.duplicated(
        ["station", "day", "similar_station", "similar_day"]
    ).any()
    query_vectors = np.stack(profiles_by_key.loc[list(zip(actual.station, actual.day))])
    neighbour_vectors = np.stack(
        profiles_by_key.loc[list(zip(actual.similar_station, actual.similar_day))]
    )
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(query_vectors - neighbour_vectors, axis=1)
    )

    distances = actual.groupby(["station", "day"]).distance.agg(list)
    for (station, day), vector in profiles_by_key.items():
        expected = np.sort(np.linalg.norm(vectors[days < day] - vector, axis=1))[:5]
        np.testing.assert_allclose(distances.get((station, day), []), expected)


def test_similar_days_match_brute_force_search(spark, small_tables):
    assert_nearest_earlier_days(
        day_profiles(Dataset(spark, small_tables).hourly(["NO2"]))
    )


def test_similar_days_with_many_identical_profiles_and_split_cells(spark, monkeypatch):
    monkeypatch.setattr("stationlake.models.neighbours._SEARCHES_PER_TASK", 50)
    rng = np.random.default_rng(5)
    values = rng.gamma(2, 10, (600, 24))
    values[::3] = 7.0
    assert_nearest_earlier_days(make_profiles_df(spark, np.arange(600) // 2, values))


def test_approximate_search_keeps_neighbour_count_and_high_recall(spark, small_tables):
    profiles = write_checkpoint(
        day_profiles(Dataset(spark, small_tables).hourly(["NO2"]))
    )
    exact, approximate = (
        similar_days(profiles, recall=recall)
        .toArrow()
        .to_pandas()
        .set_index(["station", "day"])
        for recall in (1, TARGET_RECALL)
    )
    assert sorted(approximate.index) == sorted(exact.index)
    kth_distance = exact.distance.groupby(exact.index.names).max()[approximate.index]
    assert (approximate.distance <= kth_distance + 1e-9).mean() >= 0.9


def test_candidate_pair_fraction_decreases_with_profile_count(spark):
    rng = np.random.default_rng(3)
    shapes = rng.gamma(2, 5, (5, 24))

    def compute_pair_fraction(n):
        values = rng.gamma(2, 1, (n, 5)) @ shapes + rng.normal(0, 3, (n, 24))
        probes, candidates = plan_cell_probes(
            make_profiles_df(spark, np.arange(n) // 2, values), 5, TARGET_RECALL
        )
        return (
            probes.select("cell").join(candidates.select("cell"), "cell").count() / n**2
        )

    assert compute_pair_fraction(16_000) < 0.5 * compute_pair_fraction(1000) < 0.2


def test_clustering_converges_and_is_deterministic(spark, small_tables, root):
    profiles = day_profiles(Dataset(spark, small_tables).hourly(["NO2"]))
    result = day_profile_clusters(profiles, root)
    actual = result.join(profiles, ["station", "day"]).toArrow().to_pandas()
    assert len(actual) == profiles.count()

    normalised = np.stack(actual.profile) / actual.day_mean.to_numpy()[:, None]
    np.testing.assert_allclose(normalised.mean(axis=1), 1)
    centroids = np.stack(
        [normalised[actual.cluster == cluster].mean(axis=0) for cluster in range(6)]
    )
    stored_centroids = (
        spark.read.parquet(f"{root}/centres").orderBy("cluster").collect()
    )
    np.testing.assert_allclose([row.centre for row in stored_centroids], centroids)
    distances = np.linalg.norm(normalised[:, None] - centroids, axis=2)
    np.testing.assert_allclose(actual.distance, distances[actual.index, actual.cluster])
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.98
    assert_same_rows(
        day_profile_clusters(profiles.repartition(3), f"{root}-again"), result
    )


@pytest.mark.parametrize("n_shapes", [1, 6])
def test_distinct_profile_shapes_get_separate_clusters(spark, root, n_shapes):
    peaks = [0] * 200 + list(range(n_shapes))
    values = [(1 + np.eye(24)[peak]) * 2 ** (day % 4) for day, peak in enumerate(peaks)]
    profiles = make_profiles_df(spark, range(len(peaks) + 1), [*values, np.zeros(24)])
    actual = day_profile_clusters(profiles, root).toArrow().to_pandas()
    assert (len(actual), actual.cluster.nunique()) == (len(peaks), n_shapes)
    np.testing.assert_allclose(actual.distance, 0, atol=1e-9)


def test_blockwise_correlation_matches_pandas(spark, awkward_tables):
    dataset = Dataset(spark, awkward_tables)
    station_ids = {row.station: row.station_id for row in dataset.stations.collect()}
    expected = (
        hourly_means(awkward_tables)
        .NO2.unstack("station")
        .rename(columns=station_ids)
        .corr()
    )
    correlations = station_correlations(dataset.hourly(["NO2"]), dataset.stations)
    pairs = correlations.where("n_hours > 24").collect()
    assert len(pairs) == 21
    for pair in pairs:
        assert pair.correlation == pytest.approx(
            expected.loc[pair.a, pair.b], abs=1e-12
        )


def test_recovers_synthetic_sources_despite_missing_values(spark, root):
    rng = np.random.default_rng(11)
    true_contributions = rng.gamma(1.5, 1, (3000, 3))
    true_profiles = np.array(
        [
            [4, 3, 30, 0, 1, 0.3, 20],
            [20, 7, 1, 0, 0.2, 0, 0],
            [1, 1, 0, 60, 2, 0.1, 400],
        ]
    )
    values = pd.DataFrame(
        true_contributions @ true_profiles * rng.normal(1, 0.03, (3000, 7)),
        columns=value_columns(POLLUTANTS),
    )
    held_out_pm25 = values.pm25[:1000].copy()
    values.loc[:999, "pm25"] = None
    hourly = spark.createDataFrame(
        pa.table(values.assign(station="A", hour=values.index))
    )

    actual = factors.source_factors(hourly, root).toArrow().to_pandas()
    np.testing.assert_allclose(actual.groupby("hour_start").share.sum(), 1)
    contributions = actual.pivot(
        index="hour_start", columns="source", values="contribution"
    )
    for i, source in enumerate(factors.TRACERS):
        assert np.corrcoef(contributions[source], true_contributions[:, i])[0, 1] > 0.95

    profiles = (
        spark.read.parquet(f"{root}/profiles").toArrow().to_pandas().set_index("source")
    )
    reconstructed_pm25 = (contributions @ profiles).pm25.to_numpy()[:1000]
    assert rmse(reconstructed_pm25 - held_out_pm25) < 0.3 * held_out_pm25.std()
    assert spark.read.parquet(f"{root}/fit").first().passes > 6


def test_hour_with_two_pollutants_has_null_shares(spark, root):
    values = {
        **dict.fromkeys(value_columns(POLLUTANTS), np.nan),
        "no2": 20.0,
        "o3": 30.0,
    }
    hourly = spark.createDataFrame(
        pa.table(pd.DataFrame([values]).assign(station="A", hour=0))
    )
    actual = collect_sorted(
        factors.source_factors(hourly, root), "source", "share", "n_pollutants"
    )
    assert actual == [(source, None, 2) for source in sorted(factors.TRACERS)]


def test_fit_raises_not_converged_at_iteration_limit(spark, tiny_tables, monkeypatch):
    monkeypatch.setattr(factors, "_SAFETY_PASSES", 3)
    monkeypatch.setattr(predictions, "SAFETY_PASSES", 3)
    for query in (queries.source_factors, queries.exceedance_warning):
        with pytest.raises(NotConverged):
            query(spark, tiny_tables)
