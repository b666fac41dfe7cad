"""Tests that approximate aggregates and samples stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from stationlake.audits import queries as audits
from stationlake.quality import queries as quality
from stationlake.quality.sampling import review_sample
from stationlake.reports import queries as reports
from stationlake.reports.summaries import QUANTILES, approx_value_quantiles
from stationlake.sources.tables import Dataset
from tests.compare import assert_same_rows, view


@pytest.fixture(params=["small_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, tables):
    clean = view("clean", tables).query("is_pollutant")
    groups = clean.groupby(["station", clean.ts.dt.year, "parameter"]).value
    estimates = reports.approx_value_quantiles(spark, tables).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        values = (
            groups.get_group((row.station, row.year, row.parameter))
            .sort_values()
            .to_numpy()
        )
        assert row.n_values == len(values)
        assert row.p50 <= row.p90 <= row.p98
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.005 * len(values) + 1
            )


def test_approx_quantiles_stay_accurate_across_many_partitions(spark):
    n = 400_000
    shuffled_df = spark.range(0, n, numPartitions=40).selectExpr(
        "'A' AS station",
        "timestamp_ntz'2024-01-01' AS ts",
        f"double(id * 7919 % {n}) AS no2",
    )
    row = approx_value_quantiles(shuffled_df).first()
    assert all(
        abs(row[name] - quantile * n) <= 0.005 * n
        for name, quantile in QUANTILES.items()
    )


def test_reporting_minutes_are_within_five_percent(spark, tables):
    rows = Dataset(spark, tables).catalog_readings().toArrow().to_pandas()
    rows["minute"], month = rows.ts.dt.floor("min"), rows.received_at.dt.to_period("M")
    estimates = audits.approx_reporting_minutes(spark, tables).collect()
    assert len(estimates) == month.nunique()
    for row in estimates:
        row_month = pd.Period(row.month_start, "M")
        assert row.n_rows == (month == row_month).sum()
        masks = {
            "minutes_in_month": month == row_month,
            "minutes_so_far": month <= row_month,
        }
        for name, mask in masks.items():
            exact_count = len(rows[mask].drop_duplicates(["station", "minute"]))
            assert abs(row[name] - exact_count) <= max(2, 0.05 * exact_count)


def test_review_sample_is_stratified_weighted_and_unbiased(spark, small_tables):
    population = view("transmissions", small_tables).sort_values(["ts", "reading_id"])
    strata = population.groupby(["station", population.ts.dt.to_period("M")])
    population["n"] = strata.reading_id.transform("size")
    population["position"] = (strata.cumcount() + 0.5) / population.n

    sample = quality.review_sample(spark, small_tables).toArrow().to_pandas()
    joined = sample.merge(
        population, on=["station", "reading_id", "ts"], validate="one_to_one"
    )
    assert len(joined) == len(sample) == strata.size().clip(upper=20).sum()
    np.testing.assert_allclose(joined.weight, joined.n / joined.n.clip(upper=20))
    for _, stratum in joined.groupby(["station", "month_start"]):
        assert sorted(stratum.draw) == list(range(1, min(20, stratum.n.iloc[0]) + 1))
    assert 0.45 <= joined.position[joined.n > 20].mean() <= 0.55


def test_review_sample_ignores_row_order_and_duplicates(spark, awkward_tables):
    readings = Dataset(spark, awkward_tables).catalog_readings()
    shuffled_df = (
        readings.union(readings).repartition(5).sortWithinPartitions(desc("ts"))
    )
    assert_same_rows(review_sample(shuffled_df), review_sample(readings))
