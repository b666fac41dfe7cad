"""Group stations with correlated nitrogen dioxide readings."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, sqrt, stack, when

from stationlake.functions.rules import MIN_SPREAD, comparable
from stationlake.operators.components import connected_components
from stationlake.session import register_module_by_value
from stationlake.storage.scratch import write_checkpoint

register_module_by_value(__name__)

MIN_SHARED_HOURS = 24
MIN_CORRELATION = 0.92

_HOURS_PER_BLOCK = 1024
_MOMENTS_SCHEMA = (
    "a bigint, b bigint, n bigint, products double, "
    "mean_a double, squares_a double, min_a double, max_a double, "
    "mean_b double, squares_b double, min_b double, max_b double"
)


def similar_station_groups(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Group stations into connected components by strong NO2 correlation. Every station gets a row."""
    correlated_pairs = station_correlations(hourly, stations).where(
        (col("n_hours") >= MIN_SHARED_HOURS)
        & (comparable("correlation") >= MIN_CORRELATION)
    )
    edges = write_checkpoint(
        correlated_pairs.select(
            stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
        )
    )
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(count("*").alias("group_size"))
    degrees = edges.groupBy("node").agg(count("*").alias("n_links"))
    node_stats = components.join(sizes, "component").join(degrees, "node")
    return stations.join(node_stats, col("node") == col("station_id"), "left").select(
        "station",
        coalesce("component", "station_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def station_correlations(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the NO2 correlation of station ids ``a`` < ``b`` over their shared hours.

    The correlation is null unless both series vary. To avoid a self-join on hour, each block of
    about six weeks is pivoted into a matrix whose centred moments are computed in one task. Spark
    then merges the per-block moments.
    """
    block_moments = (
        hourly.where(col("no2").isNotNull())
        .join(stations, "station")
        .select("station_id", "hour", "no2")
        .withColumn("block", floor(col("hour") / _HOURS_PER_BLOCK))
        .groupBy("block")
        .applyInPandas(_compute_block_moments, _MOMENTS_SCHEMA)
    )
    n = col("n")
    pair_window = Window.partitionBy("a", "b")

    def compute_mean_offset(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    def merge_moments(moment: str, left: str, right: str) -> Column:
        return F.sum(col(moment) + n * col(f"offset_{left}") * col(f"offset_{right}"))

    def varies(side: str) -> Column:
        return F.max(f"max_{side}") - F.min(f"min_{side}") >= MIN_SPREAD

    denominator = sqrt(
        merge_moments("squares_a", "a", "a") * merge_moments("squares_b", "b", "b")
    )
    correlation = when(
        varies("a") & varies("b"), merge_moments("products", "a", "b") / denominator
    )
    return (
        block_moments.withColumns(
            {f"offset_{side}": compute_mean_offset(side) for side in "ab"}
        )
        .groupBy("a", "b")
        .agg(F.sum(n).alias("n_hours"), correlation.alias("correlation"))
    )


def _compute_block_moments(block: pd.DataFrame) -> pd.DataFrame:
    pivoted = block.pivot(index="hour", columns="station_id", values="no2").sort_index(
        axis=1
    )
    station_ids = pivoted.columns.to_numpy()
    values = pivoted.to_numpy()
    moments = []
    for i in range(len(station_ids)):
        pair_series = np.broadcast_arrays(values[:, [i]], values[:, i + 1 :])
        both_observed = ~np.isnan(pair_series[0] + pair_series[1])
        n = both_observed.sum(axis=0)
        stats = {"a": station_ids[i], "b": station_ids[i + 1 :], "n": n}
        centred = []
        for side, series in zip("ab", pair_series):
            stats[f"mean_{side}"] = series.sum(
                axis=0, where=both_observed
            ) / np.maximum(n, 1)
            centred.append(np.where(both_observed, series - stats[f"mean_{side}"], 0))
            stats[f"squares_{side}"] = (centred[-1] ** 2).sum(axis=0)
            stats[f"min_{side}"] = series.min(
                axis=0, where=both_observed, initial=np.inf
            )
            stats[f"max_{side}"] = series.max(
                axis=0, where=both_observed, initial=-np.inf
            )
        moments.append(
            pd.DataFrame({**stats, "products": (centred[0] * centred[1]).sum(axis=0)})
        )
    pairs = pd.concat(moments)
    return pairs[pairs["n"] > 0]
