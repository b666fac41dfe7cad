"""The course of nitrogen dioxide over a day, and its typical shapes."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from stationlake.functions.clock import epoch_hour_to_date
from stationlake.storage.scratch import write_checkpoint
from stationlake.storage.tables import save

HOURS = 24

_PROFILES_PER_TASK = 50_000
_SEEDS = range(10)


def day_profiles(hourly: DataFrame) -> DataFrame:
    """Each station-day that has all 24 hourly NO2 means, as a ``profile`` in hour order."""
    in_order = sort_array(collect_list(struct("hour", "no2")))["no2"]
    return (
        hourly.filter(col("no2").isNotNull())
        .groupBy("station", epoch_hour_to_date("hour").alias("day"))
        .agg(in_order.alias("profile"))
        .filter(F.size("profile") == HOURS)
    )


def day_profile_clusters(
    profiles: DataFrame, root: str, n_clusters: int = 6
) -> DataFrame:
    """Sort station-days by k-means into typical shapes: profiles divided by their own mean.

    The clusters' centres are stored in ``root/centres``, and ``distance`` is to a day's own centre.
    """
    total = aggregate("profile", lit(0.0), lambda so_far, value: so_far + value)
    days = write_checkpoint(
        profiles.withColumn("day_mean", total / HOURS)
        .filter(col("day_mean") > 0)
        .withColumn(
            "shape", transform("profile", lambda value: value / col("day_mean"))
        )
        .drop("profile")
    )
    members = _assign_clusters(days, n_clusters)
    centre = array(*(avg(col("shape")[hour]) for hour in range(HOURS))).alias("centre")
    clusters = members.groupBy("cluster").agg(count("*").alias("n_days"), centre)
    centres = save(clusters, f"{root}/centres")

    squares = zip_with("shape", "centre", lambda own, typical: (own - typical) ** 2)
    distance = sqrt(
        aggregate(squares, lit(0.0), lambda so_far, square: so_far + square)
    )
    return members.join(centres, "cluster").select(
        "station", "day", "day_mean", "cluster", distance.alias("distance")
    )


def _assign_clusters(days: DataFrame, n_clusters: int) -> DataFrame:
    """Run k-means to convergence, starting afresh in the rare case that a cluster ends up empty."""
    n_shapes = days.select("shape").distinct().count()
    if n_shapes < 2:
        return days.withColumn("cluster", lit(0))
    # Equal shapes become one weighted point. Their layout depends on the data alone, so the
    # seeded start, and with it the grouping, is the same on every run and cluster.
    shapes = days.groupBy("shape").count()
    placed = shapes.repartition(math.ceil(n_shapes / _PROFILES_PER_TASK), "shape")
    features = array_to_vector(col("shape"))
    points = write_checkpoint(placed.sortWithinPartitions("shape")).withColumn(
        "features", features
    )

    wanted = min(n_clusters, n_shapes)
    kmeans = KMeans(k=wanted, maxIter=200, weightCol="count", predictionCol="cluster")
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).setInitSteps(2 + seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == wanted:
            break
    return model.transform(days.withColumn("features", features))
