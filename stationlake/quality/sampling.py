"""Stratified sampling of readings for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number, xxhash64

from stationlake.functions.clock import month_start


def review_sample(readings: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Draw a uniform sample of up to ``size`` readings per station and month.

    Rows are ranked by a hash of the ID, so reruns, row order and duplicates do not affect the
    sample. ``weight`` is the number of readings that each sampled row represents. Spark limits
    each task's rows to ``size`` per stratum before shuffling them.
    """
    stratum = ["station", "month_start"]
    population = readings.select(
        "station", month_start("ts").alias("month_start"), "reading_id", "ts"
    ).distinct()
    id_hash = xxhash64(lit(seed), "reading_id")
    window = Window.partitionBy(stratum).orderBy(id_hash, "reading_id")
    sample = population.withColumn("draw", row_number().over(window)).filter(
        col("draw") <= size
    )
    n = count("*")
    weights = population.groupBy(stratum).agg((n / least(n, lit(size))).alias("weight"))
    return sample.join(weights, stratum).select(
        *stratum, "draw", "reading_id", "ts", "weight"
    )
