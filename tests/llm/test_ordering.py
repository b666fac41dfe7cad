from itertools import accumulate

from pyspark.sql.functions import col, struct

from stationlake.llm.ordering import (
    compute_range_bounds,
    range_index,
    with_exclusive_running_total,
)


def test_range_partitioning_splits_ties_and_preserves_running_total(spark):
    df = spark.range(3000).selectExpr("if(id % 2 = 0, 1 / 3, id / 3000) AS time", "id")
    sort_key = struct("time", "id")
    bucketed = df.withColumn(
        "range", range_index(sort_key, compute_range_bounds(df, sort_key))
    )
    assert max(size for _, size in bucketed.groupBy("range").count().collect()) < 500

    sorted_rows = sorted(
        (row.time, row.id, row.before)
        for row in with_exclusive_running_total(
            bucketed, "before", col("id"), ["time", "id"]
        ).collect()
    )
    _, amounts, running_totals = zip(*sorted_rows)
    assert list(running_totals) == [0, *accumulate(amounts[:-1])]
