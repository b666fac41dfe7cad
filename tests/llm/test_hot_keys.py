import pytest
from pyspark.sql.functions import spark_partition_id

from stationlake.llm.hot_keys import salted_join
from stationlake.session import settings
from tests.llm.corpus import sorted_tuples

ROWS = 6000
KEYS = ["host", "path"]


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed data: a third on one key, about 10% null hosts, and a conflicting `salt` column."""
    host_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 500) END AS host"
    return spark.range(ROWS).selectExpr(
        host_expr, "id % 3 AS path", "id AS salt", "1 AS `a.b`"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(rows, how):
    key_counts = rows.groupBy(KEYS).count().filter("path < 2")
    salted = salted_join(rows, key_counts, KEYS, how)
    unsalted = rows.join(key_counts, KEYS, how)
    assert salted.columns == unsalted.columns
    assert sorted_tuples(salted.collect()) == sorted_tuples(unsalted.collect())


def test_salted_join_spreads_hot_key_across_partitions(spark, rows):
    def max_partition_fraction(joined):
        partition_sizes = (
            joined.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        return max(size for _, size in partition_sizes.collect()) / ROWS

    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    key_counts = rows.groupBy(KEYS).count()
    with settings(spark, shuffle_join_conf):
        assert max_partition_fraction(rows.join(key_counts, KEYS)) >= 1 / 3
        assert max_partition_fraction(salted_join(rows, key_counts, KEYS)) < 1 / 12


def test_empty_input(rows):
    assert salted_join(rows.limit(0), rows.groupBy(KEYS).count(), KEYS).collect() == []
