"""Test the skew-resistant operators that distribute large groups across tasks."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import ceil, col, count, lit

from stationlake.audits.history import value_history
from stationlake.audits.names import station_suggestions
from stationlake.definitions import definition
from stationlake.operators.components import connected_components
from stationlake.operators.layout import broadcast_if_small
from stationlake.operators.sequences import (
    bracket,
    merge_spans,
    values_at_ranks,
    with_positions,
)
from stationlake.session import settings
from stationlake.sources.tables import Dataset
from tests.build import catalog, collect_sorted, table
from tests.compare import assert_same_rows, run_sql


def test_broadcasts_only_within_size_threshold(spark, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for max_bytes, expected in (
            (10_000, "BroadcastHashJoin"),
            (100, "SortMergeJoin"),
        ):
            spark.range(1000).join(
                broadcast_if_small(spark.range(100), max_bytes), "id"
            ).explain()
            assert expected in capsys.readouterr().out
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"


def test_merges_nested_and_adjacent_spans(spark):
    spans = pa.table(
        {"key": [0] * 5, "start": [0, 0, 5, 101, 104], "end": [100, 1, 6, 102, 104]}
    )
    merged = merge_spans(spark.createDataFrame(spans), ["key"], lit(1), n=count("*"))
    assert collect_sorted(merged, "start", "end", "n") == [(0, 102, 4), (104, 104, 1)]


@pytest.mark.parametrize("percent", [50, 99])
def test_quantiles_are_exact_for_groups_much_larger_than_sketch(spark, percent):
    rng = random.Random(percent)
    groups = {
        "distinct": [rng.randrange(10**12) for _ in range(200_000)],
        "mostly equal": [
            rng.choice([5, 5, 5, rng.randrange(10)]) for _ in range(50_000)
        ],
        "single": [7],
        "pair": [2, 1],
    }
    rows = [{"key": key, "x": x} for key, values in groups.items() for x in values]
    df = spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(5)
    group_stats = df.groupBy("key").agg(
        count("x").alias("n"), bracket("x", percent / 100).alias("bracket")
    )
    rank = ceil(col("n") * percent / 100)
    actual = values_at_ranks(df, group_stats, ["key"], "x", count("*"), quantile=rank)
    expected = {
        key: sorted(xs)[(len(xs) * percent + 99) // 100 - 1]
        for key, xs in groups.items()
    }
    assert dict(collect_sorted(actual, "key", "quantile")) == expected


def test_positions_are_contiguous_across_partitions(spark):
    df = spark.range(3000).selectExpr("least(id % 10, 2) AS key", "id * 7 % 1000 AS x")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = collect_sorted(with_positions(df, ["key"], ["x"]))
    assert [(key, x) for key, x, _ in numbered_rows] == collect_sorted(df)
    assert [position for *_, position in numbered_rows] == [
        *range(300),
        *range(300),
        *range(2400),
    ]


def test_each_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(1).sample(range(1000), 200)
    chains = (nodes[:150], nodes[150:])
    edges = [
        {"node": src, "neighbour": dst}
        for chain in chains
        for pair in zip(chain, chain[1:])
        for src, dst in (pair, pair[::-1])
    ]
    components = connected_components(
        spark.createDataFrame(pa.Table.from_pylist(edges))
    )
    assert dict(collect_sorted(components)) == {
        node: min(chain) for chain in chains for node in chain
    }


def test_value_history_matches_reference_sql_for_skewed_keys(spark, awkward_tables):
    dataset = Dataset(spark, awkward_tables)
    history = value_history(
        dataset.readings, dataset.table("corrections"), max_events_per_sort=2
    )
    assert_same_rows(history, run_sql(definition("value_history"), awkward_tables))


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_find_nearest_label_within_three_edits(spark):
    rng = random.Random(3)
    words = list(
        {"".join(rng.choices("abc", k=rng.randint(1, 12))): 0 for _ in range(900)}
    )
    labels, texts = words[:25], words[25:]
    requests = table(spark, "requests", [{"station": text} for text in texts])
    suggestions = station_suggestions(requests, catalog(spark, *labels))

    def find_best_match(text):
        label = min(labels, key=lambda candidate: edit_distance(text, candidate))
        distance = edit_distance(text, label)
        return (text, label, distance) if distance <= 3 else (text, None, None)

    assert collect_sorted(suggestions, "station_text", "station", "distance") == sorted(
        map(find_best_match, texts)
    )
