"""Tests that each query with a reference SQL definition returns the same rows as that SQL."""

import pytest

from stationlake.definitions import definition, find_definition_files
from stationlake.registry import all_queries
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("name", find_definition_files())
def test_query_matches_sql_on_edge_cases(spark, awkward_tables, name):
    result_df = all_queries()[name](spark, awkward_tables)
    reference_sql = definition(name)
    rows = result_df.toArrow()
    assert rows.num_rows > 0
    assert_same_rows(rows, run_sql(reference_sql, awkward_tables))


@pytest.mark.parametrize("name", find_definition_files())
def test_query_matches_sql_and_avoids_slow_operators(spark, tiny_tables, capsys, name):
    result_df = all_queries()[name](spark, tiny_tables)
    assert_same_rows(result_df, run_sql(definition(name), tiny_tables))

    result_df.explain()
    plan = capsys.readouterr().out
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan
