"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from stationlake.definitions import prepend_views


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(query).to_arrow_table()


def view(name: str, data_dir: str) -> pd.DataFrame:
    """Return the rows of a view shared by the SQL definitions."""
    return run_sql(
        prepend_views(f"-- uses: {name}\nSELECT * FROM {name}"), data_dir
    ).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if not left.equals(right):
            assert left.is_null().equals(
                right.is_null()
            ), f"nulls differ in {field.name}"
            pd.testing.assert_series_equal(
                left.to_pandas(),
                right.to_pandas(),
                rtol=1e-9,
                atol=1e-9,
                obj=field.name,
            )
