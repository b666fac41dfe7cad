"""Reshaping between wide format (one column per parameter) and long format (one row per parameter).

Per-parameter expressions are SQL templates with ``{0}`` as the placeholder for the value column.
One parsed expression is much faster to plan than hundreds of Column calls.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stationlake.parameters import CODES, value_columns

Template = str | Callable[[str], str]


def get_value_columns(wide_df: DataFrame) -> list[str]:
    """Return the names of the value columns present in the DataFrame."""
    available_cols = set(wide_df.columns)
    return [name for name in value_columns() if name in available_cols]


def render_value_expressions(wide_df: DataFrame, *templates: str) -> list[str]:
    """Render the SQL templates for every value column in the DataFrame."""
    return [
        template.format(name)
        for name in get_value_columns(wide_df)
        for template in templates
    ]


def unpivot_parameters(
    wide_df: DataFrame, keys: Sequence[str], **extra_cols: str
) -> DataFrame:
    """Unpivot to one row of ``keys``, ``parameter`` and ``value`` per non-null value.

    ``extra_cols`` are unpivoted alongside the values: ``network="{0}_median"`` puts ``no2_median``
    into the ``network`` column of the NO2 rows. Unlike ``unpivot``, this preserves the input's
    partitioning, so a downstream window or aggregation may avoid a shuffle.
    """
    templates = {"parameter": "upper('{0}')", "value": "{0}", **extra_cols}
    value_cols = get_value_columns(wide_df)
    stack_args = ", ".join(render_value_expressions(wide_df, *templates.values()))
    stack_sql = f"stack({len(value_cols)}, {stack_args}) AS ({', '.join(templates)})"
    return wide_df.selectExpr(*keys, stack_sql).filter("value IS NOT NULL")


def summarize_parameters(
    wide_df: DataFrame, keys: Sequence[str], **aggregates: Template
) -> DataFrame:
    """Aggregate every value column by ``keys``, returning one row per group and ``parameter``.

    Aggregating before unpivoting needs one group lookup per reading instead of one per value.
    """

    def build_summary_sql(column: str) -> str:
        fields = (
            f"{template(column) if callable(template) else template.format(column)} AS {name}"
            for name, template in aggregates.items()
        )
        return f"struct('{column.upper()}' AS parameter, {', '.join(fields)})"

    summaries = expr(
        f"array({', '.join(map(build_summary_sql, get_value_columns(wide_df)))}) AS summaries"
    )
    return wide_df.groupBy(*keys).agg(summaries).selectExpr(*keys, "inline(summaries)")


def pivot_parameters(
    long_df: DataFrame, keys: Sequence[str], codes: Sequence[str] = CODES
) -> DataFrame:
    """Pivot to one row per group with a column per code. Duplicates are collapsed with ``max``."""
    pivot_exprs = (
        f"max(value) FILTER (WHERE parameter = '{code}') AS {code.lower()}"
        for code in codes
    )
    return long_df.groupBy(*keys).agg(*map(expr, pivot_exprs))
