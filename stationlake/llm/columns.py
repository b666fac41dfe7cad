"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    get,
    lit,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY = ("key_id", "key_digest")
KEY_SCHEMA = "key_id long, key_digest long"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def split_into_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as text, modulo ``n_folds``, is ``fold``. False if null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``body`` with ``value`` computed once.

    Spark re-evaluates an expression inside a higher-order function for every element, and may
    inline a projected column there. Binding it to a lambda variable keeps the work linear. Avoid
    ``slice`` in such functions for the same reason: it copies its whole input.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def count_at_most(
    sorted_array: Column, value: Column, max_size: int = 2**31 - 1
) -> Column:
    """Count the elements <= ``value`` in an ascending array by binary search. Null yields 0."""
    steps = lit([1 << bit for bit in reversed(range(max_size.bit_length()))])

    def advance(acc: Column, step: Column) -> Column:
        return when(get(sorted_array, acc + step - 1) <= value, acc + step).otherwise(
            acc
        )

    return aggregate(steps, lit(0), advance)


def document_key(*extra_cols: Column) -> dict[str, Column]:
    """Build a non-null, two-column document join key that handles null and duplicate ids."""
    doc_id = col("doc_id").cast("long")
    return dict(
        zip(
            KEY,
            (coalesce(doc_id, lit(0)), xxhash64(doc_id, text_or_empty(), *extra_cols)),
        )
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def unused_column_prefix(df: DataFrame, prefix: str) -> str:
    """Return a prefix that no column name in ``df`` starts with."""
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix


def join_results(
    df: DataFrame, results: DataFrame, join_key: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``results`` to ``df``, evaluating ``join_key`` against ``df``.

    ``df`` may have columns of any name; only those sharing a name with an added one are replaced.
    """
    prefix = unused_column_prefix(df, "joined_")
    left_keys = {f"{prefix}own_{name}": value for name, value in join_key.items()}
    right_df = results.toDF(*(prefix + name for name in results.columns))
    conditions = [
        col(left) == col(prefix + name) for left, name in zip(left_keys, join_key)
    ]
    result_cols = {
        name: col(prefix + name) for name in results.columns if name not in join_key
    }
    # Use a sort-merge join: results grow with the corpus, and their compressed size is a poor
    # estimate of their size in memory.
    joined = df.withColumns(left_keys).join(right_df.hint("merge"), conditions, how)
    return joined.withColumns(result_cols).drop(*left_keys, *right_df.columns)
