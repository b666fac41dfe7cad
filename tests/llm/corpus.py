"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (903, "ÉCOLE Straße\u00a0日本語 😀 <|endoftext|> it's"),
    (904, "the same row twice"),
    (904, "the same row twice"),
    (905, "one id"),
    (905, "with two texts"),
    (None, "no id at all"),
    (None, None),
]
_CONFLICTING_COLUMNS = (
    "row",
    "key_id",
    "range",
    "spans",
    "copies",
    "position",
    "joined_key_id",
    "a.b",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int) -> str:
    """Generate reproducible sentences of synthetic words."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "ru",
        "sha",
        "té",
        "vo",
        "an",
        "is",
        "dor",
        "ble",
    ]

    def generate_word() -> str:
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    return "".join(
        generate_word() + rng.choices([" ", ". ", ".\n"], [30, 3, 1])[0]
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows. `clashing` adds conflicting columns."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    docs = spark.createDataFrame(
        rows_with_source, "doc_id long, text string, source string"
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    return (
        docs.withColumns({name: lit("mine") for name in _CONFLICTING_COLUMNS})
        if clashing
        else docs
    )


def sorted_tuples(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
