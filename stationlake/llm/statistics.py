"""Text quality counts and ratios, implemented as Spark expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stationlake.llm.columns import (
    WORD_PATTERN,
    document_key,
    let,
    alias_columns,
    text_or_empty,
    split_into_words,
)
from stationlake.operators.layout import spread
from stationlake.storage.scratch import stored

REPEAT_WINDOW = 5

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": "A-Z",
    "n_digits": "0-9",
    "n_stops": ".",
    "n_shouts": "!?",
}


def text_statistics(text: Column) -> Column:
    """Return a struct of text counts, all 0 for a null or empty text.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words).
    - ``n_symbols``, ``n_capitals``, ``n_digits``, ``n_stops`` (``.``), ``n_shouts`` (``!?``).
    - ``n_lines``: lines containing a word. ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word 5-gram that occurs more than once in the text.
    """
    text = coalesce(text, lit(""))

    def compute_counts(bound: Column) -> Column:
        words = bound["words"]
        lines = bound["lines"]
        class_chars = bound["marks"]
        class_counts = {
            name: length(regexp_replace(class_chars, f"[^{characters}]+", ""))
            for name, characters in _CHARACTER_CLASSES.items()
        }
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": class_counts.pop("n_symbols"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_lines": size(lines),
            **class_counts,
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    bindings = {
        "words": split_into_words(text),
        "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        "marks": regexp_replace(
            text, f"[^{''.join(_CHARACTER_CLASSES.values())}]+", ""
        ),
    }
    return let(struct(*alias_columns(bindings)), compute_counts)


def compute_document_statistics(
    docs: DataFrame, extra_cols: Sequence[Column] = ()
) -> DataFrame:
    """Materialize each document's ``doc_id``, key and statistics, reading each text once."""
    texts = spread(docs.select("doc_id", text_or_empty(), *extra_cols))
    counts = inline(array(text_statistics(col("text"))))
    return stored(
        texts.select("*", *alias_columns(document_key()), counts).drop("text"),
        "statistics",
    )


def quality_features() -> dict[str, Column]:
    """Build interpretable, non-null features from :func:`compute_document_statistics` columns."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "words": col("n_words").cast("double"),
        "chars_per_word": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "stops_per_word": ratio("n_stops", "n_words"),
        "shouts_per_word": ratio("n_shouts", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, found by sorting and comparing neighbors.

    Most texts have no duplicates, so the sort is skipped when all n-gram hashes are distinct.
    """
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def ngram_at(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["words"].isin(
                *(get(ngrams, index + offset)["words"] for offset in (-1, 1))
            )

        return sort_array(F.filter(ngrams, is_duplicate).getField("start"))

    def count_covered_words(duplicate_starts: Column) -> Column:
        gaps = transform(
            duplicate_starts,
            lambda start, index: start - get(duplicate_starts, index - 1),
        )
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
        )

    def build_entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    distinct_hashes = array_distinct(
        transform(starts, lambda start: xxhash64(*ngram_at(start)))
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(distinct_hashes) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            let(
                let(sort_array(transform(starts, build_entry)), find_duplicate_starts),
                count_covered_words,
            )
        )
    )
