"""Exact substring deduplication using a distributed sparse suffix array.

1. Split each text into stretches of about a third of ``min_bytes`` (see ``stretches``). Only
   their hashes are shuffled. A hash that occurs once cannot contain a duplicate and is dropped.
2. Join the remaining stretches to their bytes and bucket them by hash. Each bucket's suffixes are
   merge sorted using hash comparisons and verified byte by byte (see ``suffix_sort``).
3. Salt hot hashes across several buckets. Each bucket resolves its frequent windows and passes
   one copy of each distinct window to the next round, which uses a more selective hash.

The result is exact: hashes only select candidates, and equality is checked on the bytes.
"""

from functools import partial, reduce
from itertools import count
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    inline,
    length,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from stationlake.llm.columns import (
    KEY,
    document_key,
    let,
    alias_columns,
    unused_column_prefix,
    text_or_empty,
    join_results,
)
from stationlake.llm.hot_keys import salted_join
from stationlake.llm.stretches import (
    OUTCOME_SCHEMA,
    STRETCH_SCHEMA,
    count_anchor_offsets,
    find_stretches,
    match_stretches,
)
from stationlake.operators.layout import spread, repartition_by_key
from stationlake.storage.scratch import Materializer, stored, temporary_tables

MIN_BYTES = 400
BUCKET_SIZE = 2000
_BUCKET_REDUCTION_FACTOR = 17


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return the key and repeated UTF-8 byte ``spans`` of each document that has repeats.

    A byte is repeated if it lies in a substring of ``min_bytes`` that also occurs elsewhere, in the
    same document or another. All occurrences count, including overlapping ones, so every copy of a
    duplicate row is marked in full. Spans are maximal, sorted and exclusive of ``end``. Null, empty
    and short texts have no spans. ``bucket_size`` limits how many stretches are sorted together
    and does not affect the result.
    """
    if min_bytes < 1 or bucket_size < 2:
        raise ValueError("min_bytes must be at least 1 and bucket_size at least 2")
    texts = docs.select(
        *alias_columns(document_key()), text_or_empty().cast("binary").alias("text")
    )
    texts = texts.filter(length("text") >= min_bytes)
    with temporary_tables(docs.sparkSession) as materialize:
        extract_stretches = partial(find_stretches, window=min_bytes)
        stretches = materialize(
            spread(texts).mapInArrow(extract_stretches, STRETCH_SCHEMA)
        )
        candidates = _attach_stretch_bytes(
            _bucket_candidates(stretches, bucket_size), texts, min_bytes
        )
        windows = _find_repeated_windows(
            candidates, min_bytes, bucket_size, materialize
        )
        return stored(_merge_overlapping_spans(windows, min_bytes), "repeats")


def mark_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add ``spans`` from :func:`find_repeated_spans` and the remaining bytes as ``kept``.

    ``spans`` is an empty array for documents without repeats.
    """
    return (
        join_results(
            docs, find_repeated_spans(docs, min_bytes, bucket_size), document_key()
        )
        .withColumn("spans", coalesce("spans", array()))
        .withColumn(
            "kept",
            _text_outside_spans(col("spans"), whole_characters=False).cast("binary"),
        )
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from each document's ``text``.

    Characters partly covered by a span are removed whole, and ``n_chars`` is updated if present.
    Documents without repeats are unchanged. Documents whose entire text is removed are dropped.
    """
    temp_col = unused_column_prefix(docs, "spans")
    spans = find_repeated_spans(docs, min_bytes).withColumnRenamed("spans", temp_col)
    deduplicated_text = col(temp_col)
    updates = {"text": coalesce(deduplicated_text, "text")}
    if length_type := dict(docs.dtypes).get("n_chars"):
        updates["n_chars"] = coalesce(
            length(deduplicated_text).cast(length_type), "n_chars"
        )
    # Explode a single-element array so that filter pushdown does not evaluate the expression twice.
    return (
        join_results(docs, spans, document_key())
        .withColumn(
            temp_col,
            explode(array(_text_outside_spans(col(temp_col), whole_characters=True))),
        )
        .filter(~deduplicated_text.eqNullSafe(""))
        .withColumns(updates)
        .drop(temp_col)
    )


def _bucket_candidates(stretches: DataFrame, bucket_size: int) -> DataFrame:
    """Keep stretches with a repeated core hash, in buckets of up to about ``bucket_size`` rows."""
    repeated_cores = (
        stretches.groupBy("core")
        .agg(F.sum(when(col("echoes") > 0, 2).otherwise(1)).alias("copies"))
        .filter(col("copies") > 1)
        .select("core", F.ceil(col("copies") / bucket_size).alias("parts"))
    )
    salt = pmod(xxhash64(*KEY, "start"), "parts")
    return salted_join(stretches, repeated_cores, ["core"]).withColumns(
        {"bucket": xxhash64("core", salt), "partial": col("parts") > 1}
    )


def _attach_stretch_bytes(
    stretches: DataFrame, texts: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract each stretch's bytes from its document.

    At most two copies of a duplicate row are kept, which is enough to detect the repeat.
    """
    fields = ["start", "windows", "anchor", "echoes", "bucket", "partial"]
    stretches_by_doc = stretches.groupBy(*KEY).agg(
        collect_set(struct(*fields)).alias("stretches")
    )
    copy_number = row_number().over(Window.partitionBy(*KEY).orderBy(*KEY))
    stretch_bytes = col("text").substr(col("start") + 1, col("windows") + min_bytes - 1)
    return (
        texts.withColumn("copy", copy_number)
        .filter(col("copy") <= 2)
        .join(stretches_by_doc, list(KEY))
        .select(*KEY, "text", inline("stretches"))
        .withColumn("text", stretch_bytes)
    )


def _find_repeated_windows(
    candidates: DataFrame, min_bytes: int, bucket_size: int, materialize: Materializer
) -> DataFrame:
    """Match windows in rounds until no bucket is partial. Three rounds handle millions of copies."""
    matches = []
    width = count_anchor_offsets(min_bytes)
    for seed in count(1):
        width = ceil(width / _BUCKET_REDUCTION_FACTOR)
        match_buckets = partial(
            match_stretches, window=min_bytes, next_width=width, seed=seed
        )
        buckets = repartition_by_key(candidates, ["bucket"]).sortWithinPartitions(
            "bucket"
        )
        outcome = materialize(buckets.mapInArrow(match_buckets, OUTCOME_SCHEMA))
        matches.append(outcome.filter(col("text").isNull()))
        unresolved = outcome.filter(col("text").isNotNull())
        if unresolved.isEmpty():
            return reduce(DataFrame.union, matches)
        candidates = _bucket_candidates(unresolved, bucket_size)


def _merge_overlapping_spans(windows: DataFrame, min_bytes: int) -> DataFrame:
    """Merge each document's overlapping or adjacent runs of repeated windows into byte spans."""
    window_spec = Window.partitionBy(*KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.select(*KEY, "start", (col("start") + col("windows")).alias("end"))
        .withColumn("end", col("end") + min_bytes - 1)
        .withColumn("opens", col("start") > previous_max_end)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy(*KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _text_outside_spans(spans: Column, whole_characters: bool) -> Column:
    """Concatenate the text outside the spans into a string. Return null if ``spans`` is null."""

    def concat_gaps(bound: Column) -> Column:
        text, bound_spans = bound["text"], bound["spans"]

        def extract_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _nearest_char_boundary(text, start, 1)
                end = _nearest_char_boundary(text, end, -1)
            return text.substr(start + 1, end - start).cast("string")

        starts = array_prepend(bound_spans["end"], 0)
        ends = array_append(bound_spans["start"], bound["size"])
        return array_join(zip_with(starts, ends, extract_gap), "")

    text = text_or_empty().cast("binary")
    bindings = {"text": text, "size": length(text).cast("long"), "spans": spans}
    return let(struct(*alias_columns(bindings)), concat_gaps)


def _nearest_char_boundary(text: Column, offset: Column, step: int) -> Column:
    """Return the nearest offset in direction ``step`` that is not a UTF-8 continuation byte."""
    positions = [offset + step * distance for distance in range(4)]
    continuation_flags = (
        text.substr(pos + 1, lit(1)).between(b"\x80", b"\xbf") for pos in positions
    )
    return coalesce(
        *(when(~flag, pos) for flag, pos in zip(continuation_flags, positions)), offset
    )
