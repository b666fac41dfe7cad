"""Allow or block URLs by host and path rules, using a sort-merge range join.

Reversing the labels of ``example.org`` gives ``org.example.``. The host and all its subdomains
share that key prefix, so they form one contiguous interval in sort order. The same holds for path
prefixes. Neither side is broadcast, so there can be as many rules as URLs.
"""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    max_by,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    translate,
)

from stationlake.llm.columns import alias_columns, join_results
from stationlake.llm.ordering import compute_range_bounds, range_index
from stationlake.storage.scratch import stored, temporary_tables

RULE_SCHEMA = "verdict string, host string, path string"
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_BOUND_BYTES = 256


def url_parts(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``; both are empty for null or no ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": _ascii_lower(host), "path": path}


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule`` and its ``verdict``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path; a null
    rule path matches any path. Precedence is longest rule, then longest host, then ``block`` over
    ``allow``. If no rule matches, as for a null or malformed URL, ``rule`` is null and the verdict
    is ``default``. Rules without a host or verdict are ignored.
    """
    url_columns = url_parts(col("url"))
    reversed_host = _reversed_host(col("host"))
    path = col("path")
    with temporary_tables(pages.sparkSession) as materialize:
        rules = materialize(_deduplicate_rules(rules))
        urls = materialize(pages.select(*alias_columns(url_columns)).distinct())
        # Append the rest of the URL to each join key so a large site can span range partitions.
        host_matches = _prefix_join(
            urls, concat(reversed_host, lit("/"), path), rules.select("site")
        )
        path_matches = _prefix_join(
            materialize(host_matches),
            concat("prefix", lit("/"), path, lit("#"), "host"),
            rules.select("prefix"),
        )
        priority = struct(
            length("rule").alias("length"), length("site").alias("depth"), "rule"
        )
        best_matches = (
            path_matches.join(rules, "prefix")
            .groupBy("host", "path")
            .agg(max_by(struct("rule", "verdict"), priority).alias("winner"))
        )
        verdicts = stored(best_matches.select("host", "path", "winner.*"), "verdicts")
    joined = join_results(
        pages.withColumns(url_columns),
        verdicts,
        {name: col(name) for name in url_columns},
    )
    return joined.withColumn("verdict", coalesce("verdict", lit(default)))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _reversed_host(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    reversed_host = _reversed_host(host)
    is_valid = (
        host.rlike(r"\A[^/?#]+\z") & ~path.rlike("[?#]") & col("verdict").isNotNull()
    )
    prefix = concat(reversed_host, lit("/"), path)
    return (
        rules.filter(is_valid)
        .groupBy(
            concat(host, path).alias("rule"),
            reversed_host.alias("site"),
            prefix.alias("prefix"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )


def _prefix_join(urls: DataFrame, join_key: Column, prefixes: DataFrame) -> DataFrame:
    """Join each ``host`` and ``path`` to every prefix that its join key starts with.

    Keys are range-partitioned, and each prefix is replicated to every range its interval overlaps.
    The interval's exclusive upper bound is the prefix plus 0xFF, which never occurs in UTF-8.
    """
    join_key = join_key.cast("binary")
    bounds = compute_range_bounds(urls, join_key.substr(1, _BOUND_BYTES))
    keyed_urls = urls.withColumns(
        {"range": range_index(join_key, bounds), "key": join_key}
    ).drop("prefix")
    interval_start = col("key")
    overlapping_ranges = sequence(
        range_index(interval_start, bounds),
        range_index(concat(interval_start, lit(b"\xff")), bounds),
    )
    intervals = (
        prefixes.toDF("key")
        .distinct()
        .select(interval_start.cast("binary").alias("key"))
    )
    return (
        keyed_urls.unionByName(
            intervals.withColumn("range", explode(overlapping_ranges)), True
        )
        .repartition("range")
        .sortWithinPartitions("key", col("host").isNotNull())
        .mapInArrow(_match_sorted_prefixes, "host string, path string, prefix string")
    )


def _match_sorted_prefixes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match sorted keys to prefixes in one pass, using a stack of the active nested prefixes."""
    stack: list[bytes] = []
    for batch in batches:
        row_indices, matched_prefixes = [], []
        entries = zip(batch["key"].to_pylist(), batch["host"].is_null().to_pylist())
        for row, (key, is_prefix) in enumerate(entries):
            while stack and not key.startswith(stack[-1]):
                stack.pop()
            if not is_prefix:
                row_indices += [row] * len(stack)
                matched_prefixes += stack
            elif stack[-1:] != [key]:
                stack.append(key)
        matched_urls = batch.select(["host", "path"]).take(
            pa.array(row_indices, pa.int64())
        )
        yield matched_urls.append_column(
            "prefix", pa.array(matched_prefixes, pa.string())
        )
