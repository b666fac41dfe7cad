"""Audits of the downloaded files. Contents are compared by digest and never shuffled."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    length,
    lit,
    max_by,
    min_by,
    sha2,
    shiftright,
    struct,
)

from stationlake.functions.clock import month_start
from stationlake.functions.naming import landing_key
from stationlake.functions.rules import first_matching_rule
from stationlake.landing.downloads import filter_complete_downloads, assign_landing_keys
from stationlake.plans.backfill import SUCCESS
from stationlake.storage.scratch import write_checkpoint

# Bits of ``seq`` collapsed by each of the first two aggregation passes, leaving 22 for the last.
_FOLD_BITS = 21


def landing_reconciliation(
    plan: DataFrame, task_runs: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Reconcile planned extracts, successful task runs and stored files by landing key."""
    sources = {
        "planned": plan,
        "succeeded": task_runs.filter(col("run_state") == SUCCESS),
        "stored": filter_complete_downloads(downloads),
    }
    month = month_start("date_from").alias("month_start")
    tagged_dfs = [
        df.select("station", "family", month, lit(name).alias("source"))
        for name, df in sources.items()
    ]
    planned, succeeded, stored = map(col, sources)
    status = first_matching_rule(
        {
            "unexpected": ~planned,
            "ok": succeeded & stored,
            "lost": succeeded,
            "unrecorded": stored,
        },
        otherwise="pending",
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .distinct()
        .withColumn("landing_key", landing_key("month_start", "family", "station"))
        .groupBy("landing_key")
        .agg(*(bool_or(col("source") == name).alias(name) for name in sources))
        .withColumn("status", status)
    )


def overwrite_audit(downloads: DataFrame) -> DataFrame:
    """Report overwritten keys, how often their content changed, and whether their dates shrank."""
    files = write_checkpoint(_with_content_digest(downloads))
    content_stats = files.groupBy("landing_key", "sha256").agg(
        count("*").alias("n"),
        F.min("date_from").alias("earliest"),
        F.max("date_to").alias("latest"),
        F.max(struct("seq", "date_from", "date_to")).alias("last"),
    )
    last = F.max("last")
    range_shrank = (F.min("earliest") < last["date_from"]) | (
        F.max("latest") > last["date_to"]
    )
    key_stats = content_stats.groupBy("landing_key").agg(
        F.sum("n").alias("n_downloads"),
        count("*").alias("n_contents"),
        last["seq"].alias("last_seq"),
        coalesce(range_shrank, lit(False)).alias("days_lost"),
    )
    return (
        key_stats.filter(col("n_downloads") > 1)
        .join(_count_changes(files), "landing_key")
        .select(
            "landing_key",
            "n_downloads",
            "n_contents",
            "n_changes",
            "last_seq",
            "days_lost",
        )
    )


def duplicate_downloads(downloads: DataFrame) -> DataFrame:
    """Find identical files under multiple keys: misfiled downloads, error pages or empty sheets."""
    per_key = (
        _with_content_digest(downloads)
        .groupBy("sha256", "n_bytes", "landing_key")
        .agg(count("*").alias("n"), F.min("seq").alias("seq"))
    )
    content_stats = per_key.groupBy("sha256", "n_bytes").agg(
        F.sum("n").alias("n_downloads"),
        count("*").alias("n_keys"),
        F.min("seq").alias("first_seq"),
        min_by("landing_key", "seq").alias("first_key"),
    )
    return content_stats.filter(col("n_keys") > 1)


def _with_content_digest(downloads: DataFrame) -> DataFrame:
    digest_cols = {
        "sha256": sha2("content", 256),
        "n_bytes": length("content").cast("bigint"),
    }
    return (
        assign_landing_keys(downloads)
        .withColumns(digest_cols)
        .drop("station", "family", "content")
    )


def _count_changes(files: DataFrame) -> DataFrame:
    """Count content changes between consecutive downloads of each key, in ``seq`` order.

    Each segment of downloads is summarized by its first digest, last digest and change count.
    Adjacent segments are merged over several passes, so no task sorts a hot key's full history.
    """
    segments = files.select(
        "landing_key",
        col("seq").alias("position"),
        col("sha256").alias("first"),
        col("sha256").alias("last"),
        lit(0).alias("n_changes"),
    )
    parent_block = shiftright("position", _FOLD_BITS)
    for block in (parent_block, parent_block, lit(0)):
        prev_digest = lag("last").over(
            Window.partitionBy("landing_key", "block").orderBy("position")
        )
        segments = (
            segments.withColumn("block", block)
            .withColumn("changed", col("first") != prev_digest)
            .groupBy("landing_key", "block")
            .agg(
                min_by("first", "position").alias("first"),
                max_by("last", "position").alias("last"),
                (F.sum("n_changes") + count_if("changed")).alias("n_changes"),
            )
            .withColumnRenamed("block", "position")
        )
    return segments.select("landing_key", "n_changes")
