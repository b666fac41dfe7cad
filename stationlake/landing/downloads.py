"""Store downloaded workbooks as raw bytes at ``year/month/FAMILY/slug.xlsx``.

Downloads are deduplicated per key using only names and sequence numbers. Content is fetched
afterwards, so the bytes of superseded downloads are never sorted or aggregated.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, length, when

from stationlake.functions import naming
from stationlake.functions.rules import first_matching_rule
from stationlake.landing.zone import meta_path, quarantine
from stationlake.operators.catalog import stations_with_valid_slugs, resolve_stations
from stationlake.operators.cleaning import get_latest_records
from stationlake.operators.layout import broadcast_if_small, spread
from stationlake.storage.objects import put_files, with_digests
from stationlake.storage.scratch import write_checkpoint
from stationlake.storage.tables import StoredTable, save

_REQUIRED_COLUMNS = ["station", "family", "date_from", "content"]


def filter_complete_downloads(downloads: DataFrame) -> DataFrame:
    """Return downloads with non-null content and key columns, without checking path safety."""
    return downloads.dropna(subset=_REQUIRED_COLUMNS)


def assign_landing_keys(downloads: DataFrame) -> DataFrame:
    """Drop incomplete downloads and add a ``landing_key`` column."""
    key = naming.landing_key("date_from", "family", "station")
    return filter_complete_downloads(downloads).withColumn("landing_key", key)


def validate_downloads(downloads: DataFrame) -> DataFrame:
    """Add each download's ``landing_key`` and rejection ``reason`` (null if valid)."""
    reason = first_matching_rule(
        {
            **{f"no_{name}": col(name).isNull() for name in _REQUIRED_COLUMNS},
            "bad_family": ~naming.is_family_name("family"),
            "unusable_slug": ~naming.has_valid_slug_length("slug"),
            "family_too_long": length("family") > naming.MAX_FILE_NAME_LENGTH,
        }
    )
    key = naming.build_key_from_slug("date_from", "family", "slug")
    with_slug = downloads.withColumn("slug", naming.station_slug("station"))
    return with_slug.withColumns({"landing_key": key, "reason": reason}).drop("slug")


def store_downloads(downloads: DataFrame, targets: DataFrame, root: str) -> None:
    """Write the content of each ``seq`` in the checkpointed ``targets`` to its ``landing_key``."""
    key_lookup = broadcast_if_small(targets.select("seq", "landing_key"))
    put_files(spread(downloads.select("seq", "content")).join(key_lookup, "seq"), root)


def get_download_index(spark: SparkSession, root: str) -> StoredTable:
    """Return the index of each key's current download and accepted count, shared by all jobs."""
    schema = "landing_key string, seq bigint, n_downloads bigint"
    return StoredTable(spark, meta_path(root, "downloads"), schema)


def upsert_latest_downloads(
    downloads: DataFrame,
    root: str,
    on_rejected: Callable[[DataFrame], object],
    delivery_id: str | None = None,
) -> DataFrame:
    """Upsert the latest valid download per key and return each key's current ``seq``.

    A newer stored download is never overwritten. Rejected downloads are passed to ``on_rejected``.
    With a ``delivery_id``, the input is an incremental batch that is added to the index counts
    exactly once. Otherwise it is a full history: counts are recomputed and files are restored.
    """
    is_valid = col("reason").isNull()
    rejected_content = when(~is_valid, col("content"))
    validated = write_checkpoint(
        validate_downloads(downloads).withColumn("content", rejected_content)
    )
    on_rejected(validated.filter(~is_valid))
    incoming = (
        validated.filter(is_valid)
        .groupBy("landing_key")
        .agg(F.max("seq").alias("seq"), count("*").alias("n_downloads"))
    )
    index = get_download_index(validated.sparkSession, root)
    index.recover()
    stored_seqs = index.read().select("landing_key", col("seq").alias("held"))
    incoming = write_checkpoint(incoming.join(stored_seqs, "landing_key", "left"))
    is_stale = col("seq") <= col("held") if delivery_id else col("seq") < col("held")
    store_downloads(downloads, incoming.filter(col("held").isNull() | ~is_stale), root)

    def merge_index(existing: DataFrame) -> DataFrame:
        n_downloads = (F.sum if delivery_id else F.max)("n_downloads").alias(
            "n_downloads"
        )
        grouped = existing.unionByName(incoming.drop("held")).groupBy("landing_key")
        return grouped.agg(F.max("seq").alias("seq"), n_downloads)

    index.update(merge_index, once=delivery_id)
    return incoming.select("landing_key", greatest("seq", "held").alias("seq"))


def raw_file_landing(downloads: DataFrame, root: str) -> DataFrame:
    """Store the latest download per key, then read back each file's size and digest."""
    on_rejected = partial(quarantine, root=root, name="downloads")
    return with_digests(upsert_latest_downloads(downloads, root, on_rejected), root)


def plan_migration(downloads: DataFrame, stations: DataFrame) -> DataFrame:
    """Map keys built from raw names to keys built from the catalog label and resolved family.

    If several old keys map to the same new key, the latest download takes precedence.
    """
    keyed_downloads = assign_landing_keys(downloads).select(
        col("landing_key").alias("old_key"), "seq", "station", "family", "date_from"
    )
    new_key = naming.build_key_from_slug(
        "date_from", naming.resolve_family("family"), "station_slug"
    )
    mapping = write_checkpoint(
        resolve_stations(
            write_checkpoint(get_latest_records(keyed_downloads, ["old_key"], ["seq"])),
            stations,
        )
        .join(stations_with_valid_slugs(stations), "station", "left")
        .select("old_key", "seq", new_key.alias("new_key"))
    )
    latest = mapping.groupBy("new_key").agg(F.max("seq").alias("latest_seq"))
    action = first_matching_rule(
        {
            "unresolved": col("new_key").isNull(),
            "superseded": col("seq") < col("latest_seq"),
            "kept": col("old_key") == col("new_key"),
        },
        otherwise="moved",
    )
    return mapping.join(latest, "new_key", "left").select(
        *mapping.columns, action.alias("action")
    )


def migrate_keys(downloads: DataFrame, stations: DataFrame, new_root: str) -> DataFrame:
    """Apply :func:`plan_migration` under a new root, then save and return the key mapping."""
    mapping = write_checkpoint(plan_migration(downloads, stations))
    to_migrate = mapping.filter(col("action").isin("kept", "moved"))
    store_downloads(
        downloads, to_migrate.withColumnRenamed("new_key", "landing_key"), new_root
    )
    return save(mapping, meta_path(new_root, "key_mapping"))
