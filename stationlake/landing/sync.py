"""Sync landed workbooks to an object store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationlake.errors import VerificationFailed
from stationlake.functions.rules import first_matching_rule
from stationlake.landing.zone import meta_path
from stationlake.storage.buckets import Bucket
from stationlake.storage.objects import copy_files, list_keys, with_summary
from stationlake.storage.scratch import write_checkpoint
from stationlake.storage.tables import save


def sync_store(spark: SparkSession, source: str, store: str | Bucket) -> DataFrame:
    """Copy new and changed files under ``source`` to a target directory or bucket.

    Nothing is deleted. Copied files are read back and verified against the source. Returns a report
    of each file's ``action``, size and digest, also saved in the target as ``_meta/sync``.
    """
    target = store.mount(spark) if isinstance(store, Bucket) else store
    with_target_summary = partial(with_summary, root=target, name="stored")
    in_sync = col("stored").eqNullSafe(col("original"))
    action = first_matching_rule(
        {"added": col("stored").isNull(), "unchanged": in_sync}, otherwise="replaced"
    )
    # Checkpoint the plan before copying so that task retries cannot change the reported actions.
    source_files = with_summary(list_keys(spark, source), source, "original")
    plan = write_checkpoint(
        with_target_summary(source_files).withColumn("action", action)
    )

    copy_files(plan.filter(~in_sync), source, target)
    copied = write_checkpoint(with_target_summary(plan.filter(~in_sync).drop("stored")))
    if mismatch := copied.filter(~in_sync).first():
        raise VerificationFailed(
            f"{mismatch.landing_key} did not arrive as it was sent"
        )
    report = plan.filter(in_sync).unionByName(copied)
    report = report.select("landing_key", "action", "stored.n_bytes", "stored.md5")
    return save(report, meta_path(target, "sync"))
