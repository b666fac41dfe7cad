"""Reconcile landed data with its source and reload only the extracts that differ."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, greatest, lit, pmod, xxhash64

from stationlake.landing.zone import LandingZone, meta_path
from stationlake.operators.extraction import (
    PARTITION_COLUMNS,
    match_readings,
    explode_values,
)
from stationlake.operators.layout import scaled_shuffle_partitions, broadcast_if_small
from stationlake.parameters import FAMILIES, POLLUTANT_FAMILY, POLLUTANTS, WEATHER
from stationlake.plans.backfill import FULL_SCHEDULE, Schedule, planned_extracts
from stationlake.storage.scratch import write_checkpoint
from stationlake.storage.tables import save

_COMPARISON_COLUMNS = ("reading_id", "station", "ts", "parameter", "value")
_EXTRACT_KEY = ["station", "family", "month_start"]
_BUCKET_KEY = [*PARTITION_COLUMNS, "slice"]
_BUCKETS_PER_PARTITION = 64


def find_mismatched_extracts(
    zone: LandingZone, readings: DataFrame, extracts: DataFrame
) -> DataFrame:
    """Return the checkpointed extracts whose rows differ, with ``n_missing`` and ``n_surplus``.

    Rows are compared as multisets, so a modified row counts as both missing and surplus. Each
    reading is first aggregated to a row count and a checksum, which detects missing, unexpected and
    duplicate readings. Only hash buckets with a modified reading are shuffled for a row-level diff.
    """
    spark = readings.sparkSession
    partition_cols = list(PARTITION_COLUMNS)
    with scaled_shuffle_partitions(
        spark, max(len(FAMILIES) * readings.count(), zone.size(extracts))
    ):
        source_and_target = match_readings(readings, extracts), zone.read_extracts(
            extracts
        )
        bucket_stats = write_checkpoint(_compare_readings(*source_and_target))

    altered = bucket_stats.filter("altered")
    differences = bucket_stats.filter("NOT altered")
    n_rows = altered.agg(F.sum("n_rows")).first()[0] or 0
    if n_rows:
        candidates = write_checkpoint(
            extracts.join(altered, partition_cols, "left_semi")
        )
        expected = explode_values(match_readings(readings, candidates))
        rows = _union_with_sign(expected, zone.read_extracts(candidates)).withColumn(
            "slice", _hash_bucket()
        )
        rows = rows.join(
            broadcast_if_small(altered.select(_BUCKET_KEY)), _BUCKET_KEY, "left_semi"
        )
        differences = differences.unionByName(
            _compare_values(rows), allowMissingColumns=True
        )

    totals = (F.sum(name).alias(name) for name in ("n_missing", "n_surplus"))
    mismatches = (
        differences.groupBy(partition_cols)
        .agg(*totals)
        .filter("n_missing + n_surplus > 0")
    )
    with scaled_shuffle_partitions(spark, n_rows):
        return write_checkpoint(extracts.join(mismatches, partition_cols))


def _hash_bucket() -> Column:
    return pmod(xxhash64("reading_id"), lit(_BUCKETS_PER_PARTITION))


def _union_with_sign(expected: DataFrame, stored: DataFrame) -> DataFrame:
    return expected.withColumn("sign", lit(-1)).unionByName(
        stored.withColumn("sign", lit(1))
    )


def _value_hash_sql(parameter: str, value: str) -> str:
    # Truncated hashes rarely overflow when summed. If they do, the reading is compared row by row.
    reading_hash = "xxhash64(reading_id, station, ts)"
    return f"shiftright(xxhash64({reading_hash}, {parameter}, {value}, {value} IS NULL), 8)"


def _compare_readings(matched: DataFrame, landed: DataFrame) -> DataFrame:
    """Return ``n_missing`` and ``n_surplus`` per hash bucket, valid unless it is ``altered``."""
    reading_key = (*PARTITION_COLUMNS, "reading_id")
    pollutant_sql, weather_sql = (
        " + ".join(
            _value_hash_sql(repr(code), f"get(values, {i})")
            for i, code in enumerate(codes)
        )
        for codes in (POLLUTANTS, WEATHER)
    )
    digest_sql = f"if(family = '{POLLUTANT_FAMILY}', {pollutant_sql}, {weather_sql})"
    expected = matched.selectExpr(
        *reading_key, "size(values) AS n", f"{digest_sql} AS digest"
    )
    stored = landed.selectExpr(
        *reading_key, "1 AS n", f"{_value_hash_sql('parameter', 'value')} AS digest"
    )
    by_reading = (
        _union_with_sign(expected, stored)
        .groupBy(*reading_key)
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(sign * n) AS excess"),
            expr("try_sum(if(sign < 0, digest, 0)) AS expected"),
            expr("try_sum(if(sign > 0, digest, 0)) AS stored"),
        )
    )
    # Checksums proportional to the row counts mean the rows differ only in their number of copies.
    checksums_match = expr(
        "if(excess = 0, stored = expected, CAST(stored AS decimal(19)) * (n_rows - excess)"
        " = CAST(expected AS decimal(19)) * (n_rows + excess))"
    )
    return by_reading.groupBy(*PARTITION_COLUMNS, _hash_bucket().alias("slice")).agg(
        *_diff_count_aggregates(),
        F.sum("n_rows").alias("n_rows"),
        bool_or(~checksums_match.eqNullSafe(True)).alias("altered"),
    )


def _compare_values(signed_rows: DataFrame) -> DataFrame:
    net_counts = signed_rows.groupBy(*PARTITION_COLUMNS, *_COMPARISON_COLUMNS).agg(
        F.sum("sign").alias("excess")
    )
    return (
        net_counts.filter("excess <> 0")
        .groupBy(*PARTITION_COLUMNS)
        .agg(*_diff_count_aggregates())
    )


def _diff_count_aggregates() -> list[Column]:
    return [
        F.sum(greatest(-col("excess"), lit(0))).alias("n_missing"),
        F.sum(greatest("excess", lit(0))).alias("n_surplus"),
    ]


def repair_landing(
    readings: DataFrame,
    stations: DataFrame,
    root: str,
    schedule: Schedule = FULL_SCHEDULE,
) -> DataFrame:
    """Save :func:`find_mismatched_extracts` results to ``_meta/findings`` and reload the extracts.

    Returns the findings with each extract's ``n_rows`` as read back. Merged corrections also differ
    from the source readings, so reapply them after a repair.
    """
    zone = LandingZone(readings.sparkSession, root)
    zone.table.recover()
    planned = write_checkpoint(planned_extracts(stations, schedule))
    mismatched = find_mismatched_extracts(zone, readings, planned)
    findings = mismatched.withColumnRenamed("date_from", "month_start").select(
        "landing_key", *_EXTRACT_KEY, "n_missing", "n_surplus"
    )
    if not save(findings, meta_path(root, "findings")).isEmpty():
        zone.land(readings, mismatched)
    row_counts = zone.ledger.read().select("landing_key", "n_rows")
    return findings.join(row_counts, "landing_key").drop("landing_key")
