"""Test how landing jobs' shuffle volume, output size and per-task load scale with input size."""

from functools import partial
from hashlib import sha512
from pathlib import Path

import pytest
from pyspark.sql.functions import coalesce, col, expr, get, lit

from stationlake.landing import corrections
from stationlake.landing.archive import compact
from stationlake.landing.backfill import catch_up, monthly_backfill
from stationlake.landing.configured import backfill_configured
from stationlake.landing.extracts import land_requests
from stationlake.landing.repair import find_mismatched_extracts
from stationlake.landing.zone import LandingZone, meta_path
from stationlake.operators import layout
from stationlake.parameters import value_columns
from stationlake.plans.backfill import Schedule, planned_extracts
from stationlake.session import settings
from stationlake.storage.scratch import write_checkpoint
from stationlake.streaming import feed, ingest
from tests.build import catalog, correction, data_files, request, collect_sorted, table
from tests.traffic import measured

MARCH_SCHEDULE = Schedule("2024-03", "2024-03")
N = 10_000


def march_readings(spark, n=N):
    return spark.range(n, numPartitions=2).selectExpr(
        "id AS reading_id",
        "'Plaza Mayor' AS station",
        "TIMESTAMP_NTZ '2024-03-01' + id * INTERVAL 10 SECONDS AS ts",
        *(f"double(id % 50 + {i}) AS {name}" for i, name in enumerate(value_columns())),
        "ts AS received_at",
    )


@pytest.fixture
def stations(spark):
    return catalog(spark, "Plaza Mayor")


@pytest.fixture
def zone(spark, stations, root):
    return monthly_backfill(march_readings(spark), stations, root, MARCH_SCHEDULE)


@pytest.fixture
def stream(stations, root, tmp_path):
    def run(job, *batches):
        configured_job = partial(
            job, stations=stations, root=root, checkpoint=f"{tmp_path}/progress"
        )
        feed.replay(configured_job, f"{tmp_path}/inbox", {"readings": batches})

    return run


@pytest.fixture
def one_partition(spark, monkeypatch):
    """Configure one shuffle partition and a target task size of a tenth of the readings."""
    monkeypatch.setattr(layout, "ROWS_PER_TASK", N // 10, raising=False)
    no_coalesce = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {"spark.sql.shuffle.partitions": "1", **no_coalesce}):
        yield


def test_sparse_mismatches_are_counted_without_shuffling_every_value(
    spark, stations, root
):
    source = march_readings(spark)
    corrupted = source.filter("reading_id % 100 <> 0").union(
        source.filter("reading_id % 100 = 1")
    )
    corrupted = corrupted.withColumn("no2", expr("if(reading_id = 2, NULL, no2)"))
    zone = monthly_backfill(corrupted, stations, root, MARCH_SCHEDULE)
    with measured(spark) as metrics:
        mismatches = find_mismatched_extracts(
            zone, source, write_checkpoint(planned_extracts(stations, MARCH_SCHEDULE))
        )
        actual = collect_sorted(mismatches, "family", "n_missing", "n_surplus")
    assert actual == [("CONTAMINANTE", 701, 701), ("METEO", 600, 600)]
    assert metrics.rows_shuffled < 5 * N


def test_mismatches_within_a_reading_are_counted_per_row(spark, stations, root):
    readings = march_readings(spark, 9)
    hot_key_duplicates = (
        readings.filter("reading_id = 7").crossJoin(spark.range(3000)).drop("id")
    )
    source = readings.union(readings.filter("reading_id IN (4, 5)")).union(
        hot_key_duplicates
    )
    zone = monthly_backfill(source, stations, root, MARCH_SCHEDULE)
    original = write_checkpoint(zone.read())
    corruption_exprs = {
        "parameter": "if(reading_id = 3, decode(parameter, 'R', 'HR', 'HR', 'R'), NULL)",
        "value": "if(reading_id = 4 AND parameter = 'O3', double('nan'), NULL)",
        "ts": "if(reading_id = 6, ts + INTERVAL 1 DAY, NULL)",
        "station": "if(reading_id = 8 AND parameter = 'CO', 'Plaza', NULL)",
    }
    corrupted = (
        original.filter("reading_id > 1 OR parameter <> 'NO2'")
        .union(original.filter("reading_id IN (1, 2) AND parameter = 'O3'"))
        .union(original.filter("reading_id IN (5, 7)").distinct())
        .withColumns(
            {name: coalesce(expr(sql), name) for name, sql in corruption_exprs.items()}
        )
    )
    zone.table.overwrite(corrupted)

    mismatches = find_mismatched_extracts(
        zone, source, write_checkpoint(planned_extracts(stations, MARCH_SCHEDULE))
    )
    for name, left, right in (
        ("n_missing", original, corrupted),
        ("n_surplus", corrupted, original),
    ):
        expected = left.exceptAll(right).groupBy("family").count()
        assert collect_sorted(mismatches, "family", name) == collect_sorted(expected)


def test_station_aliases_do_not_increase_shuffle_volume(spark, stations, root):
    aliases = ["Plaza Mayor", "Plaza", "Mayor"]
    with measured(spark) as metrics:
        result = backfill_configured(
            aliases, march_readings(spark), stations, root, MARCH_SCHEDULE
        )
    assert collect_sorted(result, "n_rows") == [(13 * N,)] * 3
    assert metrics.rows_shuffled < 2.5 * N


def test_stream_does_not_rewrite_backfilled_values(spark, zone, stream):
    with measured(spark) as metrics:
        stream(ingest.incremental_landing, march_readings(spark, N + 10))
    assert zone.read().count() == 13 * (N + 10)
    # The inbox and the journal each account for one written row per reading.
    assert metrics.rows_written < 2.5 * N


def test_corrections_too_large_to_broadcast_shuffle_each_partition_once(
    spark, zone, monkeypatch
):
    broadcast_if_tiny = partial(layout.broadcast_if_small, max_bytes=1000)
    monkeypatch.setattr(corrections, "broadcast_if_small", broadcast_if_tiny)
    monkeypatch.setattr(corrections, "ROWS_PER_TASK", N, raising=False)
    updates = table(
        spark, "corrections", [correction(n, n, "NO2", -1.0) for n in range(100)]
    )
    no_broadcast = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcast, measured(spark) as metrics:
        corrections.apply_corrections(zone, updates)
    updated_rows = collect_sorted(
        zone.read().filter("value < 0"), "reading_id", "parameter"
    )
    assert updated_rows == [(n, "NO2") for n in range(100)]
    assert zone.read().count() == 13 * N
    assert metrics.rows_shuffled < 10 * N
    assert metrics.most_rows_in_a_task < 5 * N


def test_overlapping_requests_shuffle_each_reading_once(spark, stations, root):
    requests = [
        request(month, "Plaza Mayor", family, f"2024-0{month}-01", "2024-03-31")
        for month, family in enumerate(["METEO", "METEO", "CONTAMINANTE"], 1)
    ]
    requests = table(spark, "requests", requests)
    with measured(spark) as metrics:
        zone = land_requests(requests, march_readings(spark), stations, root)
    assert collect_sorted(zone.ledger.read(), "n_rows") == [
        (6 * N,),
        (6 * N,),
        (7 * N,),
    ]
    assert metrics.rows_shuffled < 1.5 * N


def test_compaction_does_not_shuffle_landed_rows(spark, zone, tmp_path):
    with measured(spark) as metrics:
        archived = compact(zone, f"{tmp_path}/archive")
    assert archived.count() == 13 * N
    assert len(data_files(f"{tmp_path}/archive")) == 2
    assert metrics.rows_shuffled < 100


def test_read_wide_parallelism_scales_with_input_size(spark, zone, one_partition):
    with measured(spark) as metrics:
        wide_rows = collect_sorted(zone.read_wide())
    assert wide_rows == collect_sorted(march_readings(spark).drop("received_at"))
    assert metrics.most_rows_in_a_task < N / 3


def test_reloading_one_day_shuffles_only_that_day(spark, stations, root):
    first_day_extracts = planned_extracts(stations, MARCH_SCHEDULE).withColumn(
        "date_to", col("date_from")
    )
    readings = march_readings(spark, 3 * N)
    readings_per_day = 8640
    zone = monthly_backfill(readings, stations, root, MARCH_SCHEDULE)
    with measured(spark) as metrics:
        zone.land(readings, first_day_extracts)
    assert zone.read().count() == 13 * readings_per_day
    assert metrics.rows_shuffled < 1.5 * readings_per_day


def test_stream_shuffles_each_reading_once_for_both_families(spark, root, stream):
    with measured(spark) as metrics:
        stream(ingest.incremental_landing, march_readings(spark))
    assert LandingZone(spark, root).read().count() == 13 * N
    # The journal shuffles each reading's id as well.
    assert metrics.rows_shuffled < 2.5 * N


def test_landing_task_does_not_buffer_unpivoted_rows(spark, stations, root):
    n_readings, bytes_per_sorted_row = 20 * N, 100
    with measured(spark) as metrics:
        assert (
            catch_up(
                march_readings(spark, n_readings),
                stations,
                root,
                schedule=MARCH_SCHEDULE,
            )
            == 2
        )
    assert metrics.most_bytes_in_a_task < 13 * n_readings * bytes_per_sorted_row


def test_ids_and_timestamps_add_no_per_value_storage_overhead(zone, root):
    assert sum(Path(root, name).stat().st_size for name in data_files(root)) < 20 * N


def test_deduplication_parallelism_scales_with_batch_size(
    spark, root, stream, one_partition
):
    stream(ingest.deduplicate, march_readings(spark))
    with measured(spark) as metrics:
        stream(ingest.deduplicate, march_readings(spark, N + 10))
    assert ingest.unique_readings(spark, root).count() == N + 10
    assert metrics.most_rows_in_a_task < N / 3


def test_write_parallelism_scales_with_overlapping_requests(spark, stations, root):
    start_dates = [
        f"{year}-{month:02}-01" for year in (2021, 2022, 2023) for month in range(1, 13)
    ]
    requests = [
        request(
            n,
            "Plaza Mayor",
            "METEO",
            start_date,
            "2024-03-31" if n % 2 else "2024-03-01",
        )
        for n, start_date in enumerate(start_dates)
    ]
    requests = table(spark, "requests", requests)
    readings_per_day = 8640
    with measured(spark) as metrics:
        zone = land_requests(requests, march_readings(spark), stations, root)
    expected = [
        (n, 6 * (N if n % 2 else readings_per_day)) for n in range(len(start_dates))
    ]
    assert collect_sorted(zone.ledger.read(), "request_id", "n_rows") == expected
    assert metrics.most_rows_from_a_task < 0.6 * metrics.rows_written
    assert metrics.rows_shuffled < 6.5 * N


def scattered_readings(spark, n):
    """Generate readings for 2023 and 2024 in eight partitions, each containing every month."""
    return spark.range(n, numPartitions=8).selectExpr(
        "id AS reading_id",
        "'Plaza Mayor' AS station",
        "TIMESTAMP_NTZ '2023-01-01' + make_interval(0, id % 24, 0, 0, 0, 0, id) AS ts",
        *(
            f"pmod(hash(id, {i}), 500) / 10 AS {name}"
            for i, name in enumerate(value_columns())
        ),
        "ts AS received_at",
    )


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target task size to a few thousand readings."""
    monkeypatch.setattr(layout, "BYTES_PER_TASK", 16 * N)


def test_partition_that_fits_in_one_task_is_not_split_across_files(
    spark, stations, root, small_tasks
):
    zone = LandingZone(spark, root)
    n_partitions = 2 * 24
    zone.land(
        scattered_readings(spark, 4 * N),
        planned_extracts(stations, Schedule("2015-01")),
    )
    assert zone.read().count() == 13 * 4 * N
    assert len(data_files(root)) < 1.5 * n_partitions


def test_stream_state_uses_few_bytes_per_reading(spark, root, stream):
    stream(ingest.incremental_landing, march_readings(spark))
    files = list(Path(meta_path(root, "streams")).rglob("*.parquet"))
    stream_state = spark.read.parquet(*map(str, files))
    assert collect_sorted(stream_state, "reading_id") == [(n,) for n in range(N)]
    assert sum(file.stat().st_size for file in files) < 3 * N


def test_backfill_does_not_shuffle_station_label_with_each_reading(spark, root):
    def measure_shuffle_bytes(label_length):
        # Use synthetic, hash-based labels so that they do not compress.
        labels = [sha512(bytes([n])).hexdigest()[:label_length] for n in range(200)]
        label = get(lit(labels), (col("reading_id") % len(labels)).cast("int"))
        readings = march_readings(spark, 20 * N).withColumn("station", label)
        stations = catalog(spark, *labels)
        with measured(spark) as metrics:
            zone = monthly_backfill(
                readings, stations, f"{root}/{label_length}", MARCH_SCHEDULE
            )
        assert zone.read().count() == 13 * 20 * N
        return metrics.bytes_shuffled

    assert measure_shuffle_bytes(128) < 1.4 * measure_shuffle_bytes(8)
