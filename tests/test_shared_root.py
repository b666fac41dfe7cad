"""Test that backfills, streams and repairs share a landing zone without data loss or duplicates."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from stationlake.landing.backfill import catch_up, monthly_backfill
from stationlake.landing.configured import backfill_configured
from stationlake.landing.downloads import raw_file_landing
from stationlake.landing.ledger import Ledger
from stationlake.landing.repair import repair_landing
from stationlake.landing.zone import LandingZone, meta_path
from stationlake.plans.backfill import Schedule
from stationlake.streaming import feed, ingest
from tests.build import catalog, data_files, download, reading, collect_sorted, table

MARCH_SCHEDULE = Schedule("2024-03", "2024-03")


def march_readings(*ids):
    return [reading(n, "A", f"2024-03-{n:02} 10:00", no2=float(n)) for n in ids]


@pytest.fixture
def stream(spark, tmp_path, root):
    """Return a function that feeds one batch to a streaming job using a named checkpoint."""

    def run(job, rows, name, checkpoint="first"):
        configured_job = partial(job, root=root, checkpoint=str(tmp_path / checkpoint))
        feed.replay(
            configured_job,
            f"{tmp_path}/{checkpoint}-inbox",
            {name: [table(spark, name, rows)]},
        )

    return run


@pytest.fixture
def follow(spark, stream):
    job = partial(
        ingest.incremental_landing,
        stations=catalog(spark, "A"),
        schedule=MARCH_SCHEDULE,
    )
    return partial(stream, job, name="readings")


def landed_ids(spark, root):
    zone = LandingZone(spark, root)
    assert zone.discrepancies().collect() == []
    return [reading_id for (reading_id,) in collect_sorted(zone.read(), "reading_id")][
        ::13
    ]


def test_catch_up_completes_partially_streamed_month(spark, root, follow):
    follow(march_readings(3))
    catch_up_args = (
        table(spark, "readings", march_readings(1, 2, 3, 4, 5)),
        catalog(spark, "A"),
        root,
    )
    assert catch_up(*catch_up_args, schedule=MARCH_SCHEDULE) == 2
    follow(march_readings(4, 6))
    assert landed_ids(spark, root) == [1, 2, 3, 4, 5, 6]
    assert catch_up(*catch_up_args, schedule=MARCH_SCHEDULE) == 0


def test_stream_appends_only_occurrences_missing_from_backfill(spark, root, follow):
    monthly_backfill(
        table(spark, "readings", march_readings(1, 1, 2)),
        catalog(spark, "A"),
        root,
        MARCH_SCHEDULE,
    )
    backfilled_files = data_files(root)
    follow(march_readings(1, 2))
    assert data_files(root) == backfilled_files
    follow(march_readings(1, 2, 2, 3))
    assert landed_ids(spark, root) == [1, 1, 2, 2, 2, 3]


def test_replay_after_checkpoint_loss_is_idempotent(spark, root, follow):
    follow(march_readings(1, 2))
    follow(march_readings(1))
    streamed_files = data_files(root)
    follow(march_readings(2, 1, 1), checkpoint="second")
    assert data_files(root) == streamed_files
    assert landed_ids(spark, root) == [1, 1, 2]


def test_stream_recovers_row_counts_after_failure_before_ledger_update(
    spark, root, follow, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="AttributeError"
    ):
        patch.delattr(Ledger, "add")
        follow(march_readings(1, 2))
    follow(march_readings(3))
    assert landed_ids(spark, root) == [1, 2, 3]


def test_batch_and_streaming_jobs_do_not_overwrite_newer_downloads(spark, root, stream):
    raw_files = table(spark, "raw_files", [download(9, b"batch")])
    raw_file_landing(raw_files, root)
    landed_files = data_files(root)
    stream(ingest.land_downloads, [download(2, b"older")], "raw_files")
    assert data_files(root) == landed_files

    long_family_download = download(12, b"kept", family="f" * 201)
    stream(
        ingest.land_downloads,
        [download(11, b"streamed"), long_family_download],
        "raw_files",
    )
    assert collect_sorted(raw_file_landing(raw_files, root), "seq", "n_bytes") == [
        (11, 8)
    ]
    assert Path(root, "2024/3", "F" * 201, "Plaza_Mayor.xlsx").read_bytes() == b"kept"


def test_rejects_slug_already_used_by_another_station(spark, root):
    stations = catalog(spark, "Peña Alta", "Pena Baja")
    readings = table(spark, "readings", [reading(1, "Peña Alta", "2024-03-01 10:00")])

    def run_backfill(*station_names):
        result = backfill_configured(
            station_names, readings, stations, root, MARCH_SCHEDULE
        )
        return collect_sorted(result, "station_text", "status", "n_rows")

    assert run_backfill("Peña", "Peña ") == [
        ("Peña", "landed", 13),
        ("Peña ", "landed", 13),
    ]
    landed_files = data_files(root)
    ledger_files = data_files(meta_path(root, "ledger"))
    assert run_backfill("Pe", "Pena", "Pena Alta") == [
        ("Pe", "ambiguous_station", None),
        ("Pena", "unusable_slug", None),
        ("Pena Alta", "unknown_station", None),
    ]
    assert (data_files(root), data_files(meta_path(root, "ledger"))) == (
        landed_files,
        ledger_files,
    )


def test_repair_rewrites_only_mismatched_partitions(spark, root):
    stations = catalog(spark, "sound", "lost", "doubled", "altered", "stray")
    rows = [
        reading(n, label, "2024-03-01 10:00", no2=1.0, o3=float("nan"))
        for n, (label,) in enumerate(collect_sorted(stations, "station"))
    ]
    readings = table(spark, "readings", rows)
    station = col("station")
    corrupted = readings.filter(station != "lost").union(
        readings.filter(station == "doubled")
    )
    corrupted = corrupted.withColumn("no2", when(station != "altered", col("no2")))
    zone = monthly_backfill(corrupted, stations, root, MARCH_SCHEDULE)
    files_before = data_files(root)

    repair = partial(
        repair_landing,
        readings.filter(station != "stray"),
        stations,
        root,
        MARCH_SCHEDULE,
    )
    assert collect_sorted(repair(), "station", "n_missing", "n_surplus", "n_rows") == [
        ("altered", 1, 1, 7),
        *(("doubled", 0, n_parameters, n_parameters) for n_parameters in (6, 7)),
        *(("lost", n_parameters, 0, n_parameters) for n_parameters in (6, 7)),
        *(("stray", 0, n_parameters, 0) for n_parameters in (6, 7)),
    ]
    assert spark.read.parquet(meta_path(root, "findings")).count() == 7
    assert len(files_before.items() & data_files(root).items()) == 3
    assert repair().collect() == zone.discrepancies().collect() == []
