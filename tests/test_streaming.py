"""Tests that streaming jobs match batch results despite out-of-order data and batch replays."""

from contextlib import suppress
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count
from stationlake.landing.backfill import monthly_backfill
from stationlake.landing.downloads import get_download_index
from stationlake.landing.zone import LandingZone, meta_path
from stationlake.operators.cleaning import Limit
from stationlake.plans.backfill import Schedule
from stationlake.registry import all_queries
from stationlake.storage import scratch
from stationlake.streaming import feed, ingest, monitors, pairing, queries
from tests.build import (
    at,
    catalog,
    correction,
    data_files,
    download,
    reading,
    collect_sorted,
    corrupt_files,
    table,
)

STREAMING_QUERY_NAMES = [
    name
    for name, query in all_queries().items()
    if query.__module__ == queries.__name__
]


@pytest.fixture
def replayed_batches(monkeypatch):
    """Fail each stream just before it commits its second micro-batch, then restart it."""
    interrupted_batches = []

    def for_each_batch(stream, handler, *args, **kwargs):
        def handle_then_fail(batch):
            handler(batch)
            if batch.number == 1 and batch.name not in interrupted_batches:
                interrupted_batches.append(batch.name)
                raise InterruptedError

        start_query = partial(
            feed.for_each_batch, stream, handle_then_fail, *args, **kwargs
        )
        with suppress(StreamingQueryException):
            first_attempt = start_query()
            first_attempt.awaitTermination()
            return first_attempt
        return start_query()

    for module in (ingest, monitors, pairing):
        monkeypatch.setattr(module, "for_each_batch", for_each_batch)
    yield
    assert interrupted_batches


@pytest.fixture
def deliver(spark, tmp_path, root):
    """Return a helper that feeds rows to a streaming job and runs it until they are processed."""

    def run(job, rows, name="readings"):
        checkpointed_job = partial(
            job, root=root, checkpoint=str(tmp_path / "progress")
        )
        feed.replay(
            checkpointed_job,
            str(tmp_path / "inbox"),
            {name: [table(spark, name, rows)]},
        )

    return run


def test_incremental_load_appends_to_backfill(spark, root, deliver, replayed_batches):
    stations = catalog(spark, "A")
    schedule = Schedule("2024-03", "2024-04")
    history_df = table(spark, "readings", [reading(1, "A", "2024-03-01 10:00")])
    monthly_backfill(history_df, stations, root, schedule)
    backfill_files = data_files(root)

    job = partial(ingest.incremental_landing, stations=stations, schedule=schedule)
    ledger = LandingZone(spark, root).ledger

    def get_weather_row_counts():
        months = collect_sorted(
            ledger.read().filter("family = 'METEO'"), "date_from", "n_rows"
        )
        return [n_rows for _, n_rows in months]

    deliver(
        job, [reading(2, "A", "2024-04-01 10:00"), reading(3, "A", "2024-05-01 00:00")]
    )
    assert get_weather_row_counts() == [6, 6]
    deliver(job, [reading(4, "A", "2024-03-02 10:00", "2024-09-01")])
    assert get_weather_row_counts() == [12, 6]
    deliver(job, [reading(5, "B", "2024-03-02 10:00")])
    assert get_weather_row_counts() == [12, 6]
    assert LandingZone(spark, root).read().count() == 3 * 13
    assert backfill_files.items() <= data_files(root).items()


def test_older_download_does_not_overwrite_newer(spark, root, deliver):
    deliver(ingest.land_downloads, [download(5, b"newer")], "raw_files")
    files_before = data_files(root)
    deliver(
        ingest.land_downloads, [download(2, b"older"), download(9, None)], "raw_files"
    )
    assert data_files(root) == files_before
    assert collect_sorted(
        get_download_index(spark, root).read(), "seq", "n_downloads"
    ) == [(5, 2)]
    rejected_df = spark.read.parquet(meta_path(root, "quarantine/download_feed"))
    assert collect_sorted(rejected_df, "seq", "reason") == [(9, "no_content")]


def test_deduplication_is_append_only_and_quarantines_invalid_rows(
    spark, root, deliver
):
    job = partial(ingest.deduplicate, stations=catalog(spark, "A"))
    first_ts = "2020-01-01 00:00"
    deliver(job, [reading(0, "a", first_ts)])
    deliver(job, [reading(1, "A", first_ts), reading(2, "A", "2025-01-01 00:00")])
    files_before = data_files(f"{root}/readings")
    deliver(
        job,
        [reading(1, "A", first_ts), reading(3, "A", first_ts), reading(4, "A", None)],
    )
    assert collect_sorted(ingest.unique_readings(spark, root), "reading_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert files_before.items() <= data_files(f"{root}/readings").items()
    quarantined = collect_sorted(
        spark.read.parquet(f"{root}/quarantine"), "reading_id", "reason"
    )
    assert quarantined == [(0, "unknown_station"), (4, "no_time")]


def test_late_readings_merge_split_and_retract_alerts_across_days(spark, root, deliver):
    start = at("2024-01-25 00:00")
    one_hour = timedelta(hours=1)
    job = partial(monitors.keep_limit_alerts, limits={"NO2": Limit(0, 500, hourly=50)})

    def alerts_after(batch_id, values_by_hour):
        rows = [
            reading(1000 * batch_id + hour, "A", start + hour * one_hour, no2=value)
            for hour, value in values_by_hour.items()
        ]
        deliver(job, rows)
        alerts = collect_sorted(
            monitors.alert_table(spark, root).read().drop("station", "parameter")
        )
        return [
            ((a - start) // one_hour, (b - start) // one_hour, peak)
            for a, b, peak in alerts
        ]

    high = {hour: 60.0 for hour in (*range(300), 700, 701, 702) if hour != 150}
    assert alerts_after(0, {**high, 3: 90.0}) == [
        (0, 149, 90),
        (151, 299, 60),
        (700, 702, 60),
    ]
    assert alerts_after(1, {150: 51.0}) == [(0, 299, 90), (700, 702, 60)]
    assert alerts_after(2, {297: 50.0, 701: None}) == [(0, 296, 90)]


def test_superseded_reading_is_removed_from_all_windows(spark, root, deliver):
    job = partial(monitors.keep_rolling_means, limits={"PM10": Limit(0, 500)})

    def count_windows_by_mean():
        windows_df = monitors.window_table(spark, root).read().filter("n_values > 0")
        return collect_sorted(windows_df.groupBy("mean_value").agg(count("*")))

    ts = "2024-03-01 05:30"
    deliver(
        job,
        [
            reading(1, "A", ts, pm10=10.0),
            reading(2, "A", "2024-03-03 00:00", pm10=20.0),
        ],
    )
    assert count_windows_by_mean() == [(10.0, 24), (20.0, 24)]
    deliver(job, [reading(3, "A", ts, "2024-04-01", pm10=9999.0)])
    assert count_windows_by_mean() == [(20.0, 24)]


def test_late_reading_scans_only_affected_window_partitions(
    spark, root, deliver, monkeypatch
):
    job = partial(monitors.keep_rolling_means, limits={"PM10": Limit(0, 500)})
    deliver(job, [reading(n, "A", f"2024-03-{n} 12:00", pm10=10.0) for n in (12, 22)])
    corrupted_files = corrupt_files(root, "windows/day=2024-03-2?/*.parquet")
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    shared_dir = Path(f"{root}-shared")
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(shared_dir))
    deliver(job, [reading(3, "A", "2024-03-12 12:30", "2024-05-01", pm10=20.0)])
    assert set(checkpoint_dir.iterdir()) <= checkpoints_before
    assert shared_dir.exists() and not list(shared_dir.glob("*/*"))
    assert corrupted_files.items() <= data_files(root).items()
    windows_df = (
        monitors.window_table(spark, root)
        .read()
        .filter("day < '2024-03-20' AND n_values > 0")
    )
    assert collect_sorted(windows_df, "mean_value") == [(15.0,)] * 24


def test_late_corrections_scan_only_matching_id_range_partitions(spark, root, tmp_path):
    job = partial(
        pairing.pair_corrections,
        root=root,
        checkpoint=f"{tmp_path}/progress",
        ids_per_folder=100,
    )

    def run_batch(reading_ids, corrected_ids):
        rows = {
            "readings": [reading(n, "A", "2024-03-01 10:00") for n in reading_ids],
            "corrections": [correction(n, n, "NO2", 1.0) for n in corrected_ids],
        }
        feed.replay(
            job, f"{tmp_path}/inbox", {n: [table(spark, n, rows[n])] for n in rows}
        )

    run_batch(reading_ids=[5, 150], corrected_ids=[150, 250])
    corrupted_files = corrupt_files(root, "*/id_range=1/*/*.parquet")
    run_batch(reading_ids=[250], corrected_ids=[5, 10**15])
    assert (
        len(corrupted_files) == 3
        and corrupted_files.items() <= data_files(root).items()
    )
    assert {
        Path(name).parts[1:3] for name in data_files(root) if name.startswith("pairs")
    } == {
        ("id_range=0", "batch=1"),
        ("id_range=1", "batch=0"),
        ("id_range=2", "batch=1"),
    }


def test_running_stream_updates_latest_values_table(spark, root, tmp_path):
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = str(tmp_path / "progress")

    def append_readings(*rows):
        table(spark, "readings", list(rows)).coalesce(1).write.mode("append").parquet(
            input_dir
        )

    def await_latest_values():
        query.processAllAvailable()
        return collect_sorted(
            monitors.latest_values_table(spark, root).read(),
            "station",
            "value",
            "silent",
        )

    append_readings(reading(1, "A", "2024-03-01 10:00", no2=10.0))
    query = monitors.keep_latest_values(
        feed.read_feed(spark, input_dir),
        {"NO2": Limit(0, 500)},
        root,
        checkpoint_dir,
        every="1 second",
    )
    try:
        assert await_latest_values() == [("A", 10.0, False)]
        append_readings(
            reading(2, "A", "2024-03-02 11:00", no2=9999.0),
            reading(3, "B", "2024-03-02 11:00", no2=20.0),
        )
        assert await_latest_values() == [("A", 10.0, True), ("B", 20.0, False)]
    finally:
        query.stop()
