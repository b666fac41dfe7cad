"""Tests for how landing jobs update partitions, the ledger and the quarantine tables."""

from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest

from stationlake.errors import InvalidRequest, VerificationFailed
from stationlake.landing import archive, backfill
from stationlake.landing.corrections import apply_corrections
from stationlake.landing.current import CurrentReadings
from stationlake.landing.extracts import Extract, land_extract, land_requests
from stationlake.landing.ledger import Ledger
from stationlake.landing.zone import LandingZone, meta_path
from stationlake.operators import queries as selections
from stationlake.operators.extraction import (
    with_landing_location,
    backfill_extract,
    split_by_month,
)
from stationlake.plans.backfill import Schedule, backfill_plan, planned_extracts
from tests.build import (
    catalog,
    correction,
    data_files,
    reading,
    request,
    collect_sorted,
    corrupt_files,
    table,
)

SPRING_SCHEDULE = Schedule("2024-03", "2024-05")
READINGS = [
    reading(1, "Plaza Mayor", "2024-03-01 00:00", no2=10.0, tmp=5.0),
    reading(1, "Plaza Mayor", "2024-03-01 00:00", no2=10.0, tmp=5.0),
    reading(2, "Plaza Mayor", "2024-03-31 23:59:30"),
    reading(3, "Plaza Mayor", "2024-04-10 12:00", no2=30.0),
    reading(4, "Río Sur", "2024-03-15 12:00", no2=40.0),
    reading(5, "東京", "2024-03-15 12:00", no2=50.0),
    reading(6, None, "2024-03-15 12:00"),
    reading(7, "Río Sur", None),
]


class SimulatedFailure(Exception):
    pass


def stop(*arguments, **options):
    raise SimulatedFailure


@pytest.fixture
def readings(spark):
    return table(spark, "readings", READINGS)


@pytest.fixture
def stations(spark):
    return catalog(spark, "Plaza Mayor", "Río Sur", "東京")


@pytest.fixture
def zone(readings, stations, root):
    return backfill.monthly_backfill(readings, stations, root, SPRING_SCHEDULE)


def read_ledger_counts(spark, root):
    return dict(
        collect_sorted(LandingZone(spark, root).ledger.read(), "landing_key", "n_rows")
    )


def read_quarantine(spark, root, name, *columns):
    return collect_sorted(
        spark.read.parquet(meta_path(root, f"quarantine/{name}")), *columns, "reason"
    )


def changed_folders(before, after):
    return {str(Path(name).parent) for name, _ in before.items() ^ after.items()}


def test_backfill_writes_partitions_records_empty_extracts_and_reports_skips(
    spark, zone, root
):
    assert "year=2024/month=3/family=METEO/station_slug=Rio_Sur" in changed_folders(
        {}, data_files(root)
    )
    ledger_counts = read_ledger_counts(spark, root)
    assert len(ledger_counts) == 12
    assert ledger_counts["2024/3/CONTAMINANTE/Plaza_Mayor.xlsx"] == 21
    assert ledger_counts["2024/5/METEO/Rio_Sur.xlsx"] == 0
    assert sum(ledger_counts.values()) == zone.read().count()
    assert read_quarantine(spark, root, "stations", "station") == [
        ("東京", "empty_slug")
    ]


def test_backfill_is_idempotent(zone, readings, stations, root):
    before = collect_sorted(zone.read()), collect_sorted(zone.ledger.read())
    backfill.monthly_backfill(readings, stations, root, SPRING_SCHEDULE)
    assert (collect_sorted(zone.read()), collect_sorted(zone.ledger.read())) == before


def test_backfill_with_no_readings_creates_empty_landing_zone(spark, stations, root):
    zone = backfill.monthly_backfill(
        table(spark, "readings", []), stations, root, SPRING_SCHEDULE
    )
    assert zone.read().count() == 0
    assert list(read_ledger_counts(spark, root).values()) == [0] * 12


@pytest.mark.parametrize(
    ("day", "ids"), [("2024-03-01", [(1,), (1,)]), ("2024-03-02", [])]
)
def test_extract_overwrites_only_target_partition(
    spark, zone, readings, stations, root, day, ids
):
    before = data_files(root)
    landed_df = land_extract(
        readings, stations, root, Extract("Plaza Mayor", "meteo", day, day)
    )
    assert collect_sorted(landed_df, "reading_id") == ids
    assert changed_folders(before, data_files(root)) == {
        "year=2024/month=3/family=METEO/station_slug=Plaza_Mayor"
    }
    assert read_ledger_counts(spark, root)["2024/3/METEO/Plaza_Mayor.xlsx"] == 6 * len(
        ids
    )


def test_extract_key_uses_requested_names_and_start_month(readings, stations, root):
    extract = Extract("mayor", "contaminantes", "2024-03-31", date(2024, 4, 30))
    landed_df = land_extract(readings, stations, root, extract)
    assert landed_df.columns[4:] == ["r", "dd", "vv", "tmp", "prb", "hr"]
    key = "2024/3/CONTAMINANTES/mayor.xlsx"
    assert collect_sorted(landed_df, "landing_key", "reading_id") == [
        (key, 2),
        (key, 3),
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        ("Norte", "METEO", "2024-03-01", "2024-03-31"),
        ("r", "METEO", "2024-03-01", "2024-03-31"),
        ("東京", "METEO", "2024-03-01", "2024-03-31"),
        ("Río Sur", "../METEO", "2024-03-01", "2024-03-31"),
        ("Río Sur", None, "2024-03-01", "2024-03-31"),
        ("Río Sur", "METEO", "2024-03-31", "2024-03-01"),
    ],
)
def test_invalid_extract_raises_and_writes_nothing(readings, stations, root, arguments):
    with pytest.raises(InvalidRequest):
        land_extract(readings, stations, root, Extract(*arguments))
    assert not Path(root).exists()


def test_latest_request_overwrites_partition_even_if_empty(
    spark, zone, readings, stations, root
):
    requests = [
        request(1, "Río Sur", "METEO", "2024-03-01", "2024-03-31"),
        request(2, "Río Sur", "meteo", "2024-03-20", "2024-03-21"),
        request(3, "Río Sur", "METEO", "2024-03-01", "2024-03-32"),
        request(4, "東京", "METEO", "2024-03-01", "2024-03-31"),
    ]
    land_requests(table(spark, "requests", requests), readings, stations, root)
    assert (
        zone.read().filter("station_slug = 'Rio_Sur' AND family = 'METEO'").count() == 0
    )
    assert collect_sorted(
        zone.ledger.read().filter("request_id > 0"), "request_id", "n_rows"
    ) == [(2, 0)]
    assert read_quarantine(spark, root, "requests", "request_id", "date_to") == [
        (3, "2024-03-32", "bad_date"),
        (4, "2024-03-31", "unusable_slug"),
    ]


def test_station_backfill_applies_time_bounds_at_month_boundaries(readings, root):
    backfill.station_backfill(readings, root, "Plaza Mayor", SPRING_SCHEDULE)
    trimmed_schedule = Schedule("2024-03", "2024-04", "00:01", "11:00")
    summary_df = backfill.station_backfill(
        readings, root, "Plaza Mayor", trimmed_schedule
    )
    assert collect_sorted(summary_df, "landing_key", "n_readings", "n_values") == [
        ("2024/3/CONTAMINANTE/Plaza_Mayor.xlsx", 0, 0),
        ("2024/3/METEO/Plaza_Mayor.xlsx", 0, 0),
        ("2024/4/CONTAMINANTE/Plaza_Mayor.xlsx", 1, 1),
        ("2024/4/METEO/Plaza_Mayor.xlsx", 1, 0),
    ]


def test_pollutants_are_not_recorded_if_weather_extract_fails(spark, readings, root):
    failing_df = readings.selectExpr(
        "* EXCEPT (tmp)", "double(raise_error('bad')) AS tmp"
    )
    with pytest.raises(Exception, match="bad"):
        backfill.station_backfill(failing_df, root, "Plaza Mayor", SPRING_SCHEDULE)
    assert read_ledger_counts(spark, root) == {}


def test_catch_up_resumes_and_retries_only_unrecorded_extracts(
    spark, readings, stations, root, monkeypatch
):
    successful_run = dict(
        station="Río Sur",
        family="METEO",
        date_from=date(2024, 3, 9),
        run_state="success",
    )
    task_runs = table(
        spark, "task_runs", [successful_run, {**successful_run, "run_state": "failed"}]
    )

    def run_catch_up(**options):
        return backfill.catch_up(
            readings, stations, root, task_runs, SPRING_SCHEDULE, 1, **options
        )

    assert run_catch_up(max_steps=1) == 3
    march_files = data_files(root)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Ledger, "record", stop)
        run_catch_up()
    assert (
        len(data_files(root))
        > len(march_files)
        == len(read_ledger_counts(spark, root))
        == 3
    )

    assert run_catch_up() == 8
    final_files = data_files(root)
    assert march_files.items() <= final_files.items()
    assert LandingZone(spark, root).read().count() == 4 * 13 + 7
    assert run_catch_up() == 0
    assert data_files(root) == final_files


def test_corrections_rewrite_only_affected_partitions(spark, zone, root):
    corrections = [
        correction(9, 1, "NO2", 99.0, "2024-05-01"),
        correction(2, 1, "NO2", 11.0),
        correction(3, 3, "NO2", None),
        correction(4, 4, "no2", 1.0),
        correction(5, 5, "NO2", 1.0),
    ]
    before = data_files(root)
    for _ in range(2):
        apply_corrections(zone, table(spark, "corrections", corrections))
        no2 = collect_sorted(
            zone.read().filter("parameter = 'NO2'"), "reading_id", "value"
        )
        assert no2 == [(1, 11.0), (1, 11.0), (2, None), (3, None), (4, 40.0)]
    assert changed_folders(before, data_files(root)) == {
        f"year=2024/month={month}/family=CONTAMINANTE/station_slug=Plaza_Mayor"
        for month in (3, 4)
    }
    assert read_quarantine(spark, root, "corrections", "correction_id") == [
        (4, "unknown_code"),
        (5, "reading_not_landed"),
    ]


def test_compaction_writes_same_rows_to_fewer_files(zone, root, tmp_path):
    before = data_files(root)
    path = str(tmp_path / "archive")
    assert collect_sorted(archive.compact(zone, path)) == collect_sorted(zone.read())
    assert len(data_files(path)) == 2
    assert data_files(root) == before
    with pytest.raises(FileExistsError):
        archive.compact(zone, path)


def test_archive_with_missing_rows_is_not_published(zone, tmp_path, monkeypatch):
    monkeypatch.setattr(
        archive, "by_folder", lambda df, _: df.filter("reading_id <> 2")
    )
    with pytest.raises(VerificationFailed):
        archive.compact(zone, str(tmp_path / "archive"))
    assert not (tmp_path / "archive").exists()


def test_merge_is_order_independent_and_idempotent(spark, readings, stations, tmp_path):
    resent_reading = reading(8, "Plaza Mayor", "2024-04-10 12:00", "2024-05-01", o3=1.0)
    batches = {"first": readings, "second": table(spark, "readings", [resent_reading])}
    for order in (["first", "second"], ["second", "first", "first"]):
        root = str(tmp_path / order[0])
        current = CurrentReadings(spark, root)
        for name in order:
            current.merge(batches[name], stations, name)
        assert collect_sorted(current.read(), "reading_id", "no2") == [
            (1, 10.0),
            (2, None),
            (4, 40.0),
            (5, 50.0),
            (8, None),
        ]
        quarantined = collect_sorted(
            spark.read.parquet(f"{root}/quarantine"), "reading_id", "reason"
        )
        assert quarantined == [(6, "no_station"), (7, "no_time")]

    next_day_df = table(spark, "readings", [reading(9, "Río Sur", "2024-04-11")])
    current.merge(next_day_df, stations, "third")
    corrupt_files(root, "current/day=2024-04-11/*.parquet")
    before = data_files(f"{root}/current")
    current.merge(batches["second"], stations, "second")
    assert changed_folders(before, data_files(f"{root}/current")) == {"day=2024-04-10"}


def test_clearing_partitions_has_bounded_job_count_and_is_idempotent(spark, tmp_path):
    def count_jobs_to_clear(n_stations):
        labels = [f"S{n}" for n in range(n_stations)]
        root = str(tmp_path / str(n_stations))
        readings_df = table(
            spark, "readings", [reading(1, label, "2024-03-02") for label in labels]
        )
        extracts = planned_extracts(catalog(spark, *labels), SPRING_SCHEDULE)
        zone = LandingZone(spark, root)
        sc = spark.sparkContext
        job_group = uuid4().hex
        zone.land(readings_df, extracts)
        empty_df = readings_df.filter("reading_id = 0")

        sc.setLocalProperty("spark.jobGroup.id", job_group)
        zone.land(empty_df, extracts)
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert data_files(root) == {} and zone.read().count() == 0

        paths_after_clear = set(Path(root).glob("year=*/**/*"))
        zone.land(empty_df, extracts)
        assert set(Path(root).glob("year=*/**/*")) == paths_after_clear
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs_to_clear(40) <= count_jobs_to_clear(6) + 2


def test_backfill_scans_readings_once(spark, readings, stations, root):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    backfill.monthly_backfill(
        readings.mapInArrow(count_rows, readings.schema),
        stations,
        root,
        SPRING_SCHEDULE,
    )
    assert rows_read.value == len(READINGS)


def test_land_requests_supports_max_family_length_and_date_range(
    spark, readings, stations, root
):
    max_request = request(
        1, "Plaza Mayor", "f" * 248, "0001-01-01", "9999-12-31", "00:00", "23:59"
    )
    too_long_request = {**max_request, "request_id": 2, "family": "f" * 249}
    requests = table(spark, "requests", [max_request, too_long_request])
    land_requests(requests, readings, stations, root)
    assert read_ledger_counts(spark, root) == {f"1/1/{'F' * 248}/Plaza_Mayor.xlsx": 24}
    assert read_quarantine(spark, root, "requests", "request_id") == [
        (2, "family_too_long")
    ]
    monthly_df = split_by_month(
        with_landing_location(requests.filter("request_id = 1")), readings
    )
    assert collect_sorted(monthly_df, "month_start") == [
        (date(2024, 3, 1),),
        (date(2024, 4, 1),),
    ]


def test_backfill_extract_deduplicates_requests(spark, readings):
    plan = backfill_plan(catalog(spark, "Río Sur"), SPRING_SCHEDULE)
    assert backfill_extract(readings, plan.union(plan)).count() == 13


def test_filters_exclude_month_partition_column(spark, readings, stations, root):
    with_month_df = readings.selectExpr("*", "trunc(ts, 'month') AS month_start")
    with_month_df.write.partitionBy("month_start").parquet(f"{root}/readings.parquet")
    stations.write.parquet(f"{root}/stations.parquet")
    assert selections.time_range_filter(spark, root).columns == readings.columns
    assert selections.station_filter(spark, root, "mayor").columns == readings.columns
