"""Edge-case tests for reports, checks and audits, with hand-calculated expected values."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from stationlake import schemas
from stationlake.parameters import CODES, POLLUTANTS, WEATHER
from stationlake.registry import all_queries
from tests.build import (
    arrow_table,
    at,
    correction,
    download,
    reading,
    collect_sorted,
    sheet_xml,
    workbook,
)

START = at("2024-02-29 00:00")
MICROSECOND_IN_HOURS = 1 / 3_600_000_000
LABELS = "ABCDE"


def hour(offset):
    return START + timedelta(hours=offset)


def day(offset):
    return hour(24 * offset).date()


def make_reading_series(station, name, values):
    """Build readings for one parameter from a mapping of hours since START to values."""
    return [
        reading(None, station, hour(offset), **{name: value})
        for offset, value in values.items()
    ]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a named query on test rows and returns the sorted result.

    Station IDs decrease from A to E, and only NO2 has hourly and daily limits.
    """

    def run_query(name, readings=(), **table_overrides):
        limits = {"NO2": {"hourly_limit": 50, "daily_limit": 20}}
        tables = {
            "readings": [{**row, "reading_id": n} for n, row in enumerate(readings)],
            "stations": [
                {"station_id": -n, "station": s} for n, s in enumerate(LABELS)
            ],
            "parameter_limits": [
                dict(code=c, low=0, high=360, **limits.get(c, {})) for c in CODES
            ],
            **table_overrides,
        }
        for table in schemas.TABLES:
            pq.write_table(
                arrow_table(table, tables.get(table, [])), tmp_path / f"{table}.parquet"
            )
        return collect_sorted(all_queries()[name](spark, str(tmp_path)))

    return run_query


def test_reporting_gap_must_exceed_two_hours(answer):
    readings = make_reading_series(
        "A", "no2", dict.fromkeys([0, 2, 4 + MICROSECOND_IN_HOURS, 6, 8.5])
    )
    assert answer("reporting_gaps", readings) == [
        ("A", hour(2), hour(4 + MICROSECOND_IN_HOURS), pytest.approx(2)),
        ("A", hour(6), hour(8.5), 2.5),
    ]


def test_constant_value_for_exactly_six_hours_is_flagged_as_stuck(answer):
    six_hours = make_reading_series("A", "co", {0: 7, 2: 7, 3: 9999, 4: 7, 6: 7, 7: 8})
    too_short = make_reading_series(
        "B", "co", dict.fromkeys([0, 2, 4, 6 - MICROSECOND_IN_HOURS], 7)
    )
    with_gap = make_reading_series("C", "co", dict.fromkeys([0, 2, 4.5, 6, 8], 7))
    result = answer("stuck_sensor_runs", six_hours + too_short + with_gap)
    assert result == [("A", "CO", hour(0), hour(6), 7, 4)]


def test_ozone_window_requires_six_hours(answer):
    five_hours = make_reading_series("A", "o3", dict.fromkeys(range(5), 99))
    # Hours 17 to 22 all fall in the windows ending at hours 22, 23 and 0 (the next day).
    six_hours = make_reading_series(
        "B", "o3", {17: 10, 18: 20, 19: 30, 20: 40, 21: 50, 22: 60}
    )
    assert answer("ozone_8h_maximum", five_hours + six_hours) == [
        ("B", day(0), 2, 35, False),
        ("B", day(1), 1, 35, False),
    ]


def test_wind_direction_uses_circular_mean(answer):
    readings = make_reading_series(
        "A", "dd", {0: 350, 0.5: 10, 1: 90, 1.5: 270, 2: 180, 2.5: 270}
    )
    assert [row[-1] for row in answer("hourly_means", readings)] == [0, None, 225]


def test_98th_percentile_rounds_rank_up(answer):
    # The rank is 49 for 50 values and 50 for 51. The two full days have means of 12.5 and 36.5.
    fifty_readings = make_reading_series("A", "no2", {n: n + 1 for n in range(50)})
    fifty_one_readings = make_reading_series("B", "no2", {n: n + 1 for n in range(51)})
    assert answer("limit_exceedances", fifty_readings + fifty_one_readings) == [
        ("A", 2024, "NO2", 50, 0, 2, 1, 25.5, 49),
        ("B", 2024, "NO2", 51, 1, 2, 1, 26, 50),
    ]


def test_worst_days_breaks_ties_by_date_then_station_id(answer):
    def make_day(station, day_offset, value, hours=18):
        return make_reading_series(
            station, "pm10", {24 * day_offset + n: value for n in range(hours)}
        )

    ties = make_day("A", 0, 30) + make_day("B", 0, 30) + make_day("C", 1, 30 + 1e-11)
    result = answer(
        "worst_days", ties + make_day("A", 2, 31) + make_day("D", 0, 99, hours=17)
    )
    assert [row[2:5] for row in result] == [
        (1, "A", day(2)),
        (2, "B", day(0)),
        (3, "A", day(0)),
        (4, "C", day(1)),
    ]


def test_level_shifts_breaks_ties_by_earliest_date(answer):
    # The sixth day's value is midway between the two levels, so it fits either segment equally.
    levels = {"A": [10] * 5 + [20] + [30] * 5, **dict.fromkeys("BCDE", [10] * 11)}
    readings = [
        row
        for station, values in levels.items()
        for row in make_reading_series(
            station, "so2", {24 * n: value for n, value in enumerate(values)}
        )
    ]
    assert answer("level_shifts", readings)[:2] == [
        ("A", "SO2", 11, day(5), 1, pytest.approx(17 / 6)),
        ("B", "SO2", 11, day(5), 1, 1),
    ]


def test_spike_must_exceed_twice_both_nearby_neighbours(answer):
    values = {0: 10, 1: 20, 2: 10, 4: 21, 5: -999, 6: 10, 7: 90, 9.5: 10, 10: 90, 11: 0}
    result = answer("value_spikes", make_reading_series("A", "o3", values))
    assert result == [("A", "O3", hour(4), 3, 21, 10, 10)]


def test_interpolation_fills_only_gaps_up_to_three_hours(answer):
    result = answer(
        "gap_interpolation", make_reading_series("A", "o3", {22: 10, 26: 50, 31: 0})
    )
    assert [row[2:] for row in result] == [
        (hour(23), 3, 20),
        (hour(24), 3, 30),
        (hour(25), 3, 40),
    ]


def test_episode_requires_three_stations_strictly_above_limit(answer):
    levels = {
        "A": [51, 51, 51],
        "B": [51, 80, 51],
        "C": [51, 10, 50],
        "D": [10, 51, 10],
    }
    readings = [
        row
        for s in levels
        for row in make_reading_series(s, "no2", dict(enumerate(levels[s])))
    ]
    assert answer("pollution_episodes", readings) == [
        ("NO2", hour(0), hour(1), 2, 4, 80)
    ]


def test_reading_received_at_run_start_counts_as_landed(answer):
    run = dict(station="A", family="METEO", date_from=day(0), run_state="success")
    task_runs = [{**run, "started_at": hour(5)}, {**run, "started_at": None}]
    readings = [
        reading(None, "A", START, hour(received))
        for received in (5, 5 + MICROSECOND_IN_HOURS, 30)
    ]
    assert answer("stale_landings", readings, task_runs=task_runs) == [
        ("A", "METEO", date(2024, 2, 1), hour(5), 1, 2, hour(30), True)
    ]


def test_far_future_arrival_times_keep_microsecond_precision(answer):
    arrivals = {
        "A": at("9999-12-31 23:59:59.999999"),
        "B": at("2300-01-01 00:00:00.000003"),
    }
    readings = [
        reading(None, station, START, received)
        for station, received in arrivals.items()
    ]
    readings += [reading(None, "C", START, hour(n)) for n in range(1, 102)]
    result = answer("arrival_delays", readings)
    assert [row[-1] for row in result] == [*arrivals.values(), hour(100)]
    assert result[2][2:6] == (101, 100, 78, 101 * 3600)


def test_data_received_after_month_end_restates_daily_mean(answer):
    # A's first reading has ID 0. B's 18th hourly reading arrives exactly at the start of March.
    readings = make_reading_series("A", "no2", dict.fromkeys(range(18), 20))
    readings += make_reading_series("B", "no2", dict.fromkeys(range(17), 30))
    readings += [reading(None, "B", hour(17), "2024-03-01", no2=30)]
    readings += make_reading_series("C", "no2", dict.fromkeys(range(24), 40))
    corrections = [
        correction(9, 0, "NO2", 2, "2024-02-29 23:59:59"),
        correction(1, 0, "NO2", 99, "2024-03-01"),
        correction(2, 0, "NO2", 38, "2024-03-01"),
        correction(3, 1, "no2", None),
    ]
    assert answer("daily_restatement", readings, corrections=corrections) == [
        ("A", day(0), "NO2", 19, 21, False, True),
        ("B", day(0), "NO2", None, 30, False, True),
    ]


def test_consolidation_keeps_entire_latest_row_per_family(answer):
    def make_xlsx(codes, *rows):
        return workbook(sheet_xml(dict(enumerate([["Fecha", *codes], *rows], 1))))

    noon = "2024-03-05 12:00"
    april = "2024-04-01 00:00"
    raw_files = [
        download(1, make_xlsx(WEATHER, [noon, 1, 1, 1, 1, 1, 1], [april, 1]), "A"),
        download(
            2,
            make_xlsx(WEATHER, [noon, 2], [noon, 3, "n/d", 9999], ["soon", 4]),
            "a",
            None,
        ),
        download(
            3,
            make_xlsx(POLLUTANTS, [noon, 5], [april, 6]),
            "A",
            "contaminante",
            date_to=None,
        ),
        download(4, make_xlsx(POLLUTANTS, [noon, 7]), "A"),
        download(5, make_xlsx(WEATHER, [noon, 8]), ""),
        download(6, b"a made-up error page", "A"),
    ]
    assert answer("workbook_consolidation", raw_files=raw_files) == [
        ("A", at(noon), 5, *[None] * 6, 3, *[None] * 5, 2, 3),
        ("A", at(april), 6, *[None] * 12, None, 3),
    ]


def test_daily_and_weekly_statistics_weight_hours_equally(answer):
    # START is a Thursday. Its first hour has three readings with a mean of 10.
    readings = make_reading_series(
        "A", "co", {0: 5, 0.25: 10, 0.5: 15, 1: 30, 168: 20, 336: 60}
    )
    assert answer("daily_statistics", readings)[0] == (
        "A",
        day(0),
        "CO",
        2,
        20,
        10,
        30,
        False,
    )
    assert answer("weekly_profile", readings)[0] == ("A", "CO", 4, 0, 3, 30, 20)


def test_air_quality_index_is_uncapped_and_skips_parameters_without_limit(answer):
    readings = [
        reading(None, "A", START, no2=125, o3=300),
        reading(None, "B", START, o3=300),
    ]
    assert answer("air_quality_index", readings) == [("A", START, 250, "NO2", 1)]


def test_pollution_rose_north_sector_and_calm_boundaries(answer):
    winds = [
        (360, 0.5, 10),
        (348.75, 1, 30),
        (11.25, 1, 7),
        (90, 0.49, 9),
        (None, 1, 99),
    ]
    readings = [
        reading(None, "A", hour(n), dd=dd, vv=vv, co=co)
        for n, (dd, vv, co) in enumerate(winds)
    ]
    result = [row[2:] for row in answer("pollution_rose", readings)]
    assert result == [(-1, 1, 9, 0.25), (0, 2, 20, 0.5), (1, 1, 7, 0.25)]


def test_year_over_year_comparisons_use_same_calendar_month(answer):
    levels = {"2022-03": 10, "2023-03": 16, "2025-03": 13, "2025-04": 99}
    readings = [
        reading(None, "A", f"{month}-01", o3=value) for month, value in levels.items()
    ]
    # The pairwise slopes between the three March values are 6, 1 and -1.5.
    assert answer("trend_slopes", readings) == [("A", "O3", 3, 1)]
    network = {
        row[3]: row[4:]
        for row in answer("period_rollup", readings)
        if row[1] == "network"
    }
    assert network["2023-03"] == network["2023"] == (1, 16, 16, 10)
    assert (network["2025"], network["all"]) == ((2, 56, 99, None), (4, 34.5, 99, None))


def test_bias_counts_only_hours_with_five_stations(answer):
    readings = [
        reading(None, s, START, co=value) for s, value in zip(LABELS, [8, 1, 4, 2, 9])
    ]
    readings += [reading(None, s, hour(1), co=50) for s in LABELS[:4]]
    assert answer("network_bias", readings)[0] == (
        "A",
        "CO",
        date(2024, 2, 1),
        1,
        8,
        4,
        2,
    )


def test_sensor_range_bounds_are_inclusive(answer):
    values = {0: 0, 0.5: 360, 1: 360.5, 2: float("nan"), 3: None}
    group_key = ("A", date(2024, 2, 1), "NO2")
    assert (*group_key, 1, 2, 2, 0, 360, 180) in answer(
        "value_profile", make_reading_series("A", "no2", values)
    )
    assert (*group_key, 1, 1 / (29 * 24)) in answer(
        "data_capture", make_reading_series("A", "no2", values)
    )


def test_correlation_requires_24_hours_and_nonzero_variance(answer):
    readings = [
        reading(None, "A", hour(n), o3=2 * n, tmp=40 - n, hr=50, vv=n or None)
        for n in range(24)
    ]
    result = [row[2:] for row in answer("weather_correlation", readings)]
    assert result == [("HR", 24, None), ("TMP", 24, pytest.approx(-1))]


def test_latest_weather_failure_blocks_month_despite_earlier_success(answer):
    attempts = [
        dict(run_state="success", started_at=hour(0), ended_at=hour(1)),
        dict(run_state="success", started_at=hour(1), ended_at=hour(3)),
        dict(run_state="failed", started_at=hour(1), error_text="busy\nsecond line"),
        dict(run_state="failed", error_text="Timeout"),
    ]
    task = dict(station="A", family="METEO", date_from=day(0))
    runs = [{**task, **attempt, "attempt_id": n} for n, attempt in enumerate(attempts)]
    status = answer("monthly_run_status", task_runs=runs)
    assert status == [("A", date(2024, 2, 1), 4, "failed", None, "blocked")]
    reliability = answer("task_reliability", task_runs=runs)
    assert reliability == [("A", "METEO", 4, 2, 2, 5400, 7200, "Timeout")]

    raw_files = [download(1, b"x", "B"), download(2, b"x", "b")]
    reconciliation = answer(
        "landing_reconciliation", task_runs=runs, raw_files=raw_files
    )
    assert {row[0]: row[-1] for row in reconciliation if row[-1] != "pending"} == {
        "2024/2/METEO/A.xlsx": "lost",
        "2024/3/METEO/B.xlsx": "unrecorded",
        "2024/3/METEO/b.xlsx": "unexpected",
    }


def test_download_audits_detect_overwrites_duplicates_and_slug_collisions(answer):
    raw_files = [
        download(n, content, "A") for n, content in enumerate([b"x", b"x", b"yy"])
    ]
    raw_files += [
        download(3, b"x", "Á.", date_to=date(2024, 3, 30)),
        download(4, b"x", "a"),
    ]
    key = "2024/3/METEO/A.xlsx"
    assert answer("overwrite_audit", raw_files=raw_files) == [(key, 4, 2, 2, 3, True)]
    assert [row[1:] for row in answer("duplicate_downloads", raw_files=raw_files)] == [
        (1, 4, 2, 0, key)
    ]
    collisions = answer("slug_collisions", raw_files=raw_files)
    assert collisions == [("A", "A", 2, True, 3), ("Á.", "A", 2, False, 1)]


def test_unknown_stations_get_closest_match_suggestion_and_are_not_landed(answer):
    times = {
        "ab": START,
        "axyz": None,
        "awxyz": START,
        "A": "2025-12-01",
        "B": "2023-01-01",
    }
    readings = [reading(None, station, ts) for station, ts in times.items()]
    assert answer("station_suggestions", readings) == [
        ("ab", 1, "B", 1),
        ("awxyz", 1, None, None),
        ("axyz", 1, "A", 3),
    ]
    reasons = [row[-1] for row in answer("unlanded_readings", readings)]
    assert reasons == ["unknown_station"] * 3 + ["outside_span"]


def test_correction_takes_precedence_over_reading_received_at_same_time(answer):
    values = {0: 10, 1: 10, 2: 20, 3: None}
    readings = [
        reading(None, "A", START, hour(n), no2=value) for n, value in values.items()
    ]
    history = answer(
        "value_history", readings, corrections=[correction(1, 0, "NO2", 15, hour(2))]
    )
    assert [row[3:] for row in history] == [
        (1, 10, "reading", hour(0), hour(2)),
        (2, 15, "correction", hour(2), hour(3)),
        (3, None, "reading", hour(3), None),
    ]
