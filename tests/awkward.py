"""Test data for a small synthetic station network, with a high density of edge cases.

Readings occur several times an hour and span a year boundary, a leap day, the daylight saving
gap and both ends of the backfill range. All malformed strings and files are synthetic.
"""

import math
import random
import unicodedata
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from stationlake.landing.queries import CONFIGURED_STATION
from stationlake.parameters import CODES, value_columns
from tests.build import arrow_table, at, correction, download, reading, request

REPORTING_STATIONS = [
    CONFIGURED_STATION,
    "Plaza Quelmor",
    "Av. Peñalba",
    "Av Penalba",
    "007",
    "all",
    "観測局",
]
STATION_LABELS = [*REPORTING_STATIONS, "Paseo Nº 2", "Paseo Nº 2 (Depósito)", "x" * 201]
STATION_INPUTS = [
    *STATION_LABELS,
    *("quelmor", "Paseo", "Plaza Quelmor ", "Plza Qelmor", "Plaza Quelmorxxxx"),
    *("08", "", "..", None),
    unicodedata.normalize("NFD", CONFIGURED_STATION),
]
FAMILY_INPUTS = [
    *["METEO", "CONTAMINANTE"] * 4,
    *("meteo", "contaminantes", "METEO\n", "../x", "ß", "", None),
]

_READING_PERIODS = {
    "1969-12-31 21:00": 6,
    "2022-12-31 20:00": 8,
    "2023-03-30 00:00": 50,
    "2024-02-28 22:00": 30,
    "2024-03-30 20:00": 34,
    "2024-12-31 12:00": 40,
    "2025-06-30 18:00": 12,
    "2025-09-30 17:00": 9,
    "2025-11-30 22:00": 4,
}
_OFFSETS = [timedelta(seconds=s) for s in (0, 600, 1800, 2400.25, 3570, 3599.999999)]
_DELAYS = [timedelta(seconds=s) for s in (-5, 0, 3, 3, 3, 3600, 3600.000001, 4e6, 9e7)]
_EDGE_CASE_VALUES = [None, None, None, -999.0, 9999.0, math.nan, math.inf, 0.0, 360.0]


def write_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    readings = _make_readings(rng)
    tables = {
        "stations": [
            {"station_id": 90 - 7 * n, "station": s}
            for n, s in enumerate(STATION_LABELS)
        ],
        "parameter_limits": _make_limits(),
        "readings": readings,
        "corrections": _make_corrections(rng, readings),
        "requests": [_make_request(rng, i) for i in range(500)],
        "task_runs": [_make_attempt(rng, i) for i in range(400)],
        "raw_files": [_make_download(rng, i) for i in range(-150, 150)],
        "export_lines": _make_export_lines(),
    }
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")


def _make_limits() -> list[dict]:
    """Build parameter limits that omit CO2 and include NOX, which is not measured."""
    mean_limits = {
        "PM10": (30, 35),
        "NO2": (40, None),
        "O3": (None, 38),
        "CO": (0, None),
        "HR": (40, 1),
    }
    return [
        dict(
            code=code,
            unit="u",
            low=0.0,
            high=360.0,
            hourly_limit=hourly,
            daily_limit=daily,
        )
        for code in (*CODES, "NOX")
        for hourly, daily in [mean_limits.get(code, (None, None))]
        if code != "CO2"
    ]


def _make_readings(rng: random.Random) -> list[dict]:
    rows = []

    def add_reading(station, ts, levels):
        values = {
            name: rng.choice(_EDGE_CASE_VALUES) if rng.random() < 0.08 else level
            for name, level in levels.items()
        }
        received_at = (ts or at("2024-01-01")) + rng.choice(_DELAYS)
        rows.append(reading(3 * len(rows) - 500, station, ts, received_at, **values))

    for station in REPORTING_STATIONS:
        levels = dict.fromkeys(value_columns(), 30.0)
        for start, n_hours in _READING_PERIODS.items():
            for hour in range(n_hours):
                for offset in sorted(
                    rng.sample(_OFFSETS, rng.choice([0, 1, 1, 1, 2, 2, 3, 5]))
                ):
                    for name in levels:
                        if rng.random() < {"so2": 0.03, "prb": 0}.get(name, 0.6):
                            levels[name] = rng.choice(
                                [10.0, 20.0, 30.0, 40.0, 40.5, 190.0]
                            )
                    for _ in range(rng.choice([1] * 12 + [2, 3])):
                        add_reading(
                            station, at(start) + timedelta(hours=hour) + offset, levels
                        )
    for station in STATION_INPUTS:
        add_reading(station, None, levels)
        add_reading(
            station, at("2024-03-31 02:30"), {"vv": 0.2, "dd": 10.0, "no2": 5.0}
        )
        add_reading(station, at("2024-07-07 07:00"), {})
    rows += rng.sample(rows, 60) + [rows[900]] * 500
    rng.shuffle(rows)
    return rows


def _make_corrections(rng: random.Random, readings: list[dict]) -> list[dict]:
    targets = (
        rng.sample(readings, 50) + [row for row in readings if row["ts"] is None][:3]
    )
    rows = [correction(-1, 10**12, "NO2", 1.0)]
    for correction_id in range(250):
        target = rng.choice(targets)
        code = rng.choice(["NO2", "NO2", "CO", "HR", "no2", "NOX"])
        issued_at = target["received_at"] + timedelta(
            hours=rng.choice([-9000, 0, 0.1, 5, 20000])
        )
        value = rng.choice([None, 20.0, 30.0, math.nan])
        rows.append(
            correction(correction_id, target["reading_id"], code, value, issued_at)
        )
    return rows + rows[:30]


def _make_request(rng: random.Random, request_id: int) -> dict:
    valid_dates = [
        "2022-12-31",
        "2024-01-31",
        "2024-02-29",
        "2024-03-01",
        "2024-03-31",
        "2025-01-01",
    ]
    invalid_dates = [
        "2023-02-29",
        "2024-3-1",
        "2024-03-01\n",
        "0000-01-01",
        "٢٠٢٤-٠٣-٠١",
        "",
        None,
    ]
    dates = sorted(rng.choices(valid_dates, k=2), reverse=rng.random() < 0.05)
    if rng.random() < 0.5:
        dates[1] = dates[0]
    if rng.random() < 0.1:
        dates[rng.randrange(2)] = rng.choice(invalid_dates)
    times = [None, "00:00", "02:29", "02:30", "12:40", "23:59"] * 8 + [
        "24:00",
        "7:05",
        "",
        "12:60",
    ]
    station = rng.choice(STATION_INPUTS + REPORTING_STATIONS[:2] * 5)
    return request(
        request_id, station, rng.choice(FAMILY_INPUTS), *dates, *rng.choices(times, k=2)
    )


def _make_attempt(rng: random.Random, attempt_id: int) -> dict:
    started_at = rng.choice(
        [None, *map(at, ["2024-03-31 02:30:03", "2024-04-01", "2025-02-01"])]
    )
    duration = timedelta(
        seconds=rng.choice([-1, 0, 7, 7, 12.5, 3600.000001, rng.uniform(1, 90)])
    )
    return dict(
        attempt_id=attempt_id,
        station=rng.choice([*REPORTING_STATIONS, "Unidad móvil"]),
        family=rng.choice(["METEO", "CONTAMINANTE"] * 5 + ["meteo"]),
        date_from=rng.choice([date(2022, 12, 1), date(2024, 3, 1), date(2024, 12, 31)]),
        run_state=rng.choice(
            ["success", "failed", "failed", "running", "upstream_failed", None]
        ),
        started_at=started_at,
        ended_at=(
            started_at + duration
            if isinstance(started_at, datetime) and attempt_id % 9
            else None
        ),
        error_text=rng.choice(
            [None, "", "\nsecond line", "timeout\r\nat step 2", "Zeta", "época"]
        ),
    )


def _make_download(rng: random.Random, index: int) -> dict:
    return download(
        index**7,
        rng.choice(
            [None, b"", b"\x00\xff", b"<html>busy</html>", b"PK", rng.randbytes(40)]
        ),
        rng.choice(STATION_INPUTS + REPORTING_STATIONS[:2] * 8),
        rng.choice(FAMILY_INPUTS),
        date_from=rng.choice(
            [None, date(2022, 1, 1), date(2024, 3, 9), *[date(2024, 3, 1)] * 5]
        ),
        date_to=rng.choice([None, date(2024, 3, 20), date(2024, 3, 31)]),
    )


def _make_export_lines() -> list[dict]:
    def make_line(station="A", ts="2024-03-31 02:30:00", first_value="1", n_values=13):
        return ";".join([station, ts, first_value, *["-2.50"] * (n_values - 2), ""])

    numbers = [
        "",
        "007",
        "-0",
        "1.",
        ".5",
        "+1",
        "1e3",
        "1,5",
        " 1",
        "NaN",
        "-",
        "١",
        "1d",
    ]
    invalid_timestamps = [
        "2024-02-30 00:00:00",
        *(f"2024-01-01 {t}" for t in ("24:00:00", "00:00:60", "00:00")),
    ]
    lines = [
        *(
            None,
            "",
            " ",
            make_line(),
            make_line(),
            make_line() + "\n",
            make_line() + make_line(),
        ),
        *(make_line(station=station) for station in ("", " ", '"B', "観測局")),
        *(make_line(first_value=number) for number in numbers),
        *(make_line(ts=ts) for ts in invalid_timestamps),
        *(make_line(n_values=count) for count in (12, 14)),
    ]
    return [
        dict(line_id=n, file_name="a.csv", line_text=text)
        for n, text in enumerate(lines)
    ]
