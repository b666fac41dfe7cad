"""Test selecting readings by time range, station and parameter family."""

import pytest

from stationlake.errors import AmbiguousStation, InvalidRequest, UnknownStation
from stationlake.operators import selection
from stationlake.operators.catalog import resolve_station, resolve_stations
from stationlake.operators.extraction import backfill_extract
from stationlake.plans.backfill import Schedule, backfill_plan
from stationlake.sources.tables import Dataset, readings_scan
from tests.build import catalog, reading, collect_sorted, table

LABELS = ("Paseo Sur", "Paseo Sur (Depósito)", "Plaza 100% [Vieja]", "Av. España")


def test_time_range_includes_entire_end_minute(spark):
    timestamps = [
        "2025-08-31 23:59:59.999999",
        "2025-09-01 00:00:00",
        "2025-09-30 23:59:30",
        "2025-10-01 00:00:00",
        None,
    ]
    readings = table(
        spark, "readings", [reading(n, "A", ts) for n, ts in enumerate(timestamps)]
    )
    september = selection.time_range_filter(readings, "2025-09-01", "2025-09-30")
    assert collect_sorted(september, "reading_id") == [(1,), (2,)]
    last_minute = selection.time_range_filter(
        readings, "2025-09-30", "2025-09-30", "23:59"
    )
    assert collect_sorted(last_minute, "reading_id") == [(2,)]


@pytest.mark.parametrize(
    "span",
    [
        ("2025-09-02", "2025-09-01"),
        ("2025-09-01", "2025-09-01", "10:01", "10:00"),
        ("2025-02-29", "2025-03-01"),
        ("2025-9-1", "2025-09-30"),
        ("2025-09-01", "2025-09-30", "00:00", "24:00"),
        ("2025-09-01", None),
    ],
)
def test_rejects_malformed_and_reversed_ranges(spark, span):
    with pytest.raises(InvalidRequest):
        selection.time_range_filter(table(spark, "readings", []), *span)


@pytest.mark.parametrize(
    "arguments",
    [("2024-02", "2024-01"), ("2024-13", "2025-01"), ("2024-01", "2024-02", "7:00")],
)
def test_rejects_invalid_schedules(arguments):
    with pytest.raises(InvalidRequest):
        Schedule(*arguments)


def test_scalar_and_dataframe_station_resolution_agree(spark):
    stations = catalog(spark, *LABELS)
    expected = {
        "Paseo Sur": LABELS[0],
        "DEPÓS": LABELS[1],
        "% [": LABELS[2],
        "ñ": LABELS[3],
    }
    unknown = ["Espana", "Paseo Sur  ", "P_seo", None]
    ambiguous = ["paseo sur", "a", ""]

    for text, label in expected.items():
        assert resolve_station(stations, text) == label
    for texts, error in ((unknown, UnknownStation), (ambiguous, AmbiguousStation)):
        for text in texts:
            with pytest.raises(error):
                resolve_station(stations, text)

    requests = table(
        spark, "requests", [{"station": t} for t in (*expected, *unknown, *ambiguous)]
    )
    actual = {
        row.station_text: row for row in resolve_stations(requests, stations).collect()
    }
    assert {
        text: row.station for text, row in actual.items() if row.station
    } == expected
    assert [actual[text].n_hits for text in unknown + ambiguous] == [
        0,
        0,
        0,
        0,
        2,
        4,
        4,
    ]


def test_unknown_family_defaults_to_weather_unless_strict(spark):
    readings = table(spark, "readings", [])

    def get_selected_columns(family, **options):
        return " ".join(
            selection.parameter_family_select(readings, family, **options).columns[3:]
        )

    assert get_selected_columns("Contaminante") == "pm10 pm25 no2 o3 so2 co co2"
    assert (
        get_selected_columns("contaminantes")
        == get_selected_columns("CONTAMINANTE ")
        == "r dd vv tmp prb hr"
    )
    assert get_selected_columns("meteo", strict=True) == "r dd vv tmp prb hr"
    with pytest.raises(InvalidRequest):
        get_selected_columns("contaminantes", strict=True)
    with pytest.raises(InvalidRequest):
        get_selected_columns(None)


def test_extract_prunes_columns_and_pushes_down_filters(spark, tiny_tables, capsys):
    dataset = Dataset(spark, tiny_tables)
    extract = selection.station_extract(
        dataset.readings,
        dataset.stations,
        "quelmor",
        "meteo",
        "2025-09-01",
        "2025-09-30",
    )
    extract.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(station,Plaza Quelmor)" in plan
    assert "LessThan(ts,2025-10-01T00:00)" in plan
    assert "pm10" not in plan
    assert "Exchange" not in plan


def test_backfill_extracts_use_one_scan_without_shuffle(spark, tiny_tables, capsys):
    dataset = Dataset(spark, tiny_tables)
    backfill_extract(dataset.readings, backfill_plan(dataset.stations)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert plan.count("readings.parquet") == 1
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_readings_scan_prunes_month_partitions(spark, tmp_path):
    march = table(spark, "readings", [reading(1, "A", "2024-03-31 12:00")])
    march.write.parquet(str(tmp_path / "month_start=2024-03-01"))
    # Write a deliberately corrupt file so that any query scanning this partition fails.
    (tmp_path / "month_start=2024-04-01").mkdir()
    (tmp_path / "month_start=2024-04-01/part.parquet").write_text("not Parquet")

    readings = readings_scan(spark, str(tmp_path))
    assert (
        selection.time_range_filter(readings, "2024-03-15", "2024-03-31").count() == 1
    )
    plan = backfill_plan(catalog(spark, "A"), Schedule("2024-02", "2024-03"))
    assert backfill_extract(readings, plan).count() == 13
