"""End-to-end tests for the CLI, covering exit codes and output files."""

from functools import partial
from pathlib import Path

import pytest

from stationlake.cli import main
from stationlake.landing.zone import LandingZone
from stationlake.sources.tables import Dataset
from tests.build import data_files
from tests.compare import assert_same_rows

MARCH_ARGS = ("--first-month", "2024-03", "--last-month", "2024-03")


@pytest.fixture
def run(spark, awkward_tables):
    return lambda *args: main(["--data", awkward_tables, *map(str, args)])


def test_extract_requires_unambiguous_station(run, root, caplog):
    date_args = (
        "--date-from",
        "2024-03-30",
        "--date-to",
        "2024-03-31",
        "--time-to",
        "06:00",
    )
    extract = partial(
        run, "extract", "--root", root, "--family", "meteo", *date_args, "--station"
    )
    assert extract("Paseo") == 2
    assert "several stations match" in caplog.text
    assert not Path(root).exists()
    assert extract("quelmor") == 0
    assert Path(root, "year=2024/month=3/family=METEO/station_slug=quelmor").is_dir()


def test_invalid_station_leaves_files_unchanged(run, root):
    for station in ("quelmor", "Avda. Río Zarván (Glorieta)"):
        assert run("backfill", "--root", root, "--station", station, *MARCH_ARGS) == 0
    landed_files = data_files(root)
    assert any("station_slug=quelmor" in name for name in landed_files)
    for command in ("backfill", "export"):
        for invalid_station in ("Avda. Rio Zarvan (Glorieta)", "Paseo", "Av. Peñalba"):
            assert (
                run(command, "--root", root, "--station", invalid_station, *MARCH_ARGS)
                == 2
            )
    assert data_files(root) == landed_files


def test_exports_and_syncs_workbooks_for_single_station(run, root, tmp_path):
    station_args = ("--root", root, "--station", "Plaza Quelmor")
    date_args = ("--date-from", "2024-12-31", "--date-to", "2025-01-01")
    assert (
        run("extract", *station_args, "--family", "meteo", *date_args, "--workbook")
        == 0
    )
    assert run("export", *station_args, *MARCH_ARGS) == 0
    assert run("sync", "--root", root, "--store", tmp_path / "store") == 0
    assert set(data_files(tmp_path / "store")) == set(data_files(root))
    assert set(data_files(root)) == {
        "2024/12/METEO/Plaza_Quelmor.xlsx",
        "2024/3/METEO/Plaza_Quelmor.xlsx",
        "2024/3/CONTAMINANTE/Plaza_Quelmor.xlsx",
    }


def test_streaming_follow_matches_batch_backfill(spark, run, awkward_tables, tmp_path):
    batch, stream, inbox = (
        str(tmp_path / name) for name in ("batch", "stream", "inbox")
    )
    Dataset(spark, awkward_tables).readings.repartition(3).write.parquet(inbox)
    stream_args = ("--checkpoint", tmp_path / "progress", "--files-per-batch", 2)
    assert (
        run("follow", "--source", inbox, "--root", stream, *stream_args, *MARCH_ARGS)
        == 0
    )
    assert run("backfill", "--root", batch, *MARCH_ARGS) == 0
    assert_same_rows(
        LandingZone(spark, stream).read(), LandingZone(spark, batch).read()
    )


def test_landing_zone_lifecycle(spark, run, root, tmp_path):
    assert run("backfill", "--root", root, "--station", "007", *MARCH_ARGS) == 0
    assert run("catch-up", "--root", root, "--last-month", "2024-03") == 0
    assert run("correct", "--root", root) == 0
    assert run("compact", "--root", root, "--archive", tmp_path / "archive") == 0
    ledger_total = (
        LandingZone(spark, root).ledger.read().groupBy().sum("n_rows").first()[0]
    )
    assert spark.read.parquet(str(tmp_path / "archive")).count() == ledger_total > 0

    assert run("verify", "--root", root) == 0
    data_file = Path(root, min(data_files(root)))
    data_file.with_name("copy.parquet").write_bytes(data_file.read_bytes())
    assert run("verify", "--root", root) == 1
    assert run("repair", "--root", root, "--last-month", "2024-03") == 0
    assert run("verify", "--root", root) == 0


@pytest.mark.parametrize(
    "command",
    [["land-requests"], ["land-downloads"], ["migrate"], ["export", *MARCH_ARGS]],
)
def test_commands_write_data_files_under_root(run, root, command):
    assert run(*command, "--root", root) == 0
    assert data_files(root)


def test_query_prints_or_writes_result(spark, run, root, capsys):
    assert run("query", "backfill_plan") == 0
    assert "date_from" in capsys.readouterr().out
    assert run("query", "backfill_plan", "--output", root) == 0
    assert spark.read.parquet(root).count() == 700
