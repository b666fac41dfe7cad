"""Land and query the readings of an air-quality network."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from stationlake.errors import InvalidRequest, VerificationFailed
from stationlake.functions.clock import DAY_END, DAY_START
from stationlake.landing import (
    archive,
    backfill,
    corrections,
    downloads,
    export,
    extracts,
)
from stationlake.landing.configured import backfill_configured
from stationlake.landing.repair import repair_landing
from stationlake.landing.sync import sync_store
from stationlake.landing.zone import LandingZone
from stationlake.operators.selection import station_filter
from stationlake.plans.backfill import FULL_SCHEDULE, Schedule, planned_extracts
from stationlake.registry import all_queries
from stationlake.session import local_session
from stationlake.sources.consolidation import consolidate_workbooks
from stationlake.sources.tables import Dataset
from stationlake.storage.buckets import Bucket
from stationlake.streaming.feed import read_feed
from stationlake.streaming.ingest import incremental_landing

logger = logging.getLogger("stationlake")

Command = Callable[[Dataset, argparse.Namespace], None]

_CREDENTIAL_ENV_VARS = ("AWS_ACCESS_KEY_ID", "AWS_SECRET_ACCESS_KEY")


def _extract(data: Dataset, args: argparse.Namespace) -> None:
    """Land one station's values of one family in one time range."""
    time_range = (args.date_from, args.date_to, args.time_from, args.time_to)
    extract = extracts.Extract(args.station, args.family, *time_range)
    if args.workbook:
        file = extracts.export_extract(
            data.readings, data.stations, args.root, extract
        ).first()
        logger.info("wrote %d readings to %s", file.n_readings, file.landing_key)
    else:
        landed = extracts.land_extract(data.readings, data.stations, args.root, extract)
        logger.info("landed %d readings", landed.count())


def _backfill(data: Dataset, args: argparse.Namespace) -> None:
    """Land both families month by month, for all stations or for the named ones."""
    backfill_args = (data.readings, data.stations, args.root, _build_schedule(args))
    if args.station is None:
        backfill.monthly_backfill(*backfill_args)
    else:
        backfill_configured(args.station, *backfill_args, strict=True)


def _catch_up(data: Dataset, args: argparse.Namespace) -> None:
    """Land the months that neither the ledger nor the scheduler's history covers."""
    n_landed = backfill.catch_up(
        data.readings,
        data.stations,
        args.root,
        data.table("task_runs"),
        _build_schedule(args),
    )
    logger.info("landed %d extracts", n_landed)


def _land_requests(data: Dataset, args: argparse.Namespace) -> None:
    """Land all hand-typed requests; the last one wins each key."""
    extracts.land_requests(
        data.table("requests"), data.readings, data.stations, args.root
    )


def _land_downloads(data: Dataset, args: argparse.Namespace) -> None:
    """Store the downloaded workbooks unopened at their keys."""
    stored_files = downloads.raw_file_landing(data.table("raw_files"), args.root)
    logger.info("stored %d files", stored_files.count())


def _migrate(data: Dataset, args: argparse.Namespace) -> None:
    """Refile the downloads under a new root, with one key per station, family and month."""
    downloads.migrate_keys(data.table("raw_files"), data.stations, args.root)


def _correct(data: Dataset, args: argparse.Namespace) -> None:
    """Merge the reviewed corrections into a landing."""
    corrections.apply_corrections(
        LandingZone(data.spark, args.root), data.table("corrections")
    )


def _verify(data: Dataset, args: argparse.Namespace) -> None:
    """Check that every folder of a landing holds the rows that the ledger records."""
    discrepancies = LandingZone(data.spark, args.root).discrepancies()
    if n_keys := discrepancies.count():
        discrepancies.show(truncate=False)
        raise VerificationFailed(
            f"{n_keys} keys differ from the ledger; land them again"
        )


def _repair(data: Dataset, args: argparse.Namespace) -> None:
    """Compare a landing with the readings value by value, and land again what differs."""
    repaired = repair_landing(
        data.readings, data.stations, args.root, _build_schedule(args)
    )
    logger.info("repaired %d extracts", repaired.count())


def _consolidate(data: Dataset, args: argparse.Namespace) -> None:
    """Merge the downloaded workbooks into one table with a row per station and time."""
    consolidate_workbooks(
        data.table("raw_files"), data.stations, data.limits, args.root
    )


def _sync(data: Dataset, args: argparse.Namespace) -> None:
    """Send the new and changed files of a landing of workbooks to a folder or bucket."""
    store = args.store
    if args.endpoint:
        credentials = [os.environ.get(name) for name in _CREDENTIAL_ENV_VARS]
        if not all(credentials):
            raise InvalidRequest(
                f"--endpoint needs {' and '.join(_CREDENTIAL_ENV_VARS)}"
            )
        store = Bucket(args.endpoint, *credentials, args.store)
    action_counts = sync_store(data.spark, args.root, store).groupBy("action").count()
    logger.info("files by action: %s", dict(action_counts.collect()))


def _compact(data: Dataset, args: argparse.Namespace) -> None:
    """Copy a landing into a new archive of few large files."""
    archive.compact(LandingZone(data.spark, args.root), args.archive)


def _export(data: Dataset, args: argparse.Namespace) -> None:
    """Write one XLSX workbook per month and family, for all stations or for one."""
    planned = planned_extracts(data.stations, _build_schedule(args))
    if args.station is not None:
        planned = station_filter(planned, data.stations, args.station)
        if planned.isEmpty():
            raise InvalidRequest(f"{args.station!r} has no storage name of its own")
    workbooks = export.export_workbooks(data.readings, planned, args.root)
    logger.info("wrote and checked %d workbooks", workbooks.count())


def _follow(data: Dataset, args: argparse.Namespace) -> None:
    """Land the readings files that arrive in a folder, resuming where the last run stopped."""
    feed = read_feed(data.spark, args.source, files_per_batch=args.files_per_batch)
    streaming_query = incremental_landing(
        feed,
        data.stations,
        args.root,
        args.checkpoint,
        _build_schedule(args),
        args.every,
    )
    streaming_query.awaitTermination()


def _query(data: Dataset, args: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or store them all."""
    result = all_queries()[args.name](data.spark, data.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_schedule(args: argparse.Namespace) -> Schedule:
    return Schedule(args.first_month, args.last_month, args.time_from, args.time_to)


def _build_parser() -> argparse.ArgumentParser:
    root_opts, time_opts, month_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    root_opts.add_argument(
        "--root", required=True, help="landing root, created if absent"
    )
    time_opts.add_argument("--time-from", default=DAY_START, metavar="HH:MM")
    time_opts.add_argument("--time-to", default=DAY_END, metavar="HH:MM")
    month_opts.add_argument(
        "--first-month", default=FULL_SCHEDULE.first_month, metavar="YYYY-MM"
    )
    month_opts.add_argument(
        "--last-month", default=FULL_SCHEDULE.last_month, metavar="YYYY-MM"
    )

    parser = argparse.ArgumentParser(prog="stationlake", description=__doc__)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    extract_cmd = add_command("extract", _extract, root_opts, time_opts)
    extract_cmd.add_argument(
        "--station", required=True, help="a label, or a piece of exactly one"
    )
    extract_cmd.add_argument("--family", required=True, help="METEO or CONTAMINANTE")
    extract_cmd.add_argument("--date-from", required=True, metavar="YYYY-MM-DD")
    extract_cmd.add_argument("--date-to", required=True, metavar="YYYY-MM-DD")
    extract_cmd.add_argument(
        "--workbook", action="store_true", help="store it as an XLSX file"
    )

    backfill_cmd = add_command("backfill", _backfill, root_opts, month_opts, time_opts)
    backfill_cmd.add_argument(
        "--station", action="append", help="a label, or a piece of exactly one"
    )

    add_command("catch-up", _catch_up, root_opts, month_opts, time_opts)
    add_command("land-requests", _land_requests, root_opts)
    add_command("land-downloads", _land_downloads, root_opts)
    add_command("migrate", _migrate, root_opts)
    add_command("correct", _correct, root_opts)
    add_command("verify", _verify, root_opts)
    add_command("repair", _repair, root_opts, month_opts, time_opts)
    add_command("consolidate", _consolidate, root_opts)
    add_command("compact", _compact, root_opts).add_argument(
        "--archive", required=True, help="a new folder"
    )

    export_cmd = add_command("export", _export, root_opts, month_opts, time_opts)
    export_cmd.add_argument("--station", help="a label, or a piece of exactly one")

    sync_cmd = add_command("sync", _sync, root_opts)
    sync_cmd.add_argument(
        "--store", required=True, help="a folder, or with --endpoint a bucket"
    )
    sync_cmd.add_argument(
        "--endpoint", help=f"an S3-compatible store; set {_CREDENTIAL_ENV_VARS}"
    )

    follow_cmd = add_command("follow", _follow, root_opts, month_opts, time_opts)
    follow_cmd.add_argument(
        "--source", required=True, help="folder in which Parquet files arrive"
    )
    follow_cmd.add_argument(
        "--checkpoint", required=True, help="folder for the saved progress"
    )
    follow_cmd.add_argument(
        "--every", help="keep running at this interval, such as '1 hour'"
    )
    follow_cmd.add_argument("--files-per-batch", type=int)

    query_cmd = add_command("query", _query)
    query_cmd.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query_cmd.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, 1 if verification fails, or 2 for an invalid request."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    if args.local_cores:
        spark = local_session(args.local_cores)
    else:
        spark = SparkSession.builder.getOrCreate()
    try:
        args.run(Dataset(spark, args.data), args)
    except InvalidRequest as error:
        logger.error("%s", error)
        return 2
    except VerificationFailed as error:
        logger.error("%s", error)
        return 1
    return 0
