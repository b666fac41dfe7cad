"""Ingestion queries over a data directory. Output tables are written to a new run directory."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.sources import consolidation, exports, workbooks
from stationlake.sources.tables import Dataset
from stationlake.storage.scratch import unique_run_path


def readings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text exports into a typed table, quarantining invalid lines."""
    lines_df = Dataset(spark, data_dir).table("export_lines")
    return exports.load_exports(lines_df, unique_run_path(spark, "readings_scan"))


def workbook_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each download is a readable workbook for the requested family and period."""
    return workbooks.workbook_check(Dataset(spark, data_dir).table("raw_files"))


def workbook_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cells of all downloaded workbooks into one long-format table."""
    downloads_df = Dataset(spark, data_dir).table("raw_files")
    return workbooks.load_workbooks(
        downloads_df, unique_run_path(spark, "workbook_values")
    )


def workbook_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all downloaded workbooks into one validated row per station and timestamp."""
    dataset = Dataset(spark, data_dir)
    root = unique_run_path(spark, "workbook_consolidation")
    downloads_df = dataset.table("raw_files")
    return consolidation.consolidate_workbooks(
        downloads_df, dataset.stations, dataset.limits, root
    )
