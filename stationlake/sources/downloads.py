"""Reader for workbooks stored at ``year/month/FAMILY/slug.xlsx``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    element_at,
    last_day,
    lit,
    make_date,
    regexp_replace,
    split,
    xxhash64,
)


def read_stored_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Read the non-empty workbooks under ``root`` as a downloads table for validation or loading.

    Metadata comes from the object key alone: ``station`` is the slug, and the date range covers the
    whole month. ``seq`` is a hash that identifies the file and does not reflect download order.
    """
    df = spark.read.format("binaryFile").load(
        f"{root}/[0-9]*/[0-9]*/*", pathGlobFilter="*.xlsx"
    )
    year, month, family, file_name = (
        element_at(split("path", "/"), i) for i in range(-4, 0)
    )
    month_start = make_date(year.cast("int"), month.cast("int"), lit(1))
    return df.select(
        xxhash64(year, month, family, file_name).alias("seq"),
        regexp_replace(file_name, r"\.xlsx$", "").alias("station"),
        family.alias("family"),
        month_start.alias("date_from"),
        last_day(month_start).alias("date_to"),
        "content",
    )
