"""Audits of manually entered station names: fuzzy-match suggestions and slug collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
)

from stationlake.functions.naming import station_slug
from stationlake.storage.scratch import write_checkpoint

MAX_EDITS = 3


def station_suggestions(
    station_names: DataFrame, stations: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Suggest the closest catalog label within ``max_edits`` for each unmatched ``station`` name.

    Matching uses lowercase slugs, so it ignores case, accents and punctuation. Ties are broken by
    the lowest ``station_id``. Names with no match get a null station and distance.
    """
    unmatched = write_checkpoint(
        station_names.filter(col("station").isNotNull())
        .groupBy("station")
        .agg(count("*").alias("n_rows"))
        .join(stations, "station", "left_anti")
        .withColumnRenamed("station", "station_text")
        .withColumn("typed", lower(station_slug("station_text")))
    )
    labels = stations.withColumn("label", lower(station_slug("station")))
    best_matches = (
        _find_fuzzy_matches(unmatched.select("typed").distinct(), labels, max_edits)
        .groupBy("typed")
        .agg(F.min(struct("distance", "station_id", "station")).alias("nearest"))
    )
    return unmatched.join(best_matches, "typed", "left").select(
        "station_text", "n_rows", "nearest.station", "nearest.distance"
    )


def _find_fuzzy_matches(
    input_slugs: DataFrame, labels: DataFrame, max_edits: int
) -> DataFrame:
    """Find all non-empty ``typed`` and ``label`` pairs within ``max_edits`` using an equi-join.

    Each label is split into ``max_edits + 1`` segments, so any matching string must contain at
    least one segment unchanged, shifted by at most ``max_edits`` positions (Li et al.,
    "Pass-Join", VLDB 2011). Levenshtein distance is only computed for pairs that share a segment.
    """
    label_length = col("size")
    segment_idx = col("piece_no")
    segment_indices = explode(sequence(lit(0), lit(max_edits)))
    offsets = explode(sequence(lit(-max_edits), lit(max_edits)))

    def get_boundary(idx: Column) -> Column:
        return floor(label_length * idx / (max_edits + 1)).cast("int")

    def extract_segment(col_name: str, shift: Column) -> Column:
        start = greatest(get_boundary(segment_idx) + shift, lit(0)) + 1
        return col(col_name).substr(
            start, get_boundary(segment_idx + 1) - get_boundary(segment_idx)
        )

    labels = labels.withColumn("size", length("label")).filter(label_length > 0)
    label_segments = labels.withColumn("piece_no", segment_indices).withColumn(
        "piece", extract_segment("label", lit(0))
    )
    probes = (
        input_slugs.filter(col("typed") != "")
        .withColumn("longer_by", offsets)
        .withColumn("size", length("typed") + col("longer_by"))
        .withColumn("piece_no", segment_indices)
        .withColumn("shift", offsets)
        .withColumn("piece", extract_segment("typed", col("shift")))
    )
    candidates = probes.join(label_segments, ["size", "piece_no", "piece"])
    distance = levenshtein("typed", "label", max_edits)
    return candidates.withColumn("distance", distance).filter(col("distance") >= 0)


def slug_collisions(
    stations: DataFrame, requests: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Find station names whose slug is empty or collides with another name's slug."""
    station_names = (
        stations.select("station", lit("catalog").alias("source"))
        .union(requests.select("station", lit("request")))
        .union(downloads.select("station", lit("file")))
    )
    name_stats = write_checkpoint(
        station_names.filter(col("station").isNotNull())
        .groupBy(col("station").alias("station_text"))
        .agg(
            bool_or(col("source") == "catalog").alias("in_catalog"),
            count_if(col("source") == "file").alias("n_files"),
        )
        .withColumn("slug", station_slug("station_text"))
    )
    slug_counts = name_stats.groupBy("slug").agg(count("*").alias("n_texts"))
    invalid_slugs = slug_counts.filter((col("slug") == "") | (col("n_texts") > 1))
    return name_stats.join(invalid_slugs, "slug").select(
        "station_text", "slug", "n_texts", "in_catalog", "n_files"
    )
