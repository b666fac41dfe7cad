"""Matching of station names against the catalog of station labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    explode,
    flatten,
    length,
    lit,
    lower,
    sequence,
    transform,
    when,
)

from stationlake.errors import AmbiguousStation, UnknownStation
from stationlake.functions.naming import MAX_NAME_LENGTH, station_slug
from stationlake.functions.rules import first_matching_rule
from stationlake.operators.layout import broadcast_if_small
from stationlake.storage.scratch import write_checkpoint

_NGRAM_LENGTH = 4
_LABELS_IN_MESSAGE = 10


def catalog_labels(stations: DataFrame) -> DataFrame:
    """Select the station labels for joining to a large table, with a broadcast hint if small."""
    return broadcast_if_small(stations.select("station"))


def catalog_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep readings that have a timestamp and whose station exactly matches a catalog label."""
    valid_df = readings.filter("ts IS NOT NULL").join(
        catalog_labels(stations), "station", "left_semi"
    )
    return valid_df.selectExpr(*readings.columns)


def with_rejection_reason(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the ``reason`` why :func:`catalog_readings` rejects a row, or null for valid rows."""
    labels_df = catalog_labels(stations).withColumn("known", lit(True))
    reason = first_matching_rule(
        {
            "no_station": col("station").isNull(),
            "unknown_station": col("known").isNull(),
            "no_time": col("ts").isNull(),
        }
    )
    return readings.join(labels_df, "station", "left").select(
        *readings.columns, reason.alias("reason")
    )


def with_slugs(stations: DataFrame) -> DataFrame:
    """Add each label's ``station_slug`` and any ``slug_problem`` that prevents landing its data."""
    slug = col("station_slug")
    slug_problem = first_matching_rule(
        {
            "empty_slug": slug == "",
            "long_slug": length(slug) > MAX_NAME_LENGTH,
            "shared_slug": count("*").over(Window.partitionBy(slug)) > 1,
        }
    )
    slugs_df = stations.withColumn("station_slug", station_slug("station"))
    return slugs_df.withColumn("slug_problem", slug_problem)


def stations_with_valid_slugs(stations: DataFrame) -> DataFrame:
    """Add ``station_slug`` and keep only the stations whose slug is valid and unique."""
    return (
        with_slugs(stations).filter(col("slug_problem").isNull()).drop("slug_problem")
    )


def resolve_station(stations: DataFrame, search_text: str | None) -> str:
    """Return the label that matches exactly, or else the only case-insensitive substring match."""
    label = col("station")
    search_lit = lit(search_text).cast("string")
    matches_df = stations.select(label).filter(lower(label).contains(lower(search_lit)))
    candidates = [
        row.station
        for row in matches_df.orderBy(label != search_lit, label).take(
            _LABELS_IN_MESSAGE
        )
    ]
    if not candidates:
        raise UnknownStation(f"no station matches {search_text!r}")
    if len(candidates) > 1 and candidates[0] != search_text:
        raise AmbiguousStation(
            f"several stations match {search_text!r}, among them {candidates}"
        )
    return candidates[0]


def resolve_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Resolve every row's ``station`` using the same matching rule as :func:`resolve_station`.

    The search text is kept in ``station_text``. ``n_hits`` counts the matching labels, and
    ``station`` is set to the label if there is exactly one.

    A label can contain a search text only if it contains that text's prefix. Distinct texts are
    therefore equi-joined by prefix to an n-gram index of the labels, and the full substring check
    runs only on those candidates.
    """
    df = df.withColumnRenamed("station", "station_text")
    search_text = col("station_text")
    prefixes_df = (
        df.select(search_text)
        .distinct()
        .withColumn("gram", lower(search_text).substr(1, _NGRAM_LENGTH))
    )
    has_exact_match = bool_or(col("station") == search_text)
    matches_df = write_checkpoint(
        prefixes_df.join(_label_ngrams(stations), "gram")
        .filter(lower("station").contains(lower(search_text)))
        .groupBy(search_text)
        .agg(
            when(has_exact_match, 1).otherwise(count("*")).alias("n_hits"),
            when(has_exact_match, search_text)
            .when(count("*") == 1, F.min("station"))
            .alias("station"),
        )
    )
    return df.join(broadcast_if_small(matches_df), "station_text", "left").fillna(
        {"n_hits": 0}
    )


def _label_ngrams(stations: DataFrame) -> DataFrame:
    """Explode each label into its distinct lowercase n-grams of up to ``_NGRAM_LENGTH`` characters."""
    label = lower("station")
    starts = sequence(lit(1), length(label) + 1)
    lengths = sequence(lit(0), lit(_NGRAM_LENGTH))
    ngrams = transform(
        starts, lambda pos: transform(lengths, lambda n: label.substr(pos, n))
    )
    return stations.select(
        "station", explode(array_distinct(flatten(ngrams))).alias("gram")
    )
