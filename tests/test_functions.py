"""Tests for station slugs, landing keys and wall-clock time arithmetic."""

import unicodedata
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from stationlake.functions import clock
from stationlake.functions.naming import landing_key, station_slug
from stationlake.functions.rules import exceeds
from stationlake.plans.backfill import backfill_plan
from tests.build import catalog, collect_sorted

SLUG_CASES = {
    "C.P. Feria": "CP_Feria",
    "Nº 5": "No_5",
    "a b": "a_b",
    "ﬁn ½": "fin_12",
    "a—b": "ab",
    "Straße": "Strae",
    "__a__b__": "a_b",
    "a…b": "ab",
    "a\x00b\n": "a_b",
    "Av España": "Av_Espana",
    "Av. España": "Av_Espana",
    "東京": "",
    "": "",
    None: None,
}


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.range(0, 1, numPartitions=1).select(
        explode(lit(list(values))).alias("x")
    )
    return [row[0] for row in df.select(column_fn(col("x").cast(data_type))).collect()]


def slug_by_hand(text):
    ascii_chars = [
        c for c in unicodedata.normalize("NFKD", text) if c.isascii() and c != "."
    ]
    return "_".join(
        "".join(word) for is_word, word in groupby(ascii_chars, str.isalnum) if is_word
    )


def test_slug_examples(spark):
    assert evaluate(spark, station_slug, SLUG_CASES) == list(SLUG_CASES.values())


def test_slug_does_not_truncate_long_input(spark):
    assert evaluate(spark, station_slug, ["ñ " * 50_000 + "fin"]) == [
        "n_" * 50_000 + "fin"
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"])),
        min_size=30,
        max_size=30,
    )
)
def test_slug_matches_reference_implementation_and_is_idempotent(spark, texts):
    slugs = evaluate(spark, station_slug, texts)
    assert slugs == list(map(slug_by_hand, texts))
    assert evaluate(spark, station_slug, slugs) == slugs


def test_landing_key_is_unpadded_and_propagates_nulls(spark):
    def build_key(family):
        return landing_key(lit(date(2025, 9, 17)), family, lit("Av. Río (Sur)"))

    assert evaluate(spark, build_key, ["meteo", "contaminantes", "", None]) == [
        "2025/9/METEO/Av_Rio_Sur.xlsx",
        "2025/9/CONTAMINANTES/Av_Rio_Sur.xlsx",
        "2025/9//Av_Rio_Sur.xlsx",
        None,
    ]


def test_month_bounds_end_is_start_plus_one_month_minus_one_day(spark):
    starts = ["2024-02-01", "2024-01-15", "2024-01-31", "2023-02-28"]
    ends = evaluate(
        spark, lambda start: clock.month_bounds(start)["date_to"], starts, "date"
    )
    assert list(map(str, ends)) == [
        "2024-02-29",
        "2024-02-14",
        "2024-02-28",
        "2023-03-27",
    ]


def test_planned_months_have_no_gaps_or_overlaps(spark):
    plan = backfill_plan(catalog(spark, "A")).filter("family = 'METEO'")
    spans = plan.select(
        clock.span_start("date_from", "time_from"), clock.span_end("date_to", "time_to")
    )
    months = collect_sorted(spans)
    assert (months[0][0], months[-1][1]) == (
        datetime(2023, 1, 1),
        datetime(2025, 12, 1),
    )
    assert all(earlier[1] == later[0] for earlier, later in pairwise(months))


def test_time_arithmetic_ignores_dst_and_supports_pre_epoch_timestamps(spark):
    def floor_to_hour(ts):
        return clock.hour_start(clock.epoch_hour(ts)).cast("string")

    times = ["2024-03-31 02:30:00", "2024-10-27 02:59:59.9", "1969-12-31 23:00:01"]
    assert evaluate(spark, floor_to_hour, times, "timestamp_ntz") == [
        f"{t[:13]}:00:00" for t in times
    ]

    def seconds_since_midnight(ts):
        return clock.interval_to_seconds(ts - clock.midnight(clock.day_of(ts)))

    seconds = evaluate(
        spark, seconds_since_midnight, ["2024-03-31 04:00:00.5"], "timestamp_ntz"
    )
    assert seconds == [timedelta(hours=4, seconds=0.5).total_seconds()]


def test_exceeds_tolerates_floating_point_error(spark):
    means = [0.1 + 0.2, 0.300000001, 0.2, None]
    exceeds_limit = evaluate(
        spark, lambda mean: exceeds(mean, lit(0.3)), means, "double"
    )
    assert exceeds_limit == [False, True, False, None]
