import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationlake.llm import suffix_sort
from stationlake.llm.repeats import mark_repeats, remove_repeats
from stationlake.llm.suffix_sort import Suffixes
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_tuples, generate_text


def brute_force(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + min_length] for t in texts for i in range(len(t) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            if window_counts[text[i : i + min_length]] > 1:
                repeat_mask[i : i + min_length] = True
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeat
        ]
        remaining_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], remaining_bytes


def assert_matches_brute_force(spark, rows, min_length, **options):
    marked = mark_repeats(documents(spark, rows), min_length, **options).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept)) for row in marked
    ]
    assert sorted_tuples(actual) == sorted_tuples(brute_force(rows, min_length))


def assert_sorted(text):
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(text))
    suffix_array, lcp_array = Suffixes(
        data, starts, len(text) - starts, starts // 37
    ).sort()
    entries = [(start // 37, text[start:]) for start in suffix_array]
    assert entries == sorted((start // 37, text[start:]) for start in starts)
    for (prev_bucket, prev_suffix), (bucket, suffix), lcp in zip(
        entries, entries[1:], lcp_array[1:]
    ):
        assert lcp == (
            len(commonprefix([prev_suffix, suffix])) if prev_bucket == bucket else -1
        )


@settings(deadline=None, max_examples=60)
@given(st.text("ab\0", min_size=1, max_size=90))
def test_suffixes_are_sorted_within_their_buckets(text):
    assert_sorted(text.encode())


def test_suffix_sort_retries_after_hash_collision(monkeypatch):
    # With base 1 a hash is the sum of the bytes, so all anagrams collide.
    mock_hash_base = Mock(side_effect=[1, suffix_sort.hash_base(1)])
    monkeypatch.setattr(suffix_sort, "hash_base", mock_hash_base)
    assert_sorted(b"abbabaabbaababbabaababbaabbabaab")
    assert mock_hash_base.call_count == 2


def test_repeats_match_brute_force_at_production_length(spark):
    passage = generate_text(1, 200)
    at_threshold = "x" + "abcdefghij" * 39 + "123456789"
    below_threshold = generate_text(2, 90).replace("é", "e")[:399]
    rows = [
        (1, generate_text(3, 80) + passage + generate_text(4, 80)),
        (2, passage[100:900]),
        (3, f"<{at_threshold}>"),
        (4, f"[{at_threshold}]"),
        (5, f"<{below_threshold}>"),
        (6, f"[{below_threshold}]"),
        (7, generate_text(5, 20) + "la " * 700 + generate_text(6, 20) + "a" * 401),
        (8, "b" * 400),
        (9, generate_text(7, 100) * 2),
        (10, generate_text(8, 40_000) + passage),
        *[(11, generate_text(9, 100))] * 2,
        *[(12, generate_text(11, 70))] * 2500,
        (None, generate_text(10, 100) + passage),
        *EDGE_CASE_ROWS,
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("length, bucket_size", [(14, 2000), (30, 8)])
def test_overlapping_repeats_and_split_buckets(spark, length, bucket_size):
    rng = random.Random(length)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 30)))

    shared_passage = "a passage that all share"
    rows = [
        (n, generate_noise() + shared_passage[: rng.choice([9, 24])] + generate_noise())
        for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, length, bucket_size=bucket_size)


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(spark):
    # The adjacent characters share UTF-8 bytes, so the repeat starts and ends mid-character.
    rows = [
        (1, "A:é what is said twice😀!"),
        (2, "B,© what is said twice😁?"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows, clashing=True)
    actual = remove_repeats(docs, 15)
    assert actual.dtypes == docs.dtypes
    expected = [
        (1, "A:!"),
        (2, "B,?"),
        *(row for row in EDGE_CASE_ROWS if row[0] != 904),
    ]
    assert sorted_tuples(actual.collect()) == sorted_tuples(
        documents(spark, expected, True).collect()
    )


def test_empty_input(spark):
    assert mark_repeats(documents(spark, [])).collect() == []
