from collections import Counter

import pytest

from stationlake.llm.mixing import plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    generate_text,
    words,
)

MAX_LENGTH = 12


@pytest.fixture(scope="module")
def rows():
    doc_counts = {"Z": 500, "a": 150, "é": 10, "😀": 100, None: 60}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    regular_rows = [
        (n, generate_text(n, 1 + n % MAX_LENGTH), source)
        for n, source in enumerate(sources)
    ]
    return regular_rows + [(*row, "a") for row in EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_mix(documents(spark, rows, clashing=True))


def test_sampled_source_sizes_approximate_capped_targets(mix, rows):
    sizes = Counter()
    sampled_sizes = Counter()
    summary = mix.summary().collect()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    # The weights are 1, 2, 3, 1, 2. The third source hits its cap immediately, followed by the last.
    unit_size = (sizes.total() - 3 * sizes["é"] - 3 * sizes[None]) / 4
    targets = {
        "Z": unit_size,
        "a": 2 * unit_size,
        "é": 3 * sizes["é"],
        "😀": unit_size,
        None: 3 * sizes[None],
    }

    expected = [
        (doc_id, len(words(text)), sizes[source]) for doc_id, text, source in rows
    ]
    assert sorted_tuples(row[:3] for row in summary) == sorted_tuples(expected)
    for row in summary:
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size <= 3 * row.size
        assert row.size == 0 or abs(row.copies - row.target / row.source_size) < 1
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= MAX_LENGTH
        for source, target in targets.items()
    )
    assert sizes.total() - MAX_LENGTH < sampled_sizes.total() <= sizes.total()


def test_every_mix_prefix_preserves_source_proportions(spark, mix):
    mixed = mix.documents()
    summary = mix.summary().collect()
    assert mixed.dtypes == documents(spark, [], clashing=True).dtypes
    targets = {row.source: row.target for row in summary}
    running_totals = Counter()
    for row in mixed.collect():
        running_totals[row.source] += len(words(row.text))
        progress = running_totals.total() / sum(targets.values())
        assert all(
            abs(running_totals[s] - progress * targets[s]) <= 2 * MAX_LENGTH
            for s in targets
        )
    assert running_totals.total() == sum(row.taken for row in summary)


def test_mix_is_deterministic_regardless_of_row_order(spark, mix, rows):
    reordered_mix = plan_mix(documents(spark, reversed(rows)).repartition(3))
    assert sorted_tuples(reordered_mix.summary().collect()) == sorted_tuples(
        mix.summary().collect()
    )


def test_explicit_weights_with_document_exceeding_budget(spark):
    rows = [(n, "one two", "kept") for n in range(50)] + [
        (50, generate_text(0, 99_900), "unlisted")
    ]
    summary = (
        plan_mix(documents(spark, rows), {"kept": 1}, share=0.002).summary().collect()
    )
    assert {(row.source, row.target, row.copies) for row in summary} == {
        ("kept", 200, 2),
        ("unlisted", 0, 0),
    }


def test_empty_input(spark):
    assert plan_mix(documents(spark, [])).documents().collect() == []
