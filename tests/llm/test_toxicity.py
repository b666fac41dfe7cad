import numpy as np
import pytest

from stationlake.llm import queries
from stationlake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_tuples, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up words that stand in for insults.
INSULTS = ["grumbwick", "fopzygote", "quibjowl"]


def make_toxic_text(seed, insult):
    return f"{generate_text(seed, 25)}{insult} {generate_text(-seed, 25)}"


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, make_toxic_text(n, INSULTS[n % 3]) if n < 60 else generate_text(n, 50))
        for n in range(300)
    ]
    labels = [(n, int(n < 60)) for n in range(300)] + [
        (900, 0),
        (901, None),
        (None, 1),
        (0, 1),
    ]
    return documents(
        spark, rows + EDGE_CASE_ROWS, clashing=True
    ), spark.createDataFrame(labels, LABELS_SCHEMA)


def test_drops_unseen_toxic_misspellings_and_preserves_clean_rows(spark, examples):
    model = fit_toxicity(*examples, max_rows=200)
    clean = [(n, generate_text(n, 50)) for n in range(400, 440)] + [
        (1, generate_text(1, 400_000)),
        *EDGE_CASE_ROWS,
    ]
    toxic = [
        (2, make_toxic_text(7, "GRUMBWICK!")),
        (3, make_toxic_text(8, "fopzygotte quibjowls")),
    ]
    filtered = drop_toxic(documents(spark, clean + toxic, clashing=True), model)
    assert sorted_tuples(filtered.collect()) == sorted_tuples(
        documents(spark, clean, True).collect()
    )


def test_score_defaults_to_half_when_sample_is_missing_a_class(spark, examples):
    model = fit_toxicity(*examples, max_bytes=10)
    scored = score_toxicity(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert {row.score for row in scored} == {0.5}


def test_held_out_accuracy(spark, small_tables):
    labels = queries.read_table(spark, small_tables, "labels")
    scored = (
        queries.toxicity_scores(spark, small_tables)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    predicted, is_toxic = np.array(
        scored.select("predicted", "toxic").collect(), bool
    ).T
    assert predicted[is_toxic].mean() > 0.8
    assert predicted[~is_toxic].mean() < 0.02


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        drop_toxic(
            docs, fit_toxicity(docs, spark.createDataFrame([], LABELS_SCHEMA))
        ).collect()
        == []
    )
