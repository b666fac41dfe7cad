import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from stationlake.llm.winnowing import (
    NGRAM_SIZE,
    WINDOW_SIZE,
    format_fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    shared_positions,
    winnow,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    uses_python_udf,
    words,
)


def ngram_hash(tokens):
    state = 0
    for token in tokens:
        state = (state << 1 | state >> 63) % 2**64 ^ xxh64_intdigest(token.encode(), 42)
    return state - 2**64 * (state >> 63)


def brute_force(text, ngram_size, window):
    tokens = words(text)
    hashes = [
        ngram_hash(tokens[i : i + ngram_size])
        for i in range(max(len(tokens) - ngram_size + 1, 1))
    ]
    positions = range(len(hashes))
    windows = (
        positions[i : i + window] for i in range(max(len(hashes) - window + 1, 1))
    )
    selected_positions = {
        min(reversed(span), key=hashes.__getitem__) for span in windows
    }
    return [(i, hashes[i]) for i in sorted(selected_positions)]


@pytest.mark.parametrize("gram, window", [(NGRAM_SIZE, WINDOW_SIZE), (1, 1), (20, 3)])
def test_fingerprints_match_brute_force(spark, gram, window):
    rows = [(n, generate_text(n, n)) for n in range(60)]
    rows += [
        (60, "tie " * 40),
        (61, "a b c " * 20),
        (62, generate_text(0, 30_000)),
        *EDGE_CASE_ROWS,
    ]
    fingerprints_df = documents(spark, rows).select(
        "text", winnow(col("text"), gram, window)
    )
    for text, fingerprint in fingerprints_df.collect():
        assert list(map(tuple, fingerprint)) == brute_force(text, gram, window)


def test_detects_and_locates_matches_at_guarantee_threshold(spark):
    threshold = NGRAM_SIZE + WINDOW_SIZE - 1

    def make_text_with_passage(n, seed):
        return (
            generate_text(seed + n, 20 + n * seed % 7)
            + generate_text(n, threshold)
            + generate_text(seed - n, 9)
        )

    pairs = [
        (make_text_with_passage(n, 700), make_text_with_passage(n, 2000))
        for n in range(100)
    ]
    left = winnow(col("a"))
    right = winnow(col("b"))
    comparison_df = spark.createDataFrame(pairs, "a string, b string").select(
        shared_positions(left, right),
        jaccard_similarity(left, right),
        jaccard_similarity(left, left),
    )
    for positions, pair_similarity, self_similarity in comparison_df.collect():
        assert any(
            20 <= position <= 20 + threshold - NGRAM_SIZE for position in positions
        )
        assert 0 < pair_similarity < self_similarity == 1


def test_fingerprinting_preserves_columns_without_python_udf(spark):
    docs = documents(spark, [(1, None)], clashing=True)
    fingerprints_df = fingerprint_documents(docs)
    assert fingerprints_df.columns == [*docs.columns, "fingerprint"]
    assert (
        fingerprints_df.select(format_fingerprint(col("fingerprint"))).first()[0]
        == "0:0"
    )
    assert not uses_python_udf(fingerprints_df)
    assert fingerprint_documents(documents(spark, [])).collect() == []
