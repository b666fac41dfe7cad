from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

from stationlake.llm.cutting_stock import plan_bins, solve_relaxation
from stationlake.llm.packing import assemble_sequences, pack_pieces
from stationlake.llm.queries import VOCABULARY
from stationlake.llm.tokens import (
    ID_TYPE,
    Encoder,
    tokenize_and_chunk,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_tuples, generate_text

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000a1.é日<",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[VOCABULARY, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=1500)
@example(["ends in a blank line\n\n", "next"])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5)
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_column_generation_beats_greedy_packing():
    # Best fit needs 11 bins per copy of this textbook instance, while the optimum is 9.
    demand = np.zeros(100, np.int64)
    demand[[50, 26, 25, 22]] = np.array([6, 6, 6, 12]) * 10**9
    assert solve_relaxation(demand)[1].sum() == pytest.approx(9e9)
    assert sum(n_bins for n_bins, _ in plan_bins(demand)) <= 9 * 10**9 + 2


@settings(deadline=None, max_examples=100)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 50, 10**6, 10**11]), min_size=1, max_size=48)
)
def test_bin_plan_covers_demand_within_capacity(demand):
    slots = np.zeros(len(demand), np.int64)
    for n_bins, pattern in plan_bins(np.array(demand)):
        assert sum(pattern.elements()) <= len(demand)
        for size, count_per_bin in pattern.items():
            slots[size - 1] += n_bins * count_per_bin
    assert (slots >= demand).all()


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(n, generate_text(n, 5 + n * 37 % 400)) for n in range(400)]
    rows += [(500, generate_text(0, 20_000)), (501, "a" + " a" * 2046), *EDGE_CASE_ROWS]
    tokenizer_path = resolve_tokenizer_path(VOCABULARY)
    chunks = tokenize_and_chunk(
        documents(spark, rows, clashing=True), tokenizer_path, 2048, end_id=1
    )
    packed = pack_pieces(
        chunks.withColumns({"size": lit("mine"), "offset": lit("stale")})
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, pad_id=7).collect()
    }

    actual = []
    sorted_chunks = packed.orderBy("sequence_id", "offset").collect()
    for sequence_id, sequence_chunks in groupby(
        sorted_chunks, lambda chunk: chunk.sequence_id
    ):
        ids, n_tokens = np.frombuffer(sequences[sequence_id].ids, ID_TYPE).tolist(), 0
        for chunk in sequence_chunks:
            assert (chunk.offset, chunk.size) == (n_tokens, "mine")
            n_tokens += chunk.length
            actual.append(
                (
                    chunk.doc_id,
                    chunk.start,
                    chunk.doc_tokens,
                    ids[chunk.offset : n_tokens],
                )
            )
        assert n_tokens <= 2048
        assert ids[n_tokens:] == [7] * (
            0 if n_tokens.bit_count() == 1 else 2048 - n_tokens
        )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, i, len(ids), ids[i : i + 2048]) for i in range(0, len(ids), 2048)
        ]
    assert sorted_tuples(actual) == sorted_tuples(expected)
    assert sum(row.n_tokens for row in sequences.values()) > 0.98 * 2048 * len(
        sequences
    )


def test_power_of_two_length_is_not_padded(spark):
    rows = [(0, 0, 4, bytes(16)), (1, 0, 3, bytes(12))]
    packed = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    lengths = assemble_sequences(packed, 0, 16).select("n_tokens", length("ids") / 4)
    assert dict(lengths.collect()) == {4: 4, 3: 16}


def test_rejects_oversized_chunk(spark):
    chunks = spark.createDataFrame(
        [(1, 0, 2049)], "doc_id long, start long, length long"
    )
    with pytest.raises(ValueError, match="1 to 2048"):
        pack_pieces(chunks)


def test_empty_input(spark):
    chunks = tokenize_and_chunk(
        documents(spark, []), resolve_tokenizer_path(VOCABULARY), 2048, 1
    )
    assert pack_pieces(chunks).collect() == []
