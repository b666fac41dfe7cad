"""Tokenize documents and split their token ids into chunks that fit a training sequence."""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from stationlake.llm.batches import (
    buffer_to_texts,
    texts_to_buffer,
    lengths_to_offsets,
    split_batches_by_bytes,
    slice_texts_by_bytes,
)
from stationlake.llm.columns import text_or_empty
from stationlake.operators.layout import spread

ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

_BATCH_BYTES = 8 << 20
_WORD_CACHE_SIZE = 500_000
_BYTES_PER_CALL = 1 << 14
_ASCII_WHITESPACE = b" \t\n\v\f\r"
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of at most ``max_length`` ids.

    Each chunk has its ``start`` offset in the document, its ``length``, the document's token count
    ``doc_tokens`` and its ``ids`` as little-endian uint32. Null or empty text yields only ``end_id``.
    The ``tokenizers`` file is read on the driver and broadcast, so executors need no local copy.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_bc = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "instance" not in encoder_bc.value:
            encoder_bc.value["instance"] = Encoder(encoder_bc.value["definition"])
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            ids, offsets = encoder_bc.value["instance"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // max_length)
            doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
            starts = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(chunk_counts)[doc_indices]
            ) * max_length
            lengths = np.minimum(token_counts[doc_indices] - starts, max_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": buffer_to_texts(
                        ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize
                    ),
                }
            )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return spread(texts).mapInArrow(tokenize_partition, PIECE_SCHEMA)


class Encoder:
    """Encode texts using a ``tokenizers`` definition, without adding special tokens.

    Plain byte-level BPE always starts a new token at the last whitespace before a word. Texts
    are split at these boundaries and each distinct word is encoded once, which is several times
    faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _is_plain_byte_level(config)
        if self._by_word:
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            added_lead_bytes = bytes(
                ord(token["content"][0]) for token in config["added_tokens"]
            )
            self._opens_word = np.arange(256) > ord(" ")
            self._opens_word[list(_UNICODE_SPACE_LEAD_BYTES + added_lead_bytes)] = False
            self._known_words = pa.array([], pa.binary())
            self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            id_lists = [self._ids(text.as_py()) for text in texts]
            return np.concatenate(id_lists), lengths_to_offsets(
                np.array(list(map(len, id_lists)))
            )
        data, offsets = texts_to_buffer(texts)
        is_inner_space = data <= ord(" ")
        is_inner_space[offsets[offsets > 0] - 1] = False
        space_positions = np.flatnonzero(is_inner_space)
        space_positions = space_positions[self._starts_word(data, space_positions)]
        word_offsets = np.insert(
            space_positions, np.searchsorted(space_positions, offsets), offsets
        )
        words = buffer_to_texts(data, word_offsets).dictionary_encode()
        id_lists = self._recall_or_encode(words.dictionary).take(words.indices)
        token_offsets = id_lists.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ]
        return id_lists.values.to_numpy(), token_offsets.astype(np.int64)

    def _starts_word(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            np.isin(data[positions], list(_ASCII_WHITESPACE))
            & self._opens_word[data[positions + 1]]
        )

    def _recall_or_encode(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, caching the first seen as they tend to be common."""
        merged = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        ids = self._known_ids
        if len(new_words := merged.dictionary[len(ids) :]):
            ids = pa.concat_arrays([ids, self._encode_words(new_words)])
        self._known_words, self._known_ids = (
            merged.dictionary[:_WORD_CACHE_SIZE],
            ids[:_WORD_CACHE_SIZE],
        )
        return ids.take(merged.indices[-len(words) :])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, concatenated at token boundaries, then split the ids by word."""
        data, offsets = texts_to_buffer(words)
        can_concat = pc.binary_length(words).to_numpy() > 1
        can_concat[can_concat] = self._starts_word(data, offsets[:-1][can_concat])
        can_concat[
            [rows.start for rows in slice_texts_by_bytes(words, _BYTES_PER_CALL)]
        ] = False
        batched_texts = buffer_to_texts(
            data, np.append(offsets[:-1][~can_concat], len(data))
        )
        ids = np.concatenate(
            [self._ids(text.decode()) for text in batched_texts.to_pylist()]
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _ids(self, text: str) -> np.ndarray:
        encoding = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ]
        return np.array(encoding.ids, ID_TYPE)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            all("!" <= char <= "~" for char in token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
