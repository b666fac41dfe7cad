"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), as Spark expressions.

Fingerprints are built from word n-grams. Two texts that share ``ngram_size + window - 1``
consecutive words are guaranteed to share a fingerprint within that span, and a match shorter than
``ngram_size`` words is never reported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from stationlake.llm.columns import count_at_most, let, split_into_words

NGRAM_SIZE = 5
WINDOW_SIZE = 8
_ROLLS_PER_SEED = 16
_LOW_BITS_MASK = (1 << 31) - 1


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the :func:`winnow` fingerprint of a text column. Equal texts get equal fingerprints."""
    return docs.withColumn(output_col, winnow(col(text_col)))


def winnow(
    text: Column, ngram_size: int = NGRAM_SIZE, window: int = WINDOW_SIZE
) -> Column:
    """Select each window's minimum n-gram ``hash`` (rightmost on ties) and its word ``position``.

    The array is ordered by zero-based position and is never empty: a text that is null or shorter
    than ``ngram_size`` words counts as one n-gram, and fewer than ``window`` n-grams count as one
    window. Hashes are compared by their upper 33 bits and returned in full.
    """
    if ngram_size < 1 or window < 1:
        raise ValueError("gram and window must be at least 1")
    word_hashes = transform(
        split_into_words(coalesce(text, lit(""))), lambda word: xxhash64(word)
    )

    def select_window_minima(hashes: Column) -> Column:
        def decode_sort_key(sort_key: Column) -> Column:
            position = (_LOW_BITS_MASK - sort_key.bitwiseAND(_LOW_BITS_MASK)).cast(
                "int"
            )
            return struct(
                position.alias("position"), get(hashes, position).alias("hash")
            )

        # The low bits of the sort key decrease with position, so ties resolve to the rightmost hash.
        sort_keys = transform(
            hashes, lambda value, position: value.bitwiseOR(_LOW_BITS_MASK) - position
        )
        n_windows = greatest(size(hashes) - window + 1, lit(1))
        minima = F.slice(_sliding_minimum(sort_keys, window), 1, n_windows)
        return transform(array_distinct(minima), decode_sort_key)

    return let(
        let(word_hashes, lambda hashes: _rolling_hashes(hashes, ngram_size)),
        select_window_minima,
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, from 0 to 1."""
    left = left.getField("hash")
    right = right.getField("hash")
    return size(array_intersect(left, right)) / size(array_union(left, right))


def shared_positions(left: Column, right: Column) -> Column:
    """Return the word positions in ``left`` whose hashes also occur in ``right``."""

    def find_matching_positions(sorted_hashes: Column) -> Column:
        def is_shared(entry: Column) -> Column:
            return (
                get(sorted_hashes, count_at_most(sorted_hashes, entry["hash"]) - 1)
                == entry["hash"]
            )

        return F.filter(left, is_shared).getField("position")

    return let(sort_array(right.getField("hash")), find_matching_positions)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:HASH`` pairs."""
    pairs = transform(
        fingerprint, lambda f: concat_ws(":", f["position"], F.hex(f["hash"]))
    )
    return array_join(pairs, " ")


def _rolling_hashes(word_hashes: Column, ngram_size: int) -> Column:
    """Compute cyclic polynomial hashes: each step rotates, drops the oldest word and adds the next.

    Appending copies the array, so the rolling hash is reseeded every few n-grams to limit copying.
    """

    def add_word(acc: Column, position: Column) -> Column:
        return _rotate(acc, 1).bitwiseXOR(get(word_hashes, position))

    def append_next_hash(hashes: Column, oldest_pos: Column) -> Column:
        extended_hash = add_word(element_at(hashes, -1), oldest_pos + ngram_size)
        return array_append(
            hashes,
            extended_hash.bitwiseXOR(_rotate(get(word_hashes, oldest_pos), ngram_size)),
        )

    def hash_block(start: Column) -> Column:
        seed = aggregate(
            sequence(start, start + ngram_size - 1),
            lit(0).cast("long"),
            lambda acc, position: coalesce(add_word(acc, position), acc),
        )
        return aggregate(
            sequence(start, start + _ROLLS_PER_SEED - 2), array(seed), append_next_hash
        )

    ngram_count = greatest(size(word_hashes) - ngram_size + 1, lit(1))
    block_starts = sequence(lit(0), ngram_count - 1, lit(_ROLLS_PER_SEED))
    return F.slice(flatten(transform(block_starts, hash_block)), 1, ngram_count)


def _sliding_minimum(values: Column, width: int) -> Column:
    """Compute the minimum over a forward sliding window, doubling the width in each pass."""
    if width == 1:
        return values
    step = width // 2
    return let(
        _sliding_minimum(values, width - step),
        lambda minima: zip_with(
            minima, F.slice(minima, step + 1, size(minima)), lambda a, b: least(a, b)
        ),
    )


def _rotate(value: Column, bits: int) -> Column:
    return shiftleft(value, bits % 64).bitwiseOR(shiftrightunsigned(value, -bits % 64))
