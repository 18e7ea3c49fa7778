"""A Bloom filter of stored keys, represented as a table.

Each key sets a few bits of a single 64-bit word (a register-blocked Bloom filter; Putze, Sanders
and Singler, 2007). Building takes one aggregation by word index and probing takes one join on it,
so the filter never has to fit on one machine.
"""

import functools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, pmod, shiftright

from daybook.functions.keys import key_hash

# Allocating 16 bits per key and setting 6 gives a false positive rate of about 1 in 250.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def build_bloom_filter(stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the keys in ``stored``, sized by its row count."""
    word_count = max(1, math.ceil(stored.count() / _KEYS_PER_WORD))
    return (
        stored.groupBy(bloom_word_index(key, word_count).alias("word"))
        .agg(bit_or(bloom_bit_mask(key)).alias("bits"))
        .withColumn("word_count", lit(word_count).cast("bigint"))
        .sortWithinPartitions("word")
    )


def probe_bloom_filter(
    df: DataFrame, key: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Return the distinct keys of ``df``, with ``maybe_stored`` false for definitely new keys."""
    first_row = bloom_filter.select("word_count").first()
    word_count = first_row.word_count if first_row else 1
    keys = df.select(*key).distinct()
    probes = keys.withColumns(
        {"word": bloom_word_index(key, word_count), "wanted": bloom_bit_mask(key)}
    )
    all_bits_set = col("bits").bitwiseAND(col("wanted")).eqNullSafe(col("wanted"))
    return probes.join(bloom_filter, "word", "left").select(
        *key, all_bits_set.alias("maybe_stored")
    )


def bloom_word_index(key: Sequence[str], word_count: int) -> Column:
    """Return the index of the word that holds a key's bits."""
    return pmod(key_hash(key, seed=1), lit(word_count))


def bloom_bit_mask(key: Sequence[str], bit_count: int = _BITS_PER_KEY) -> Column:
    """Return the mask of the bits that a key sets in its word."""
    digest = key_hash(key, seed=2)
    one = lit(1).cast("bigint")
    positions = (shiftright(digest, 6 * i).bitwiseAND(63) for i in range(bit_count))
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return functools.reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
