"""Skew-resistant joins that keep tasks balanced regardless of key distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    reduce,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from daybook.functions.keys import key_hash
from daybook.operators.columns import conform_to_schema
from daybook.operators.key_screen import bloom_bit_mask, bloom_word_index
from daybook.operators.skew import SALT, build_hot_key_condition, task_count

MAX_BROADCAST_BYTES = 16 << 20

_BYTES_PER_FIELD = 8
_BYTES_PER_HASH = 16
# Each key sets three bits in one 64-bit word of a Bloom filter. The false positive rate is about
# 1% at 4 keys per word, 15% at 16 and 50% at 32, beyond which the filter is not worth its cost.
_BITS_PER_KEY = 3
_MAX_KEYS_PER_WORD = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    Estimating the size evaluates ``df``, so it should be materialized or cheap to compute.
    """
    (size_bytes,) = df.agg(F.sum(_estimate_bytes(struct("*"), df.schema))).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it is small enough. Intended for joins without hot keys."""
    return broadcast(df) if fits_broadcast(df) else df


def hashes_fit_broadcast(key_count: int) -> bool:
    """Return whether the hashes of ``key_count`` keys fit within the broadcast limit."""
    return key_count * _BYTES_PER_HASH <= MAX_BROADCAST_BYTES


def prefilter_by_keys(
    df: DataFrame, wanted: DataFrame, key: Sequence[str], key_count: int
) -> DataFrame:
    """Prefilter ``df`` during its scan to the keys in ``wanted``, which has ``key_count`` rows.

    This only reduces shuffle volume. False positives may remain, and nothing is filtered if there
    are too many keys even for a broadcast Bloom filter.
    """
    key_filter = _build_key_filter(wanted, key, key_count)
    return df.join(*key_filter, "left_semi") if key_filter else df


def sparse_join(df: DataFrame, lookup: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join ``df`` with a ``lookup`` table of any size, shuffling only rows that may match.

    Both sides are read more than once, and their join keys must have the same types. There must be
    no hot keys, and ``how`` must be 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), on, how)
    if not (key_filter := _build_key_filter(lookup, on, lookup.count())):
        return df.join(lookup, on, how)
    joined = df.join(*key_filter, "left_semi").join(lookup, on, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        df.join(*key_filter, "left_anti"), allowMissingColumns=True
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with a ``lookup`` table of any size whose join keys are unique.

    Hot keys are salted to spread them across tasks, and their lookup row is replicated per salt.
    ``how`` must be a join type that drops unmatched lookup rows.
    """
    is_hot_key = build_hot_key_condition(df, on)
    if is_hot_key is None:
        return df.join(lookup, on, how)
    # Equal values of different types, such as int and bigint, would hash differently.
    lookup = conform_to_schema(
        lookup, dict(lookup.dtypes) | dict(df.select(*on).dtypes)
    )
    salt_count = when(is_hot_key, task_count(df)).otherwise(1)
    salted = df.withColumn(SALT, spark_partition_id() % salt_count)
    replicated = lookup.withColumn(SALT, explode(sequence(lit(0), salt_count - 1)))
    return salted.join(replicated, [*on, SALT], how).drop(SALT)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join like ``salted_join``, but broadcast ``lookup`` if it fits, to avoid shuffling ``df``."""
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), on, how)
    return salted_join(df, lookup, on, how)


def _build_key_filter(
    wanted: DataFrame, key: Sequence[str], key_count: int
) -> tuple[DataFrame, Column] | None:
    """Build a broadcast filter and a join condition that matches every key in ``wanted``.

    The filter holds the key hashes if they fit, or else the largest Bloom filter that can be
    broadcast. Return None if ``key_count`` is too high for either.
    """
    if hashes_fit_broadcast(key_count):
        digest = key_hash(key)
        return broadcast(wanted.select(digest.alias("_wanted"))), digest == col(
            "_wanted"
        )
    word_count = MAX_BROADCAST_BYTES // _BYTES_PER_HASH
    if key_count > word_count * _MAX_KEYS_PER_WORD:
        return None
    word_index = bloom_word_index(key, word_count)
    bit_mask = bloom_bit_mask(key, _BITS_PER_KEY)
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    missing_bits = bit_mask.bitwiseAND(bitwise_not("_bits"))
    return broadcast(bloom_filter), (word_index == col("_word")) & (missing_bits == 0)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in a broadcast row."""
    field_bytes = lit(_BYTES_PER_FIELD)
    match kind:
        case StringType() | BinaryType():
            data_bytes = octet_length(value)
        case StructType():
            data_bytes = sum(
                _estimate_bytes(value[field.name], field.dataType) for field in kind
            )
        case ArrayType(elementType=element_type):
            data_bytes = reduce(
                value,
                field_bytes,
                lambda acc, x: acc + _estimate_bytes(x, element_type),
            )
        case _:
            return field_bytes
    return field_bytes + zeroifnull(data_bytes)
