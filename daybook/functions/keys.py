"""Null-safe composite keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, xxhash64

_PREFIX = "_key_prefix"
_FIELDS = "_key"
PACKED_KEY = [_PREFIX, _FIELDS]


def key_hash(key_columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit key hash. Spark's hashes skip nulls, so null positions are hashed too."""
    return xxhash64(lit(seed), *key_columns, *(isnull(name) for name in key_columns))


def packed_key(key_columns: Sequence[str]) -> list[Column]:
    """Pack a grouping or join key into the two columns named in ``PACKED_KEY``.

    The struct gives exact, null-safe equality. Unlike ``eqNullSafe``, it is the same expression
    in an aggregation and a join, so the two share one shuffle. The leading 32-bit hash resolves
    nearly every sort comparison, which ids with a common prefix would not.
    """
    return [F.hash(*key_columns).alias(_PREFIX), struct(*key_columns).alias(_FIELDS)]


def unpack_key(names: Iterable[str]) -> dict[str, Column]:
    """Extract the named fields from a packed key, to avoid shuffling a second copy of them."""
    return {name: col(f"{_FIELDS}.`{name}`") for name in names}
