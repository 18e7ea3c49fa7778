"""Scaled MinHash sketches of texts (FracMinHash; Irber et al., 2022).

A sketch retains every shingle hash below a fixed fraction of the hash range. Its size grows with
the text, and all texts are sampled the same way. Sketches can therefore be merged by union and,
unlike fixed-length signatures, can estimate the containment of a short text in a very long one.

A short text may have no hash below the threshold. Its sketch then falls back to its minimum hash,
so that short texts remain distinguishable. Only sketches with the same settings are comparable.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from daybook.llm.expressions import let, text_or_empty, split_words


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches that sample ``fraction`` of the lowercased ``shingle_words``-word shingles."""

    fraction: float = 1 / 8
    shingle_words: int = 5

    @property
    def highest_hash(self) -> int:
        """The inclusive upper bound of the 63-bit hashes that are always retained."""
        return int(self.fraction * 2**63) - 1

    def sketch(self, text: Column) -> Column:
        """Return the sorted retained hashes. A text shorter than a shingle counts as one shingle."""

        def shingle_hashes(hashes: Column) -> Column:
            def hash_shingle(first: Column, index: Column) -> Column:
                rest = (
                    get(hashes, index + offset)
                    for offset in range(1, self.shingle_words)
                )
                return shiftrightunsigned(xxhash64(first, *rest), 1)

            n_shingles = greatest(size(hashes) - self.shingle_words + 1, lit(1))
            return transform(F.slice(hashes, 1, n_shingles), hash_shingle)

        word_hashes = transform(split_words(lower(text)), lambda word: xxhash64(word))
        return let(let(word_hashes, shingle_hashes), self._retained)

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into a sketch of the union of their texts' shingles."""
        return let(concat(*sketches), self._retained)

    def merge_groups(self, sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Merge the ``sketch`` column within groups of any size, returning one row per ``hash``."""
        hashes = sketches.select(*group_cols, explode_outer("sketch").alias("hash"))
        return hashes.filter(col("hash") <= self.highest_hash).distinct()

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate from two sketches the fraction of ``query`` shingles found in ``reference``.

        An empty text is contained only in another empty text. Returns null if no estimate is
        possible: ``query`` is so short that its only hash exceeds any that ``reference`` retains.
        """
        max_hash = greatest(get(reference, 0), lit(self.highest_hash))
        ratio = size(array_intersect(query, reference)) / size(query)
        is_any_empty = (size(query) == 0) | (size(reference) == 0)
        return when(is_any_empty, (query == reference).cast("double")).when(
            query[0] <= max_hash, ratio
        )

    def _retained(self, hashes: Column) -> Column:
        return let(
            greatest(array_min(hashes), lit(self.highest_hash)),
            lambda limit: sort_array(
                array_distinct(F.filter(hashes, lambda h: h <= limit))
            ),
        )


def with_sketches(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Add a ``sketch`` column to ``docs``, computed over the full text without truncation.

    A text that is null or has no words gets an empty sketch. The sketch depends only on the text,
    so identical texts and duplicate rows get identical sketches. Other columns pass through
    unchanged, including nulls. Empty input produces empty output.
    """
    return docs.withColumn("sketch", sketcher.sketch(text_or_empty()))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; 1 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return coalesce(
        try_divide(intersection_size, size(array_union(left, right))), lit(1.0)
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Format a sketch as comma-separated hexadecimal values."""
    return array_join(transform(sketch, lambda value: F.hex(value)), ",")
