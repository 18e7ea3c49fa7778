"""Regex matching with offsets, using only built-in Spark functions.

A *span* is a struct with ``start``, ``end``, ``kind`` and ``base``. Offsets are zero-based, counted
in code points, and the end is exclusive. Base spans come from fixed rules, the rest from a model.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from daybook.llm.expressions import let, prefix_sums

_CONTEXT_CHARS = 40


def find_all(text: Column, searches: Iterable[tuple[str, Column]]) -> Column:
    """Return the leftmost non-overlapping matches of each pattern, grouped by pattern.

    Each search pairs a pattern, which must not match the empty string, with a cheap prefilter that
    is true whenever the pattern can match. Each match is a struct
    ``(start, rank, end, text, before, after)``: ``rank`` is the index of the search, and ``before``
    and ``after`` hold context that stops at the pattern's adjacent matches. Offsets are prefix sums
    of match and gap lengths, which avoids rescanning the text for every match.
    """

    def search(pattern: str) -> Column:
        gaps = split(text, pattern).alias("gaps")
        return let(
            regexp_extract_all(text, lit(pattern), 0),
            lambda found: when(size(found) > 0, struct(found.alias("found"), gaps)),
        )

    def locate_matches(result: Column, rank: Column) -> Column:
        matches, gaps = result["found"], result["gaps"]

        def build_match(end: Column, i: Column) -> Column:
            return struct(
                (end - length(matches[i])).alias("start"),
                rank.alias("rank"),
                end.alias("end"),
                matches[i].alias("text"),
                substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            )

        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return when(result.isNull(), array()).otherwise(
            transform(prefix_sums(lengths), build_match)
        )

    results = array(
        *(when(may_match, search(pattern)) for pattern, may_match in searches)
    )
    return flatten(transform(results, locate_matches))


def span_of(found: Column) -> Column:
    """Select the span fields from a wider struct."""
    return struct(
        *(found[name].alias(name) for name in ("start", "end", "kind", "base"))
    )


def listed(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")
