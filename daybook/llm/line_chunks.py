"""Deduplicate line ranges repeated across a corpus, such as menus, footers and licence blocks.

Content-defined chunking splits texts into *chunks* at the local minima of a rolling hash over the
line hashes. A boundary depends only on nearby lines, so a repeated range is chunked identically
wherever it occurs, except for its first and last few lines. Those are covered by *passages*: the
shortest ranges, forwards and backwards from each line, that exceed a given word count.

Hashes identify candidate duplicates. Only candidates are fetched and compared byte for byte, and
a passage is compared only where no chunk covers its lines.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    get,
    inline,
    isnull,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from daybook.llm.expressions import (
    count_at_most,
    let,
    pack_row,
    prefix_sums,
    unpack_row,
    split_words,
)
from daybook.operators.joins import broadcast_if_small, lookup_join
from daybook.session import Materializer, materialize, temporary_tables

# A line range (run) is packed into one long, with its end in this many low bits and its start above
# them. Spark's array set functions take linear time on numbers, but quadratic time on structs.
_END_BITS = 32


def line_chunks(text: Column, window: int = 2, radius: int = 1) -> Column:
    """Split a text into chunks that reproduce it when joined with newlines.

    The rolling hash covers ``window`` lines, and a boundary is placed where it is lower than at the
    ``radius`` lines on either side. Chunks average ``2 * radius + 1`` lines, and have more than
    ``radius`` lines unless the whole text is shorter.
    """

    def build_chunks(lines: Column) -> Column:
        return transform(
            _chunk_ranges(_hash_lines(lines), window, radius),
            lambda run: _range_text(lines, run),
        )

    return let(split(text, "\n"), build_chunks)


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1, passage_words: int | None = 50
) -> DataFrame:
    """Remove duplicate line ranges from ``text``, adding ``n_cuts`` and ``n_removed_lines`` counts.

    A chunk is removed if it has at least two non-blank lines and a byte-identical chunk occurs
    earlier in the corpus: in a document with a lower id, or earlier in the same document. Unless
    ``passage_words`` is None, any range of whole lines with more than that many words is also
    removed if it has an earlier occurrence. Everything else is preserved, so a text becomes empty
    only if it consisted entirely of duplicates. ``n_cuts`` counts the contiguous removed spans.

    Every row is returned, and empty input produces empty output. Null and empty texts are
    unchanged, and long texts are processed in full. Null ids sort last, and a hash of the text
    breaks ties between equal ids. Rows with the same id and text count as one document and all
    receive its result. Other columns pass through.
    """
    text = col("row.text").cast("string")
    removed = col("removed")
    doc_key = struct(
        isnull("doc_id").alias("last"), "doc_id", xxhash64("text").alias("hash")
    )
    rows = pack_row(docs, key=doc_key)
    lines = split(coalesce(text, lit("")), "\n")

    with temporary_tables(docs.sparkSession) as persist:
        ranges = _hash_line_ranges(lines, window, radius, passage_words)
        candidates = _find_candidate_duplicates(
            persist(rows.select("key", inline(ranges))), persist
        )
        duplicates = materialize(_verify_duplicates(candidates, rows, lines))

    def rebuild_text(doc_lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(doc_lines) - 1), removed)
        return array_join(
            transform(retained_indices, lambda line: doc_lines[line]), "\n"
        )

    span_starts = F.filter(
        removed, lambda line, i: (i == 0) | (get(removed, i - 1) < line - 1)
    )
    return unpack_row(
        rows.join(broadcast_if_small(duplicates), "key", "left"),
        text=when(removed.isNull(), text).otherwise(let(lines, rebuild_text)),
        n_cuts=zeroifnull(array_size(span_starts)).cast("long"),
        n_removed_lines=zeroifnull(array_size(removed)).cast("long"),
    )


def _chunk_ranges(hashes: Column, window: int, radius: int) -> Column:
    """Return the line ranges between local minima of the rolling hash."""

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        def hash_window(value: Column, line: Column) -> Column:
            for lag in range(1, window):
                value = value.bitwiseXOR(
                    _rotate_left(get(line_hashes, line - lag), lag)
                )
            return value

        return transform(line_hashes, hash_window)

    def find_boundaries(rolling_hashes: Column) -> Column:
        def is_boundary(line: Column) -> Column:
            offsets = (offset for offset in range(-radius, radius + 1) if offset)
            is_lower = (
                get(rolling_hashes, line) < get(rolling_hashes, line + offset)
                for offset in offsets
            )
            return line.isin(0, size(rolling_hashes)) | reduce(
                and_, is_lower, line > radius
            )

        return F.filter(sequence(lit(0), array_size(rolling_hashes)), is_boundary)

    return let(
        let(let(hashes, compute_rolling_hashes), find_boundaries),
        lambda bounds: transform(
            F.slice(bounds, 2, size(bounds)), lambda end, i: _pack_range(bounds[i], end)
        ),
    )


def _passage_ranges(word_counts: Column, limit: int) -> Column:
    """Return the shortest ranges of over ``limit`` words that start or end at a non-blank line."""

    def build_ranges(word_offsets: Column) -> Column:
        def range_starting_at(line: Column) -> Column:
            end = count_at_most(word_offsets, word_offsets[line] + limit)
            return when(
                element_at(word_offsets, -1) - word_offsets[line] > limit,
                _pack_range(line, end),
            )

        def range_ending_at(line: Column) -> Column:
            # The forward search already finds ranges that need their last line to exceed the limit.
            return let(
                count_at_most(word_offsets, word_offsets[line + 1] - limit - 1) - 1,
                lambda start: when(
                    word_offsets[line] - get(word_offsets, start) > limit,
                    _pack_range(start, line + 1),
                ),
            )

        non_blank = F.filter(
            sequence(lit(0), size(word_counts) - 1), lambda line: word_counts[line] > 0
        )
        range_pairs = transform(
            non_blank,
            lambda line: array(range_starting_at(line), range_ending_at(line)),
        )
        return array_compact(flatten(range_pairs))

    return let(concat(lit([0]), prefix_sums(word_counts)), build_ranges)


def _hash_line_ranges(
    lines: Column, window: int, radius: int, passage_words: int | None
) -> Column:
    """Return ``(run, is_chunk, hash)`` for passages and for chunks with multiple non-blank lines."""

    def compute_line_stats(doc_lines: Column) -> Column:
        word_counts = transform(doc_lines, lambda line: size(split_words(line)))
        return struct(
            _hash_lines(doc_lines).alias("hashes"), word_counts.alias("sizes")
        )

    def build_entries(line_stats: Column) -> Column:
        hashes = line_stats["hashes"]
        word_counts = line_stats["sizes"]

        def hash_ranges(ranges: Column, is_chunk: Column) -> Column:
            def build_entry(run: Column) -> Column:
                digest = xxhash64(is_chunk, _slice_by_range(hashes, run))
                return struct(
                    run.alias("run"), is_chunk.alias("is_chunk"), digest.alias("hash")
                )

            return transform(ranges, build_entry)

        def has_multiple_lines(run: Column) -> Column:
            return size(array_remove(_slice_by_range(word_counts, run), 0)) > 1

        chunks = hash_ranges(
            F.filter(_chunk_ranges(hashes, window, radius), has_multiple_lines),
            lit(True),
        )
        if passage_words is None:
            return chunks
        return concat(
            chunks, hash_ranges(_passage_ranges(word_counts, passage_words), lit(False))
        )

    return let(let(lines, compute_line_stats), build_entries)


def _find_candidate_duplicates(
    hashed_ranges: DataFrame, persist: Materializer
) -> DataFrame:
    """Materialize ``(key, runs)``: ranges with a previously seen hash, plus its first occurrence."""
    duplicate_hashes = persist(
        hashed_ranges.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    occurrences = hashed_ranges.select(
        "hash", "is_chunk", struct("key", "run").alias("place")
    )
    matches = persist(lookup_join(occurrences, duplicate_hashes, ["hash"]))
    first_occurrences = persist(
        matches.groupBy("hash").agg(F.min("place").alias("first"))
    )
    # Passages overlap, so select one representative range per line, preferring its chunk.
    return persist(
        lookup_join(matches, first_occurrences, ["hash"])
        .filter(col("place") > col("first"))
        .withColumn("line", explode(_line_numbers(col("place.run"))))
        .groupBy("place.key", "line")
        .agg(F.max(struct("is_chunk", "place", "first")).alias("claim"))
        .select(inline(array("claim.place", "claim.first")))
        .distinct()
        .groupBy("key")
        .agg(collect_list("run").alias("runs"))
    )


def _verify_duplicates(
    candidates: DataFrame, rows: DataFrame, lines: Column
) -> DataFrame:
    """Return ``(key, removed)`` with the line numbers of ranges byte-identical to an earlier one."""

    def extract_range_texts(doc_lines: Column) -> Column:
        return transform(
            "runs",
            lambda run: struct(
                run.alias("run"), _range_text(doc_lines, run).alias("bytes")
            ),
        )

    # Grouping by the bytes performs the exact comparison. Partial aggregation runs before the
    # shuffle, so this scales to any number of occurrences of a range.
    first_occurrences = (
        rows.join(broadcast_if_small(candidates), "key")
        .select("key", inline(let(lines, extract_range_texts)))
        .groupBy(F.hash("bytes"), "bytes")
        .agg(F.min(struct("key", "run")).alias("first"))
        .groupBy("first.key")
        .agg(collect_list("first.run").alias("firsts"))
    )
    duplicates = array_except("runs", coalesce("firsts", array()))
    removed = sort_array(array_distinct(flatten(transform(duplicates, _line_numbers))))
    joined = candidates.join(first_occurrences, "key", "left")
    return joined.filter(size(duplicates) > 0).select("key", removed.alias("removed"))


def _hash_lines(lines: Column) -> Column:
    return transform(lines, lambda line: xxhash64(line))


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _pack_range(start: Column, end: Column) -> Column:
    return shiftleft(start.cast("long"), _END_BITS) + end


def _line_numbers(run: Column) -> Column:
    start = shiftright(run, _END_BITS)
    end = run % (1 << _END_BITS)
    return sequence(start.cast("int"), end.cast("int") - 1)


def _slice_by_range(line_values: Column, run: Column) -> Column:
    return transform(_line_numbers(run), lambda line: line_values[line])


def _range_text(lines: Column, run: Column) -> Column:
    return array_join(_slice_by_range(lines, run), "\n")
