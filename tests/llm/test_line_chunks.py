"""Tests for content-defined line chunking, and for chunk deduplication against brute force."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, xxhash64

from daybook.llm.line_chunks import line_chunks, remove_repeated_chunks
from daybook.llm.queries import line_chunk_dedup, read_table
from daybook.operators import joins
from tests.llm.support import CLASHING_COLUMNS, make_documents, random_words
from tests.support import assert_same_rows, collect_rows


def random_lines(seed: object, count: int) -> list[str]:
    return [" ".join(random_words((seed, n), 6)) for n in range(count)]


def find_long_spans(lines: list[str], limit: int) -> list[tuple[int, int]]:
    """Return the shortest spans over ``limit`` words that start or end at each non-blank line."""
    word_counts = [len(line.encode().split()) for line in lines]
    spans = set()
    for origin, step in product(
        (n for n, size in enumerate(word_counts) if size), (1, -1)
    ):
        index, count = origin, 0
        while (
            0 <= index < len(lines) and (count := count + word_counts[index]) <= limit
        ):
            index += step
        if count > limit:
            spans.add((min(origin, index), max(origin, index) + 1))
    return sorted(spans)


def brute_force_results(docs, passage_words: int | None = 50) -> list[tuple]:
    sorted_docs = docs.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    rows = collect_rows(sorted_docs.select("doc_id", "text", line_chunks(col("text"))))
    seen, results = set(), {}
    for doc_id, text, chunks in rows:
        lines, removed, end = (text or "").split("\n"), set(), 0
        for chunk in chunks or []:
            start, end = end, end + chunk.count("\n") + 1
            if (
                sum(bool(line.strip()) for line in lines[start:end]) > 1
                and chunk in seen
            ):
                removed.update(range(start, end))
            seen.add(chunk)
        for start, end in (
            [] if passage_words is None else find_long_spans(lines, passage_words)
        ):
            if (passage := tuple(lines[start:end])) in seen:
                removed.update(range(start, end))
            seen.add(passage)
        cleaned_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        counts = sum(n - 1 not in removed for n in removed), len(removed)
        results.setdefault((doc_id, text), (doc_id, text and cleaned_text, *counts))
    return [results[doc_id, text] for doc_id, text, _ in rows]


def test_chunks_are_multiline_lossless_and_shift_resistant(spark):
    body = random_lines("body", 300)
    texts = ["\n".join(random_lines(n, n) + body) for n in range(5)] + [
        "",
        "\n",
        "one",
        "a\r\nb\r\n",
    ]
    docs = make_documents(spark, enumerate(texts)).orderBy("doc_id")
    chunks = [row[0] for row in collect_rows(docs.select(line_chunks(col("text"))))]
    assert ["\n".join(doc_chunks) for doc_chunks in chunks] == texts
    assert 80 < len(chunks[0]) < 120 and all("\n" in chunk for chunk in chunks[0])
    assert all(shifted[-75:] == chunks[0][-75:] for shifted in chunks[1:5])


def test_sample_corpus_deduplication_matches_brute_force(spark, sample_corpus):
    expected = brute_force_results(read_table(spark, sample_corpus, "documents"))
    assert any(n_cuts for _, _, n_cuts, _ in expected)
    assert_same_rows(collect_rows(line_chunk_dedup(spark, sample_corpus)), expected)


@pytest.mark.parametrize("limit", [50, None])
def test_removes_only_duplicates_with_broadcast_disabled(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    footer = random_lines("footer", 40)
    very_long = random_lines("very long", 20_000)
    texts = [
        *("\n".join(random_lines(n, 3 + n % 5) + footer) for n in range(60)),
        *(
            None,
            "",
            "one line",
            "one line",
            "\n\n \n",
            "\n\n \n",
            "two\nlines",
            "two\nlines",
        ),
        "\n".join(random_lines("clean", 9) + footer[:1] + random_lines("clean too", 9)),
        "\n".join(very_long * 2),
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[0]),
        (99, texts[1]),
        (99, texts[2]),
    ]
    docs = make_documents(spark, rows)
    cleaned = remove_repeated_chunks(docs, passage_words=limit)
    assert cleaned.columns == [*docs.columns, "n_cuts", "n_removed_lines"]

    result = collect_rows(cleaned.drop("source", *CLASHING_COLUMNS))
    assert_same_rows(result, brute_force_results(docs, limit))
    text_by_id = {doc_id: text for doc_id, text, *_ in result}
    assert [text_by_id[n] for n in (0, *range(60, 67), 68)] == [
        texts[0],
        *texts[60:67],
        texts[68],
    ]
    assert text_by_id[67] == text_by_id[None] == ""
    assert all(text_by_id[n].count("\n") < 15 for n in range(1, 60))
    if limit is None:
        assert 20_000 <= text_by_id[69].count("\n") < 20_020
    else:
        assert text_by_id[69] == "\n".join(very_long)
        assert all(
            text_by_id[n] == "\n".join(random_lines(n, 3 + n % 5)) for n in range(1, 60)
        )


def test_fully_removes_duplicate_passages_over_50_words_regardless_of_wrapping(spark):
    texts, expected = [], []
    for width, copy in product((1, 4, 13, 30, 50, 51), range(8)):
        words = random_words(("passage", width), 51)
        passage = [
            " ".join(words[start : start + width])
            for start in range(0, len(words), width)
        ]
        prefix = random_lines(("above", width, copy), copy)
        suffix = random_lines(("below", width, copy), 7 - copy)
        texts.append("\n".join(prefix + passage + suffix))
        expected.append("\n".join(prefix + suffix) if copy else texts[-1])
    too_short = [
        f"{n}\n{' '.join(random_words('quotation', 50))}\n{n}" for n in range(3)
    ]
    cleaned = remove_repeated_chunks(
        make_documents(spark, enumerate(texts + too_short))
    )
    result = sorted(collect_rows(cleaned.select("doc_id", "text")))
    assert result == list(enumerate(expected + too_short))


def test_overlapping_duplicates_with_blank_lines_match_brute_force(spark):
    rng = random.Random(0)
    line_pool = [
        "",
        " ",
        "\r",
        *(" ".join(random_words(n, 1 + n % 7)) for n in range(12)),
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 17))) for _ in range(200)
    ]
    texts += ["again\n" * 3000, "far" + "\n" * 50_000 + "apart by many blank lines"]
    docs = make_documents(spark, enumerate(texts))
    cleaned = remove_repeated_chunks(docs, passage_words=5)
    assert_same_rows(
        collect_rows(cleaned.drop("source", *CLASHING_COLUMNS)),
        brute_force_results(docs, 5),
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(1).cast("long"))
    docs = make_documents(spark, enumerate(["a\nb", "c\nd", "a\nb"]))
    result = collect_rows(remove_repeated_chunks(docs).select("doc_id", "text"))
    assert sorted(result) == [(0, "a\nb"), (1, "c\nd"), (2, "")]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_chunks(make_documents(spark, []))) == []
