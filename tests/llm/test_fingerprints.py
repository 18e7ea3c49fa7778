"""Tests that compare threshold sketches with the exact shingle sets they approximate."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from daybook.llm.fingerprints import Sketcher, estimate_jaccard, with_sketches
from tests.llm.support import make_documents, random_words, uses_python_udf, shingle_set
from tests.support import collect_rows, values

containment = Sketcher().containment


def test_sketch_contains_all_hashes_below_threshold(spark):
    texts = [" ".join(random_words(n, n)) for n in (1, 4, 5, 6, 300, 200_000)] + [
        "a b " * 500
    ]
    all_hashes = Sketcher(fraction=1).sketch(F.col("text"))
    sketched = with_sketches(make_documents(spark, enumerate(texts)))
    assert not uses_python_udf(sketched)
    for text, sketch, hashes in collect_rows(
        sketched.select("text", "sketch", all_hashes)
    ):
        assert len(hashes) == len(shingle_set(text, 5))
        assert sketch == ([value for value in hashes if value < 2**60] or hashes[:1])


def test_containment_detects_excerpt_in_100x_longer_text(spark):
    book = random_words("book", 200_000)
    texts = (
        book[5000:7000],
        book[:1000] + random_words("other", 1000),
        random_words("other", 2000),
        book,
    )
    df = spark.createDataFrame(
        [tuple(map(" ".join, texts))], ["inside", "half", "apart", "book"]
    )
    sketched = df.select(
        *(Sketcher().sketch(F.col(name)).alias(name) for name in df.columns)
    )
    scores = [
        containment(F.col(name), F.col("book")) for name in ("inside", "half", "apart")
    ]
    estimates = sketched.select(
        *scores, estimate_jaccard(F.col("inside"), F.col("book"))
    ).first()
    assert estimates == (
        1,
        pytest.approx(0.5, abs=0.1),
        0,
        pytest.approx(0.01, abs=0.003),
    )


def test_quotation_containment_is_one_or_null_when_too_short(spark):
    book = random_words("book", 3000)
    quotations = [
        (start, " ".join(book[start : start + 8])) for start in range(0, 2000, 20)
    ]
    score_col = containment(F.col("sketch"), Sketcher().sketch(lit(" ".join(book))))
    result = collect_rows(
        with_sketches(make_documents(spark, quotations)).select("sketch", score_col)
    )
    assert {(sketch[0] < 2**60, score) for sketch, score in result} == {
        (True, 1),
        (False, None),
    }


def test_merged_sketches_equal_sketch_of_full_text(spark):
    words = random_words("whole", 3000)
    sketcher = Sketcher()
    parts = [
        " ".join(words[start:end]) for start, end in ((0, 5), (1, 1504), (1500, 3000))
    ]
    merged = sketcher.merge(*(sketcher.sketch(lit(part)) for part in parts))
    sketches = (
        spark.range(1).select(merged, sketcher.sketch(lit(" ".join(words)))).first()
    )
    by_group = sketcher.merge_groups(
        with_sketches(make_documents(spark, enumerate(parts))), ["source"]
    )
    assert sketches[0] == sketches[1] == sorted(values(by_group, "hash"))


def test_edge_case_sketches_have_self_similarity_of_one(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, " \n"),
        (3, "One"),
        (3, "One"),
        (4, "one "),
        (5, "two"),
    ]
    col = F.col("sketch")
    sketched = with_sketches(make_documents(spark, rows)).orderBy("doc_id")
    result = collect_rows(
        sketched.select(col, estimate_jaccard(col, col), containment(col, col), "hash")
    )
    sketches = [sketch for sketch, *_ in result]
    assert (
        sketches[:3] == [[]] * 3
        and sketches[3:6] == [sketches[3]] * 3 != [sketches[6]] * 3
    )
    assert {row[1:] for row in result} == {(1.0, 1.0, "theirs")}


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(with_sketches(make_documents(spark, []))) == []
