"""Tests for the corpus pipeline, checking each stage against the previous stage's output."""

from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from daybook.llm.queries import read_table
from daybook.session import materialize
from tests.llm.support import (
    make_documents,
    load_sample_texts,
    find_similar_pairs,
    with_clashing_columns,
)
from tests.support import collect_rows, values


def make_pipeline_documents(spark, rows):
    columns = {"lang": lit(None).cast("string"), "n_chars": length("text").cast("long")}
    return make_documents(spark, rows).withColumns(columns)


def test_every_stage_transforms_sample_corpus(spark, sample_corpus, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs_df, data_dir):
            assert docs_df.dtypes == read_table(spark, data_dir, "documents").dtypes
            stage_inputs.append(collect_rows(docs_df))
            return stage(spark, docs_df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, spy_on(s)) for name, s in STAGES]
    )
    encoded_df = corpus_pipeline.run(spark, sample_corpus)
    _, filtered, trimmed, deduped, mixed = stage_inputs
    filtered_ids, trimmed_ids, deduped_ids = (
        {row[0] for row in rows} for rows in (filtered, trimmed, deduped)
    )

    labels = values(read_table(spark, sample_corpus, "labels"), "doc_id", "quality")
    assert sum(
        (doc_id in filtered_ids) == label for doc_id, label in labels
    ) >= 0.98 * len(labels)
    assert trimmed_ids < filtered_ids and all(
        text and len(text) == n_chars for _, text, *_, n_chars in trimmed
    )
    assert deduped_ids < trimmed_ids and not find_similar_pairs(deduped, 5)
    assert trimmed_ids - deduped_ids <= {
        doc_id for pair in find_similar_pairs(trimmed, 5) for doc_id in pair
    }
    assert set(mixed) < set(deduped) and max(Counter(mixed).values()) in (2, 3)
    assert sorted(values(encoded_df, "doc_id")) == sorted(row[0] for row in mixed)


def test_every_stage_handles_edge_case_rows(spark, sample_corpus):
    long_text = "\n".join(
        sorted(set(" ".join(load_sample_texts(sample_corpus).values()).split("\n")))
    )
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, long_text, None),
        (5, "same\nlines", "a"),
    ]
    rows += [(4, "same\nlines", "a")] * 2 + [(None, "no id", "a")]
    docs_df = make_pipeline_documents(spark, rows)
    filtered_df, trimmed_df, deduped_df, mixed_df, encoded_df = (
        stage(spark, docs_df, sample_corpus) for _, stage in STAGES
    )
    assert [df.columns for df in (filtered_df, trimmed_df, deduped_df, mixed_df)] == [
        DOCUMENT_COLUMNS
    ] * 4

    assert Counter(values(filtered_df, "text"))["same\nlines"] in (0, 3)
    assert Counter(values(trimmed_df, "doc_id")) == {None: 2, 1: 1, 2: 1, 4: 2}
    assert Counter(values(deduped_df, "doc_id")) == {None: 2, 1: 1, 2: 1, 4: 1}
    assert Counter(values(mixed_df, "doc_id")) == {None: 3, 2: 1, 4: 6, 5: 3}
    assert Counter(values(encoded_df.filter("n_tokens = 0"), "doc_id")) == {
        None: 1,
        1: 1,
    }


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES])
def test_empty_input_returns_no_rows(spark, sample_corpus, stage):
    empty_df = with_clashing_columns(materialize(make_pipeline_documents(spark, [])))
    assert collect_rows(stage(spark, empty_df, sample_corpus)) == []
