"""Tests for the quality classifier: gradients, attention and held-out accuracy."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from daybook.llm import quality
from daybook.llm.attention import train, init_model
from daybook.llm.passages import FEATURE_COUNT, extract_features, passages
from daybook.llm.quality import fit_quality_model, score_quality, score_texts
from daybook.llm.queries import quality_scores
from tests.llm.support import make_documents, random_words
from tests.support import collect_rows


def make_article(seed: int, has_spam: bool, word_count: int = 800) -> str:
    """Generate a synthetic article, inserting one spam passage if ``has_spam`` is set."""
    words = random_words(seed, word_count)
    position = seed * 37 % word_count
    return " ".join(
        words[:position] + ["BUY", "$$$", "NOW!!"] * 30 * has_spam + words[position:]
    )


def test_passages_cover_text_and_have_independent_features():
    for text in (b"", b"word", b"x" * 5000, make_article(1, True).encode()):
        chunks = list(passages(text))
        assert b"".join(chunks) == text and max(map(len, chunks)) <= 600
    batch_features = extract_features([*chunks, b""])
    assert (
        batch_features.shape == (len(chunks) + 1, FEATURE_COUNT)
        and not batch_features[-1].any()
    )
    assert (
        batch_features[:-1]
        == np.vstack([extract_features([chunk]) for chunk in chunks])
    ).all()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = init_model(5)._replace(classifier=rng.standard_normal(32))
    bags = [rng.random((size, 5)) for size in (1, 4, 7)]
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss() -> float:
        forward_passes = map(model.attend, bags)
        scores = model.score(
            np.array([np.average(p.encoding, 0, p.attention) for p in forward_passes])
        )
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for weights, grad in zip(model, model.gradient(bags, labels), strict=True):
        loss_before = compute_loss()
        delta = 1e-7 * rng.standard_normal(weights.shape)
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (grad * delta).sum(), rel=1e-3
        )


def test_attention_learns_to_locate_spam_passage_from_document_labels():
    bags = [
        extract_features(list(passages(make_article(n, n % 2 == 0).encode())))
        for n in range(200)
    ]
    model = train(init_model(FEATURE_COUNT), bags, np.arange(200) % 2, steps=300)
    held_out_texts = [make_article(n, n % 2 == 0).encode() for n in range(200, 260)]
    assert ((score_texts(model, held_out_texts) > 0.5) == np.arange(60) % 2).all()
    chunks = list(passages(held_out_texts[0]))
    assert b"$$$" in chunks[model.attend(extract_features(chunks)).attention.argmax()]


def test_sample_corpus_held_out_accuracy_meets_threshold(spark, sample_corpus):
    table = pq.read_table(f"{sample_corpus}/labels.parquet").to_pydict()
    labels = dict(zip(table["doc_id"], table["quality"], strict=True))
    rows = collect_rows(quality_scores(spark, sample_corpus))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    is_correct = [
        labels[n] == pred for n, held_out, _, pred in rows if held_out and n in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97


def test_training_sample_is_bounded_and_edge_case_rows_are_scored(spark, monkeypatch):
    training_bags = []
    monkeypatch.setattr(
        quality, "train", lambda *args: training_bags.extend(args[1]) or train(*args)
    )
    rows = [(n, make_article(n, n % 2 == 0, 60)) for n in range(80)]
    rows += [
        (80, make_article(80, False, 200_000)),
        (81, None),
        (82, ""),
        (None, rows[1][1]),
        rows[1],
    ]
    label_rows = [(n, n % 2) for n in range(90)] + [
        (None, 1),
        (1, None),
        (1, 1),
        (2, 7),
    ]
    docs_df = make_documents(spark, rows)
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")

    model = fit_quality_model(
        docs_df, labels_df, max_documents=70, max_bytes=100_000, steps=100
    )
    assert 69 <= len(training_bags) <= 70 and max(map(len, training_bags)) <= 2
    scored_rows = collect_rows(
        score_quality(docs_df, model).select("doc_id", "score", "lot")
    )
    scores = {doc_id: score for doc_id, score, _ in scored_rows}
    assert len(scored_rows) == len(rows) and {row[2] for row in scored_rows} == {
        "theirs"
    }
    assert (
        scores[None] == scores[1] > 0.9 > 0.1 > scores[0] and scores[81] == scores[82]
    )


def test_untrained_model_scores_one_half_and_empty_input_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    model = fit_quality_model(
        empty_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert score_texts(model, [b"any text"]).tolist() == [0.5]
    assert collect_rows(score_quality(empty_df, model)) == []
