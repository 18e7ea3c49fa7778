"""Detect personal data (PII) using weak supervision.

A single pass over the texts collects candidate spans and their votes from ``daybook.llm.labelers``.
Expectation-maximisation over the counts of all vote patterns estimates each labeler's accuracy and
converts the votes into soft labels. These train a logistic classifier that also uses a span's shape
and neighbouring words as features. It classifies the spans that no fixed rule covers.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    count,
    from_json,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from daybook.llm.expressions import let, text_or_empty, array_sum
from daybook.llm.labelers import KINDS, LABELERS
from daybook.llm.spans import find_all, span_of
from daybook.llm.weak_supervision import fit_label_model, fit_logistic
from daybook.session import materialize

MAX_EXAMPLES = 10_000

# For each kind, the classifier has a bias, an abstain weight and a vote weight per labeler, and
# hash buckets for the shape, previous word and next word. Vote weights are only weakly regularised,
# so that a few votes can outweigh a kind's many candidates on which the labelers abstain.
_BUCKETS, _TRAITS = 64, 3
_PENALTIES = np.array(
    [0.01] + [1e3, 0.01] * len(LABELERS) + [2.0] * (_TRAITS * _BUCKETS)
)


@dataclass(frozen=True)
class SpanClassifier:
    """A fitted classifier: estimated accuracy per labeler and feature weights per kind."""

    reliabilities: dict[str, float]
    weights: list[list[float]]

    def accepts(self, candidate: Column) -> Column:
        """Return whether a span from ``extract_candidates`` is more likely personal data than not."""
        # Pass the weights as one JSON literal to avoid thousands of literals in the plan.
        weights_by_kind = from_json(
            lit(json.dumps(self.weights)), "array<array<double>>"
        )
        weights = weights_by_kind[candidate["rank"]]
        return (
            array_sum(transform(candidate["features"], lambda index: weights[index]))
            > 0
        )


def find_personal_data(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Return ``(doc_id, spans)`` for each row of ``docs``; see ``daybook.llm.spans``.

    Spans are sorted by start, then in ``labelers.KINDS`` order. Spans of different kinds may
    overlap. Texts are scanned in full regardless of length, and null or empty texts have no spans.
    Ids pass through unchanged, even if null or duplicated, and every row contributes to the model.
    Other columns are ignored, and empty input gives empty output. ``max_examples`` is passed to
    ``fit_span_classifier``.
    """
    candidates_df = materialize(
        docs.select("doc_id", extract_candidates(text_or_empty()).alias("found"))
    )
    classifier = fit_span_classifier(
        candidates_df.select(inline("found")), max_examples
    )
    accepted = F.filter("found", lambda span: span["base"] | classifier.accepts(span))
    return candidates_df.select("doc_id", transform(accepted, span_of).alias("spans"))


def extract_candidates(text: Column) -> Column:
    """Return a text's sorted candidate spans, each with its kind's ``rank``, votes and features."""
    prefilters = sorted({kind.needs for kind in KINDS})

    def find_matches(prefilter_hits: Column) -> Column:
        return find_all(
            text,
            (
                (kind.pattern, prefilter_hits[prefilters.index(kind.needs)])
                for kind in KINDS
            ),
        )

    def apply_labelers(match: Column) -> Column:
        votes_by_kind = (
            when(match["rank"] == i, kind.votes(match)) for i, kind in enumerate(KINDS)
        )
        return let(
            coalesce(*votes_by_kind), lambda votes: _build_candidate(match, votes)
        )

    candidates = transform(
        let(array(*map(text.rlike, prefilters)), find_matches), apply_labelers
    )
    # The first labeler checks whether a match is well formed.
    return sort_array(
        F.filter(candidates, lambda span: ~span["base"] | span["votes"][0])
    )


def fit_span_classifier(
    candidates_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SpanClassifier:
    """Fit a classifier on the output of ``extract_candidates``, exploded to one row per candidate.

    Labeler reliabilities are estimated from all candidates, aggregated into at most 64 vote
    patterns per kind. The classifier is fitted on at most ``max_examples`` distinct feature
    patterns with their counts. These are sampled by hash and stratified roughly equally across vote
    patterns, so that rare ones are not lost.
    """
    examples_df = candidates_df.groupBy("rank", "votes", "features").count()
    patterns_df = examples_df.groupBy("rank", "votes").agg(
        F.sum("count").alias("count"), count("*").alias("variants")
    )
    label_model = fit_label_model(
        *_as_arrays(sorted(patterns_df.collect())), len(KINDS)
    )

    sample_key = F.abs(xxhash64("rank", "features").cast("double")) * F.col("variants")
    with_variants_df = examples_df.join(
        broadcast(patterns_df.drop("count")), ["rank", "votes"]
    )
    sample = with_variants_df.orderBy(sample_key).limit(max_examples).collect()
    ranks, votes, counts = _as_arrays(sample)
    targets = label_model.soft_labels(ranks, votes)
    features = np.array([row.features for row in sample], int)
    features = features.reshape(-1, 1 + len(LABELERS) + _TRAITS)
    weights = [
        fit_logistic(features[mask], targets[mask], counts[mask], _PENALTIES)
        .round(6)
        .tolist()
        for mask in (ranks == rank for rank in range(len(KINDS)))
    ]
    reliabilities = dict(zip(LABELERS, label_model.accuracies.tolist(), strict=True))
    return SpanClassifier(reliabilities, weights)


def _build_candidate(match: Column, votes: Column) -> Column:
    rank = match["rank"]
    text_features = (
        regexp_replace(regexp_replace(match["text"], r"\p{L}+", "a"), "[0-9]", "9"),
        lower(regexp_extract(match["before"], r"(\p{L}++)\P{L}*+$", 1)),
        lower(regexp_extract(match["after"], r"\p{L}+", 0)),
    )
    bucket_offset = 1 + 2 * len(LABELERS)
    features = array(
        lit(0),
        *(1 + 2 * i + votes[i].cast("int") for i in range(len(LABELERS))),
        *(
            bucket_offset + i * _BUCKETS + pmod(F.hash(col), _BUCKETS)
            for i, col in enumerate(text_features)
        ),
    )
    return struct(
        match["start"].alias("start"),
        rank.alias("rank"),
        match["end"].alias("end"),
        lit([kind.name for kind in KINDS])[rank].alias("kind"),
        lit([kind.base for kind in KINDS])[rank].alias("base"),
        votes.alias("votes"),
        features.alias("features"),
    )


def _as_arrays(rows: list[Row]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert aggregated pattern rows to arrays of kind ranks, signed votes and counts."""
    votes = np.array([row.votes for row in rows], int).reshape(-1, len(LABELERS))
    ranks, counts = (
        np.array([row[name] for row in rows], int) for name in ("rank", "count")
    )
    return ranks, votes * list(LABELERS.values()), counts
