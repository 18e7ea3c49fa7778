"""A document quality classifier based on multiple-instance learning over all passages.

Each document is a bag of passages (``daybook.llm.passages``) with one label. A gated attention
model (``daybook.llm.attention``) is trained on a bounded sample of whole documents, and then scores
the corpus as it is scanned.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, lit, xxhash64

from daybook.llm.attention import GatedAttention, train, init_model
from daybook.llm.batches import batch_by_bytes, map_texts, to_valid_utf8
from daybook.llm.passages import FEATURE_COUNT, extract_features, passages
from daybook.session import temporary_table

MAX_DOCUMENTS = 3000
MAX_BYTES = 12 << 20

_BATCH_BYTES = 256 << 10


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
    steps: int = 400,
    seed: int = 0,
) -> GatedAttention:
    """Train a model on the documents whose ``quality`` in ``labels`` is 0 or 1.

    Documents are sampled by a hash of the id, up to ``max_documents`` whole documents and
    ``max_bytes`` of text in total. Other label values, null ids and labels with no matching
    document are ignored. Duplicate ids are resolved to the mean label and the lexicographically
    greatest text. With no training examples, the model scores everything 0.5.
    """
    sample_key = xxhash64(lit(seed), "doc_id")
    sampled_labels_df = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_key, "doc_id")
        .limit(max_documents)
    )
    texts_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    examples_df = texts_df.groupBy("doc_id", "label").agg(
        F.max(to_valid_utf8(col("text"))).alias("text")
    )

    with temporary_table(examples_df) as sample_df:
        remaining_bytes, skipped_ids = max_bytes, []
        for _, doc_id, size in sorted(
            sample_df.select(sample_key, "doc_id", length("text")).collect()
        ):
            if size <= remaining_bytes:
                remaining_bytes -= size
            else:
                skipped_ids.append(doc_id)
        rows = sorted(sample_df.filter(~col("doc_id").isin(skipped_ids)).collect())

    bags = [_extract_bag_features(bytes(row.text)) for row in rows]
    targets = np.array([row.label for row in rows])
    return train(
        init_model(FEATURE_COUNT, seed), bags, targets, steps if rows else 0, seed
    )


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Add ``score``, the probability of good quality, based only on each document's full text.

    Null texts are scored as empty. Texts of any length are pooled in batches of bounded size.
    Identical texts and duplicate rows get identical scores. Other columns pass through unchanged,
    including nulls, and empty input gives empty output.
    """
    score = map_texts(docs, lambda: partial(score_texts, model), pa.float64())
    return docs.withColumn("score", score)


def score_texts(model: GatedAttention, texts: list[bytes]) -> np.ndarray:
    """Score UTF-8 texts, rounding so that the results do not depend on batch boundaries."""
    weighted_sums = np.zeros((len(texts), len(model.classifier)))
    attention_sums = np.zeros((len(texts), 1))
    for text_indices, batch in batch_by_bytes(map(passages, texts), _BATCH_BYTES):
        outputs = model.attend(extract_features(batch))
        unique_indices, starts = np.unique(text_indices, return_index=True)
        weighted_sums[unique_indices] += np.add.reduceat(
            outputs.encoding * outputs.attention[:, None], starts
        )
        attention_sums[unique_indices, 0] += np.add.reduceat(outputs.attention, starts)
    return model.score(weighted_sums / attention_sums).round(9)


def _extract_bag_features(text: bytes) -> np.ndarray:
    return np.vstack(
        [
            extract_features(batch)
            for _, batch in batch_by_bytes([passages(text)], _BATCH_BYTES)
        ]
    )
