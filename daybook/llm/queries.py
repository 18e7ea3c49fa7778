"""Predefined corpus jobs. Each takes a Spark session and a corpus directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality) for a subset of the documents, and ``embeddings`` (vec_id, embedding,
label). Tokenizer files are read from the directory in the ``TOKENIZER_DIR`` environment variable.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    crc32,
    element_at,
    get,
    octet_length,
    sha2,
    size,
)

from daybook.llm import labelers, pieces, secret_scan
from daybook.llm.attention import GatedAttention
from daybook.llm.curriculum import (
    plan_curriculum,
    assign_schedules_round_robin,
    word_count,
)
from daybook.llm.expressions import text_or_empty
from daybook.llm.hyperplanes import near_duplicate_vectors
from daybook.llm.line_chunks import remove_repeated_chunks
from daybook.llm.minhash import MinHash, find_near_duplicates
from daybook.llm.personal_data import find_personal_data
from daybook.llm.quality import fit_quality_model, score_quality
from daybook.llm.spans import listed
from daybook.llm.token_counts import count_tokens
from daybook.session import materialize, tune_session

# Schedules with mean weights of 5, 2 and 1: decaying, peaking halfway and ramping up late.
SCHEDULES = ((8, 5, 2), (1, 3, 1), (0.25, 0.75, 2.25))
MIN_QUALITY_SCORE = 0.3
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Tune the session and read a Parquet table from a corpus directory."""
    tune_session(spark)
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def piece_model_file() -> Path:
    """Return the path of the SentencePiece model used by the jobs."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set for testing the quality model."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, corpus_dir: str) -> GatedAttention:
    """Train the quality model on a corpus's labelled documents, excluding the holdout set."""
    labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, corpus_dir, "documents"), labels)


def piece_checksums() -> list[Column]:
    """Return the token count and SHA-256 checksums of the comma-joined ``ids`` and of ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def minhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the documents that share 80% of their four-word shingles, and keep one per group."""
    return find_near_duplicates(
        read_table(spark, sf_dir, "documents"), MinHash(shingle_words=4)
    )


def curriculum_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled from each document under ``SCHEDULES``, ordered by first use."""
    docs = read_table(spark, sf_dir, "documents")
    sizes_df = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    schedules = assign_schedules_round_robin(sizes_df, SCHEDULES)
    plan_df = plan_curriculum(
        sizes_df, schedules, size=col("size"), shuffle_by=["doc_id"]
    )
    sampled_words = (col("size") * size("positions")).alias("taken")
    first_position = get("positions", 0).alias("first_position")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        first_position,
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's personal data, with counts and a checksum of the rule-based spans."""
    spans_df = find_personal_data(read_table(spark, sf_dir, "documents"))
    return _span_report(spans_df, labelers.BASE_KINDS)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored_df = score_quality(
        read_table(spark, sf_dir, "documents"), quality_model(spark, sf_dir)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def line_chunk_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that appear earlier in the corpus."""
    return remove_repeated_chunks(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, and report checksums and the bytes that its pieces cover."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    covered_bytes = (element_at("offsets", -1) - element_at("offsets", 1)).cast("long")
    encoded_df = pieces.encode(docs, piece_model_file(), decoded=True)
    return encoded_df.select(
        "doc_id", *piece_checksums(), covered_bytes.alias("covered_bytes")
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets, with counts and a checksum of the rule-based spans."""
    spans_df = secret_scan.find_secrets(read_table(spark, sf_dir, "documents"))
    return _span_report(spans_df, secret_scan.BASE_KINDS)


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each label's vectors with cosine similarity of at least 0.98, and keep one per group."""
    return near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), 0.98, within="label"
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over a 4,096-token context window."""
    counts_df = count_tokens(read_table(spark, sf_dir, "documents"), piece_model_file())
    return counts_df.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    return spans_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(listed(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        listed(col("spans")).alias("spans"),
    )
