"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory (see
``daybook.llm.queries``). All but the last return the columns of ``documents`` and drop any others.
Nulls pass through unless a stage says otherwise, texts are never truncated, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from daybook.llm import pieces, queries
from daybook.llm.curriculum import (
    plan_curriculum,
    assign_schedules_round_robin,
    training_order,
)
from daybook.llm.line_chunks import remove_repeated_chunks
from daybook.llm.minhash import drop_near_duplicates
from daybook.llm.quality import score_quality
from daybook.session import materialize, temporary_tables

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    The score depends only on the text (null counts as empty), so duplicates get the same result.
    """
    scored = score_quality(docs, queries.quality_model(spark, sf_dir))
    return scored.filter(col("score") >= queries.MIN_QUALITY_SCORE).select(
        DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate chunks and long passages, keeping the first by id, and update ``n_chars``.

    Documents that become blank are dropped; those that were already null or blank are kept. Rows
    with the same id and text have the same lines removed.
    """
    cleaned = remove_repeated_chunks(docs.select(DOCUMENT_COLUMNS))
    is_modified = col("n_removed_lines") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    remaining = cleaned.filter(~is_modified | col("text").rlike(r"\S"))
    return remaining.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id of each group of documents that share 80% of their five-word shingles.

    Documents with no words or a null id are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times and sort the result into training order.

    Output files preserve that order when sorted by name. Null is treated as a separate source,
    documents with no words are dropped, and duplicate rows count as separate documents.
    """
    schedules = assign_schedules_round_robin(docs, queries.SCHEDULES)
    plan = plan_curriculum(docs.select(DOCUMENT_COLUMNS), schedules)
    return training_order(plan).select(DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids, byte offsets and checksums for each row. Null text yields no tokens."""
    encoded = pieces.encode(docs, queries.piece_model_file(), decoded=True)
    return encoded.select(
        "doc_id", *queries.piece_checksums(), "source", "ids", "offsets"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing intermediate results as Parquet."""
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    docs = queries.read_table(spark, sf_dir, "documents")
    with temporary_tables(spark) as materialize_temp:
        for stage in upstream_stages:
            checkpoint = (
                materialize if stage is upstream_stages[-1] else materialize_temp
            )
            docs = checkpoint(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
