"""Near-duplicate document detection using circulant MinHash (C-MinHash; Li and Li, 2022).

An initial permutation is applied to a document's shingles, and circular shifts of a second one
produce all coordinates of its signature. A shingle's shifts are contiguous in memory, so computing
a signature takes one table row lookup per shingle instead of one hash per coordinate.

Documents with identical shingle sets are deduplicated first. Documents that match in an LSH band
become candidates, which are verified by the exact Jaccard similarity of their full shingle sets.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, sha2, struct, to_json, xxhash64

from daybook.llm.batches import BatchFunction, map_texts, to_valid_utf8
from daybook.llm.expressions import pack_row, unpack_row
from daybook.llm.jaccard import BLOCK_BYTES, verify_candidates
from daybook.llm.neighbourhoods import build_neighbourhoods, with_components
from daybook.llm.shingles import shingle_hashes
from daybook.operators.joins import broadcast_if_small, lookup_join
from daybook.session import materialize, temporary_tables

_SIGNATURE_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "buckets": pa.list_(pa.int64())}
)
_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent``. The number of bands is chosen so that the false negative rate for a
    pair exactly at the threshold is at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    miss_rate: float = 1e-6
    universe_bits: int = 20
    seed: int = 0

    @property
    def bands(self) -> int:
        """The number of bands in a signature."""
        band_miss_rate = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )


class CirculantSigner:
    """Computes C-MinHash signatures from two random permutations."""

    def __init__(self, length: int, universe_bits: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        universe = np.arange(1 << universe_bits, dtype=np.uint32)
        self.scatter = rng.permutation(universe)
        self.shifted = rng.permutation(universe)
        self._shifts = sliding_window_view(
            np.pad(self.shifted, (0, length - 1), "wrap"), length
        )
        self._unused_bits = np.uint64(64 - universe_bits)

    def sign(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the signature of a non-empty set of hashes.

        Coordinate k is the minimum of ``shifted[scatter[x] + k]``, with wraparound indexing.
        """
        indices = self.scatter[hashes >> self._unused_bits]
        batch_starts = range(0, len(indices), _SHINGLES_PER_STEP)
        minima = [
            self._shifts[indices[i : i + _SHINGLES_PER_STEP]].min(axis=0)
            for i in batch_starts
        ]
        return np.minimum.reduce(minima)


def find_near_duplicates(
    docs: DataFrame, settings: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``.

    ``component_id`` is the minimum id in the connected component, and ``kept`` marks the document
    with that id. Texts are compared in full. Texts that are null or have no words are never linked.
    Nor are rows with a null id, which are kept with a null component. Rows with a duplicate id count
    as one document with the links of all their texts. Other columns are ignored. Empty input
    produces empty output.

    ``block_bytes`` limits how much text a task compares at once and does not affect the result.
    """
    doc_id = col("doc_id").cast("long")
    row_hash = xxhash64("doc_id", "text").alias("id")
    texts = docs.select(doc_id, row_hash, "text")
    signature = map_texts(
        docs, lambda: _make_banding_function(settings), _SIGNATURE_TYPE
    ).alias("signature")

    with temporary_tables(docs.sparkSession) as persist:
        signatures = persist(
            texts.select("doc_id", "id", signature).select(
                "doc_id", "id", "signature.*"
            )
        )
        eligible = signatures.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        representatives = persist(
            eligible.groupBy("digest")
            .agg(
                F.min(struct("doc_id", "id", "buckets")).alias("first"),
                count("*").alias("n"),
            )
            .select("digest", "first.*", "n")
        )
        duplicate_groups = representatives.filter(col("n") > 1).select(
            "digest", col("doc_id").alias("hub")
        )
        exact_edges = lookup_join(eligible, duplicate_groups, ["digest"]).select(
            "hub", col("doc_id").alias("id")
        )

        neighbourhoods = broadcast_if_small(
            build_neighbourhoods(representatives, persist)
        )
        candidate_texts = texts.join(neighbourhoods, "id").dropDuplicates(
            ["id", "doc_id"]
        )
        candidates = persist(
            candidate_texts.withColumn("text", to_valid_utf8(col("text")))
        )
        near_edges = verify_candidates(
            candidates, settings.shingle_words, settings.percent, persist, block_bytes
        )
        shingle_counts = signatures.select("doc_id", "n_shingles")
        return materialize(
            with_components(
                shingle_counts, "doc_id", exact_edges.union(near_edges), persist
            )
        )


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated deterministically.
    """
    components = find_near_duplicates(docs, settings)
    dropped_ids = broadcast_if_small(components.filter(~col("kept")).select("doc_id"))
    retained = pack_row(docs, doc_id=col("doc_id")).join(
        dropped_ids, "doc_id", "left_anti"
    )
    # Avoid shuffling the texts unless there are duplicate ids.
    if not components.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        grouped = retained.groupBy("doc_id", sha2(to_valid_utf8(col("row.text")), 256))
        retained = grouped.agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    return unpack_row(retained)


def _make_banding_function(settings: MinHash) -> BatchFunction:
    """Build a function returning each text's shingle count, set digest and LSH bucket per band."""
    shape = settings.bands, settings.band_rows
    signer = CirculantSigner(math.prod(shape), settings.universe_bits, settings.seed)
    multipliers = np.random.default_rng(settings.seed).integers(
        1 << 64, size=shape, dtype=np.uint64
    )

    def hash_text(text: bytes) -> tuple:
        hashes = shingle_hashes(text, settings.shingle_words)
        if not len(hashes):
            return 0, None, None
        buckets = ((signer.sign(hashes).reshape(shape) + 1) * multipliers).sum(axis=1)
        return len(hashes), xxhash.xxh3_128_digest(hashes), buckets.view(np.int64)

    return lambda texts: [hash_text(text) for text in texts]
