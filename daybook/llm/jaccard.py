"""Exact Jaccard verification of neighbourhoods of any size.

Only connectivity matters, so most pairs in a large neighbourhood need no comparison:

1. Compare each block internally and with the centre of its neighbourhood. This completes
   single-block neighbourhoods. In larger ones, members connected to the centre are marked *settled*.
2. Prune members with too many unique shingles to match any neighbour. This removes documents that
   became candidates only because of a shared passage.
3. Compare the unsettled members with all remaining members, block by block.

Every step preserves connectivity, and a task holds at most two blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    explode,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from daybook.llm.neighbourhoods import (
    across_blocks,
    assign_block,
    count_pairwise_overlaps,
)
from daybook.llm.shingles import shingle_hashes, shingle_sets
from daybook.operators.components import local_connected_components, factorize
from daybook.operators.joins import lookup_join
from daybook.operators.skew import task_count
from daybook.session import Materializer

BLOCK_BYTES = 2 << 20

# Fixed overhead per member: one row and one column of the tile's matrix, regardless of text length.
_MEMBER_BYTES = 2048
_HASH_RANGES = pa.list_(
    pa.struct({"size": pa.int64(), "part": pa.int64(), "hashes": pa.list_(pa.int64())})
)


def verify_candidates(
    candidates: DataFrame,
    shingle_words: int,
    threshold_pct: int,
    persist: Materializer,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(hub, id)`` document edges that connect all similar neighbours, directly or not.

    ``candidates`` is the materialized output of ``build_neighbourhoods`` with each member's
    ``doc_id`` and UTF-8 ``text``. Texts are similar if their ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``threshold_pct`` percent.
    """
    weight = least((octet_length("text") + _MEMBER_BYTES) / block_bytes, lit(0.5))
    members = candidates.withColumns({"hood": explode("hoods"), "weight": weight})
    layout = persist(
        members.groupBy("hood").agg(
            ceil(F.sum("weight")).alias("blocks"),
            F.max(struct("centrality", "id"))["id"].alias("centre"),
        )
    )
    is_centre = col("id") == col("centre")
    n_blocks = col("blocks")
    assigned_block = array(assign_block(n_blocks))
    tiles = when(is_centre, sequence(lit(0), n_blocks - 1)).otherwise(assigned_block)
    tiled_members = lookup_join(members, layout, ["hood"]).withColumn(
        "tile", explode(tiles)
    )
    compared = persist(
        _compare_tiles(
            tiled_members.withColumn("settled", is_centre), shingle_words, threshold_pct
        )
    )

    unsettled_hoods = compared.where(~col("settled")).select("hood").distinct()
    pending_hoods = persist(layout.where(n_blocks > 1).join(unsettled_hoods, "hood"))
    if not pending_hoods.isEmpty():
        pending_members = lookup_join(members, pending_hoods, ["hood"])
        states = compared.select("hood", "id", "settled").distinct()
        eligible = states.join(
            _find_isolated_members(pending_members, shingle_words, threshold_pct),
            ["hood", "id"],
            "left_anti",
        )
        remaining = persist(pending_members.join(eligible, ["hood", "id"]))
        compared = compared.union(
            _compare_tiles(
                across_blocks(remaining, persist), shingle_words, threshold_pct
            )
        )
    return compared.select("hub", col("doc_id").alias("id"))


def hash_ranges(members: DataFrame, shingle_words: int) -> DataFrame:
    """Range-partition members' shingle hashes into ``(hood, id, size, part, hashes)`` rows.

    There is one range per block. Two occurrences prove that a shingle is shared, so each batch
    emits at most two. This keeps a range small even if every member has one of its shingles.
    """

    def split_by_range(
        hashes: np.ndarray, is_redundant: np.ndarray, n_blocks: int
    ) -> list[tuple]:
        retained = hashes[~is_redundant]
        range_ids, starts = np.unique(
            (retained >> 32) * n_blocks >> 32, return_index=True
        )
        slices = np.split(retained.view(np.int64), starts)[1:]
        return [
            (len(hashes), *pair)
            for pair in zip(range_ids.tolist(), slices, strict=True)
        ]

    def partition_batch(
        texts: pa.Array, hoods: pa.Array, block_counts: pa.Array
    ) -> pa.Array:
        hash_sets = [shingle_hashes(text.as_py(), shingle_words) for text in texts]
        sizes = [len(hashes) for hashes in hash_sets]
        keys = np.concatenate(hash_sets).view(np.int64) ^ np.repeat(
            hoods.to_numpy(), sizes
        )
        order = np.argsort(keys)
        is_redundant = np.zeros(len(keys), bool)
        is_redundant[order[2:]] = keys[order[2:]] == keys[order[:-2]]
        masks = np.split(is_redundant, np.cumsum(sizes))
        return pa.array(
            map(split_by_range, hash_sets, masks, block_counts.to_pylist()),
            _HASH_RANGES,
        )

    ranges = arrow_udf(partition_batch, from_arrow_type(_HASH_RANGES))(
        "text", "hood", "blocks"
    )
    return members.select("hood", "id", inline(ranges))


def _compare_tiles(
    tiles: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Label each member with its component root (``hub``) in the tile and propagate ``settled``."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        row_indices, shingles = shingle_sets(tile["text"].to_pylist(), shingle_words)
        sizes = np.bincount(row_indices)
        overlaps = count_pairwise_overlaps(row_indices, shingles, len(tile))
        is_similar = (100 + threshold_pct) * overlaps >= threshold_pct * np.add.outer(
            sizes, sizes
        )
        roots = local_connected_components(
            len(tile), *np.nonzero(np.triu(is_similar, 1))
        )
        settled = np.isin(roots, roots[tile["settled"].to_numpy()])
        id_cols = {name: tile[name] for name in ("hood", "id", "doc_id")}
        return pa.table(
            id_cols | {"hub": tile["doc_id"].take(roots), "settled": settled}
        )

    # Duplicates compress so well that size-based coalescing would put their tiles in too few tasks.
    return (
        tiles.select("hood", "tile", "id", "doc_id", "text", "settled")
        .repartition(task_count(tiles), "hood", "tile")
        .groupBy("hood", "tile")
        .applyInArrow(
            compare_tile, "hood long, id long, doc_id long, hub long, settled boolean"
        )
    )


def _find_isolated_members(
    members: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Return ``(hood, id)`` of members sharing under ``threshold_pct`` percent of their shingles."""

    def count_unshared(partition: pa.Table) -> pa.Table:
        hashes = partition["hashes"].combine_chunks()
        codes = factorize(hashes.flatten())
        row_indices = hashes.value_parent_indices().to_numpy()
        unshared = np.bincount(row_indices, np.bincount(codes)[codes] == 1)
        return partition.select(["hood", "id", "size"]).append_column(
            "unshared", [unshared]
        )

    return (
        hash_ranges(members, shingle_words)
        .groupBy("hood", "part")
        .applyInArrow(count_unshared, "hood long, id long, size long, unshared double")
        .groupBy("hood", "id", "size")
        .agg(F.sum("unshared").alias("unshared"))
        .where(100 * col("unshared") > (100 - threshold_pct) * col("size"))
        .select("hood", "id")
    )
