"""Group LSH buckets into bounded-size tiles without materializing candidate pairs.

A group of near-duplicates collides in dozens of overlapping buckets. Verifying each bucket would
shuffle every member once per bucket, so overlapping buckets are first merged into *neighbourhoods*.
These are partitioned into *blocks*, and each task compares a *tile* of one or two blocks using
matrix multiplication.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from daybook.operators.components import connected_components
from daybook.operators.joins import lookup_join
from daybook.session import Materializer

_ITEMS_PER_PRODUCT = 2048


def build_neighbourhoods(hashed_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Materialize ``(id, centrality, hoods)`` for the ``(id, buckets)`` rows that have a collision.

    Ids that share a bucket also share one of their ``hoods``. Each bucket is merged into the
    largest bucket it overlaps. Merging is not transitive, so chains of buckets do not grow into one
    giant neighbourhood. ``centrality`` is the sum of an id's bucket sizes.
    """
    members_df = hashed_df.select("id", explode("buckets").alias("bucket"))
    # Deduplicate buckets that have identical members.
    shared_buckets_df = materialize(
        members_df.groupBy("bucket")
        .agg(
            count("*").alias("size"),
            F.min("id").alias("lowest"),
            F.sum(shiftright(xxhash64("id"), 22)).alias("checksum"),
        )
        .filter(col("size") > 1)
        .groupBy("size", "lowest", "checksum")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "size")
    )
    id_window = Window.partitionBy("id")
    collisions_df = materialize(
        lookup_join(members_df, shared_buckets_df, ["bucket"]).select(
            "bucket",
            "id",
            F.max(struct("size", "bucket")).over(id_window).alias("largest"),
            F.sum("size").over(id_window).alias("centrality"),
        )
    )
    assignments_df = materialize(
        collisions_df.groupBy("bucket").agg(F.max("largest")["bucket"].alias("hood"))
    )
    return materialize(
        lookup_join(collisions_df, assignments_df, ["bucket"])
        .groupBy("id", "centrality")
        .agg(collect_set("hood").alias("hoods"))
    )


def assign_block(num_blocks: Column) -> Column:
    """Return a member's block index by hash partitioning on ``id``."""
    return pmod(xxhash64("id"), num_blocks)


def across_blocks(members_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Assign each member a ``block`` and replicate it to every ``tile`` containing that block.

    The tiles compare each unsettled member with the rest of its neighbourhood. Two ``settled``
    members need no comparison. A member's ``weight`` is the fraction of a block it occupies.
    """
    settled = col("settled")
    open_blocks = col("open")
    closed_blocks = col("closed")
    block_counts_df = members_df.groupBy("hood").agg(
        ceil(F.sum(when(settled, 0).otherwise(col("weight")))).alias("open"),
        ceil(F.sum(when(settled, col("weight")).otherwise(0))).alias("closed"),
    )
    closed_block = open_blocks + assign_block(closed_blocks)
    block = when(settled, closed_block).otherwise(assign_block(open_blocks))
    partner_blocks = sequence(
        lit(0), open_blocks + when(settled, 0).otherwise(closed_blocks) - 1
    )
    low = least("block", "partner")
    high = greatest("block", "partner")
    return (
        lookup_join(
            members_df, materialize(block_counts_df.filter(open_blocks > 0)), ["hood"]
        )
        .withColumns({"block": block, "partner": explode(partner_blocks)})
        .withColumn("tile", struct(low.alias("low"), high.alias("high")))
    )


def count_pairwise_overlaps(
    set_ids: np.ndarray, items: np.ndarray, num_sets: int
) -> np.ndarray:
    """Return the pairwise intersection sizes of sets given as distinct (set id, item) pairs.

    Items are non-negative integers. The diagonal counts only items shared with another set.
    """
    is_shared = np.bincount(items) > 1
    set_ids = set_ids[is_shared[items]]
    items = (np.cumsum(is_shared) - 1)[items[is_shared[items]]]
    order = np.argsort(items)
    num_shared = is_shared.sum()
    split_points = np.searchsorted(
        items[order], np.arange(_ITEMS_PER_PRODUCT, num_shared, _ITEMS_PER_PRODUCT)
    )
    overlaps = np.zeros((num_sets, num_sets))
    for chunk in np.split(order, split_points):
        incidence = np.zeros(
            (num_sets, min(num_shared, _ITEMS_PER_PRODUCT)), np.float32
        )
        incidence[set_ids[chunk], items[chunk] % _ITEMS_PER_PRODUCT] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def with_components(
    df: DataFrame, id_col: str, edges_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Add ``component_id``, the minimum id reachable via ``(hub, id)`` edges, and flag it ``kept``."""
    components_df = connected_components(
        edges_df.withColumn("scope", lit(0)), materialize
    )
    lookup_df = materialize(
        components_df.select(col("id").alias(id_col), "component_id")
    )
    component_id = coalesce("component_id", id_col)
    return lookup_join(df, lookup_df, [id_col], "left").withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(col(id_col))}
    )
