"""Near-duplicate embedding detection using random-hyperplane LSH (Charikar, 2002).

In each of several hash tables, a vector is bucketed by the signs of its random projections. Vectors
that share a bucket are compared by exact cosine similarity, one tile at a time. Each tile returns
only counts and a spanning forest, so candidate pairs are never materialized. Identical vectors are
first deduplicated to one representative, weighted by its number of copies.

In a large group of near duplicates, the vectors within half the maximum angle of the centroid form
a *core*. By the triangle inequality any two of them match, so they are counted without comparison.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from daybook.llm.neighbourhoods import (
    across_blocks,
    build_neighbourhoods,
    count_pairwise_overlaps,
    with_components,
)
from daybook.operators.components import local_connected_components, factorize
from daybook.operators.joins import broadcast_if_small, lookup_join
from daybook.operators.skew import task_count
from daybook.session import Materializer, materialize, temporary_tables

BLOCK_VECTORS = 1024

# Extra hash bits beyond log2 of the vector count, to keep random bucket collisions rare.
_SPARE_BITS = 6
_VECTORS_PER_STEP = 512
# Well above the rounding error of a cosine, so that no core contains a pair at the threshold.
_CORE_MARGIN = 1e-9


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    miss_rate: float = 1e-6,
    block_vectors: int = BLOCK_VECTORS,
    seed: int = 0,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Vectors are linked if their double-precision cosine similarity is at least ``threshold`` and
    they have the same value in the ``within`` column. ``miss_rate`` is the false negative rate for
    a pair exactly at the threshold. ``n_links`` counts a vector's direct links, ``component_id`` is
    the minimum id in its connected component, and ``kept`` marks the vector with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Nor are rows with a null id or a null in ``within``, or vectors of different dimensions. Rows
    with a duplicate id are represented by their greatest valid vector and all receive its result.
    Other columns are ignored. Empty input produces empty output.

    ``block_vectors`` limits how many vectors a task compares at once and does not affect the result.
    """
    rows = vectors.select(
        col("vec_id").cast("long").alias("id"),
        (col(within) if within else lit(0)).alias("scope"),
        col("embedding").alias("vector"),
    )
    valid_rows = rows.dropna(subset=["id", "scope"]).filter(
        _is_finite_nonzero(col("vector"))
    )
    n_bits, n_tables = choose_lsh_params(rows.count(), threshold, miss_rate)

    with temporary_tables(vectors.sparkSession) as persist:
        unique_by_id = persist(
            valid_rows.groupBy("id")
            .agg(F.max(struct("scope", "vector")).alias("row"))
            .select("id", "row.*")
            .withColumn("digest", arrow_udf(_digests, "binary")("vector"))
        )
        duplicate_groups = persist(
            unique_by_id.groupBy("scope", "digest")
            .agg(F.min("id").alias("hub"), count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        members = lookup_join(
            unique_by_id, duplicate_groups, ["scope", "digest"], "left"
        ).withColumns(
            {"hub": coalesce("hub", "id"), "copies": coalesce("copies", lit(1))}
        )
        representatives = members.filter(col("id") == col("hub")).drop("hub", "digest")
        hashed = persist(
            representatives.select(
                "id", _lsh_buckets(n_bits, n_tables, seed).alias("buckets")
            )
        )
        candidates = persist(
            representatives.join(
                broadcast_if_small(build_neighbourhoods(hashed, persist)), "id"
            )
        )
        verified = persist(
            _verify_candidates(candidates, threshold, block_vectors, persist)
        )

        link_counts = persist(
            verified.select(col("id").alias("hub"), "n_links")
            .union(duplicate_groups.select("hub", col("copies") - 1))
            .groupBy("hub")
            .agg(F.sum("n_links").alias("n_links"))
        )
        linked = persist(lookup_join(members.select("hub", "id"), link_counts, ["hub"]))
        rows_with_counts = lookup_join(
            rows.select("id"), linked, ["id"], "left"
        ).select(
            col("id").alias("vec_id"), coalesce("n_links", lit(0)).alias("n_links")
        )
        edges = verified.select("hub", "id").union(linked.select("hub", "id"))
        return materialize(with_components(rows_with_counts, "vec_id", edges, persist))


def choose_lsh_params(
    n_vectors: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the bits per table for ``n_vectors`` and the table count needed for ``miss_rate``."""
    n_bits = n_vectors.bit_length() + _SPARE_BITS
    table_miss_rate = 1 - (1 - math.acos(threshold) / math.pi) ** n_bits
    return n_bits, (
        math.ceil(math.log(miss_rate, table_miss_rate)) if table_miss_rate else 1
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _digests(vectors: pa.Array) -> pa.Array:
    return pa.array(
        (xxhash.xxh3_128_digest(v.values.to_numpy()) for v in vectors), pa.binary()
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two to keep squares finite."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _lsh_buckets(n_bits: int, n_tables: int, seed: int) -> Column:
    """Compute a vector's LSH bucket in each hash table."""

    def hash_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            dims = vectors.value_lengths().to_numpy()
            codes = np.empty((len(vectors), n_tables), np.int64)
            for dim in np.unique(dims):
                planes = np.random.default_rng(seed).standard_normal(
                    (dim, n_tables * n_bits)
                )
                indices = np.flatnonzero(dims == dim)
                for chunk in np.array_split(
                    indices, math.ceil(len(indices) / _VECTORS_PER_STEP)
                ):
                    sign_bits = _to_scaled_matrix(vectors.take(chunk)) @ planes > 0
                    codes[chunk] = sign_bits.reshape(-1, n_tables, n_bits) @ (
                        1 << np.arange(n_bits)
                    )
            yield pa.array(list(codes), pa.list_(pa.int64()))

    codes = arrow_udf(hash_vectors, "array<long>")("vector")
    return transform(codes, lambda code, table: xxhash64("scope", table, code))


def _verify_candidates(
    candidates: DataFrame, threshold: float, block_vectors: int, persist: Materializer
) -> DataFrame:
    """Return ``(id, hub, n_links)`` edges between matches, with partial link counts to sum by id."""
    members = candidates.withColumns(
        {"hood": explode("hoods"), "length": size("vector")}
    )
    group_sizes = members.groupBy("hood", "scope", "length").count()
    large_groups = persist(group_sizes.filter(col("count") > block_vectors))
    if large_groups.isEmpty():
        without_cores = members.withColumn("core", lit(None).cast("long"))
        return _compare_tiles(
            _assign_tiles(without_cores, block_vectors, persist), threshold
        )

    cores = _find_dense_cores(members, large_groups, threshold, persist)
    keys = ["core", "scope", "length"]
    totals = persist(
        cores.groupBy(*keys).agg(F.min("id").alias("hub"), F.sum("copies").alias("all"))
    )
    core_edges = lookup_join(cores, totals, keys).select(
        "id", "hub", col("all") - col("copies")
    )
    with_cores = members.join(cores.select("id", "core"), "id", "left")
    return _compare_tiles(
        _assign_tiles(with_cores, block_vectors, persist), threshold
    ).union(core_edges)


def _find_dense_cores(
    members: DataFrame, large_groups: DataFrame, threshold: float, persist: Materializer
) -> DataFrame:
    """Materialize core members, with ``core`` set to their largest qualifying neighbourhood.

    The choice of centroid does not affect the links, so the mean direction of a sample is used.
    """

    def compute_centroid(vectors: pa.Array) -> list:
        matrix = _to_scaled_matrix(vectors)
        return (
            (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
            .sum(axis=0)
            .tolist()
        )

    def is_near_centroid(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        is_near = np.zeros(len(vectors), bool)
        for indices in (np.flatnonzero(dims == dim) for dim in np.unique(dims)):
            matrix = _to_scaled_matrix(vectors.take(indices))
            centroid_matrix = _to_scaled_matrix(centroids.take(indices))
            norms = np.linalg.norm(matrix, axis=1) * np.linalg.norm(
                centroid_matrix, axis=1
            )
            is_near[indices] = (matrix * centroid_matrix).sum(
                axis=1
            ) > min_cosine * norms
        return pa.array(is_near)

    min_cosine = math.cos(math.acos(threshold) / 2) + _CORE_MARGIN
    keys = ["hood", "scope", "length"]
    is_sampled = pmod(F.hash("id"), "count") < _VECTORS_PER_STEP
    samples = (
        lookup_join(members, large_groups, keys)
        .filter(is_sampled)
        .groupBy(*keys, "count")
    )
    centroids = persist(
        samples.agg(
            arrow_udf(compute_centroid, "array<double>")("vector").alias("centre")
        )
    )
    return persist(
        lookup_join(members, centroids, keys)
        .filter(arrow_udf(is_near_centroid, "boolean")("vector", "centre"))
        .groupBy("id", "scope", "length", "copies")
        .agg(F.max(struct("count", "hood"))["hood"].alias("core"))
    )


def _assign_tiles(
    members: DataFrame, block_vectors: int, persist: Materializer
) -> DataFrame:
    """Assign members to tiles so that each is compared with all neighbours outside its core."""
    hood = col("hood")
    block_cols = {
        "settled": hood.eqNullSafe(col("core")),
        "weight": lit(1 / block_vectors),
    }
    earlier_hoods = F.filter("hoods", lambda other: other < hood).alias("earlier")
    return across_blocks(members.withColumns(block_cols), persist).select(
        "hood",
        "tile",
        "scope",
        "length",
        "block",
        earlier_hoods,
        "core",
        "id",
        "vector",
        "copies",
    )


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return ``(id, hub, n_links)`` per tile.

    Each pair is counted only in the first neighbourhood it shares.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        matrix = _to_scaled_matrix(tile["vector"].combine_chunks())
        blocks = tile["block"].to_numpy()
        left, right = (
            np.flatnonzero(blocks == n) for n in tile["tile"][0].as_py().values()
        )
        norms = np.linalg.norm(matrix, axis=1)
        adjacency = np.zeros((len(tile), len(tile)), bool)
        cosines = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        adjacency[np.ix_(left, right)] = cosines >= threshold
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)

        core_indices = np.flatnonzero(tile["core"].is_valid().to_numpy())
        cores = tile["core"].drop_null().to_numpy()
        adjacency[np.ix_(core_indices, core_indices)] &= np.not_equal.outer(
            cores, cores
        )
        earlier_hoods = tile["earlier"].combine_chunks()
        if len(row_indices := earlier_hoods.value_parent_indices().to_numpy()):
            adjacency &= (
                count_pairwise_overlaps(
                    row_indices, factorize(earlier_hoods.flatten()), len(tile)
                )
                == 0
            )
        root_ids = tile["id"].take(
            local_connected_components(len(tile), *np.nonzero(np.triu(adjacency)))
        )
        n_links = adjacency @ tile["copies"].to_numpy()
        return pa.table({"id": tile["id"], "hub": root_ids, "n_links": n_links}).filter(
            n_links > 0
        )

    # Tiles are small but CPU-intensive, so Spark must not coalesce partitions by size.
    keys = ["hood", "tile", "scope", "length"]
    grouped = tiles.repartition(task_count(tiles), *keys).groupBy(*keys)
    return grouped.applyInArrow(compare_tile, "id long, hub long, n_links long")
