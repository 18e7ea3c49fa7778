"""Connected components by randomized contraction, for graphs of any size and shape.

Edges are partitioned into fixed-size tasks, and each task labels its local components. Local
components that share a node are connected to form the next level's graph, until that graph fits in
one task. Labels are chosen pseudorandomly, so each level is expected to retain at most three
quarters of the nodes, regardless of graph shape (Bögeholz, Brand and Todor, 2020).
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from daybook.operators.joins import lookup_join
from daybook.session import Materializer

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINKS_PER_TASK = 250_000


def connected_components(
    edges_df: DataFrame, materialize: Materializer, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(scope, id, component_id, component_size)`` for each node connected to another.

    ``edges_df`` has the non-null columns ``(scope, hub, id)``; node ids are unique only within a
    scope. ``component_id`` is the lowest id in the component. The result depends on tables stored
    by ``materialize``. ``edges_per_task`` bounds task memory and does not affect the result.
    """
    members_df = _label_components(
        edges_df.select("scope", "hub", "id"), materialize, edges_per_task
    )
    components_df = members_df.groupBy("scope", "label").agg(
        F.min("id").alias("component_id"), count("*").alias("component_size")
    )
    return lookup_join(members_df, materialize(components_df), ["scope", "label"]).drop(
        "label"
    )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's component, computed locally within a task."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        endpoint_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    return root


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, with one code per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _label_components(
    edges_df: DataFrame, materialize: Materializer, edges_per_task: int, level: int = 0
) -> DataFrame:
    """Return materialized ``(scope, id, label)`` rows in which connected nodes share a label."""
    edges_df = materialize(edges_df.filter(col("hub") != col("id")).distinct())
    num_tasks = math.ceil(edges_df.count() / edges_per_task)
    if num_tasks <= 1:
        return materialize(_label_within_tasks(edges_df.coalesce(1), level))

    # Range partitioning colocates a typical hub's edges but splits large scopes and components.
    local_labels_df = _label_within_tasks(
        edges_df.repartitionByRange(num_tasks, *edges_df.columns), level
    )
    # Windows are bounded: a node has at most one row per task, and a local component fits one task.
    node_window = Window.partitionBy("scope", "id").orderBy(
        _hash_priority("label", level), "label"
    )
    component_window = Window.partitionBy("scope", "part", "task")
    ranked_df = materialize(
        local_labels_df.withColumns(
            {"part": col("label"), "task": spark_partition_id()}
        ).withColumns(
            {
                "label": first("label").over(node_window),
                "rank": row_number().over(node_window),
            }
        )
    )
    contracted_edges_df = ranked_df.select(
        "scope",
        F.min("label").over(component_window).alias("hub"),
        col("label").alias("id"),
    )
    merged_df = _label_components(
        contracted_edges_df, materialize, edges_per_task, level + 1
    ).toDF("scope", "label", "merged")
    members_df = lookup_join(
        ranked_df.filter(col("rank") == 1), merged_df, ["scope", "label"], "left"
    )
    return materialize(
        members_df.select("scope", "id", coalesce("merged", "label").alias("label"))
    )


def _hash_priority(col_name: str, level: int) -> Column:
    return xxhash64(lit(level), col_name)


def _label_within_tasks(edges_df: DataFrame, level: int) -> DataFrame:
    """Label each node with the id that has the lowest hash in its task-local component."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered := list(batches)):
            return
        endpoints = pa.concat_batches(buffered)
        codes = factorize(endpoints["scope"]) * len(endpoints) + factorize(
            endpoints["id"]
        )
        _, first_indices, node_indices = np.unique(
            codes, return_index=True, return_inverse=True
        )
        priority_order = np.argsort(endpoints["lot"].to_numpy()[first_indices])
        nodes = endpoints.select(["scope", "id"]).take(first_indices[priority_order])
        endpoint_ranks = np.argsort(priority_order)[node_indices]
        root = local_connected_components(
            len(nodes), endpoint_ranks[0::2], endpoint_ranks[1::2]
        )
        yield nodes.append_column("label", nodes["id"].take(root))

    # The two endpoints of an edge are consecutive rows.
    endpoints_df = edges_df.select("scope", explode(array("hub", "id")).alias("id"))
    output_schema = endpoints_df.withColumn("label", col("id")).schema
    return endpoints_df.withColumn("lot", _hash_priority("id", level)).mapInArrow(
        label_partition, output_schema
    )
