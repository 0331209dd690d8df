"""Connected components using distributed union-find.

Each task runs union-find on its local edges. Each iteration then uses joins to hook a node's
parents together and apply path halving (Liu and Tarjan, 2019), until every tree is a star. The
edge count never grows, and no task has to hold all the edges of a node or component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.frames import CheckpointFn, estimate_task_count
from keelwatch.operators.joins import skew_safe_join

_EDGES_PER_UNION = 2**20


def connected_components(edges_df: DataFrame, checkpoint_fn: CheckpointFn) -> DataFrame:
    """Return (id, root) for each non-root node, where root is the smallest id in its component.

    `edges_df` must have two non-null long columns. Self-loops and duplicate edges are ignored.
    """
    edges_df = checkpoint_fn(edges_df.toDF("a", "b"))
    # Contracting more edges per task reduces the number of iterations.
    num_partitions = estimate_task_count(
        edges_df.sparkSession, edges_df.count(), _EDGES_PER_UNION
    )
    forest_df = checkpoint_fn(_contract_locally(edges_df, num_partitions))
    while not _is_star_forest(forest_df):
        forest_df = checkpoint_fn(
            _contract_locally(_hook_and_halve(forest_df), num_partitions)
        )
    return forest_df.toDF("id", "root")


def with_roots(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each row's component `root`, defaulting to its own `id` if there is no match."""
    return skew_safe_join(df, components_df, ["id"]).withColumn(
        "root", F.coalesce("root", "id")
    )


def _is_star_forest(forest_df: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints_df = forest_df.select(
        F.posexplode(F.array("node", "parent")).alias("side", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees_df.filter("side = 0 AND edges > 1").count() == 0


def _hook_and_halve(forest_df: DataFrame) -> DataFrame:
    min_parent_df = forest_df.groupBy("node").agg(F.min("parent").alias("lowest"))
    edges_df = skew_safe_join(forest_df, min_parent_df, ["node"], "inner")
    edges_df = skew_safe_join(
        edges_df, min_parent_df.toDF("parent", "grandparent"), ["parent"]
    )
    child_col = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lowest")
    )
    # Deduplicate explicitly: if both joins are broadcast, no shuffle co-locates duplicate edges.
    return edges_df.select(child_col, F.coalesce("grandparent", "parent")).distinct()


def _contract_locally(edges_df: DataFrame, num_partitions: int) -> DataFrame:
    coalesced_df = edges_df.toDF("a", "b").coalesce(num_partitions)
    return coalesced_df.mapInArrow(_contract_partition, "node long, parent long")


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= _EDGES_PER_UNION:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its local component."""
    endpoints = np.concatenate((edges["a"].to_numpy(), edges["b"].to_numpy()))
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    (left, right), parent = node_indices.reshape(2, -1), np.arange(len(nodes))
    while (roots_differ := left != right).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    has_parent = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[parent[has_parent]]}
    )
