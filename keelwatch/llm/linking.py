"""Pairwise comparison within candidate groups, in blocks of bounded size.

A group that fits in one block is compared in a single task. A larger group is hash-partitioned into
blocks twice, with different salts, which already connects a cluster of near duplicates at linear
cost. Only the members still outside the group's largest component are then compared with the other
blocks. No match that could merge two components is skipped, and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keelwatch.llm.arrays import iter_dict_rows, rows_to_batches
from keelwatch.llm.components import connected_components, with_roots
from keelwatch.llm.frames import CheckpointFn
from keelwatch.operators.joins import skew_safe_join

_CELL_KEYS = ("group", "block", "probe_block")
_EDGE_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])


@dataclass(frozen=True)
class BlockingConfig:
    """Settings for partitioning the work. They affect performance only, never the results."""

    # Target members per block; a block holds fewer if their sizes add up to `block_size`.
    block_members: int = 512
    block_size: int = 2**18
    # An n-gram or band found in this many records is a hot key and is spread over many tasks.
    hot_holders: int = 4096


class UnionFind:
    """Union-find over the roots of one block's members."""

    def __init__(self) -> None:
        self._parent: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root of the cluster containing `node`, which is its smallest node."""
        while (parent := self._parent.get(node)) is not None:
            self._parent[node] = self._parent.get(parent, parent)
            node = self._parent[node]
        return node

    def unite(self, left: int, right: int) -> None:
        """Merge the clusters of two nodes."""
        low, high = sorted((self.find(left), self.find(right)))
        if low != high:
            self._parent[high] = low

    def edges(self) -> list[dict]:
        """Return the edges of a spanning forest of the clusters."""
        return [{"a": node, "b": self.find(node)} for node in self._parent]


def cluster_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    link_fn: Callable[[list[dict], UnionFind], None],
    checkpoint: CheckpointFn,
    blocking: BlockingConfig,
) -> DataFrame:
    """Return the connected components, as (id, root), of the matches within groups.

    `members` has the columns group, id, size and anchor. For every matching pair, some group must
    contain both members with at least one as an anchor. `link_fn(rows, clusters)` receives a cell's
    rows, stored rows first, each with its `payloads` columns plus `root`, `stored` and `probing`.
    It must merge the root of each probing row with the roots of the stored rows it matches.
    """

    def find_spanning_edges(rows: list[dict]) -> list[dict]:
        clusters = UnionFind()
        link_fn(rows, clusters)
        return clusters.edges()

    sized_members = checkpoint(_with_block_counts(members, blocking))
    edges = _compare_cells(
        _assign_cells_twice(sized_members), payloads, find_spanning_edges, _EDGE_SCHEMA
    )
    components = connected_components(edges, checkpoint)
    multi_block_members = sized_members.where("blocks > 1")
    if multi_block_members.isEmpty():
        return components
    unresolved = checkpoint(
        _get_unresolved_members(with_roots(multi_block_members, components))
    )
    if unresolved.isEmpty():
        return components
    edges = _compare_cells(
        _build_block_pairs(unresolved), payloads, find_spanning_edges, _EDGE_SCHEMA
    )
    return connected_components(components.union(edges), checkpoint)


def compare_groups(
    members: DataFrame,
    payloads: DataFrame,
    compare_fn: Callable[[list[dict]], Iterable[dict]],
    schema: pa.Schema,
    blocking: BlockingConfig,
) -> DataFrame:
    """Apply `compare_fn` to cells built so that each anchor probes every member of its group."""
    probe_columns = {
        "root": F.col("id"),
        "probing": F.col("anchor"),
        "probe_blocks": _count_probe_blocks(F.col("anchors")),
    }
    sized_members = _with_block_counts(members, blocking).withColumns(probe_columns)
    return _compare_cells(
        _build_block_pairs(sized_members), payloads, compare_fn, schema
    )


def _with_block_counts(members: DataFrame, blocking: BlockingConfig) -> DataFrame:
    """Add each group's member, anchor and block counts, dropping groups that cannot have a match."""
    block_fraction = F.greatest(
        F.col("size") / blocking.block_size, F.lit(1 / blocking.block_members)
    )
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("members"),
        F.count_if("anchor").alias("anchors"),
        F.ceil(F.least(F.sum(block_fraction), F.count("*") / 2)).alias("blocks"),
    )
    return skew_safe_join(
        members, group_stats.where("members > 1 AND anchors > 0"), ["group"], "inner"
    )


def _hash_to_block(block_count_col: str, salt: Column) -> Column:
    return F.pmod(F.xxhash64("id", salt), F.col(block_count_col))


def _count_probe_blocks(n_probes: Column) -> Column:
    return F.ceil(n_probes / F.col("members") * F.col("blocks"))


def _assign_cells_twice(sized_members: DataFrame) -> DataFrame:
    salts = F.sequence(F.lit(1), F.least("blocks", F.lit(2)))
    return sized_members.withColumn("probe_block", F.explode(salts)).withColumns(
        {
            "block": _hash_to_block("blocks", F.col("probe_block")),
            "root": F.col("id"),
            "stored": F.lit(True),
            "probing": F.lit(True),
        }
    )


def _get_unresolved_members(clustered: DataFrame) -> DataFrame:
    """Return the members of groups that still have several components, with the probes flagged.

    Any new edge has an endpoint outside the largest component, and also an endpoint that is an
    anchor. Either set of members is therefore enough as the probe side, so the smaller one is used.
    """
    largest_components = (
        clustered.groupBy("group", "root")
        .count()
        .groupBy("group")
        .agg(F.max(F.struct("count", "root")).alias("largest"))
    )
    n_outside = F.col("members") - F.col("largest.count")
    is_outside = F.col("root") != F.col("largest.root")
    probe_columns = {
        "probing": F.when(F.col("anchors") < n_outside, F.col("anchor")).otherwise(
            is_outside
        ),
        "probe_blocks": _count_probe_blocks(F.least("anchors", n_outside)),
    }
    return (
        skew_safe_join(clustered, largest_components, ["group"], "inner")
        .where(n_outside > 0)
        .withColumns(probe_columns)
    )


def _build_block_pairs(sized_members: DataFrame) -> DataFrame:
    """Build one cell for each pair of a probe block and a member block within a group."""

    def explode_block_ids(block_count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1))

    stored = sized_members.withColumn(
        "probe_block", explode_block_ids("probe_blocks")
    ).withColumns(
        {
            "block": _hash_to_block("blocks", F.lit(0)),
            "stored": F.lit(True),
            "probing": F.lit(False),
        }
    )
    probes = (
        sized_members.where("probing")
        .withColumn("block", explode_block_ids("blocks"))
        .withColumns(
            {
                "probe_block": _hash_to_block("probe_blocks", F.lit(0)),
                "stored": F.lit(False),
            }
        )
    )
    return stored.unionByName(probes)


def _compare_cells(
    cells: DataFrame,
    payloads: DataFrame,
    compare_fn: Callable[[list[dict]], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows_by_cell = groupby(iter_dict_rows(batches), itemgetter(*_CELL_KEYS))
        results = (row for _, rows in rows_by_cell for row in compare_fn(list(rows)))
        return rows_to_batches(results, schema, 4096)

    return (
        skew_safe_join(
            cells.select(*_CELL_KEYS, "id", "root", "stored", "probing"),
            payloads,
            ["id"],
            "inner",
        )
        .repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS, F.desc("stored"), "id")
        .mapInArrow(compare_partition, from_arrow_schema(schema))
    )
