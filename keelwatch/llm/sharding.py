"""Byte-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Candidate boundaries (probes) are checked against exact byte counts and refined until each splitter
is within the tolerance. The documents are then shuffled once. The implementation uses only Spark
SQL functions, and the driver collects one summary row per probe.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.llm.frames import scratch_tables, unique_column_name

# The sort key is a hash of the document's group, followed by a hash that orders rows within it.
_GROUP_BITS, _MEMBER_BITS = 40, 22
_PROBES_PER_SPLITTER = 32
# Bounds on the size limit of a key range, as fractions of the total bytes. The lower bound limits
# the number of ranges held on the driver.
_LARGEST_SHARE, _SMALLEST_SHARE = 2**-7, 2**-15


class _KeyRange(NamedTuple):
    """A histogram bin: statistics for the rows between two adjacent probes."""

    lowest: int
    highest: int
    size: int
    rows: int


def assign_shards(
    docs_df: DataFrame,
    num_shards: int,
    group_by: Sequence[str] = ("text",),
    tolerance: float = 0.002,
    task_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Add `size` (UTF-8 bytes of the text plus 1), `shard` and `slot` (gapless from 0 per shard).

    Documents are ordered by a hash of `group_by`, then a hash of `doc_id`, and split into
    `num_shards` contiguous ranges. Each boundary is within `tolerance` times the target shard size
    of its ideal offset, or else at the nearest document boundary. A group stays in one shard unless
    a boundary has to split it; group by `doc_id` to spread duplicates across shards instead. Slots
    are assigned per key range of at most about `task_bytes`, so no task sorts an entire shard or
    an entire large group.

    Existing columns with the output names are overwritten. A null text has size 1, and a null id is
    treated like any other id. Rows with the same group and id are never split and get consecutive
    slots. With fewer documents than shards, some shards are empty. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    group_hash = F.shiftrightunsigned(F.xxhash64(*group_by), 64 - _GROUP_BITS)
    member_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _MEMBER_BITS)
    sort_key = F.shiftleft(group_hash, _MEMBER_BITS) + member_hash

    with scratch_tables(docs_df.sparkSession) as checkpoint:
        keys_df = checkpoint(docs_df.select(sort_key.alias("key"), size.alias("size")))
        key_ranges = _build_refined_histogram(
            keys_df, num_shards, tolerance, task_bytes
        )
    shard_ids, first_slots = _assign_ranges_to_shards(key_ranges, num_shards)

    key_col = unique_column_name(docs_df, "key")
    range_col = unique_column_name(docs_df, "part")
    lower_bounds = [key_range.lowest for key_range in key_ranges]
    rank = F.row_number().over(
        Window.partitionBy(range_col).orderBy(key_col, "doc_id", "size")
    )
    return (
        docs_df.withColumns({key_col: sort_key, "size": size})
        .withColumn(range_col, _floor_index(lower_bounds, F.col(key_col)))
        .withColumn(
            "shard", F.get(_array_literal(shard_ids), F.col(range_col)).cast("int")
        )
        .withColumn(
            "slot", F.get(_array_literal(first_slots), F.col(range_col)) + rank - 1
        )
        .drop(key_col, range_col)
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of `assign_shards` to a new Parquet folder, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _build_refined_histogram(
    keys_df: DataFrame, num_shards: int, tolerance: float, task_bytes: int
) -> list[_KeyRange]:
    """Refine key ranges until each fits in a task and every ideal split is near a range boundary.

    Each pass splits the ranges it probes, so the 62-bit key width bounds the number of passes.
    """
    key_ranges = _compute_histogram(
        keys_df, _generate_probe_keys(0, 2 ** (_GROUP_BITS + _MEMBER_BITS) - 1, 256)
    )
    while key_ranges:
        byte_offsets = [0, *accumulate(key_range.size for key_range in key_ranges)]
        max_fraction = min(
            max(task_bytes / byte_offsets[-1], _SMALLEST_SHARE), _LARGEST_SHARE
        )
        shard_bytes, max_range_bytes = byte_offsets[-1] / num_shards, math.ceil(
            max_fraction * byte_offsets[-1]
        )
        probe_counts = {
            r: 2 * r.size // max_range_bytes + 1
            for r in key_ranges
            if r.size > max_range_bytes
        }
        for target in (shard_bytes * shard for shard in range(1, num_shards)):
            if (
                abs(byte_offsets[_find_nearest_index(byte_offsets, target)] - target)
                > tolerance * shard_bytes
            ):
                target_range = key_ranges[bisect_right(byte_offsets, target) - 1]
                probe_counts[target_range] = max(
                    probe_counts.get(target_range, 0), _PROBES_PER_SPLITTER
                )
        new_probes = {
            p
            for r, count in probe_counts.items()
            for p in _generate_probe_keys(r.lowest, r.highest, count)
        }
        if not new_probes:
            break
        key_ranges = _compute_histogram(
            keys_df, new_probes | {key_range.lowest for key_range in key_ranges}
        )
    return key_ranges


def _generate_probe_keys(min_key: int, max_key: int, count: int) -> set[int]:
    """Return evenly spaced keys in (min_key, max_key], group-aligned if several groups are spanned."""
    shift = _MEMBER_BITS if min_key >> _MEMBER_BITS != max_key >> _MEMBER_BITS else 0
    candidates = (
        min_key + (max_key - min_key) * step // count for step in range(1, count + 1)
    )
    return {probe for key in candidates if (probe := key >> shift << shift) > min_key}


def _compute_histogram(keys_df: DataFrame, probes: set[int]) -> list[_KeyRange]:
    """Count bytes and rows between adjacent probes, returning non-empty ranges in key order."""
    histogram_df = keys_df.groupBy(
        _floor_index(sorted({0, *probes}), F.col("key")).alias("probe")
    ).agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
    return sorted(_KeyRange(*row) for row in histogram_df.drop("probe").collect())


def _assign_ranges_to_shards(
    key_ranges: Sequence[_KeyRange], num_shards: int
) -> tuple[list[int], list[int]]:
    """Return the shard id and first slot of each key range."""
    byte_offsets = [0, *accumulate(key_range.size for key_range in key_ranges)]
    row_offsets = [0, *accumulate(key_range.rows for key_range in key_ranges)]
    shard_starts = [
        _find_nearest_index(byte_offsets, byte_offsets[-1] * shard / num_shards)
        for shard in range(num_shards)
    ]
    shard_ids = [bisect_right(shard_starts, i) - 1 for i in range(len(key_ranges))]
    first_slots = [
        row_offsets[i] - row_offsets[shard_starts[shard]]
        for i, shard in enumerate(shard_ids)
    ]
    return shard_ids, first_slots


def _find_nearest_index(sorted_values: Sequence[int], target: float) -> int:
    upper = min(bisect_left(sorted_values, target), len(sorted_values) - 1)
    return min(max(upper - 1, 0), upper, key=lambda i: abs(sorted_values[i] - target))


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array that the optimizer constant-folds into one literal, regardless of length."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def _floor_index(sorted_values: Sequence[int], key: Column) -> Column:
    """Binary search for the index of the last value less than or equal to `key`."""
    values = _array_literal(sorted_values)
    steps = [2**bit for bit in range(len(sorted_values).bit_length(), -1, -1)]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda index, step: F.when(
            F.get(values, index + step) <= key, index + step
        ).otherwise(index),
    )
