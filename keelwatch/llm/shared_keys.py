"""Find the keys, such as n-grams or MinHash bands, that each item shares with other items.

Items have hundreds of keys and most occur only once, so keys are shuffled as packed arrays, one
per bucket, and only the shared ones are expanded into rows. A first pass detects hot keys, which
are partitioned by item id instead of by key to avoid skewing a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    find,
    from_binary_array,
    to_list_array,
    mix64,
    concat_ranges,
    release_freed_memory,
    find_runs,
    slice_by_size,
)
from keelwatch.llm.frames import CheckpointFn, limit_arrow_batches

_KEYS_PER_BUCKET, _KEYS_PER_STEP = 2**20, 2**16
_MIN_BUCKETS = 256
_MAX_HOT_KEYS = 2**20


class KeySets(NamedTuple):
    """A batch of items as int64 arrays: ids, distinct key counts and the concatenated keys."""

    ids: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray


KeyExtractor = Callable[[Iterable[pa.RecordBatch]], Iterator[KeySets]]


class SharedKeys(NamedTuple):
    """The result of `find_shared_keys`.

    `sizes` has (id, size) for each item. `shared` has one row per item and shared key, with columns
    id, holders (the number of items with the key), leader (their minimum id) and token. Keys that
    occur in exactly the same items are indistinguishable to set operations, so they get the same
    token. A hot key is its own token, and takes its holders and leader from the first pass.
    """

    sizes: DataFrame
    shared: DataFrame


def find_shared_keys(
    items_df: DataFrame,
    keys_of: KeyExtractor,
    checkpoint: CheckpointFn,
    hot_key_threshold: int,
) -> SharedKeys:
    """Extract keys from batches of `items_df` with `keys_of` and count them across all items.

    Items with the same id must have the same keys, and are counted once. A key is hot if it occurs
    in at least `hot_key_threshold` items. The threshold is raised as needed to bound the size of
    the hot key broadcast.
    """
    limit_arrow_batches(items_df.sparkSession)
    stats_df = checkpoint(
        items_df.mapInArrow(
            partial(_compute_key_stats, keys_of),
            "id array<long>, size array<long>,"
            "key array<long>, holders array<long>, leader array<long>",
        )
    )
    frequent_keys_df = stats_df.selectExpr("inline(arrays_zip(key, holders, leader))")
    sum_template = "zeroifnull(sum(aggregate({}, 0L, (a, b) -> a + b)))"
    total_keys, total_frequent = stats_df.selectExpr(
        sum_template.format("size"), sum_template.format("holders")
    ).first()
    hot_keys = (
        frequent_keys_df.groupBy("key")
        .agg(F.sum("holders").alias("holders"), F.min("leader").alias("leader"))
        .filter(
            F.col("holders")
            >= max(hot_key_threshold, total_frequent // _MAX_HOT_KEYS + 1)
        )
        .toArrow()
        .sort_by("key")
    )
    hot = items_df.sparkSession.sparkContext.broadcast(
        {name: hot_keys[name].to_numpy() for name in hot_keys.column_names}
    )
    buckets = max(total_keys // _KEYS_PER_BUCKET + 1, _MIN_BUCKETS)

    def match_keys(bucket_table: pa.Table) -> pa.Table:
        return _find_shared_in_bucket(bucket_table, hot.value)

    shared_df = (
        items_df.mapInArrow(
            partial(_bucket_keys, keys_of, hot, buckets),
            "bucket long, keys binary, ids binary",
        )
        .groupBy("bucket")
        .applyInArrow(match_keys, "id long, holders long, leader long, token long")
    )
    return SharedKeys(
        stats_df.selectExpr("inline(arrays_zip(id, size))").distinct(), shared_df
    )


def _rebatch_key_sets(key_sets: Iterable[KeySets]) -> Iterator[KeySets]:
    """Yield batches of about `_KEYS_PER_BUCKET` keys, each sorted and deduplicated by item id."""
    buffer: list[KeySets] = []

    def flush() -> KeySets:
        ids, sizes, keys = map(np.concatenate, zip(*buffer))
        buffer.clear()
        ids, first_idx = np.unique(ids, return_index=True)
        return KeySets(
            ids,
            sizes[first_idx],
            keys[concat_ranges(lengths_to_offsets(sizes)[first_idx], sizes[first_idx])],
        )

    buffered_size = 0
    for batch in key_sets:
        buffer.append(batch)
        buffered_size += len(batch.keys) + len(batch.ids)
        if buffered_size >= _KEYS_PER_BUCKET:
            yield flush()
            buffered_size = 0
    if buffer:
        yield flush()


def _compute_key_stats(
    keys_of: KeyExtractor, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield from map(_compute_batch_key_stats, _rebatch_key_sets(keys_of(batches)))
    release_freed_memory()


def _compute_batch_key_stats(lot: KeySets) -> pa.RecordBatch:
    """Return one row with the batch's item sizes and the keys found in three or more items."""
    ids, sizes, keys = lot
    sorted_keys = np.sort(keys)
    frequent_keys, excess_counts = np.unique(
        sorted_keys[2:][sorted_keys[2:] == sorted_keys[:-2]], return_counts=True
    )
    # A low-bit prefilter discards most keys. Ids are sorted, so a key's first match has the min id.
    prefilter = np.zeros(_KEYS_PER_BUCKET, bool)
    prefilter[frequent_keys & (_KEYS_PER_BUCKET - 1)] = True
    candidate_idx = np.flatnonzero(prefilter[keys & (_KEYS_PER_BUCKET - 1)])
    candidate_keys, first_idx = np.unique(keys[candidate_idx], return_index=True)
    positions = candidate_idx[first_idx[np.searchsorted(candidate_keys, frequent_keys)]]
    min_ids = ids[np.searchsorted(lengths_to_offsets(sizes), positions, "right") - 1]
    columns = {
        "id": ids,
        "size": sizes,
        "key": frequent_keys,
        "holders": excess_counts + 2,
        "leader": min_ids,
    }
    return pa.record_batch(
        {name: to_list_array(values, [len(values)]) for name, values in columns.items()}
    )


def _bucket_keys(
    keys_of: KeyExtractor,
    hot: Broadcast,
    buckets: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bucket_batch = partial(_bucket_batch_keys, hot.value["key"], buckets)
    yield from chain.from_iterable(
        map(bucket_batch, _rebatch_key_sets(keys_of(batches)))
    )
    release_freed_memory()


def _bucket_batch_keys(
    hot_keys: np.ndarray, buckets: int, lot: KeySets
) -> Iterator[pa.RecordBatch]:
    """Pack keys and their item ids into one row per bucket, yielding the rows in small batches."""
    keys = lot.keys
    ids = np.repeat(lot.ids, lot.sizes)
    bucket_ids = np.empty(len(keys), np.min_scalar_type(buckets))
    for start in range(0, len(keys), _KEYS_PER_STEP):
        chunk = slice(start, start + _KEYS_PER_STEP)
        partition_keys, (is_hot, _) = keys[chunk].copy(), find(hot_keys, keys[chunk])
        partition_keys[is_hot] = ids[chunk][is_hot]
        bucket_ids[chunk] = mix64(partition_keys) % np.uint64(buckets)
    order = np.argsort(bucket_ids, kind="stable")
    starts, lengths = find_runs(bucket_ids[order])
    for bucket_slice in slice_by_size(lengths, _KEYS_PER_STEP):
        indices = order[starts[bucket_slice.start] :][: lengths[bucket_slice].sum()]
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[starts[bucket_slice]]].astype(np.int64),
                "keys": to_binary_array(keys[indices], lengths[bucket_slice]),
                "ids": to_binary_array(ids[indices], lengths[bucket_slice]),
            }
        )


def _find_shared_in_bucket(
    bucket_table: pa.Table, hot: dict[str, np.ndarray]
) -> pa.Table:
    keys = from_binary_array(bucket_table["keys"], np.int64)
    ids = from_binary_array(bucket_table["ids"], np.int64)
    order = np.argsort(keys)
    starts, lengths = find_runs(keys[order])
    is_candidate = lengths > 1
    is_candidate[find(hot["key"], keys[order[starts]])[0]] = True
    order = order[np.repeat(is_candidate, lengths)]
    order = order[np.lexsort((ids[order], keys[order]))]
    order = order[find_runs(keys[order], ids[order])[0]]
    keys, ids = keys[order], ids[order]

    starts, lengths = find_runs(keys)
    item_counts, min_ids = lengths.copy(), ids[starts]
    tokens = np.add.reduceat(mix64(~mix64(ids)), starts).view(np.int64)
    is_hot, hot_idx = find(hot["key"], keys[starts])
    for column, name in (
        (item_counts, "holders"),
        (min_ids, "leader"),
        (tokens, "key"),
    ):
        column[is_hot] = hot[name][hot_idx]
    columns = {"holders": item_counts, "leader": min_ids, "token": tokens}
    result = pa.table(
        {"id": ids}
        | {name: np.repeat(values, lengths) for name, values in columns.items()}
    )
    return result.filter(np.repeat(item_counts > 1, lengths))
