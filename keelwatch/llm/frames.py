"""Shared DataFrame helpers: scratch tables, row keys and bounded-memory aggregation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.llm.arrays import (
    to_binary_array,
    from_binary_array,
    find_runs,
    slice_text_batches,
)
from keelwatch.operators.joins import broadcast_if_small
from keelwatch.runtime import get_checkpoint_dir
from keelwatch.sources.files import Location

CheckpointFn = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_BYTES = 32 * 2**20
ARROW_BATCH_BYTES = 2 * 2**20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COUNTER_BLOCKS, _VECTORS_PER_SUM = 256, 256


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function that checkpoints a DataFrame to Parquet and reads it back.

    A checkpoint truncates the lineage and survives executor loss, so its upstream shuffle files are
    cleaned up immediately. The tables are written to a temporary folder in the shared checkpoint
    directory, which is deleted when the context exits.
    """
    with Location(spark, get_checkpoint_dir(spark)).temporary_folder() as folder:
        table_ids = count()

        def checkpoint(df: DataFrame) -> DataFrame:
            path = f"{folder.path}/{next(table_ids)}"
            previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            try:
                df.write.parquet(path)
            finally:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
            return spark.read.schema(df.schema).parquet(path)

        yield checkpoint


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at `ARROW_BATCH_BYTES`, unless the session sets a limit.

    By default a batch of texts can reach 64 MiB, and each task holds several off-heap copies of it.
    Spark reads the limit at execution time, so it is left set. It does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def estimate_task_count(spark: SparkSession, total_size: int, task_size: int) -> int:
    """Return a task count for work that Spark cannot size itself.

    Targets about `task_size` per task and at least one task per core, capped at the number of
    shuffle partitions.
    """
    target_tasks = max(
        total_size // task_size + 1, spark.sparkContext.defaultParallelism
    )
    return min(target_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def row_key(docs: DataFrame, *content_cols: str) -> Column:
    """Return a non-null long key that identifies each document, stable across scans of `docs`.

    Uses `doc_id` if it is unique and non-null. Otherwise the key is a hash of the id and
    `content_cols`, so only rows that are equal in all of these count as the same document.
    """
    invalid_ids = docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1")
    if invalid_ids.isEmpty():
        return F.col("doc_id").cast("long")
    return F.xxhash64(F.isnull("doc_id"), "doc_id", *content_cols)


def enrich_documents(
    docs: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join `lookup_df` to `docs` and set the columns returned by `build_columns`.

    `build_columns` receives the matching lookup row as a struct, or null if there is no match.
    `lookup_df` must have one row per value of its `key` column. If it is small enough, it is
    broadcast to avoid shuffling the documents.
    """
    key_col = unique_column_name(docs, "fact_key")
    struct_col = unique_column_name(docs, "fact")
    values = F.struct(*lookup_df.drop("key").columns)
    keyed_df = lookup_df.select(F.col("key").alias(key_col), values.alias(struct_col))
    joined_df = docs.join(
        broadcast_if_small(keyed_df, MAX_BROADCAST_BYTES),
        join_key == F.col(key_col),
        "left",
    )
    return joined_df.withColumns(dict(build_columns(F.col(struct_col)))).drop(
        key_col, struct_col
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and return its rows and texts with exactly the columns of `docs`.

    `n_chars` is recomputed. All other columns keep their original values, even if `transform` adds
    a column of the same name.
    """
    passthrough_cols = [
        name for name in docs.columns if name not in ("text", "n_chars")
    ]
    backup_names = {
        name: unique_column_name(docs, f"saved_{i}")
        for i, name in enumerate(passthrough_cols)
    }
    quoted_cols = {
        name: F.col(f"`{name.replace('`', '``')}`") for name in passthrough_cols
    }
    transformed_df = transform(
        docs.withColumns(
            {backup_names[name]: quoted_cols[name] for name in passthrough_cols}
        )
    )
    output_cols = {
        name: F.col(backup_name) for name, backup_name in backup_names.items()
    }
    output_cols |= {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return transformed_df.select(
        *(output_cols[name].alias(name) for name in docs.columns)
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given zero-based lines from `text`; a null `line_numbers` removes nothing."""

    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        eval_once(F.split(text, "\n"), join_remaining)
    )


def aggregate_text_counts(
    docs: DataFrame,
    num_slots: int,
    update_counts: Callable[[np.ndarray, pa.Array], None],
) -> np.ndarray:
    """Aggregate `docs` into `num_slots` counters by calling `update_counts(counters, texts)`.

    Each task counts its own partition. The partial vectors are summed block by block on the
    executors in a two-level tree aggregation, so each task holds one vector and the driver collects
    one, regardless of corpus size.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(num_slots, np.int64)
        for batch in slice_text_batches(batches):
            update_counts(counters, batch["text"])
        yield _to_sparse_blocks(counters)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_sparse_blocks(_sum_blocks(batches, num_slots))

    limit_arrow_batches(docs.sparkSession)
    schema = "block long, slots binary, counts binary"
    blocks = (
        docs.select("text")
        .mapInArrow(count_partition, schema)
        .withColumn("tasks", F.floor(F.spark_partition_id() / _VECTORS_PER_SUM))
        .repartition("block", "tasks")
        .mapInArrow(sum_partition, schema)
        .repartition("block")
        .mapInArrow(sum_partition, schema)
    )
    return _sum_blocks(blocks.toArrow().to_batches(), num_slots)


def _to_sparse_blocks(counters: np.ndarray) -> pa.RecordBatch:
    """Encode the non-zero counters as one row per block of the vector."""
    indices = np.flatnonzero(counters != 0)
    block_ids = indices * _COUNTER_BLOCKS // len(counters)
    starts, lengths = find_runs(block_ids)
    return pa.record_batch(
        {
            "block": block_ids[starts],
            "slots": to_binary_array(indices.astype(np.int32), lengths),
            "counts": to_binary_array(counters[indices], lengths),
        }
    )


def _sum_blocks(batches: Iterable[pa.RecordBatch], num_slots: int) -> np.ndarray:
    counters = np.zeros(num_slots, np.int64)
    for batch in batches:
        indices = from_binary_array(batch["slots"], np.int32)
        counts = from_binary_array(batch["counts"], np.int64)
        np.add.at(counters, indices, counts)
    return counters
