"""Exact top-k, ranking and running totals that avoid sorting a large table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.operators.joins import skew_safe_join
from keelwatch.runtime import materialize

_COPIES_PER_CHUNK = 10_000


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for breaking ties."""
    return [F.asc_nulls_last(column) for column in columns]


def with_position(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a 1-based row number, `position`, to a small, already aggregated DataFrame.

    For inputs that grow with the data, use `with_preceding_sum`.
    """
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))


def top_k_rows(df: DataFrame, by: str, k: int) -> DataFrame:
    """Return the top `k` rows by column `by`, with `position` as the first column.

    Ties are broken by the remaining columns, in order. Each task emits only its local top `k`.
    """
    order_by = [
        F.desc_nulls_last(by),
        *asc_nulls_last(*(name for name in df.columns if name != by)),
    ]
    return with_position(df.orderBy(*order_by).limit(k), order_by).select(
        "position", *df.columns
    )


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows for each key, with their `position`.

    Spark also applies the limit before the shuffle (for `k` up to 1000), so a hot key shuffles
    at most `k` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key."""
    return top_k_per_key(df, keys, order_by, 1).drop("position")


def with_preceding_sum(
    df: DataFrame,
    alias: str,
    order_by: Sequence[Column | str],
    weight: str | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `weight` (1 by default) over all preceding rows in the same `per` group.

    Rows must be unique on `per` and `order_by`; aggregate ties into `weight` first. Rows are
    range-partitioned evenly, summed within each partition, and offset by the totals of the
    preceding partitions, so a large group is distributed across multiple tasks.
    """
    weight_col = F.col(weight) if weight else F.lit(1)
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*per, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy(*per).orderBy("_slice").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy("_slice", *per)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )

    # Only a partition's first group can start in an earlier one: at most one offset per partition.
    offsets = (
        partitioned.groupBy("_slice", *per)
        .agg(F.sum(weight_col).alias("_total"))
        .select(
            "_slice", *per, F.sum("_total").over(preceding_partitions).alias("_offset")
        )
        .filter(F.col("_offset").isNotNull())
    )
    preceding_sum = F.zeroifnull("_offset") + F.zeroifnull(
        F.sum(weight_col).over(preceding_rows)
    )
    with_offsets = skew_safe_join(partitioned, F.broadcast(offsets), ["_slice", *per])
    return with_offsets.withColumn(alias, preceding_sum).drop("_slice", "_offset")


def count_preceding_rows(
    df: DataFrame, alias: str, columns: Sequence[str], descending: bool = False
) -> DataFrame:
    """For each distinct value of `columns`, count the rows that sort strictly before it.

    Ties are aggregated before sorting. Use `skew_safe_join` to join the result back to `df`.
    """
    order_by = (
        [F.desc_nulls_last(name) for name in columns]
        if descending
        else asc_nulls_last(*columns)
    )
    value_counts = df.groupBy(*columns).agg(F.count("*").alias("_ties"))
    return with_preceding_sum(value_counts, alias, order_by, "_ties").drop("_ties")


def with_duplicate_index(df: DataFrame, alias: str) -> DataFrame:
    """Number identical rows from 0, giving every row an identity that is stable across shuffles.

    Duplicates are counted rather than collected, then exploded in chunks across many tasks.
    """
    last_index = F.col("_copies") - 1
    chunk_starts = F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_CHUNK))
    chunk_indices = F.sequence(
        "_chunk", F.least(last_index, F.col("_chunk") + (_COPIES_PER_CHUNK - 1))
    )
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_chunk", F.explode(chunk_starts))
        .repartition(*df.columns, "_chunk")
        .withColumn(alias, F.explode(chunk_indices))
        .drop("_copies", "_chunk")
    )
