"""Skew-resistant join and union helpers that keep a hot key from stalling a stage."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.sql import aliased_exprs

_MAX_BROADCAST_BYTES = 128 * 2**20
_BYTES_PER_HASH_ENTRY = 64


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup` to `rows` on `keys` with null-safe equality. Tolerates hot keys in `rows`.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle. A table just aggregated by the join key does not, so a plain join would leave
    the hot key in one task. The null-safe condition forces a new shuffle on each side. Spark still
    broadcasts `lookup` when its runtime size allows.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined = rows.join(lookup.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Eagerly estimate the size of `df` and add a broadcast hint if it is small enough.

    Without the hint, Spark starts shuffling the other side of a join before it knows the size of a
    derived table. When that other side is a fact table, measuring first is much cheaper.
    """
    row_bytes_expr = f"octet_length(to_json(struct(*))) + {_BYTES_PER_HASH_ENTRY}"
    (size_bytes,) = df.selectExpr(f"zeroifnull(sum({row_bytes_expr}))").first()
    return F.broadcast(df) if size_bytes <= (max_bytes or _MAX_BROADCAST_BYTES) else df


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a fact table with a null-safe left semi join on all columns of `keys`."""
    return skew_safe_join(rows, broadcast_if_small(keys), keys.columns, "left_semi")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_all(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join `tables` on `keys` in a single shuffle. Each must have one row per key."""
    unioned = union_by_name(tables)
    value_aggs = {
        name: f"any_value(`{name}`, true)"
        for name in unioned.columns
        if name not in keys
    }
    return unioned.groupBy(*keys).agg(*aliased_exprs(**value_aggs))
