"""Exact, deterministic stratified train/test splits.

Each row is hashed to a pseudo-random key, and the rows with the lowest keys in each class form the
test set. The cutoff is located with a histogram of the keys, which avoids sorting a whole class.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.churn.features import LABEL_COL
from keelwatch.config import DEFAULT_SEED
from keelwatch.errors import InsufficientTrainingDataError
from keelwatch.functions.sql import map_lookup
from keelwatch.operators.ranking import with_duplicate_index
from keelwatch.runtime import materialize

TEST_FRACTION = Fraction(1, 4)
RANDOM_KEY_COL = "draw"

# Random keys are binned by their leading bits, so the histogram has at most 4096 bins per class.
_BIN_BITS = 12

Quotas = Callable[[Mapping[int, int]], Mapping[int, int]]


def stratified_split(
    df: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out `test_fraction` of the rows, rounded up, preserving the overall churn rate."""

    def compute_test_sizes(label_counts: Mapping[int, int]) -> dict[int, int]:
        if min(label_counts[0], label_counts[1]) < 2:
            raise InsufficientTrainingDataError(
                f"Each label needs two rows to split; found {dict(label_counts)}"
            )
        total = label_counts[0] + label_counts[1]
        test_size = math.ceil(total * test_fraction)
        test_positives = _round_half_up(Fraction(test_size * label_counts[1], total))
        return {0: test_size - test_positives, 1: test_positives}

    return assign_split(df, LABEL_COL, compute_test_sizes, seed)


def split_per_label(
    df: DataFrame,
    label_col: str,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out `test_fraction` of each class, rounded to the nearest row."""

    def compute_test_sizes(label_counts: Mapping[int, int]) -> dict[int, int]:
        return {
            label: _round_half_up(count * test_fraction)
            for label, count in label_counts.items()
        }

    return assign_split(df, label_col, compute_test_sizes, seed)


def assign_split(
    df: DataFrame, label_col: str, test_sizes_fn: Quotas, seed: int
) -> DataFrame:
    """Add the random key (`draw`) and `split` columns, marking each row as `train` or `test`.

    `test_sizes_fn` maps the row count per class to the number of test rows per class. The result
    depends on the data and the seed, but not on row order or partitioning. Duplicate rows get
    independent random keys.
    """
    random_key = F.xxhash64(F.lit(seed), F.to_json(F.struct("*")))
    keyed_df = materialize(
        with_duplicate_index(df, "copy")
        .withColumn(RANDOM_KEY_COL, random_key)
        .drop("copy")
    )
    binned_df = keyed_df.select(
        label_col,
        RANDOM_KEY_COL,
        F.shiftright(RANDOM_KEY_COL, 64 - _BIN_BITS).alias("bin"),
    )
    histogram = sorted(binned_df.groupBy(label_col, "bin").count().collect())
    label_counts = Counter()
    for label, _, count in histogram:
        label_counts[label] += count

    # Scan each class's bins in ascending order to find the one that contains its cutoff.
    remaining = dict(test_sizes_fn(label_counts))
    cutoff_bins = {}
    for label, bin_id, count in histogram:
        if label not in cutoff_bins and remaining[label] > count:
            remaining[label] -= count
        else:
            cutoff_bins.setdefault(label, bin_id)

    cutoffs_df = (
        binned_df.filter(f"bin = {map_lookup(label_col, cutoff_bins)}")
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(label_col, "bin").orderBy(RANDOM_KEY_COL)
            ),
        )
        .filter(f"place = {map_lookup(label_col, remaining)}")
        .select(label_col, RANDOM_KEY_COL)
    )
    cutoff_expr = map_lookup(label_col, dict(cutoffs_df.collect()))
    return keyed_df.selectExpr(
        "*", f"if({RANDOM_KEY_COL} <= {cutoff_expr}, 'test', 'train') AS split"
    )


def get_train_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the training set."""
    return split_df.filter("split = 'train'")


def get_test_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the test set."""
    return split_df.filter("split = 'test'")


def compute_label_distribution(
    df: DataFrame, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Compute each class's row count, train/test sizes under `stratified_split`, and class weight."""
    numerator, denominator = test_fraction.as_integer_ratio()
    test_size_expr = f"(total * {numerator} + {denominator - 1}) DIV {denominator}"
    test_positives_expr = (
        "(2 * CAST(held_out AS DECIMAL(18)) * churners + total) DIV (2 * total)"
    )
    return (
        df.groupBy(LABEL_COL)
        .agg(F.count("*").alias("row_count"))
        .selectExpr(
            "*",
            "sum(row_count) OVER () AS total",
            f"sum(row_count * {LABEL_COL}) OVER () AS churners",
        )
        .withColumn("held_out", F.expr(test_size_expr))
        .withColumn(
            "test_rows",
            F.expr(
                f"if({LABEL_COL} = 1, {test_positives_expr}, held_out - {test_positives_expr})"
            ),
        )
        .selectExpr(
            LABEL_COL,
            "row_count",
            "row_count / total AS share",
            "test_rows",
            "row_count - test_rows AS train_rows",
            "try_divide(total - held_out, 2 * (row_count - test_rows)) AS class_weight",
        )
    )


def _round_half_up(value: Fraction) -> int:
    return math.floor(value + Fraction(1, 2))
