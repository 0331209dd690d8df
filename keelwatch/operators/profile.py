"""Row counts and column totals for validating job output."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from keelwatch.operators.joins import union_by_name


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `row_count`."""
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, non-null count and sum (if numeric) of each column in each table."""
    return union_by_name(_profile_table(name, df) for name, df in tables.items())


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    stats_exprs = []
    for field in df.schema:
        is_numeric = isinstance(field.dataType, NumericType)
        sum_expr = f"sum(double(`{field.name}`))" if is_numeric else "double(NULL)"
        stats_exprs.append(
            f"""struct('{field.name}' AS column_name, count(*) AS row_count,
                       count(`{field.name}`) AS filled_count, {sum_expr} AS total)"""
        )
    return df.selectExpr(f"array({', '.join(stats_exprs)}) AS lines").select(
        F.lit(table_name).alias("table_name"), F.inline("lines")
    )
