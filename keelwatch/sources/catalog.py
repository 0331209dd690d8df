"""Catalog DDL helpers that make the stored tables queryable by name in SQL.

All tables are external, so these statements only change metadata.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from keelwatch.errors import NamespaceConflictError
from keelwatch.functions.sql import sql_literal


def create_namespace(
    spark: SparkSession, name: str, location: str, comment: str
) -> None:
    """Create a namespace if it does not exist; raise if it exists at a different location."""
    if not spark.catalog.databaseExists(name):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{name}` "
            f"COMMENT {sql_literal(comment)} LOCATION {sql_literal(location)}"
        )
    elif (existing := spark.catalog.getDatabase(name).locationUri) != location:
        raise NamespaceConflictError(
            f"{name} already lives at {existing}; choose other layer names"
        )


def register_table(
    spark: SparkSession,
    name: str,
    ddl: str,
    location: str,
    partition_column: str | None,
) -> None:
    """Register a Parquet directory as an external table if the table does not exist."""
    partition_clause = (
        f"PARTITIONED BY ({partition_column})" if partition_column else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet {partition_clause} "
        f"LOCATION {sql_literal(location)}"
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table from the catalog if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def create_or_replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view from a query, replacing any existing view of that name."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def drop_view(spark: SparkSession, name: str) -> None:
    """Drop a view if it exists."""
    spark.sql(f"DROP VIEW IF EXISTS {name}")


def list_partitions(spark: SparkSession, name: str) -> set[str]:
    """Return the partition values registered in the catalog for a table."""
    partition_rows = spark.sql(f"SHOW PARTITIONS {name}").collect()
    return {row.partition.partition("=")[2] for row in partition_rows}


def add_partitions(
    spark: SparkSession, name: str, column: str, values: set[str]
) -> None:
    """Register the partitions with the given values in the catalog."""
    if values:
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(_partition_clauses(column, values))}"
        )


def drop_partitions(
    spark: SparkSession, name: str, column: str, values: set[str]
) -> None:
    """Drop the partitions with the given values from the catalog."""
    if values:
        spark.sql(
            f"ALTER TABLE {name} DROP IF EXISTS {', '.join(_partition_clauses(column, values))}"
        )


def _partition_clauses(column: str, values: set[str]) -> list[str]:
    return [f"PARTITION ({column} = {sql_literal(value)})" for value in sorted(values)]
