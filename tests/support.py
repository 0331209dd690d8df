"""Helpers for writing small extracts and comparing results."""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from keelwatch.queries.plain_sql import plain_sql
from keelwatch.sources.schemas import ALL_TABLES, RAW_TABLES, TableSpec
from keelwatch.sources.tables import Table

EXTRACTS = (*RAW_TABLES, *(spec for spec in ALL_TABLES if spec.layer is None))

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def get_data_folder(name: str) -> str:
    """Return the path of the named sample data folder under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from `rows` with the schema of `spec`; missing columns are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in spec.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark: SparkSession, spec: TableSpec, *rows: Mapping) -> DataFrame:
    """Build a DataFrame from `rows` with the schema of `spec`."""
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def add_extract_file(data_dir: Path, spec: TableSpec, rows: Iterable[Mapping]) -> None:
    """Append `rows` to an extract as a new Parquet file."""
    extract_dir = data_dir / f"{spec.name}.parquet"
    extract_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(extract_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(spec, rows), extract_dir / f".{filename}")
    (extract_dir / f".{filename}").rename(extract_dir / filename)


def write_extracts(
    data_dir: Path, tables: Mapping[TableSpec, Sequence[Mapping]]
) -> str:
    """Write every extract as two files, empty unless `tables` has rows for it."""
    for spec in EXTRACTS:
        rows = tables.get(spec, [])
        add_extract_file(data_dir, spec, rows[::2])
        add_extract_file(data_dir, spec, rows[1::2])
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run the library's named reference SQL query in DuckDB."""
    return run_sql(data_dir, plain_sql(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def list_data_files(location: str) -> set[Path]:
    """List the Parquet files under a local directory. Every write produces new file names."""
    return set(Path(location.removeprefix("file:")).rglob("*.parquet"))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def crash_on_write(number: int):
    """Simulate a crash on the `number`-th table write, after about half of its rows are written."""
    original_write = Table._write
    counter = itertools.count(1)

    def failing_write(table: Table, df: DataFrame, *modes: str) -> None:
        if next(counter) != number:
            return original_write(table, df, *modes)
        original_write(table, df.filter("hash(*) % 2 = 0"), *modes)
        raise SimulatedCrash

    with mock.patch.object(Table, "_write", failing_write):
        yield


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df`, or the final executed plan if it has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_write_plans(spark: SparkSession):
    """Yield a list that collects the plan of each DataFrame written or checkpointed in the block."""
    df_class, plans = type(spark.range(0)), []
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def capture_plan(method):
        def wrapper(df: DataFrame):
            plans.append(physical_plan(df))
            return method(df)

        return wrapper

    with mock.patch.multiple(
        df_class,
        write=property(capture_plan(write)),
        checkpoint=capture_plan(checkpoint),
    ):
        yield plans


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    """Temporarily override `spark.sql.*` settings, restoring them on exit."""
    original_values = {name: spark.conf.get(f"spark.sql.{name}") for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(f"spark.sql.{name}", value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(f"spark.sql.{name}", value)


def simulate_cluster(spark: SparkSession):
    """Disable auto-broadcast joins and AQE coalescing so small data shuffles like large data."""
    return settings(
        spark,
        {
            "autoBroadcastJoinThreshold": -1,
            "adaptive.coalescePartitions.enabled": False,
        },
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [value for value in row if not isinstance(value, float)]
        rounded_floats = [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]
        return repr(exact_values), rounded_floats

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_close(found, sought) -> bool:
    if isinstance(found, float) and isinstance(sought, float):
        both_nan = math.isnan(found) and math.isnan(sought)
        return both_nan or math.isclose(found, sought, rel_tol=1e-12, abs_tol=1e-12)
    return found == sought
