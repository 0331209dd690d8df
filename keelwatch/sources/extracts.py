"""Readers for the source extracts, stored as one Parquet file or directory per table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keelwatch.errors import MissingTableError, SchemaDriftError
from keelwatch.functions.sql import any_of
from keelwatch.operators.signals import RawTables
from keelwatch.runtime import run_concurrently
from keelwatch.sources.files import Location
from keelwatch.sources.schemas import RAW_TABLES, TableSpec

# Two distinct SQL literals per data type, as unlikely to occur in real data as the type allows.
_SENTINEL_VALUES = {
    "string": ("'\U0010fffc'", "'\U0010fffd'"),
    "bigint": ("9223372036854775805", "9223372036854775806"),
    "int": ("2147483645", "2147483646"),
    "double": ("1.6E308", "1.7E308"),
    "boolean": ("false", "true"),
    "date": ("DATE '9999-12-29'", "DATE '9999-12-30'"),
    "timestamp_ntz": ("TIMESTAMP_NTZ '9999-12-29'", "TIMESTAMP_NTZ '9999-12-30'"),
    "array<string>": ("array('\U0010fffc')", "array('\U0010fffd')"),
}


@dataclass(frozen=True)
class Extracts:
    """Reader for the extracts in `folder`, each stored as `<table name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, spec: TableSpec) -> str:
        """Return the path of the extract."""
        return f"{str(self.folder).rstrip('/')}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the extract with its declared schema, ignoring extra columns."""
        return self.spark.read.schema(spec.ddl).parquet(self._existing_path(spec))

    def raw_tables(self) -> RawTables:
        """Read the five extracts used to compute the health score."""
        return RawTables(*map(self.read, RAW_TABLES))

    def verified_raw_tables(self) -> RawTables:
        """Read the five health score extracts, validating each schema with `verified`."""
        checks = [partial(self.verified, spec) for spec in RAW_TABLES]
        return RawTables(*run_concurrently(self.spark, checks))

    def stream(self, spec: TableSpec, files_per_batch: int = 1000) -> DataFrame:
        """Read the extract as a stream that picks up new files as they arrive."""
        # The file source only accepts a single file if its path is a glob pattern.
        pattern = self._existing_path(spec).removesuffix(".parquet") + "[.]parquet"
        # The default maxFileAge would skip files more than a week older than the newest one.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        return (
            self.spark.readStream.schema(spec.ddl).options(**options).parquet(pattern)
        )

    def verified(self, spec: TableSpec) -> DataFrame:
        """Read the extract, validating that each file has every column with its declared type."""
        path = self._existing_path(spec)
        try:
            actual_types = dict(
                self.spark.read.option("mergeSchema", True).parquet(path).dtypes
            )
        except (PySparkException, Py4JJavaError) as error:
            raise SchemaDriftError(
                f"{spec.name}: its files have no common schema"
            ) from error
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
            for name, expected_type in spec.columns.items()
            if actual_types.get(name) != expected_type
        ]
        if mismatches:
            raise SchemaDriftError(f"{spec.name}: {'; '.join(mismatches)}")
        df = self.read(spec)
        if len(df.inputFiles()) > 1 and (missing := self._absent_columns(spec).first()):
            raise SchemaDriftError(
                f"{spec.name}: {missing.name} is missing in {missing.file}"
            )
        return df

    def _absent_columns(self, spec: TableSpec) -> DataFrame:
        """Return a (file, name) row for each declared column missing from a non-empty file.

        The Parquet reader applies a column's default when the column is missing, but not when it
        is null. A column is therefore missing if the file's first row returns the default in two
        reads with different sentinel defaults. Footer statistics let tasks skip valid files,
        unless the table has a boolean or array column.
        """

        def find_defaulted_columns(sentinel_index: int) -> DataFrame:
            schema = StructType.fromDDL(spec.ddl)
            predicates = {}
            for column in schema:
                default = _SENTINEL_VALUES[spec.columns[column.name]][sentinel_index]
                column.metadata = {"EXISTS_DEFAULT": default}
                predicates[column.name] = f"{column.name} = {default}"
            names = ", ".join(
                f"if({cond}, '{name}', NULL)" for name, cond in predicates.items()
            )
            return (
                self.spark.read.schema(schema)
                .parquet(self.path(spec))
                .filter(f"{any_of(predicates.values())} AND _metadata.row_index = 0")
                .selectExpr(
                    "_metadata.file_path AS file", f"explode(array({names})) AS name"
                )
            )

        return find_defaulted_columns(0).join(
            find_defaulted_columns(1), ["file", "name"]
        )

    def _existing_path(self, spec: TableSpec) -> str:
        if not Location(self.spark, self.path(spec)).exists():
            raise MissingTableError(f"{spec.name}: no extract at {self.path(spec)}")
        return self.path(spec)
