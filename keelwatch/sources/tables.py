"""Parquet tables that are registered in the catalog and support crash-safe updates.

Vanilla Spark has no MERGE for Parquet. `Table.revise` emulates it by overwriting only the
affected partitions. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import secrets
import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.errors import MissingTableError
from keelwatch.operators.joins import skew_safe_join, filter_by_keys
from keelwatch.runtime import empty_frame
from keelwatch.sources import catalog
from keelwatch.sources.files import Location
from keelwatch.sources.schemas import BUCKET, TableSpec

# Partitions are identified by their string values, as they appear in the directory names.
Partitions = Collection[str]
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Paths in a table's directory. The schema file is written last, so it doubles as a commit marker.
_SCHEMA = "_SCHEMA"
_BUCKETS = "_BUCKETS"
_RETIRED_MARKER = "_RETIRED"
_STAGED_DATA_DIR = "_revision/rows"
_STAGED_MARKER = "_revision/staged"
_PUBLISHED_MARKER = "_revision/published"

_COMPACTION_FILE_THRESHOLD = 4
_SMALL_FILE_BYTES = 8 * 2**20


class Table:
    """A warehouse table. Its directory is the source of truth; the catalog mirrors it for SQL."""

    def __init__(
        self, spec: TableSpec, namespace: str, folder: Location, new_buckets: int
    ):
        self.spec = spec
        self.name = f"`{namespace}`.`{spec.name}`"
        self.folder = folder
        self._spark = folder.spark
        self._new_buckets = new_buckets
        self._partition_column = BUCKET if spec.bucket_by else spec.partition_by

    @cached_property
    def buckets(self) -> int:
        """The number of buckets, which is fixed when the table is created."""
        return int((self.folder / _BUCKETS).read_text() or self._new_buckets)

    def exists(self) -> bool:
        """Return whether the table has been written. An interrupted full write does not count."""
        return bool((self.folder / _SCHEMA).read_text())

    def schema(self) -> str:
        """Return the stored schema as DDL, or raise `MissingTableError` with the table's name."""
        if ddl := (self.folder / _SCHEMA).read_text():
            return ddl
        raise MissingTableError(f"{self.spec.name}: no table at {self.folder.path}")

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table's current rows, optionally limited to `partitions`."""
        ddl = self.schema()
        reader = self._spark.read.schema(ddl)
        if not self._partition_column:
            return reader.parquet(self.folder.path)
        if not (selected_partitions := self.partitions(partitions)):
            return empty_frame(self._spark, ddl)
        paths = (
            self._partition_folder(value).path for value in sorted(selected_partitions)
        )
        df = reader.option("basePath", self.folder.path).parquet(*paths)
        return df.selectExpr(*self.spec.columns)

    def read_matching(self, keys_df: DataFrame, partitions: Partitions) -> DataFrame:
        """Read the rows in `partitions` that match `keys_df`. Small key sets avoid a shuffle."""
        existing_df = self.read(partitions)
        return (
            filter_by_keys(existing_df, keys_df)
            if self.partitions(partitions)
            else existing_df
        )

    def partitions(self, candidates: Partitions | None = None) -> set[str]:
        """List the table's active partitions, optionally limited to `candidates`."""
        pattern = self._partition_folder(
            "*" if candidates is None else "{" + ",".join(candidates) + "}"
        )
        retired_paths = {
            path.rpartition("/")[0] for path in (pattern / _RETIRED_MARKER).matches()
        }
        return {
            path.rpartition("=")[2]
            for path in pattern.matches()
            if path not in retired_paths
        }

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the partition values of `df`: at most one per calendar day or bucket."""
        values_df = self._with_bucket(df).select(self._partition_column).distinct()
        rows = values_df.selectExpr(f"string({self._partition_column})").collect()
        return {value or NULL_PARTITION for (value,) in rows}

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._write(df, "overwrite", "static")
        self._complete(self.spec.ddl or df.schema.toNullable().toDDL())

    def open(self, initial_df: DataFrame | None = None) -> Table:
        """Prepare the table for updates, initializing it with `initial_df` if it is new."""
        if self.exists():
            return self.reopen()
        if initial_df is not None:
            self.replace(initial_df)
        elif (self.folder / _RETIRED_MARKER).exists():
            self.replace(empty_frame(self._spark, self.spec.ddl))
        else:
            self._complete(self.spec.ddl)
        return self

    def reopen(self) -> Table:
        """Prepare an existing table for updates, completing any interrupted revision."""
        self._register(self.schema())
        self._publish_revision()
        return self

    def unregister(self) -> None:
        """Remove the table from the catalog without deleting its files."""
        catalog.drop_table(self._spark, self.name)

    def drop(self) -> None:
        """Soft-delete the table, for this session and later ones, until it is written again.

        As with a retired partition, its directory is marked and left for storage-level cleanup.
        """
        self.unregister()
        if self.folder.exists():
            (self.folder / _RETIRED_MARKER).write_text()
            (self.folder / _SCHEMA).write_text()

    def append(self, df: DataFrame, partitions: Partitions | None = None) -> None:
        """Append `df`, whose rows belong to `partitions`, without modifying existing files."""
        self._write(df, "append", "static")
        self._announce(partitions)

    def append_arranged(
        self, df: DataFrame, partitions: Partitions | None = None
    ) -> None:
        """Append without a shuffle, for input where each task holds only a few table partitions."""
        self._write(df, "append", "static", False)
        self._announce(partitions)

    def missing(
        self, df: DataFrame, keys: Sequence[str], partitions: Partitions | None = None
    ) -> DataFrame:
        """Return the rows of `df` whose `keys` are not yet in `partitions`. Keys must be non-null.

        When `df` is small, the existing keys are scanned but never shuffled.
        """
        if self._partition_column and not self.partitions(partitions):
            return df
        existing_keys = filter_by_keys(
            self.read(partitions).select(*keys), df.select(*keys)
        )
        return df.join(existing_keys, list(keys), "left_anti")

    def append_missing(
        self, df: DataFrame, keys: Sequence[str], partitions: Partitions | None = None
    ) -> None:
        """Append only the rows whose `keys` are not yet stored. This is idempotent."""
        self.append(self.missing(df, keys, partitions), partitions)

    def replace_partitions(self, partitions: Partitions, df: DataFrame) -> None:
        """Overwrite `partitions` with `df`, retiring those for which `df` has no rows.

        Finding the empty ones evaluates `df` a second time if any of the partitions exists.
        """
        if existing_partitions := self.partitions(partitions):
            self.retire(existing_partitions - self.partitions_of(df))
        self._write(df, "overwrite", "dynamic")
        self._announce(partitions)

    def retire(self, partitions: Partitions) -> None:
        """Soft-delete `partitions`.

        Their directories are marked `_RETIRED` and left for storage-level cleanup.
        """
        for value in partitions:
            (self._partition_folder(value) / _RETIRED_MARKER).write_text()
        self._announce(partitions)

    def retire_before(self, cutoff_date: date) -> None:
        """Soft-delete the partitions before `cutoff_date` in a date-partitioned table."""
        self.retire(
            [value for value in self.partitions() if value < cutoff_date.isoformat()]
        )

    def revise(
        self, partitions: Partitions, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite `partitions` by applying `transform` to their rows.

        The result is fully staged before any partition is modified, so `open` can complete the
        revision after a crash at any point. `transform` must be idempotent.
        """
        if not partitions:
            return
        revised_df = transform(self.read(partitions)).selectExpr(*self.spec.columns)
        if not self.partitions(partitions):
            # No existing data is at risk, so skip staging.
            self.replace_partitions(partitions, revised_df)
            return
        revised_df.write.parquet(
            (self.folder / _STAGED_DATA_DIR).path, mode="overwrite"
        )
        manifest = {"id": uuid.uuid4().hex, "partitions": sorted(partitions)}
        (self.folder / _STAGED_MARKER).write_text(json.dumps(manifest))
        self._publish_revision()

    def upsert(
        self, partitions: Partitions, updates_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Upsert `updates_df`, whose rows belong to `partitions`, matching on `keys`."""
        update_keys = updates_df.select(*keys).distinct()
        self.revise(
            partitions,
            lambda df: skew_safe_join(df, update_keys, keys, "left_anti").unionByName(
                updates_df
            ),
        )

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Rewrite the partitions that have accumulated many small files, applying `transform`."""

        def is_fragmented(value: str) -> bool:
            num_files, total_bytes = self._partition_folder(value).usage()
            return (
                num_files > _COMPACTION_FILE_THRESHOLD
                and total_bytes / num_files < _SMALL_FILE_BYTES
            )

        self.revise(set(filter(is_fragmented, self.partitions())), transform)

    def _staged(self) -> dict:
        try:
            return json.loads((self.folder / _STAGED_MARKER).read_text() or "{}")
        except json.JSONDecodeError:
            # The job was interrupted while writing the manifest, before it modified the table.
            return {}

    def _publish_revision(self) -> None:
        manifest = self._staged()
        published_marker = self.folder / _PUBLISHED_MARKER
        if manifest and published_marker.read_text() != manifest["id"]:
            staged_df = self._spark.read.schema(self.spec.ddl).parquet(
                (self.folder / _STAGED_DATA_DIR).path
            )
            self.replace_partitions(manifest["partitions"], staged_df)
            published_marker.write_text(manifest["id"])

    def _write(
        self, df: DataFrame, mode: str, partition_mode: str, rebalance: bool = True
    ) -> None:
        if self.spec.columns:
            df = self._with_bucket(df.selectExpr(*self.spec.columns))
        if self._partition_column and rebalance:
            # Rebalance to write few files per partition while still splitting large partitions.
            df = df.hint("rebalance", self._partition_column)
        options = {
            "partitionOverwriteMode": partition_mode,
            # With the default attempt ID, the commit would also publish a killed job's files.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        df.write.options(**options).parquet(
            self.folder.path, mode, self._partition_column
        )

    def _complete(self, ddl: str) -> None:
        if self.spec.bucket_by:
            (self.folder / _BUCKETS).write_text(str(self.buckets))
        (self.folder / _SCHEMA).write_text(ddl)
        self.unregister()
        self._register(ddl)

    def _register(self, ddl: str) -> None:
        columns = f"{ddl}, {BUCKET} int" if self.spec.bucket_by else ddl
        catalog.register_table(
            self._spark, self.name, columns, self.folder.path, self._partition_column
        )
        self._announce(None)

    def _announce(self, changed_partitions: Partitions | None) -> None:
        """Sync the catalog after a write to `changed_partitions`, or to any partition if None."""
        if column := self._partition_column:
            active_partitions = self.partitions(changed_partitions)
            if changed_partitions is None:
                changed_partitions = catalog.list_partitions(self._spark, self.name)
            catalog.add_partitions(self._spark, self.name, column, active_partitions)
            catalog.drop_partitions(
                self._spark,
                self.name,
                column,
                set(changed_partitions) - active_partitions,
            )
        self._spark.catalog.refreshTable(self.name)

    def _partition_folder(self, value: str) -> Location:
        return self.folder / f"{self._partition_column}={value}"

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        if not self.spec.bucket_by:
            return df
        bucket = F.expr(f"int(pmod(xxhash64({self.spec.bucket_by}), {self.buckets}))")
        return df.withColumn(BUCKET, bucket)
