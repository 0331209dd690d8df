"""The bronze, silver and gold layers: three catalog namespaces under one output location."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keelwatch.operators.profile import row_counts
from keelwatch.runtime import empty_frame, run_concurrently, get_checkpoint_dir
from keelwatch.sources.catalog import create_namespace, drop_view
from keelwatch.sources.changelog import ChangeLog
from keelwatch.sources.files import Location, ManagedFolder
from keelwatch.sources.schemas import ALL_TABLES, TableSpec
from keelwatch.sources.tables import Table

LAYERS = {
    "bronze": "Source data as it arrived",
    "silver": "Cleaned records and per-account signals",
    "gold": "Scores and reports for people and tools",
}


@dataclass(frozen=True)
class Warehouse:
    """The storage location and catalog namespaces of a deployment's tables.

    `bronze`, `silver` and `gold` are the layers' namespaces. `buckets` is the number of hash
    buckets for new bucketed tables and defaults to one per cluster core. An update reads only the
    affected buckets, so more buckets make small updates cheaper. `made` is the directory of a
    scratch warehouse created by the current run.
    """

    spark: SparkSession
    location: str
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    buckets: int | None = None
    made: ManagedFolder | None = None

    @classmethod
    def prefixed(
        cls, spark: SparkSession, location: str, prefix: str, buckets: int | None = None
    ) -> Warehouse:
        """Create a warehouse with prefixed namespaces, so that several can share a catalog."""
        return cls(
            spark,
            location,
            **{layer: prefix + layer for layer in LAYERS},
            buckets=buckets,
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty scratch warehouse in the cluster's shared checkpoint directory."""
        scratch_dir = ManagedFolder(Location(spark, get_checkpoint_dir(spark)))
        prefix = f"run_{uuid.uuid4().hex[:12]}_"
        return replace(
            cls.prefixed(spark, scratch_dir.location.path, prefix), made=scratch_dir
        )

    def path(self, *parts: str) -> str:
        """Return an absolute path under the warehouse location."""
        return (
            (Location(self.spark, str(self.location)) / "/".join(parts)).absolute().path
        )

    def create_layers(self) -> None:
        """Create the three namespaces if they do not exist."""
        for layer in LAYERS:
            self._create_layer(layer)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, whether or not it has been written yet."""
        self._create_layer(spec.layer)
        return self._table(spec)

    def change_log(self, spec: TableSpec) -> ChangeLog:
        """Return the change log for `spec`, whether or not it has been written yet."""
        return ChangeLog(spec, getattr(self, spec.layer), self.table(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table, or raise `MissingTableError` if it has not been written."""
        return (self.change_log(spec) if spec.logged else self._table(spec)).read()

    def drop(self, layer: str, name: str) -> None:
        """Remove a table from the catalog and the audit, if it exists.

        Its files are deleted only in a scratch warehouse created by the current run. Otherwise
        they are marked `_RETIRED` for storage-level cleanup.
        """
        for spec in ALL_TABLES:
            if (spec.layer, spec.name) == (layer, name):
                table = self.table(spec)
                if spec.logged:
                    drop_view(self.spark, self.change_log(spec).view)
                table.drop()
                if self.made and self.made.holds(table.folder):
                    self.made.remove(table.folder)

    def replace(self, dfs_by_spec: Mapping[TableSpec, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        writes = [
            partial(self.table(spec).replace, df) for spec, df in dfs_by_spec.items()
        ]
        run_concurrently(self.spark, writes)

    def contents(self, layer: str) -> dict[str, DataFrame]:
        """Return a DataFrame for each existing table in `layer`, keyed by table name."""
        specs = [
            spec
            for spec in ALL_TABLES
            if spec.layer == layer and self._table(spec).exists()
        ]
        return {spec.name: self.read(spec) for spec in specs}

    def audit(self, layer: str) -> DataFrame:
        """Return the row count of each table in `layer`."""
        if dfs_by_name := self.contents(layer):
            return row_counts(dfs_by_name)
        return empty_frame(self.spark, "table_name string, row_count bigint")

    def _table(self, spec: TableSpec) -> Table:
        namespace = getattr(self, spec.layer)
        folder = Location(self.spark, self.path(namespace, spec.stored.name))
        new_buckets = self.buckets or self.spark.sparkContext.defaultParallelism
        return Table(spec.stored, namespace, folder, new_buckets)

    def _create_layer(self, layer: str) -> None:
        namespace = getattr(self, layer)
        create_namespace(self.spark, namespace, self.path(namespace), LAYERS[layer])
