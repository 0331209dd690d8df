"""Tables that streaming jobs maintain as append-only changelogs.

Each log entry inserts or retracts copies of a row, and summing the entries gives the current
state. An update appends the delta between the stored rows and the target rows. Updates are
therefore idempotent: a retry, even after a partial write, appends only what is still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.sources import catalog
from keelwatch.sources.schemas import TableSpec
from keelwatch.sources.tables import Partitions, Table

_NO_BATCH = -1

# Explode duplicate rows in chunks of 10,000 to avoid building one large array per row.
_CURRENT_ROWS_SQL = """
    SELECT {columns}
    FROM (SELECT {columns}, sum(copies) AS held FROM {log} GROUP BY ALL HAVING held > 0)
    LATERAL VIEW explode(sequence(1, held, 10000)) AS chunk
    LATERAL VIEW explode(sequence(chunk, least(held, chunk + 9999))) AS copy
"""


class ChangeLog:
    """A table defined by `spec`, backed by the changelog `log` and exposed to SQL as a view."""

    def __init__(self, spec: TableSpec, namespace: str, log: Table):
        self.log = log
        self.view = f"`{namespace}`.`{spec.name}`"
        self._columns = list(spec.columns)
        self._spark = log.folder.spark

    def open(self) -> ChangeLog:
        """Open the log table, creating it empty if needed, and register the view."""
        catalog.create_or_replace_view(
            self._spark, self.view, self._statement(self.log.open().name)
        )
        return self

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._sum(self.log.read())

    def rows(
        self, keys: DataFrame, partitions: Partitions, before_batch: int | None = None
    ) -> DataFrame:
        """Return rows for `keys` in `partitions`, optionally as of just before `before_batch`."""
        entries = self.log.read_matching(keys, partitions)
        if before_batch is not None:
            entries = entries.filter(F.col("batch_id") < before_batch)
        return self._sum(entries)

    def update(
        self,
        batch_id: int,
        keys: DataFrame,
        partitions: Partitions,
        target_df: DataFrame,
    ) -> None:
        """Replace the rows for `keys` in `partitions` with `target_df`."""
        entries = self.log.read_matching(keys, partitions)
        self._append_difference(entries, target_df, batch_id, partitions)

    def match(self, target_df: DataFrame) -> None:
        """Replace the table's entire contents with `target_df` by appending the delta."""
        self._append_difference(self.log.read(), target_df, _NO_BATCH, None)

    def compact(self) -> None:
        """Merge entries in fragmented partitions, keeping the last batch separate for replay."""
        (last_batch,) = self.log.read().agg(F.max("batch_id")).first()
        compacted_id = F.when(
            F.col("batch_id") == last_batch, F.col("batch_id")
        ).otherwise(_NO_BATCH)
        self.log.compact(
            lambda entries: self._net(entries, compacted_id.alias("batch_id"))
        )

    def _statement(self, log: str) -> str:
        return _CURRENT_ROWS_SQL.format(columns=", ".join(self._columns), log=log)

    def _sum(self, entries: DataFrame) -> DataFrame:
        return self._spark.sql(self._statement("{log}"), log=entries)

    def _net(self, entries: DataFrame, *extra_keys: Column) -> DataFrame:
        totals = entries.groupBy(*self._columns, *extra_keys).agg(
            F.sum("copies").alias("copies")
        )
        return totals.filter("copies != 0")

    def _append_difference(
        self,
        entries: DataFrame,
        target_df: DataFrame,
        batch_id: int,
        partitions: Partitions | None,
    ) -> None:
        target_entries = target_df.selectExpr(*self._columns, "1L AS copies")
        delta_df = self._net(
            target_entries.union(entries.selectExpr(*self._columns, "-copies"))
        )
        self.log.append(
            delta_df.withColumn("batch_id", F.lit(batch_id).cast("long")), partitions
        )
