"""Helper for starting `foreachBatch` streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keelwatch.sources.warehouse import Warehouse


def start(
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    every: str | None,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, resuming from the checkpoint for `name`.

    If `every` is a trigger interval such as "5 minutes", the query keeps running; otherwise it
    stops after processing all available data. The checkpoint is stored alongside the job's
    tables, since neither is usable without the other.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.path("streams", name))
        .trigger(**trigger)
        .start()
    )
