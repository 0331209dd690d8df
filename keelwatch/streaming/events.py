"""Streaming jobs that ingest and deduplicate product events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelwatch.functions.dates import try_parse_date
from keelwatch.operators.feed import parse_messages, rejected_messages
from keelwatch.operators.joins import union_by_name
from keelwatch.operators.ranking import asc_nulls_last, first_per_key
from keelwatch.operators.signals import each_event_once
from keelwatch.runtime import cached, run_concurrently
from keelwatch.sources import schemas
from keelwatch.sources.tables import Table
from keelwatch.sources.warehouse import Warehouse
from keelwatch.streaming.runner import start

_EVENT_KEY = ("event_date", "event_id")
_MIN_TASK_EVENTS, _MAX_TASK_EVENTS = 50_000, 500_000
# The minimum support that Spark's `freqItems` accepts.
_MIN_HOT_KEY_SHARE = 1e-4


def land_messages(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append valid collector messages to the landing table and quarantine the rest.

    Both tables are partitioned by received date, and each batch is parsed once for both. Only the
    first batch after a start can be a replay, so only that one is checked against stored messages.
    """
    landing_table = warehouse.table(schemas.EVENT_LANDING).open()
    quarantine_table = warehouse.table(schemas.LANDING_QUARANTINE).open()
    may_be_replay = True

    def append_messages(table: Table, df: DataFrame) -> None:
        df = df.withColumn("received_date", F.col("received_at").cast("date"))
        if may_be_replay:
            table.append_missing(df, ["message_id"], table.partitions_of(df))
        else:
            table.append(df, table.partitions_of(df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        with cached(batch_df) as parsed_df:
            writes = [
                partial(
                    append_messages, landing_table, parsed_df.filter("problem IS NULL")
                ),
                partial(
                    append_messages, quarantine_table, rejected_messages(parsed_df)
                ),
            ]
            run_concurrently(warehouse.spark, writes)
        may_be_replay = False

    return start(
        "land_messages", parse_messages(messages), process_batch, warehouse, every
    )


def deduplicate_events(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate events into a date-partitioned table, however late the duplicates arrive.

    Duplicates match on every column and so share a partition. Each batch is checked only against
    the IDs in its own partitions, and a single shuffle both deduplicates and clusters by date.
    """
    table = warehouse.table(schemas.UNIQUE_EVENTS).open()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as incoming_df:
            partitions = table.partitions_of(incoming_df)
            existing_df = table.read_matching(
                incoming_df.select("event_id").dropna(), partitions
            )
            table.append_arranged(
                _deduplicate_new_events(incoming_df, existing_df), partitions
            )

    stream_df = events.withColumn("event_date", F.expr(try_parse_date("event_time")))
    return start("deduplicate_events", stream_df, process_batch, warehouse, every)


def _deduplicate_new_events(incoming_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per event that is not in `stored`, range-partitioned by date and ID.

    The number of tasks scales with the row count so that each task can sort in memory.
    """
    num_rows = incoming_df.count()
    num_cores = incoming_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        num_rows // _MAX_TASK_EVENTS + 1, min(num_rows // _MIN_TASK_EVENTS, num_cores)
    )
    if num_tasks > 1:
        incoming_df = _deduplicate_hot_keys(
            incoming_df, max(1 / num_tasks, _MIN_HOT_KEY_SHARE)
        )
    combined_df = union_by_name(
        [incoming_df, stored.selectExpr(*_EVENT_KEY, "true AS stored")]
    )
    partitioned_df = combined_df.repartitionByRange(num_tasks, *_EVENT_KEY)
    deduplicated_df = first_per_key(
        partitioned_df, _EVENT_KEY, asc_nulls_last("stored")
    )
    return deduplicated_df.filter("stored IS NULL").drop("stored")


def _deduplicate_hot_keys(events: DataFrame, share: float) -> DataFrame:
    """Deduplicate events that exceed `share` of the rows up front, to avoid shuffle skew."""
    (hot_keys,) = events.freqItems(["event_id"], share).first()
    is_hot_key = F.col("event_id").isin(hot_keys).eqNullSafe(True) | F.isnull(
        "event_id"
    )
    return events.filter(~is_hot_key).unionByName(
        each_event_once(events.filter(is_hot_key))
    )
