"""Nightly incremental loads of feed events and billing changes between full extracts, with scoring.

Ingested records are stored with their date, and each run is scored only from records dated on or
before its run date. Rerunning a date therefore gives the same rows, even after later runs.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.config import DEFAULT_SCORING, ScoringConfig
from keelwatch.operators import billing, feed, scoring
from keelwatch.operators.signals import RawTables, derive_signals
from keelwatch.operators.timeframes import filter_date_range
from keelwatch.plans import layers
from keelwatch.runtime import cached, materialize, run_concurrently
from keelwatch.sources import schemas
from keelwatch.sources.warehouse import Warehouse


def raw_tables_as_of(
    as_of: date, raw: RawTables, feed_events: DataFrame, changes: DataFrame
) -> RawTables:
    """Return `raw` with the feed events received and billing changes made on or before `as_of`."""
    received_events = feed_events.filter(F.col("received_date") <= as_of).select(
        *feed.EVENT_FIELDS
    )
    return raw._replace(
        events=raw.events.unionByName(received_events),
        subscriptions=billing.get_subscriptions_as_of(
            raw.subscriptions, changes, as_of
        ),
    )


def catch_up(
    messages: DataFrame,
    changes: DataFrame,
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Load and score each date in order, and return the table of nightly health snapshots.

    Invalid messages are quarantined. Silver and gold are rebuilt as of `end_date`. The landed
    event IDs are scanned once for the whole date range rather than once per date.
    """
    landed = layers.read_landed_tables(warehouse)
    feed_table, changes_table, quarantine_table, snapshots_table = (
        warehouse.table(spec).open()
        for spec in (
            schemas.ACCEPTED_FEED_EVENTS,
            schemas.BILLING_CHANGES,
            schemas.FEED_QUARANTINE,
            schemas.HEALTH_SNAPSHOTS,
        )
    )
    parsed_df = materialize(
        feed.parse_messages(filter_date_range(messages, "received_at", until=end_date))
    )
    quarantine_table.append_missing(feed.rejected_messages(parsed_df), ["message_id"])
    new_events = materialize(feed.new_events(parsed_df, landed.events, start_date))
    new_events = materialize(
        feed_table.missing(new_events, ["event_id"]).select(*feed_table.spec.columns)
    )
    new_changes = materialize(changes_table.missing(changes.distinct(), ["change_id"]))
    feed_only_events = layers.read_feed_only_events(warehouse).unionByName(new_events)

    for day_offset in range((end_date - start_date).days + 1):
        run_date = start_date + timedelta(days=day_offset)
        since = run_date if day_offset else None
        append_tasks = [
            partial(
                feed_table.append,
                filter_date_range(new_events, "received_date", since, run_date),
            ),
            partial(
                changes_table.append,
                filter_date_range(new_changes, "changed_at", since, run_date),
            ),
        ]
        run_concurrently(warehouse.spark, append_tasks)
        raw = raw_tables_as_of(run_date, landed, feed_only_events, changes_table.read())
        if run_date < end_date:
            health = scoring.account_health(derive_signals(raw, run_date), config)
        else:
            layers.build_silver(raw, warehouse, run_date)
            layers.build_gold(warehouse, config)
            health = warehouse.read(schemas.ACCOUNT_HEALTH)
        with cached(health.withColumn("as_of_date", F.lit(run_date))) as snapshot:
            snapshots_table.replace_partitions([str(run_date)], snapshot)
    return snapshots_table.read()
