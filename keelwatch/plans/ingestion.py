"""Ingestion jobs: event feed loading, incremental daily usage updates and ticket validation."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from keelwatch.config import TREND_WINDOW_DAYS
from keelwatch.functions.dates import days_before
from keelwatch.operators import feed
from keelwatch.operators.joins import filter_by_keys
from keelwatch.operators.quality import validate_tickets
from keelwatch.operators.signals import ACCOUNT_DAY_KEYS, aggregate_daily_usage
from keelwatch.operators.timeframes import filter_dates, filter_trailing_window
from keelwatch.runtime import materialize, run_concurrently
from keelwatch.sources import schemas
from keelwatch.sources.warehouse import Warehouse


def ingest_feed(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append new feed events to bronze, quarantine invalid messages, and return all verdicts.

    Events already in bronze are classified as duplicates, so reloading a feed or retrying after a
    failure appends only the missing events. New events are first written to a separate table, so
    they are still scored after the next extract overwrites the events table.
    """
    events_table = warehouse.table(schemas.EVENTS)
    parsed_df = materialize(feed.parse_messages(messages))
    classified_df = feed.classify_messages(parsed_df, events_table.read())
    # Verdicts depend on the events table, so materialize them before appending to it.
    received_date = "date(received_at) AS received_date"
    verdicts = materialize(
        classified_df.selectExpr(
            "message_id", "verdict", *feed.EVENT_FIELDS, received_date
        )
    )
    feed_table = warehouse.table(schemas.ACCEPTED_FEED_EVENTS).open()
    feed_table.append_missing(verdicts.filter("verdict = 'accepted'"), ["event_id"])
    quarantine_table = warehouse.table(schemas.FEED_QUARANTINE).open()
    run_concurrently(
        warehouse.spark,
        [
            partial(events_table.append, feed.accepted_events(verdicts)),
            partial(
                quarantine_table.append_missing,
                feed.rejected_messages(parsed_df),
                ["message_id"],
            ),
        ],
    )
    return verdicts.drop("received_date")


def update_usage_daily(
    warehouse: Warehouse, all_events: DataFrame, new_events: DataFrame, as_of: date
) -> None:
    """Incrementally update the daily usage table to `as_of`, rewriting only affected partitions.

    Distinct user counts are not additive, so the account-days in `new_events` are recomputed from
    `all_events`, which must include the new events. This also makes the job idempotent.
    """
    table = warehouse.table(schemas.USAGE_DAILY).reopen()
    recent_events = filter_trailing_window(
        new_events, "event_time", as_of, TREND_WINDOW_DAYS, "event_date"
    )
    affected_keys = materialize(recent_events.select(*ACCOUNT_DAY_KEYS).distinct())
    partitions = table.partitions_of(affected_keys)
    partition_events = filter_dates(
        all_events, "event_time", map(date.fromisoformat, partitions), "event_date"
    )
    recomputed_df = aggregate_daily_usage(
        filter_by_keys(partition_events, affected_keys)
    )
    table.upsert(partitions, materialize(recomputed_df), ACCOUNT_DAY_KEYS)
    table.retire_before(days_before(as_of, TREND_WINDOW_DAYS))


def quarantine_tickets(
    tickets: DataFrame, accounts: DataFrame, warehouse: Warehouse, as_of: date
) -> None:
    """Overwrite the valid and quarantined ticket tables; quarantined rows keep `failed_rules`."""
    validated_df = materialize(validate_tickets(tickets, accounts, as_of))
    warehouse.replace(
        {
            schemas.VALID_TICKETS: validated_df.filter("size(failed_rules) = 0").drop(
                "failed_rules"
            ),
            schemas.TICKET_QUARANTINE: validated_df.filter("size(failed_rules) > 0"),
        }
    )
