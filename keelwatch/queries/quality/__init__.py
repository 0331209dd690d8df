"""Data quality checks and reconciliations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelwatch.config import DEFAULT_AS_OF
from keelwatch.operators import feed, quality
from keelwatch.plans import ingestion
from keelwatch.runtime import materialize
from keelwatch.sources.extracts import Extracts
from keelwatch.sources.schemas import (
    ACCOUNTS,
    EVENT_FEED,
    EVENTS,
    RAW_TABLES,
    SUBSCRIPTIONS,
    TICKET_QUARANTINE,
    TICKETS,
    USERS,
)
from keelwatch.sources.warehouse import Warehouse


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report invalid keys, dates and numeric values in each raw table."""
    extracts = Extracts(spark, folder)
    tables = {spec.name: extracts.read(spec) for spec in RAW_TABLES}
    return quality.data_quality_report(
        tables, tables[ACCOUNTS.name], keyed_copies=(EVENTS.name,)
    )


def missing_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts that have users, events, subscriptions or tickets but no master record."""
    return quality.missing_accounts(Extracts(spark, folder).raw_tables())


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report added fields, missing fields and type changes in event messages, by day."""
    return feed.schema_drift_report(Extracts(spark, folder).read(EVENT_FEED))


def quarantine_tickets(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write valid tickets, quarantine invalid ones, and return the latter with failed rules."""
    extracts = Extracts(spark, folder)
    warehouse = Warehouse.scratch(spark)
    ingestion.quarantine_tickets(
        extracts.read(TICKETS), extracts.read(ACCOUNTS), warehouse, as_of
    )
    quarantine = warehouse.read(TICKET_QUARANTINE)
    return quarantine.select("ticket_id", "account_id", "created_at", "failed_rules")


def billing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts whose master record does not match their billing records."""
    extracts = Extracts(spark, folder)
    return quality.billing_reconciliation(
        extracts.read(ACCOUNTS), extracts.read(SUBSCRIPTIONS)
    )


def double_counted_arr(spark: SparkSession, folder: str) -> DataFrame:
    """Report ARR double-counted due to duplicate account rows or multiple subscriptions."""
    extracts = Extracts(spark, folder)
    return quality.double_counted_arr(
        extracts.read(ACCOUNTS), extracts.read(SUBSCRIPTIONS)
    )


def signal_reconciliation(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile published event and ticket counts with the raw rows."""
    return quality.signal_reconciliation(Extracts(spark, folder).raw_tables(), as_of)


def login_activity_mismatch(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find accounts whose login records are inconsistent with their product events."""
    extracts = Extracts(spark, folder)
    return quality.login_activity_mismatch(
        extracts.read(USERS), extracts.read(EVENTS), as_of
    )


def feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily arrival lag for new events and how many miss the morning scoring run."""
    extracts = Extracts(spark, folder)
    parsed = materialize(feed.parse_messages(extracts.read(EVENT_FEED)))
    return feed.feed_lateness(
        materialize(feed.new_events(parsed, extracts.read(EVENTS)))
    )
