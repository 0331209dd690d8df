"""Queries that run each streaming job over the available extracts and return its output table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelwatch.config import DEFAULT_AS_OF
from keelwatch.operators.signals import derive_signals
from keelwatch.runtime import empty_frame
from keelwatch.sources import schemas
from keelwatch.sources.extracts import Extracts
from keelwatch.sources.warehouse import Warehouse
from keelwatch.streaming import activity, events, risk


def stream_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest collector messages, quarantine invalid ones, and return the landing table."""
    extracts = Extracts(spark, folder)
    warehouse = Warehouse.scratch(spark)
    events.land_messages(
        extracts.stream(schemas.EVENT_FEED), warehouse
    ).awaitTermination()
    return warehouse.read(schemas.EVENT_LANDING).drop("received_date")


def stream_event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the at-least-once event stream into a table of unique events."""
    extracts = Extracts(spark, folder)
    warehouse = Warehouse.scratch(spark)
    events.deduplicate_events(
        extracts.stream(schemas.EVENTS), warehouse
    ).awaitTermination()
    return warehouse.read(schemas.UNIQUE_EVENTS)


def stream_usage_daily(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Update the daily usage table from the event stream, including late-arriving events."""
    extracts = Extracts(spark, folder)
    warehouse = Warehouse.scratch(spark)
    activity.track_usage_daily(
        extracts.stream(schemas.EVENTS), warehouse, as_of
    ).awaitTermination()
    return warehouse.read(schemas.LIVE_USAGE_DAILY)


def stream_last_login(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Update each user's last login date from streaming login events."""
    extracts = Extracts(spark, folder)
    warehouse = Warehouse.scratch(spark)
    stream = extracts.stream(schemas.EVENTS)
    users = extracts.read(schemas.USERS)
    activity.track_last_logins(stream, users, warehouse, as_of).awaitTermination()
    return warehouse.read(schemas.LAST_LOGINS)


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's events as they arrive."""
    extracts = Extracts(spark, folder)
    warehouse = Warehouse.scratch(spark)
    activity.track_sessions(
        extracts.stream(schemas.EVENTS), warehouse
    ).awaitTermination()
    return warehouse.read(schemas.SESSIONS).drop("session_date")


def stream_health_rescore(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rescore accounts as their product events arrive."""
    extracts = Extracts(spark, folder)
    warehouse = Warehouse.scratch(spark)
    static_tables = extracts.raw_tables()._replace(
        events=empty_frame(spark, schemas.EVENTS.ddl)
    )
    stream = extracts.stream(schemas.EVENTS)
    signals = derive_signals(static_tables, as_of)
    risk.rescore_accounts(stream, signals, warehouse, as_of).awaitTermination()
    return warehouse.read(schemas.LIVE_HEALTH)


def stream_critical_ticket_alerts(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Emit an alert when an account reaches three critical tickets in 30 days."""
    extracts = Extracts(spark, folder)
    warehouse = Warehouse.scratch(spark)
    stream = extracts.stream(schemas.TICKETS)
    risk.alert_on_critical_tickets(stream, warehouse, as_of).awaitTermination()
    return warehouse.read(schemas.CRITICAL_TICKET_ALERTS)


def stream_payment_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a watchlist of subscriptions with overdue or failed payments."""
    extracts = Extracts(spark, folder)
    warehouse = Warehouse.scratch(spark)
    stream = extracts.stream(schemas.SUBSCRIPTION_CHANGES)
    risk.watch_payments(
        stream, extracts.read(schemas.SUBSCRIPTIONS), warehouse
    ).awaitTermination()
    return warehouse.read(schemas.PAYMENT_WATCHLIST)
