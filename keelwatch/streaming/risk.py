"""Streaming jobs that monitor churn risk: live scores, critical tickets and failed payments."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelwatch.config import DEFAULT_SCORING, SIGNAL_WINDOW_DAYS, ScoringConfig
from keelwatch.functions.dates import days_before
from keelwatch.functions.rules import IS_CRITICAL_TICKET
from keelwatch.functions.sql import aliased_exprs
from keelwatch.operators import billing, scoring
from keelwatch.operators.joins import skew_safe_join
from keelwatch.operators.signals import (
    Signals,
    distinct_account_ids,
    drop_null_account_ids,
)
from keelwatch.operators.timeframes import filter_trailing_window
from keelwatch.runtime import cached, run_concurrently
from keelwatch.sources import schemas
from keelwatch.sources.warehouse import Warehouse
from keelwatch.streaming.runner import start


def _filter_to_window(df: DataFrame, as_of: date) -> DataFrame:
    """Drop rows that have aged out of the signal window since a run with an earlier as-of date."""
    return df.filter(F.col("day") >= days_before(as_of, SIGNAL_WINDOW_DAYS))


def rescore_accounts(
    events: DataFrame,
    signals: Signals,
    warehouse: Warehouse,
    as_of: date,
    config: ScoringConfig = DEFAULT_SCORING,
    every: str | None = None,
) -> StreamingQuery:
    """Rescore the accounts affected by each batch of events.

    Adoption is derived from the stream instead of `signals.adoption`, using stored event counts
    per account, feature and day. On startup, the other signals are written to a bucketed table
    and all accounts are scored.
    """
    static_signals = [signals.activity, signals.support]
    inputs_table = warehouse.change_log(schemas.SCORING_INPUTS).open()
    inputs_table.match(
        scoring.join_signals(signals.accounts, signals.subscriptions, static_signals)
    )

    def compute_scores(accounts_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        agg_exprs = aliased_exprs(
            adopted_features_30d="count(DISTINCT feature_name)",
            total_sessions_30d="sum(events)",
        )
        # Deduplicate first, as a replayed batch appends some of its counts a second time.
        adoption_df = (
            _filter_to_window(counts_df, as_of)
            .distinct()
            .groupBy("account_id")
            .agg(*agg_exprs)
        )
        features_df = skew_safe_join(accounts_df, adoption_df, ["account_id"])
        return scoring.score_accounts(
            scoring.with_signal_defaults(features_df, config), config
        )

    counts_table = warehouse.table(schemas.FEATURE_EVENT_COUNTS).open()
    health_table = warehouse.change_log(schemas.LIVE_HEALTH).open()
    health_table.match(compute_scores(inputs_table.read(), counts_table.read()))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = aliased_exprs(batch_id=f"{batch_id}L", events="count(*)")
        with cached(batch_df.groupBy(*batch_df.columns).agg(*agg_exprs)) as incoming_df:
            affected_keys = distinct_account_ids(incoming_df)
            buckets = counts_table.partitions_of(incoming_df)
            counts_df = counts_table.read_matching(affected_keys, buckets).unionByName(
                incoming_df
            )
            scores_df = compute_scores(
                inputs_table.rows(
                    affected_keys, inputs_table.log.partitions_of(incoming_df)
                ),
                counts_df,
            )
            health_buckets = health_table.log.partitions_of(incoming_df)
            writes = [
                partial(
                    health_table.update,
                    batch_id,
                    affected_keys,
                    health_buckets,
                    scores_df,
                ),
                partial(counts_table.append, incoming_df, buckets),
            ]
            run_concurrently(warehouse.spark, writes)

    recent_events = filter_trailing_window(
        drop_null_account_ids(events), "event_time", as_of, SIGNAL_WINDOW_DAYS
    )
    stream_df = recent_events.select("account_id", "feature_name", "day")
    return start("rescore_accounts", stream_df, process_batch, warehouse, every)


def _find_accounts_reaching_limit(critical_tickets: DataFrame, limit: int) -> DataFrame:
    """Return accounts with at least `limit` distinct tickets and the date they reached it."""
    running_total = F.sum("tickets").over(
        Window.partitionBy("account_id").orderBy("day")
    )
    return (
        critical_tickets.groupBy("account_id", "ticket_id")
        .agg(F.min("day").alias("day"))
        .groupBy("account_id", "day")
        .agg(F.count("*").alias("tickets"))
        .withColumn("so_far", running_total)
        .filter(F.col("so_far") >= limit)
        .groupBy("account_id")
        .agg(
            F.max("so_far").alias("critical_tickets"),
            F.min("day").alias("reached_on"),
            F.max("day").alias("latest_on"),
        )
    )


def alert_on_critical_tickets(
    tickets: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    config: ScoringConfig = DEFAULT_SCORING,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an alert for each account that reaches the critical ticket limit.

    Critical tickets are deduplicated by ID, so a redelivered ticket does not trigger an alert.
    """
    tickets_table = warehouse.table(schemas.CRITICAL_TICKETS).open()
    alerts_table = warehouse.change_log(schemas.CRITICAL_TICKET_ALERTS).open()

    def build_alerts(tickets_df: DataFrame) -> DataFrame:
        return _find_accounts_reaching_limit(
            _filter_to_window(tickets_df, as_of), config.critical_ticket_limit
        )

    if tickets_table.partitions():
        alerts_table.match(build_alerts(tickets_table.read()))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as incoming_df:
            affected_keys = distinct_account_ids(incoming_df)
            buckets = tickets_table.partitions_of(incoming_df)
            existing_df = tickets_table.read_matching(affected_keys, buckets)
            alerts_df = build_alerts(existing_df.unionByName(incoming_df))
            alert_buckets = alerts_table.log.partitions_of(incoming_df)
            writes = [
                partial(
                    alerts_table.update,
                    batch_id,
                    affected_keys,
                    alert_buckets,
                    alerts_df,
                ),
                partial(
                    tickets_table.append,
                    incoming_df.join(existing_df, incoming_df.columns, "left_anti"),
                    buckets,
                ),
            ]
            run_concurrently(warehouse.spark, writes)

    critical_tickets = drop_null_account_ids(tickets).filter(IS_CRITICAL_TICKET)
    recent_tickets = filter_trailing_window(
        critical_tickets, "created_at", as_of, SIGNAL_WINDOW_DAYS
    )
    stream_df = recent_tickets.select(*schemas.CRITICAL_TICKETS.columns)
    return start(
        "alert_on_critical_tickets", stream_df, process_batch, warehouse, every
    )


def watch_payments(
    changes: DataFrame,
    snapshot: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the watchlist of subscriptions with overdue or failed payments.

    Changes are also appended to a state log. It retains paid and deleted subscriptions, so an
    older change that arrives out of order cannot put them back on the watchlist.
    """
    states_table = warehouse.table(schemas.SUBSCRIPTION_STATES).open(
        billing.snapshot_to_states(snapshot)
    )
    watchlist_table = warehouse.change_log(schemas.PAYMENT_WATCHLIST).open()
    watchlist_table.match(
        billing.payment_watchlist(billing.get_latest_states(states_table.read()))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            billing.get_latest_states(billing.changes_to_states(batch_df))
        ) as incoming_df:
            affected_keys = incoming_df.select("subscription_id")
            buckets = states_table.partitions_of(incoming_df)
            states_df = states_table.read_matching(affected_keys, buckets).unionByName(
                incoming_df
            )
            unpaid_df = billing.payment_watchlist(billing.get_latest_states(states_df))
            watchlist_buckets = watchlist_table.log.partitions_of(incoming_df)
            writes = [
                partial(
                    watchlist_table.update,
                    batch_id,
                    affected_keys,
                    watchlist_buckets,
                    unpaid_df,
                ),
                partial(states_table.append, incoming_df, buckets),
            ]
            run_concurrently(warehouse.spark, writes)

    return start("watch_payments", changes, process_batch, warehouse, every)
