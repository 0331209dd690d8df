"""Streaming jobs for user activity: daily usage, last logins and sessions."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelwatch.config import SIGNAL_WINDOW_DAYS, TREND_WINDOW_DAYS
from keelwatch.functions.dates import try_parse_date, days_before
from keelwatch.functions.sql import aliased_exprs
from keelwatch.operators import sessions
from keelwatch.operators.joins import skew_safe_join
from keelwatch.operators.signals import ACCOUNT_DAY_KEYS, each_event_once
from keelwatch.operators.timeframes import filter_date_range, filter_trailing_window
from keelwatch.runtime import cached, materialize, run_concurrently
from keelwatch.sources import schemas
from keelwatch.sources.changelog import ChangeLog
from keelwatch.sources.tables import Partitions, Table
from keelwatch.sources.warehouse import Warehouse
from keelwatch.streaming.runner import start

_USER_DAY = (*ACCOUNT_DAY_KEYS, "user_id")


def track_usage_daily(
    events: DataFrame, warehouse: Warehouse, as_of: date, every: str | None = None
) -> StreamingQuery:
    """Maintain event counts, distinct users and session minutes per account and day.

    Each batch appends its totals per user and day to a log. The affected account-days are then
    recomputed from that log, so a user who appears in several batches is counted once.
    """
    user_day_log = warehouse.table(schemas.USER_DAY_LOG).open()
    usage_table = warehouse.change_log(schemas.LIVE_USAGE_DAILY).open()
    for table in (usage_table.log, user_day_log):
        table.retire_before(days_before(as_of, TREND_WINDOW_DAYS))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = aliased_exprs(
            batch_id=f"{batch_id}L", events="count(*)", minutes="sum(session_minutes)"
        )
        with cached(batch_df.groupBy(*_USER_DAY).agg(*agg_exprs)) as incoming_df:
            partitions = user_day_log.partitions_of(incoming_df)
            affected_keys = incoming_df.select(*ACCOUNT_DAY_KEYS).distinct()
            existing_df = user_day_log.read_matching(affected_keys, partitions)
            previous_df = existing_df.filter(f"batch_id < {batch_id}")
            replayed_df = existing_df.filter(f"batch_id = {batch_id}")
            usage_df = _aggregate_daily_usage(previous_df.unionByName(incoming_df))
            writes = [
                partial(
                    usage_table.update, batch_id, affected_keys, partitions, usage_df
                ),
                partial(
                    user_day_log.append,
                    skew_safe_join(incoming_df, replayed_df, _USER_DAY, "left_anti"),
                    partitions,
                ),
            ]
            run_concurrently(warehouse.spark, writes)

    recent_events = filter_trailing_window(
        events, "event_time", as_of, TREND_WINDOW_DAYS, "event_date"
    )
    stream_df = recent_events.select(*ACCOUNT_DAY_KEYS, "user_id", "session_minutes")
    return start("track_usage_daily", stream_df, process_batch, warehouse, every)


def _aggregate_daily_usage(log_df: DataFrame) -> DataFrame:
    """Aggregate usage per account and day. `log_df` must hold all entries for each account-day."""
    agg_exprs = aliased_exprs(
        daily_events="sum(events)",
        daily_active_users="count(DISTINCT user_id)",
        daily_session_minutes="sum(minutes)",
    )
    return log_df.groupBy(*ACCOUNT_DAY_KEYS).agg(*agg_exprs)


def track_last_logins(
    events: DataFrame,
    users: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the last login date of each user in `users`. The date never decreases.

    The user list is reloaded on each start, preserving any later dates already seen in events.
    """

    def merge_last_logins(current_df: DataFrame, latest_df: DataFrame) -> DataFrame:
        last_login = F.greatest("last_login_date", "day")
        is_active = (last_login >= days_before(as_of, SIGNAL_WINDOW_DAYS)).eqNullSafe(
            True
        )
        joined_df = current_df.join(latest_df, "user_id", "left")
        return joined_df.withColumns(
            {"last_login_date": last_login, "active_30d": is_active}
        )

    snapshot_logins = users.groupBy("user_id").agg(
        *aliased_exprs(last_login_date=f"max({try_parse_date('last_login_at')})")
    )
    table = warehouse.change_log(schemas.LAST_LOGINS).open()
    # Include retracted entries, as the job may have stopped before writing their replacements.
    stored_logins = (
        table.log.read()
        .groupBy("user_id")
        .agg(*aliased_exprs(day="max(last_login_date)"))
    )
    table.match(merge_last_logins(snapshot_logins, stored_logins))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.groupBy("user_id").agg(*aliased_exprs(day="max(day)"))
        ) as latest_df:
            affected_keys = latest_df.select("user_id")
            buckets = table.log.partitions_of(latest_df)
            table.update(
                batch_id,
                affected_keys,
                buckets,
                merge_last_logins(table.rows(affected_keys, buckets), latest_df),
            )

    logins = filter_date_range(
        events.filter("event_type = 'login' AND user_id IS NOT NULL"), "event_time"
    )
    stream_df = logins.select("user_id", "day")
    return start("track_last_logins", stream_df, process_batch, warehouse, every)


def track_sessions(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the session table. A late event can extend an existing session or merge two.

    Each batch is merged against the sessions and event IDs as they were before that batch, so a
    replay gives the same result regardless of what the first attempt wrote.
    """
    sessions_table = warehouse.change_log(schemas.SESSIONS).open()
    event_ids_table = warehouse.table(schemas.SESSION_EVENT_IDS).open()
    end_index = warehouse.table(schemas.SESSION_END_INDEX).open()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            each_event_once(batch_df).selectExpr("*", f"{batch_id}L AS batch_id")
        ) as incoming_df:
            partitions = event_ids_table.partitions_of(incoming_df)
            existing_ids = event_ids_table.read_matching(
                incoming_df.select("event_id"), partitions
            )
            new_events = incoming_df.join(
                existing_ids.filter(f"batch_id < {batch_id}"), "event_id", "left_anti"
            )
            with cached(sessions.activity_spans(new_events)) as spans:
                _merge_sessions(sessions_table, end_index, spans, partitions, batch_id)
            event_ids_table.append(
                incoming_df.join(existing_ids, "event_id", "left_anti"), partitions
            )

    stream_df = sessions.visitor_events(events).withColumn(
        "event_date", F.col("seen_at").cast("date")
    )
    return start("track_sessions", stream_df, process_batch, warehouse, every)


def _merge_sessions(
    sessions_table: ChangeLog,
    end_index: Table,
    spans: DataFrame,
    partitions: Partitions,
    batch_id: int,
) -> None:
    """Merge `spans`, whose dates are in `partitions`, into their visitors' existing sessions.

    Sessions are partitioned by start date. The few that cross or come close to midnight are also
    indexed in `end_index` under the other dates, so no additional partitions need to be scanned.
    """
    visitors = spans.select(*sessions.VISITOR_KEYS).distinct()
    if end_index.partitions(partitions):
        partitions = {
            *partitions,
            *sessions_table.log.partitions_of(
                end_index.read_matching(visitors, partitions)
            ),
        }
    existing_df = sessions_table.rows(visitors, partitions, before_batch=batch_id).drop(
        "session_date"
    )
    merged_df = sessions.merge_spans(existing_df.unionByName(spans))
    sessions_df = materialize(
        merged_df.selectExpr("*", "date(session_start) AS session_date")
    )
    index_df = sessions.adjacent_session_dates(sessions_df)
    index_partitions = end_index.partitions_of(index_df)
    writes = [
        partial(sessions_table.update, batch_id, visitors, partitions, sessions_df),
        partial(end_index.append_missing, index_df, index_df.columns, index_partitions),
    ]
    run_concurrently(spans.sparkSession, writes)
