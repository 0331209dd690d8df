"""Product usage over time: trends, inactive periods, usage drops and adoption.

Every window function here runs over rows already aggregated by day, so window partition size is
bounded by the date range rather than by account size. `daily_usage` is the output of
`keelwatch.operators.signals.usage_daily`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.config import SIGNAL_WINDOW_DAYS, TREND_WINDOW_DAYS
from keelwatch.functions.dates import days_before
from keelwatch.functions.numbers import sum_or_zero
from keelwatch.functions.rules import IS_CRITICAL_TICKET
from keelwatch.functions.sql import sql_literal, aliased_exprs
from keelwatch.operators.joins import skew_safe_join, union_by_name
from keelwatch.operators.signals import (
    distinct_account_ids,
    distinct_account_plans,
    drop_null_account_ids,
)
from keelwatch.operators.timeframes import (
    account_calendar,
    filter_date_range,
    filter_trailing_window,
)

DAYS_PER_WEEK = 7
BASELINE_WEEKS = 4
DROP_LOOKBACK_DAYS = DAYS_PER_WEEK * (BASELINE_WEEKS + 1)

_DAILY_MEASURES = ("daily_events", "daily_active_users", "daily_session_minutes")


def _filter_recent_days(daily_usage: DataFrame, as_of: date, days: int) -> DataFrame:
    in_range = F.col("event_date").between(days_before(as_of, days - 1), as_of)
    return drop_null_account_ids(daily_usage).filter(in_range)


def usage_trend(
    accounts: DataFrame,
    daily_usage: DataFrame,
    as_of: date,
    days: int = TREND_WINDOW_DAYS,
) -> DataFrame:
    """Build a zero-filled daily series per account, with a seven-day moving average of events.

    Each account's active days are collected into one small map and expanded over the date spine
    after the join, so rows for inactive days are never shuffled.
    """
    map_entry = F.struct("event_date", F.struct(*_DAILY_MEASURES))
    active_days = (
        _filter_recent_days(daily_usage, as_of, days)
        .groupBy("account_id")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("active_days"))
    )
    account_usage = distinct_account_ids(accounts).join(
        active_days, "account_id", "left"
    )
    window_7d = (
        Window.partitionBy("account_id")
        .orderBy("event_date")
        .rowsBetween(1 - DAYS_PER_WEEK, 0)
    )
    return (
        account_calendar(account_usage, as_of, days)
        .selectExpr(
            "account_id",
            "event_date",
            *(
                f"zeroifnull(active_days[event_date].{name}) AS {name}"
                for name in _DAILY_MEASURES
            ),
        )
        .withColumn("avg_events_7d", F.avg("daily_events").over(window_7d))
    )


def inactive_periods(
    daily_usage: DataFrame,
    as_of: date,
    days: int = TREND_WINDOW_DAYS,
    min_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Find periods of at least `min_days` consecutive inactive days that follow an active day."""
    next_active_date = F.lead("event_date").over(
        Window.partitionBy("account_id").orderBy("event_date")
    )
    return (
        _filter_recent_days(daily_usage, as_of, days)
        .select(
            "account_id",
            F.date_add("event_date", 1).alias("start_date"),
            F.coalesce(F.date_sub(next_active_date, 1), F.lit(as_of)).alias("end_date"),
        )
        .withColumn("dark_days", F.datediff("end_date", "start_date") + 1)
        .withColumn("ongoing", F.col("end_date") == as_of)
        .filter(F.col("dark_days") >= min_days)
    )


def usage_drop_alerts(
    daily_usage: DataFrame,
    as_of: date,
    min_baseline: int = 20,
    ratio_threshold: float = 0.5,
) -> DataFrame:
    """Find accounts whose last week fell below `ratio_threshold` of the prior four-week average."""
    in_last_week = f"event_date > {sql_literal(days_before(as_of, DAYS_PER_WEEK))}"
    agg_exprs = aliased_exprs(
        baseline_events=sum_or_zero("daily_events", where=f"NOT {in_last_week}"),
        recent_events=sum_or_zero("daily_events", where=in_last_week),
    )
    usage_ratio = f"try_divide({BASELINE_WEEKS} * recent_events, baseline_events)"
    return (
        _filter_recent_days(daily_usage, as_of, DROP_LOOKBACK_DAYS)
        .groupBy("account_id")
        .agg(*agg_exprs)
        .filter(
            f"baseline_events >= {min_baseline} AND {usage_ratio} < {ratio_threshold}"
        )
        .selectExpr("*", f"100 * (1 - {usage_ratio}) AS drop_pct")
    )


def usage_around_critical_tickets(
    tickets: DataFrame,
    daily_usage: DataFrame,
    as_of: date,
    days: int = TREND_WINDOW_DAYS,
) -> DataFrame:
    """Count events in the weeks before and after each day an account had a critical ticket.

    A ticket date is included only if both weeks fall within the last `days` days. Incidents are
    unioned with daily usage and aggregated over a window to avoid a range join.
    """
    date_bounds = days_before(as_of, days - DAYS_PER_WEEK), days_before(
        as_of, DAYS_PER_WEEK
    )
    incidents = (
        filter_date_range(
            drop_null_account_ids(tickets).filter(IS_CRITICAL_TICKET),
            "created_at",
            *date_bounds,
        )
        .groupBy("account_id", "day")
        .agg(F.count_distinct("ticket_id").alias("critical_tickets"))
    )
    usage_df = drop_null_account_ids(daily_usage).selectExpr(
        "account_id", "event_date AS day", "daily_events"
    )
    account_window = Window.partitionBy("account_id").orderBy("day_number")

    def sum_events_between(start_offset: int, end_offset: int) -> Column:
        return F.zeroifnull(
            F.sum("daily_events").over(
                account_window.rangeBetween(start_offset, end_offset)
            )
        )

    change_pct = F.expr(
        "try_divide(100 * (events_after - events_before), events_before)"
    )
    return (
        union_by_name([incidents, usage_df])
        .withColumn("day_number", F.unix_date("day"))
        .select(
            "account_id",
            F.col("day").alias("ticket_date"),
            "critical_tickets",
            sum_events_between(-DAYS_PER_WEEK, -1).alias("events_before"),
            sum_events_between(1, DAYS_PER_WEEK).alias("events_after"),
        )
        .filter("critical_tickets IS NOT NULL")
        .withColumn("change_pct", change_pct)
    )


def rolling_adoption(
    events: DataFrame,
    as_of: date,
    days: int = TREND_WINDOW_DAYS,
    window_days: int = SIGNAL_WINDOW_DAYS,
) -> DataFrame:
    """Compute exact rolling event, feature and user counts per account for the last `days` days.

    To avoid exploding each event into every window that contains it, each measure is expressed as
    dated deltas, and a running sum of the deltas gives its value. Deltas are aggregated by account
    and day once; the negative deltas for expiring events are derived only after that.
    """
    start_date = days_before(as_of, days - 1)
    events = filter_date_range(
        drop_null_account_ids(events),
        "event_time",
        days_before(start_date, window_days),
        as_of,
    )
    ttl_days = window_days + 1
    deltas = {
        "events_30d": events.selectExpr("account_id", "day AS step_date", "1 AS step"),
        "adopted_features_30d": _distinct_count_deltas(
            events, "feature_name", ttl_days
        ),
        "event_users_30d": _distinct_count_deltas(events, "user_id", ttl_days),
    }
    measure_cols = ", ".join(deltas)
    expiry_values = f"date_add(step_date, {ttl_days}), -events_30d, 0L, 0L"
    stack_expr = f"stack(2, step_date, {measure_cols}, {expiry_values}) AS (step_date, {measure_cols})"
    daily_deltas = (
        union_by_name(
            df.selectExpr("account_id", "step_date", f"step AS {measure}")
            for measure, df in deltas.items()
        )
        .filter(F.col("step_date") <= as_of)
        .groupBy("account_id", "step_date")
        .agg(
            *aliased_exprs(
                **{measure: f"zeroifnull(sum({measure}))" for measure in deltas}
            )
        )
        .selectExpr("account_id", stack_expr)
        .selectExpr(
            "account_id",
            f"greatest(step_date, {sql_literal(start_date)}) AS since",
            *deltas,
        )
        .filter(F.col("since") <= as_of)
    )
    # Deltas on the same date share a running sum, and only the last has a non-empty interval.
    account_window = Window.partitionBy("account_id").orderBy("since")
    until = F.coalesce(
        F.date_sub(F.lead("since").over(account_window), 1), F.lit(as_of)
    )
    return (
        _repartition_by_keys(daily_deltas, "account_id")
        .withColumns(
            {"until": until}
            | {name: F.sum(name).over(account_window) for name in deltas}
        )
        .filter("events_30d > 0 AND since <= until")
        .selectExpr(
            "account_id", "explode(sequence(since, until)) AS as_of_date", *deltas
        )
    )


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into exactly `spark.sql.shuffle.partitions` partitions.

    Without an explicit count, AQE would coalesce partitions by compressed size, which is a small
    fraction of these rows' in-memory size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _distinct_count_deltas(events: DataFrame, column: str, ttl_days: int) -> DataFrame:
    """Emit +1 when a value of `column` enters its account's rolling window and -1 when it expires.

    A value cannot expire between occurrences in the same block of `ttl_days` days, so only the
    first and last date of each block are needed.
    """
    block_window = Window.partitionBy("account_id", column).orderBy("block")
    entry_date = F.col("enters")
    expiry_date = F.col("leaves")
    intervals = (
        events.filter(f"{column} IS NOT NULL")
        .groupBy(
            "account_id",
            column,
            *aliased_exprs(block=f"floor(unix_date(day) / {ttl_days})"),
        )
        .agg(
            *aliased_exprs(enters="min(day)", leaves=f"date_add(max(day), {ttl_days})")
        )
    )
    return (
        _repartition_by_keys(intervals, "account_id", column)
        .select(
            "account_id",
            F.when(F.lag(expiry_date).over(block_window) >= entry_date, None)
            .otherwise(entry_date)
            .alias("up"),
            F.when(F.lead(entry_date).over(block_window) <= expiry_date, None)
            .otherwise(expiry_date)
            .alias("down"),
        )
        .selectExpr("account_id", "stack(2, up, 1, down, -1) AS (step_date, step)")
        .filter("step_date IS NOT NULL")
    )


def feature_adoption_by_plan(
    accounts: DataFrame, events: DataFrame, as_of: date, days: int = SIGNAL_WINDOW_DAYS
) -> DataFrame:
    """Compute the recent account adoption rate and distinct user count per plan and feature."""
    account_plans = distinct_account_plans(accounts)
    feature_users = (
        filter_trailing_window(drop_null_account_ids(events), "event_time", as_of, days)
        .filter("feature_name IS NOT NULL")
        .select("account_id", "feature_name", "user_id")
        .distinct()
    )
    adoption = (
        skew_safe_join(feature_users, account_plans, ["account_id"], "inner")
        .groupBy("plan_tier", "feature_name")
        .agg(
            F.count_distinct("account_id").alias("adopting_accounts"),
            F.count_distinct("user_id").alias("users"),
        )
    )
    plan_sizes = account_plans.groupBy("plan_tier").agg(
        F.count("*").alias("plan_accounts")
    )
    return skew_safe_join(adoption, plan_sizes, ["plan_tier"]).selectExpr(
        "plan_tier",
        "feature_name",
        "adopting_accounts",
        "plan_accounts",
        "100 * adopting_accounts / plan_accounts AS adoption_pct",
        "users",
    )
