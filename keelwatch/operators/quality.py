"""Data quality checks that find source defects and measure their impact on published metrics.

Fact rows are aggregated per account before joining the account master, which keeps the joins
small and reduces a skewed account to a single row.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.config import (
    FINISHED_STATUSES,
    OPEN_STATUSES,
    SEVERITIES,
    SIGNAL_WINDOW_DAYS,
)
from keelwatch.functions.dates import try_parse_date, days_before
from keelwatch.functions.numbers import sum_or_zero
from keelwatch.functions.rules import CSAT_SCORE_EXPR
from keelwatch.functions.sql import (
    any_of,
    case_when,
    sql_list,
    sql_literal,
    aliased_exprs,
)
from keelwatch.operators.joins import (
    broadcast_if_small,
    skew_safe_join,
    full_outer_join_all,
    union_by_name,
)
from keelwatch.operators.signals import (
    RawTables,
    distinct_account_ids,
    user_activity,
    drop_null_account_ids,
)
from keelwatch.operators.timeframes import filter_trailing_window
from keelwatch.runtime import materialize, single_row

_DATE_COLUMNS = (
    "start_date",
    "renewal_date",
    "created_at",
    "last_login_at",
    "event_time",
)
_AMOUNT_COLUMNS = ("arr", "mrr", "session_minutes", "resolution_hours")
_CSAT_IN_RANGE = f"ifnull({CSAT_SCORE_EXPR} BETWEEN 1 AND 5, true)"

# Reasons for excluding a row from scoring, in evaluation order.
_EXCLUSION_RULES = {
    "no_date": "in_window IS NULL",
    "outside_window": "NOT in_window",
    "no_account": "account_id IS NULL",
    "unknown_account": "health_rows IS NULL",
}


def _true_condition_names(conditions: Mapping[str, str]) -> str:
    name_exprs = (
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"array_compact(array({', '.join(name_exprs)}))"


def data_quality_report(
    tables: Mapping[str, DataFrame],
    accounts: DataFrame,
    keyed_copies: tuple[str, ...] = (),
) -> DataFrame:
    """Count duplicates, conflicting keys, and invalid account ids, dates and numbers per table.

    A table's key is its first column. `keyed_copies` lists the tables whose source guarantees
    that rows with the same key are exact duplicates; for those, only the key is shuffled.
    """

    def with_table_name(name: str, df: DataFrame) -> DataFrame:
        return df.withColumn("table_name", F.lit(name))

    duplicate_counts = union_by_name(
        with_table_name(name, _count_duplicates(df, name in keyed_copies))
        for name, df in tables.items()
    )
    per_account = union_by_name(
        with_table_name(name, _count_invalid_values(df)) for name, df in tables.items()
    )
    agg_exprs = aliased_exprs(
        null_account_rows="sum(copies) FILTER (WHERE account_id IS NULL)",
        unknown_account_rows="sum(copies) FILTER (WHERE account_id IS NOT NULL AND known IS NULL)",
        bad_date_rows="sum(bad_dates)",
        bad_number_rows="sum(bad_numbers)",
    )
    known_ids = distinct_account_ids(accounts).withColumn("known", F.lit(True))
    invalid_counts = (
        per_account.join(known_ids, "account_id", "left")
        .groupBy("table_name")
        .agg(*agg_exprs)
    )
    return full_outer_join_all(
        [duplicate_counts, invalid_counts], ["table_name"]
    ).fillna(0)


def _count_duplicates(df: DataFrame, keyed_copies: bool) -> DataFrame:
    key = df.columns[0]
    if keyed_copies:
        per_key = df.groupBy(key).agg(*aliased_exprs(copies="count(*)", variants="1"))
    else:
        per_key = (
            df.groupBy(*df.columns)
            .count()
            .groupBy(key)
            .agg(*aliased_exprs(copies="sum(count)", variants="count(*)"))
        )
    return per_key.selectExpr(
        "sum(copies) AS row_count",
        "sum(copies - variants) AS repeated_rows",
        f"count_if({key} IS NOT NULL AND variants > 1) AS conflicting_keys",
    )


def _count_invalid_values(df: DataFrame) -> DataFrame:
    date_columns = [name for name in _DATE_COLUMNS if name in df.columns]
    bad_date_conditions = [
        f"({name} IS NOT NULL AND {try_parse_date(name)} IS NULL)"
        for name in date_columns
    ]
    bad_number_conditions = [
        f"{name} < 0" for name in _AMOUNT_COLUMNS if name in df.columns
    ]
    if "csat_score" in df.columns:
        bad_number_conditions.append(f"NOT {_CSAT_IN_RANGE}")
    agg_exprs = aliased_exprs(
        copies="count(*)",
        bad_dates=f"count_if({any_of(bad_date_conditions)})",
        bad_numbers=f"count_if({any_of(bad_number_conditions)})",
    )
    return df.groupBy("account_id").agg(*agg_exprs)


def missing_accounts(raw: RawTables) -> DataFrame:
    """Return accounts referenced by other tables but missing from the master, and so unscored."""
    sources = {
        "user": raw.users.select("account_id"),
        "event": raw.events.select("account_id"),
        "subscription": raw.subscriptions.select("account_id", "mrr"),
        "ticket": raw.tickets.select("account_id"),
    }
    references = union_by_name(
        df.withColumn("source", F.lit(name)) for name, df in sources.items()
    )
    count_exprs = {f"{name}_rows": f"count_if(source = '{name}')" for name in sources}
    return (
        drop_null_account_ids(references)
        .groupBy("account_id")
        .agg(*aliased_exprs(**count_exprs, unscored_mrr=sum_or_zero("mrr")))
        .join(distinct_account_ids(raw.accounts), "account_id", "left_anti")
    )


def validate_tickets(tickets: DataFrame, accounts: DataFrame, as_of: date) -> DataFrame:
    """Append `failed_rules`, the names of the constraints that each ticket row violates.

    Tickets are joined only to the account ids missing from the master. These are normally few
    enough to broadcast, which avoids shuffling the tickets.
    """
    referenced_ids = tickets.select("account_id").distinct()
    unknown_ids = materialize(
        referenced_ids.join(distinct_account_ids(accounts), "account_id", "left_anti")
    )
    rules = {
        "account": "unknown_account IS NULL",
        "date": f"{try_parse_date('created_at')} <= {sql_literal(as_of)}",
        "severity": f"severity IN ({sql_list(SEVERITIES)})",
        "status": f"status IN ({sql_list(OPEN_STATUSES + FINISHED_STATUSES)})",
        "hours": "zeroifnull(resolution_hours) >= 0",
        "csat": _CSAT_IN_RANGE,
    }
    failed_rules_expr = _true_condition_names(
        {name: f"({rule}) IS NOT TRUE" for name, rule in rules.items()}
    )
    unknown_flags = broadcast_if_small(unknown_ids).withColumn(
        "unknown_account", F.lit(True)
    )
    flagged_tickets = skew_safe_join(tickets, unknown_flags, ["account_id"])
    return flagged_tickets.selectExpr(
        *tickets.columns, f"{failed_rules_expr} AS failed_rules"
    )


def billing_reconciliation(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per account and type of mismatch between its master and billing records.

    Avoids a pairwise join: some pair of records differs if and only if one side's minimum is
    less than the other side's maximum.
    """

    def aggregate_min_max(df: DataFrame, alias: str, mrr_expr: str) -> DataFrame:
        value_exprs = {
            "plan": "plan_tier",
            "mrr": mrr_expr,
            "renewal": try_parse_date("renewal_date"),
        }
        min_max_exprs = {
            f"{agg_func}_{name}": f"{agg_func}({expr})"
            for name, expr in value_exprs.items()
            for agg_func in ("min", "max")
        }
        agg_exprs = aliased_exprs(records="count(*)", **min_max_exprs)
        return (
            drop_null_account_ids(df).groupBy("account_id").agg(*agg_exprs).alias(alias)
        )

    master = aggregate_min_max(
        accounts, "master", "bigint(bround(CAST(arr AS DECIMAL(19)) / 12))"
    )
    billed = aggregate_min_max(subscriptions, "billed", "mrr")
    issue_conditions = {
        "no_subscription": "billed.records IS NULL",
        "several_subscriptions": "billed.records > 1",
    }
    for name in ("plan", "mrr", "renewal"):
        issue_conditions[f"{name}_differs"] = (
            f"master.min_{name} < billed.max_{name} OR billed.min_{name} < master.max_{name}"
        )
    return master.join(billed, "account_id", "left").selectExpr(
        "account_id",
        f"explode({_true_condition_names(issue_conditions)}) AS issue",
        "zeroifnull(billed.records) AS subscriptions",
    )


def _join_fan_out(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute the number of health rows each account id fans out to, and the ARR they report."""
    agg_exprs = aliased_exprs(
        master_rows="count(*)",
        master_arr=sum_or_zero("arr"),
        single_arr="max(zeroifnull(arr))",
    )
    master = drop_null_account_ids(accounts).groupBy("account_id").agg(*agg_exprs)
    subscription_counts = subscriptions.groupBy("account_id").agg(
        F.count("*").alias("subscriptions")
    )
    return master.join(subscription_counts, "account_id", "left").selectExpr(
        "account_id",
        "master_rows",
        "zeroifnull(subscriptions) AS subscriptions",
        "master_rows * greatest(subscriptions, 1) AS health_rows",
        "master_arr * greatest(subscriptions, 1) AS reported_arr",
        "single_arr",
    )


def double_counted_arr(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the accounts whose ARR is reported more than once, with the excess amount."""
    return (
        _join_fan_out(accounts, subscriptions)
        .filter("health_rows > 1")
        .withColumn("excess_arr", F.expr("reported_arr - single_arr"))
    )


def signal_reconciliation(raw: RawTables, as_of: date) -> DataFrame:
    """Count event and ticket rows by outcome: scored, or the reason for exclusion.

    `published_count` is the total of the scored rows as reported in the health table, where an
    account's counts are repeated on each of its rows.
    """
    sources = {
        "events": (raw.events, "event_time"),
        "tickets": (raw.tickets, "created_at"),
    }
    window_start = sql_literal(days_before(as_of, SIGNAL_WINDOW_DAYS))
    source_rows = union_by_name(
        df.selectExpr(
            f"'{source}' AS source",
            "account_id",
            f"{try_parse_date(date_column)} >= {window_start} AS in_window",
        )
        for source, (df, date_column) in sources.items()
    )
    counts = source_rows.groupBy("source", "account_id", "in_window").count()
    outcome_expr = case_when(
        ((condition, reason) for reason, condition in _EXCLUSION_RULES.items()),
        "scored",
    )
    classified = skew_safe_join(
        counts, _join_fan_out(raw.accounts, raw.subscriptions), ["account_id"]
    ).selectExpr("source", f"{outcome_expr} AS fate", "count", "health_rows")
    all_combinations = (
        single_row(counts.sparkSession)
        .selectExpr(f"explode(array({sql_list(sources)})) AS source")
        .selectExpr(
            "source", f"explode(array({sql_list(_EXCLUSION_RULES)}, 'scored')) AS fate"
        )
    )
    agg_exprs = aliased_exprs(
        raw_rows=sum_or_zero("count"),
        published_count=sum_or_zero("count * health_rows", where="fate = 'scored'"),
    )
    return (
        union_by_name([classified, all_combinations])
        .groupBy("source", "fate")
        .agg(*agg_exprs)
    )


def login_activity_mismatch(
    users: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Return accounts with events but no logins, or vice versa; their activity signal is unreliable."""
    event_counts = (
        filter_trailing_window(events, "event_time", as_of, SIGNAL_WINDOW_DAYS)
        .groupBy("account_id")
        .agg(
            *aliased_exprs(
                events_30d="count(*)", event_users_30d="count(DISTINCT user_id)"
            )
        )
    )
    return (
        user_activity(drop_null_account_ids(users), as_of)
        .join(event_counts, "account_id", "left")
        .fillna(0)
        .filter("(active_users_30d > 0) != (events_30d > 0)")
        .selectExpr(
            "account_id",
            "if(events_30d > 0, 'events_without_logins', 'logins_without_events') AS mismatch",
            "active_users_30d",
            "events_30d",
            "event_users_30d",
        )
    )
