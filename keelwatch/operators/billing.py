"""Billing change data capture (CDC): current subscriptions, version history and MRR movements.

All transformations operate on *states*: a subscription's values after a change, with that change's
timestamp and id. Snapshot states have neither and sort before every change. A delete produces a
tombstone marked `deleted`, so an older, late-arriving change cannot restore the subscription.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.functions.dates import time_bucket
from keelwatch.functions.numbers import sum_or_zero
from keelwatch.functions.rules import IS_BAD_PAYMENT, WORST_BAND_EXPR
from keelwatch.functions.sql import case_when, aliased_exprs
from keelwatch.operators.joins import skew_safe_join
from keelwatch.operators.ranking import first_per_key, with_preceding_sum
from keelwatch.runtime import materialize

SUBSCRIPTION_COLS = (
    "account_id",
    "plan_tier",
    "mrr",
    "contract_status",
    "renewal_date",
    "payment_status",
)

_SECONDS_PER_HOUR = 3600

# Monthly recurring revenue (MRR) of a state. Credits (negative amounts) and nulls count as zero.
_REVENUE_EXPR = "if(deleted OR contract_status = 'Churned', 0, greatest(mrr, 0))"


def snapshot_to_states(subscriptions: DataFrame) -> DataFrame:
    """Convert the billing snapshot to the state schema."""
    return subscriptions.selectExpr(
        "subscription_id",
        *SUBSCRIPTION_COLS,
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "CAST(NULL AS BIGINT) AS change_id",
        "false AS deleted",
    )


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert the change log to the state schema."""
    return changes.selectExpr(
        "subscription_id",
        *SUBSCRIPTION_COLS,
        "changed_at",
        "change_id",
        "change_type <=> 'delete' AS deleted",
    )


def get_latest_states(states: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest state per subscription, or per subscription and `group_cols` if given."""
    newest_first = [F.desc_nulls_last("changed_at"), F.desc_nulls_last("change_id")]
    return first_per_key(states, ["subscription_id", *group_cols], newest_first)


def get_live_subscriptions(latest_states: DataFrame) -> DataFrame:
    """Drop tombstones from the latest states and return the rest in the snapshot schema."""
    return latest_states.filter("NOT deleted").select(
        "subscription_id", *SUBSCRIPTION_COLS
    )


def get_subscriptions_as_of(
    subscriptions: DataFrame, changes: DataFrame, as_of: date
) -> DataFrame:
    """Apply all changes dated on or before `as_of` to the snapshot."""
    change_states = changes_to_states(
        changes.filter(F.col("changed_at").cast("date") <= as_of)
    )
    return get_live_subscriptions(
        get_latest_states(snapshot_to_states(subscriptions).unionByName(change_states))
    )


def payment_watchlist(latest_states: DataFrame) -> DataFrame:
    """Return the non-deleted subscriptions with an overdue or failed payment."""
    return latest_states.filter(f"NOT deleted AND {IS_BAD_PAYMENT}").selectExpr(
        "subscription_id",
        "account_id",
        "mrr",
        "payment_status",
        "changed_at AS last_changed_at",
    )


def subscription_history(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: each subscription version with its validity period."""
    versions = _build_validity_periods(
        _deduplicate_states(subscriptions, changes),
        f"struct({', '.join(SUBSCRIPTION_COLS)})",
    )
    return versions.select("subscription_id", "terms.*", "valid_from", "valid_to")


def build_payment_recovery(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each continuous period of overdue or failed payment, with its duration and outcome.

    The outcome is `open` (ongoing), `lost` (deleted or churned), `recovered` (paid) or otherwise
    `unclear`. A period already in progress in the snapshot has a null start.
    """
    states = materialize(_deduplicate_states(subscriptions, changes))
    unpaid_periods = _build_validity_periods(
        states, f"if({IS_BAD_PAYMENT}, true, NULL)"
    ).selectExpr("subscription_id", "valid_from AS started_at", "valid_to AS ended_at")
    outcome_expr = case_when(
        [
            ("deleted OR contract_status = 'Churned'", "lost"),
            ("payment_status = 'Current'", "recovered"),
        ],
        "unclear",
    )
    start_states = states.selectExpr(
        "subscription_id", "changed_at AS started_at", "account_id", "mrr"
    )
    end_states = states.selectExpr(
        "subscription_id", "changed_at AS ended_at", f"{outcome_expr} AS outcome"
    )
    enriched = skew_safe_join(
        unpaid_periods, start_states, ["subscription_id", "started_at"], "inner"
    ).join(end_states, ["subscription_id", "ended_at"], "left")
    numbered = with_preceding_sum(
        enriched, "earlier", ["started_at"], per=["subscription_id"]
    )
    return numbered.selectExpr(
        "subscription_id",
        "int(earlier + 1) AS spell",
        "account_id",
        "mrr",
        "started_at",
        "ended_at",
        "datediff(date(ended_at), date(started_at)) AS unpaid_days",
        "coalesce(outcome, 'open') AS outcome",
    )


def _deduplicate_states(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the snapshot and changes, keeping the latest state per subscription and timestamp."""
    states = snapshot_to_states(subscriptions).unionByName(changes_to_states(changes))
    return get_latest_states(states, "changed_at")


def _build_validity_periods(states: DataFrame, tracked_expr: str) -> DataFrame:
    """Return the periods in which a subscription exists and `tracked_expr` is constant and non-null.

    Each period depends on its adjacent rows, but windowing by subscription alone would send a hot
    key's entire log to one task. Periods are therefore merged within hourly buckets first. Only a
    bucket's first and last periods can cross its boundary, so a second pass merges just those.
    """
    intervals = states.selectExpr(
        "subscription_id",
        f"if(deleted, NULL, {tracked_expr}) AS terms",
        "changed_at AS valid_from",
        "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to",
        f"{time_bucket('changed_at', _SECONDS_PER_HOUR)} AS stretch",
    )
    hourly_versions = _merge_adjacent_versions(intervals)
    is_interior = F.expr("version > 1 AND valid_to IS NOT NULL")
    versions = _merge_adjacent_versions(
        hourly_versions.withColumn("stretch", F.when(is_interior, F.col("stretch")))
    )
    return versions.filter("terms IS NOT NULL")


def _merge_adjacent_versions(intervals: DataFrame) -> DataFrame:
    """Close each open interval at the start of the next, merging them if their `terms` are equal.

    Intervals are processed per subscription and `stretch` bucket.
    """
    bucket_window = Window.partitionBy("subscription_id", "stretch").orderBy(
        "valid_from"
    )
    previous_is_open = F.lag(F.col("valid_to").isNull(), 1, False).over(bucket_window)
    is_continuation = previous_is_open & F.lag("terms").over(bucket_window).eqNullSafe(
        F.col("terms")
    )
    valid_to = F.coalesce("valid_to", F.lead("valid_from").over(bucket_window))
    return (
        intervals.withColumns({"begins": ~is_continuation, "valid_to": valid_to})
        .withColumn("version", F.count_if("begins").over(bucket_window))
        .groupBy("subscription_id", "stretch", "version", "terms")
        .agg(
            F.expr("max(valid_from) FILTER (WHERE begins) AS valid_from"),
            F.expr("if(every(valid_to IS NOT NULL), max(valid_to), NULL) AS valid_to"),
        )
    )


def mrr_movements(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Break down each month's MRR change into new, expansion, contraction and lost MRR.

    Only subscriptions that changed in a month are compared. The opening and closing totals are
    the snapshot total plus a running sum of the monthly net changes.
    """
    states = snapshot_to_states(subscriptions).unionByName(changes_to_states(changes))
    month_end_states = get_latest_states(
        states.selectExpr(
            "subscription_id",
            "changed_at",
            "change_id",
            "trunc(date(changed_at), 'month') AS month_start",
            f"{_REVENUE_EXPR} AS closing",
        ),
        "month_start",
    )
    subscription_window = Window.partitionBy("subscription_id").orderBy("month_start")
    movement_aggs = {
        "new_mrr": sum_or_zero("closing", where="opening = 0"),
        "expansion_mrr": sum_or_zero(
            "greatest(closing - opening, 0)", where="opening > 0"
        ),
        "contraction_mrr": sum_or_zero(
            "greatest(opening - closing, 0)", where="closing > 0"
        ),
        "lost_mrr": sum_or_zero("opening", where="closing = 0"),
    }
    monthly_movements = (
        month_end_states.withColumn(
            "opening", F.lag("closing", 1, 0).over(subscription_window)
        )
        .groupBy("month_start")
        .agg(*aliased_exprs(net_change="sum(closing - opening)", **movement_aggs))
    )
    return (
        monthly_movements.withColumn(
            "closing_mrr", F.sum("net_change").over(Window.orderBy("month_start"))
        )
        .filter("month_start IS NOT NULL")
        .selectExpr(
            "month_start",
            "closing_mrr - net_change AS opening_mrr",
            *movement_aggs,
            "closing_mrr",
        )
    )


def revenue_retention(
    health: DataFrame, subscriptions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute revenue retention per risk band, from the snapshot to the end of the change log.

    Only accounts with revenue in the snapshot are included, each once under its worst band. Net
    retention includes expansion; gross retention caps each account at its opening MRR.
    """
    snapshot = snapshot_to_states(subscriptions)
    latest_states = get_latest_states(snapshot.unionByName(changes_to_states(changes)))
    amounts = snapshot.selectExpr(
        "account_id", f"{_REVENUE_EXPR} AS opening", "0L AS closing"
    ).union(
        latest_states.selectExpr(
            "account_id", "0L AS opening", f"{_REVENUE_EXPR} AS closing"
        )
    )
    band_aggs = aliased_exprs(
        accounts="count(*)",
        lost_accounts="count_if(closing = 0)",
        opening_mrr="sum(opening)",
        closing_mrr="sum(closing)",
        gross_retention_pct="100 * sum(least(opening, closing)) / sum(opening)",
        net_retention_pct="100 * sum(closing) / sum(opening)",
    )
    return (
        amounts.groupBy("account_id")
        .agg(*aliased_exprs(opening="sum(opening)", closing="sum(closing)"))
        .filter("opening > 0")
        .join(
            health.groupBy("account_id").agg(
                *aliased_exprs(churn_risk_band=WORST_BAND_EXPR)
            ),
            "account_id",
        )
        .groupBy("churn_risk_band")
        .agg(*band_aggs)
    )
