"""User retention by weekly sign-up cohort."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from keelwatch.functions.dates import try_parse_date, days_before
from keelwatch.functions.sql import sql_literal, aliased_exprs
from keelwatch.operators.timeframes import filter_date_range
from keelwatch.operators.usage import DAYS_PER_WEEK

COHORT_WEEKS = 17


def user_retention_cohorts(
    users: DataFrame, events: DataFrame, as_of: date, weeks: int = COHORT_WEEKS
) -> DataFrame:
    """Compute the percentage of each cohort active in its sign-up week and in each later week.

    Covers the last `weeks` complete weeks (Monday to Sunday) up to `as_of`. Events dated before a
    user's sign-up are ignored. Both tables are aggregated to one row per user before the join,
    with events reduced to the last active day of each week.
    """
    last_day = days_before(as_of, as_of.isoweekday() % DAYS_PER_WEEK)
    first_day = days_before(last_day, DAYS_PER_WEEK * weeks - 1)

    def week_index(date_col: str) -> str:
        return (
            f"int(datediff({date_col}, {sql_literal(first_day)}) div {DAYS_PER_WEEK})"
        )

    new_users = (
        users.groupBy("user_id")
        .agg(*aliased_exprs(signed_up=f"min({try_parse_date('created_at')})"))
        .filter(
            f"signed_up BETWEEN {sql_literal(first_day)} AND {sql_literal(last_day)}"
        )
    )
    last_active_exprs = ", ".join(
        f"max(day) FILTER (WHERE week = {week})" for week in range(weeks)
    )
    activity = (
        filter_date_range(events, "event_time", first_day, last_day)
        .selectExpr("user_id", "day", f"{week_index('day')} AS week")
        .groupBy("user_id")
        .agg(*aliased_exprs(last_active=f"array({last_active_exprs})"))
    )
    cohort_keys = aliased_exprs(
        cohort_week="trunc(signed_up, 'week')",
        week_number=f"week - {week_index('signed_up')}",
    )
    count_aggs = aliased_exprs(
        cohort_users="count(*)", active_users="count_if(last_active[week] >= signed_up)"
    )
    return (
        new_users.join(activity, "user_id", "left")
        .selectExpr(
            "*", f"explode(sequence({week_index('signed_up')}, {weeks - 1})) AS week"
        )
        .groupBy(*cohort_keys)
        .agg(*count_aggs)
        .selectExpr("*", "100 * active_users / cohort_users AS retention_pct")
    )
