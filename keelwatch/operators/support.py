"""Support ticket backlog over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.config import OPEN_STATUSES, TREND_WINDOW_DAYS
from keelwatch.functions.dates import days_before
from keelwatch.functions.numbers import sum_or_zero
from keelwatch.functions.rules import IS_CRITICAL_TICKET
from keelwatch.functions.sql import sql_list, sql_literal, aliased_exprs
from keelwatch.operators.signals import drop_null_account_ids
from keelwatch.operators.timeframes import filter_date_range


def ticket_backlog(
    tickets: DataFrame, as_of: date, days: int = TREND_WINDOW_DAYS
) -> DataFrame:
    """Count unresolved tickets of any age per account at the end of each of the last `days` days.

    A row is unresolved while its status is open or until its resolution hours have elapsed. A
    ticket with duplicate rows counts once while any of them is unresolved: each row's interval is
    trimmed so it does not overlap the ticket's earlier rows. Identical intervals are then
    aggregated, so only distinct intervals, rather than individual tickets, are exploded by date.
    """
    start_date = days_before(as_of, days - 1)
    current_age = f"datediff({sql_literal(as_of)}, day)"
    last_open_age = f"""if(status IN ({sql_list(OPEN_STATUSES)}), {current_age},
                      least({current_age}, (greatest(resolution_hours, 1) - 1) div 24 - 1))"""
    # Emit critical rows twice: once for the overall count and once for the critical count.
    critical_flags = f"explode(if({IS_CRITICAL_TICKET}, array(false, true), array(false))) AS critical"
    preceding_window = (
        Window.partitionBy("account_id", "ticket_id", "critical")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_uncovered_date = F.date_add(F.max("last").over(preceding_window), 1)
    backlog_aggs = aliased_exprs(
        open_tickets=sum_or_zero("tickets", where="NOT critical"),
        critical_open_tickets=sum_or_zero("tickets", where="critical"),
        oldest_age_days="datediff(as_of_date, min(day))",
    )
    return (
        filter_date_range(drop_null_account_ids(tickets), "created_at", until=as_of)
        .selectExpr("*", f"date_add(day, int({last_open_age})) AS last")
        .filter(f"last >= greatest(day, {sql_literal(start_date)})")
        .selectExpr("account_id", "ticket_id", "day", "last", critical_flags)
        .groupBy("account_id", "ticket_id", "critical", "day")
        .agg(F.max("last").alias("last"))
        .withColumn("first", F.greatest("day", first_uncovered_date, F.lit(start_date)))
        .filter("first <= last")
        .groupBy("account_id", "critical", "first", "last")
        .agg(*aliased_exprs(tickets="count(*)", day="min(day)"))
        .withColumn("as_of_date", F.explode(F.sequence("first", "last")))
        .groupBy("account_id", "as_of_date")
        .agg(*backlog_aggs)
    )
