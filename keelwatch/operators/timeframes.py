"""Date filters that support predicate pushdown, and per-account date spines."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from keelwatch.config import TREND_WINDOW_DAYS
from keelwatch.functions.dates import (
    date_range,
    try_parse_date,
    group_consecutive_days,
    days_before,
)
from keelwatch.functions.sql import any_of


def filter_date_range(
    df: DataFrame,
    column: str,
    since: date | None = None,
    until: date | None = None,
    alias: str = "day",
) -> DataFrame:
    """Keep rows where `column` is from `since` to `until` inclusive, and add its date as `alias`.

    The column may be a string, date or timestamp. ISO dates sort lexicographically, so the bounds
    are applied to the raw column, where Parquet statistics let the scan skip whole row groups.
    """
    return _filter_date_spans(df, column, [(since, until)], alias)


def filter_trailing_window(
    df: DataFrame, column: str, as_of: date, days: int, alias: str = "day"
) -> DataFrame:
    """Keep rows at most `days` days old: `days + 1` dates, plus anything dated after `as_of`."""
    return filter_date_range(df, column, since=days_before(as_of, days), alias=alias)


def filter_dates(
    df: DataFrame, column: str, dates: Iterable[date], alias: str = "day"
) -> DataFrame:
    """Like `filter_date_range`, for any set of dates; the scan can also skip gaps between them."""
    return _filter_date_spans(df, column, group_consecutive_days(dates), alias)


def _filter_date_spans(
    df: DataFrame,
    column: str,
    spans: Iterable[tuple[date | None, date | None]],
    alias: str,
) -> DataFrame:
    if isinstance(df.schema[column].dataType, StringType):
        date_expr, filter_expr = try_parse_date(column), column
    else:
        date_expr = filter_expr = f"date({column})"

    def build_span_predicate(start: date | None, end: date | None) -> str:
        lower = f"{filter_expr} >= '{start}'" if start else "true"
        upper = (
            f"{filter_expr} < '{end + timedelta(days=1)}'"
            if end and end < date.max
            else "true"
        )
        return f"({lower} AND {upper})"

    in_any_span = any_of(build_span_predicate(*span) for span in spans)
    return df.selectExpr("*", f"{date_expr} AS {alias}").filter(
        f"{in_any_span} AND {alias} IS NOT NULL"
    )


def account_calendar(
    accounts: DataFrame, as_of: date, days: int = TREND_WINDOW_DAYS
) -> DataFrame:
    """Explode each row into one row per `event_date` for the `days` dates ending at `as_of`."""
    dates = date_range(days_before(as_of, days - 1), as_of)
    return accounts.selectExpr("*", f"explode({dates}) AS event_date")
