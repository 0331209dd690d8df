"""Strict date and timestamp parsing, independent of the session time zone.

A cast validates the calendar date, but also accepts year 0 and short forms such as `2025-5-1`.
These are rejected with byte comparisons, including at the expected positions of the separators
and the last digit, which is much cheaper than a regex or a datetime formatter.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from keelwatch.functions.sql import sql_literal

_DATE_PATTERN = "____-__-__"
_TIMESTAMP_PATTERN = "____-__-__T__:__:__"


def days_before(day: date, days: int) -> date:
    """Return the date `days` days before `day`."""
    return day - timedelta(days=days)


def group_consecutive_days(days: Iterable[date]) -> list[tuple[date, date]]:
    """Group consecutive days into inclusive (start, end) ranges."""
    ranges: list[tuple[date, date]] = []
    for day in sorted(days):
        start_date = (
            ranges.pop()[0] if ranges and (day - ranges[-1][1]).days <= 1 else day
        )
        ranges.append((start_date, day))
    return ranges


def try_parse_date(expr: str) -> str:
    """Parse the first ten characters of `expr` as a yyyy-MM-dd date, or return null if invalid."""
    binary_expr = f"binary(string({expr}))"
    date_expr = (
        f"try_cast(string(substr({binary_expr}, 1, {len(_DATE_PATTERN)})) AS DATE)"
    )
    return (
        f"if({_matches_prefix_pattern(binary_expr, _DATE_PATTERN)}, {date_expr}, NULL)"
    )


def try_parse_timestamp(expr: str) -> str:
    """Parse `expr` as a TIMESTAMP_NTZ; null unless it is exactly a valid yyyy-MM-ddTHH:mm:ss."""
    binary_expr = f"binary({expr})"
    matches_format = f"length({binary_expr}) = {len(_TIMESTAMP_PATTERN)} AND {_matches_prefix_pattern(binary_expr, _TIMESTAMP_PATTERN)}"
    return f"if({matches_format}, try_cast({expr} AS TIMESTAMP_NTZ), NULL)"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width bucket for a TIMESTAMP_NTZ, counted from the epoch."""
    return f"floor(bigint({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00') / {bucket_seconds})"


def date_range(start_date: date, end_date: date) -> str:
    """Return an array of all dates from `start_date` to `end_date`, inclusive."""
    return f"sequence({sql_literal(start_date)}, {sql_literal(end_date)})"


def _matches_prefix_pattern(binary_expr: str, pattern: str) -> str:
    separator_checks = [
        f"substr({binary_expr}, {position}, 1) = binary('{char}')"
        for position, char in enumerate(pattern, start=1)
        if char != "_"
    ]
    last_byte = f"substr({binary_expr}, {len(pattern)}, 1)"
    ends_in_digit = f"{last_byte} >= binary('0') AND {last_byte} <= binary('9')"
    return " AND ".join(
        [f"{binary_expr} >= binary('0001')", *separator_checks, ends_in_digit]
    )
