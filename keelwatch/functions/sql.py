"""Helpers for building SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

LiteralValue = str | int | float | date | None


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, aliased by their keyword names."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def sql_literal(value: LiteralValue) -> str:
    """Format a value as a SQL literal. Strings are escaped and floats are typed as DOUBLE."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"{value}D" if isinstance(value, float) else str(value)


def sql_list(values: Iterable[LiteralValue]) -> str:
    """Format values as comma-separated SQL literals, e.g. for `IN (...)` or `array(...)`."""
    return ", ".join(map(sql_literal, values))


def any_of(conditions: Iterable[str]) -> str:
    """Combine `conditions` with OR. An empty input evaluates to false."""
    return f"({' OR '.join(conditions) or 'false'})"


def case_when(
    branches: Iterable[tuple[str, LiteralValue]], default: LiteralValue = None
) -> str:
    """Build a CASE expression from (condition, literal) pairs. Null conditions do not match."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {sql_literal(value)}" for condition, value in branches
    )
    return (
        f"CASE {when_clauses} ELSE {sql_literal(default)} END"
        if when_clauses
        else sql_literal(default)
    )


def map_lookup(
    key_expr: str,
    mapping: Mapping[LiteralValue, LiteralValue],
    default: LiteralValue = None,
) -> str:
    """Look up an expression in a small mapping. Null and unknown keys return `default`."""
    branches = (
        (f"{key_expr} = {sql_literal(key)}", value) for key, value in mapping.items()
    )
    return case_when(branches, default)
