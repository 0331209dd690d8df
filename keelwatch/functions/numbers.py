"""Rounding and aggregation expressions that guard against floating-point error and nulls."""

from __future__ import annotations

# Decimal places to which a double of score magnitude stays accurate after a few operations.
_RELIABLE_DECIMALS = 12


def round_half_away(value: str, decimals: int) -> str:
    """Round half away from zero, even if floating-point error left the value just below a tie."""
    return f"round(round({value}, {_RELIABLE_DECIMALS}), {decimals})"


def fixed_point_mean(value: str, decimals: int, half_even: bool = False) -> str:
    """Return the mean of values with `decimals` decimal places, rounded to the same precision.

    The values are scaled to integers before summing, so row order and partitioning cannot change
    how a tie is rounded.
    """
    scale_factor = 10**decimals
    return f"{'bround' if half_even else 'round'}(avg(rint({value} * {scale_factor}))) / {scale_factor}"


def sum_or_zero(value: str, where: str = "true") -> str:
    """Sum `value` over matching rows, returning 0 instead of null if there are no values."""
    return f"zeroifnull(sum({value}) FILTER (WHERE {where}))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return `numerator / denominator`, or 0 if either is null or the denominator is 0."""
    return f"zeroifnull(try_divide({numerator}, {denominator}))"
