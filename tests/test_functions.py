"""Tests for the shared SQL expressions, compared with plain Python on edge-case input."""

from __future__ import annotations

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest

from keelwatch.functions.dates import try_parse_date, try_parse_timestamp
from keelwatch.functions.draws import KeyedRandom
from keelwatch.functions.numbers import fixed_point_mean, round_half_away
from keelwatch.functions.sql import case_when, sql_literal, aliased_exprs


def evaluate(spark, *expressions):
    return tuple(spark.range(1).selectExpr(*expressions).first())


def generate_corrupted_timestamps(count: int = 20_000) -> list[str]:
    """Generate timestamp strings with up to three characters replaced, inserted or deleted."""
    rng = random.Random(1)
    timestamps = []
    for _ in range(count):
        chars = list(
            rng.choice(["2025-05-17T09:30:59", "2024-02-29T23:59:00", "1999-12-31"])
        )
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randrange(2)] = rng.choice(
                [*"01269-+:.TZ \t\né٣", ""]
            )
        timestamps.append("".join(chars))
    return [
        *timestamps,
        "0000-01-01T00:00:00",
        "0001-01-01T00:00:00",
        "9999-12-31T23:59:59",
    ]


def parse_strict(parser, pattern: str, text: str):
    try:
        return parser(text) if re.fullmatch(pattern, text, re.ASCII) else None
    except ValueError:
        return None


def test_date_and_timestamp_parsing_matches_strict_python_parsing(spark):
    df = spark.createDataFrame(pa.table({"text": generate_corrupted_timestamps()}))
    for text, day, timestamp in df.selectExpr(
        "text", try_parse_date("text"), try_parse_timestamp("text")
    ).collect():
        assert day == parse_strict(
            date.fromisoformat, r"\d{4}-\d\d-\d\d", text[:10]
        ), text
        assert timestamp == parse_strict(
            datetime.fromisoformat, r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d", text
        ), text


def test_try_parse_date_accepts_date_and_timestamp_types(spark):
    exprs = [
        try_parse_date("DATE '2025-03-09'"),
        try_parse_date("TIMESTAMP_NTZ '2025-03-09 23:59:59'"),
    ]
    assert evaluate(spark, *exprs) == (date(2025, 3, 9),) * 2


def test_sql_literal_round_trips_values(spark):
    values = (
        None,
        7,
        -0.1,
        1e-7,
        date(2025, 6, 1),
        "",
        "it's \\ \"odd\"\n— 😀 %s \\n '' --",
    )
    assert evaluate(spark, *map(sql_literal, values)) == values


def test_case_when_skips_null_conditions_and_accepts_empty_rules(spark):
    rules = [("boolean(NULL)", "unknown"), ("true", "first"), ("true", "second")]
    assert evaluate(spark, case_when(rules), case_when([], "none")) == ("first", "none")


def test_round_half_away_tolerates_floating_point_error(spark):
    assert 0.1 + 0.35 < 0.45
    exprs = [round_half_away("0.1D + 0.35D", 1), round_half_away("-0.1D - 0.35D", 1)]
    assert evaluate(spark, *exprs) == (0.5, -0.5)


@pytest.mark.parametrize("rounding", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_fixed_point_mean_matches_decimal_arithmetic(spark, rounding):
    rng = random.Random(2)
    groups = [rng.choices(range(1001), k=rng.choice([2, 4, 6])) for _ in range(3000)]
    rows = [
        {"id": key, "x": tenths / 10}
        for key, group in enumerate(groups)
        for tenths in group
    ]
    mean_expr = fixed_point_mean("x", 1, half_even=rounding == ROUND_HALF_EVEN)
    means_df = (
        spark.createDataFrame(pa.Table.from_pylist(rows))
        .groupBy("id")
        .agg(*aliased_exprs(mean=mean_expr))
    )
    for key, actual in means_df.collect():
        exact_mean = Decimal(sum(groups[key])) / len(groups[key]) / 10
        assert actual == float(exact_mean.quantize(Decimal("0.1"), rounding))


def test_keyed_random_samples_match_distribution_moments(spark):
    rng = KeyedRandom(3, "id")
    expected_moments = {
        rng.between("a", -2, 4): (1, 3),
        rng.integer("b", 1, 6): (3.5, 35 / 12),
        rng.exponential("c", "1 + 2"): (3, 9),
        rng.normal("d", 4, 0.8): (4, 0.64),
        rng.beta("e", 1.5, 4): (1.5 / 5.5, 6 / (5.5**2 * 6.5)),
        rng.poisson("f", 3): (3, 3),
        rng.poisson("g", 120): (120, 120),
        f"int({rng.weighted('h', {'0': 3, '1': 1})})": (0.25, 0.1875),
    }
    sample = np.array(
        spark.range(40_000).selectExpr(*expected_moments).collect(), dtype=float
    )
    means, variances = zip(*expected_moments.values())
    assert sample.mean(axis=0) == pytest.approx(means, rel=0.03)
    assert sample.var(axis=0) == pytest.approx(variances, rel=0.05)
    assert np.corrcoef(sample.T) == pytest.approx(
        np.eye(len(expected_moments)), abs=0.02
    )
