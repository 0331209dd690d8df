"""Tests that compare sketch-based estimates with exact counts and ranks."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from keelwatch.config import DEFAULT_AS_OF
from keelwatch.operators import estimates
from keelwatch.queries import usage
from keelwatch.queries.plain_sql import plain_sql
from keelwatch.sources.extracts import Extracts
from keelwatch.sources.schemas import EVENTS
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["larger_data", "awkward_data", "empty_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(actual_df, exact_table, num_exact_cols: int) -> None:
    """Assert that the first `num_exact_cols` columns are equal and the rest are within 3%."""

    def index_by_key(rows):
        return {
            tuple(row[:num_exact_cols]): tuple(row[num_exact_cols:]) for row in rows
        }

    actual = index_by_key(actual_df.collect())
    expected = index_by_key(zip(*exact_table.to_pydict().values()))
    assert actual.keys() == expected.keys()
    for key, counts in expected.items():
        assert actual[key] == pytest.approx(counts, rel=0.03), key


def test_approx_active_users_is_close_to_exact_counts(spark, folder):
    exact_sql = f"""
        WITH seen AS (
            SELECT day, user_id, count(*) AS events FROM ({plain_sql("dated_events")}) GROUP BY ALL
        )
        SELECT trend_date,
               sum(if(day = trend_date, events, 0))::BIGINT,
               count(DISTINCT user_id) FILTER (day = trend_date),
               count(DISTINCT user_id) FILTER (day >= trend_date - 6),
               count(DISTINCT user_id)
        FROM ({plain_sql("trend_dates")})
        LEFT JOIN seen ON day BETWEEN trend_date - 30 AND trend_date
        GROUP BY ALL"""
    assert_estimates_close(
        usage.approx_active_users(spark, folder), run_sql(folder, exact_sql), 2
    )


def test_approx_feature_reach_is_close_to_exact_counts(spark, folder):
    exact_sql = f"""
        SELECT feature_name, date_trunc('week', day)::DATE, count(*),
               count(DISTINCT account_id), count(DISTINCT user_id)
        FROM ({plain_sql("dated_events")})
        WHERE feature_name IS NOT NULL AND day IS NOT NULL
        GROUP BY ALL"""
    assert_estimates_close(
        usage.approx_feature_reach(spark, folder), run_sql(folder, exact_sql), 3
    )


def test_estimates_are_unaffected_by_duplicates_and_partitioning(spark, larger_data):
    events_df = Extracts(spark, larger_data).read(EVENTS)
    baseline, with_duplicates = (
        estimates.approx_active_users(df, DEFAULT_AS_OF, days=5).drop("events")
        for df in (events_df.coalesce(1), events_df.union(events_df).repartition(7))
    )
    assert_same_rows(baseline, with_duplicates)


def test_approx_resolution_percentiles_are_within_rank_tolerance(spark, folder):
    exact_sql = """
        SELECT severity, category, list(resolution_hours ORDER BY resolution_hours)
        FROM bronze_support_tickets
        WHERE status IN ('Resolved', 'Closed') AND resolution_hours >= 0
        GROUP BY ALL"""
    groups = {
        row[:2]: row[2] for row in zip(*run_sql(folder, exact_sql).to_pydict().values())
    }
    rows = usage.approx_resolution_percentiles(spark, folder).collect()
    assert {row[:2]: row.tickets for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in rows:
        hours = groups[row[:2]]
        tolerance = 0.001 * row.tickets + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(hours, estimate) + 1
            max_rank = bisect_right(hours, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.tickets
                <= max_rank + tolerance
            )
