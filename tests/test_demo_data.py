"""Tests that generated demo tables are complete, deterministic and distributed as intended."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keelwatch.config import DEFAULT_AS_OF as AS_OF
from keelwatch.operators import quality, scoring, signals
from keelwatch.runtime import materialize
from keelwatch.sources import demo
from keelwatch.sources.extracts import Extracts
from keelwatch.sources.schemas import RAW_TABLES
from tests.support import assert_same_rows, simulate_cluster

NUM_ACCOUNTS = 400


@pytest.fixture(scope="module")
def raw(spark):
    return signals.RawTables(
        *map(materialize, demo.generate_tables(spark, NUM_ACCOUNTS, AS_OF))
    )


def value_proportions(df, column: str) -> dict:
    counts = dict(df.groupBy(column).count().collect())
    return {value: count / sum(counts.values()) for value, count in counts.items()}


def test_tables_match_schemas_and_pass_quality_checks(raw):
    tables = {spec.name: df for spec, df in zip(RAW_TABLES, raw)}
    for spec in RAW_TABLES:
        assert tables[spec.name].dtypes == list(spec.columns.items())
    report_rows = quality.data_quality_report(tables, raw.accounts).collect()
    report = {row.table_name: row[1:] for row in report_rows}
    assert all(not any(issue_counts) for _, *issue_counts in report.values())
    rows_per_account = [report[spec.name][0] / NUM_ACCOUNTS for spec in RAW_TABLES]
    assert rows_per_account == [1, 16, pytest.approx(90 * 33, rel=0.15), 1, 24]


def test_events_belong_to_account_users_and_fall_in_business_hours(raw):
    assert raw.events.join(raw.users, ["account_id", "user_id"], "left_anti").isEmpty()
    time_range = raw.events.agg(F.min("event_time"), F.max("event_time")).first()
    assert tuple(time_range) == ("2025-03-04T07:00:00", "2025-06-01T21:00:00")


def test_latent_risk_correlates_with_health_score(raw):
    health_df = scoring.account_health(signals.derive_signals(raw, AS_OF))
    risk_df = health_df.withColumn("risk", F.expr(demo.latent_risk()))
    assert risk_df.corr("risk", "health_score") < -0.4
    assert risk_df.corr("risk", "ticket_count_30d") > 0.4
    assert risk_df.filter("risk <= 0.4 AND payment_status != 'Current'").isEmpty()


def test_segments_and_plan_tiers_match_configured_distribution(spark):
    accounts_df = demo.generate_accounts(spark, 30_000, AS_OF)
    assert accounts_df.select("account_id").distinct().count() == 30_000
    assert value_proportions(accounts_df, "segment") == pytest.approx(
        {"Enterprise": 0.15, "Mid-Market": 0.30, "SMB": 0.35, "Startup": 0.20}, abs=0.01
    )
    assert value_proportions(
        accounts_df.filter("segment = 'SMB'"), "plan_tier"
    ) == pytest.approx({"Starter": 0.3, "Growth": 0.5, "Professional": 0.2}, abs=0.02)


def test_same_seed_generates_same_rows_regardless_of_partitioning(spark):
    baseline_tables = [df.toArrow() for df in demo.generate_tables(spark, 12, AS_OF)]
    with simulate_cluster(spark):
        for expected, actual in zip(
            baseline_tables, demo.generate_tables(spark, 12, AS_OF)
        ):
            assert_same_rows(actual, expected)
    assert (
        demo.generate_accounts(spark, 12, AS_OF, seed=1).toArrow() != baseline_tables[0]
    )


def test_generates_all_users_with_unique_ids_when_users_exceed_seats(spark):
    users_df = demo.generate_users(demo.generate_accounts(spark, 3, AS_OF), 5000, AS_OF)
    assert users_df.select("user_id").distinct().count() == users_df.count() == 5000


def test_synthetic_activity_is_consistent_with_dirty_accounts_table(
    spark, awkward_data
):
    source = Extracts(spark, awkward_data).raw_tables()
    generated = source._replace(
        users=demo.generate_users(source.accounts, source.users.count(), AS_OF),
        events=demo.generate_events(source.accounts, source.users, AS_OF, 7),
        subscriptions=demo.generate_subscriptions(source.accounts),
        tickets=demo.generate_tickets(source.accounts, source.tickets.count(), AS_OF),
    )
    assert quality.missing_accounts(generated).isEmpty()
    assert (generated.users.count(), generated.tickets.count()) == (
        source.users.count(),
        source.tickets.count(),
    )
    assert (
        generated.subscriptions.count()
        == signals.distinct_account_ids(source.accounts).count()
    )
    assert generated.events.join(
        source.users, ["account_id", "user_id"], "left_anti"
    ).isEmpty()
    assert generated.events.count() > 1000
