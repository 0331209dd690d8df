"""Tests for the batch jobs: output tables, input validation, idempotency and crash recovery."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from keelwatch.config import DEFAULT_AS_OF as AS_OF
from keelwatch.config import ScoringConfig
from keelwatch.deployment import Deployment
from keelwatch.errors import MissingTableError, SchemaDriftError
from keelwatch.plans import ingestion, layers, publishing, subscriptions
from keelwatch.queries import jobs
from keelwatch.queries.scores import account_health
from keelwatch.sources import schemas
from keelwatch.sources.extracts import Extracts
from tests.support import (
    SimulatedCrash,
    add_extract_file,
    make_arrow_table,
    assert_same_rows,
    list_data_files,
    run_reference_query,
    make_dataframe,
    run_sql,
    crash_on_write,
)

SILVER_QUERIES = {
    schemas.CLEAN_ACCOUNTS: "clean_accounts",
    schemas.SUBSCRIPTION_STATUS: "clean_subscriptions",
    schemas.USER_ACTIVITY: "user_activity",
    schemas.FEATURE_ADOPTION: "feature_adoption",
    schemas.SUPPORT_SUMMARY: "support_summary",
    schemas.USAGE_DAILY: "usage_daily",
}
GOLD_QUERIES = {
    schemas.ACCOUNT_HEALTH: "account_health",
    schemas.EXEC_KPIS: "exec_kpis",
    schemas.RISK_SEGMENTS: "risk_segments",
}
DASHBOARD_QUERIES = {
    schemas.DASHBOARD_FILTERS: "filter_options",
    schemas.DASHBOARD_KPIS: "view_kpis",
    schemas.DASHBOARD_SUMMARIES: "executive_summary",
    schemas.DASHBOARD_ACCOUNTS: "account_overview",
    schemas.DASHBOARD_DETAILS: "account_detail",
    schemas.DASHBOARD_SEGMENT_CHART: "segment_band_counts",
    schemas.DASHBOARD_PLAN_CHART: "plan_band_arr",
    schemas.DASHBOARD_SCORE_CHART: "filter_accounts",
}


@pytest.fixture
def extracts(spark, awkward_data):
    return Extracts(spark, awkward_data)


def expected_layer(data_dir: str, layer: str) -> dict[str, pa.Table]:
    if layer != "bronze":
        queries = SILVER_QUERIES if layer == "silver" else GOLD_QUERIES
        return {
            spec.name: run_reference_query(data_dir, name)
            for spec, name in queries.items()
        }
    projections = {
        schemas.TICKETS: "* REPLACE (nullif(csat_score, 'NaN') AS csat_score)"
    }
    return {
        spec.name: run_sql(
            data_dir, f"SELECT {projections.get(spec, '*')} FROM {spec.name}"
        )
        for spec in schemas.RAW_TABLES
    }


@pytest.mark.parametrize(
    ("damage", "error"),
    [
        (lambda valid: [], MissingTableError),
        (lambda valid: [valid.drop_columns("severity")], SchemaDriftError),
        (lambda valid: [valid.set_column(3, "severity", [[1]])], SchemaDriftError),
        (
            lambda valid: [valid, valid.set_column(3, "severity", [[1]])],
            SchemaDriftError,
        ),
        (lambda valid: [valid, valid.drop_columns("severity")], SchemaDriftError),
    ],
    ids=[
        "absent",
        "column missing",
        "retyped",
        "retyped in one file",
        "missing in one file",
    ],
)
def test_nothing_is_written_if_any_extract_is_invalid(
    spark, warehouse, tmp_path, damage, error
):
    for spec in schemas.RAW_TABLES[:-1]:
        add_extract_file(tmp_path, spec, [])
    tickets_dir = tmp_path / "bronze_support_tickets.parquet"
    for index, table in enumerate(damage(make_arrow_table(schemas.TICKETS, [{}]))):
        tickets_dir.mkdir(exist_ok=True)
        pq.write_table(table, tickets_dir / f"{index}.parquet")
    with pytest.raises(error, match="bronze_support_tickets"):
        layers.nightly_refresh(str(tmp_path), warehouse, AS_OF)
    assert not list_data_files(warehouse.location)
    with pytest.raises(error, match="bronze_support_tickets"):
        jobs.land_bronze(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("spec", "column"),
    [
        (schemas.USERS, "is_admin"),
        (schemas.TICKETS, "csat_score"),
        (schemas.SUBSCRIPTIONS, "mrr"),
        (schemas.SCORE_WEIGHTS, "usage_pct"),
        (schemas.RENEWAL_OUTCOMES, "decided_on"),
        (schemas.EVENT_FEED, "received_at"),
        (schemas.DASHBOARD_VIEWS, "plans"),
    ],
    ids=lambda value: getattr(value, "name", value),
)
def test_schema_validation_distinguishes_null_from_missing_columns(
    spark, tmp_path, spec, column
):
    extracts = Extracts(spark, str(tmp_path))
    for rows in ([{}], [{"is_admin": False}, {"is_admin": True}]):
        add_extract_file(tmp_path, spec, rows)
    assert extracts.verified(spec).count() == 3
    pq.write_table(
        make_arrow_table(spec, [{}]).drop_columns(column),
        f"{extracts.path(spec)}/9.parquet",
    )
    with pytest.raises(
        SchemaDriftError, match=f"{spec.name}: {column} is missing in .*/9.parquet"
    ):
        extracts.verified(spec)


def test_layer_build_error_names_missing_upstream_table(extracts, warehouse):
    with pytest.raises(MissingTableError, match="bronze_accounts"):
        Deployment(extracts, warehouse, AS_OF).silver()
    with pytest.raises(MissingTableError, match="silver_accounts"):
        layers.build_gold(warehouse)


def test_backfill_overwrites_only_requested_partitions(extracts, warehouse):
    raw = extracts.raw_tables()
    earlier_date = date(2025, 5, 25)
    publishing.backfill_history(raw, warehouse, [earlier_date, AS_OF])
    files_before = list_data_files(warehouse.location)

    publishing.backfill_history(raw, warehouse, [AS_OF], ScoringConfig(high_below=100))
    unchanged_files = files_before & list_data_files(warehouse.location)
    assert {file.parent.name for file in unchanged_files} == {
        f"as_of_date={earlier_date}"
    }
    lower_risk_df = warehouse.read(schemas.HEALTH_HISTORY).filter(
        "churn_risk_band != 'High'"
    )
    assert lower_risk_df.select("as_of_date").distinct().collect() == [(earlier_date,)]

    publishing.backfill_history(
        raw._replace(accounts=raw.accounts.limit(0)), warehouse, [AS_OF]
    )
    assert warehouse.table(schemas.HEALTH_HISTORY).partitions() == {str(earlier_date)}


def test_feed_job_ingests_exactly_once_across_crashes_and_reruns(extracts, warehouse):
    Deployment(extracts, warehouse, AS_OF).nightly()
    existing_event_files = list_data_files(warehouse.table(schemas.EVENTS).folder.path)
    deployment = Deployment(extracts, warehouse, date(2025, 6, 8))
    for write_number in (1, 2, 3):
        with crash_on_write(write_number), pytest.raises(SimulatedCrash):
            deployment.feed()
    deployment.feed()
    deployment.feed()

    verdicts = run_reference_query(extracts.folder, "ingest_event_feed")
    extracted = run_sql(extracts.folder, "FROM bronze_product_events")
    accepted = verdicts.filter(pc.field("verdict") == "accepted").select(
        extracted.column_names
    )
    assert_same_rows(
        warehouse.read(schemas.EVENTS), pa.concat_tables([extracted, accepted])
    )
    assert all(map(Path.exists, existing_event_files))

    rejected = verdicts.filter(pc.field("event_id").is_null()).select(
        ["message_id", "verdict"]
    )
    messages = run_sql(extracts.folder, "FROM event_feed")
    quarantined = messages.join(rejected, "message_id", join_type="inner")
    assert_same_rows(warehouse.read(schemas.FEED_QUARANTINE), quarantined)
    expected_usage = run_reference_query(extracts.folder, "incremental_usage_daily")
    assert_same_rows(warehouse.read(schemas.USAGE_DAILY), expected_usage)


def test_incremental_usage_update_rewrites_only_partitions_with_new_events(
    spark, extracts, warehouse
):
    layers.build_silver(extracts.raw_tables(), warehouse, AS_OF)
    files_before = list_data_files(warehouse.location)
    late_df = make_dataframe(
        spark, schemas.EVENTS, {"event_id": "late", "event_time": "2025-05-31T08:00:00"}
    )
    ingestion.update_usage_daily(
        warehouse, extracts.read(schemas.EVENTS).union(late_df), late_df, AS_OF
    )
    replaced_files = files_before - list_data_files(warehouse.location)
    assert {file.parent.name for file in replaced_files} == {"event_date=2025-05-31"}


def test_union_of_valid_and_quarantined_tickets_equals_input(extracts, warehouse):
    raw = extracts.raw_tables()
    for _ in range(2):
        ingestion.quarantine_tickets(raw.tickets, raw.accounts, warehouse, AS_OF)
    quarantined_df = warehouse.read(schemas.TICKET_QUARANTINE).drop("failed_rules")
    assert_same_rows(
        warehouse.read(schemas.VALID_TICKETS).union(quarantined_df), raw.tickets
    )


def test_change_log_handles_out_of_order_batches_and_replays(extracts, warehouse):
    snapshot_df, changes_df = map(
        extracts.read, (schemas.SUBSCRIPTIONS, schemas.SUBSCRIPTION_CHANGES)
    )
    subscriptions.merge_changes(
        snapshot_df, changes_df.filter("month(changed_at) = 9"), warehouse
    )
    with crash_on_write(1), pytest.raises(SimulatedCrash):
        subscriptions.merge_changes(
            snapshot_df, changes_df.filter("change_id % 2 = 0"), warehouse
        )
    merged_df = subscriptions.merge_changes(
        snapshot_df, changes_df.filter("month(changed_at) < 9"), warehouse
    )
    assert_same_rows(
        merged_df, run_reference_query(extracts.folder, "merge_subscription_changes")
    )

    subscriptions.store_history(snapshot_df, changes_df, warehouse)
    history_df = subscriptions.store_history(
        snapshot_df, changes_df.union(changes_df), warehouse
    )
    assert_same_rows(
        history_df, run_reference_query(extracts.folder, "subscription_history")
    )
    assert_same_rows(
        history_df.filter("valid_to IS NULL").select(merged_df.columns), merged_df
    )
