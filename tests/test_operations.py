"""Tests for warehouse operations: nightly loads, report serving, score retuning and table drops."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelwatch.cli import main
from keelwatch.config import DEFAULT_AS_OF as AS_OF
from keelwatch.config import ScoringConfig
from keelwatch.deployment import Deployment
from keelwatch.errors import MissingTableError
from keelwatch.operators import reports
from keelwatch.plans import layers, reporting
from keelwatch.queries import jobs, quality, scores
from keelwatch.queries import reports as report_queries
from keelwatch.sources import schemas
from keelwatch.sources.extracts import Extracts
from keelwatch.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    add_extract_file,
    assert_same_rows,
    list_data_files,
    run_reference_query,
    crash_on_write,
    write_extracts,
)


def event(event_id: str, minutes: int) -> dict:
    return {
        "event_id": event_id,
        "event_time": "2025-05-30T09:00:00",
        "account_id": "a",
        "session_minutes": minutes,
    }


def message(message_id: int, day: int, payload: dict | str) -> dict:
    serialized = payload if isinstance(payload, str) else json.dumps(payload)
    return {
        "message_id": message_id,
        "received_at": datetime(2025, 6, day, 23),
        "payload": serialized,
    }


def change(change_id: int, day: int, status: str) -> dict:
    metadata = {
        "change_id": change_id,
        "changed_at": datetime(2025, 6, day),
        "change_type": "update",
    }
    return metadata | {
        "subscription_id": "s",
        "account_id": "a",
        "payment_status": status,
    }


@pytest.fixture
def one_account(spark, warehouse, tmp_path) -> Deployment:
    """Return a deployment with one account and one event already loaded.

    The feed contains two new events, plus duplicates with different session minutes.
    """
    tables = {
        schemas.ACCOUNTS: [{"account_id": "a", "renewal_date": "2025-06-10"}],
        schemas.SUBSCRIPTIONS: [change(0, 1, "Current")],
        schemas.EVENTS: [event("landed", 10)],
        schemas.EVENT_FEED: [
            message(5, 2, event("first", 20)),
            message(6, 2, event("landed", 999)),
            message(1, 3, event("first", 999)),
            message(7, 3, "{"),
            message(9, 4, event("second", 999)),
            message(8, 4, event("second", 60)),
        ],
        schemas.SUBSCRIPTION_CHANGES: [
            change(2, 4, "Failed"),
            *[change(1, 3, "Overdue")] * 2,
        ],
    }
    deployment = Deployment(
        Extracts(spark, write_extracts(tmp_path, tables)), warehouse, AS_OF
    )
    deployment.nightly()
    return deployment


@pytest.fixture(scope="module")
def published(spark, sample_data) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    layers.nightly_refresh(sample_data, warehouse, AS_OF)
    return warehouse


def get_scored_event_count(deployment: Deployment) -> int:
    return deployment.warehouse.read(schemas.ACCOUNT_HEALTH).first().total_sessions_30d


def test_feed_events_are_scored_once_before_and_after_appearing_in_extract(one_account):
    one_account.feed()
    one_account.nightly()
    assert get_scored_event_count(one_account) == 3
    assert one_account.warehouse.read(schemas.EVENTS).count() == 1
    add_extract_file(
        Path(one_account.extracts.folder), schemas.EVENTS, [event("first", 20)]
    )
    one_account.nightly()
    assert get_scored_event_count(one_account) == 3


def test_nightly_snapshots_are_point_in_time_correct_across_restarts(one_account):
    deployment = replace(
        one_account, first_night=date(2025, 6, 2), as_of=date(2025, 6, 4)
    )
    warehouse = deployment.warehouse
    for write_number in (2, 7):
        with crash_on_write(write_number), pytest.raises(SimulatedCrash):
            deployment.nights()
    columns = [
        "days_to_renewal",
        "total_sessions_30d",
        "avg_session_minutes_30d",
        "payment_status",
    ]
    for _ in range(2):
        deployment.nights()
        snapshots_df = warehouse.read(schemas.HEALTH_SNAPSHOTS).orderBy("as_of_date")
        expected = [(8, 2, 15, "Current"), (7, 2, 15, "Overdue"), (6, 3, 30, "Failed")]
        assert snapshots_df.select(columns).collect() == expected
    assert (
        warehouse.read(schemas.ACCOUNT_HEALTH).select(columns).collect()
        == expected[-1:]
    )
    ingested_specs = (
        schemas.ACCEPTED_FEED_EVENTS,
        schemas.BILLING_CHANGES,
        schemas.FEED_QUARANTINE,
    )
    assert [warehouse.read(spec).count() for spec in ingested_specs] == [2, 2, 1]
    one_account.nightly()
    assert get_scored_event_count(one_account) == 3


def test_nightly_snapshot_matches_full_refresh_from_updated_extracts(
    spark, sample_data, tmp_path
):
    run_date = date(2025, 6, 2)
    extracts = Extracts(spark, sample_data)
    cutoff_columns = {
        schemas.EVENT_FEED: "received_at",
        schemas.SUBSCRIPTION_CHANGES: "changed_at",
    }
    specs = (*schemas.RAW_TABLES, *cutoff_columns)
    tables = {spec: extracts.read(spec).toArrow().to_pylist() for spec in specs}
    for spec, column in cutoff_columns.items():
        tables[spec] = [row for row in tables[spec] if row[column].date() <= run_date]
    as_of_dir = write_extracts(tmp_path / "so_far", tables)
    verdicts = run_reference_query(as_of_dir, "ingest_event_feed").to_pylist()
    tables[schemas.EVENTS] += [row for row in verdicts if row["verdict"] == "accepted"]
    tables[schemas.SUBSCRIPTIONS] = run_reference_query(
        as_of_dir, "merge_subscription_changes"
    ).to_pylist()
    health_df = scores.account_health(
        spark, write_extracts(tmp_path / "merged", tables), run_date
    )
    snapshot_df = jobs.catch_up_refresh(spark, sample_data, nights=1)
    assert_same_rows(
        snapshot_df, health_df.select(F.lit(run_date).alias("as_of_date"), "*")
    )


def test_ad_hoc_report_filters_do_not_require_saved_view(
    spark, published, sample_data, tmp_path
):
    health_df = scores.account_health(spark, sample_data)
    filtered_df = health_df.where(
        "region IN ('EMEA', 'APAC') AND churn_risk_band = 'High'"
    )
    warehouse_args = [
        f"--warehouse={published.location}",
        f"--prefix={published.gold.removesuffix('gold')}",
    ]
    filter_args = ["--region=EMEA", "--region=APAC", "--band=High"]
    assert (
        main(
            [
                "report",
                "exec_kpis",
                *warehouse_args,
                *filter_args,
                f"--output={tmp_path}/kpis",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/kpis"), reports.exec_kpis(filtered_df)
    )

    account_name = filtered_df.where("account_name != ''").first().account_name
    name_filter = reporting.ReportFilter(account_name=account_name)
    detail_df = reporting.build_gold_report(published, "account_detail", name_filter)
    assert [row.account_name for row in detail_df.collect()] == [account_name]


def test_report_pack_names_missing_table_and_rejects_path_traversal(warehouse):
    with pytest.raises(MissingTableError, match="gold_account_health"):
        reporting.write_report_pack(warehouse, "all")
    with pytest.raises(ValueError, match="name"):
        reporting.write_report_pack(warehouse, "../gold")


def test_all_requested_reports_are_profiled_even_if_empty(spark, empty_data):
    profile = jobs.serve_gold_reports(spark, empty_data).toPandas()
    assert profile.groupby("request").report.nunique().to_dict() == {
        "company": 8,
        "selection": 8,
    }
    assert (profile.row_count == (profile.report == "exec_kpis")).all()


def test_retuning_returns_diff_of_old_and_new_call_lists(spark, sample_data, published):
    config = ScoringConfig(usage_pct=10, growth_pct=45, medium_below=55)
    old_calls, new_calls = (
        {
            (row.csm_name, row.account_id): (
                row.position,
                row.health_score,
                row.churn_risk_band,
            )
            for row in report_queries.csm_call_list(
                spark, sample_data, config=scoring_config
            ).collect()
        }
        for scoring_config in (ScoringConfig(), config)
    )
    silver_files = list_data_files(published.path(published.silver))
    changes = layers.publish_retuned_scores(published, config).collect()
    layers.build_gold(published)
    assert {
        row[:2]: row[3:6] for row in changes if row.list_change != "added"
    } == old_calls
    assert {
        row[:2]: row[6:9] for row in changes if row.list_change != "dropped"
    } == new_calls
    assert {row.list_change for row in changes} == {"added", "dropped", "kept"}
    assert list_data_files(published.path(published.silver)) == silver_files


def test_dropped_table_is_excluded_from_audit_until_rebuilt(spark, one_account):
    tables_to_drop = [("silver", schemas.USAGE_DAILY.name), ("gold", "_staging")]
    scratch_deployment = replace(one_account, warehouse=Warehouse.scratch(spark))
    scratch_deployment.nightly()
    for deployment, files_retained in (
        (one_account, True),
        (scratch_deployment, False),
    ):
        warehouse = deployment.warehouse
        table = warehouse.table(schemas.USAGE_DAILY)
        audit_rows = {
            row[:2]: row[2:]
            for row in layers.retire_tables(warehouse, tables_to_drop).collect()
        }
        assert audit_rows.pop(tables_to_drop[0]) == (1, None, "dropped")
        assert audit_rows.pop(tables_to_drop[1]) == (None, None, "absent")
        assert all(
            audit_row[1:] == (audit_row[0], "kept") for audit_row in audit_rows.values()
        )
        assert len(audit_rows) == 13
        assert not spark.catalog.tableExists(table.name)
        assert bool(list_data_files(table.folder.path)) == files_retained
    one_account.silver()
    assert (
        dict(one_account.warehouse.audit("silver").collect())[schemas.USAGE_DAILY.name]
        == 1
    )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_feed_lateness_has_exact_counts_and_percentiles_within_rank_error(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    stats_by_date = {
        row.received_date: row
        for row in quality.feed_lateness(spark, data_dir).collect()
    }
    for day, events in (
        run_reference_query(data_dir, "event_delays")
        .to_pandas()
        .groupby("received_date")
    ):
        row, delays, late_events = (
            stats_by_date.pop(day),
            np.sort(events.delay),
            events[events.late],
        )
        assert row[1:5] == (
            len(delays),
            sum(delays < 0),
            len(late_events),
            late_events.account_id.nunique(),
        )
        assert row.max_delay_seconds == delays[-1]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[5:8]):
            ranks = np.flatnonzero(delays == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(delays)).min() <= 0.001 * len(delays) + 1
            )
    assert not stats_by_date
