"""End-to-end CLI tests, from synthetic extracts to published scores."""

from __future__ import annotations

import json

import pytest

from keelwatch.cli import main
from keelwatch.deployment import BATCH_JOBS
from keelwatch.sources import schemas
from tests.support import add_extract_file, assert_same_rows, run_reference_query


def options(warehouse, input_dir) -> list[str]:
    prefix = warehouse.gold.removesuffix("gold")
    location_args = [
        f"--input={input_dir}",
        f"--output={warehouse.location}",
        f"--prefix={prefix}",
    ]
    return [*location_args, "--as-of=2025-06-01"]


def test_scores_generated_extracts_with_config_file(warehouse, tmp_path):
    (tmp_path / "scoring.json").write_text(json.dumps({"high_below": 100}))
    assert main(["generate", "--output", str(tmp_path), "--accounts", "10"]) == 0
    scoring_args = ["--scoring", str(tmp_path / "scoring.json")]
    assert main(["run", "nightly", *options(warehouse, tmp_path), *scoring_args]) == 0
    kpis = warehouse.read(schemas.EXEC_KPIS).first()
    assert (kpis.total_accounts, kpis.pct_high_risk) == (10, 100)


def test_all_batch_jobs_share_one_warehouse(warehouse, awkward_data):
    for job in BATCH_JOBS:
        assert main(["run", job, *options(warehouse, awkward_data)]) == 0
    assert main(["stream", "payments", *options(warehouse, awkward_data)]) == 0
    history_df = warehouse.read(schemas.HEALTH_HISTORY)
    assert_same_rows(history_df, run_reference_query(awkward_data, "health_backfill"))
    watchlist_df = warehouse.read(schemas.PAYMENT_WATCHLIST)
    assert_same_rows(
        watchlist_df, run_reference_query(awkward_data, "payment_watchlist")
    )


def test_query_applies_scoring_config_or_fails_if_unsupported(
    spark, sample_data, tmp_path
):
    (tmp_path / "scoring.json").write_text(json.dumps({"high_below": 100}))
    common_args = [f"--input={sample_data}", f"--scoring={tmp_path}/scoring.json"]
    assert main(["query", "exec_kpis", *common_args, f"--output={tmp_path}/kpis"]) == 0
    assert spark.read.parquet(str(tmp_path / "kpis")).first().pct_high_risk == 100
    assert main(["query", "mrr_movements", *common_args]) == 1


@pytest.mark.parametrize(
    "command", ["run billing", "stream payments", "query mrr_movements"]
)
def test_missing_input_fails_and_logs_table_name(warehouse, tmp_path, caplog, command):
    add_extract_file(tmp_path, schemas.SUBSCRIPTIONS, [])
    path_args = [f"--input={tmp_path}", f"--output={warehouse.location}"]
    assert main([*command.split(), *path_args, "--as-of=2025-06-01"]) == 1
    assert "subscription_changes" in caplog.text


@pytest.mark.parametrize(
    "settings",
    [{"no_such_setting": 1}, {"usage_pct": "most"}, {"reasons": {"no_such_sign": "x"}}],
)
def test_rejects_invalid_scoring_config(warehouse, tmp_path, settings):
    (tmp_path / "scoring.json").write_text(json.dumps(settings))
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "gold",
                *options(warehouse, tmp_path),
                f"--scoring={tmp_path}/scoring.json",
            ]
        )
