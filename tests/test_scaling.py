"""Tests for query plan properties that matter at scale, such as pushdown, shuffles and skew."""

from __future__ import annotations

import re
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keelwatch import runtime
from keelwatch.config import DEFAULT_AS_OF as AS_OF
from keelwatch.config import ScoringConfig
from keelwatch.operators import (
    history,
    joins,
    quality,
    ranking,
    rosters,
    scoring,
    signals,
    usage,
)
from keelwatch.operators.timeframes import filter_trailing_window
from keelwatch.queries import billing, reports, scores
from keelwatch.sources import schemas
from keelwatch.sources.extracts import Extracts
from tests.support import (
    assert_same_rows,
    make_dataframe,
    simulate_cluster,
    physical_plan,
    settings,
)

# Adaptive query execution (AQE) skew join thresholds, scaled down for test-sized data.
SKEW_JOIN_SETTINGS = {
    "autoBroadcastJoinThreshold": -1,
    "shuffle.partitions": 32,
    "adaptive.advisoryPartitionSizeInBytes": "2k",
    "adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "adaptive.forceOptimizeSkewedJoin": False,
}


def make_skewed_df(spark, template_df, padding_column: str):
    """Build a DataFrame with the schema of `template_df` where a third of rows share one account_id."""
    value_exprs = {
        "account_id": "string(if(id % 3 = 0, 0, id))",
        padding_column: "md5(string(id))",
    }
    columns = [
        f"{dtype}({value_exprs.get(name, 'NULL')}) AS {name}"
        for name, dtype in template_df.dtypes
    ]
    return spark.range(30_000, numPartitions=8).selectExpr(*columns)


def executed_plan(df) -> str:
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


def test_scoring_pushes_down_event_time_filter_and_prunes_columns(spark, sample_data):
    with settings(spark, {"maxMetadataStringLength": 10_000}):
        plan = physical_plan(scores.account_health(spark, sample_data))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    (events_scan,) = [scan for scan in scans if "bronze_product_events" in scan]
    # Accounts and subscriptions are scanned a second time to find accounts with no subscription.
    assert len(scans) == 7
    assert "GreaterThanOrEqual(event_time,2025-05-02)" in events_scan
    columns = re.findall(r"(\w+):", events_scan.partition("ReadSchema:")[2])
    assert columns == ["event_time", "account_id", "feature_name", "session_minutes"]


def test_trailing_window_filter_is_pushed_down_for_timestamp_columns(spark, tmp_path):
    spark.sql("SELECT TIMESTAMP_NTZ '2025-06-01' AS seen").write.parquet(
        str(tmp_path / "t")
    )
    recent_df = filter_trailing_window(
        spark.read.parquet(str(tmp_path / "t")), "seen", AS_OF, 30
    )
    assert "GreaterThanOrEqual(seen,2025-05-02T00:00)" in physical_plan(recent_df)


@pytest.mark.parametrize("query", [reports.csm_call_list, billing.mrr_movements])
def test_top_n_per_key_is_limited_before_shuffle(spark, sample_data, query):
    assert re.search(
        "WindowGroupLimit .*Partial", physical_plan(query(spark, sample_data))
    )


def test_skewed_account_id_triggers_skew_handling_in_every_join(spark, sample_data):
    raw = Extracts(spark, sample_data).raw_tables()
    raw = raw._replace(accounts=make_skewed_df(spark, raw.accounts, "account_name"))
    with settings(spark, SKEW_JOIN_SETTINGS):
        plan = executed_plan(
            scoring.account_features(signals.derive_signals(raw, AS_OF))
        )
    assert plan.count("Join(skew=true)") == plan.count("Join") == 3


def test_skewed_subscriptions_use_skew_join(spark, sample_data):
    raw = Extracts(spark, sample_data).raw_tables()
    accounts_df = spark.range(0, 60, 5).selectExpr("string(id) AS account_id")
    subscriptions_df = make_skewed_df(spark, raw.subscriptions, "payment_status")
    with settings(spark, SKEW_JOIN_SETTINGS):
        signal_df = accounts_df.selectExpr("*", "1 AS n")
        joined_df = scoring.join_signals(accounts_df, subscriptions_df, [signal_df])
        assert re.search(r"Join\(skew=true\) .*Inner", executed_plan(joined_df))
    expected_df = accounts_df.join(subscriptions_df, "account_id", "left")
    assert_same_rows(
        joined_df.drop("n"), expected_df.select("account_id", *scoring.BILLING_COLUMNS)
    )


def test_aggregated_rosters_are_not_shuffled_or_broadcast(spark, sample_data):
    raw = Extracts(spark, sample_data).raw_tables()
    plan = executed_plan(rosters.account_rosters(raw.accounts, raw.users))
    assert "Broadcast" not in plan and plan.count("Exchange") == 2


def test_score_history_pushes_down_event_lookback_filter(spark, sample_data):
    with settings(spark, {"maxMetadataStringLength": 10_000}):
        plan = physical_plan(scores.score_change_drivers(spark, sample_data))
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "product_events" in line
    ]
    assert len(scans) == 2
    assert all("GreaterThanOrEqual(event_time,2025-04-25)" in scan for scan in scans)


@pytest.mark.parametrize(
    "config",
    [
        ScoringConfig(),
        ScoringConfig(stale_day_penalty=0.2),
        ScoringConfig(stale_day_penalty=0.05),
        ScoringConfig(default_login_recency_days=10),
    ],
)
def test_event_lookback_cutoff_does_not_change_scores_for_inactive_users(
    spark, empty_data, config
):
    last_active = {
        f"idle-{days}": AS_OF - timedelta(days=days)
        for days in (29, 31, 45, 56, 58, 120, 400)
    }
    id_rows = [{"account_id": name, "user_id": name} for name in last_active]
    last_user_events = [
        row | {"event_time": f"{last_active[row['user_id']]}T12:00:00"}
        for row in id_rows
    ]
    anonymous_event = {"user_id": None, "event_time": f"{AS_OF}T00:00:00"}
    recent_events = [
        row | anonymous_event | {"feature_name": name}
        for row in id_rows
        for name in "abcd"
    ]
    raw = Extracts(spark, empty_data).raw_tables()
    raw = raw._replace(
        accounts=make_dataframe(spark, schemas.ACCOUNTS, *id_rows),
        users=make_dataframe(spark, schemas.USERS, *id_rows),
        events=make_dataframe(spark, schemas.EVENTS, *last_user_events, *recent_events),
    )
    bounded_df = history.health_history(raw, [AS_OF], config)
    with mock.patch.object(history, "_oldest_useful_sighting", return_value=None):
        assert_same_rows(bounded_df, history.health_history(raw, [AS_OF], config))


@pytest.mark.parametrize(
    ("limit", "join"), [(10**8, "BroadcastHashJoin"), (100, "skew=true")]
)
def test_skewed_ticket_validation_uses_broadcast_or_skew_join(
    spark, sample_data, limit, join
):
    raw = Extracts(spark, sample_data).raw_tables()
    tickets_df = make_skewed_df(spark, raw.tickets, "ticket_id")
    with settings(spark, SKEW_JOIN_SETTINGS), mock.patch.object(
        joins, "_MAX_BROADCAST_BYTES", limit
    ):
        assert join in executed_plan(
            quality.validate_tickets(tickets_df, raw.accounts, AS_OF)
        )


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_join_keys_are_broadcast_only_below_size_threshold(spark, limit, join):
    with simulate_cluster(spark), mock.patch.object(
        joins, "_MAX_BROADCAST_BYTES", limit
    ):
        matched_df = joins.filter_by_keys(spark.range(100), spark.range(90, 110))
        assert join in physical_plan(matched_df)
        assert_same_rows(matched_df, spark.range(90, 100))


@pytest.mark.parametrize("per", [[], ["kind"]])
def test_distributed_running_total_matches_single_window(spark, per):
    df = spark.range(5000).selectExpr(
        "if(id % 3 = 0, NULL, id % 7) AS kind",
        "if(id = 9, NULL, hash(id)) AS key",
        "id % 5 AS weight",
    )
    window = Window.partitionBy(*per).orderBy(F.desc("key"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    with simulate_cluster(spark):
        assert_same_rows(
            ranking.with_preceding_sum(df, "total", [F.desc("key")], "weight", per),
            df.withColumn(
                "total", F.zeroifnull(F.sum("weight").over(preceding_window))
            ),
        )


def test_large_duplicate_group_is_indexed_across_partitions(spark):
    df = spark.range(100_003).selectExpr("if(id < 100001, NULL, id) AS key")
    with simulate_cluster(spark):
        indexed_df = ranking.with_duplicate_index(df, "copy").withColumn(
            "task", F.spark_partition_id()
        )
        duplicates = indexed_df.where("key IS NULL").toPandas()
    assert sorted(duplicates["copy"]) == list(range(100_001))
    assert duplicates.task.value_counts().max() < 50_000


def test_rolling_adoption_aggregates_deltas_once_and_uses_all_shuffle_partitions(spark):
    base_event = {"account_id": "a", "user_id": "u", "feature_name": "f"}
    events = [
        base_event | {"event_time": str(AS_OF - timedelta(days=age))}
        for age in (32, 32, 1)
    ]
    with settings(spark, {"shuffle.partitions": 5}):
        adoption_df = usage.rolling_adoption(
            make_dataframe(spark, schemas.EVENTS, *events), AS_OF, days=3
        )
        plan = executed_plan(adoption_df)
        assert adoption_df.rdd.getNumPartitions() == 5
    assert [row[2:] for row in sorted(adoption_df.collect())] == [
        (2, 1, 1),
        (1, 1, 1),
        (1, 1, 1),
    ]
    assert plan.count("HashAggregate") == 6


def test_cluster_never_falls_back_to_local_dir():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = "hdfs://scratch/"
    assert runtime.new_scratch_path(cluster_session).startswith(
        "hdfs://scratch/keelwatch-"
    )
    runtime.materialize(mock.Mock(sparkSession=cluster_session))
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://scratch"
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(cluster_session)
