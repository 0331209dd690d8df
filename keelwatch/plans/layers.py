"""The nightly refresh: raw extracts to bronze, signals to silver, scores to gold.

Each step reads only the previous step's stored output and fully overwrites its own tables.
Rerunning the refresh after a failure at any point gives the same tables as an uninterrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.config import DEFAULT_SCORING, ScoringConfig
from keelwatch.functions.rules import CSAT_SCORE_EXPR
from keelwatch.functions.sql import case_when, sql_literal, aliased_exprs
from keelwatch.operators import quality, reports, scoring, signals
from keelwatch.operators.joins import full_outer_join_all, union_by_name
from keelwatch.runtime import materialize, single_row
from keelwatch.sources import schemas
from keelwatch.sources.extracts import Extracts
from keelwatch.sources.warehouse import LAYERS, Warehouse

log = logging.getLogger(__name__)


def nightly_refresh(
    input_folder: str,
    warehouse: Warehouse,
    as_of: date,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Rebuild all three layers from the extracts, and return the published health table."""
    land_bronze(
        Extracts(warehouse.spark, input_folder).verified_raw_tables(), warehouse
    )
    bronze = read_bronze_tables(warehouse)
    build_silver(bronze, warehouse, as_of)
    report_missing_accounts(bronze, warehouse)
    build_gold(warehouse, config)
    return warehouse.read(schemas.ACCOUNT_HEALTH)


def land_bronze(raw: signals.RawTables, warehouse: Warehouse) -> dict[str, int]:
    """Copy the five source tables to bronze, and return the layer's row counts.

    Data is copied unchanged, except that a NaN CSAT score becomes null. Get `raw` from
    `Extracts.verified_raw_tables` to fail before any write on a missing extract or schema drift.
    """
    warehouse.create_layers()
    raw = raw._replace(
        tickets=raw.tickets.withColumn("csat_score", F.expr(CSAT_SCORE_EXPR))
    )
    warehouse.replace(dict(zip(schemas.RAW_TABLES, raw)))
    return _layer_row_counts(warehouse, "bronze")


def read_landed_tables(warehouse: Warehouse) -> signals.RawTables:
    """Read the five stored source tables. Raises `MissingTableError` naming a missing one."""
    return signals.RawTables(*map(warehouse.read, schemas.RAW_TABLES))


def read_feed_only_events(warehouse: Warehouse) -> DataFrame:
    """Return the accepted feed events that are not in the stored events table."""
    events_table = warehouse.table(schemas.EVENTS)
    feed_events = warehouse.read(schemas.ACCEPTED_FEED_EVENTS)
    return (
        feed_events.limit(0)
        if feed_events.isEmpty()
        else materialize(events_table.missing(feed_events, ["event_id"]))
    )


def read_bronze_tables(warehouse: Warehouse) -> signals.RawTables:
    """Read the landed tables, adding any feed events not yet included in an extract."""
    landed = read_landed_tables(warehouse)
    if not warehouse.table(schemas.ACCEPTED_FEED_EVENTS).exists():
        return landed
    feed_only_events = read_feed_only_events(warehouse).drop("received_date")
    return landed._replace(events=landed.events.unionByName(feed_only_events))


def build_silver(
    bronze: signals.RawTables, warehouse: Warehouse, as_of: date
) -> dict[str, int]:
    """Rebuild the six signal tables from bronze, and return the layer's row counts."""
    tables = dict(zip(schemas.SIGNAL_TABLES, signals.derive_signals(bronze, as_of)))
    warehouse.replace(
        {schemas.USAGE_DAILY: signals.usage_daily(bronze.events, as_of), **tables}
    )
    return _layer_row_counts(warehouse, "silver")


def read_silver_tables(warehouse: Warehouse) -> signals.Signals:
    """Read the silver tables used for scoring. Raises `MissingTableError` naming a missing one."""
    return signals.Signals(*map(warehouse.read, schemas.SIGNAL_TABLES))


def report_missing_accounts(bronze: signals.RawTables, warehouse: Warehouse) -> int:
    """Write accounts that will not be scored to `reports/missing_accounts`; return their count."""
    path = warehouse.path("reports", "missing_accounts")
    missing_df = quality.missing_accounts(bronze)
    missing_df.write.parquet(path, mode="overwrite")
    if count := warehouse.spark.read.schema(missing_df.schema).parquet(path).count():
        log.warning(
            "%d accounts are missing from the account master; see %s", count, path
        )
    return count


def build_gold(
    warehouse: Warehouse, config: ScoringConfig = DEFAULT_SCORING
) -> dict[str, int]:
    """Score every account from silver, publish three tables, and return the layer's row counts.

    The two summaries are computed from the stored health table, so all three are consistent.
    """
    scored_df = scoring.account_health(read_silver_tables(warehouse), config)
    warehouse.table(schemas.ACCOUNT_HEALTH).replace(scored_df)
    health = warehouse.read(schemas.ACCOUNT_HEALTH)
    warehouse.replace(
        {
            schemas.EXEC_KPIS: reports.exec_kpis(health),
            schemas.RISK_SEGMENTS: reports.risk_segments(health),
        }
    )
    for band in reports.band_distribution(health).collect():
        log.info(
            "%s: %d accounts, ARR %s",
            band.churn_risk_band,
            band.accounts,
            band.total_arr,
        )
    return _layer_row_counts(warehouse, "gold")


def publish_retuned_scores(warehouse: Warehouse, config: ScoringConfig) -> DataFrame:
    """Rebuild gold from silver with a new scoring config, and return the call list changes."""
    old_call_list = materialize(
        reports.csm_call_list(warehouse.read(schemas.ACCOUNT_HEALTH))
    )
    build_gold(warehouse, config)
    new_call_list = reports.csm_call_list(warehouse.read(schemas.ACCOUNT_HEALTH))
    return reports.call_list_changes(old_call_list, new_call_list)


def retire_tables(warehouse: Warehouse, tables: Sequence[tuple[str, str]]) -> DataFrame:
    """Drop each (layer, name) table, and list all tables with their row counts before and after.

    The `outcome` column is `kept`, `dropped`, or `absent` for a requested table that did not exist.
    """

    def snapshot_row_counts(alias: str) -> DataFrame:
        audits = (
            warehouse.audit(layer).withColumn("layer", F.lit(layer)) for layer in LAYERS
        )
        return materialize(union_by_name(audits).withColumnRenamed("row_count", alias))

    audit_dfs = [snapshot_row_counts("rows_before")]
    for layer, name in tables:
        warehouse.drop(layer, name)
        key_exprs = aliased_exprs(
            layer=sql_literal(layer), table_name=sql_literal(name)
        )
        audit_dfs.append(single_row(warehouse.spark).select(*key_exprs))
    audit_dfs.append(snapshot_row_counts("rows_after"))
    outcome_cases = [
        ("rows_after IS NOT NULL", "kept"),
        ("rows_before IS NOT NULL", "dropped"),
    ]
    joined_df = full_outer_join_all(audit_dfs, ["layer", "table_name"])
    return joined_df.selectExpr("*", f"{case_when(outcome_cases, 'absent')} AS outcome")


def _layer_row_counts(warehouse: Warehouse, layer: str) -> dict[str, int]:
    counts = dict(warehouse.audit(layer).collect())
    for table_name, row_count in counts.items():
        log.info("%s: %d rows", table_name, row_count)
    return counts
