"""Queries that run each batch job in a scratch warehouse and return its output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.config import DEFAULT_AS_OF, ScoringConfig
from keelwatch.operators import feed
from keelwatch.operators.joins import union_by_name
from keelwatch.operators.profile import column_profile
from keelwatch.operators.signals import usage_daily
from keelwatch.plans import catch_up, ingestion, layers, publishing
from keelwatch.plans.reporting import ReportFilter, write_report_pack
from keelwatch.queries.scores import account_health
from keelwatch.runtime import materialize, new_scratch_path
from keelwatch.sources.extracts import Extracts
from keelwatch.sources.schemas import (
    EVENT_FEED,
    EVENTS,
    SUBSCRIPTION_CHANGES,
    USAGE_DAILY,
)
from keelwatch.sources.warehouse import Warehouse

# Default arguments for the job runs below.
_REPORT_FILTERS = {
    "company": ReportFilter(account_name="Tessomar Trading"),
    "selection": ReportFilter(
        segments=("Enterprise", "Mid-Market"), risk_bands=("High",)
    ),
}
_BILLING_WEIGHTED_CONFIG = ScoringConfig(
    usage_pct=25,
    support_pct=20,
    growth_pct=45,
    relationship_pct=10,
    high_below=45,
    medium_below=70,
)
_OBSOLETE_TABLES = (
    ("silver", USAGE_DAILY.name),
    ("gold", "_gold_features"),
    ("gold", "_gold_scored"),
)


def _create_bronze_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    layers.land_bronze(Extracts(spark, folder).verified_raw_tables(), warehouse)
    return warehouse


def _create_silver_warehouse(
    spark: SparkSession, folder: str, as_of: date
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    layers.build_silver(Extracts(spark, folder).verified_raw_tables(), warehouse, as_of)
    return warehouse


def _create_refreshed_warehouse(
    spark: SparkSession, folder: str, as_of: date
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    layers.nightly_refresh(folder, warehouse, as_of)
    return warehouse


def land_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five extracts into bronze tables and profile their columns."""
    return column_profile(_create_bronze_warehouse(spark, folder).contents("bronze"))


def layer_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five extracts and list the bronze tables with their row counts."""
    return _create_bronze_warehouse(spark, folder).audit("bronze")


def build_silver(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the six silver tables from the bronze tables in `folder` and profile their columns."""
    return column_profile(
        _create_silver_warehouse(spark, folder, as_of).contents("silver")
    )


def build_gold(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the three gold tables from stored silver tables and profile their columns."""
    warehouse = _create_silver_warehouse(spark, folder, as_of)
    layers.build_gold(warehouse)
    return column_profile(warehouse.contents("gold"))


def nightly_refresh(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the full refresh from extracts to gold and return the published health table."""
    return layers.nightly_refresh(folder, Warehouse.scratch(spark), as_of)


def catch_up_refresh(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, nights: int = 7
) -> DataFrame:
    """Refresh at `as_of`, run the next `nights` nightly loads, and return each run's scores."""
    messages, changes = map(
        Extracts(spark, folder).verified, (EVENT_FEED, SUBSCRIPTION_CHANGES)
    )
    start_date = as_of + timedelta(days=1)
    end_date = as_of + timedelta(days=nights)
    return catch_up.catch_up(
        messages,
        changes,
        _create_refreshed_warehouse(spark, folder, as_of),
        start_date,
        end_date,
    )


def serve_gold_reports(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    requests: Mapping[str, ReportFilter] = _REPORT_FILTERS,
) -> DataFrame:
    """Write each request's daily reports using only gold tables, and profile their columns."""
    warehouse = _create_silver_warehouse(spark, folder, as_of)
    layers.build_gold(warehouse)
    profiles = (
        column_profile(write_report_pack(warehouse, name, report_filter))
        .withColumnRenamed("table_name", "report")
        .select(F.lit(name).alias("request"), "*")
        for name, report_filter in requests.items()
    )
    return union_by_name(profiles)


def publish_retuned_scores(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = _BILLING_WEIGHTED_CONFIG,
) -> DataFrame:
    """Republish gold with new weights and thresholds, and return the changes to each call list."""
    return layers.publish_retuned_scores(
        _create_refreshed_warehouse(spark, folder, as_of), config
    )


def retire_tables(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    tables: Sequence[tuple[str, str]] = _OBSOLETE_TABLES,
) -> DataFrame:
    """Drop the given tables from a refreshed warehouse and list all tables before and after."""
    return layers.retire_tables(
        _create_refreshed_warehouse(spark, folder, as_of), tables
    )


def ingest_event_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the event feed into the events table and return each message's ingestion status."""
    extracts = Extracts(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.table(EVENTS).replace(extracts.read(EVENTS))
    return ingestion.ingest_feed(extracts.read(EVENT_FEED), warehouse)


def incremental_usage_daily(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build daily usage at `as_of` and return it after a one-week incremental feed update."""
    extracts = Extracts(spark, folder)
    warehouse = Warehouse.scratch(spark)
    events = extracts.read(EVENTS)
    warehouse.table(USAGE_DAILY).replace(usage_daily(events, as_of))

    parsed = materialize(feed.parse_messages(extracts.read(EVENT_FEED)))
    accepted = materialize(feed.accepted_events(feed.classify_messages(parsed, events)))
    next_week = as_of + timedelta(weeks=1)
    ingestion.update_usage_daily(
        warehouse, events.unionByName(accepted), accepted, next_week
    )
    return warehouse.read(USAGE_DAILY)


def export_health_scores(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Export one JSON record per account and read the exported files back."""
    destination = new_scratch_path(spark)
    publishing.export_scores(account_health(spark, folder, as_of), destination, as_of)
    return publishing.read_export(spark, destination, as_of)
