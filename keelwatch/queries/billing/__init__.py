"""Subscription and revenue queries based on the billing change log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelwatch.config import DEFAULT_AS_OF
from keelwatch.operators import billing
from keelwatch.plans import subscriptions
from keelwatch.queries.scores import account_health
from keelwatch.sources.extracts import Extracts
from keelwatch.sources.schemas import SUBSCRIPTION_CHANGES, SUBSCRIPTIONS
from keelwatch.sources.warehouse import Warehouse


def _read_snapshot_and_changes(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    extracts = Extracts(spark, folder)
    return extracts.read(SUBSCRIPTIONS), extracts.read(SUBSCRIPTION_CHANGES)


def merge_subscription_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change log into a stored copy of the snapshot and return current subscriptions."""
    return subscriptions.merge_changes(
        *_read_snapshot_and_changes(spark, folder), Warehouse.scratch(spark)
    )


def subscription_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every version of each subscription with its validity period (SCD Type 2)."""
    return subscriptions.store_history(
        *_read_snapshot_and_changes(spark, folder), Warehouse.scratch(spark)
    )


def mrr_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Break down monthly MRR changes into new, expansion, contraction and churn."""
    return billing.mrr_movements(*_read_snapshot_and_changes(spark, folder))


def revenue_retention(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute gross and net revenue retention since the snapshot, by starting risk band."""
    health = account_health(spark, folder, as_of)
    return billing.revenue_retention(health, *_read_snapshot_and_changes(spark, folder))


def payment_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return each overdue or failed payment period with its duration and recovery status."""
    return billing.build_payment_recovery(*_read_snapshot_and_changes(spark, folder))
