"""Change data capture (CDC) jobs for the billing system's change log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelwatch.operators import billing
from keelwatch.sources import schemas
from keelwatch.sources.tables import Partitions, Table
from keelwatch.sources.warehouse import Warehouse


def get_or_create_ledger(warehouse: Warehouse, snapshot: DataFrame) -> Table:
    """Return the table of latest subscription states, initializing it from `snapshot` if new."""
    return warehouse.table(schemas.SUBSCRIPTION_LEDGER).open(
        billing.snapshot_to_states(snapshot)
    )


def apply_changes(ledger: Table, changes: DataFrame) -> Partitions:
    """Insert, update and delete subscriptions, and return the affected buckets.

    Each stored row records the change that produced it, so changes can be applied out of order,
    in separate batches or more than once.
    """
    states = billing.changes_to_states(changes)
    affected_buckets = ledger.partitions_of(states)
    ledger.revise(
        affected_buckets,
        lambda existing_df: billing.get_latest_states(existing_df.unionByName(states)),
    )
    return affected_buckets


def merge_changes(
    snapshot: DataFrame, changes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Merge `changes` into the stored subscriptions, and return those that are not deleted."""
    ledger = get_or_create_ledger(warehouse, snapshot)
    apply_changes(ledger, changes)
    return billing.get_live_subscriptions(ledger.read())


def store_history(
    snapshot: DataFrame, changes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Rebuild the subscription history table from the snapshot and the full change log."""
    table = warehouse.table(schemas.SUBSCRIPTION_HISTORY)
    table.replace(billing.subscription_history(snapshot, changes))
    return table.read()
