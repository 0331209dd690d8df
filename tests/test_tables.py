"""Test table storage: partition-level updates and crash recovery."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from keelwatch.errors import MissingTableError, NamespaceConflictError
from keelwatch.sources.files import Location, ManagedFolder
from keelwatch.sources.schemas import TableSpec
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    make_dataframe,
    settings,
    crash_on_write,
)

COLUMNS = {"key": "string", "day": "date", "amount": "bigint"}
PARTITIONED_SPEC = TableSpec("daily", "silver", COLUMNS, partition_by="day")
BUCKETED_SPEC = TableSpec("keyed", "silver", COLUMNS, bucket_by="key")
FIRST, SECOND = "2025-06-01", "2025-06-02"


def make_rows(spark, *records):
    rows = [
        dict(zip(COLUMNS, (key, date.fromisoformat(day), amount)))
        for key, day, amount in records
    ]
    return make_dataframe(spark, PARTITIONED_SPEC, *rows)


def read_and_check_catalog(spark, table) -> list[tuple]:
    """Return the table's sorted rows after asserting that a catalog read gives the same rows."""
    stored_df = table.read()
    catalog_df = spark.table(table.name).select(*COLUMNS)
    assert sorted(stored_df.collect()) == sorted(catalog_df.collect())
    return sorted((key, str(day), amount) for key, day, amount in stored_df.collect())


def increment_amount(rows):
    return rows.withColumn("amount", F.col("amount") + 1)


@pytest.fixture
def table(spark, warehouse):
    initial_df = make_rows(spark, ("a", FIRST, 1), ("b", FIRST, 2), ("a", SECOND, 3))
    return warehouse.table(PARTITIONED_SPEC).open(initial_df)


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = list_data_files(table.folder.path)
    table.upsert(
        [FIRST], make_rows(spark, ("b", FIRST, 20), ("c", FIRST, 30)), ["key", "day"]
    )
    unchanged_rows = [("a", FIRST, 1), ("a", SECOND, 3)]
    assert read_and_check_catalog(spark, table) == [
        *unchanged_rows,
        ("b", FIRST, 20),
        ("c", FIRST, 30),
    ]
    retained_files = files_before & list_data_files(table.folder.path)
    assert {file.parent.name for file in retained_files} == {f"day={SECOND}"}


def test_replace_overwrites_all_partitions_even_in_dynamic_overwrite_mode(spark, table):
    with settings(spark, {"sources.partitionOverwriteMode": "dynamic"}):
        table.replace(make_rows(spark, ("z", SECOND, 9)))
    assert read_and_check_catalog(spark, table) == [("z", SECOND, 9)]


def test_emptied_partition_stays_empty_until_next_write(spark, warehouse, table):
    table.revise([FIRST, SECOND], lambda df: df.filter("amount = 3"))
    table.unregister()
    assert read_and_check_catalog(spark, warehouse.table(PARTITIONED_SPEC).open()) == [
        ("a", SECOND, 3)
    ]
    table.upsert([FIRST], make_rows(spark, ("c", FIRST, 5)), ["key", "day"])
    assert read_and_check_catalog(spark, table) == [("a", SECOND, 3), ("c", FIRST, 5)]


def test_interrupted_partition_rewrite_is_applied_exactly_once(spark, warehouse, table):
    with crash_on_write(1), pytest.raises(SimulatedCrash):
        table.revise([FIRST, SECOND], increment_amount)
    recovered_table = warehouse.table(PARTITIONED_SPEC).open().reopen()
    assert [
        amount for *_, amount in read_and_check_catalog(spark, recovered_table)
    ] == [2, 4, 3]
    recovered_table.revise([SECOND], increment_amount)
    assert [
        amount for *_, amount in read_and_check_catalog(spark, recovered_table)
    ] == [2, 5, 3]


def test_dropped_table_is_missing_and_reopens_empty(spark, warehouse, table):
    files_before = list_data_files(table.folder.path)
    table.drop()
    assert (
        not spark.catalog.tableExists(table.name)
        and list_data_files(table.folder.path) == files_before
    )
    with pytest.raises(MissingTableError, match="daily"):
        warehouse.read(PARTITIONED_SPEC)
    assert read_and_check_catalog(spark, warehouse.table(PARTITIONED_SPEC).open()) == []


def test_cleanup_only_removes_directories_created_by_current_run(spark, tmp_path):
    parent = Location(spark, str(tmp_path))
    with parent.temporary_folder() as temp_dir:
        (temp_dir / "note").write_text("scratch")
    assert parent.exists() and not temp_dir.exists()
    with pytest.raises(ValueError, match="not made by this run"):
        ManagedFolder(parent).remove(parent)


def test_change_log_appends_only_changes_and_recovers_from_partial_write(
    spark, warehouse
):
    change_log = warehouse.change_log(replace(PARTITIONED_SPEC, logged=True)).open()
    unchanged_rows = [("twice", FIRST, 0)] * 2
    change_log.match(
        make_rows(spark, *unchanged_rows, *((key, FIRST, 0) for key in "abcdefgh"))
    )
    keys_df = make_rows(spark, *((key, FIRST, 0) for key in "abcdefgh")).select("key")
    for batch_id in range(3):
        batch_df = make_rows(spark, *((key, FIRST, batch_id + 1) for key in "abcdef"))
        with crash_on_write(1), pytest.raises(SimulatedCrash):
            change_log.update(batch_id, keys_df, [FIRST], batch_df)
        change_log.update(batch_id, keys_df, [FIRST], batch_df)
    expected_df = batch_df.union(make_rows(spark, *unchanged_rows))
    change_log.match(expected_df)
    assert change_log.log.read().count() == 9 + 14 + 12 + 12

    change_log.compact()
    assert change_log.log.read().count() == 7 + 12
    assert {
        row.amount
        for row in change_log.rows(keys_df, [FIRST], before_batch=2).collect()
    } == {2}
    assert_same_rows(change_log.read(), expected_df)
    assert_same_rows(spark.table(change_log.view), expected_df)


def test_read_after_interrupted_replace_raises_missing_table_error(spark, table):
    with crash_on_write(1), pytest.raises(SimulatedCrash):
        table.replace(make_rows(spark, ("z", SECOND, 9)))
    with pytest.raises(MissingTableError, match="daily"):
        table.read()


def test_orphan_files_from_killed_append_are_never_committed(spark, table):
    task_output_path = (
        f"{table.folder.path}/_temporary/0/task_1_0001_m_000000/day={FIRST}"
    )
    make_rows(spark, ("new", FIRST, 4)).drop("day").write.parquet(task_output_path)
    table.append_missing(
        make_rows(spark, ("new", FIRST, 4), ("a", FIRST, 1)), ["key"], [FIRST]
    )
    assert [key for key, *_ in read_and_check_catalog(spark, table)] == [
        "a",
        "a",
        "b",
        "new",
    ]


def test_compaction_merges_small_files_and_preserves_rows(spark, table):
    for amount in range(4):
        table.append(make_rows(spark, ("more", FIRST, amount)), [FIRST])
    expected_rows = read_and_check_catalog(spark, table)
    already_compact_files = table.read([SECOND]).inputFiles()
    table.compact()
    assert read_and_check_catalog(spark, table) == expected_rows
    assert len(table.read([FIRST]).inputFiles()) == 1
    assert table.read([SECOND]).inputFiles() == already_compact_files


def test_existing_table_keeps_original_bucket_count(spark, warehouse):
    warehouse.table(BUCKETED_SPEC).open(
        make_rows(spark, *((key, FIRST, 1) for key in "abcdefgh"))
    )
    table = replace(warehouse, buckets=7).table(BUCKETED_SPEC).open()
    updates_df = make_rows(spark, *((key, FIRST, 2) for key in "abc"))
    table.upsert(table.partitions_of(updates_df), updates_df, ["key"])
    assert [amount for *_, amount in read_and_check_catalog(spark, table)] == [
        2,
        2,
        2,
        1,
        1,
        1,
        1,
        1,
    ]
    assert table.partitions() <= set("0123")


def test_two_locations_cannot_share_a_namespace(warehouse, tmp_path):
    warehouse.create_layers()
    warehouse.create_layers()
    assert warehouse.audit("gold").collect() == []
    with pytest.raises(NamespaceConflictError):
        replace(warehouse, location=str(tmp_path / "elsewhere")).create_layers()


def test_location_supports_spaces_and_quotes(spark, warehouse, tmp_path):
    table = (
        replace(warehouse, location=str(tmp_path / "Zoë's tables"))
        .table(PARTITIONED_SPEC)
        .open()
    )
    table.append(make_rows(spark, ("a", FIRST, 1)))
    assert read_and_check_catalog(spark, table) == [("a", FIRST, 1)]
