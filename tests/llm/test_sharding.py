"""Tests that shards are balanced, have contiguous slots and do not depend on input partitioning."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelwatch.llm import queries
from keelwatch.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    PYTHON_NODE_PATTERN,
    collect_and_check_passthrough,
    make_documents,
)
from tests.support import (
    assert_same_rows,
    simulate_cluster,
    physical_plan,
    capture_write_plans,
)


def shard_sizes(rows) -> Counter:
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    counts = Counter(row.shard for row in rows)
    sizes = Counter()
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected
    for row in rows:
        sizes[row.shard] += row.size
    return sizes


def test_shards_sample_documents_with_one_shuffle_and_no_python_udfs(
    spark, sample_data, sample_texts
):
    with capture_write_plans(spark) as plans:
        result = queries.balanced_shards(spark, sample_data)
    assert physical_plan(result).count("Exchange") == 1
    assert not re.search(PYTHON_NODE_PATTERN, "".join([*plans, physical_plan(result)]))
    rows = result.collect()
    encoded = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    sizes = shard_sizes(rows)
    assert list(sizes.values()) == pytest.approx([sizes.total() / 16] * 16, rel=0.05)


def test_skewed_duplicates_are_balanced_within_tolerance_and_sorted_across_tasks(spark):
    text_expr = "if(id % 3 = 0, repeat('hot', 9), concat(id div 3, repeat('.', int(id div 3 % 40))))"
    docs = spark.range(30_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    with simulate_cluster(spark):
        sharded_df = assign_shards(docs, 7, task_bytes=4096)
        rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    sizes = shard_sizes(rows)
    assert list(sizes.values()) == pytest.approx([sizes.total() / 7] * 7, rel=0.004)
    assert max(Counter(row.task for row in rows if "hot" in row.text).values()) < 2500
    assert (
        len({(row.text, row.shard) for row in rows})
        <= len({row.text for row in rows}) + 3
    )
    assert_same_rows(assign_shards(docs.repartition(3), 7, task_bytes=4096), sharded_df)


def test_writes_edge_case_rows_to_assigned_shards(spark, tmp_path):
    rows = [(1, None), (2, ""), (None, "é"), (3, "x" * 500_000), *[(4, "same")] * 3]
    sharded_df = assign_shards(
        make_documents(spark, rows).withColumn("slot", F.lit("old")), 16
    )
    sharded_rows = collect_and_check_passthrough(sharded_df)
    assert shard_sizes(sharded_rows).total() == 1 + 1 + 3 + 500_001 + 15
    assert {row.shard for row in sharded_rows} <= set(range(16))
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert shard_sizes(
        spark.read.parquet(str(tmp_path / "shards")).collect()
    ) == shard_sizes(sharded_rows)


def test_empty_input(spark):
    assert assign_shards(make_documents(spark, []), 4).collect() == []
