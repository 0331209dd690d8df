"""Tests that Arrow batches sent to Python are bounded in bytes, regardless of text length."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelwatch.llm.frames import ARROW_BATCH_BYTES, limit_arrow_batches

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXTS, TEXT_BYTES = 400, 50_000


@pytest.fixture(autouse=True)
def no_limit_set(spark):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    yield
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


def get_batch_sizes(spark) -> list[list[int]]:
    """Return the batch row counts seen by `mapInArrow` and by a scalar Arrow UDF."""

    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    @F.arrow_udf("long")
    def batch_size_udf(column: pa.Array) -> pa.Array:
        return pa.array([len(column)] * len(column))

    text = F.rpad(F.col("id").cast("string"), TEXT_BYTES, "x").alias("text")
    docs = spark.range(TEXTS, numPartitions=1).select(text)
    size_dfs = docs.mapInArrow(count_batch_rows, "rows long"), docs.select(
        batch_size_udf("text")
    )
    return [[size for (size,) in df.collect()] for df in size_dfs]


def test_limits_batch_size_for_long_texts(spark):
    assert list(map(max, get_batch_sizes(spark))) == [TEXTS, TEXTS]
    limit_arrow_batches(spark)
    map_sizes, udf_sizes = get_batch_sizes(spark)
    assert sum(map_sizes) == len(udf_sizes) == TEXTS
    assert max(map_sizes + udf_sizes) <= ARROW_BATCH_BYTES // TEXT_BYTES + 1


def test_preserves_existing_session_limit(spark):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "8m")
    limit_arrow_batches(spark)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "8m"
