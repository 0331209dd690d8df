"""Session settings, shared scratch storage and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import unquote, urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One job or micro-batch exceeds the default of 100 entries, so the cache would get no hits.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "keelwatch") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the deployment sets master and sizing."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session, whose one machine is the whole cluster, may fall back on a temporary
    folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keelwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/keelwatch-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or urlparse(checkpoint_dir).path not in unquote(current_dir):
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def single_row(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def empty_frame(spark: SparkSession, ddl: str) -> DataFrame:
    """Return an empty DataFrame with the given schema that the optimizer can prune from joins."""
    return (
        single_row(spark)
        .selectExpr(f"inline(CAST(NULL AS array<struct<{ddl}>>))")
        .limit(0)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
