"""Fixtures shared by all tests."""

from __future__ import annotations

import uuid

import pytest

from keelwatch.runtime import session_builder
from keelwatch.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import get_data_folder, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local Spark session in a time zone with DST, to catch results that depend on the zone."""
    session = (
        session_builder("keelwatch-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Path to source extracts with about 500 accounts."""
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def larger_data() -> str:
    """Path to source extracts with about 5,000 accounts."""
    return get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Path to small source extracts full of edge-case values, ties and duplicates."""
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Path to source extracts with no rows."""
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """An empty warehouse with isolated namespaces."""
    prefix = f"test_{uuid.uuid4().hex[:8]}_"
    return Warehouse.prefixed(spark, str(tmp_path / "warehouse"), prefix, buckets=4)
