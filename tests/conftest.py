"""Shared SparkSession and catalogue fixtures."""

import os
from pathlib import Path

import pytest

from ludomart.runtime.session import build_session, temporary_settings
from ludomart.sources.catalogue import Catalogue
from ludomart.sources.warehouse import Warehouse
from tests import catalogues


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return catalogues.write_edge_case_catalogue(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return catalogues.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium", "awkward", "empty"])
def any_catalogue(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def catalogue(spark, awkward) -> Catalogue:
    return Catalogue(spark, awkward)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Simulate large-table plans: no auto-broadcast or partition coalescing, low skew threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with temporary_settings(spark, settings):
        yield
