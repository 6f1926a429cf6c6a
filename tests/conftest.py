from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.support import get_sample_dir, session_config, write_raw_tables
from tillhouse import start_session
from tillhouse.plans.build import rebuild_model
from tillhouse.sources.raw import RawTableCatalog


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_raw_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def built_dir(spark, odd_dir, tmp_path_factory) -> str:
    """Build all twenty model tables from the edge-case data. Tests that modify them must use `model_copy`."""
    model_dir = str(tmp_path_factory.mktemp("model"))
    rebuild_model(
        spark, odd_dir, model_dir, RawTableCatalog(spark, odd_dir)["model_documents"]
    )
    return model_dir


@pytest.fixture
def model_copy(built_dir, tmp_path) -> Path:
    return shutil.copytree(built_dir, tmp_path / "model")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    with session_config(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
