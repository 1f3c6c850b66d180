from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rollbook import Database, Store, build_session, read_database
from rollbook.model import COLUMNS
from rollbook.plans.skew import HOT_ROWS_SETTING
from tests.awkward_school import build_edge_case_school
from tests.helpers import Tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark) -> SparkSession:
    """A session that simulates large data with a low hot-key threshold and shuffle joins, in a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "25")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> Tables:
    return build_edge_case_school()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return write_tables(awkward, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        {name: [] for name in COLUMNS}, tmp_path_factory.mktemp("empty")
    )


@pytest.fixture
def awkward_db(spark, awkward_dir) -> Database:
    return read_database(spark, awkward_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def awkward_store(store, awkward_dir) -> Store:
    return store.adopt(awkward_dir).store
