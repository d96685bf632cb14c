import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators import pairing, skew
from tallyhouse.sources.files import Location
from tallyhouse.sources.warehouse import Warehouse
from tests.support.odd_rows import generate_edge_case_tables
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with cross joins disabled and a DST time zone that must not affect results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark):
    return Warehouse.fresh(spark)


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture
def split_small_keys(monkeypatch):
    """Lower the hot-key thresholds so that small tables exercise the skew-handling code paths."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(pairing, "COPIES_PER_CHUNK", 2)


@pytest.fixture(scope="session")
def sample():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return Tables.write(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def tables(request):
    """Parametrize a test over sample data, edge-case data with hot-key splitting, and empty data."""
    if request.param == "odd":
        request.getfixturevalue("split_small_keys")
    return request.getfixturevalue(request.param)
