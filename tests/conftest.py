import os
from pathlib import Path

import pytest

from tests import odd_tables
from tests.support import write_tables
from tickerloom import runtime
from tickerloom.functions.batches import BATCH_BYTES_CONF_KEY
from tickerloom.plans.context import create_scratch_warehouse
from tickerloom.session import build_session

SPARK_CONF = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    # Use a zone far from UTC, with daylight saving, to expose session time zone dependencies.
    "spark.sql.session.timeZone": "Australia/Lord_Howe",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over generated tables, handwritten edge cases and empty tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def large_inputs(monkeypatch):
    """Force the large-input code path regardless of input size."""
    monkeypatch.setattr(runtime, "SPLIT_BYTES", -1)


@pytest.fixture
def default_batches(spark):
    """Reset the size limit for batches sent to Python workers to Spark's default."""
    spark.conf.unset(BATCH_BYTES_CONF_KEY)
    yield
    spark.conf.unset(BATCH_BYTES_CONF_KEY)


@pytest.fixture
def scratch(monkeypatch, tmp_path_factory) -> Path:
    """Redirect all intermediate results to a per-test shared directory."""
    shared_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(shared_dir))
    return shared_dir


@pytest.fixture
def warehouse(spark):
    return create_scratch_warehouse(spark)
