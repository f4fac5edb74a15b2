import os
from pathlib import Path

import pytest

from panelcast.limits import BROADCAST_BYTES, ROWS_PER_SHARD
from panelcast.session import build_session, using_settings
from tests import untidy

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Allow one retry per task, as needed after an executor is lost.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so that groups span multiple batches."""
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        yield


@pytest.fixture
def beyond_broadcast(spark):
    """Force small tables through the code path for tables too large to broadcast."""
    settings = {
        BROADCAST_BYTES.setting: 0,
        ROWS_PER_SHARD.setting: 25,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with using_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def untidy_dir(tiny_dir, tmp_path_factory):
    return untidy.write_tables(
        tiny_dir, tmp_path_factory.mktemp("untidy"), untidy.roughen
    )


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    return untidy.write_tables(
        tiny_dir, tmp_path_factory.mktemp("empty"), lambda name, rows: []
    )


@pytest.fixture
def run_on(spark, tiny_dir, tmp_path_factory):
    """Return a function that runs a predefined query on the given rows, with other tables empty."""

    def run(query, **tables):
        data_dir = tmp_path_factory.mktemp("tables")
        return query(
            spark,
            untidy.write_tables(
                tiny_dir, data_dir, lambda name, _: tables.get(name, [])
            ),
        )

    return run
