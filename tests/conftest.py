import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.comparison import assert_matches_statement
from wickline.session import build_session
from wickline.sources.store import MarketStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use the process's local time zone, so pin it to UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the snapshots sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def comparisons(request, spark, snapshot):
    """Map each query name to a future that checks it against its reference SQL on the module's ``snapshot``.

    Queries on small datasets leave most cores idle, so the selected tests' queries run concurrently.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = [
        item.callspec.params["name"]
        for item in selected_tests
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(assert_matches_statement, spark, name, snapshot)
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def store(spark, tmp_path):
    return MarketStore(spark, str(tmp_path / "store"), writable=True)
