"""Shared fixtures: a local Spark session, the sample tables under ``TEST_DATA_DIR``, and small edge-case tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from porchlight.session import changed_settings, start_session
from porchlight.sources.store import Store
from tests.helpers import SampleDataset
from tests.inbox import StreamInputDir
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # The tests run many short jobs, which finish before the optimising JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    return start_session("porchlight-tests", settings)


@pytest.fixture(scope="session")
def sample(spark):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return SampleDataset(
        spark,
        os.path.join(
            os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
        ),
    )


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return SampleDataset(
        spark,
        write_edge_case_tables(
            spark, tmp_path_factory.mktemp("odd"), int(os.environ.get("TEST_SEED", "0"))
        ),
    )


@pytest.fixture(params=["sample", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def started(request):
    """Yield futures for the module's selected ``(query, data)`` pairs, run concurrently to use the available cores."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if _uses_result_fixture(item, request.module)
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["query"], data): pool.submit(data.run, case["query"])
            for case in cases
            for data in [request.getfixturevalue(case["data"])]
        }
        pool.shutdown(cancel_futures=True)


def _uses_result_fixture(item, module) -> bool:
    return item.module is module and "result" in item.fixturenames


@pytest.fixture
def result(started, query, data):
    return started[query, data].result()


@pytest.fixture
def all_tables_large(spark):
    """Make Spark and the library treat every table as too large to broadcast."""
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def inbox(tmp_path):
    return StreamInputDir(tmp_path)


@pytest.fixture(scope="session")
def log(odd):
    return odd.database.sql("FROM access_log ORDER BY line_id").fetchall()
