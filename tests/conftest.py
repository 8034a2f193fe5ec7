from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import hypothesis
import pytest
from pyspark import cloudpickle

import tests
from eventweir.plans.sampling import MIN_ROWS_SETTING
from eventweir.schemas import SCHEMAS
from eventweir.session import build_session
from eventweir.streaming.run import Run
from tests.feeds import Inbox
from tests.odd_feeds import make_edge_case_feeds, with_out_of_order_arrivals

pytest.register_assert_rewrite("tests.compare")

# Code defined in tests runs on Python workers, which cannot import the tests package.
cloudpickle.register_pickle_by_value(tests)

hypothesis.settings.register_profile(
    "repeatable", deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark():
    # A low row threshold makes small test inputs split the way a hot key does in production.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        MIN_ROWS_SETTING: "16",
    }
    # Retry a failed task once to mimic task retries on a cluster.
    with build_session("eventweir-tests", "local[*, 2]", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    inbox = Inbox(tmp_path_factory.mktemp("odd"))
    for feed, rows in with_out_of_order_arrivals(make_edge_case_feeds(seed=1)).items():
        inbox.deliver(feed, rows[::2])
        inbox.deliver(feed, rows[1::2])
    return inbox.path


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    inbox = Inbox(tmp_path_factory.mktemp("empty"))
    for feed in SCHEMAS:
        inbox.deliver(feed, [])
    return inbox.path


@pytest.fixture
def run(spark, tmp_path) -> Run:
    return Run(spark, str(tmp_path / "output"), str(tmp_path / "checkpoint"))


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    return Inbox(tmp_path / "inbox")


@pytest.fixture(scope="module")
def ahead(request, spark):
    """Precompute ``run_job(job)`` concurrently for a test's selected cases, as small jobs leave most cores idle."""
    pool, futures = ThreadPoolExecutor(5), {}

    def get_result(test_item, run_job):
        for item in request.session.items:
            if item.function is test_item.function and item not in futures:
                futures[item] = pool.submit(run_job, item.callspec.params["job"])
        return futures[test_item].result()

    yield get_result
    pool.shutdown(cancel_futures=True)
