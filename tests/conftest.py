"""Shared fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

pytest.register_assert_rewrite("tests.comparing", "tests.brute_force")

from larder.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session, deliberately non-UTC: no result may depend on its time zone."""
    session = build_session(
        "larder tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the session config for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def sample_tables(name: str) -> str:
    """Return the directory of the named sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small():
    """Return the path to the smallest sample of the platform's tables."""
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def sample():
    """Return the path to a sample large enough to assert on proportions of series or customers."""
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Write small synthetic tables with many edge-case rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("messy"), **made_up.make_messy_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write every table with no rows."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "messy"])
def source(request):
    """Parametrize a test over the ``sample`` and ``messy`` datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(spark, request):
    """Yield a result future for each (``job``, ``tables``) pair that the module's tests use.

    A job on small tables uses only one core, so several jobs run concurrently.
    """

    def submit_job(job, fixture_name):
        data_dir = request.getfixturevalue(fixture_name)
        return pool.submit(lambda: job(spark, data_dir).toArrow())

    cases = [
        (test.callspec.params["job"], test.callspec.params["tables"])
        for test in request.session.items
        if test.module is request.module and "runs" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: submit_job(*case) for case in cases}
    pool.shutdown(cancel_futures=True)
