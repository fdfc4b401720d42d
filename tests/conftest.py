from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from basketkin import build_session
from basketkin.plans.catalog import all_jobs
from tests.support import data_dir

# Query planning dominates runtime on the sample tables, so several jobs can share the session.
CONCURRENT_JOBS = 6


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="the folder under TEST_DATA_DIR to run on"
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder(pytestconfig):
    return data_dir(pytestconfig.getoption("scale"))


@pytest.fixture(scope="session")
def outputs(tmp_path_factory):
    """Return the output root. Each job that writes output uses a subfolder named after it."""
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="session")
def running_jobs(request, spark, folder, outputs):
    """Submit the jobs for all selected tests and yield their futures by job name."""

    def run_job(name: str):
        job = all_jobs()[name]
        has_output = "output" in inspect.signature(job).parameters
        return job(
            spark, folder, **({"output": str(outputs / name)} if has_output else {})
        ).toArrow()

    marks = (item.get_closest_marker("job") for item in request.session.items)
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    yield {mark.args[0]: pool.submit(run_job, mark.args[0]) for mark in marks if mark}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_jobs):
    """Return the result of the job named in the test's `job` marker, as an Arrow table."""
    return running_jobs.pop(request.node.get_closest_marker("job").args[0]).result()
