"""Compare every job with its reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from roadledger.catalog import get_all_jobs, get_reference_sql
from tests.support.plain_sql import assert_matches_sql
from tests.support.session import LARGE_INPUT_CONF

JOBS = {name: job for name, job in get_all_jobs().items() if get_reference_sql(job)}

# Maps each dataset fixture name to the Spark config overrides used to run the jobs on it.
CASES = {
    "sample_dir": {},
    "odd_dir": {**LARGE_INPUT_CONF, "spark.sql.ansi.enabled": "false"},
    "empty_dir": {},
}


def check(
    spark: SparkSession, name: str, data_dir: str, values: dict[str, str]
) -> None:
    session = spark.newSession()
    for key, value in values.items():
        session.conf.set(key, value)
    assert_matches_sql(
        JOBS[name](session, data_dir), get_reference_sql(JOBS[name]), data_dir
    )


@pytest.fixture(scope="module", params=CASES)
def checks(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[str, Future]]:
    """Check the selected jobs concurrently, since single-threaded query planning dominates on small tables."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["checks"] == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(check, spark, name, data_dir, CASES[request.param])
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(checks, name):
    checks[name].result()
