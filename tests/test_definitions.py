"""Check that every job with reference SQL returns exactly the same rows and schema as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from crosstally.catalog import JOBS
from tests.support import assert_same_rows, run_duckdb_query, get_reference_sql

JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.fixture(scope="module", params=["messy_data", "sample_data"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, folder) -> Iterator[dict[str, Future]]:
    """Run the selected jobs in a thread pool, because a single small job leaves most cores idle."""
    cases = (item for item in request.session.items if item.module is request.module)
    job_names = dict.fromkeys(case.callspec.params["name"] for case in cases)

    def run_job(name: str):
        return JOBS[name](spark, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(results, folder, name):
    expected = run_duckdb_query(get_reference_sql(JOBS[name]), folder)
    assert expected.num_rows, "the data should exercise the job"
    assert_same_rows(results[name].result(), expected)
