"""Check that every job and report with a reference SQL statement returns exactly the same result as that statement."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from contractflow import statements
from contractflow.catalog import get_entry_points
from tests.compare import assert_matches_statement

JOBS_WITH_STATEMENTS = {
    name: job
    for name, job in get_entry_points().items()
    if statements.has_statement(name)
}
DATA_DIR_FIXTURES = ["small_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since sequential queries on tables this small leave most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        case["folder"]: request.getfixturevalue(case["folder"]) for case in cases
    }

    def run_job(name: str, folder: str):
        return JOBS_WITH_STATEMENTS[name](spark, data_dirs[folder]).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["folder"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_STATEMENTS)
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_result_matches_reference_sql(request, results, name, folder):
    result = results[name, folder].result()
    assert result.num_rows > 0 or folder != "awkward_dir"
    assert_matches_statement(name, result, request.getfixturevalue(folder))
