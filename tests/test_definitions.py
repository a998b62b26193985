"""Test that every job with a SQL definition returns the same result as that definition."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, run_sql_definition
from tunelens.definitions import list_definitions
from tunelens.session import settings

JOBS = [
    pytest.param(
        getattr(importlib.import_module(f"tunelens.{package}.queries"), name), id=name
    )
    for package in ("plans", "reports", "ml", "streaming")
    for name in list_definitions(package)
]

# The sample exercises small-data execution paths; the edge-case rows exercise large-data paths.
SETTINGS_BY_ARCHIVE = {"tiny_dir": {}, "awkward_dir": CLUSTER_LIKE_CONF}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle."""

    def run_job(job, data_dir, conf):
        session = spark.newSession()
        with settings(session, conf):
            return job(session, data_dir).toArrow()

    def submit_job(job, archive):
        data_dir = request.getfixturevalue(archive)
        return (job, archive), pool.submit(
            run_job, job, data_dir, SETTINGS_BY_ARCHIVE[archive]
        )

    pool = ThreadPoolExecutor(4)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    yield dict(submit_job(**item.callspec.params) for item in selected_tests)
    pool.shutdown(cancel_futures=True)
    spark.catalog.clearCache()


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("archive", SETTINGS_BY_ARCHIVE)
def test_job_matches_sql_definition(request, results, job, archive):
    expected = run_sql_definition(request.getfixturevalue(archive), job.__name__)
    actual = results[job, archive].result()
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
