"""Every job whose result SQL can state returns exactly that, on a city full of odd rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbflow.plans.catalog import JOBS
from kerbflow.plans.sql import has_sql
from tests.support import assert_same_rows, run_reference_sql

JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """The selected jobs' results. Small jobs leave most cores idle, so several run at once."""
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_job_matches_its_statement.__name__
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda job: job(spark, odd_dir).toArrow(), JOBS[name])
        for name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_statement(name, results, odd_dir):
    expected = run_reference_sql(name, odd_dir)
    assert expected.num_rows
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize(
    "name", ["clean_trips", "clean_bike_routes", "observation_zones"]
)
def test_core_job_matches_on_a_whole_city(name, spark, city_dir):
    assert_same_rows(
        JOBS[name](spark, city_dir).toArrow(), run_reference_sql(name, city_dir)
    )
