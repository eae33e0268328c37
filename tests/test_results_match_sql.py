"""Tests that each job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tabcast.plans.deliveries import sql as deliveries_sql
from tabcast.plans.forecasting import sql as forecasting_sql
from tabcast.plans.passengers import sql as passengers_sql
from tabcast.plans.registry import all_jobs
from tabcast.plans.sales import sql as sales_sql
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    run_duckdb_sql,
    get_sample_data_dir,
    settings,
)

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (sales_sql, forecasting_sql, passengers_sql, deliveries_sql)
    for name in all_jobs()
    if hasattr(module, name.upper())
}


@pytest.fixture(
    scope="module", params=["sample", "awkward_without_broadcasts", "empty"]
)
def data_dir(request, spark, awkward_data, empty_data):
    if request.param == "awkward_without_broadcasts":
        with settings(spark, NO_BROADCAST_CONF):
            yield awkward_data
    else:
        yield (
            get_sample_data_dir("sf0.001") if request.param == "sample" else empty_data
        )


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Run the selected jobs concurrently, since each uses only about one core on tiny tables."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(lambda job: job(spark, data_dir).toArrow(), all_jobs()[name])
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(name, data_dir, running):
    assert_same_rows(
        running[name].result(), run_duckdb_sql(SQL_STATEMENTS[name], data_dir)
    )
