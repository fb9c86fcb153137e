"""Test that each query with a SQL equivalent returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.results import assert_matches_sql, iter_queries_with_sql

QUERIES_WITH_SQL = {
    query.__name__: (query, sql) for query, sql in iter_queries_with_sql()
}
MAIN_JOBS = (
    "build_documents",
    "run_snapshot",
    "reconcile_target",
    "load_plan",
    "validation_report",
    "quarantine_and_build",
    "upsert_order_items",
    "documents_as_of",
    "customer_identity_groups",
)


@pytest.fixture(scope="module")
def check(spark, request):
    """Yield a function that asserts a query matches its SQL equivalent on a data folder.

    On small tables, Spark scheduling dominates the runtime. The first case of a test therefore
    submits all of its selected cases to a four-thread pool, and each waits only for its own result.
    """
    futures = {}

    def compare_with_sql(name, folder):
        query, sql = QUERIES_WITH_SQL[name]
        assert_matches_sql(query(spark, folder), folder, sql)

    def check_query(test_function, name, folder):
        cases = (
            case for case in request.session.items if case.function is test_function
        )
        for key in ((case.callspec.params["name"], folder) for case in cases):
            if key not in futures:
                futures[key] = pool.submit(compare_with_sql, *key)
        futures[name, folder].result()

    pool = ThreadPoolExecutor(4)
    yield check_query
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query(check, data_folder, name):
    check(test_query, name, data_folder)


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_main_job_on_generated_tables(check, generated, name):
    check(test_main_job_on_generated_tables, name, generated)
