"""Tests that each job returns the same schema and rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.extracts import run_duckdb_query
from tests.helpers import (
    NO_BROADCAST,
    to_multiset,
    configured,
    get_expected_rows,
    get_physical_plan,
)
from tradelens.jobs import get_all_jobs
from tradelens.statements import get_job_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]

SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
    "BIGINT[]": "array<bigint>",
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def runs(request, spark, odd_dir):
    """Run the selected jobs concurrently, since a single job leaves most cores idle on such a small dataset."""

    def run_job(name):
        result = JOBS[name](spark.newSession(), odd_dir)
        return result.dtypes, to_multiset(result), get_physical_plan(result)

    tests = [item for item in request.session.items if "runs" in item.fixturenames]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(run_job, name)
            for name in (test.callspec.params["name"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(runs, odd_dir, name):
    expected_columns, expected_rows = run_duckdb_query(odd_dir, get_job_sql(JOBS[name]))
    actual_columns, actual_rows, plan = runs[name].result()
    assert expected_rows, "the extract should give every job something to return"
    assert actual_columns == [
        (column, SPARK_TYPES.get(dtype, dtype.lower()))
        for column, dtype in expected_columns
    ]
    assert actual_rows == to_multiset(expected_rows)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name",
    [
        "sold_by_item",
        "items_not_sold_in_states",
        "delivery_details",
        "top_item_per_city",
        "next_week_orders",
        "group_by_year_overall_pivot",
        "order_batch_rejection",
    ],
)
def test_job_matches_reference_sql_with_broadcast_disabled(spark, data_dir, name):
    source_dir = str(data_dir / "sf0.01")
    with configured(spark, NO_BROADCAST):
        assert to_multiset(JOBS[name](spark, source_dir)) == get_expected_rows(
            JOBS[name], source_dir
        )


@pytest.mark.parametrize(
    "name",
    [
        "order_lines_by_origin",
        "group_by_year_overall_pivot",
        "year_by_group_membership_pivot",
        "overall_pivot_as_json",
        "customer_retention_by_year",
        "country_dimension",
        "company_contact_clusters",
        "source_link_audit",
        "stock_fifo_allocation",
        "stream_current_cities",
    ],
)
def test_empty_extract(spark, extract_of, name):
    source_dir = extract_of().folder
    assert to_multiset(JOBS[name](spark, source_dir)) == get_expected_rows(
        JOBS[name], source_dir
    )
