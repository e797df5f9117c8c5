"""Verify that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from streetledger.jobs.catalogue import JOBS
from streetledger.jobs.sql import list_sql_jobs, load_job_sql
from tests.compare import assert_matches_sql, get_physical_plan

# One job for each kind of spatial join, merge and stream.
FORCE_LARGE_PLAN_JOBS = [
    "answer_summary_requests",
    "api_incident_upsert",
    "archive_revision_diff",
    "geocode_requests",
    "hotspot_zones",
    "month_crimes_in_polygons",
    "nearest_postcode_per_point",
    "overlapping_scrape_runs",
    "postcode_category_counts",
    "postcode_points_upsert",
    "scheduled_archive_stream",
    "search_answer_drift",
    "stream_postcode_totals",
]


def pytest_generate_tests(metafunc):
    exhaustive = metafunc.config.getoption("--exhaustive", False)
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize("name", list_sql_jobs())
        metafunc.parametrize(
            "tables", ["sample", "awkward", *(["empty"] if exhaustive else [])]
        )
    else:
        metafunc.parametrize(
            "name", list_sql_jobs() if exhaustive else FORCE_LARGE_PLAN_JOBS
        )


def check(spark: SparkSession, name: str, folder: str) -> None:
    result_df = JOBS[name](spark, folder)
    assert_matches_sql(result_df, folder, load_job_sql(name))
    plan = get_physical_plan(result_df)
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert expensive_operator not in plan


@pytest.fixture(scope="module")
def outcomes(request, spark) -> dict[tuple[str, str], Future]:
    """Run the selected cases concurrently, since jobs this small leave most cores idle."""
    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    data_dirs = {
        dataset: request.getfixturevalue(f"{dataset}_dir")
        for _, dataset in selected_cases
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            case: pool.submit(check, spark, case[0], data_dirs[case[1]])
            for case in selected_cases
        }


def test_job_matches_reference_sql(outcomes, name, tables):
    outcomes[name, tables].result()


def test_large_input_plan_matches_reference_sql(spark, large_dir, name):
    check(spark, name, large_dir)
