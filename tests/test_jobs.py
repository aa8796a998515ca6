"""Test jobs on sample, edge-case and empty tables, comparing with reference SQL where available."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_same_rows, collect_rows, run_sql, write_tables
from turnout.plans import sql
from turnout.plans.listing import discover_jobs

REFERENCE_SQL_ALIASES = {
    "union_tag_sets": "city_day_tags",
    "flatten_events": "search_events",
    "flatten_attendees": "join_event_attendees",
    "top_attendees": "attendee_leaderboard",
}
JOBS_WITH_REFERENCE_SQL = [
    name
    for name in discover_jobs()
    if REFERENCE_SQL_ALIASES.get(name, name) in sql.names()
]
EXPECTED_ROWS_FOR_EMPTY_INPUT = {
    "report_unique_tags": [(0, "Unique tags: ")],
    "approx_city_tag_counts": [("all", None, None, 0)],
}


@pytest.fixture(scope="module")
def data_dirs(spark, sample_dir, odd_dir, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield futures for the selected jobs, run concurrently because planning dominates small jobs."""

    def run_job(name: str, dataset: str):
        return discover_jobs()[name](spark, data_dirs[dataset]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_job_matches_reference_sql(results, data_dirs, name, tables):
    columns, expected = run_sql(
        data_dirs[tables], sql.build_statement(REFERENCE_SQL_ALIASES.get(name, name))
    )
    result = results[name, tables].result()
    assert result.column_names == columns
    assert expected
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", discover_jobs())
@pytest.mark.parametrize("tables", ["empty"])
def test_job_accepts_empty_tables(results, name, tables):
    assert collect_rows(
        results[name, tables].result()
    ) == EXPECTED_ROWS_FOR_EMPTY_INPUT.get(name, [])
