"""Tests for crawling a fake paginated service with injected failures."""

from __future__ import annotations

import json
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from tests.helpers import collect_rows
from turnout.sources import pages
from turnout.sources.paged_service import RequestPolicy, fetch_all_pages

N_PAGES = {"": 1, "a": 1, "b": 3, "long": 7, "z": 2}
ALL_PAGES = sorted((key, n) for key, count in N_PAGES.items() for n in range(count))
PACING = RequestPolicy(callers=2, attempts=3, first_pause=0, pages_per_commit=4)


@pytest.fixture
def keys(frame):
    return frame([(key,) for key in [*N_PAGES, "a", "long", None]], "event_id string")


@pytest.fixture
def call_log(tmp_path):
    return tmp_path / "calls"


def service(call_log, inject_fault=lambda key, page_no, attempt: None):
    """Return a page fetcher that logs its calls. ``inject_fault`` may raise or override the body."""
    n_pages = N_PAGES

    def fetch_page(key, cursor):
        page_no = int(cursor or 0)
        call = json.dumps([key, page_no])
        with open(call_log, "a") as log:
            log.write(call + "\n")
        paging = {"next": str(page_no + 1)} if page_no + 1 < n_pages[key] else {}
        page = json.dumps({"data": [{"id": str(page_no)}], "paging": paging})
        return inject_fault(key, page_no, call_log.read_text().count(call)) or page

    return fetch_page


def read_call_counts(call_log) -> Counter:
    return Counter(
        tuple(json.loads(line)) for line in call_log.read_text().splitlines()
    )


def assert_each_page_landed_once(pages_df) -> None:
    summaries = sorted(collect_rows(pages.summarize_attendee_pages(pages_df)))
    assert summaries == [(key, n, 1, str(n), str(n)) for key, n in ALL_PAGES]
    assert pages_df.select("page_id").distinct().count() == len(ALL_PAGES)


def test_each_page_is_fetched_once_and_rerun_fetches_nothing(keys, folder, call_log):
    for _ in range(2):
        assert_each_page_landed_once(
            fetch_all_pages(keys, service(call_log), folder, PACING)
        )
        assert read_call_counts(call_log) == Counter(ALL_PAGES)
    fetch_all_pages(keys, service(call_log), folder, fetch_id=1)
    assert folder.read_table().select("page_id").distinct().count() == 2 * len(
        ALL_PAGES
    )


def test_retries_failed_requests_and_error_responses(keys, folder, call_log):
    def fail_twice(key, page_no, attempt):
        if attempt == 1:
            raise TimeoutError
        return '{"error": {"code": 429}}' if attempt == 2 else None

    assert_each_page_landed_once(
        fetch_all_pages(keys, service(call_log, fail_twice), folder, PACING)
    )


@pytest.mark.parametrize("answer", ["<html>", '{"data": [], "paging": {"next": "5"}}'])
def test_job_fails_after_exhausting_retries_and_resumes_on_restart(
    keys, folder, call_log, answer
):
    def inject_invalid_response(key, page_no, attempt):
        return answer if (key, page_no) == ("long", 5) else None

    with pytest.raises(Exception, match="3 calls for 'long' failed"):
        fetch_all_pages(
            keys, service(call_log, inject_invalid_response), folder, PACING
        )
    committed_pages = set(
        collect_rows(folder.read_table().select("event_id", "page_no"))
    )
    assert {("a", 0), ("long", 4)} <= committed_pages

    restart_log = call_log.with_name("calls after the restart")
    assert_each_page_landed_once(
        fetch_all_pages(keys, service(restart_log), folder, PACING)
    )
    assert set(read_call_counts(restart_log)) == set(ALL_PAGES) - committed_pages


@pytest.mark.parametrize("pages_per_commit", [2, 1000])
def test_cursor_cycle_fails_job(frame, folder, call_log, pages_per_commit):
    def inject_cursor_cycle(key, page_no, attempt):
        return '{"data": [], "paging": {"next": "1"}}' if page_no == 3 else None

    keys = frame([("long",)], "event_id string")
    policy = RequestPolicy(callers=1, first_pause=0, pages_per_commit=pages_per_commit)
    for _ in range(2):
        with pytest.raises(Exception, match="back to cursor '[123]'"):
            fetch_all_pages(
                keys, service(call_log, inject_cursor_cycle), folder, policy
            )
    assert folder.read_table().count() <= 6


def test_worker_memory_is_bounded_for_large_pages(frame, folder):
    n_pages = 123

    def fetch_page(key, cursor):
        """Return a large page whose record ID is the worker's peak traced memory in bytes."""
        page_no = int(cursor or 0)
        if page_no == 0:
            # Arrow imports pandas when it builds its first array; exclude that from the measurement.
            pa.array([key])
            tracemalloc.start()
        record = {
            "id": str(tracemalloc.get_traced_memory()[1]),
            "name": "🎷" + "x" * 200_000,
        }
        paging = {"next": str(page_no + 1)} if page_no + 1 < n_pages else {}
        if not paging:
            tracemalloc.stop()
        return json.dumps({"data": [record], "paging": paging}, ensure_ascii=False)

    pages_df = fetch_all_pages(
        frame([("long",)], "event_id string"), fetch_page, folder
    )
    summaries = pages.summarize_attendee_pages(pages_df).collect()
    assert sorted(page.page_no for page in summaries) == list(range(n_pages))
    assert 0 < max(int(page.first_id) for page in summaries) < 20 << 20
