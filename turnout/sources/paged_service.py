"""Fetch raw pages from a cursor-paginated API on the executors and write them to a landing table.

The caller supplies the client, including any credentials. The client is sent to the executors, so
it must be picklable, and its requests must be idempotent because Spark may retry a task.
"""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NoReturn, Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.common.commits import AppendTable
from turnout.common.skew import broadcast_if_small
from turnout.common.storage import Folder, materialize

# Request parameters: the event fields to return and the attendee page size.
EVENT_FIELDS = ("id", "attending_count", "place", "name", "description", "start_time")
ATTENDEES_PER_PAGE = 1000

FetchPage = Callable[[str, str | None], str]

_PAGES_PER_BATCH = 100
_CHARACTERS_PER_BATCH = 1 << 20

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EventService(Protocol):
    """API client returning one page's JSON body per call. The first page's cursor is ``None``."""

    def search(self, tag: str, fields: Sequence[str], cursor: str | None) -> str: ...

    def attendees(self, event_id: str, page_size: int, cursor: str | None) -> str: ...


@dataclass(frozen=True)
class RequestPolicy:
    """Concurrency, retry and commit settings for API requests.

    ``callers`` is the number of concurrent tasks (default: one per core). Each request is tried up
    to ``attempts`` times, with exponential backoff starting at ``first_pause`` seconds. Progress is
    committed every ``pages_per_commit`` pages per task, which bounds the work lost on interruption.
    """

    callers: int | None = None
    attempts: int = 4
    first_pause: float = 0.5
    pages_per_commit: int = 20_000


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def _fetch_with_retries(
    fetch_page: FetchPage,
    key: str,
    cursor: str | None,
    visited: set[str | None],
    policy: RequestPolicy,
) -> tuple[str, str | None]:
    """Return a page's body and next cursor, retrying on errors and invalid responses."""
    attempt = 1
    while True:
        try:
            body = fetch_page(key, cursor)
            page = json.loads(body, parse_constant=_reject_json_constant)
            next_cursor = (page.get("paging") or {}).get("next")
            if not isinstance(page.get("data"), list):
                raise ValueError(f"the answer has no data list: {body[:200]}")
            if next_cursor is not None and next_cursor in visited:
                raise ValueError(f"the answer leads back to cursor {next_cursor!r}")
            return body, next_cursor
        except Exception as error:
            if attempt >= policy.attempts:
                raise ConnectionError(
                    f"{attempt} calls for {key!r} failed: {error}"
                ) from error
        time.sleep(policy.first_pause * 2 ** (attempt - 1))
        attempt += 1


def _paginate(
    cursor_states: Iterable[dict], fetch_page: FetchPage, policy: RequestPolicy
) -> Iterator[dict]:
    """Yield the pages for each key in turn, starting from its current cursor.

    A failed task loses its output, so a task that has already fetched pages stops early when a
    request exhausts its retries. The error is raised only if the task has no pages to lose.
    """
    has_pages = False
    for state in cursor_states:
        page_no = state["page_no"]
        cursor = state["cursor"]
        visited = set()
        while page_no == 0 or cursor is not None:
            visited.add(cursor)
            try:
                body, cursor = _fetch_with_retries(
                    fetch_page, state["key"], cursor, visited, policy
                )
            except ConnectionError:
                if has_pages:
                    return
                raise
            micros = time.time_ns() // 1000
            yield dict(
                key=state["key"],
                page_no=page_no,
                micros=micros,
                body=body,
                cursor=cursor,
            )
            has_pages, page_no = True, page_no + 1


def _batch_pages(pages: Iterable[dict]) -> Iterator[list[dict]]:
    """Group pages into batches, flushing when the page count or total body size hits its limit."""
    batch, n_characters = [], 0
    for page in pages:
        batch.append(page)
        n_characters += len(page["body"])
        if len(batch) == _PAGES_PER_BATCH or n_characters >= _CHARACTERS_PER_BATCH:
            yield batch
            batch, n_characters = [], 0
    if batch:
        yield batch


def _fetch_next_pages(
    cursor_states: DataFrame, fetch_page: FetchPage, policy: RequestPolicy
) -> DataFrame:
    """Fetch the next pages for unfinished keys, up to ``pages_per_commit`` per task."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        str_type = pa.string()
        schema = pa.schema(
            dict(
                key=str_type,
                page_no=pa.int32(),
                micros=pa.int64(),
                body=str_type,
                cursor=str_type,
            )
        )
        partition_states = (state for batch in batches for state in batch.to_pylist())
        pages = islice(
            _paginate(partition_states, fetch_page, policy), policy.pages_per_commit
        )
        for chunk in _batch_pages(pages):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    n_tasks = (
        policy.callers or cursor_states.sparkSession.sparkContext.defaultParallelism
    )
    # Process keys with the most pages fetched last, so a very long result cannot starve the others.
    queued = cursor_states.repartitionByRange(n_tasks, "key").sortWithinPartitions(
        "page_no", "key"
    )
    return queued.mapInArrow(
        fetch_partition,
        "key string, page_no int, micros bigint, body string, cursor string",
    )


def _advance_cursors(
    cursor_states: DataFrame, fetched_pages: DataFrame, key_col: str
) -> DataFrame:
    """Advance each key's cursor past its fetched pages and drop keys with no more pages."""
    progress = fetched_pages.groupBy(F.col(key_col).alias("key")).agg(
        F.max(F.struct("page_no", "next_cursor")).alias("last")
    )
    return materialize(
        cursor_states.join(progress, "key", "left")
        .filter(F.col("last").isNull() | F.col("last.next_cursor").isNotNull())
        .select(
            "key",
            F.coalesce(F.col("last.page_no") + 1, "page_no").alias("page_no"),
            F.coalesce("last.next_cursor", "cursor").alias("cursor"),
        )
    )


def _check_cursor_cycles(
    cursor_states: DataFrame, fetched_pages: DataFrame, key_col: str
) -> None:
    """Raise if a key's next cursor was already followed in an earlier commit."""
    seen = fetched_pages.select(key_col, "next_cursor", "page_no").toDF(
        "key", "cursor", "given_on"
    )
    pending = broadcast_if_small(cursor_states.dropna(subset="cursor"))
    cycles = seen.join(pending, ["key", "cursor"]).filter(
        F.col("given_on") < F.col("page_no") - 1
    )
    if cycle := cycles.first():
        raise ConnectionError(
            f"the pages of {cycle.key!r} lead back to cursor {cycle.cursor!r}"
        )


def fetch_all_pages(
    keys: DataFrame,
    fetch_page: FetchPage,
    landing_folder: Folder,
    policy: RequestPolicy = RequestPolicy(),
    fetch_id: int = 0,
) -> DataFrame:
    """Fetch, store and return all pages for each distinct value in the single-column ``keys``.

    ``fetch_page(key, cursor)`` returns a page's body. A rerun with the same ``fetch_id`` skips
    completed keys and resumes the others from their last cursor; a new ``fetch_id`` refetches
    everything into the same table. A repeated cursor for the same key fails the job.
    """
    (key_col,) = keys.columns
    table = AppendTable(
        landing_folder,
        f"page_id bigint, fetch_id bigint, {key_col} string, page_no int, fetched_at timestamp, "
        "body string, next_cursor string",
    )
    is_current_fetch = F.col("fetch_id") == fetch_id
    initial_state = {"page_no": F.lit(0), "cursor": F.lit(None).cast("string")}
    cursor_states = keys.dropna().distinct().toDF("key").withColumns(initial_state)
    cursor_states = _advance_cursors(
        cursor_states, table.read().filter(is_current_fetch), key_col
    )
    while not cursor_states.isEmpty():
        _check_cursor_cycles(
            cursor_states, table.read().filter(is_current_fetch), key_col
        )
        last_page_id = table.read_latest().agg(F.max("page_id")).first()[0] or 0
        pages = _fetch_next_pages(cursor_states, fetch_page, policy).select(
            (F.monotonically_increasing_id() + last_page_id + 1).alias("page_id"),
            F.lit(fetch_id).alias("fetch_id"),
            F.col("key").alias(key_col),
            "page_no",
            F.timestamp_micros("micros").alias("fetched_at"),
            "body",
            F.col("cursor").alias("next_cursor"),
        )
        cursor_states = _advance_cursors(cursor_states, table.append(pages), key_col)
    return table.read().filter(is_current_fetch).drop("next_cursor")


def crawl_tag_searches(
    tags: DataFrame,
    service: EventService,
    landing_folder: Folder,
    policy: RequestPolicy = RequestPolicy(),
    fetch_id: int = 0,
) -> DataFrame:
    """Fetch search results for each distinct ``tag``, using the ``search_pages`` schema."""

    def fetch_page(tag: str, cursor: str | None) -> str:
        return service.search(tag, EVENT_FIELDS, cursor)

    return fetch_all_pages(
        tags.select("tag"), fetch_page, landing_folder, policy, fetch_id
    )


def crawl_attendee_lists(
    events: DataFrame,
    service: EventService,
    landing_folder: Folder,
    policy: RequestPolicy = RequestPolicy(),
    fetch_id: int = 0,
) -> DataFrame:
    """Fetch attendees for each distinct ``event_id``, using the ``attendee_pages`` schema."""

    def fetch_page(event_id: str, cursor: str | None) -> str:
        return service.attendees(event_id, ATTENDEES_PER_PAGE, cursor)

    return fetch_all_pages(
        events.select("event_id"), fetch_page, landing_folder, policy, fetch_id
    )
