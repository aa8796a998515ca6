"""Group ingested pages into *fetches*: paginated reads of one search or attendee list.

A fetch's page chain consists of the latest valid response for pages 0, 1, 2 and so on. It is
*complete* if it reaches a page without a next cursor, and ends early at the first page number
that has no valid response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.common.ranking import with_group_row_number
from turnout.common.skew import skew_join
from turnout.common.storage import materialize
from turnout.functions.times import MICROS_PER_HOUR, micros_between
from turnout.sources.pages import drop_null_records, load_attendee_pages, parse_pages

FETCH_KEY = ["fetch_id", "fetch_key"]


def _resolve_page_chain(pages: DataFrame, key_col: str) -> DataFrame:
    """Return one row per fetch and page number, with ``page`` set only for pages in the chain.

    Each response also emits placeholders for page 0 and the next page, so a gap appears as a row
    with a null ``page``. The end of the chain is then a ``min`` aggregate, which avoids sorting a
    whole fetch in one task.
    """
    page_no = F.col("page_no").cast("bigint")
    is_valid = F.col("reason").isNull()
    page_summary = F.struct(
        "fetched_at",
        "page_id",
        F.size("records").alias("n_records"),
        F.col("next_cursor").isNull().alias("is_last"),
    )
    exploded = drop_null_records(parse_pages(pages)).select(
        "fetch_id",
        F.col(key_col).alias("fetch_key"),
        F.when(is_valid, page_summary).alias("page"),
        F.posexplode(F.array(page_no, page_no + 1, F.lit(0))).alias(
            "mention", "number"
        ),
    )
    is_response = F.col("mention") == 0
    page = F.col("page")
    number = F.col("number")
    latest_pages = materialize(
        exploded.groupBy(*FETCH_KEY, "number").agg(
            F.max(F.when(is_response, page)).alias("page"),
            F.count_if(is_response & page.isNull()).alias("n_bad"),
        )
    )
    first_missing = F.min(F.when(page.isNull(), number))
    end_exclusive = F.min(F.when(page["is_last"], number + 1))
    chain_bounds = (
        latest_pages.filter(number >= 0)
        .groupBy(*FETCH_KEY)
        .agg(
            F.coalesce(end_exclusive <= first_missing, F.lit(False)).alias("complete"),
            F.least(first_missing, end_exclusive).alias("n_pages"),
        )
    )
    is_in_chain = number.between(0, F.col("n_pages") - 1)
    return skew_join(latest_pages, chain_bounds, FETCH_KEY).withColumn(
        "page", F.when(is_in_chain, page)
    )


def _aggregate_status(page_chain: DataFrame) -> DataFrame:
    return page_chain.groupBy(*FETCH_KEY, "complete", "n_pages").agg(
        F.coalesce(F.sum("page.n_records"), F.lit(0)).alias("n_records"),
        F.max("page.fetched_at").alias("last_at"),
        F.sum("n_bad").alias("n_bad"),
    )


def fetch_status(pages: DataFrame, key_col: str) -> DataFrame:
    """Return each fetch's completeness, latest timestamp, and page, record and bad response counts.

    ``key_col`` identifies what was requested. An incomplete fetch resumes at page ``n_pages``.
    """
    return _aggregate_status(_resolve_page_chain(pages, key_col))


def _get_complete_fetches(attendee_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the complete fetches ``(event_id, fetch_id, last_at)`` and their attendee entries."""
    page_chain = _resolve_page_chain(attendee_pages, "event_id").filter("complete")
    fetches = _aggregate_status(page_chain).select(
        F.col("fetch_key").alias("event_id"), "fetch_id", "last_at"
    )
    chain_page_ids = page_chain.select("fetch_id", "page.page_id")
    entries = load_attendee_pages(attendee_pages).join(chain_page_ids, "page_id")
    return fetches, entries.select("event_id", "fetch_id", "id", "name")


def latest_attendee_lists(attendee_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the events with a complete fetch and the distinct entries of the latest such fetch."""
    fetches, entries = _get_complete_fetches(attendee_pages)
    latest_fetch_id = F.max(F.struct("last_at", "fetch_id"))["fetch_id"].alias(
        "fetch_id"
    )
    latest_fetches = materialize(fetches.groupBy("event_id").agg(latest_fetch_id))
    latest_entries = skew_join(
        entries, latest_fetches, ["event_id", "fetch_id"], "left_semi"
    )
    return latest_fetches.select("event_id"), latest_entries.drop("fetch_id").distinct()


def attendee_list_changes(attendee_pages: DataFrame) -> DataFrame:
    """Diff each event's consecutive complete fetches to find who ``joined`` or ``left``."""
    fetches, entries = _get_complete_fetches(attendee_pages)
    snapshots = materialize(
        with_group_row_number(fetches, ["event_id"], ["last_at", "fetch_id"], "turn")
    )
    # Emit each attendee twice: as current in this snapshot, and as the baseline for the next.
    diff_rows = skew_join(
        entries.dropna(subset="id"), snapshots, ["event_id", "fetch_id"]
    ).select(
        "event_id",
        "id",
        F.posexplode(F.array("turn", F.col("turn") + 1)).alias("earlier", "turn"),
    )
    changes = (
        diff_rows.filter(F.col("turn") > 1)
        .groupBy("event_id", "turn", "id")
        .agg(F.min("earlier").alias("low"), F.max("earlier").alias("high"))
        .filter(F.col("low") == F.col("high"))
    )
    return skew_join(changes, snapshots, ["event_id", "turn"]).select(
        "event_id",
        "fetch_id",
        "id",
        F.when(F.col("high") == 0, "joined").otherwise("left").alias("change"),
        F.col("last_at").alias("seen_at"),
    )


def find_fetch_backlog(
    targets: DataFrame, pages: DataFrame, key_col: str, max_age_hours: int = 168
) -> DataFrame:
    """Return the targets that were ``never`` fetched or whose fetch is ``unfinished`` or ``stale``.

    ``targets`` has one row per key; its other columns are preserved. Age is measured from the
    latest ingested page, so the result does not depend on wall-clock time.
    """
    status_by_key = (
        fetch_status(pages, key_col)
        .groupBy(F.col("fetch_key").alias(key_col))
        .agg(
            F.max(F.when(F.col("complete"), F.col("last_at"))).alias("last_complete_at")
        )
        .withColumn("was_tried", F.lit(True))
    )
    age_micros = micros_between(
        "last_complete_at", pages.agg(F.max("fetched_at")).scalar()
    )
    reason = (
        F.when(F.col("was_tried").isNull(), "never")
        .when(F.col("last_complete_at").isNull(), "unfinished")
        .when(age_micros > max_age_hours * MICROS_PER_HOUR, "stale")
    )
    return (
        targets.join(status_by_key, key_col, "left")
        .select(
            key_col,
            reason.alias("reason"),
            "last_complete_at",
            *targets.drop(key_col).columns,
        )
        .filter(F.col("reason").isNotNull())
    )
