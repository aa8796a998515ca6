"""Parse raw JSON pages: ``{"data": [record or null, ...], "paging": {"next": cursor}}``.

A page is *valid* if its body is exactly one well-formed JSON object whose ``data`` is an array.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.common.validation import BadRowPolicy, flag_bad_rows, apply_bad_row_policy
from turnout.functions.fields import pushdown_barrier
from turnout.functions.times import parse_start_time

EVENT_RECORD_SCHEMA = (
    "id: string, name: string, description: string, attending_count: int, "
    "place: struct<location: struct<city: string>>, start_time: string"
)
ATTENDEE_RECORD_SCHEMA = "id: string, name: string"
ID_RECORD_SCHEMA = "id: string"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = uuid.uuid4().hex


def parse_pages(pages: DataFrame, record_schema: str = ID_RECORD_SCHEMA) -> DataFrame:
    """Replace ``body`` with parsed ``records`` and ``next_cursor``, and flag invalid pages.

    ``from_json`` stops reading after the first value and would accept ``{"data": []} junk``. To
    catch this, the body is wrapped in an array whose second element must be a sentinel.
    """
    wrapped = F.concat(
        F.lit("["), "body", F.lit(f',{{"paging":{{"next":"{_END_SENTINEL}"}}}}]')
    )
    schema = f"array<struct<data: array<struct<{record_schema}>>, paging: struct<next: string>>>"
    parsed = pages.select(
        "*",
        pushdown_barrier(_values=F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)),
    )
    page = F.get("_values", 0)
    sentinel = F.get("_values", 1)
    reason = (
        F.when(F.col("body").isNull(), "no_body")
        .when(
            ~sentinel["paging"]["next"].eqNullSafe(_END_SENTINEL), "not_a_json_object"
        )
        .when(page["data"].isNull(), "no_data_list")
    )
    return (
        flag_bad_rows(parsed, reason, "body")
        .withColumns({"records": page["data"], "next_cursor": page["paging"]["next"]})
        .drop("body", "_values")
    )


def parse_valid_pages(
    pages: DataFrame,
    record_schema: str = ID_RECORD_SCHEMA,
    on_bad: BadRowPolicy = "drop",
    source: str = "pages",
) -> DataFrame:
    """Parse pages and return the valid ones, decoding only the fields in ``record_schema``."""
    return apply_bad_row_policy(
        parse_pages(pages, record_schema), source, on_bad, row_id="page_id"
    )


def drop_null_records(pages: DataFrame, column: str = "records") -> DataFrame:
    """Remove null entries from each page's record array."""
    return pages.withColumn(column, F.array_compact(column))


def _explode_records(pages: DataFrame) -> DataFrame:
    """Return one row per non-null ``record``; ``pos`` is its index in the page, counting nulls."""
    exploded = pages.select("*", F.posexplode_outer("records").alias("pos", "record"))
    return exploded.filter(F.col("record").isNotNull())


def load_event_pages(
    search_pages: DataFrame, on_bad: BadRowPolicy = "drop"
) -> DataFrame:
    """Return typed event records with their source page and search tag."""
    return _explode_records(
        parse_valid_pages(search_pages, EVENT_RECORD_SCHEMA, on_bad, "search_pages")
    ).select(
        "page_id",
        "pos",
        "tag",
        "fetched_at",
        F.col("record.id").alias("event_id"),
        "record.name",
        "record.description",
        "record.attending_count",
        "record.place.location.city",
        parse_start_time(F.col("record.start_time")).alias("start_time"),
    )


def load_event_occurrences(
    search_pages: DataFrame, on_bad: BadRowPolicy = "drop"
) -> DataFrame:
    """Return one ``(page_id, tag, fetched_at, event_id)`` per page and event, decoding only ids."""
    event_ids = F.explode(F.array_distinct(F.array_compact("records.id"))).alias(
        "event_id"
    )
    pages = parse_valid_pages(search_pages, ID_RECORD_SCHEMA, on_bad, "search_pages")
    return pages.select("page_id", "tag", "fetched_at", event_ids)


def load_attendee_pages(
    attendee_pages: DataFrame, on_bad: BadRowPolicy = "drop"
) -> DataFrame:
    """Return ``(page_id, pos, event_id, id, name)`` for each attendee record."""
    pages = parse_valid_pages(
        attendee_pages, ATTENDEE_RECORD_SCHEMA, on_bad, "attendee_pages"
    )
    return _explode_records(pages).select(
        "page_id", "pos", "event_id", "record.id", "record.name"
    )


def summarize_searches(
    search_pages: DataFrame, on_bad: BadRowPolicy = "error"
) -> DataFrame:
    """Return the page count, record count and total attendance for each crawled tag."""
    pages = drop_null_records(
        parse_valid_pages(search_pages, "attending_count: int", on_bad)
    )
    counts = F.array_compact("records.attending_count")
    page_attendance = F.aggregate(
        counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    return pages.groupBy("tag").agg(
        F.count("*").alias("n_pages"),
        F.sum(F.size("records")).alias("n_events"),
        F.sum(page_attendance).alias("attends"),
    )


def summarize_attendee_pages(
    attendee_pages: DataFrame, on_bad: BadRowPolicy = "error"
) -> DataFrame:
    """Return each page's record count and first and last id, to check pagination continuity."""
    return drop_null_records(
        parse_valid_pages(attendee_pages, ID_RECORD_SCHEMA, on_bad)
    ).select(
        "event_id",
        "page_no",
        F.size("records").alias("n_records"),
        F.try_element_at("records.id", F.lit(1)).alias("first_id"),
        F.try_element_at("records.id", F.lit(-1)).alias("last_id"),
    )
