"""Normalize, search and aggregate events. A *hit* is a match between a tag and an event."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.common.concurrency import run_concurrently
from turnout.common.skew import broadcast_if_small, skew_join
from turnout.common.storage import materialize, materialize_with_size
from turnout.functions.places import (
    DEFAULT_DATE,
    UNKNOWN_CITY,
    city_or_default,
    date_or_default,
)
from turnout.functions.text import extract_terms

GROUP_KEY = ["tag", "city", "date"]
TEXT_COLUMNS = ["name", "description"]
VALUE_COLUMNS = ["name", "description", "attending_count", "city", "start_time"]
RECORD_ORDER = ["fetched_at", "page_id", "pos"]


def flatten_catalog(event_catalog: DataFrame) -> DataFrame:
    """Flatten the nested place to ``city`` and deduplicate by ``event_id``, preserving nulls.

    Rows that share an ``event_id`` are assumed to be identical.
    """
    flattened = event_catalog.withColumn("city", F.col("place.location.city"))
    return flattened.select("event_id", *VALUE_COLUMNS).dropDuplicates(["event_id"])


def normalize_events(
    catalog: DataFrame,
    default_city: str = UNKNOWN_CITY,
    default_date: str = DEFAULT_DATE,
) -> DataFrame:
    """Fill in missing cities and counts, and replace ``start_time`` with its UTC ``date``."""
    normalized_cols = {
        "attending_count": F.coalesce("attending_count", F.lit(0)),
        "city": city_or_default("city", default_city),
        "date": date_or_default("start_time", default_date),
    }
    return catalog.withColumns(normalized_cols).drop("start_time")


def with_search_terms(tags: DataFrame) -> DataFrame:
    """Return ``(tag, term)``, mapping each spelling of a tag to its lowercase search term."""
    return tags.select("tag", F.lower("tag").alias("term"))


def search_events(
    tags: DataFrame, events: DataFrame, tag_bytes: int | None = None
) -> DataFrame:
    """Return one hit per tag and event whose name or description has the lowercased tag as a term.

    The text columns are dropped to avoid shuffling a copy for every term; :func:`with_texts` joins
    them back. Pass ``tag_bytes``, if known, to skip measuring the size of ``tags``.
    """
    event_cols = events.drop(*TEXT_COLUMNS).columns
    event_terms = events.select(
        *event_cols,
        F.explode(F.array_distinct(extract_terms(*TEXT_COLUMNS))).alias("term"),
    )
    tag_terms = broadcast_if_small(with_search_terms(tags), tag_bytes)
    return skew_join(event_terms, tag_terms, "term").select("tag", *event_cols)


def with_texts(hits: DataFrame, events: DataFrame) -> DataFrame:
    """Add the ``name`` and ``description`` of each hit's event."""
    return hits.join(events.select("event_id", *TEXT_COLUMNS), "event_id", "left")


def compute_per_term(
    tags: DataFrame, events: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Search events and apply ``transform`` to the hits, including their text columns.

    ``transform`` must return rows keyed by ``tag``. Tags that differ only in case match the same
    events, so results are computed once per search term and replicated to each spelling.
    """
    (tag_terms, tag_bytes), events = run_concurrently(
        tags.sparkSession,
        lambda: materialize_with_size(with_search_terms(tags)),
        lambda: materialize(events),
    )
    distinct_terms = tag_terms.select(F.col("term").alias("tag")).distinct()
    hits = with_texts(
        materialize(search_events(distinct_terms, events, tag_bytes)), events
    )
    return expand_to_spellings(
        transform(hits), broadcast_if_small(tag_terms, tag_bytes)
    )


def expand_to_spellings(term_results: DataFrame, tag_terms: DataFrame) -> DataFrame:
    """Replicate rows whose ``tag`` is a search term to each ``(tag, term)`` spelling of it."""
    expanded = skew_join(
        term_results.withColumnRenamed("tag", "term"), tag_terms, "term"
    )
    return expanded.select(*term_results.columns)


def get_latest_records(records: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest record per key in ingestion order, ignoring null ``event_id`` records."""
    value_cols = [name for name in records.columns if name not in key_cols]
    latest_record = F.max_by(F.struct(*value_cols), F.struct(*RECORD_ORDER)).alias(
        "newest"
    )
    valid_records = records.filter(F.col("event_id").isNotNull())
    return (
        valid_records.groupBy(*key_cols)
        .agg(latest_record)
        .select(*key_cols, "newest.*")
    )


def hits_from_records(tags: DataFrame, records: DataFrame) -> DataFrame:
    """Build hits, including text columns, from the service's search results for the given tags."""
    latest_records = get_latest_records(records, ["tag", "event_id"]).drop(
        *RECORD_ORDER
    )
    return normalize_events(skew_join(latest_records, tags, "tag", "left_semi"))


def hits_from_sightings(tags: DataFrame, search_results: DataFrame) -> DataFrame:
    """Return the distinct ``(tag, event_id)`` pairs the service returned for the given tags."""
    return skew_join(
        search_results.select("tag", "event_id").distinct(), tags, "tag", "left_semi"
    )


def sum_attendance(hits: DataFrame) -> DataFrame:
    """Aggregate ``n_events`` and total attendance (``attends``) by tag, city and date."""
    return hits.groupBy(*GROUP_KEY).agg(
        F.count("*").alias("n_events"), F.sum("attending_count").alias("attends")
    )


def filter_unknown_city(df: DataFrame, unknown_city: str = UNKNOWN_CITY) -> DataFrame:
    """Return the hits or summary rows whose city is unknown."""
    return df.filter(F.col("city") == unknown_city)


def unknown_city_attendance(hits: DataFrame) -> DataFrame:
    """Return the hits with an unknown city, each with the ``group_attends`` of its tag and date."""
    unknown_city_hits = materialize(filter_unknown_city(hits))
    totals = sum_attendance(unknown_city_hits).select(
        *GROUP_KEY, F.col("attends").alias("group_attends")
    )
    return skew_join(unknown_city_hits, totals, GROUP_KEY).select(
        "tag", "event_id", "date", "attending_count", "group_attends"
    )


def list_events_by_tag(tags: DataFrame, hits: DataFrame) -> DataFrame:
    """Return all hits, plus one null-padded row for each tag without hits.

    An outer join would shuffle all hits of a popular tag to one task; the union avoids that skew.
    """
    hits = materialize(hits)
    unmatched_tags = tags.join(hits.select("tag").distinct(), "tag", "left_anti")
    return hits.unionByName(unmatched_tags, allowMissingColumns=True)


def attendance_cube(hits: DataFrame) -> DataFrame:
    """Aggregate hits, distinct events and attendance for every subset of tag, city and date.

    Events are unique within a tag, and each event has one city and date. Events therefore need
    deduplicating only once, for the totals across all tags; every other aggregate is additive.
    """
    hits = materialize(hits)
    per_tag = sum_attendance(hits).withColumn("n_hits", F.col("n_events"))
    per_event = hits.groupBy("event_id", "city", "date", "attending_count").count()
    all_tag_totals = per_event.groupBy("city", "date").agg(
        F.count("*").alias("n_events"),
        F.sum("attending_count").alias("attends"),
        F.sum("count").alias("n_hits"),
    )
    base_aggregates = per_tag.unionByName(all_tag_totals, allowMissingColumns=True)
    grouping_sets = [GROUP_KEY, ["tag", "city"], ["tag", "date"], ["tag"]]
    return base_aggregates.groupingSets(grouping_sets, *GROUP_KEY).agg(
        *(F.sum(name).alias(name) for name in ("n_hits", "n_events", "attends"))
    )
