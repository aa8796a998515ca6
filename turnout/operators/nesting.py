"""Build and flatten nested records: tags with their events, and hits with their attendees.

Each parent row holds all its children in one sorted array, which Spark limits to 2 GB. The arrays
are sorted once, in range partitions, so a stored array can be summarized without sorting or
shuffling it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.common.ranking import collect_in_order
from turnout.common.skew import broadcast_if_small, skew_join
from turnout.common.storage import materialize
from turnout.functions.text import printed


def _attach_lists(
    parents: DataFrame, lists: DataFrame, join_key: str, array_col: str
) -> DataFrame:
    """Left join each parent row to its list, defaulting to an empty array."""
    return skew_join(parents, lists, join_key, "left").withColumn(
        array_col, F.coalesce(array_col, F.array())
    )


def _flatten(nested: DataFrame, array_col: str) -> DataFrame:
    return nested.select(*nested.drop(array_col).columns, F.inline(array_col))


def nest_events_by_tag(tags: DataFrame, hits: DataFrame) -> DataFrame:
    """Nest hits as ``(tag, events)`` in ``event_id`` order; unmatched tags get an empty array."""
    event = F.struct(*hits.drop("tag").columns)
    event_lists = collect_in_order(hits, ["tag"], ["event_id"], event, "events")
    return _attach_lists(tags, event_lists, "tag", "events")


def flatten_events(nested: DataFrame) -> DataFrame:
    """Explode the output of :func:`nest_events_by_tag` back into one row per hit."""
    return _flatten(nested, "events")


def describe_event_lists(nested: DataFrame) -> DataFrame:
    """Return each tag's event count, comma-separated event ids and total attendance."""
    totals = (
        flatten_events(nested)
        .groupBy("tag")
        .agg(F.count("*").alias("n_events"), F.sum("attending_count").alias("attends"))
    )
    return (
        nested.select("tag", F.array_join("events.event_id", ",").alias("event_ids"))
        .join(broadcast_if_small(totals), "tag", "left")
        .select("tag", "n_events", "event_ids", "attends")
        .fillna(0)
    )


def nest_attendees_by_event(hits: DataFrame, attendance: DataFrame) -> DataFrame:
    """Return ``(tag, event_id, attendees)`` with attendees sorted by id and name, nulls last.

    Lists are built only for events in ``hits``, and once per event however many tags match it.
    """
    hits = materialize(hits.select("tag", "event_id"))
    entries = attendance.select("event_id", "id", "name")
    entries = skew_join(
        entries, hits.select("event_id").distinct(), "event_id", "left_semi"
    )
    order_by = [F.asc_nulls_last("id"), F.asc_nulls_last("name")]
    attendee_lists = collect_in_order(
        entries, ["event_id"], order_by, F.struct("id", "name"), "attendees"
    )
    return _attach_lists(hits, attendee_lists, "event_id", "attendees")


def flatten_attendees(nested: DataFrame) -> DataFrame:
    """Explode attendee lists into one ``(tag, event_id, id, name)`` row per entry."""
    return _flatten(nested, "attendees")


def describe_attendee_lists(nested: DataFrame) -> DataFrame:
    """Return each hit's attendee count and semicolon-separated ``id:name`` entries."""

    def format_attendee(entry: Column) -> Column:
        return F.concat_ws(":", printed(entry["id"]), printed(entry["name"]))

    hit_key = ["tag", "event_id"]
    counts = (
        flatten_attendees(nested)
        .groupBy(*hit_key)
        .agg(F.count("*").alias("n_attendees"))
    )
    return (
        nested.withColumn(
            "attendees", F.array_join(F.transform("attendees", format_attendee), ";")
        )
        .join(broadcast_if_small(counts), hit_key, "left")
        .select(*hit_key, "n_attendees", "attendees")
        .fillna(0)
    )
