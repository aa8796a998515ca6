"""Count and rank the attendees of events that match the tags.

Attendees are keyed by ``(id, name)``, so different ids with the same name are counted separately,
as are different names with the same id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.common.ranking import with_global_row_number, top_per_group
from turnout.common.skew import skew_join

LEADERBOARD_SIZE = 20
LEADERBOARD_COLUMNS = ["rank", "count", "id", "name"]


def _leaderboard_order() -> list[Column]:
    return [F.desc("count"), F.asc_nulls_last("id"), F.asc_nulls_last("name")]


def join_event_attendees(hits: DataFrame, attendance: DataFrame) -> DataFrame:
    """Return ``(tag, event_id, id, name)``, repeating an event's attendees per matching tag."""
    audience = skew_join(attendance, hits.select("tag", "event_id"), "event_id")
    return audience.select("tag", "event_id", "id", "name")


def count_hits_per_event(hits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return hits.groupBy("event_id", *by).agg(F.count("*").alias("n_hits"))


def count_attendees(
    hits: DataFrame,
    attendance: DataFrame,
    by: Sequence[str] = (),
    distinct_events: bool = False,
) -> DataFrame:
    """Count each attendee's rows in :func:`join_event_attendees`, grouped by event columns ``by``.

    Attendance rows are weighted by their event's hit count, which avoids the per-tag fan-out. With
    ``distinct_events``, each matched event counts once, regardless of its hits or duplicate rows.
    """
    weighted_attendance = skew_join(
        attendance, count_hits_per_event(hits, by), "event_id"
    )
    count = F.count_distinct("event_id") if distinct_events else F.sum("n_hits")
    return weighted_attendance.groupBy(*by, "id", "name").agg(count.alias("count"))


def sort_attendees(counts: DataFrame) -> DataFrame:
    """Sort and rank all attendees by count descending, then by id and name with nulls last."""
    return with_global_row_number(counts, _leaderboard_order(), "rank").select(
        *LEADERBOARD_COLUMNS
    )


def top_attendees(counts: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the first ``k`` rows of :func:`sort_attendees` without a full sort."""
    entry = F.struct(
        -F.col("count"), F.isnull("id"), "id", F.isnull("name"), "name", "count"
    )
    top_k = counts.orderBy(*_leaderboard_order()).limit(k)
    return (
        top_k.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries").alias("index", "entry"))
        .select(
            (F.col("index") + 1).alias("rank"), "entry.count", "entry.id", "entry.name"
        )
    )


def attendee_leaderboard(
    hits: DataFrame,
    attendance: DataFrame,
    k: int = LEADERBOARD_SIZE,
    distinct_events: bool = False,
) -> DataFrame:
    """Return the ``k`` most frequent attendees of the matched events."""
    return top_attendees(
        count_attendees(hits, attendance, distinct_events=distinct_events), k
    )


def city_leaderboards(
    hits: DataFrame, attendance: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``k`` attendees for each city with matched events."""
    counts = count_attendees(hits, attendance, by=["city"])
    top_k = top_per_group(counts, ["city"], _leaderboard_order(), k)
    return top_k.select("city", *LEADERBOARD_COLUMNS)
