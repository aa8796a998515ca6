"""Audience profiles, retention and overlap. Attendees are keyed by non-null ``id`` alone."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.common.ranking import collect_by_rank, top_per_group
from turnout.common.skew import apply_per_group, skew_join
from turnout.common.storage import materialize
from turnout.functions.times import utc_week
from turnout.operators.pairs import overlapping_pairs


def distinct_visits(attendance: DataFrame) -> DataFrame:
    """Return the distinct ``(id, event_id)`` pairs with a non-null ``id``."""
    return (
        attendance.filter(F.col("id").isNotNull()).select("id", "event_id").distinct()
    )


def _top_tags_per_attendee(hits: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """Return ``(id, n_tags, top_tags)`` for each attendee of an event that matches a tag."""
    n_tags = F.count("*").alias("n_tags")

    def count_tags(df: DataFrame) -> DataFrame:
        return (
            df.select("id", F.explode("tags").alias("tag")).groupBy("id", "tag").count()
        )

    def rank_by_array_sort(df: DataFrame) -> DataFrame:
        ranked = F.sort_array(F.collect_list(F.struct(-F.col("count"), "tag")))["tag"]
        top_tags = F.array_join(F.slice(ranked, 1, k), ",").alias("top_tags")
        return count_tags(df).groupBy("id").agg(n_tags, top_tags)

    def rank_in_stages(df: DataFrame) -> DataFrame:
        tag_counts = materialize(count_tags(df))
        top_tags = (
            top_per_group(tag_counts, ["id"], [F.desc("count"), "tag"], k)
            .groupBy("id")
            .agg(F.array_join(collect_by_rank("tag"), ",").alias("top_tags"))
        )
        return tag_counts.groupBy("id").agg(n_tags).join(top_tags, "id", "left")

    event_tags = materialize(
        hits.groupBy("event_id").agg(F.collect_list("tag").alias("tags"), n_tags)
    )
    tagged_visits = skew_join(visits, event_tags, "event_id")
    return apply_per_group(
        tagged_visits,
        ["id"],
        rank_by_array_sort,
        rank_in_stages,
        fan_out=F.col("n_tags"),
    )


def attendee_interest_profiles(
    hits: DataFrame, attendance: DataFrame, k: int = 3
) -> DataFrame:
    """Profile each attendee: name used at the most events, name/event/tag counts and top tags."""
    names = (
        attendance.dropna(subset=["id", "name"])
        .groupBy("id", "name")
        .agg(F.count_distinct("event_id").alias("n"))
        .groupBy("id")
        .agg(
            F.min(F.struct(-F.col("n"), "name"))["name"].alias("name"),
            F.count("*").alias("n_names"),
        )
    )
    visits = materialize(distinct_visits(attendance))
    return (
        visits.groupBy("id")
        .agg(F.count("*").alias("n_events"))
        .join(names, "id", "left")
        .join(materialize(_top_tags_per_attendee(hits, visits, k)), "id", "left")
        .fillna({"n_names": 0, "n_tags": 0, "top_tags": ""})
        .select("id", "name", "n_names", "n_events", "n_tags", "top_tags")
    )


def attendee_retention(catalog: DataFrame, attendance: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping attendees by the week of their first event."""
    event_weeks = catalog.select(
        "event_id", utc_week("start_time").alias("week")
    ).dropna()
    visits = attendance.filter(F.col("id").isNotNull())
    active_weeks = (
        skew_join(visits, event_weeks, "event_id").select("id", "week").distinct()
    )
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    cohort_size = F.max("n_people").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("id"))
        )
        .groupBy("cohort_week", week_offset)
        .agg(F.count("*").alias("n_people"))
        .withColumn("share", F.col("n_people") / cohort_size)
    )


def _find_similar_pairs(
    attendance: DataFrame,
    item_col: str,
    feature_col: str,
    min_shared: int,
    min_jaccard: Fraction,
) -> DataFrame:
    memberships = (
        distinct_visits(attendance)
        .select(item_col, feature_col, F.lit(1))
        .toDF("item", "feature", "weight")
    )
    jaccard = F.col("shared") / (F.col("total_a") + F.col("total_b") - F.col("shared"))
    pairs = overlapping_pairs(memberships, min_shared, min_jaccard)
    return pairs.select("item_a", "item_b", "shared", jaccard)


def event_audience_overlap(
    attendance: DataFrame, min_shared: int = 3, min_jaccard: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Return all event pairs whose audience overlap meets ``min_shared`` and ``min_jaccard``."""
    pairs = _find_similar_pairs(attendance, "event_id", "id", min_shared, min_jaccard)
    return pairs.toDF("event_a", "event_b", "n_shared", "jaccard")


def frequent_companions(attendance: DataFrame, min_shared: int = 4) -> DataFrame:
    """Return all attendee pairs with at least ``min_shared`` events in common."""
    pairs = _find_similar_pairs(attendance, "id", "event_id", min_shared, Fraction(0))
    return pairs.toDF("id_a", "id_b", "n_shared", "jaccard")
