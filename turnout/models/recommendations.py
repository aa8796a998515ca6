"""Recommend events to attendees based on co-attendance.

The model is a set of association rules ("attendees of A also attend B") mined from a sliding window
over each attendee's visit history. The cost per visit is constant, even for very active attendees.
When the rules yield too few events, recommendations fall back to the most popular ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.common.ranking import (
    with_global_row_number,
    with_group_row_number,
    top_per_group,
)
from turnout.common.skew import apply_per_group, skew_join
from turnout.common.storage import materialize
from turnout.operators.audiences import distinct_visits

# Score multiplier for rules whose target event starts at or after the attendee's last visit.
UPCOMING_BOOST = 20.0


def get_timestamped_visits(catalog: DataFrame, attendance: DataFrame) -> DataFrame:
    """Return distinct ``(id, event_id, start_time)`` rows for catalog events with a start time."""
    start_times = catalog.select("event_id", "start_time").dropna()
    return skew_join(distinct_visits(attendance), start_times, "event_id")


def hold_out_last_visits(visits: DataFrame, min_visits: int = 3) -> DataFrame:
    """Flag a ``hidden`` test set: the last visit of each attendee with at least ``min_visits``."""
    visits = materialize(visits)
    last_event = F.max(F.struct("start_time", "event_id"))["event_id"]
    holdout = visits.groupBy("id").agg(
        F.when(F.count("*") >= min_visits, last_event).alias("last")
    )
    is_held_out = F.col("event_id").eqNullSafe(F.col("last"))
    return (
        skew_join(visits, holdout, "id").withColumn("hidden", is_held_out).drop("last")
    )


def _mine_association_rules(
    history: DataFrame, window_size: int, min_confidence: float
) -> DataFrame:
    """Mine ``(event, also, confidence)`` from an attendee's visits up to ``window_size`` apart."""
    ordered = with_group_row_number(history, ["id"], ["start_time", "event"], "turn")
    position = F.col("turn")
    prior_positions = F.explode(F.sequence(position - window_size, position - 1)).alias(
        "turn"
    )
    later_visits = ordered.select("id", F.col("event").alias("also"), prior_positions)
    symmetric_pairs = F.create_map("event", "also", "also", "event")
    pair_counts = materialize(
        ordered.join(later_visits.filter(position >= 1), ["id", "turn"])
        .select(F.explode(symmetric_pairs).alias("event", "also"))
        .groupBy("event", "also")
        .count()
    )
    totals = pair_counts.groupBy("event").agg(F.sum("count").alias("total"))
    confidence = (F.col("count") / F.col("total")).alias("confidence")
    rules = skew_join(pair_counts, totals, "event").select("event", "also", confidence)
    return rules.filter(F.col("confidence") >= min_confidence)


def _popular_candidates(k: int) -> Column:
    """Build per-visit arrays that together cover an attendee's ``k`` most popular unvisited events.

    Events are numbered by popularity rank, so each such event is either in the overall top ``k``,
    which the last visit emits, or at most ``k`` ranks after an event the attendee has visited.
    """
    event = F.col("event")
    top_offset = F.when(F.col("start_time").eqNullSafe(F.col("last_start")), F.lit(0))
    visited_offset = F.when(event < F.col("n_visits") + k, event)
    offsets = F.array_compact(F.array(top_offset, visited_offset))
    return F.flatten(
        F.transform(offsets, lambda offset: F.sequence(offset + 1, offset + k))
    )


def _top_k_candidates(history: DataFrame, k: int) -> DataFrame:
    """Return each attendee's top ``k`` ``(id, rank, event)`` from visits joined to ``rules``."""

    def make_candidate(event: Column, score: Column) -> Column:
        return F.struct(event.alias("event"), score.alias("score"))

    def rule_to_candidate(rule: Column) -> Column:
        boost = F.when(
            rule["also_start"] >= F.col("last_start"), UPCOMING_BOOST
        ).otherwise(1.0)
        return make_candidate(rule["also"], rule["confidence"] * boost)

    candidates = F.concat(
        # Score visited events as -inf so that they are always filtered out.
        F.array(make_candidate(F.col("event"), F.lit(float("-inf")))),
        F.transform(F.coalesce("rules", F.array()), rule_to_candidate),
        F.transform(
            _popular_candidates(k), lambda event: make_candidate(event, F.lit(0.0))
        ),
    )
    scores = (
        history.select("id", F.inline(candidates))
        .groupBy("id", "event")
        .agg(F.round(F.sum("score"), 9).alias("score"))
        .filter(F.col("score") >= 0)
    )
    return top_per_group(scores, ["id"], [F.desc("score"), "event"], k).drop("score")


def recommend_events(
    visits: DataFrame, k: int = 10, window_size: int = 3, min_confidence: float = 0.02
) -> DataFrame:
    """Recommend each attendee ``k`` events visited only by others, as ``(id, rank, event_id)``."""
    visits = materialize(visits)
    popularity = visits.groupBy("event_id").count()
    event_ranks = with_global_row_number(
        popularity, [F.desc("count"), "event_id"], "event"
    ).drop("count")
    attendee_stats = visits.groupBy("id").agg(
        F.count("*").alias("n_visits"), F.max("start_time").alias("last_start")
    )
    history = skew_join(visits, event_ranks, "event_id").select(
        "id", "event", "start_time"
    )
    history = materialize(skew_join(history, attendee_stats, "id"))

    start_times = (
        history.select("event", "start_time").distinct().toDF("also", "also_start")
    )
    # An event's confidences sum to 1, so its array holds at most 1 / min_confidence rules.
    rule = F.struct("also", "also_start", "confidence")
    rules = materialize(
        skew_join(
            _mine_association_rules(history, window_size, min_confidence),
            start_times,
            "also",
        )
        .groupBy("event")
        .agg(F.collect_list(rule).alias("rules"), F.count("*").alias("n_rules"))
    )
    # Shuffle hash joins hold one partition of events; sort-merge would sort the visits and results.
    with_rules = skew_join(history, rules.hint("shuffle_hash"), "event", "left")
    n_candidates = 1 + F.coalesce("n_rules", F.lit(0)) + F.size(_popular_candidates(k))
    top_k = apply_per_group(
        with_rules, ["id"], lambda df: _top_k_candidates(df, k), fan_out=n_candidates
    )
    return skew_join(top_k, event_ranks.hint("shuffle_hash"), "event").select(
        "id", "rank", "event_id"
    )
