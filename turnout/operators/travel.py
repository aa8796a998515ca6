"""Attendee travel flows, schedule conflicts, and event selection for maximum reach per city.

City names are trimmed and lower-cased for comparison. Events without a city are excluded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.common.skew import broadcast_if_small, skew_join
from turnout.common.storage import materialize, materialize_with_size, materialize_table
from turnout.functions.places import city_key
from turnout.functions.times import (
    MICROS_PER_HOUR,
    SECONDS_PER_HOUR,
    periods_since_epoch,
)
from turnout.operators.audiences import distinct_visits


def _visits_with_city(catalog: DataFrame, attendance: DataFrame) -> DataFrame:
    """Return ``(id, event_id, city, start_time)`` per distinct visit to an event with a city."""
    events = catalog.select("event_id", city_key("city").alias("city"), "start_time")
    return skew_join(
        distinct_visits(attendance), events.filter(F.col("city") != ""), "event_id"
    )


def attendee_travel_flows(catalog: DataFrame, attendance: DataFrame) -> DataFrame:
    """Count visits and attendees per home city and event city.

    ``share`` is the fraction of the event city's visits. An attendee's home city is their most
    visited city, with ties broken alphabetically.
    """
    visit_counts = materialize(
        _visits_with_city(catalog, attendance).groupBy("id", "city").count()
    )
    home_cities = visit_counts.groupBy("id").agg(
        F.min(F.struct(-F.col("count"), "city"))["city"].alias("home_city")
    )
    total_visits = F.sum("n_visits").over(Window.partitionBy("event_city"))
    return (
        skew_join(visit_counts, home_cities, "id")
        .groupBy("home_city", F.col("city").alias("event_city"))
        .agg(F.sum("count").alias("n_visits"), F.count("*").alias("n_people"))
        .withColumn("share", F.col("n_visits") / total_visits)
    )


def double_booked_attendees(
    catalog: DataFrame, attendance: DataFrame, hours: int = 2
) -> DataFrame:
    """Find attendees with visits to different cities that start at most ``hours`` apart.

    Start times are bucketed into slots of that length. Only the first and last start per attendee,
    slot and city are needed, so each visit is compared with the cities of three slots, regardless
    of how many visits the attendee has.
    """
    window_micros = hours * MICROS_PER_HOUR
    slot = periods_since_epoch("start_time", hours * SECONDS_PER_HOUR).alias("slot")
    visits = materialize(
        _visits_with_city(catalog.dropna(subset="start_time"), attendance).select(
            "id", "city", slot, F.unix_micros("start_time").alias("at")
        )
    )
    spans = visits.groupBy("id", "slot", "city").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )

    def count_cities(start: Column, end: Column) -> Column:
        overlaps = F.filter(
            "near", lambda span: (span["last"] >= start) & (span["first"] <= end)
        )
        return F.size(F.array_distinct(overlaps["city"])).cast("bigint")

    # Only check windows that begin at a city's last start in a slot: any other window can slide
    # forward to such a point without losing a city.
    max_cities = F.array_max(
        F.transform("near.last", lambda ts: count_cities(ts, ts + window_micros))
    )
    nearby_spans = (
        spans.withColumn(
            "slot", F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
        )
        .groupBy("id", "slot")
        .agg(F.collect_list(F.struct("city", "first", "last")).alias("near"))
        .filter(F.size("near") > 1)
        .withColumn("most_cities", max_cities)
    )
    has_conflict = (
        count_cities(F.col("at") - window_micros, F.col("at") + window_micros) > 1
    )
    return (
        skew_join(visits, nearby_spans, ["id", "slot"], "left")
        .groupBy("id")
        .agg(
            F.count("*").alias("n_visits"),
            F.count_if(has_conflict).alias("n_clashing"),
            F.max("most_cities").alias("max_cities"),
        )
        .filter(F.col("n_clashing") > 0)
    )


def pick_events_for_reach(
    candidates: DataFrame, attendance: DataFrame, k: int = 10
) -> DataFrame:
    """Select up to ``k`` candidate events per city, each adding the most unreached attendees.

    Runs greedy maximum coverage for all cities at once. Visits are materialized once, and each
    iteration writes only its selected events and newly reached attendees.
    """
    person_key = ["city", "id"]
    event_key = ["city", "event_id"]
    audiences = materialize_table(
        _visits_with_city(candidates, attendance).drop("start_time")
    )
    best_event = F.min(
        F.struct(-F.col("count"), "event_id", F.col("count").alias("n_added"))
    )
    unreached = audiences
    selections = []
    reached = []
    reached_bytes = 0
    for rank in range(1, k + 1):
        marginal_gains = unreached.groupBy(*event_key).count()
        selected = marginal_gains.groupBy("city").agg(best_event.alias("best"))
        selected, n_bytes = materialize_with_size(
            selected.select("city", "best.event_id", "best.n_added")
        )
        selections.append(selected.withColumn("rank", F.lit(rank)))
        if not n_bytes or rank == k:
            break
        added = skew_join(
            unreached, broadcast_if_small(selected, n_bytes), event_key, "left_semi"
        )
        added, n_bytes = materialize_with_size(added.select(*person_key))
        reached = [*reached, added]
        reached_bytes = reached_bytes + n_bytes
        all_reached = broadcast_if_small(
            reduce(DataFrame.union, reached), reached_bytes
        )
        unreached = skew_join(audiences, all_reached, person_key, "left_anti")

    audience_sizes = audiences.groupBy("event_id").agg(F.count("*").alias("n_people"))
    n_reached = (
        F.sum("n_added")
        .over(Window.partitionBy("city").orderBy("rank"))
        .alias("n_reached")
    )
    return (
        reduce(DataFrame.union, selections)
        .join(audience_sizes, "event_id")
        .select("city", "rank", "event_id", "n_people", "n_added", n_reached)
    )
