"""Predict an event's city from its text and attendees.

Each term and attendee is a feature (the ``clue`` column) that votes for the cities of the other
events it appears in. An event's own city is subtracted from every count before use, so each
prediction is leave-one-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.common.skew import skew_join
from turnout.common.storage import materialize
from turnout.functions.places import city_key
from turnout.functions.text import extract_terms
from turnout.operators.audiences import distinct_visits
from turnout.operators.events import TEXT_COLUMNS

# Scale votes to integers so that their sum does not depend on aggregation order.
_VOTE_SCALE = 1_000_000


def _extract_features(
    catalog: DataFrame, labels: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Return ``(event_id, known_city, clue)`` for each event's distinct terms and attendees."""
    terms = catalog.withColumn(
        "term", F.explode(F.array_distinct(extract_terms(*TEXT_COLUMNS)))
    )
    attendees = skew_join(distinct_visits(attendance), labels, "event_id")
    return terms.select(
        *labels.columns, F.xxhash64(F.lit("term"), "term").alias("clue")
    ).union(attendees.select(*labels.columns, F.xxhash64(F.lit("person"), "id")))


def _compute_city_votes(features: DataFrame, min_share: float) -> DataFrame:
    """Return ``(event_id, city, votes)`` for each event's candidate cities.

    A feature votes for cities that account for at least ``min_share`` of its other labelled events.
    """
    counts = (
        features.dropna().groupBy("clue", F.col("known_city").alias("city")).count()
    )
    totals = counts.groupBy("clue").agg(F.sum("count").alias("total"))
    candidates = skew_join(counts, totals, "clue").filter(
        F.col("count") >= min_share * (F.col("total") - 1)
    )
    city_count = F.col("count") - F.col("city").eqNullSafe(F.col("known_city")).cast(
        "int"
    )
    total_count = F.col("total") - F.col("known_city").isNotNull().cast("int")
    # Cubing lets one highly predictive feature outweigh many weak ones.
    vote = F.ceil(F.pow(city_count / (total_count + 1), 3) * _VOTE_SCALE)
    return (
        skew_join(features, candidates, "clue")
        .filter((city_count > 0) & (city_count >= min_share * total_count))
        .groupBy("event_id", "city")
        .agg(F.sum(vote).alias("votes"))
    )


def infer_event_city(
    catalog: DataFrame, attendance: DataFrame, min_share: float = 0.2
) -> DataFrame:
    """Return ``known_city`` and ``predicted_city`` for each event.

    Events with no votes fall back to the most frequent city among the other events.
    """
    catalog = catalog.withColumn("known_city", F.nullif(city_key("city"), F.lit("")))
    labels = materialize(catalog.select("event_id", "known_city"))
    predictions = (
        _compute_city_votes(
            materialize(_extract_features(catalog, labels, attendance)), min_share
        )
        .groupBy("event_id")
        .agg(F.max(F.struct("votes", "city"))["city"].alias("voted"))
    )

    city_counts = labels.dropna().groupBy(F.col("known_city").alias("city")).count()
    top_cities = city_counts.orderBy(F.desc("count"), F.desc("city")).take(2)
    leave_one_out_counts = [
        (
            F.lit(n) - F.col("known_city").eqNullSafe(city).cast("int"),
            F.lit(city).alias("city"),
        )
        for city, n in top_cities
    ]
    candidates = [
        F.when(n > 0, F.struct(n.alias("size"), city))
        for n, city in leave_one_out_counts
    ]
    fallback_city = (
        F.array_max(F.array(*candidates))["city"] if candidates else F.lit(None)
    )
    return labels.join(predictions, "event_id", "left").select(
        "event_id",
        "known_city",
        F.coalesce("voted", fallback_city).alias("predicted_city"),
    )
