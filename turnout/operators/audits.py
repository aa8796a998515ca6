"""Data quality checks and reconciliation across the input datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.common.skew import skew_join
from turnout.common.storage import materialize
from turnout.functions.places import city_key
from turnout.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    utc_day,
)
from turnout.operators.logs import parse_log_lines, parse_timestamps

LATE_AFTER_HOURS = 2


def dictionary_usage(
    logs: DataFrame, tag_definitions: DataFrame, city_definitions: DataFrame
) -> DataFrame:
    """Count definitions and log lines per id, and label it ``used``, ``unused`` or ``unknown``."""
    join_key = ["dictionary", "id"]
    ids = F.create_map(F.lit("tags"), "tags_id", F.lit("cities"), "city_id")
    line_counts = (
        logs.select(F.explode(ids).alias(*join_key))
        .groupBy(*join_key)
        .agg(F.count("*").alias("n_lines"))
    )
    definition_counts = (
        tag_definitions.withColumn("dictionary", F.lit("tags"))
        .unionByName(city_definitions.withColumn("dictionary", F.lit("cities")))
        .groupBy(*join_key)
        .agg(
            F.count("*").alias("n_definitions"),
            F.count_distinct("value").alias("n_variants"),
        )
    )
    status = (
        F.when(F.col("n_definitions") == 0, "unknown")
        .when(F.col("n_lines") == 0, "unused")
        .otherwise("used")
    )
    return (
        definition_counts.join(line_counts, join_key, "full")
        .fillna(0)
        .withColumn("status", status)
    )


def log_delivery_audit(
    log_lines: DataFrame, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Count malformed, duplicate and late lines per collector and UTC arrival day.

    Duplicates are valid lines minus first arrivals. First arrivals use a min aggregate per distinct
    line, so even heavily duplicated lines are partially aggregated before the shuffle, which moves
    digests instead of the full text.
    """
    group_key = ["collector", "day"]
    delay = F.col("delay")
    lines = materialize(
        parse_timestamps(parse_log_lines(log_lines, keep_text=True)).select(
            "arrived_at",
            "line_no",
            "collector",
            utc_day("arrived_at").alias("day"),
            F.when(F.col("reason").isNull(), F.unhex(F.sha2("line", 256))).alias(
                "digest"
            ),
            F.when(
                F.col("reason").isNull(), micros_between("logged_at", "arrived_at")
            ).alias("delay"),
        )
    )
    first_arrivals = (
        lines.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min(F.struct("arrived_at", "line_no", *group_key)).alias("first"))
        .groupBy("first.collector", "first.day")
        .agg(F.count("*").alias("n_first"))
    )
    totals = lines.groupBy(*group_key).agg(
        F.count("*").alias("n_lines"),
        F.count("digest").alias("n_valid"),
        F.count_if(delay > late_after_hours * MICROS_PER_HOUR).alias("n_late"),
        F.floor(F.max(delay).cast("decimal(20)") / MICROS_PER_SECOND).alias(
            "max_delay"
        ),
    )
    return totals.join(first_arrivals, group_key, "left").select(
        *group_key,
        "n_lines",
        (F.col("n_lines") - F.col("n_valid")).alias("n_malformed"),
        (F.col("n_valid") - F.coalesce("n_first", F.lit(0))).alias("n_repeats"),
        "n_late",
        F.col("max_delay").cast("bigint").alias("max_delay_seconds"),
    )


def attendance_reconciliation(catalog: DataFrame, attendance: DataFrame) -> DataFrame:
    """Reconcile each event's reported attendance with its row and distinct attendee counts."""
    attendance_counts = attendance.groupBy("event_id").agg(
        F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_people")
    )
    reported = catalog.select(
        "event_id",
        F.col("attending_count").alias("reported"),
        F.lit(True).alias("in_catalog"),
    )
    status = (
        F.when(F.col("in_catalog").isNull(), "not_in_catalog")
        .when(F.col("n_rows") == 0, "no_list")
        .when(F.col("reported").isNull(), "no_count")
        .when(F.col("n_people") < F.col("reported"), "list_shorter")
        .when(F.col("n_people") > F.col("reported"), "list_longer")
        .otherwise("equal")
    )
    joined = reported.join(attendance_counts, "event_id", "full").fillna(
        0, ["n_rows", "n_people"]
    )
    return joined.select(
        "event_id", "reported", "n_rows", "n_people", status.alias("status")
    )


def unmatched_event_cities(catalog: DataFrame, city_dictionary: DataFrame) -> DataFrame:
    """Return event cities that are missing from the dictionary and so cannot match any log line.

    The dictionary truncates multi-word names to their first word. ``cut_to`` is set when the
    city's first word is in the dictionary.
    """
    known_cities = city_dictionary.select(city_key("city").alias("city")).distinct()
    unmatched = (
        catalog.groupBy(city_key("city").alias("city"))
        .agg(F.count("*").alias("n_events"), F.sum("attending_count").alias("attends"))
        .filter(F.col("city") != "")
        .join(known_cities, "city", "left_anti")
        .withColumn("first_word", F.substring_index("city", " ", 1))
    )
    truncated_names = known_cities.select("city", "city").toDF("first_word", "cut_to")
    return (
        skew_join(unmatched, truncated_names, "first_word", "left")
        .drop("first_word")
        .fillna(0)
    )


def reposted_events(catalog: DataFrame) -> DataFrame:
    """Find events reposted under another id, whose attendance the summaries double-count.

    Postings are duplicates if name, description, city and start time all match, and name and start
    time are non-null. The smallest id is used as the ``original_id``.
    """
    content = F.to_json(
        F.struct("name", "description", "city", F.unix_micros("start_time"))
    )
    postings = materialize(
        catalog.dropna(subset=["name", "start_time"]).select(
            "event_id", "attending_count", F.unhex(F.sha2(content, 256)).alias("digest")
        )
    )
    duplicates = (
        postings.groupBy("digest")
        .agg(F.min("event_id").alias("original_id"), F.count("*").alias("n_postings"))
        .filter(F.col("n_postings") > 1)
    )
    return (
        skew_join(postings, duplicates, "digest")
        .filter(F.col("event_id") != F.col("original_id"))
        .select("event_id", "original_id", "n_postings", "attending_count")
    )


def search_agreement(
    tags: DataFrame, hits: DataFrame, catalog: DataFrame, search_pages: DataFrame
) -> DataFrame:
    """Count the events found by the service, by local matching and by both, per searched tag.

    ``search_pages`` holds the valid parsed pages. ``recall`` is the fraction of catalog events
    returned by the service that local matching also finds.
    """
    join_key = ["tag", "event_id"]
    # An empty page yields a row with a null event_id, which marks its tag as searched.
    results = search_pages.select(
        "tag", F.explode_outer("records.id").alias("event_id")
    ).distinct()
    catalog_ids = catalog.select("event_id", F.lit(True).alias("known"))
    remote = skew_join(results, catalog_ids, "event_id", "left").withColumn(
        "remote", F.lit(True)
    )
    local = hits.select(*join_key, F.lit(True).alias("local"))
    counts = (
        remote.join(local, join_key, "full")
        .groupBy("tag")
        .agg(
            F.bool_or("remote").alias("searched"),
            F.count_if(F.col("remote") & F.col("event_id").isNotNull()).alias(
                "n_service"
            ),
            F.count("known").alias("n_known"),
            F.count("local").alias("n_local"),
            F.count_if(F.col("remote") & F.col("local")).alias("n_both"),
        )
    )
    searched_tags = (
        counts.filter("searched").drop("searched").join(tags, "tag", "left_semi")
    )
    return searched_tags.withColumn("recall", F.try_divide("n_both", "n_known"))
