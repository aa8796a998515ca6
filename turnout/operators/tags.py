"""Distinct tags and tag counts from the log, overall and per city and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.common.skew import skew_join
from turnout.common.validation import BadRowPolicy
from turnout.functions.text import distinct_non_empty_tags
from turnout.operators.logs import enrich_logs, quarantine_unknown_tag_lists

CITY_DAY = ["city", "date"]


def explode_log_tags(enriched: DataFrame) -> DataFrame:
    """Explode ``tags`` into one row per ``tag``, keeping duplicates and empty tags."""
    return enriched.withColumn("tag", F.explode("tags")).drop("tags")


def explode_interests(enriched: DataFrame) -> DataFrame:
    """Explode ``tags`` into one row per distinct non-empty ``tag`` in the list."""
    return enriched.withColumn("tag", F.explode(distinct_non_empty_tags("tags"))).drop(
        "tags"
    )


def list_traffic(
    logs: DataFrame, tag_dictionary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_lines`` per known tag list and ``by``, aggregating before the dictionary join."""
    counts = logs.groupBy("tags_id", *by).agg(F.count("*").alias("n_lines"))
    return skew_join(counts, tag_dictionary, "tags_id")


def city_traffic(
    logs: DataFrame,
    tag_dictionary: DataFrame,
    city_dictionary: DataFrame,
    by: Sequence[Column | str] = (),
    on_missing: BadRowPolicy = "drop",
) -> DataFrame:
    """Return ``n_lines`` per tag list, city id and ``by``, enriched with ``tags`` and ``city``.

    Partial aggregation reduces a hot tag list to one row per city before any shuffle.
    ``line_no`` is the group's first line number.
    """
    on_missing = quarantine_unknown_tag_lists(logs, tag_dictionary, on_missing)
    counts = logs.groupBy("tags_id", "city_id", *by).agg(
        F.count("*").alias("n_lines"), F.min("line_no").alias("line_no")
    )
    return enrich_logs(counts, tag_dictionary, city_dictionary, on_missing)


def tag_traffic(
    logs: DataFrame, tag_dictionary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_lines`` per non-empty ``tag`` and ``by``, counting each line once per tag."""
    exploded = explode_interests(list_traffic(logs, tag_dictionary, by))
    return exploded.groupBy("tag", *by).agg(F.sum("n_lines").alias("n_lines"))


def distinct_tags(logs: DataFrame, tag_dictionary: DataFrame) -> DataFrame:
    """Return the distinct tags referenced by the log, exploding each list once, not per line."""
    referenced = tag_dictionary.join(
        logs.select("tags_id").distinct(), "tags_id", "left_semi"
    )
    return explode_log_tags(referenced).select("tag").distinct()


def tag_set_members(enriched: DataFrame) -> DataFrame:
    """Return distinct ``(city, date, tag)`` rows; an empty tag list yields a null tag."""
    return enriched.select(*CITY_DAY, F.explode_outer("tags").alias("tag")).distinct()


def collect_tag_sets(members: DataFrame) -> DataFrame:
    """Collect deduplicated tag rows into one sorted ``tags`` array per city and date."""
    return members.groupBy(*CITY_DAY).agg(
        F.sort_array(F.collect_list("tag")).alias("tags")
    )


def union_tag_sets(enriched: DataFrame) -> DataFrame:
    """Return ``(city, date, tags)`` with the sorted union of the tag lists per city and date.

    Deduplication includes the tag in the shuffle key, which spreads a hot city across all tasks.
    The task that collects an array receives only its distinct tags.
    """
    return collect_tag_sets(tag_set_members(enriched))


def city_day_tags(
    logs: DataFrame,
    tag_dictionary: DataFrame,
    city_dictionary: DataFrame,
    on_missing: BadRowPolicy = "error",
) -> DataFrame:
    """Return the distinct tags per city name and date. Unknown city ids are grouped under null."""
    return union_tag_sets(
        city_traffic(logs, tag_dictionary, city_dictionary, ["date"], on_missing)
    )
