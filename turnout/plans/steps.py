"""Intermediate steps of the main jobs, exposed as standalone jobs for tracing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import (
    attendees,
    dictionaries,
    events,
    logs,
    nesting,
    tags,
    words,
)
from turnout.plans.inputs import Inputs, with_joined_tags
from turnout.plans.search import HIT_COLUMNS
from turnout.sources import pages
from turnout.sources.tables import read_table


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag dictionary lines with all header rows removed."""
    return dictionaries.drop_header(read_table(spark, data_dir, "tag_lines"))


def last_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last definition of each tag-list id, as written in the dictionary."""
    definitions = dictionaries.parse_tag_definitions(
        read_table(spark, data_dir, "tag_lines"), "drop"
    )
    return dictionaries.last_value_per_key(definitions)


def join_log_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join log lines to their tag lists, dropping lines with an unknown tag-list id."""
    inputs = Inputs(spark, data_dir)
    logs_with_tags = logs.join_log_tags(inputs.logs, inputs.tag_dictionary, "drop")
    return with_joined_tags(logs_with_tags.select("line_no", "tags_id", "tags"))


def join_log_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the city name to each valid log line, or null if the city is unknown."""
    inputs = Inputs(spark, data_dir)
    logs_with_city = logs.join_log_cities(inputs.logs, inputs.city_dictionary)
    return logs_with_city.select("line_no", "city_id", "city")


def explode_log_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a tag on a log line."""
    occurrences = tags.explode_log_tags(Inputs(spark, data_dir).enriched)
    return occurrences.select("line_no", "city", "date", "tag")


def union_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag set for each city and day without writing any output."""
    return with_joined_tags(
        tags.union_tag_sets(Inputs(spark, data_dir).traffic("date"))
    )


def drop_null_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries on each valid attendee page before and after dropping nulls."""
    parsed = pages.parse_valid_pages(read_table(spark, data_dir, "attendee_pages"))
    cleaned = pages.drop_null_records(parsed.withColumn("n_entries", F.size("records")))
    return cleaned.select(
        "page_id", "event_id", "n_entries", F.size("records").alias("n_records")
    )


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each tag's nested event list into one row per search hit."""
    inputs = Inputs(spark, data_dir).keeping("tags")
    nested = nesting.nest_events_by_tag(inputs.tags, inputs.hits)
    return nesting.flatten_events(nested).select(*HIT_COLUMNS)


def flatten_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each search hit's nested attendee list into one row per entry."""
    inputs = Inputs(spark, data_dir)
    nested = nesting.nest_attendees_by_event(inputs.hits, inputs.attendance)
    return nesting.flatten_attendees(nested)


def sum_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched events and sum their attendance per tag, city and day."""
    return events.sum_attendance(Inputs(spark, data_dir).hits)


def tokenize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each event description without normalizing the tokens."""
    catalog = Inputs(spark, data_dir).catalog
    return words.tokenize_descriptions(catalog.select("event_id", "description"))


def drop_numeric_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description tokens, excluding digit-only tokens."""
    return words.drop_numeric_tokens(tokenize_descriptions(spark, data_dir))


def drop_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description tokens, excluding numbers and stop words."""
    return words.drop_stop_words(drop_numeric_tokens(spark, data_dir))


def top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent description tokens per tag, city and day, one per row."""
    inputs = Inputs(spark, data_dir)
    return events.compute_per_term(
        inputs.tags,
        inputs.events,
        lambda hits: words.top_tokens(words.count_tokens(hits)),
    )


def count_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each attendee's appearances in the attendee lists of matched events."""
    inputs = Inputs(spark, data_dir)
    return attendees.count_attendees(inputs.hits, inputs.attendance)


def top_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent attendees without writing any output."""
    return attendees.top_attendees(count_attendees(spark, data_dir))
