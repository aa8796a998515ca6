"""Streaming jobs that process all available input and then stop.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.common.storage import output_folder
from turnout.plans.inputs import Inputs, with_joined_tags
from turnout.sources.tables import read_stream
from turnout.streaming import logs, pages


def _load_stream_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return (
        read_stream(spark, data_dir, "log_lines"),
        inputs.tag_dictionary,
        inputs.city_dictionary,
    )


def stream_enrich_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and enrich incoming log lines, deduplicating redelivered lines."""
    folder = output_folder(spark, output_dir) / "stream_enrich_logs"
    job = logs.start_log_enrichment(*_load_stream_inputs(spark, data_dir), folder)
    return with_joined_tags(job.finish()).drop("n_tags")


def stream_city_day_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the tag set for each city and day as log lines arrive."""
    folder = output_folder(spark, output_dir) / "stream_city_day_tags"
    job = logs.start_tag_sets(*_load_stream_inputs(spark, data_dir), folder)
    return with_joined_tags(job.finish())


def stream_new_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add each tag to the search queue once, when it first appears in the log."""
    lines, tag_dictionary, _ = _load_stream_inputs(spark, data_dir)
    folder = output_folder(spark, output_dir) / "stream_new_tags"
    return logs.start_tag_queue(lines, tag_dictionary, folder).finish()


def stream_hourly_tag_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count incoming log lines per tag and hour, tracking late arrivals separately."""
    lines, tag_dictionary, _ = _load_stream_inputs(spark, data_dir)
    folder = output_folder(spark, output_dir) / "stream_hourly_tag_counts"
    return logs.start_hourly_counts(lines, tag_dictionary, folder).finish()


def stream_interest_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts of interest in a tag within a city."""
    folder = output_folder(spark, output_dir) / "stream_interest_bursts"
    return logs.start_burst_detection(
        *_load_stream_inputs(spark, data_dir), folder
    ).finish()


def stream_event_attendance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update attendance totals per tag, city and day as events are found, changed or moved."""
    folder = output_folder(spark, output_dir) / "stream_event_attendance"
    search_pages = read_stream(spark, data_dir, "search_pages")
    return pages.start_attendance_totals(search_pages, folder).finish()


def stream_match_attendee_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each event occurrence in search results to attendee pages fetched within six hours."""
    folder = output_folder(spark, output_dir) / "stream_match_attendee_pages"
    search_pages = read_stream(spark, data_dir, "search_pages")
    attendee_pages = read_stream(spark, data_dir, "attendee_pages")
    return pages.start_page_matching(search_pages, attendee_pages, folder).finish()


def stream_attendee_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of the top 20 attendees as attendee pages arrive."""
    folder = output_folder(spark, output_dir) / "stream_attendee_leaderboard"
    attendee_pages = read_stream(spark, data_dir, "attendee_pages")
    return pages.start_leaderboard(
        attendee_pages, Inputs(spark, data_dir).hits, folder
    ).finish()
