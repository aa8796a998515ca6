"""Jobs that write one of the four text reports and return its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.common.storage import materialize, output_folder
from turnout.operators import attendees, reports, tags, words
from turnout.plans.inputs import Inputs


def _write(report_df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    report_df = materialize(report_df)
    (output_folder(report_df.sparkSession, output_dir) / name).write_text(report_df)
    return report_df


def report_city_day_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report of tags per city and day."""
    tag_sets = tags.union_tag_sets(Inputs(spark, data_dir).traffic("date"))
    return _write(
        reports.report_city_day_tags(tag_sets), output_dir, "city_day_tags_report"
    )


def report_unique_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sorted report of distinct tags in the log."""
    report_df = reports.report_unique_tags(Inputs(spark, data_dir).tags)
    return _write(report_df, output_dir, "unique_tags_report")


def report_event_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report of attendance and top words per tag, city and day."""
    inputs = Inputs(spark, data_dir)
    summary = words.summarize_search(inputs.tags, inputs.events)
    return _write(
        reports.report_event_summary(summary), output_dir, "event_summary_report"
    )


def report_attendees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the top 20 attendees as a text table with cells truncated to 20 characters."""
    inputs = Inputs(spark, data_dir)
    leaderboard = materialize(
        attendees.attendee_leaderboard(inputs.hits, inputs.attendance)
    )
    report_dir = output_folder(spark, output_dir) / "top_attendees_report"
    report_dir.write_text(reports.attendee_table(leaderboard))
    return reports.report_attendees(leaderboard)
