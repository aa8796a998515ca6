"""Formatters for the four text reports. Each returned row is one report entry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.common.ranking import collect_by_rank, with_global_row_number
from turnout.functions.text import printed

# Report formats. Downstream consumers depend on the exact whitespace.
CITY_DAY_HEADING = "####_%s_%s"
TAG_LINE_START = "Tag : "
UNIQUE_TAGS_TITLE = "Unique tags: "
SUMMARY_LINE = (
    "TAG : %s,      CITY : %s,      DATE : %s,      ATTENDS : %s,        TOKEN_MAP : %s"
)
ATTENDEE_COLUMNS = ("count", "id", "name")
MIN_CELL_WIDTH = 3
MAX_CELL_WIDTH = 20
ELLIPSIS = "..."


def report_city_day_tags(tag_sets: DataFrame) -> DataFrame:
    """Format each group's heading and tag lines as a single value so they stay together."""
    heading = F.format_string(CITY_DAY_HEADING, printed("city"), "date")
    value = F.concat_ws("\n" + TAG_LINE_START, heading, "tags")
    return tag_sets.select("city", "date", value.alias("value"))


def report_unique_tags(tags: DataFrame) -> DataFrame:
    """Return the title at ``position`` 0, followed by the tags in global sort order."""
    title = tags.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).cast("string")
    )
    lines = with_global_row_number(
        tags.select("tag").union(title), [F.asc_nulls_first("tag")], "number"
    )
    return lines.select(
        (F.col("number") - 1).alias("position"),
        F.coalesce("tag", F.lit(UNIQUE_TAGS_TITLE)).alias("value"),
    )


def report_event_summary(summary: DataFrame) -> DataFrame:
    """Format one line per group, with a trailing space after every token entry."""
    entries = F.when(F.col("top_tokens") == "", "").otherwise(
        F.concat("top_tokens", F.lit(" "))
    )
    value = F.format_string(SUMMARY_LINE, "tag", "city", "date", "attends", entries)
    return summary.select("tag", "city", "date", value.alias("value"))


def _format_cell(name: str) -> Column:
    text = printed(name)
    truncated = F.concat(
        F.substring(text, 1, MAX_CELL_WIDTH - len(ELLIPSIS)), F.lit(ELLIPSIS)
    )
    return (
        F.when(F.length(text) > MAX_CELL_WIDTH, truncated).otherwise(text).alias(name)
    )


def report_attendees(leaderboard: DataFrame) -> DataFrame:
    """Return the leaderboard with ids and names formatted as in the text table."""
    return leaderboard.select("rank", "count", _format_cell("id"), _format_cell("name"))


def attendee_table(leaderboard: DataFrame) -> DataFrame:
    """Render the leaderboard as a right-aligned ASCII table in a single ``value``."""
    cells = [_format_cell(name) for name in ATTENDEE_COLUMNS]
    widths = [
        F.greatest(F.max(F.length(cell)), F.lit(max(len(name), MIN_CELL_WIDTH)))
        for name, cell in zip(ATTENDEE_COLUMNS, cells)
    ]
    table = leaderboard.agg(
        collect_by_rank(F.array(*cells)).alias("rows"), F.array(*widths).alias("widths")
    )

    def format_row(values: Column, fill: str = " ", sep: str = "|") -> Column:
        padded = F.zip_with(
            values, "widths", lambda text, width: F.lpad(text, width, fill)
        )
        return F.concat(F.lit(sep), F.array_join(padded, sep), F.lit(sep))

    border = format_row(F.lit([""] * len(cells)), "-", "+")
    header = format_row(F.lit(list(ATTENDEE_COLUMNS)))
    body = F.transform("rows", lambda row: format_row(row))
    return table.select(
        F.concat_ws("\n", border, header, border, body, border).alias("value")
    )
