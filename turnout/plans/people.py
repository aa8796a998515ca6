"""Jobs for attendee rankings, profiles and graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.common.storage import output_folder
from turnout.operators import (
    attendees,
    audiences,
    audits,
    events,
    nesting,
    network,
    sketches,
    travel,
)
from turnout.plans.inputs import Inputs, screened_inputs
from turnout.sources.pages import load_event_occurrences


def attendee_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the top 20 attendees by number of appearances on the lists of matched events."""
    inputs = Inputs(spark, data_dir)
    leaderboard = attendees.attendee_leaderboard(inputs.hits, inputs.attendance)
    return (output_folder(spark, output_dir) / "attendee_leaderboard").write_table(
        leaderboard
    )


def attendee_leaderboard_distinct_events(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the top 20 attendees by number of distinct matched events."""
    inputs = Inputs(spark, data_dir)
    return attendees.attendee_leaderboard(
        inputs.hits, inputs.attendance, distinct_events=True
    )


def attendee_leaderboard_from_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the top 20 attendees, computed from the raw search and attendee pages."""
    output = output_folder(spark, output_dir)
    with screened_inputs(data_dir, output, strict) as inputs:
        occurrences = load_event_occurrences(
            inputs.table("search_pages"), inputs.on_bad
        )
        attendance = inputs.attendee_records.select("event_id", "id", "name").distinct()
    hits = events.hits_from_sightings(Inputs(spark, data_dir).tags, occurrences)
    leaderboard = attendees.attendee_leaderboard(hits, attendance)
    return (output / "attendee_leaderboard_from_pages").write_table(leaderboard)


def city_attendee_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent attendees of matched events in each city."""
    inputs = Inputs(spark, data_dir)
    return attendees.city_leaderboards(inputs.hits, inputs.attendance)


def sort_attendees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all attendees of matched events, sorted by number of appearances."""
    inputs = Inputs(spark, data_dir)
    ranking = attendees.sort_attendees(
        attendees.count_attendees(inputs.hits, inputs.attendance)
    )
    return (output_folder(spark, output_dir) / "attendee_ranking").write_table(ranking)


def join_event_attendees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each tag's audience: all attendance records of the events that the tag matches."""
    inputs = Inputs(spark, data_dir)
    audience = attendees.join_event_attendees(inputs.hits, inputs.attendance)
    return (output_folder(spark, output_dir) / "audience").write_table(audience)


def nest_attendees_by_event(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each hit with its nested attendee list, then unnest and summarize the lists."""
    inputs = Inputs(spark, data_dir)
    nested_df = nesting.nest_attendees_by_event(inputs.hits, inputs.attendance)
    stored_df = (output_folder(spark, output_dir) / "attendees_by_event").write_table(
        nested_df
    )
    return nesting.describe_attendee_lists(stored_df)


def attendance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each event's reported attendance with its attendee list."""
    inputs = Inputs(spark, data_dir)
    return audits.attendance_reconciliation(inputs.catalog, inputs.attendance)


def attendee_interest_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one profile per attendee: preferred name, event count and top three tags."""
    inputs = Inputs(spark, data_dir)
    profiles = audiences.attendee_interest_profiles(inputs.hits, inputs.attendance)
    return (output_folder(spark, output_dir) / "attendee_profiles").write_table(
        profiles
    )


def attendee_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, measured from each attendee's first event."""
    inputs = Inputs(spark, data_dir)
    return audiences.attendee_retention(inputs.catalog, inputs.attendance)


def attendee_travel_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each attendee's home city and break down each city's audience by origin."""
    inputs = Inputs(spark, data_dir)
    return travel.attendee_travel_flows(inputs.catalog, inputs.attendance)


def double_booked_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspicious accounts: attendees listed in different cities within two hours."""
    inputs = Inputs(spark, data_dir)
    return travel.double_booked_attendees(inputs.catalog, inputs.attendance)


def pick_events_for_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten matched events per city for a campaign, by incremental reach."""
    inputs = Inputs(spark, data_dir)
    matched_events = (
        events.search_events(inputs.tags, inputs.catalog).drop("tag").distinct()
    )
    return travel.pick_events_for_reach(matched_events, inputs.attendance)


def event_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event pairs with high audience overlap."""
    return audiences.event_audience_overlap(Inputs(spark, data_dir).attendance)


def frequent_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attendee pairs with at least four events in common."""
    return audiences.frequent_companions(Inputs(spark, data_dir).attendance)


def attendee_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of attendees linked by shared events."""
    return network.attendee_components(Inputs(spark, data_dir).attendance)


def attendee_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score attendees and events by centrality in the attendance graph."""
    return network.attendee_influence(Inputs(spark, data_dir).attendance)


def attendance_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the core of the attendance graph: frequent attendees and the events they share."""
    return network.attendance_core(Inputs(spark, data_dir).attendance)


def attendee_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attendee's distance from the top 20 attendees, in shared-event hops."""
    inputs = Inputs(spark, data_dir)
    leaderboard = attendees.attendee_leaderboard(inputs.hits, inputs.attendance)
    return network.attendee_reach(leaderboard, inputs.attendance)


def approx_tag_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct attendees across each tag's events."""
    inputs = Inputs(spark, data_dir)
    return sketches.approx_tag_audience(inputs.hits, inputs.attendance)


def approx_similar_tag_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag pairs with nearly identical audiences."""
    inputs = Inputs(spark, data_dir)
    return sketches.approx_similar_tag_audiences(inputs.hits, inputs.attendance)
