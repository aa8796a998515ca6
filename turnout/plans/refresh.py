"""Jobs that incrementally update stored tables as new log lines and pages arrive.

Each job runs an initial load only if its table is missing from ``output_dir``, then commits only
the changes. Reruns on the same folder are idempotent, whether or not the previous run completed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.common.commits import AppendTable, KeyedTable, materialize_with_keys
from turnout.common.skew import broadcast_if_small, skew_join
from turnout.common.storage import (
    Folder,
    materialize,
    materialize_with_size,
    output_folder,
)
from turnout.common.validation import flag_bad_rows, apply_bad_row_policy
from turnout.operators import attendees, changes, fetches, logs, tags, words
from turnout.operators.events import GROUP_KEY, normalize_events
from turnout.plans.inputs import Inputs, screened_inputs, with_joined_tags


def tag_set_table(output: Folder) -> KeyedTable:
    schema = "city string, date string, tags array<string>"
    return KeyedTable(output / "current_city_day_tags", schema, tags.CITY_DAY)


def catalog_table(output: Folder) -> KeyedTable:
    schema = (
        "event_id string, name string, description string, attending_count int, city string, "
        "start_time timestamp"
    )
    return KeyedTable(output / "current_event_catalog", schema, ["event_id"])


def summary_table(output: Folder) -> KeyedTable:
    schema = "tag string, city string, date string, attends bigint, top_tokens string"
    return KeyedTable(output / "current_event_summary", schema, GROUP_KEY)


def attendance_table(output: Folder) -> KeyedTable:
    schema = "event_id string, id string, name string, refreshed boolean"
    return KeyedTable(output / "current_attendance", schema, ["event_id"])


def _commit_changes(table: KeyedTable, changes_df: DataFrame) -> DataFrame:
    """Upsert the changed rows and return the full table with each row's ``change`` type."""
    changes_df, size = materialize_with_size(changes_df)
    table.replace(changes_df)
    change_types = broadcast_if_small(changes_df.select(*table.key, "change"), size)
    return skew_join(table.read(), change_types, table.key, "left").fillna(
        {"change": "unchanged"}
    )


def merge_city_day_tags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Merge the lines that have arrived since the last merge into the tags per city and day.

    After each commit, the latest arrival time is saved as a watermark. The next merge starts there
    unless ``since`` overrides it. Lines arriving at or after ``until`` are left for a later run.
    """
    inputs = Inputs(spark, data_dir)
    output = output_folder(spark, output_dir)
    table = tag_set_table(output)
    watermarks = AppendTable(output / "merged_up_to", "micros bigint")
    watermark = watermarks.read().agg(F.max("micros")).first()[0]
    lines = inputs.table("log_lines")
    arrived_at = F.col("arrived_at")
    if since or watermark is not None:
        lines = lines.filter(
            arrived_at >= (since or F.timestamp_micros(F.lit(watermark)))
        )
    if until:
        lines = lines.filter(arrived_at < until)

    logs_df = logs.load_logs(lines, "drop")
    tag_sets = tags.city_day_tags(
        logs_df, inputs.tag_dictionary, inputs.city_dictionary, "drop"
    )
    incoming, keys = materialize_with_keys(tag_sets, table.key)
    merged = _commit_changes(
        table, changes.tag_set_changes(table.read(matching=keys), incoming)
    )
    watermarks.append(
        lines.agg(F.max(F.unix_micros(arrived_at)).alias("micros")),
        table.next_commit() - 1,
    )
    return with_joined_tags(merged)


def upsert_event_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert each event's latest record from the search pages into the stored catalog."""
    output = output_folder(spark, output_dir)
    with screened_inputs(data_dir, output, strict) as inputs:
        reason = F.when(F.isnull("event_id"), "record_without_id")
        flagged = flag_bad_rows(inputs.event_records, reason, F.to_json(F.struct("*")))
        records = apply_bad_row_policy(
            flagged, "search_pages", inputs.on_bad, row_id="page_id"
        )
    table = catalog_table(output)
    if table.is_new():
        table.replace(inputs.catalog)
    latest, keys = materialize_with_keys(changes.get_latest_events(records), table.key)
    return _commit_changes(
        table, changes.catalog_changes(table.read(matching=keys), latest)
    )


def refresh_event_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the search pages' event changes to the stored summary and return the changed groups."""
    inputs = Inputs(spark, data_dir)
    output = output_folder(spark, output_dir)
    # The summary's source tags and events are stored alongside it. The summary and catalog share
    # commit numbers, so the catalog version that the summary reflects is known even if a run
    # was interrupted between the two commits.
    summary = summary_table(output)
    state = output / "event_summary_basis"
    search_tags = (state / "tags").table_once(lambda: inputs.tags)
    catalog = catalog_table(state)
    if catalog.is_new():
        catalog.replace(inputs.catalog)
    if summary.is_new():
        summary.replace(
            words.summarize_search(search_tags, normalize_events(catalog.read()))
        )

    latest, keys = materialize_with_keys(
        changes.get_latest_events(inputs.event_records), catalog.key
    )
    catalog.replace(changes.catalog_changes(catalog.read(matching=keys), latest))
    pending = broadcast_if_small(catalog.keys_changed(since=summary.next_commit()))
    versions = catalog.read(summary.next_commit(), pending).union(
        catalog.read(matching=pending)
    )
    affected_groups = changes.get_affected_groups(search_tags, versions)
    existing_df = summary.read(matching=affected_groups)
    changes_df = materialize(
        changes.summary_changes(existing_df, affected_groups, catalog.read())
    )
    is_deleted = F.col("change") == "deleted"
    summary.replace(
        changes_df.filter(~is_deleted),
        catalog.next_commit() - 1,
        remove=changes_df.filter(is_deleted),
    )
    return changes_df


def refresh_attendance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace stored attendee lists with each event's latest complete fetch in a single commit."""
    inputs = Inputs(spark, data_dir)
    table = attendance_table(output_folder(spark, output_dir))
    if table.is_new():
        table.replace(
            inputs.attendance.distinct().withColumn("refreshed", F.lit(False))
        )
    fetched_events, attendance = fetches.latest_attendee_lists(
        inputs.table("attendee_pages")
    )
    table.replace(
        attendance.withColumn("refreshed", F.lit(True)), remove=fetched_events
    )
    return table.read()


def event_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the version history of each event's attendance, city and start time across fetches."""
    history = changes.event_change_history(Inputs(spark, data_dir).event_records)
    return (output_folder(spark, output_dir) / "event_history").write_table(history)


def attendee_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attendees added to or removed from each event between consecutive complete fetches."""
    return fetches.attendee_list_changes(
        Inputs(spark, data_dir).table("attendee_pages")
    )


def search_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tags that need an initial search or a refresh, with their log traffic."""
    inputs = Inputs(spark, data_dir)
    traffic = tags.tag_traffic(inputs.logs, inputs.tag_dictionary)
    return fetches.find_fetch_backlog(traffic, inputs.table("search_pages"), "tag")


def attendee_list_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matched events whose attendee list still needs fetching, with their hit counts."""
    inputs = Inputs(spark, data_dir)
    hit_counts = attendees.count_hits_per_event(inputs.hits)
    return fetches.find_fetch_backlog(
        hit_counts, inputs.table("attendee_pages"), "event_id"
    )
