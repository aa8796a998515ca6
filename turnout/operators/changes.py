"""Compute incremental changes to stored results. The caller is responsible for writing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.common.ranking import range_partition_and_sort
from turnout.common.skew import broadcast_if_small, skew_join
from turnout.common.storage import materialize
from turnout.operators import events
from turnout.operators.events import GROUP_KEY, RECORD_ORDER, VALUE_COLUMNS
from turnout.operators.tags import CITY_DAY
from turnout.operators.words import event_summary


def tag_set_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the merged tag sets that ``incoming`` adds (``inserted``) or extends (``updated``)."""
    old_tags = F.col("old_tags")
    joined = skew_join(
        incoming, existing.withColumnRenamed("tags", "old_tags"), CITY_DAY, "left"
    )
    merged = joined.withColumn(
        "tags", F.sort_array(F.array_union("tags", F.coalesce(old_tags, "tags")))
    )
    change = F.when(old_tags.isNull(), "inserted").when(
        F.size("tags") > F.size(old_tags), "updated"
    )
    return merged.select(*CITY_DAY, "tags", change.alias("change")).dropna(
        subset="change"
    )


def get_latest_events(records: DataFrame) -> DataFrame:
    """Return the latest record for each event across all tags, in the catalog schema."""
    return events.get_latest_records(records.drop("tag"), ["event_id"]).select(
        "event_id", *VALUE_COLUMNS
    )


def catalog_changes(catalog: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Return the events to upsert into the catalog: new (``inserted``) or changed (``updated``)."""
    existing = catalog.select("event_id", F.struct(*VALUE_COLUMNS).alias("old"))
    change = F.when(F.col("old").isNull(), "inserted").when(
        F.col("old") != F.struct(*VALUE_COLUMNS), "updated"
    )
    joined = latest_events.join(existing, "event_id", "left")
    return joined.select("event_id", *VALUE_COLUMNS, change.alias("change")).dropna(
        subset="change"
    )


def get_affected_groups(tags: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the event summary group keys for the old and new versions of changed events."""
    hits = events.search_events(tags, events.normalize_events(versions))
    return broadcast_if_small(hits.select(*GROUP_KEY).distinct())


def summary_changes(
    existing: DataFrame, groups: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute summary inserts, updates and deletes for ``groups`` from the current ``catalog``.

    ``existing`` holds the stored summary rows for these groups. Only events in their cities and
    dates are searched again, and words are counted only for the groups themselves.
    """
    city_days = broadcast_if_small(groups.select(*CITY_DAY).distinct())
    candidate_events = skew_join(
        events.normalize_events(catalog), city_days, CITY_DAY, "left_semi"
    )
    candidate_events = materialize(candidate_events)
    hits = events.search_events(groups.select("tag").distinct(), candidate_events)
    group_hits = materialize(skew_join(hits, groups, GROUP_KEY, "left_semi"))
    new_summary = event_summary(events.with_texts(group_hits, candidate_events))
    old_summary = existing.withColumnsRenamed(
        {"attends": "old_attends", "top_tokens": "old_tokens"}
    )
    change = (
        F.when(F.col("old_attends").isNull(), "inserted")
        .when(F.col("attends").isNull(), "deleted")
        .when(F.col("attends") != F.col("old_attends"), "updated")
        .when(F.col("top_tokens") != F.col("old_tokens"), "updated")
    )
    return (
        old_summary.join(new_summary, GROUP_KEY, "full")
        .select(
            *GROUP_KEY, change.alias("change"), "old_attends", "attends", "top_tokens"
        )
        .dropna(subset="change")
    )


def event_change_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each event's attending count, city and start time.

    A version is a run of consecutive snapshots with the same values. Runs are detected within
    evenly sized range partitions and then merged across partition boundaries, so an event with
    many snapshots is spread over many tasks.
    """
    state = F.struct("attending_count", "city", "start_time").alias("state")
    snapshots = records.dropna(subset="event_id").select(
        "event_id", *RECORD_ORDER, state
    )
    segment_key = ["event_id", "_slice"]
    segment_window = Window.partitionBy(*segment_key).orderBy("_index")
    runs = materialize(
        range_partition_and_sort(materialize(snapshots), ["event_id", *RECORD_ORDER])
        .withColumn(
            "differs", ~F.col("state").eqNullSafe(F.lag("state").over(segment_window))
        )
        .withColumn("run", F.count_if("differs").over(segment_window))
        .groupBy(*segment_key, "run", "state")
        .agg(F.min("fetched_at").alias("first_at"), F.count("*").alias("n"))
    )

    segments = runs.groupBy(*segment_key).agg(
        F.max("run").alias("n_runs"),
        F.min_by("state", "run").alias("first"),
        F.max_by("state", "run").alias("last"),
    )
    event_window = Window.partitionBy("event_id").orderBy("_slice")
    continues_run = (
        F.col("first").eqNullSafe(F.lag("last").over(event_window)).cast("int")
    )
    version_offsets = segments.withColumn(
        "n_new", F.col("n_runs") - continues_run
    ).select(
        *segment_key,
        (F.sum("n_new").over(event_window) - F.col("n_runs")).alias("shift"),
    )

    version = (F.col("run") + F.col("shift")).cast("int").alias("version")
    versions = (
        runs.join(version_offsets, segment_key)
        .groupBy("event_id", version, "state")
        .agg(F.min("first_at").alias("valid_from"), F.sum("n").alias("n_sightings"))
    )
    end_times = versions.select(
        "event_id",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["event_id", "version"], "left").select(
        "event_id", "version", "state.*", "valid_from", "valid_to", "n_sightings"
    )
