"""Streaming jobs over ingested search pages and attendee pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.common.commits import AppendTable, KeyedTable, materialize_with_keys
from turnout.common.skew import skew_join
from turnout.common.storage import Folder, materialize
from turnout.common.validation import Quarantine, quarantine_table
from turnout.functions import times
from turnout.functions.fields import pushdown_barrier
from turnout.operators import attendees, events
from turnout.operators.events import GROUP_KEY, RECORD_ORDER
from turnout.sources.pages import (
    ATTENDEE_RECORD_SCHEMA,
    drop_null_records,
    parse_valid_pages,
    load_event_pages,
    load_event_occurrences,
)
from turnout.streaming.base import StreamJob, join_static_table, start_query


def start_attendance_totals(
    search_pages: DataFrame, folder: Folder, every: str | None = None
) -> StreamJob:
    """Maintain event and attendance totals per tag, city and date from each hit's latest record.

    A newer record retracts the hit from its previous group and adds it to its new group, so each
    micro-batch writes only the affected totals.
    """
    hit_key = ["tag", "event_id"]
    group_schema = "tag string, city string, date string"
    latest_table = KeyedTable(
        folder / "newest_records",
        f"{group_schema}, event_id string, attending_count int, "
        "fetched_at timestamp, page_id bigint, pos int",
        hit_key,
    )
    totals_table = KeyedTable(
        folder / "totals", f"{group_schema}, n_events bigint, attends bigint", GROUP_KEY
    )
    rejects_table = quarantine_table(folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Quarantine(
            lambda invalid_rows: rejects_table.append(invalid_rows, batch_id)
        ) as quarantine:
            records = load_event_pages(batch_df, quarantine).drop(*events.TEXT_COLUMNS)
        incoming = events.normalize_events(events.get_latest_records(records, hit_key))
        incoming, incoming_keys = materialize_with_keys(incoming, hit_key)
        existing = latest_table.read(batch_id, incoming_keys).select(
            *hit_key, F.struct("*").alias("old")
        )
        is_newer = F.struct(*RECORD_ORDER) > F.struct(
            *(f"old.{name}" for name in RECORD_ORDER)
        )
        upserts = materialize(
            incoming.join(existing, hit_key, "left").filter(F.isnull("old") | is_newer)
        )

        retractions = events.sum_attendance(
            upserts.dropna(subset="old").select("old.*")
        )
        deltas = events.sum_attendance(upserts).union(
            retractions.select(*GROUP_KEY, -F.col("n_events"), -F.col("attends"))
        )
        deltas, affected_keys = materialize_with_keys(deltas, GROUP_KEY)
        updated_totals = (
            deltas.unionByName(totals_table.read(batch_id, affected_keys))
            .groupBy(*GROUP_KEY)
            .agg(F.sum("n_events").alias("n_events"), F.sum("attends").alias("attends"))
        )
        is_empty = F.col("n_events") == 0
        latest_table.replace(upserts.drop("old"), batch_id)
        totals_table.replace(
            updated_totals.filter(~is_empty),
            batch_id,
            remove=updated_totals.filter(is_empty),
        )

    return StreamJob(
        start_query(search_pages, folder, write_batch, every, has_state=False),
        totals_table.read,
    )


def start_page_matching(
    search_pages: DataFrame,
    attendee_pages: DataFrame,
    folder: Folder,
    every: str | None = None,
    within_hours: int = 6,
) -> StreamJob:
    """Append matches between event occurrences and attendee pages up to ``within_hours`` later.

    Occurrences and page summaries are each stored once, partitioned by day. Each micro-batch is
    joined to the partitions in its match window, regardless of how late it arrives, and the
    query itself is stateless.
    """
    matches_table = AppendTable(
        folder / "matches",
        "search_page_id bigint, attendee_page_id bigint, tag string, event_id string, "
        "n_attendees int",
    )
    history_table = KeyedTable(
        folder / "history",
        "page_id bigint, event_id string, fetched_at timestamp, is_sighting boolean, tag string, "
        "n_attendees int",
        ["page_id", "event_id", "fetched_at", "is_sighting"],
        part=times.periods_since_epoch("fetched_at", times.SECONDS_PER_DAY),
    )
    window_seconds = within_hours * times.SECONDS_PER_HOUR
    window_start = F.unix_seconds("fetched_at") - F.when(
        F.col("is_sighting"), 0
    ).otherwise(window_seconds)
    window_days = F.sequence(
        *(
            F.floor(bound / times.SECONDS_PER_DAY)
            for bound in (window_start, window_start + window_seconds)
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_days = {
            day
            for (day,) in batch_df.select(F.explode(window_days)).distinct().collect()
        }
        history = history_table.read(batch_id, parts=partition_days.__contains__)
        occurrence_matches = _join_occurrences_to_pages(
            batch_df, batch_df.unionByName(history), within_hours
        )
        matches_table.append(
            occurrence_matches.union(
                _join_occurrences_to_pages(history, batch_df, within_hours)
            ),
            batch_id,
        )
        history_table.replace(batch_df, batch_id)

    page_summaries = drop_null_records(parse_valid_pages(attendee_pages)).select(
        "page_id", "event_id", "fetched_at", F.size("records").alias("n_attendees")
    )
    combined_stream = load_event_occurrences(search_pages).unionByName(
        page_summaries, allowMissingColumns=True
    )
    combined_stream = combined_stream.withColumn("is_sighting", F.isnull("n_attendees"))
    return StreamJob(
        start_query(combined_stream, folder, write_batch, every, "append"),
        matches_table.read,
    )


def _join_occurrences_to_pages(
    left_df: DataFrame, right_df: DataFrame, within_hours: int
) -> DataFrame:
    """Join the event occurrences in ``left_df`` to the attendee pages in ``right_df``.

    The join key includes a time bucket, so each page is compared only with nearby occurrences.
    """
    time_bucket = times.periods_since_epoch(
        "fetched_at", within_hours * times.SECONDS_PER_HOUR
    )
    occurrences = left_df.filter("is_sighting").select(
        F.col("page_id").alias("search_page_id"),
        "tag",
        F.col("fetched_at").alias("seen_at"),
        "event_id",
        time_bucket.alias("slot"),
    )
    page_summaries = right_df.filter(~F.col("is_sighting")).select(
        F.col("page_id").alias("attendee_page_id"),
        "event_id",
        "fetched_at",
        "n_attendees",
        F.explode(F.array(time_bucket - 1, time_bucket)).alias("slot"),
    )
    delay_micros = times.micros_between("seen_at", "fetched_at")
    candidate_pairs = skew_join(occurrences, page_summaries, ["event_id", "slot"])
    return candidate_pairs.filter(
        delay_micros.between(0, within_hours * times.MICROS_PER_HOUR)
    )


def _deduplicate_page_records(pages: DataFrame) -> DataFrame:
    """Deduplicate each page's records by sorting, avoiding ``array_distinct``'s quadratic cost."""
    with_sorted_records = pages.select(
        "*", pushdown_barrier(_sorted=F.sort_array("records"))
    )
    distinct_records = F.filter(
        "_sorted", lambda record, index: ~record.eqNullSafe(F.get("_sorted", index - 1))
    )
    return with_sorted_records.withColumn("records", distinct_records).drop("_sorted")


def start_leaderboard(
    attendee_pages: DataFrame,
    hits: DataFrame,
    folder: Folder,
    every: str | None = None,
    k: int = attendees.LEADERBOARD_SIZE,
) -> StreamJob:
    """Publish the top ``k`` attendees after each micro-batch, ignoring duplicate records.

    Counts never decrease, so only the previous top ``k`` and the attendees updated in this batch
    need to be ranked.
    """
    leaderboard_table = AppendTable(
        folder / "leaderboards", "rank int, count bigint, id string, name string"
    )

    def write_batch(updated_counts: DataFrame, batch_id: int) -> None:
        candidates = updated_counts.unionByName(
            leaderboard_table.read_latest(before=batch_id).drop("rank")
        )
        counts = candidates.groupBy("id", "name").agg(F.max("count").alias("count"))
        leaderboard_table.append(attendees.top_attendees(counts, k), batch_id)

    pages = _deduplicate_page_records(
        drop_null_records(parse_valid_pages(attendee_pages, ATTENDEE_RECORD_SCHEMA))
    )
    counts = (
        join_static_table(pages, attendees.count_hits_per_event(hits), "event_id")
        .select("event_id", "n_hits", F.inline("records"))
        .dropDuplicates(["event_id", "id", "name"])
        .groupBy("id", "name")
        .agg(F.sum("n_hits").alias("count"))
    )
    return StreamJob(
        start_query(counts, folder, write_batch, every), leaderboard_table.read_latest
    )
