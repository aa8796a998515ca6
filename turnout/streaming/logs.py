"""Streaming jobs over raw log lines. Lookup tables are read once, at job startup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.common.commits import AppendTable, KeyedTable
from turnout.common.skew import broadcast_if_small, skew_join
from turnout.common.storage import Folder, materialize, materialize_with_size
from turnout.common.validation import Quarantine, quarantine_table
from turnout.functions import times
from turnout.operators.audits import LATE_AFTER_HOURS
from turnout.operators.logs import enrich_logs, load_logs, parse_log_lines
from turnout.operators.tags import CITY_DAY, explode_interests, explode_log_tags
from turnout.streaming.base import (
    StreamJob,
    deduplicate_stream,
    join_static_table,
    start_query,
)

_NUM_SALT_BUCKETS = 256


def _load_tagged_logs(lines: DataFrame, tag_dictionary: DataFrame) -> DataFrame:
    return join_static_table(load_logs(lines, "drop"), tag_dictionary, "tags_id")


def _load_enriched_logs(
    lines: DataFrame, tag_dictionary: DataFrame, city_dictionary: DataFrame
) -> DataFrame:
    logs_with_city = join_static_table(
        load_logs(lines, "drop"), city_dictionary, "city_id", "left"
    )
    return join_static_table(logs_with_city, tag_dictionary, "tags_id")


def start_log_enrichment(
    lines: DataFrame,
    tag_dictionary: DataFrame,
    city_dictionary: DataFrame,
    folder: Folder,
    every: str | None = None,
) -> StreamJob:
    """Append deduplicated valid lines to ``enriched_logs`` and all invalid lines to ``quarantine``.

    The state store holds only digests. Deduplication runs on a salted key first, so that a
    heavily duplicated line is spread across tasks instead of causing skew.
    """
    output_table = AppendTable(
        folder / "enriched_logs",
        "line string, date string, logged_at timestamp, city string, tags array<string>",
    )
    rejects_table = quarantine_table(folder)
    tag_dictionary, city_dictionary = materialize(tag_dictionary), materialize(
        city_dictionary
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Quarantine(
            lambda invalid_rows: rejects_table.append(invalid_rows, batch_id)
        ) as quarantine:
            logs = load_logs(batch_df, quarantine, keep_text=True)
            output_table.append(
                enrich_logs(logs, tag_dictionary, city_dictionary, quarantine), batch_id
            )

    known_tag_ids = tag_dictionary.select("tags_id", F.lit(True).alias("is_known"))
    parsed_lines = parse_log_lines(lines.select("line_no", "line"), keep_text=True)
    # Include the line number in an invalid line's digest so it is never dropped as a duplicate.
    is_invalid = F.col("reason").isNotNull() | F.col("is_known").isNull()
    dedup_key = F.concat_ws("\n", F.when(is_invalid, F.col("line_no")), "line")
    deduplicated_lines = (
        join_static_table(parsed_lines, known_tag_ids, "tags_id", "left")
        .select(
            "line_no",
            "line",
            F.unhex(F.sha2(dedup_key, 256)).alias("digest"),
            F.pmod(F.hash("line_no"), F.lit(_NUM_SALT_BUCKETS)).alias("lane"),
        )
        .dropDuplicates(["digest", "lane"])
        .dropDuplicates(["digest"])
        .select("line_no", "line")
    )
    return StreamJob(
        start_query(deduplicated_lines, folder, write_batch, every, "append"),
        output_table.read,
    )


def start_tag_sets(
    lines: DataFrame,
    tag_dictionary: DataFrame,
    city_dictionary: DataFrame,
    folder: Folder,
    every: str | None = None,
) -> StreamJob:
    """Incrementally maintain ``tags`` and ``n_lines`` for each city and date.

    The state store and output table hold one row per city, date and tag, so row size does not
    grow with the tag set. The row with a null tag holds the group's total line count.
    """
    key_columns = [*CITY_DAY, "tag"]
    output_table = KeyedTable(
        folder / "city_day_tags",
        "city string, date string, tag string, n_lines bigint",
        key_columns,
    )
    tags_with_null = F.array_append(
        F.array_distinct("tags"), F.lit(None).cast("string")
    )
    counts = (
        _load_enriched_logs(lines, tag_dictionary, city_dictionary)
        .withColumn("tag", F.explode(tags_with_null))
        .groupBy(*key_columns)
        .agg(F.count("*").alias("n_lines"))
    )

    def read_tag_sets() -> DataFrame:
        by_city_day = output_table.read().groupBy(*CITY_DAY)
        return by_city_day.agg(
            F.sort_array(F.collect_list("tag")).alias("tags"),
            F.max("n_lines").alias("n_lines"),
        )

    return StreamJob(
        start_query(counts, folder, output_table.replace, every), read_tag_sets
    )


def start_tag_queue(
    lines: DataFrame,
    tag_dictionary: DataFrame,
    folder: Folder,
    every: str | None = None,
) -> StreamJob:
    """Append each tag to ``search_queue`` once, with a line number from its first micro-batch."""
    queue_table = AppendTable(folder / "search_queue", "tag string, line_no bigint")
    log_tags = explode_log_tags(_load_tagged_logs(lines, tag_dictionary))
    new_tags = deduplicate_stream(log_tags, ["tag"], F.min("line_no").alias("line_no"))
    return StreamJob(
        start_query(new_tags, folder, queue_table.append, every), queue_table.read
    )


def start_hourly_counts(
    lines: DataFrame,
    tag_dictionary: DataFrame,
    folder: Folder,
    every: str | None = None,
    late_after_hours: int = LATE_AFTER_HOURS,
) -> StreamJob:
    """Count lines per tag and UTC event-time hour, counting late arrivals separately."""
    key_columns = ["hour_start", "tag"]
    output_table = KeyedTable(
        folder / "hourly_tag_counts",
        "hour_start timestamp, tag string, n_lines bigint, n_late bigint",
        key_columns,
    )
    delay_micros = times.micros_between("logged_at", "arrived_at")
    hourly_logs = (
        _load_tagged_logs(lines, tag_dictionary)
        .dropna(subset="logged_at")
        .select(
            times.utc_hour("logged_at").alias("hour_start"),
            (delay_micros > late_after_hours * times.MICROS_PER_HOUR).alias("is_late"),
            "tags",
        )
    )
    counts = (
        explode_interests(hourly_logs)
        .groupBy(*key_columns)
        .agg(
            F.count_if(~F.col("is_late")).alias("n_lines"),
            F.count_if("is_late").alias("n_late"),
        )
    )
    return StreamJob(
        start_query(counts, folder, output_table.replace, every), output_table.read
    )


def start_burst_detection(
    lines: DataFrame,
    tag_dictionary: DataFrame,
    city_dictionary: DataFrame,
    folder: Folder,
    every: str | None = None,
    gap_minutes: int = 30,
    min_lines: int = 3,
) -> StreamJob:
    """Sessionize lines into bursts per city and tag, allowing gaps of up to ``gap_minutes``.

    Each micro-batch is pre-aggregated to one interval per time bucket of that length, since lines
    in the same bucket always belong to the same burst. The intervals are then merged with nearby
    stored bursts, so a late line can merge two bursts. Bursts with fewer than ``min_lines`` lines
    are also stored because they may still grow. The table is partitioned by burst end day, so a
    batch can prune partitions that are too old to merge with it.
    """
    key_columns = ["city", "tag"]
    gap_seconds = gap_minutes * 60
    bursts_table = KeyedTable(
        folder / "bursts",
        "city string, tag string, first_at timestamp, last_at timestamp, n_lines bigint",
        [*key_columns, "last_at"],
        part=times.periods_since_epoch("last_at", times.SECONDS_PER_DAY),
    )
    tag_dictionary, city_dictionary = materialize(tag_dictionary), materialize(
        city_dictionary
    )
    start_seconds = F.unix_seconds("first_at")
    end_seconds = F.unix_seconds("last_at")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_logs = enrich_logs(
            load_logs(batch_df, "drop"), tag_dictionary, city_dictionary, "drop"
        )
        event_time = F.col("logged_at")
        point_intervals = explode_interests(
            enriched_logs.dropna(subset=["city", "logged_at"])
        ).withColumns(
            {"first_at": event_time, "last_at": event_time, "n_lines": F.lit(1)}
        )
        intervals, size = materialize_with_size(
            _merge_intervals(
                point_intervals,
                key_columns,
                times.periods_since_epoch(event_time, gap_seconds),
            )
        )
        merge_bounds = intervals.groupBy(*key_columns).agg(
            (F.min(start_seconds) - gap_seconds).alias("reach_from"),
            (F.max(end_seconds) + gap_seconds).alias("reach_to"),
        )
        min_day = (
            (intervals.agg(F.min(start_seconds)).first()[0] or 0) - gap_seconds
        ) // times.SECONDS_PER_DAY
        recent_bursts = bursts_table.read(
            batch_id, parts=lambda day: size > 0 and day >= min_day
        )
        candidate_bursts = materialize(
            skew_join(
                recent_bursts, broadcast_if_small(merge_bounds, size), key_columns
            )
            .filter(
                (end_seconds >= F.col("reach_from"))
                & (start_seconds <= F.col("reach_to"))
            )
            .select(*intervals.columns)
        )
        window_spec = Window.partitionBy(*key_columns).orderBy("first_at")
        previous_max_end = F.max(end_seconds).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_intervals = intervals.union(candidate_bursts).withColumn(
            "after_gap", start_seconds - previous_max_end > gap_seconds
        )
        merged_bursts = _merge_intervals(
            flagged_intervals, key_columns, F.count_if("after_gap").over(window_spec)
        )
        bursts_table.replace(merged_bursts, batch_id, remove=candidate_bursts)

    query = start_query(lines, folder, write_batch, every, has_state=False)
    return StreamJob(
        query, lambda: bursts_table.read().filter(F.col("n_lines") >= min_lines)
    )


def _merge_intervals(
    intervals: DataFrame, key_columns: Sequence[str], group_id: Column
) -> DataFrame:
    """Merge intervals with the same key and ``group_id`` into a single interval."""
    return (
        intervals.withColumn("number", group_id)
        .groupBy(*key_columns, "number")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_lines").alias("n_lines"),
        )
        .drop("number")
    )
