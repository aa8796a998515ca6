"""End-to-end pipeline that builds four reports from three text inputs and an event source.

Each step publishes one folder under the output folder and is skipped if that folder exists. An
interrupted run therefore resumes where it stopped and never exposes a partially written report.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.common.concurrency import run_concurrently
from turnout.common.skew import broadcast_if_small, skew_join
from turnout.common.storage import Folder, materialize
from turnout.common.validation import Quarantine
from turnout.functions.text import printed
from turnout.operators import (
    attendees,
    dictionaries,
    events,
    logs,
    reports,
    tags,
    words,
)
from turnout.sources import paged_service, pages, text_files

REPORTS = ("city_day_tags", "unique_tags", "event_summary", "top_attendees")


class EventSource(Protocol):
    """Source of event and attendee data. ``work_dir`` persists across restarts."""

    def name(self) -> str: ...

    def files(self) -> list[str]: ...

    def hits(self, search_tags: DataFrame, work_dir: Folder) -> DataFrame: ...

    def summary_of(self, search_tags: DataFrame, hits: DataFrame) -> DataFrame: ...

    def attendance_of(self, hits: DataFrame, work_dir: Folder) -> DataFrame: ...


@dataclass(frozen=True)
class Snapshot:
    """Stored event catalog and attendee lists, searched by keyword. Hits omit the event text."""

    event_catalog: DataFrame
    attendance: DataFrame

    def name(self) -> str:
        return "snapshot"

    def files(self) -> list[str]:
        uris = [*self.event_catalog.inputFiles(), *self.attendance.inputFiles()]
        return [unquote(uri) for uri in uris]

    def hits(self, search_tags: DataFrame, work_dir: Folder) -> DataFrame:
        normalized_events = events.normalize_events(
            events.flatten_catalog(self.event_catalog)
        )
        return events.search_events(search_tags, normalized_events)

    def summary_of(self, search_tags: DataFrame, hits: DataFrame) -> DataFrame:
        term_hits = materialize(hits.withColumn("tag", F.lower("tag")).distinct())
        texts = self.event_catalog.select("event_id", "description").distinct()
        summary = words.event_summary(
            term_hits.join(texts, "event_id", "left"), sized_by=term_hits
        )
        return events.expand_to_spellings(
            summary, events.with_search_terms(search_tags)
        )

    def attendance_of(self, hits: DataFrame, work_dir: Folder) -> DataFrame:
        return self.attendance


@dataclass(frozen=True)
class LiveService:
    """Paginated service, queried once per tag and once per matched event."""

    service: paged_service.EventService
    pacing: paged_service.RequestPolicy = paged_service.RequestPolicy()

    def name(self) -> str:
        return f"{type(self.service).__module__}.{type(self.service).__qualname__}"

    def files(self) -> list[str]:
        return []

    def hits(self, search_tags: DataFrame, work_dir: Folder) -> DataFrame:
        landing = work_dir / "search_pages"
        pages_df = paged_service.crawl_tag_searches(
            search_tags, self.service, landing, self.pacing
        )
        return events.hits_from_records(
            search_tags, pages.load_event_pages(pages_df, "error")
        )

    def summary_of(self, search_tags: DataFrame, hits: DataFrame) -> DataFrame:
        return words.event_summary(hits)

    def attendance_of(self, hits: DataFrame, work_dir: Folder) -> DataFrame:
        landing = work_dir / "attendee_pages"
        pages_df = paged_service.crawl_attendee_lists(
            hits, self.service, landing, self.pacing
        )
        return pages.load_attendee_pages(pages_df, "error")


def _publish_report(
    folder: Folder,
    build_report: Callable[[], DataFrame],
    format_text: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Publish a report as ``text`` files and a Parquet ``table``, unless it already exists."""
    if not folder.exists():
        report_df = materialize(build_report())
        with folder.published() as staging:
            report_df.write.parquet((staging / "table").path)
            format_text(report_df).select("value").write.text((staging / "text").path)


def _read_tag_sets(
    log_path: str, tag_path: str, city_path: str, output: Folder, strict: bool
) -> DataFrame:
    """Return the ``tags`` for each city and day. No downstream step reads the raw text."""
    spark = output.spark
    lines = text_files.read_lines(spark, log_path).withColumn(
        "line_hash", F.xxhash64("line")
    )

    def write_bad_rows(bad_rows: DataFrame) -> DataFrame:
        return (
            bad_rows if strict else (output / "quarantine").table_once(lambda: bad_rows)
        )

    def read_lookup(
        loader: Callable[[DataFrame, Quarantine], DataFrame], path: str
    ) -> DataFrame:
        return loader(text_files.scan_text_lines(spark, path), quarantine)

    with Quarantine(write_bad_rows, strict) as quarantine:
        numbered_lines, tag_dictionary, city_dictionary = run_concurrently(
            spark,
            lambda: text_files.number_lines(logs.parse_log_lines(lines)),
            lambda: read_lookup(dictionaries.load_tag_dictionary, tag_path),
            lambda: broadcast_if_small(
                read_lookup(dictionaries.load_city_dictionary, city_path)
            ),
        )
        parsed_logs = logs.parse_timestamps(
            quarantine.take(numbered_lines, logs.SOURCE)
        )
        # Rescanned lines have no line numbers, so recover them by joining on the line hash.
        unmatched = logs.lines_with_unknown_tag_lists(
            lines, parsed_logs, tag_dictionary
        )
        join_keys = ["tags_id", "line_hash"]
        bad_lines = broadcast_if_small(
            unmatched.select(*join_keys, "reason", "text").distinct()
        )
        quarantine.take(skew_join(parsed_logs, bad_lines, join_keys), logs.SOURCE)
    traffic = tags.city_traffic(parsed_logs, tag_dictionary, city_dictionary, ["date"])
    return tags.collect_tag_sets(tags.tag_set_members(traffic))


def _get_work_folder(
    output: Folder, paths: list[str], source: EventSource, strict: bool
) -> Folder:
    """Return a work folder named by the run's fingerprint, so only an identical run can resume.

    The fingerprint covers the mode, the event source, and each input file's path, size and mtime.
    """
    files = output.spark.read.load(
        paths + source.files(), "binaryFile", recursiveFileLookup=True
    )
    (files_hash,) = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    fingerprint = strict, source.name(), paths, files_hash
    name = "work-" + hashlib.sha256(repr(fingerprint).encode()).hexdigest()[:12]
    if any(
        existing.startswith("work-") and existing != name for existing in output.names()
    ):
        raise FileExistsError(
            f"{output.path} holds a run in another mode, from another source or over other files"
        )
    return output / name


def run(
    log_path: str,
    tag_path: str,
    city_path: str,
    source: EventSource,
    output: Folder,
    strict: bool = True,
) -> None:
    """Write the four reports to ``output/reports``.

    In strict mode, an invalid line fails the run before anything is written. Otherwise invalid
    lines go to ``output/quarantine``. The summary and the leaderboard use the same persisted hits.
    """
    work_dir = _get_work_folder(output, [log_path, tag_path, city_path], source, strict)
    if not strict:
        # The quarantine is written first, so record the fingerprint now to prevent a run with
        # different inputs from reusing it.
        work_dir.create()
    city_day_dir, tags_dir, summary_dir, leaderboard_dir = (
        output / "reports" / name for name in REPORTS
    )

    tag_sets = (work_dir / "city_day_tags").table_once(
        lambda: _read_tag_sets(log_path, tag_path, city_path, output, strict)
    )
    search_tags = materialize(tags.explode_log_tags(tag_sets).select("tag").distinct())

    def publish_tag_reports() -> None:
        _publish_report(city_day_dir, lambda: reports.report_city_day_tags(tag_sets))
        _publish_report(tags_dir, lambda: reports.report_unique_tags(search_tags))

    def publish_event_reports() -> None:
        hits = (work_dir / "hits").table_once(
            lambda: source.hits(search_tags, work_dir)
        )
        run_concurrently(
            output.spark,
            lambda: _publish_report(
                summary_dir,
                lambda: reports.report_event_summary(
                    source.summary_of(search_tags, hits)
                ),
            ),
            lambda: _publish_report(
                leaderboard_dir,
                lambda: attendees.attendee_leaderboard(
                    hits, source.attendance_of(hits, work_dir)
                ),
                reports.attendee_table,
            ),
        )

    run_concurrently(output.spark, publish_tag_reports, publish_event_reports)


def read_reports(output: Folder) -> DataFrame:
    """Return ``(section, value)`` for each report row of a completed run. Sections are 1-based."""
    tables = [(output / "reports" / name / "table").read_table() for name in REPORTS]
    leaderboard_line = F.concat_ws("|", *map(printed, attendees.LEADERBOARD_COLUMNS))
    tables[-1] = tables[-1].withColumn("value", leaderboard_line)
    sections = [
        df.select(F.lit(i).alias("section"), "value") for i, df in enumerate(tables, 1)
    ]
    return reduce(DataFrame.union, sections)
