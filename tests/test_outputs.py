"""Tests for the tables and files that jobs write to their output folder."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_same_rows,
    read_text,
    collect_rows,
    run_sql,
    settings,
    run_reference_sql,
)
from turnout.common.commits import AppendTable
from turnout.common.validation import BadInputError, quarantine_table
from turnout.plans import ingest, interests, people, refresh, reporting, streams

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def expected_quarantine_rows(data_dir: str) -> list[tuple]:
    """Return the expected quarantine rows: every invalid line with its raw text."""
    invalid_rows = sorted(run_reference_sql(data_dir, "validate_inputs"))
    raw_lines = {
        source: dict(run_sql(data_dir, f"SELECT line_no, line FROM {source}")[1])
        for source in {row[0] for row in invalid_rows}
    }
    return [
        (source, n, reason, raw_lines[source][n]) for source, n, reason in invalid_rows
    ]


def test_city_day_tags_writes_arrays_and_quarantines_invalid_lines(
    spark, odd_dir, folder
):
    interests.city_day_tags(spark, odd_dir, folder.path)
    tag_sets = [row[:3] for row in run_reference_sql(odd_dir, "tag_sets")]
    assert_same_rows((folder / "city_day_tags").read_table(), tag_sets)
    assert_same_rows(quarantine_table(folder).read(), expected_quarantine_rows(odd_dir))


def test_strict_validation_quarantines_all_invalid_lines_and_reports_first(
    spark, odd_dir, folder
):
    expected = expected_quarantine_rows(odd_dir)
    with pytest.raises(
        BadInputError, match=r"{} row {} is bad \({}\)".format(*expected[0])
    ):
        ingest.validate_inputs(spark, odd_dir, folder.path, strict=True)
    assert_same_rows(quarantine_table(folder).read(), expected)
    assert_same_rows(
        ingest.validate_inputs(spark, odd_dir, folder.path),
        [row[:3] for row in expected],
    )
    assert_same_rows(quarantine_table(folder).read(), expected)


def test_validation_does_not_checkpoint_valid_line_text(spark, odd_dir, checkpointed):
    ingest.validate_inputs(spark, odd_dir)
    stored = {
        value
        for df in checkpointed
        for row in collect_rows(df)
        for value in map(str, row)
    }
    valid_lines = {row[0] for row in run_reference_sql(odd_dir, "stream_enrich_logs")}
    assert stored and valid_lines and not stored & valid_lines


def test_stream_quarantines_every_occurrence_of_invalid_line(spark, sample_dir, folder):
    streams.stream_enrich_logs(spark, sample_dir, folder.path)
    expected = [
        row for row in expected_quarantine_rows(sample_dir) if row[0] == "log_lines"
    ]
    assert len({row[-1] for row in expected}) < len(expected)
    assert_same_rows(quarantine_table(folder / "stream_enrich_logs").read(), expected)


def test_upsert_quarantines_invalid_pages_and_records_without_id_once(
    spark, odd_dir, folder
):
    for _ in range(2):
        refresh.upsert_event_catalog(spark, odd_dir, folder.path)
    rows = collect_rows(quarantine_table(folder).read())
    pages = [
        page
        for page in run_reference_sql(odd_dir, "landed_pages")
        if page[0] == "search_pages"
    ]
    records = run_reference_sql(odd_dir, "load_event_pages")
    assert_same_rows(
        [(page_id, reason == "record_without_id") for _, page_id, reason, _ in rows],
        [
            (page_id, False)
            for _, page_id, _, _, _, _, is_valid, *_ in pages
            if not is_valid
        ]
        + [
            (page_id, True)
            for page_id, _, _, _, event_id, *_ in records
            if event_id is None
        ],
    )


def test_ranking_and_tag_report_are_sorted_across_files(spark, odd_dir, folder):
    with settings(spark, NO_COALESCE_CONF):
        n_ranked = people.sort_attendees(spark, odd_dir, folder.path).count()
        reporting.report_unique_tags(spark, odd_dir, folder.path)
    files = sorted(Path(folder.path).glob("attendee_ranking/part-*"))
    ranks = [rank for file in files for rank in pq.read_table(file)["rank"].to_pylist()]
    assert len(files) > 1 and ranks == list(range(1, n_ranked + 1))
    lines = [
        value + "\n"
        for _, value in sorted(run_reference_sql(odd_dir, "report_unique_tags"))
    ]
    assert read_text((folder / "unique_tags_report").path) == "".join(lines)


def test_table_is_committed_only_if_quarantine_write_succeeds(
    spark, odd_dir, folder, monkeypatch
):
    def raise_disk_full(table, rows):
        raise OSError("no space left")

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="no space left"
    ):
        patched.setattr(AppendTable, "append_missing", raise_disk_full)
        ingest.enrich_logs(spark, odd_dir, folder.path)
    assert not (folder / "enriched_logs").exists()

    enriched = ingest.enrich_logs(spark, odd_dir, folder.path)
    assert_same_rows(enriched, run_reference_sql(odd_dir, "enrich_logs"))
    quarantined = quarantine_table(folder).read().drop("text")
    assert_same_rows(quarantined, run_reference_sql(odd_dir, "validate_inputs"))


def test_strict_run_with_invalid_lines_writes_only_quarantine(spark, odd_dir, folder):
    with pytest.raises(BadInputError):
        ingest.enrich_logs(spark, odd_dir, folder.path, strict=True)
    assert folder.names() == ["quarantine"]
