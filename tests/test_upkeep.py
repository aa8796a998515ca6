from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows, run_sql, run_reference_sql
from turnout.common.commits import KeyedTable
from turnout.operators import erasure, fetches
from turnout.plans import upkeep
from turnout.plans.inputs import Inputs, with_joined_tags
from turnout.sources.tables import SCHEMAS


def test_backfill_is_restartable_and_idempotent(spark, odd_dir, folder, monkeypatch):
    inputs = Inputs(spark, odd_dir)
    log = upkeep.EnrichedLog(folder)
    fixed_lookups = inputs.tag_dictionary, inputs.city_dictionary
    bad_tags = (
        fixed_lookups[0]
        .filter(F.col("tags_id") % 2 == 0)
        .withColumn("tags", F.reverse("tags"))
    )
    log.load(
        inputs.table("log_lines"),
        bad_tags,
        fixed_lookups[1].filter(F.col("city_id") % 2 == 0),
    )
    n_quarantined = log.quarantine.read().count()
    original_replace = KeyedTable.replace

    def interrupt_quarantine_write(table, *args, **kwargs):
        if table is log.quarantine:
            raise InterruptedError
        original_replace(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "replace", interrupt_quarantine_write)
        log.backfill(*fixed_lookups)
    assert {row.change for row in log.backfill(*fixed_lookups).collect()} == {
        "replayed",
        "unchanged",
    }

    rerun_df = with_joined_tags(log.backfill(*fixed_lookups)).drop(
        "city_id", "tags_id", "n_tags"
    )
    assert_same_rows(
        rerun_df,
        [(*row, "unchanged") for row in run_reference_sql(odd_dir, "enrich_logs")],
    )
    raw_lines = dict(run_sql(odd_dir, "SELECT line_no, line FROM log_lines")[1])
    invalid_rows = [
        row[1:]
        for row in run_reference_sql(odd_dir, "validate_inputs")
        if row[0] == "log_lines"
    ]
    assert_same_rows(
        log.quarantine.read(), [(n, reason, raw_lines[n]) for n, reason in invalid_rows]
    )
    assert len(invalid_rows) < n_quarantined


def test_remove_records_preserves_surrounding_json_verbatim():
    prefix = ' {"note": "\\"data\\": [1]", "x": {"data": [2]}, "d\\u0061ta" :\n['
    suffix = ' ], "paging": {"next": "]"}, "size": 1.50}'
    records = ['{"id": "\\u0031", "more": [1e400, {"a": ","}]}', "null", '{"id": "2"}']
    page = prefix + " ,".join(records) + suffix
    assert erasure.remove_records(page, {2}) == prefix + ", ".join(records[:2]) + suffix
    assert json.loads(erasure.remove_records(page, {0, 1, 2}))["data"] == []


def test_erased_person_is_absent_from_all_output_files(frame, folder):
    # Synthetic attendees and malformed pages.
    bodies = [
        '{"data": [{"id": "\\u0037"}, {"id": "8", "x": 1}, null, {}], "paging": {"next": "n"}}',
        '{"data": [{"id": "7", "name": "Gone"}]}',
        '{"data": [{"id": "7", "name": "Gone"',
        None,
    ]
    page_rows = [(n, 1, "e", n, 0, body) for n, body in enumerate(bodies)]
    pages = frame(page_rows, SCHEMAS["attendee_pages"])
    attendance = [
        ("e", "7", "Gone"),
        ("e", None, "Kept"),
        ("e", "07", None),
        ("f", "7", "Gone"),
    ]
    tables = (frame(attendance, SCHEMAS["attendance"]), pages)
    requests = [("7",), ("7",), (None,)]
    for _ in range(2):
        assert_same_rows(
            upkeep.erase_and_store(frame(requests, "id string"), *tables, folder),
            [
                ("attendance", "e", 1, 2, 1, 0),
                ("attendance", "f", 1, 0, 0, 0),
                ("attendee_pages", "e", 2, 2, 1, 1),
            ],
        )
    file_contents = [
        pq.read_table(file).to_pylist() for file in Path(folder.path).rglob("part-*")
    ]
    assert "Kept" in repr(file_contents) and "Gone" not in repr(file_contents)
    before, after = (
        collect_rows(fetches.fetch_status(df, "event_id").drop("n_records"))
        for df in (pages, (folder / "attendee_pages.parquet").read_table())
    )
    assert before == after
    with pytest.raises(FileExistsError, match="to be erased"):
        upkeep.erase_and_store(frame([("8",)], "id string"), *tables, folder)
