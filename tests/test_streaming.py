"""Tests that streaming results match batch results regardless of ordering, batching or crashes."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import odd_tables
from tests.helpers import (
    append_table_file,
    assert_same_rows,
    make_log_line,
    collect_rows,
    run_reference_sql,
    write_tables,
)
from turnout.common import skew
from turnout.plans import streams
from turnout.plans.inputs import Inputs
from turnout.plans.listing import discover_jobs
from turnout.sources.tables import read_stream
from turnout.streaming import base, logs

STREAMING_TABLES = ["log_lines", "search_pages", "attendee_pages"]
JOBS = [
    name for name, job in discover_jobs().items() if job.__module__ == streams.__name__
]


def remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""
    (commits_dir,) = output_dir.glob("*/checkpoint/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_in_three_deliveries(spark, name: str, work: Path) -> list[tuple]:
    tables = odd_tables.generate_tables(seed=1)
    stream_inputs = {table: tables.pop(table) for table in STREAMING_TABLES}
    for rows in stream_inputs.values():
        random.Random(0).shuffle(rows)
    data_dir = write_tables(work / "tables", **tables)
    for batch_index in range(3):
        for table, rows in stream_inputs.items():
            append_table_file(data_dir, table, rows[batch_index::3])
        result = collect_rows(
            discover_jobs()[name](spark, data_dir, str(work / "output"))
        )
        if batch_index == 1:
            remove_last_checkpoint_commit(work / "output")
    return result


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                run_in_three_deliveries, spark, name, tmp_path_factory.mktemp(name)
            )
            for name in JOBS
        }


def test_each_tag_is_queued_once_with_matching_source_line(results, odd_dir):
    queue = results["stream_new_tags"].result()
    assert_same_rows(
        [row[:1] for row in queue], run_reference_sql(odd_dir, "distinct_tags")
    )
    assert set(queue) <= {
        (row[-1], row[0]) for row in run_reference_sql(odd_dir, "explode_log_tags")
    }


def test_late_record_merges_two_bursts_in_running_query(spark, tmp_path, folder):
    def process_batch(*times: str) -> list[tuple]:
        lines = [
            (n, "c", 0, make_log_line("20241001" + time, 1, 1))
            for n, time in enumerate(times)
        ]
        append_table_file(data_dir, "log_lines", lines)
        job.query.processAllAvailable()
        return [
            (f"{start:%T}", f"{end:%T}", n)
            for _, _, start, end, n in collect_rows(job.result())
        ]

    dictionary = [(1, "header"), (2, "1 x")]
    data_dir = write_tables(tmp_path, tag_lines=dictionary, city_lines=dictionary)
    inputs = Inputs(spark, data_dir)
    stream = read_stream(spark, data_dir, "log_lines")
    job = logs.start_burst_detection(
        stream,
        inputs.tag_dictionary,
        inputs.city_dictionary,
        folder,
        every="0.1 seconds",
    )
    try:
        assert process_batch("100000", "110000", "110000", "113001") == []
        assert process_batch("103000") == [("10:00:00", "11:00:00", 4)]
    finally:
        job.query.stop()


def test_rejects_existing_output_without_checkpoint(spark, odd_dir, folder):
    (folder / "stream_event_attendance" / "totals").write_table(spark.range(1))
    with pytest.raises(FileExistsError, match="no checkpoint"):
        streams.stream_event_attendance(spark, odd_dir, folder.path)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_stream_static_join_above_broadcast_threshold(
    spark, odd_dir, frame, folder, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    lookup_df = frame([("a", 1), ("b", 2), ("unused", 3)], "collector string, rack int")
    stream_df = read_stream(spark, odd_dir, "log_lines")
    joined = base.join_static_table(stream_df, lookup_df, "collector", how)
    actual = []
    query = base.start_query(
        joined, folder, lambda batch, _: actual.extend(collect_rows(batch)), None
    )
    query.awaitTermination()
    batch_df = spark.read.parquet(f"{odd_dir}/log_lines.parquet")
    assert_same_rows(actual, collect_rows(batch_df.join(lookup_df, "collector", how)))
