from __future__ import annotations

import random
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests import odd_tables
from tests.helpers import (
    append_table_file,
    assert_same_rows,
    make_log_line,
    collect_rows,
    settings,
    run_reference_sql,
    write_tables,
)
from turnout.common import storage
from turnout.common.commits import AppendTable, KeyedTable
from turnout.operators import changes, events, words
from turnout.plans import refresh
from turnout.plans.inputs import Inputs

SCHEMA = "key string, value int"


def test_default_output_is_under_checkpoint_dir(spark):
    assert storage.output_folder(spark).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_existing_output_is_never_overwritten(spark, folder):
    folder.write_table(spark.range(3))
    with pytest.raises(FileExistsError):
        folder.write_table(spark.range(5))
    assert folder.read_table().count() == 3


def test_append_is_atomic_and_idempotent(frame, folder):
    table = AppendTable(folder, SCHEMA)
    df = frame([("a", 1), ("b", 2)], SCHEMA)
    with pytest.raises(Exception, match="ASSERT|RAISED"):
        table.append(
            df.repartition(2).filter(F.assert_true(F.col("value") < 2).isNull()), 0
        )
    assert table.read().isEmpty()
    table.append(df, 0)
    table.append(df, 0)
    assert table.read().count() == folder.read_table().count() == 2


def test_keyed_table_matches_dict_model_across_snapshots(frame, folder):
    rng = random.Random(0)
    keys = ["a", "b", "c", "", None]
    table, model, states = (
        KeyedTable(folder, SCHEMA, ["key"], snapshot_every=3),
        {},
        [[]],
    )
    for commit in range(7):
        deletes = rng.sample(keys, 2)
        upserts = {key: [commit] * rng.randint(1, 2) for key in rng.sample(keys, 2)}
        batch = frame(
            [(key, value) for key in upserts for value in upserts[key]], SCHEMA
        )
        for _ in range(2):
            table.replace(
                batch, commit, remove=frame([(key, 0) for key in deletes], SCHEMA)
            )
        model = {
            key: values for key, values in model.items() if key not in deletes
        } | upserts
        states.append([(key, value) for key in model for value in model[key]])
    for commit, state in enumerate(states):
        assert_same_rows(table.read(before=commit), state)


def test_single_row_batch_reads_and_compacts_only_its_partition(frame, folder):
    def list_partitions(files) -> list[str]:
        return sorted({Path(file).parent.name for file in files})

    table = KeyedTable(folder, SCHEMA, ["key"], part=F.length("key"), snapshot_every=2)
    table.replace(frame([("x" * n, n) for n in range(5)], SCHEMA))
    batch = frame([("xx", 7)], SCHEMA)
    table.replace(batch)
    assert list_partitions(table.read(matching=batch.select("key")).inputFiles()) == [
        "part=2"
    ]
    table.replace(batch.limit(0), remove=batch)
    assert list_partitions(Path(folder.path).glob("snapshots/commit=2/*/part-*")) == [
        "part=2"
    ]
    assert_same_rows(table.read(), [("x" * n, n) for n in (0, 1, 3, 4)])


def test_hash_buckets_are_stable_when_shuffle_partitions_change(spark, frame, folder):
    KeyedTable(folder, SCHEMA, ["key"]).replace(
        frame([(str(n), n) for n in range(50)], SCHEMA)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        result = KeyedTable(folder, SCHEMA, ["key"]).read(
            matching=frame([("9",)], "key string")
        )
    assert collect_rows(result) == [("9", 9)] and len(result.inputFiles()) == 1


@contextmanager
def stopped_while_writing_changes(monkeypatch):
    original_write = storage.Folder.write_table

    def interrupt_changes_write(target, df, *partition_by):
        if "/changes/" not in target.path:
            return original_write(target, df, *partition_by)
        with target.published() as staging:
            df.limit(1).write.parquet(staging.path)
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage.Folder, "write_table", interrupt_changes_write)
        yield


def test_incremental_merge_resumes_from_last_successful_commit(
    spark, tmp_path, folder, monkeypatch
):
    def append_logs(*lines: tuple[int, int]) -> None:
        rows = [
            (ts, "c", ts, make_log_line("20240101000000", 1, tags_id))
            for ts, tags_id in lines
        ]
        append_table_file(data_dir, "log_lines", rows)

    def merge(**options) -> list[tuple]:
        merged = refresh.merge_city_day_tags(spark, data_dir, folder.path, **options)
        return collect_rows(merged.select("tags", "change"))

    data_dir = write_tables(
        tmp_path, tag_lines=list(enumerate(["header", "1 a", "2 b", "3 c"]))
    )
    append_logs((10, 1))
    assert merge() == [("a", "inserted")]
    append_logs((20, 2), (30, 1), (5, 3))
    with stopped_while_writing_changes(monkeypatch):
        merge()
    assert merge() == [("a,b", "updated")]
    assert merge() == [("a,b", "unchanged")]
    assert merge(since=datetime.fromtimestamp(0, timezone.utc)) == [
        ("a,b,c", "updated")
    ]


@pytest.mark.parametrize(
    "job", [refresh.upsert_event_catalog, refresh.refresh_attendance]
)
def test_refresh_is_restartable_and_idempotent(
    spark, odd_dir, folder, monkeypatch, job
):
    with stopped_while_writing_changes(monkeypatch):
        job(spark, odd_dir, folder.path)
    expected = run_reference_sql(odd_dir, job.__name__)
    assert_same_rows(job(spark, odd_dir, folder.path), expected)

    rerun_df = job(spark, odd_dir, folder.path)
    if "change" in rerun_df.columns:
        expected = [(*row[:-1], "unchanged") for row in expected]
    assert_same_rows(rerun_df, expected)


def test_incremental_summary_matches_rebuild_after_repeated_updates(
    spark, tmp_path, folder, monkeypatch
):
    def interrupt(*dfs):
        raise InterruptedError

    tables = odd_tables.generate_tables(seed=1)
    pages = sorted(tables.pop("search_pages"), key=lambda page: page[4])
    data_dir = write_tables(tmp_path, **tables)
    batch_size = len(pages) // 3

    append_table_file(data_dir, "search_pages", pages[:batch_size])
    refresh.refresh_event_summary(spark, data_dir, folder.path)
    append_table_file(data_dir, "search_pages", pages[batch_size : 2 * batch_size])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(changes, "summary_changes", interrupt)
        refresh.refresh_event_summary(spark, data_dir, folder.path)
    append_table_file(data_dir, "search_pages", pages[2 * batch_size :])
    assert not refresh.refresh_event_summary(spark, data_dir, folder.path).isEmpty()
    assert refresh.refresh_event_summary(spark, data_dir, folder.path).isEmpty()

    upserted = events.normalize_events(refresh.upsert_event_catalog(spark, data_dir))
    rebuilt = words.summarize_search(Inputs(spark, data_dir).tags, upserted)
    assert_same_rows(refresh.summary_table(folder).read(), collect_rows(rebuilt))
