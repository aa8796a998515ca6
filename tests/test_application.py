"""End-to-end CLI tests on a synthetic dataset small enough to verify by hand."""

from __future__ import annotations

import json
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import make_log_line, read_text, collect_rows, write_tables
from turnout import cli
from turnout.common.storage import Folder
from turnout.operators import reports
from turnout.plans import __main__ as job_runner
from turnout.plans import application
from turnout.sources.tables import SCHEMAS, read_table

TAG_LINES = [
    "ID KEYWORDS",
    "1 jazz,food ON",
    "2 jazz,Art,jazz",
    "ID KEYWORDS",
    "3 stale ON",
]
TAG_LINES += ["3 run,,food,, ON", "4 , ON", "5 unused ON"]
CITY_LINES = ["ID NAME STATE", "10 oslo X", "11 new york X", "12 oslo Y", "13 lima X"]
LOG_LINES = [
    make_log_line("20160101093000", 10, 1),
    make_log_line("20160101235959", 12, 2, "A B C") + " \t",
    make_log_line("20160102000000", 11, 3),
    make_log_line("20160102010000", 99, 1, ""),
    make_log_line("20160103010000", 13, 4),
]
OSLO = {"location": {"city": "Oslo"}}
EVENTS = [
    (
        "e1",
        "Jazz Food night",
        "The band and the BAND, 2016 2nd set_1 café",
        10,
        OSLO,
        datetime.fromisoformat("2016-10-05T20:00:00+00:00"),
    ),
    (
        "e2",
        "Jazz brunch",
        None,
        5,
        OSLO,
        datetime.fromisoformat("2016-10-04T23:30:00-07:00"),
    ),
    ("e3", "Art walk", None, 7, None, None),
    (
        "e4",
        "Run club",
        "l k j i h g f e d c b b",
        3,
        {"location": None},
        datetime.fromisoformat("2016-10-06T00:00:00+00:00"),
    ),
]
ATTENDANCE = [
    ("e1", "u1", "Sam"),
    ("e1", "u2", "Sam"),
    ("e2", "u1", "Sam"),
    ("e2", "u3", None),
]
ATTENDANCE += [("e3", "u1", "Sammy with a very long name")]

CITY_DAY_GROUPS = [
    "_lima_20160103\n",
    "_new_20160102\nTag : \nTag : food\nTag : run\n",
    "_null_20160102\nTag : food\nTag : jazz\n",
    "_oslo_20160101\nTag : Art\nTag : food\nTag : jazz\n",
]
UNIQUE_TAGS = "Unique tags: \n\nArt\nfood\njazz\nrun\n"
SUMMARY_LINES = [
    "TAG : Art,      CITY : Unknown,      DATE : 2000-01-01,      ATTENDS : 7,        TOKEN_MAP : ",
    "TAG : food,      CITY : Oslo,      DATE : 2016-10-05,      ATTENDS : 10,        TOKEN_MAP : "
    "band:2 2nd:1 caf:1 set_1:1 the:1 ",
    "TAG : jazz,      CITY : Oslo,      DATE : 2016-10-05,      ATTENDS : 15,        TOKEN_MAP : "
    "band:2 2nd:1 caf:1 null:1 set_1:1 the:1 ",
    "TAG : run,      CITY : Unknown,      DATE : 2016-10-06,      ATTENDS : 3,        TOKEN_MAP : "
    "b:2 c:1 d:1 e:1 f:1 g:1 h:1 i:1 j:1 k:1 ",
]
ATTENDEE_TABLE = """\
+-----+---+--------------------+
|count| id|                name|
+-----+---+--------------------+
|    3| u1|                 Sam|
|    2| u2|                 Sam|
|    1| u1|Sammy with a very...|
|    1| u3|                null|
+-----+---+--------------------+
"""


def example_service():
    """Return a fake service that serves the example events and attendees, one per page."""
    events, attendance = EVENTS, ATTENDANCE

    def build_page(records, cursor):
        offset = int(cursor or 0)
        paging = {"next": str(offset + 1)} if offset + 1 < len(records) else {}
        response = {"data": [*records[offset : offset + 1], None], "paging": paging}
        return json.dumps(
            response, default=lambda ts: ts.strftime("%Y-%m-%dT%H:%M:%S%z")
        )

    class FakeService:
        def search(self, tag, fields, cursor):
            field_names = [
                "id",
                "name",
                "description",
                "attending_count",
                "place",
                "start_time",
            ]
            matches = [
                dict(zip(field_names, e))
                for e in events
                if tag.lower() in e[1].lower().split()
            ]
            return build_page(
                [{field: event[field] for field in fields} for event in matches], cursor
            )

        def attendees(self, event_id, page_size, cursor):
            return build_page(
                [{"id": i, "name": n} for e, i, n in attendance if e == event_id],
                cursor,
            )

    return FakeService()


@pytest.fixture
def arguments(spark, tmp_path):
    write_tables(tmp_path, event_catalog=EVENTS, attendance=ATTENDANCE)
    files = {"log.txt": LOG_LINES, "tags.txt": TAG_LINES, "cities.txt": CITY_LINES}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", "utf-8")
    return [
        *(str(tmp_path / name) for name in files),
        "--output",
        str(tmp_path / "output"),
    ]


def assert_example_reports(output: Folder) -> None:
    city_days, tags, summary, top_attendees = (
        read_text((output / "reports" / name / "text").path)
        for name in application.REPORTS
    )
    assert sorted(city_days.split("####")[1:]) == CITY_DAY_GROUPS
    assert tags == UNIQUE_TAGS
    assert sorted(summary.splitlines()) == SUMMARY_LINES
    assert top_attendees == ATTENDEE_TABLE


def test_builds_reports_from_paginated_service(arguments, folder):
    assert cli.main([*arguments, "--service", f"{__name__}:example_service"]) == 0
    assert_example_reports(folder)


def test_tables_are_scanned_once_per_downstream_output(
    arguments, folder, tmp_path, monkeypatch
):
    spark = folder.spark
    scan_stats = {}
    original_table_once = Folder.table_once

    def track_reads(name: str, df: DataFrame) -> DataFrame:
        rows_read = spark.sparkContext.accumulator(0)
        scan_stats[name] = rows_read, df.count()
        return df.filter(
            F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()()
        )

    def spy_table_once(table: Folder, build) -> DataFrame:
        return track_reads(Path(table.path).name, original_table_once(table, build))

    monkeypatch.setattr(Folder, "table_once", spy_table_once)
    table_names = "event_catalog", "attendance"
    source = application.Snapshot(
        *(track_reads(n, read_table(spark, str(tmp_path), n)) for n in table_names)
    )
    application.run(*arguments[:3], source, folder)
    assert_example_reports(folder)
    scan_counts = {
        name: rows_read.value / n_rows
        for name, (rows_read, n_rows) in scan_stats.items()
    }
    assert scan_counts == {
        "event_catalog": 2,
        "attendance": 1,
        "city_day_tags": 2,
        "hits": 2,
    }


def test_summary_handles_case_variants_duplicate_events_and_null_text(
    arguments, folder, frame
):
    Path(arguments[1]).write_text(
        "ID KEYWORDS\n1 jazz,JAZZ,none,None\n2 ,\n3 ,Jazz\n4 ,\n"
    )
    rows = [("copied", "jazz", "horn", 1, None, None)] * 2
    rows += [("edited", "jazz", text, 10, None, None) for text in ("horn", "drum")]
    rows += [
        ("bare", "jazz", None, None, None, None),
        ("blank", None, None, None, None, None),
    ]
    source = application.Snapshot(
        frame(rows, SCHEMAS["event_catalog"]), frame([], SCHEMAS["attendance"])
    )
    application.run(*arguments[:3], source, folder)
    entries = sorted(collect_rows(application.read_reports(folder)))
    expected_tag_lines = [
        "",
        "JAZZ",
        "Jazz",
        "None",
        reports.UNIQUE_TAGS_TITLE,
        "jazz",
        "none",
    ]
    assert [value for section, value in entries if section == 2] == expected_tag_lines
    assert [value for section, value in entries if section == 3] == [
        reports.SUMMARY_LINE
        % (tag, "Unknown", "2000-01-01", 21, "horn:2 drum:1 null:1 ")
        for tag in ("JAZZ", "Jazz", "jazz")
    ]


def test_bad_lines_fail_strict_mode_and_are_quarantined_in_lenient_mode(
    arguments, folder, capsys
):
    with open(arguments[0], "a") as log_file:
        log_file.write("cut off\n" + make_log_line("20160101093000", 10, 77) + "\n")
    assert cli.main(arguments) == cli.BAD_INPUT_EXIT_CODE
    assert "log_lines row 6 is bad (too_few_tokens): cut off" in capsys.readouterr().err
    assert not folder.exists()

    assert cli.main([*arguments, "--lenient"]) == 0
    assert_example_reports(folder)
    quarantined_df = (folder / "quarantine").read_table().drop("source")
    assert sorted(collect_rows(quarantined_df)) == [
        (6, "too_few_tokens", "cut off"),
        (7, "unknown_tag_list", make_log_line("20160101093000", 10, 77)),
    ]


def test_resume_requires_same_mode_and_inputs(arguments, tmp_path):
    lenient_args = [*arguments, "--lenient"]
    assert cli.main(lenient_args) == cli.main(lenient_args) == 0
    other_catalog = write_tables(tmp_path / "other tables") + "/event_catalog.parquet"
    service = f"{__name__}:example_service"
    assert cli.main(arguments) == cli.USAGE_EXIT_CODE
    for other_source in (["--catalog", other_catalog], ["--service", service]):
        assert cli.main(lenient_args + other_source) == cli.USAGE_EXIT_CODE
    Path(arguments[2]).write_text("\n".join(CITY_LINES[:-1]))
    assert cli.main(lenient_args) == cli.USAGE_EXIT_CODE


def test_restart_preserves_completed_reports_without_exposing_partial_output(
    arguments, folder, monkeypatch
):
    def interrupt(leaderboard):
        raise InterruptedError

    def get_report_mtimes() -> dict[Path, int]:
        part_files = Path(folder.path).glob("reports/[!_]*/*/part-*")
        return {file: file.stat().st_mtime_ns for file in part_files}

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reports, "attendee_table", interrupt)
        cli.main(arguments)
    assert not (folder / "reports" / "top_attendees").exists()
    mtimes_before_restart = get_report_mtimes()

    assert cli.main(arguments) == 0
    assert (
        mtimes_before_restart
        and mtimes_before_restart.items() < get_report_mtimes().items()
    )
    assert_example_reports(folder)
    assert (4, "3|1|u1|Sammy with a very long name") in collect_rows(
        application.read_reports(folder)
    )
    other_log_args = [arguments[1], *arguments[1:]]
    assert cli.main(other_log_args) == cli.USAGE_EXIT_CODE


def test_missing_input_error_includes_file_name(arguments, capsys):
    assert (
        cli.main([arguments[0], arguments[1] + ".missing", *arguments[2:]])
        == cli.USAGE_EXIT_CODE
    )
    assert "tags.txt.missing" in capsys.readouterr().err


def test_too_few_paths_prints_usage_and_exits_with_code_1():
    command = [sys.executable, "-m", "turnout", "log.txt", "tags.txt"]
    result = subprocess.run(
        command, capture_output=True, text=True, cwd=Path(__file__).parents[1]
    )
    assert result.returncode == 1
    assert "usage: turnout" in result.stderr


def test_job_runner_saves_output_and_rejects_unsupported_options(odd_dir, folder):
    assert job_runner.main(["distinct_tags", odd_dir, "--save", folder.path]) == 0
    assert ("jazz",) in collect_rows(folder.read_table())
    assert (
        job_runner.main(["load_logs", odd_dir, "--strict"]) == cli.BAD_INPUT_EXIT_CODE
    )
    with pytest.raises(SystemExit):
        job_runner.main(["distinct_tags", odd_dir, "--strict"])
