"""Parsing tests for logs, dictionaries, text files and JSON pages. All malformed input is synthetic."""

from __future__ import annotations

import gzip
import json
from datetime import datetime, timezone

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.helpers import make_log_line, collect_rows, settings
from turnout.common.validation import Quarantine
from turnout.operators import dictionaries, logs
from turnout.sources import pages, text_files
from turnout.sources.tables import SCHEMAS

TIMESTAMP = "20240229235959"
NOW = datetime(2024, 10, 1, tzinfo=timezone.utc)


@pytest.fixture
def lines(frame):
    return lambda *texts: frame(enumerate(texts), "line_no bigint, line string")


@pytest.fixture
def search_pages(frame):
    def build(*bodies):
        rows = [(n, 1, "jazz", 0, NOW, body) for n, body in enumerate(bodies)]
        return frame(rows, SCHEMAS["search_pages"])

    return build


def test_log_parser_reports_first_validation_error_per_line(lines):
    minimal_line = "\t".join(["7", TIMESTAMP, *"x" * 11, "1", "0"])
    reasons = {
        minimal_line: None,
        minimal_line.replace("\t", " \x0b\f") + "\t ": None,
        make_log_line(
            TIMESTAMP, "-2147483648", "+0009223372036854775807", "a  b " * 3000
        ): None,
        "": "too_few_tokens",
        minimal_line[2:]: "too_few_tokens",
        minimal_line[2:] + "\t": "too_few_tokens",
        minimal_line.replace("\t", " ", 1): "too_few_tokens",
        minimal_line[1:]: "bad_id",
        make_log_line("2024", "2147483648", 1): "bad_id",
        make_log_line(TIMESTAMP, 1, "9223372036854775808"): "bad_id",
        make_log_line(TIMESTAMP, "1.0", 1): "bad_id",
        make_log_line(TIMESTAMP, 1, "1 "): "bad_id",
        make_log_line("😀" * 7, 1, 1): "short_stamp",
        " " + make_log_line(TIMESTAMP, 1, 1): "short_stamp",
    }
    parsed = logs.parse_log_lines(lines(*reasons), keep_text=True)
    assert dict(collect_rows(parsed.select("line", "reason"))) == reasons


def test_invalid_timestamps_parse_to_null(lines):
    invalid = [
        "20230229000000",
        "20240101240000",
        "20240101000060",
        "20240101",
        TIMESTAMP + "0",
    ]
    logs_df = logs.load_logs(
        lines(*(make_log_line(ts, 1, 1) for ts in [TIMESTAMP, *invalid]))
    )
    assert collect_rows(logs_df.orderBy("line_no").select("date", "logged_at")) == [
        ("20240229", datetime(2024, 2, 29, 23, 59, 59)),
        *((ts[:8], None) for ts in invalid),
    ]


def test_validation_errors_are_not_optimized_away(lines):
    logs_df = logs.load_logs(
        lines(make_log_line(TIMESTAMP, 1, 1), make_log_line(TIMESTAMP, 1, "x"))
    )
    with pytest.raises(
        SparkRuntimeException, match=r"log_lines row 1 is bad \(bad_id\)"
    ):
        logs_df.filter(F.col("tags_id") == 1).count()
    with pytest.raises(SparkRuntimeException, match="tag_lines row 1 is bad"):
        dictionaries.load_tag_dictionary(lines("header", "5")).count()
    with pytest.raises(ValueError, match="expected"):
        logs.load_logs(lines(), "ignore")


def test_unknown_tag_list_fails_or_is_dropped_or_quarantined(lines):
    unmatched_line = make_log_line(TIMESTAMP, 1, 77)
    logs_df = logs.load_logs(
        lines(make_log_line(TIMESTAMP, 1, 1), unmatched_line), keep_text=True
    )
    dictionary = dictionaries.load_tag_dictionary(lines("header", "1 ,"))
    with pytest.raises(SparkRuntimeException, match="unknown_tag_list"):
        logs.join_log_tags(logs_df, dictionary).count()
    assert logs.join_log_tags(logs_df, dictionary, "drop").count() == 1
    quarantined = []
    with Quarantine(quarantined.append) as quarantine:
        assert logs.join_log_tags(logs_df, dictionary, quarantine).count() == 1
    assert collect_rows(quarantined[0]) == [
        ("log_lines", 1, "unknown_tag_list", unmatched_line)
    ]


def test_dictionary_keeps_last_valid_definition_and_drops_repeated_headers(lines):
    texts = [
        "9 header",
        "1 old",
        "01 ,a,,B,a,, later",
        "1",
        " 1 x",
        "9 header",
        "2 ,",
        "3 a, b",
    ]
    assert dict(
        collect_rows(dictionaries.load_tag_dictionary(lines(*texts), "drop"))
    ) == {
        1: ["", "a", "", "B", "a"],
        2: [],
        3: ["a"],
    }


def test_line_numbers_follow_file_order_across_files_and_splits(spark, tmp_path):
    texts = [f" line {n % 50} é\t" if n % 7 else "" for n in range(400)]
    (tmp_path / "a b.txt").write_text("\n".join(texts[:150]) + "\n", "utf-8")
    (tmp_path / "a$b.txt").write_text("\r\n".join(texts[150:300]), "utf-8")
    (tmp_path / "a+b.txt").write_text("")
    (tmp_path / "b.txt.gz").write_bytes(
        gzip.compress("\n".join(texts[300:] + [""]).encode())
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        scanned = collect_rows(text_files.scan_text_lines(spark, str(tmp_path)))
    assert sorted(scanned) == list(enumerate(texts, 1))


def test_valid_page_is_single_json_object_with_data_array(search_pages):
    valid = [
        '{"data":[]}',
        ' {"paging":null,"data":[null,{}]}\n',
        '{"data":[],"x":[1,{"y":"]"}]}',
    ]
    invalid = [
        None,
        "",
        "null",
        "{}",
        '{"data":""}',
        '{"data":{}}',
        '{"Data":[]}',
        "{'data':[]}",
    ]
    invalid += [
        '{"data":[]} junk',
        '{"data":[]}]',
        '{"data":[]},{}',
        '[{"data":[]}]',
        '{"data":[{}]',
    ]
    invalid += [
        '{"data":[{"id":"1',
        '{"data":[{},]}',
        '{"data":[],"x":NaN}',
        '{"data":[{"id":"\t"}]}',
    ]
    valid_df = pages.parse_valid_pages(search_pages(*valid, *invalid)).select("page_id")
    assert sorted(collect_rows(valid_df)) == [(0,), (1,), (2,)]


def test_start_times_and_positions_of_event_records(search_pages):
    times = {
        "2024-10-05T20:00:00-0700": datetime(2024, 10, 6, 3),
        "2024-10-05": datetime(2024, 10, 5),
        "2024-02-30": None,
        "2024-10-05T24:00:00+0000": None,
        "2024-10-05T20:00:00Z": None,
        "2024-10-05\n": None,
    }
    body = json.dumps({"data": [None, *({"start_time": text} for text in times)]})
    records = pages.load_event_pages(search_pages(body)).select("pos", "start_time")
    assert collect_rows(records) == list(enumerate(times.values(), 1))


def test_crawl_totals_count_empty_pages_and_do_not_overflow(search_pages):
    body = json.dumps({"data": [{"attending_count": 2_000_000_000}] * 2 + [{}, None]})
    totals = pages.summarize_searches(search_pages(body, '{"data":[]}'))
    assert collect_rows(totals) == [("jazz", 2, 3, 4_000_000_000)]
