"""Tests for matching each log line to its next event, using synthetic data."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tests.helpers import assert_same_rows, executed_plan, collect_rows, settings
from turnout.operators import demand

LINE_SCHEMA = "line_no bigint, city string, logged_at timestamp, tags array<string>"
HIT_SCHEMA = "tag string, event_id string, city string, start_time timestamp"
# Midnight on a Thursday, the boundary between two weekly partitions.
START = datetime.fromisoformat("2024-10-03")


def brute_force_next_events(lines: list[tuple], hits: list[tuple]) -> list[tuple]:
    """Find each line's next event by brute force. Lines with the same ``line_no`` share candidates."""
    candidates = defaultdict(list)
    for line_no, city, logged_at, tags in (line for line in lines if None not in line):
        for tag, event_id, event_city, start_time in hits:
            in_window = logged_at < start_time <= logged_at + timedelta(weeks=1)
            if in_window and tag in tags and event_city == city.strip().lower():
                candidates[line_no].append((start_time, event_id, tag))
    next_events = (
        (line[0], min(candidates[line[0]], default=[None] * 3)) for line in lines
    )
    return [
        (line_no, event_id, tag, start)
        for line_no, (start, event_id, tag) in next_events
    ]


@pytest.fixture
def hits() -> list[tuple]:
    rng = random.Random(0)
    start_times = [
        START + timedelta(days, seconds)
        for days in (0, 3, 7, 17, 28)
        for seconds in (0, 0.5, 1)
    ]
    rows = [
        (
            rng.choice(["jazz", "Jazz", "art"]),
            str(n),
            rng.choice(["oslo", ""]),
            rng.choice(start_times),
        )
        for n in range(40)
    ]
    return rows + rows[:5]


@pytest.fixture
def lines() -> list[tuple]:
    rng = random.Random(1)
    cities = ["oslo", " OSLO ", "lima", "", None]
    timestamps = [
        START + timedelta(days, seconds)
        for days in range(-8, 30)
        for seconds in (-1, 0, 1)
    ]
    tag_lists = [
        ["jazz"],
        ["jazz", "art", "Jazz"],
        ["art", "", "art", None],
        ["other"],
        [],
        None,
    ]
    rows = [
        (n, rng.choice(cities), rng.choice(timestamps), rng.choice(tag_lists))
        for n in range(900)
    ]
    rows_with_nulls = [(None, "oslo", START, ["jazz"]), (900, "oslo", None, ["jazz"])]
    duplicate_key_rows = [
        (901, "oslo", START, ["jazz"]),
        (901, "lima", START, ["jazz"]),
    ]
    return rows + rows[:50] + rows_with_nulls + duplicate_key_rows


def test_next_event_matches_brute_force_on_null_empty_and_duplicate_rows(
    frame, lines, hits
):
    expected = brute_force_next_events(lines, hits)
    assert 100 < sum(row[1] is not None for row in expected) < len(lines)
    assert_same_rows(
        demand.next_event_for_log_line(
            frame(lines, LINE_SCHEMA), frame(hits, HIT_SCHEMA)
        ),
        expected,
    )


def test_avoids_shuffle_join_on_tag(spark, frame, lines, hits, checkpointed):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = demand.next_event_for_log_line(
            frame(lines, LINE_SCHEMA), frame(hits, HIT_SCHEMA)
        )
        plan = "".join(map(executed_plan, [result_df, *checkpointed]))
    assert set(re.findall(r"(?:SortMerge|ShuffledHash)Join \[([^#]+)#", plan)) == {
        "line_no"
    }


def test_skewed_partition_is_split_even_with_identical_timestamps(
    frame, lines, hits, monkeypatch
):
    lines += [(1000 + n, "oslo", START, ["jazz"]) for n in range(2000)]
    partition_sizes = Counter()
    original_upcoming_events = demand._upcoming_events

    def record_partition_sizes(interest_df, *args):
        partition_sizes.update(
            collect_rows(
                interest_df.select(*demand.TAG_CITY_KEY, demand._week_key(), "lane")
            )
        )
        return original_upcoming_events(interest_df, *args)

    monkeypatch.setattr(demand, "LINES_PER_LANE", 20)
    monkeypatch.setattr(demand, "_upcoming_events", record_partition_sizes)
    result_df = demand.next_event_for_log_line(
        frame(lines, LINE_SCHEMA), frame(hits, HIT_SCHEMA)
    )
    assert_same_rows(result_df, brute_force_next_events(lines, hits))
    assert max(partition_sizes.values()) <= 2 * demand.LINES_PER_LANE
