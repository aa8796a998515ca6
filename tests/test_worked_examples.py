"""Boundary-value tests that run jobs on small synthetic tables with hand-computed results."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta

import pytest

from tests.helpers import assert_same_rows, make_log_line, write_tables
from turnout.plans.listing import discover_jobs

MONDAY = datetime(2024, 9, 16)
SECOND = 1 / 3600


def at(hours: float) -> datetime:
    return MONDAY + timedelta(hours=hours)


def day(offset: int) -> date:
    return at(24 * offset).date()


def dictionary(*values: str) -> list[tuple]:
    return list(
        enumerate(["header", *(f"{n} {value}" for n, value in enumerate(values, 1))])
    )


def log(*lines: tuple) -> list[tuple]:
    """Build log rows for city 1 from ``(hour, tags_id[, delay_hours])`` tuples."""
    return [
        (
            n,
            "c",
            at(hour + sum(delay)),
            make_log_line(f"{at(hour):%Y%m%d%H%M%S}", 1, tags_id),
        )
        for n, (hour, tags_id, *delay) in enumerate(lines)
    ]


def event(
    event_id: str, name: str, city: str | None, hour: float | None, count: int = 1
) -> tuple:
    start_time = None if hour is None else at(hour)
    return event_id, name, None, count, {"location": {"city": city}}, start_time


def pages(*page_specs: tuple) -> list[tuple]:
    """Build page rows from ``(fetch_id, key, page_no, hour, records, has_next)`` tuples.

    A ``records`` value of ``None`` produces a malformed response body.
    """

    def build_body(records: list | None, has_next: bool) -> str:
        data = [
            {"id": record} if isinstance(record, str) else record
            for record in records or []
        ]
        page = {"data": data, "paging": {"next": "more"} if has_next else {}}
        return "<html>" if records is None else json.dumps(page)

    return [
        (n, *spec[:3], at(spec[3]), build_body(*spec[4:]))
        for n, spec in enumerate(page_specs)
    ]


@pytest.fixture
def expect(spark, tmp_path):
    """Provide a factory that writes input tables and returns a function to check a job's output."""

    def make_checker(**tables):
        data_dir = write_tables(
            tmp_path, **{"city_lines": dictionary("oslo"), **tables}
        )
        return lambda name, rows: assert_same_rows(
            discover_jobs()[name](spark, data_dir), rows
        )

    return make_checker


def test_interest_window_covers_168_hours_before_event_start(expect):
    check = expect(
        tag_lines=dictionary("jazz,jazz,"),
        log_lines=log((12 - SECOND, 1), (12, 1), (156 - SECOND, 1), (156, 1), (180, 1)),
        event_catalog=[
            event("b", "Jazz", " OSLO ", 180, 7),
            event("a", "jazz", "Oslo", 180, 3),
            event("c", "jazz", "Lima", 13),
            event("d", "jazz", None, 13),
        ],
    )
    check("unmet_tag_demand", [("oslo", 1, "jazz", 5, 2)])
    interest = [("jazz", "a", 3, 3, 1), ("jazz", "b", 7, 3, 1), ("jazz", "c", 1, 0, 0)]
    check("pre_event_interest", interest)
    matched = [(line_no, "a", "jazz", at(180)) for line_no in (1, 2, 3)]
    check(
        "next_event_for_log_line",
        [(0, None, None, None), *matched, (4, None, None, None)],
    )
    check(
        "tag_demand_vs_events",
        [
            ("jazz", "oslo", day(0), 2, 0, 0),
            ("jazz", "oslo", day(6), 2, 0, 0),
            ("jazz", "oslo", day(7), 1, 2, 10),
            ("jazz", "lima", day(0), 0, 1, 1),
        ],
    )


def test_trending_tag_requires_five_lines_and_three_times_daily_mean(expect):
    baseline = [(0, 1)] * 14 + [(0, 2)] * 15 + [(6 * 24, 5)] * 9
    current_day = [(168, 1)] * 6 + [(168, 2)] * 6 + [(168, 3)] * 5 + [(168, 4)] * 4
    check = expect(
        tag_lines=dictionary(*"abcde"), log_lines=log(*baseline, *current_day)
    )
    check("trending_tags", [("a", day(7), 6, 14), ("c", day(7), 5, 0)])


def test_tag_reappearing_after_inactive_day_is_added_but_not_new(expect):
    lines = log((0, 1), (24, 2), (72, 3))
    check = expect(tag_lines=dictionary("a,b", "b,c,", "a,c"), log_lines=lines)
    turnover = [(day(0), 0, 2, 0, 2), (day(1), 1, 1, 1, 1), (day(3), 0, 2, 0, 0)]
    check("tag_set_turnover", [("oslo", *row) for row in turnover])


def test_frequent_tag_sets_require_support_of_five_across_tag_lists(expect):
    lines = [(0, 1)] * 4 + [(0, 2), (0, 3)]
    check = expect(
        tag_lines=dictionary("a,b,c,d", "c,b,a,a", "a,b,C"), log_lines=log(*lines)
    )
    check(
        "frequent_tag_sets",
        [("a,b", 2, 6), ("a,c", 2, 5), ("b,c", 2, 5), ("a,b,c", 3, 5)],
    )


def test_line_is_late_only_when_delay_exceeds_two_hours(expect):
    lines = log((1, 1, 2), (1, 1, 2 + SECOND), (30, 1, -SECOND / 2))
    check = expect(
        tag_lines=dictionary("a"), log_lines=[*lines, (9, "c", at(0), "cut off")]
    )
    check(
        "log_delivery_audit",
        [("c", day(0), 3, 1, 1, 1, 7201), ("c", day(1), 1, 0, 0, 0, -1)],
    )
    check("stream_hourly_tag_counts", [(at(1), "a", 1, 1), (at(30), "a", 1, 0)])


def test_multi_tag_event_counts_once_in_totals_and_is_ranked_per_tag(expect):
    check = expect(
        tag_lines=dictionary("a,B"),
        log_lines=log((0, 1)),
        event_catalog=[event("2", "a b", "X", 0, 10), event("10", "a z", "X", 0, 1)],
    )
    totals = {"a": (2, 2, 11), "B": (1, 1, 10), None: (3, 2, 11)}
    groups = [
        (city, event_date)
        for city in ("X", None)
        for event_date in ("2024-09-16", None)
    ]
    check(
        "attendance_cube",
        [(tag, *group, *totals[tag]) for tag in totals for group in groups],
    )
    # Both documents have the mean length and term frequencies of 1, so the score reduces to IDF.
    tied = [("a", 1, "10", math.log(1.2)), ("a", 2, "2", math.log(1.2))]
    check("rank_events_for_tag", [*tied, ("B", 1, "2", math.log(2))])


def test_page_gap_leaves_fetch_incomplete_and_empty_fetch_clears_attendees(expect):
    check = expect(
        tag_lines=dictionary("a"),
        log_lines=log((0, 1)),
        event_catalog=[event(event_id, "a", None, None) for event_id in "efgh"],
        attendee_pages=pages(
            (1, "e", 0, 0, ["p", None, "p"], True),
            (1, "e", 1, 1, ["q"], False),
            (1, "e", 1, 2, None, False),
            (2, "e", 0, 3, ["x"], True),
            (2, "e", 2, 4, ["y"], False),
            (3, "e", 0, 5, ["q", "r"], False),
            (4, "e", 0, 6, [], False),
            (5, "f", 0, 6 - SECOND, [], False),
            (6, "g", 0, 174, None, False),
        ),
    )
    statuses = [
        (1, "e", True, 2, 3, at(1), 1),
        (2, "e", False, 1, 1, at(3), 0),
        (3, "e", True, 1, 2, at(5), 0),
        (4, "e", True, 1, 0, at(6), 0),
        (5, "f", True, 1, 0, at(6 - SECOND), 0),
        (6, "g", False, 0, 0, None, 1),
    ]
    check("fetch_status", [("attendee_pages", *status) for status in statuses])
    changes = [
        (3, "p", "left", 5),
        (3, "r", "joined", 5),
        (4, "q", "left", 6),
        (4, "r", "left", 6),
    ]
    check(
        "attendee_list_changes", [("e", *change, at(hour)) for *change, hour in changes]
    )
    backlog = [
        ("f", "stale", at(6 - SECOND)),
        ("g", "unfinished", None),
        ("h", "never", None),
    ]
    check("attendee_list_backlog", [(*row, 1) for row in backlog])


def test_reverting_to_earlier_values_creates_new_version(expect):
    records = [{"id": "e", "attending_count": count} for count in (5, 5, None, 5)]
    page_specs = [(n, "t", 0, n, [record], False) for n, record in enumerate(records)]
    versions = [
        (1, 5, at(0), at(2), 2),
        (2, None, at(2), at(3), 1),
        (3, 5, at(3), None, 1),
    ]
    expect(search_pages=pages(*page_specs))(
        "event_change_history",
        [("e", *row[:2], None, None, *row[2:]) for row in versions],
    )


def test_attendee_page_matches_zero_to_six_hours_after_search_result(expect):
    hours = [21 - SECOND, 21, 27, 27 + SECOND]
    check = expect(
        search_pages=pages((1, "t", 0, 21, ["e", "e"], False)),
        attendee_pages=pages(
            *((1, "e", 0, hour, ["p", None], False) for hour in hours)
        ),
    )
    check("stream_match_attendee_pages", [(0, 1, "t", "e", 1), (0, 2, "t", "e", 1)])


def test_cohort_week_ends_on_sunday_night(expect):
    start_hours = {"a": 0, "b": 168 - SECOND, "c": 2 * 168, "d": None}
    visits = ["ap", "bp", "bq", "cq", "cq", "cr", "ds", "xs"]
    check = expect(
        event_catalog=[
            event(event_id, "", None, hour) for event_id, hour in start_hours.items()
        ],
        attendance=[(*visit, None) for visit in visits],
    )
    check(
        "attendee_retention",
        [(day(0), 0, 2, 1.0), (day(0), 2, 1, 0.5), (day(14), 0, 1, 1.0)],
    )


def test_detects_reposted_events_and_unmatched_cities(expect):
    check = expect(
        city_lines=dictionary("oslo", "new york"),
        event_catalog=[
            *[event("9", "fair", "New York", 0, 4)] * 2,
            event("10", "fair", "New York", 0, 5),
            event("11", "fair", " Oslo", 0),
            *(event(event_id, "fair", "Lima", None) for event_id in ("12", "13")),
        ],
    )
    check("reposted_events", [("9", "10", 2, 4)])
    check("unmatched_event_cities", [("new york", 2, 9, "new"), ("lima", 2, 2, None)])


def test_visits_conflict_within_two_hours_and_home_city_ties_break_by_name(expect):
    schedule = dict(a=("Oslo", 1), b=("Lima", 3), c=("Rome", 5 + SECOND))
    schedule |= dict(d=(" lima", 4), e=("Bern", 3))
    visits = ["ap", "bp", "bp", "cp", "bq", "dq", "ar", "br", "er", "fr"]
    check = expect(
        event_catalog=[
            event("f", "", " ", 3),
            *(event(e, "", *schedule[e]) for e in schedule),
        ],
        attendance=[(*visit, None) for visit in visits],
    )
    check("double_booked_attendees", [("p", 3, 2, 2), ("r", 3, 3, 3)])
    from_lima = [("lima", 3, 2, 0.75), ("oslo", 1, 1, 0.5), ("rome", 1, 1, 1.0)]
    from_bern = [("bern", 1, 1, 1.0), ("lima", 1, 1, 0.25), ("oslo", 1, 1, 0.5)]
    flows = [("lima", *row) for row in from_lima] + [
        ("bern", *row) for row in from_bern
    ]
    check("attendee_travel_flows", flows)


def test_selects_events_by_marginal_reach_until_no_gain(expect):
    audiences = dict(a="pqrs", b="pqr", c="st", d="tu", e="tu", f="p", unfound="vwxyz")
    check = expect(
        tag_lines=dictionary("a,b,c,d,e,f"),
        log_lines=log((0, 1)),
        event_catalog=[
            event(e, e, "Lima" if e == "f" else "Oslo", None) for e in audiences
        ],
        attendance=[
            (e, person, None)
            for e, people in audiences.items()
            for person in people * 2
        ],
    )
    expected = [
        ("oslo", 1, "a", 4, 4, 4),
        ("oslo", 2, "d", 2, 2, 6),
        ("lima", 1, "f", 1, 1, 1),
    ]
    check("pick_events_for_reach", expected)
