"""Compare sketch estimates with exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_rows, run_reference_sql
from turnout.operators import sketches
from turnout.plans import interests, people, search


def exact_audiences(data_dir: str) -> dict[str, set[str]]:
    audiences = defaultdict(set)
    for tag, _, person, _ in run_reference_sql(data_dir, "join_event_attendees"):
        if person is not None:
            audiences[tag].add(person)
    return audiences


def test_tag_counts(spark, data_dir):
    tag_sets = defaultdict(set)
    for city, date, tags, _ in run_reference_sql(data_dir, "tag_sets"):
        for rollup_key in (
            ("city_day", city, date),
            ("city", city, None),
            ("all", None, None),
        ):
            tag_sets[rollup_key].update(tags)
    rows = collect_rows(interests.approx_city_tag_counts(spark, data_dir))
    estimates = {row[:3]: row[3] for row in rows}
    assert estimates == pytest.approx(
        {key: len(tags) for key, tags in tag_sets.items()}, rel=0.05
    )


def test_tag_audiences(spark, data_dir):
    n_hits = Counter(hit[0] for hit in run_reference_sql(data_dir, "search_events"))
    audiences = exact_audiences(data_dir)
    rows = collect_rows(people.approx_tag_audience(spark, data_dir))
    assert {tag: n_events for tag, n_events, _ in rows} == n_hits
    assert all(
        estimate == pytest.approx(len(audiences[tag]), rel=0.05)
        for tag, _, estimate in rows
    )


def test_quantiles(spark, data_dir):
    size_by_event = {
        event[0]: event[3] for event in run_reference_sql(data_dir, "catalog_events")
    }
    sizes_by_tag = defaultdict(list)
    for tag, event_id, *_ in run_reference_sql(data_dir, "search_events"):
        if size_by_event[event_id] is not None:
            sizes_by_tag[tag].append(size_by_event[event_id])
    rows = collect_rows(search.approx_attendance_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        tag: len(sizes) for tag, sizes in sizes_by_tag.items()
    }
    for tag, n, *estimates in rows:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = math.ceil((q + 0.01) * n)
            assert estimate in sorted(sizes_by_tag[tag])[min_rank - 1 : max_rank]


def assert_frequent_words(estimates: dict[str, int], counts: Counter) -> None:
    error_bound = counts.total() / 2000
    assert {
        word for word, n in counts.items() if n >= 2 * error_bound
    } <= estimates.keys()
    assert all(
        counts[w] >= error_bound >= abs(counts[w] - n) for w, n in estimates.items()
    )


def test_frequent_words(spark, data_dir):
    counts = Counter(word for _, word in run_reference_sql(data_dir, "clean_words"))
    assert_frequent_words(
        dict(collect_rows(search.approx_frequent_words(spark, data_dir))), counts
    )


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    word = F.format_string(
        "w%d", F.when(row_id % 2 == 0, row_id % 1000).otherwise(row_id)
    )
    texts = spark.range(400_000, numPartitions=8).select(word.alias("description"))
    counts = Counter(word for (word,) in collect_rows(texts))
    assert_frequent_words(
        dict(collect_rows(sketches.approx_frequent_words(texts))), counts
    )


def test_similar_audiences(spark, data_dir):
    pairs = combinations(sorted(exact_audiences(data_dir).items()), 2)
    exact = {(a, b): len(x & y) / len(x | y) for (a, x), (b, y) in pairs}
    rows = collect_rows(people.approx_similar_tag_audiences(spark, data_dir))
    assert all(
        exact[a, b] >= 0.3 and abs(exact[a, b] - estimate) <= 0.15
        for a, b, estimate in rows
    )
    similar = {pair for pair, jaccard in exact.items() if jaccard >= 0.5}
    assert len(similar & {row[:2] for row in rows}) >= 0.9 * len(similar) > 0
