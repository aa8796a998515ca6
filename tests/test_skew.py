"""Tests that skewed groups are split across tasks without changing results."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    executed_plan,
    collect_rows,
    settings,
    run_reference_sql,
)
from turnout.common import ranking, skew
from turnout.models import recommendations
from turnout.operators import audiences, changes, cities, nesting, pairs, words
from turnout.plans import steps
from turnout.plans.inputs import Inputs

# Disable broadcast joins and lower AQE thresholds so a few thousand rows act like a large table.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, how):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    facts = spark.range(30_000, numPartitions=8).select(
        key, F.md5(F.hex("id")).alias("payload")
    )
    totals = facts.groupBy("key").count()
    joins = facts.join(totals, "key", how), skew.skew_join(facts, totals, "key", how)
    with settings(spark, LARGE_INPUT_CONF):
        base_plan, skew_plan = (
            executed_plan(j.groupBy("key").agg(F.max(F.struct("*")))) for j in joins
        )
    assert "skew=true" in skew_plan
    assert "skew=true" not in base_plan


@pytest.mark.parametrize(
    "n_rows, width, fits", [(10, 1, True), (100, 1, False), (1, 1000, False)]
)
def test_only_small_tables_are_broadcast(spark, monkeypatch, n_rows, width, fits):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    lookup_df = spark.range(n_rows).withColumn("tags", F.array(F.lit("x" * width)))
    with settings(spark, LARGE_INPUT_CONF):
        plan = executed_plan(
            spark.range(50).join(skew.broadcast_if_small(lookup_df), "id")
        )
    assert ("BroadcastHashJoin" in plan) == fits


@pytest.mark.parametrize(
    "job", [steps.union_tag_sets, steps.top_tokens, steps.top_attendees]
)
def test_main_jobs_avoid_python_udfs_and_nested_loop_joins(
    spark, odd_dir, job, checkpointed
):
    plan = "".join(map(executed_plan, [job(spark, odd_dir), *checkpointed]))
    assert re.search(r"FileScan parquet \[(line_no#\w+,)?line#\w+\]", plan)
    assert not any(
        node in plan for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )
    assert "collector" not in plan


def test_row_numbers_and_prefix_sums_continue_across_partitions(spark, frame):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaabc") + rng.choice("xxxy"), n)
        for n in rng.sample(range(9999), 3000)
    ]
    df = frame(rows, "name string, n bigint")
    with settings(spark, LARGE_INPUT_CONF):
        partition_sizes = (
            ranking.range_partition_and_sort(df, ["name", "n"])
            .groupBy("_slice")
            .count()
        )
        assert max(size for _, size in collect_rows(partition_sizes)) < len(rows) / 4
        global_ranks = collect_rows(
            ranking.with_global_row_number(df, ["name", "n"], "position")
        )
        group_ranks = collect_rows(
            ranking.with_group_row_number(df, ["name"], ["n"], "position")
        )
        prefix_sums = collect_rows(
            ranking.with_exclusive_prefix_sum(df, ["name", "n"], "n", "before")
        )
    rows.sort()
    offsets = {name: index for index, (name, _) in reversed(list(enumerate(rows)))}
    assert global_ranks == [(*row, index + 1) for index, row in enumerate(rows)]
    assert sorted(group_ranks) == [
        (*row, index - offsets[row[0]] + 1) for index, row in enumerate(rows)
    ]
    assert sorted(prefix_sums) == [
        (*row, sum(n for _, n in rows[:i])) for i, row in enumerate(rows)
    ]


def test_change_history_merges_unchanged_records_across_partitions(spark, odd_dir):
    with settings(
        spark,
        LARGE_INPUT_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        history = changes.event_change_history(Inputs(spark, odd_dir).event_records)
    assert_same_rows(history, run_reference_sql(odd_dir, "event_change_history"))


def test_large_group_nests_into_one_row_without_single_partition_sort(
    spark, checkpointed
):
    key = F.when(F.col("id") < 20_001, "hot").otherwise(F.hex(F.col("id") % 500))
    df = spark.range(60_000).select(
        key.alias("owner"), F.md5(F.hex("id")).alias("item")
    )
    keys_df = df.select("owner", "owner").toDF("tag", "event_id").distinct()
    duplicate_attendees = df.select("owner", F.lit("p"), F.lit("Sam")).toDF(
        "event_id", "id", "name"
    )
    with settings(spark, LARGE_INPUT_CONF):
        by_tag = nesting.nest_events_by_tag(
            keys_df.select("tag"), df.toDF("tag", "event_id")
        )
        by_event = nesting.nest_attendees_by_event(keys_df, duplicate_attendees)
    ((event_ids,),) = collect_rows(
        by_tag.filter("tag = 'hot'").select("events.event_id")
    )
    assert len(event_ids) == 20_001 and event_ids == sorted(event_ids)
    assert collect_rows(by_event.filter("tag = 'hot'").select(F.size("attendees"))) == [
        (20_001,)
    ]
    sorted_dfs = [
        checkpoint for checkpoint in checkpointed if "_slice" in checkpoint.columns
    ]
    partition_sizes = [
        Counter(row["_slice"] for row in sorted_df.collect())
        for sorted_df in sorted_dfs
    ]
    assert len(partition_sizes) == 2 and all(
        max(sizes.values()) < 5000 for sizes in partition_sizes
    )


def test_nest_and_flatten_round_trip_across_partitions(spark, odd_dir):
    inputs = Inputs(spark, odd_dir).keeping("hits")
    with settings(
        spark,
        LARGE_INPUT_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        by_event = nesting.nest_attendees_by_event(inputs.hits, inputs.attendance)
        by_tag = nesting.nest_events_by_tag(inputs.tags, inputs.hits)
        descriptions = words.concat_descriptions(inputs.hits_with_texts)
    assert_same_rows(nesting.flatten_events(by_tag), collect_rows(inputs.hits))
    for name, result in {
        "join_event_attendees": nesting.flatten_attendees(by_event),
        "nest_attendees_by_event": nesting.describe_attendee_lists(by_event),
        "nest_events_by_tag": nesting.describe_event_lists(by_tag),
        "concat_descriptions": descriptions,
    }.items():
        assert_same_rows(result, run_reference_sql(odd_dir, name))


def count_person_partitions(*dfs) -> int:
    plan = "".join(map(executed_plan, dfs))
    return max(map(int, re.findall(r"hashpartitioning\(id#\d+, (\d+)\)", plan)))


def test_recommendation_partitions_scale_with_candidate_count(frame, monkeypatch):
    rng = random.Random(0)
    rows = [
        (str(person), str(e), e)
        for person in range(600)
        for e in rng.sample(range(80), 2)
    ]
    rows += [("regular", str(e), e) for e in range(75)]
    attendance = frame(rows, "id string, event_id string, start_time timestamp")
    expected = collect_rows(recommendations.recommend_events(attendance))
    assert len(expected) == 600 * 10 + 5

    monkeypatch.setattr(skew, "MAX_ROWS_PER_TASK", 1000)
    recommended = recommendations.recommend_events(attendance)
    assert count_person_partitions(recommended) > len(expected) / 1000
    assert_same_rows(recommended, expected)


def test_interest_profile_partitions_scale_with_tag_count(
    frame, monkeypatch, checkpointed
):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_TASK", 1000)
    hits = [(f"{tag:02d}", str(e)) for e in range(40) for tag in range(e, e + 20)]
    attendance = [
        (str(person % 39 + n), str(person), None)
        for person in range(300)
        for n in (0, 1)
    ]
    attendance += [(str(e), "regular", "Sam") for e in range(40)] * 2 + [
        ("other", "guest", None)
    ]
    profiles = audiences.attendee_interest_profiles(
        frame(hits, "tag string, event_id string"),
        frame(attendance, "event_id string, id string, name string"),
    )
    assert count_person_partitions(profiles, *checkpointed) > 300 * 2 * 20 / 1000
    expected = [("regular", "Sam", 1, 40, 59, "19,20,21"), ("guest", None, 0, 1, 0, "")]
    for person in range(300):
        top_tags = ",".join(f"{person % 39 + n:02d}" for n in (1, 2, 3))
        expected.append((str(person), None, 0, 2, 21, top_tags))
    assert_same_rows(profiles, expected)


def test_city_similarity_matches_reference_with_small_blocks(spark, sample_dir):
    vectors = cities.build_city_vectors(Inputs(spark, sample_dir).traffic())
    similarity = cities.city_interest_similarity(
        vectors, cities_per_block=100, tags_per_slab=200
    )
    assert_same_rows(
        similarity, run_reference_sql(sample_dir, "city_interest_similarity")
    )


def test_tiling_generates_each_candidate_pair_once(frame):
    members = frame(
        [(n % 2, n) for n in range(40)] + [(5, 1)], "bucket int, member int"
    )
    expected = [(a % 2, a, b) for a, b in combinations(range(40), 2) if a % 2 == b % 2]
    assert_same_rows(
        pairs.candidate_pairs(members, ["bucket"], "member", tile_side=3), expected
    )


@pytest.mark.parametrize(
    "min_shared, min_jaccard, heaviest",
    [(1, 0, 1), (4, 0, 1), (2, "1/3", 1), (5, "1/4", 6)],
)
def test_overlapping_pairs_match_brute_force(frame, min_shared, min_jaccard, heaviest):
    rng = random.Random(min_shared)
    weights = defaultdict(lambda: rng.randint(1, heaviest))
    sets = [
        {int(rng.expovariate(0.1)) for _ in range(rng.randint(1, 25))}
        for _ in range(80)
    ]

    def sum_weights(features) -> int:
        return sum(weights[feature] for feature in features)

    expected = [
        (i, j, sum_weights(a & b), sum_weights(a), sum_weights(b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if sum_weights(a & b)
        >= max(min_shared, Fraction(min_jaccard) * sum_weights(a | b))
    ]
    rows = [
        (item, feature, weights[feature])
        for item, features in enumerate(sets)
        for feature in features
    ]
    members = frame(rows, "item int, feature int, weight int")
    assert expected
    assert_same_rows(
        pairs.overlapping_pairs(members, min_shared, Fraction(min_jaccard)), expected
    )


def test_feature_shared_by_all_items_generates_no_candidates(frame, monkeypatch):
    rows = [
        (item, f"small {item // 2} {n}", 1) for item in range(2000) for n in range(3)
    ]
    rows += [(item, "huge", 1) for item in range(2000)]
    bucket_sizes = Counter()
    original_bucket_pairs = pairs.bucket_pairs

    def record_bucket_sizes(smaller, larger, *args):
        bucket_sizes.update(collect_rows(larger.select("feature")))
        return original_bucket_pairs(smaller, larger, *args)

    monkeypatch.setattr(pairs, "bucket_pairs", record_bucket_sizes)
    pairs_df = pairs.overlapping_pairs(
        frame(rows, "item int, feature string, weight int"), 4
    )
    assert pairs_df.count() == 1000
    assert max(bucket_sizes.values()) == 2


def test_few_attendees_shared_by_all_events_generate_no_candidates(frame, monkeypatch):
    rows = [
        (str(e), f"{e} {n}" if n > 2 else str(n)) for e in range(300) for n in range(10)
    ]
    candidate_dfs = []
    original_bucket_pairs = pairs.bucket_pairs

    def record_pairs(*args):
        candidate_dfs.append(original_bucket_pairs(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(pairs, "bucket_pairs", record_pairs)
    assert audiences.event_audience_overlap(
        frame(rows, "event_id string, id string")
    ).isEmpty()
    assert [candidates.count() for candidates in candidate_dfs] == [0]
