from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.helpers import assert_same_rows, collect_rows
from tests.llm import corpus
from turnout.llm import queries, sql
from turnout.llm.mixing import (
    assign_round_robin_weights,
    allocate_targets,
    mix_sources,
    plan_mix,
)


def targets_by_bisection(
    sources: list[tuple], budget: float, max_epochs: float
) -> list[float]:
    def compute_targets(scale: float) -> list[float]:
        return [min(scale * weight, max_epochs * size) for _, weight, size in sources]

    low, high = 0.0, 1e12
    for _ in range(200):
        mid = (low + high) / 2
        under_budget = sum(compute_targets(mid)) < budget * sum(
            size for *_, size in sources
        )
        low, high = (mid, high) if under_budget else (low, mid)
    return compute_targets(high)


@pytest.mark.parametrize(
    "budget, max_epochs", [(1.5, 2), (1.98, 2), (0.2, 1), (5, 2.5), (0, 2)]
)
def test_targets_match_capped_water_filling(frame, budget, max_epochs):
    rng = random.Random(9)
    sources = [
        (n, float(rng.randint(0, 4)), int(10 ** rng.uniform(-1, 5))) for n in range(40)
    ]
    sources_df = frame(sources, "source int, weight double, source_size bigint")
    actual = [
        row[-1]
        for row in sorted(
            collect_rows(allocate_targets(sources_df, budget, max_epochs))
        )
    ]
    assert actual == pytest.approx(
        targets_by_bisection(sources, budget, max_epochs), abs=1e-6
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(frame):
    docs = frame(
        [(name,) for name in ["b", None, "é", "B", "", "b", "a10"]], "source string"
    )
    expected = zip(["", "B", "a10", "b", "é", None], [3.0, 1.0, 2.0] * 2)
    assert_same_rows(assign_round_robin_weights(docs, (3, 1, 2)), list(expected))


def test_mix_matches_plan_and_meets_targets(frame):
    rows = corpus.documents([corpus.generate_text(n, 5 + n % 60) for n in range(90)])
    rows += [(1000 + n, corpus.generate_text(n, 300), "en", "hot") for n in range(200)]
    docs = corpus.with_conflicting_columns(frame(rows, corpus.DOCUMENTS_SCHEMA))
    weights = [
        ("hot", 1.0),
        ("s0", 1.0),
        ("s2", 0.3),
        ("s2", None),
        (None, 2.0),
        ("gone", 9.0),
    ]
    weights = frame(weights, "source string, weight double")

    plan = plan_mix(docs, weights, budget=1.2).collect()
    sizes = [
        (doc_id, len(corpus.split_words(text)), source)
        for doc_id, text, _, source in rows
    ]
    assert_same_rows([(row.doc_id, row.size, row.source) for row in plan], sizes)
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.2 * sum(row.size for row in plan))
    assert targets["s1"] == 0
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert all(row.taken == row.size * row.repeats <= 2 * row.size for row in plan)
    assert {row.repeats for row in plan if row.source == "hot"} == {1, 2}

    mixed = mix_sources(docs.repartition(3), weights, budget=1.2)
    mixed = corpus.assert_conflicting_columns_preserved(mixed, docs)
    expected_counts = Counter(row.doc_id for row in plan for _ in range(row.repeats))
    assert Counter(row[0] for row in mixed) == expected_counts
    assert set(plan_mix(docs, weights, budget=1.2, seed=1).collect()) != set(plan)


def test_meets_target_when_cutoff_falls_within_duplicate_rows(frame):
    rows = [(7, "one two", "en", "a")] * 400 + [(None, "three", "de", None)] * 800
    rows += [(n, f"word{n}", "en", "b") for n in range(800)]
    docs = frame(rows, corpus.DOCUMENTS_SCHEMA)
    weights = assign_round_robin_weights(docs, (1,))

    sampled_sizes_df = (
        plan_mix(docs, weights, budget=1.25).groupBy("source").sum("taken")
    )
    assert_same_rows(sampled_sizes_df, [("a", 1000), ("b", 1000), (None, 1000)])
    row_counts_df = mix_sources(docs, weights, budget=1.25).groupBy("source").count()
    assert_same_rows(row_counts_df, [("a", 500), ("b", 1000), (None, 1000)])


def test_empty_input_returns_no_rows(frame):
    docs = frame([], corpus.DOCUMENTS_SCHEMA)
    weights = assign_round_robin_weights(docs, (1,))
    assert (
        collect_rows(plan_mix(docs, weights))
        == collect_rows(mix_sources(docs, weights))
        == []
    )


def test_source_mix_plan_matches_reference_sql(spark, sample_dir):
    plan_df = queries.source_mix_plan(spark, sample_dir)
    corpus.assert_matches_sql(plan_df, sample_dir, "documents", sql.SOURCE_SIZES)
