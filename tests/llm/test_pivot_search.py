from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows
from tests.llm import corpus
from turnout.llm import queries, sql
from turnout.llm.pivot_search import build_index, quantize, search

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    neighbors = []
    for query_id, query in query_rows:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbors


def generate_clustered_vectors(scale: int) -> list[tuple]:
    """Generate tight clusters with varying norms, where a third of the vectors are identical."""
    rng = np.random.default_rng(8)
    centroids = rng.integers(-100, 100, (12, 6))
    vectors = centroids[rng.integers(0, 12, 900)] + rng.integers(-4, 5, (900, 6))
    vectors[::3] = vectors[1]
    return list(enumerate((vectors * scale + (scale > 1)).tolist()))


@pytest.mark.parametrize(
    "scale, n_pivots, per_block", [(1, 12, 20), (1, 2, 2048), (2**22, 8, 50)]
)
def test_search_matches_brute_force(frame, scale, n_pivots, per_block):
    rows = generate_clustered_vectors(scale)
    vectors_df = corpus.with_conflicting_columns(frame(rows, VECTORS_SCHEMA))
    index = build_index(
        vectors_df, n_pivots, sample_size=200, vectors_per_block=per_block
    )
    neighbors_df = search(index, vectors_df.filter(F.col("vec_id") % 20 == 0), k=7)
    assert_same_rows(neighbors_df, brute_force_top_k(rows, rows[::20], 7))


def test_upper_bounds_prune_most_zones_for_clustered_vectors(frame):
    rows = generate_clustered_vectors(1)
    index = build_index(frame(rows, VECTORS_SCHEMA), n_pivots=24, vectors_per_block=20)
    kth_scores = [
        score
        for _, rank, _, score in brute_force_top_k(rows, rows[::20], 5)
        if rank == 5
    ]
    _, upper_bounds = index.zones.reach(np.array([vector for _, vector in rows[::20]]))
    assert (upper_bounds < np.array(kth_scores)[:, None]).mean() > 0.5


def test_search_handles_edge_case_vectors(frame):
    valid_rows = [
        (0, [1, 2]),
        (1, []),
        (2, [0, 0]),
        (3, [-3]),
        (4, [1, 1, 5]),
        (-50, [2, 1]),
    ]
    ignored_rows = [
        (0, [1, 2]),
        (0, [9, 9]),
        (None, [1, 1]),
        (5, None),
        (6, [None]),
        (7, [1 << 62]),
    ]
    vectors_df = frame(valid_rows + ignored_rows, VECTORS_SCHEMA)
    assert_same_rows(
        search(build_index(vectors_df), vectors_df, k=9),
        brute_force_top_k(valid_rows, valid_rows, 9),
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(frame):
    rows = [[0.5, -0.001, 0.0], [], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings_df = frame([(row,) for row in rows], "embedding array<float>")
    quantized = collect_rows(embeddings_df.select(quantize(F.col("embedding"))))
    assert quantized == [([128, -1, 0],), ([],), *[(None,)] * 4]


def test_empty_index_or_query_set_returns_no_rows(frame):
    empty_df = frame([], VECTORS_SCHEMA)
    single_row_df = frame([(1, [1])], VECTORS_SCHEMA)
    assert collect_rows(search(build_index(empty_df), single_row_df)) == []
    assert collect_rows(search(build_index(single_row_df), empty_df)) == []


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    neighbors_df = queries.nearest_embeddings(spark, sample_dir)
    corpus.assert_matches_sql(
        neighbors_df, sample_dir, "embeddings", sql.NEAREST_EMBEDDINGS
    )
