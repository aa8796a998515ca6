"""Exact top-k inner product search over a pivot-distance index (based on iDistance, TODS 2005).

Vectors are keyed by their nearest pivot and their distance to it, and sorted by that key. A
contiguous key range forms an annulus around a pivot. The triangle inequality gives a lower bound on
the distance from a query to any vector in the annulus, and therefore an upper bound on its scores.

A search expands in waves from each query's nearest annulus. The current k-th best score is the
query's pruning threshold (``floor``), and annuli whose upper bound is below it are skipped. Pruning
happens twice: on coarse *zones* before the shuffle, and on narrow annuli within each task. Vectors
and pivots are integers, so scores are exact and pruning is deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.common.ranking import with_group_row_number, top_per_group
from turnout.common.skew import skew_join
from turnout.common.storage import empty_table, materialize
from turnout.llm.tables import store

N_PIVOTS = 64
SAMPLE_SIZE = 8192
MAX_ZONES = 1024
VECTORS_PER_BLOCK = 2048

_VECTORS_PER_ANNULUS = 128
_QUERIES_PER_BLOCK = 2048
_FIT_STEPS = 5
# Slice boundaries that split a query's zones, sorted nearest first, into search waves.
_WAVE_BOUNDARIES = (0, 1, 8, None)
_NO_SCORE = np.iinfo(np.int64).min
_MAX_SQUARED_LENGTH = float(1 << 62)
_ROUNDING_SLACK = 1e-6
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop nulls and vectors whose scores could overflow 64 bits, then deduplicate by id."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        vectors.filter(
            F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
        )
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(F.col("vector").cast("array<bigint>")).alias("vector"))
    )


def _matrix(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``n_dims``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=n_dims)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :n_dims]


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using faster floating-point arithmetic when it is lossless."""
    max_product = float(np.abs(left).max(initial=0)) * float(
        np.abs(right).max(initial=0)
    )
    if max_product * left.shape[1] >= 1 << 53:
        return left @ right.T
    return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_norm_sums = _squared_lengths(vectors)[:, None] + _squared_lengths(pivots)
    return np.sqrt(
        np.maximum(squared_norm_sums - 2.0 * _inner_products(vectors, pivots), 0)
    )


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Fit integer k-means centroids, initialised from the sample's first distinct vectors."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]), np.int64)
    pivots = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])[:n_pivots]]
    for _ in range(_FIT_STEPS):
        nearest = _distances(sample, pivots).argmin(axis=1)
        means = [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        pivots = np.rint(means).astype(np.int64)
    return pivots


@dataclass(frozen=True)
class Annuli:
    """Per-annulus metadata: pivot index, inner and outer radii, and maximum squared vector norm."""

    pivots: np.ndarray
    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def reach(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a ranking distance and a score upper bound for each query and annulus."""
        pivot_dist = _distances(queries, self.pivots)[:, self.pivot]
        gap = np.maximum(
            np.maximum(pivot_dist - self.outer, self.inner - pivot_dist), 0
        )
        sq_norms = _squared_lengths(queries)[:, None]
        # 2 q.x = |q|^2 + |x|^2 - |q - x|^2, and q.x = q.p + q.(x - p).
        gap_bound = (sq_norms + self.longest - gap**2) / 2
        radius_bound = (
            _inner_products(queries, self.pivots)[:, self.pivot]
            + np.sqrt(sq_norms) * self.outer
        )
        magnitude = sq_norms + self.longest + _squared_lengths(self.pivots)[self.pivot]
        return (
            pivot_dist + gap,
            np.minimum(gap_bound, radius_bound) + _ROUNDING_SLACK * magnitude,
        )


@dataclass(frozen=True)
class PivotIndex:
    """Vector index: ``blocks`` holds all vectors in key order, ``zones`` bounded-size metadata."""

    blocks: DataFrame
    zones: Annuli
    zone_ids: np.ndarray


def build_index(
    vectors: DataFrame,
    n_pivots: int = N_PIVOTS,
    sample_size: int = SAMPLE_SIZE,
    vectors_per_block: int = VECTORS_PER_BLOCK,
) -> PivotIndex:
    """Build an index over ``(vec_id, vector)`` rows, where each vector is an array of integers.

    Pivots are fitted on the ``sample_size`` rows with the lowest id hashes and affect only
    performance, not results. A pivot with many vectors is split across multiple blocks and zones.

    Rows with a null id, vector or component are dropped, as are vectors with a norm of 2^31 or
    more. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors, including empty
    ones, are zero-padded. Other columns are ignored, and empty input produces an empty index.
    """
    vectors = materialize(_select_valid_vectors(vectors))
    n_vectors, n_dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_dims = n_dims or 1
    sample = (
        vectors.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()["vector"]
    )
    pivots = _fit_pivots(_matrix(sample.combine_chunks(), n_dims), n_pivots)

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch["vector"], n_dims)
            distances = _distances(matrix, pivots)
            keys = [
                distances.argmin(axis=1),
                distances.min(axis=1),
                _squared_lengths(matrix),
            ]
            names = [*batch.schema.names, "pivot", "distance", "squared"]
            yield pa.record_batch([*batch.columns, *keys], names=names)

    schema = "vec_id bigint, vector array<bigint>, pivot bigint, distance double, squared double"
    keyed = vectors.mapInArrow(add_keys, schema)
    ordered = with_group_row_number(
        keyed, ["pivot"], ["distance", "vec_id"], "position"
    )
    blocks_per_zone = n_vectors // (vectors_per_block * MAX_ZONES) + 1
    block = F.floor((F.col("position") - 1) / vectors_per_block)
    zone = F.floor(F.col("block") / blocks_per_zone) * len(pivots) + F.col("pivot")
    entries = F.sort_array(F.collect_list(F.struct("distance", "vec_id", "vector")))
    blocks = store(
        ordered.groupBy("pivot", block.alias("block"))
        .agg(
            entries.alias("entries"),
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("squared").alias("longest"),
        )
        .withColumn("zone", zone)
    )
    zones = blocks.groupBy("zone", "pivot").agg(
        F.min("inner"), F.max("outer"), F.max("longest")
    )
    zone_ids, *extents = (
        column.to_numpy() for column in zones.toArrow().sort_by("zone").columns
    )
    return PivotIndex(
        blocks.select("zone", "pivot", "entries"), Annuli(pivots, *extents), zone_ids
    )


def _build_probes(queries: DataFrame, index: PivotIndex, wave: slice) -> DataFrame:
    """Batch queries by the zones they probe in this wave, pruning zones below their threshold."""
    zones, zone_ids = index.zones, index.zone_ids

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_BLOCK):
                block = batch.slice(start, _QUERIES_PER_BLOCK)
                distance, bound = zones.reach(
                    _matrix(block["vector"], zones.pivots.shape[1])
                )
                probe_mask = np.zeros(bound.shape, bool)
                np.put_along_axis(
                    probe_mask, distance.argsort(kind="stable")[:, wave], True, axis=1
                )
                probe_mask &= bound >= block["floor"].to_numpy()[:, None]
                for zone in np.flatnonzero(probe_mask.any(axis=0)):
                    zone_queries = block.filter(probe_mask[:, zone]).to_struct_array()
                    packed = pa.ListArray.from_arrays(
                        [0, len(zone_queries)], zone_queries
                    )
                    yield pa.record_batch({"zone": zone_ids[[zone]], "queries": packed})

    fields = "query_id: bigint, vector: array<bigint>, floor: bigint"
    return queries.mapInArrow(
        route_queries, f"zone bigint, queries array<struct<{fields}>>"
    )


def _search_block(
    queries: pa.StructArray, entries: pa.StructArray, pivot: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` matches in one block that meet its score threshold."""
    query_ids, thresholds = (
        queries.field(name).to_numpy() for name in ("query_id", "floor")
    )
    ids, radii = (entries.field(name).to_numpy() for name in ("vec_id", "distance"))
    query_vectors, vectors = (
        _matrix(side.field("vector"), len(pivot)) for side in (queries, entries)
    )
    starts = np.arange(0, len(ids), _VECTORS_PER_ANNULUS)
    distance, bound = Annuli(
        pivots=pivot[None],
        pivot=np.zeros(len(starts), int),
        inner=radii[starts],
        outer=np.maximum.reduceat(radii, starts),
        longest=np.maximum.reduceat(_squared_lengths(vectors), starts),
    ).reach(query_vectors)

    best_scores = np.full((len(query_vectors), k), _NO_SCORE)
    best_ids = np.zeros((len(query_vectors), k), np.int64)
    for annulus in distance.mean(axis=0).argsort():
        thresholds = np.maximum(thresholds, best_scores[:, -1])
        active = np.flatnonzero(bound[:, annulus] >= thresholds)
        members = slice(starts[annulus], starts[annulus] + _VECTORS_PER_ANNULUS)
        scores = _inner_products(query_vectors[active], vectors[members])
        scores[query_ids[active, None] == ids[members]] = _NO_SCORE
        has_candidates = scores.max(axis=1) >= thresholds[active]
        active = active[has_candidates]
        scores = scores[has_candidates]
        candidate_ids = np.hstack(
            [best_ids[active], np.broadcast_to(ids[members], scores.shape)]
        )
        candidate_scores = np.hstack([best_scores[active], scores])
        top_indices = np.lexsort((candidate_ids, ~candidate_scores))[:, :k]
        best_scores[active] = np.take_along_axis(candidate_scores, top_indices, axis=1)
        best_ids[active] = np.take_along_axis(candidate_ids, top_indices, axis=1)
    valid = (best_scores > _NO_SCORE) & (best_scores >= thresholds[:, None])
    hit_query_ids = query_ids[valid.nonzero()[0]]
    return pa.record_batch(
        dict(query_id=hit_query_ids, vec_id=best_ids[valid], score=best_scores[valid])
    )


def search(index: PivotIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return each query's top ``k`` inner products as ``(query_id, rank, vec_id, score)``.

    Queries are ``(vec_id, vector)`` rows, filtered and deduplicated as in :func:`build_index`.
    Matches on the query's own id are excluded, and ties are broken by the smaller id. If there are
    fewer than ``k`` candidates, all are returned.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    pivots = index.zones.pivots

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probes, entries, pivot in zip(
                batch["queries"], batch["entries"], batch["pivot"]
            ):
                yield _search_block(
                    probes.values, entries.values, pivots[pivot.as_py()], k
                )

    queries = materialize(
        _select_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
    )
    top_k = empty_table(
        queries.sparkSession, StructType.fromDDL(f"{_RESULT_SCHEMA}, rank int")
    )
    for start, stop in pairwise(_WAVE_BOUNDARIES):
        thresholds = queries.join(
            top_k.filter(F.col("rank") == k), "query_id", "left"
        ).select(
            "query_id", "vector", F.coalesce("score", F.lit(_NO_SCORE)).alias("floor")
        )
        probed_blocks = skew_join(
            _build_probes(thresholds, index, slice(start, stop)), index.blocks, "zone"
        )
        candidates = probed_blocks.mapInArrow(scan_blocks, _RESULT_SCHEMA).union(
            top_k.drop("rank")
        )
        top_k = store(
            top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
        )
    return top_k.select("query_id", "rank", "vec_id", "score")
