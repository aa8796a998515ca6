"""Cluster cities by tag distribution using k-means, iterating until assignments converge.

Vectors and centroids are kept in long format, with one row per tag, since a city can have more tags
than fit in one row. Only a few values per cluster are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.common.skew import skew_join
from turnout.common.storage import materialize
from turnout.functions.text import distinct_non_empty_tags
from turnout.operators.cities import build_city_vectors

# Reassign a city only if its squared distance improves by more than floating-point error, which
# guarantees termination.
_MIN_GAIN = 1e-12


def _select_seed_cities(cities: DataFrame, vectors: DataFrame, k: int) -> list[str]:
    """Return up to ``k`` cities with distinct vectors, highest traffic (least noisy) first."""
    fingerprint = F.bit_xor(F.xxhash64("tag", F.round("weight", 9))).alias(
        "fingerprint"
    )
    candidates = (
        cities.join(vectors.groupBy("city").agg(fingerprint), "city")
        .groupBy("fingerprint")
        .agg(F.max(F.struct("n_lines", "city")).alias("busiest"))
    )
    return [row.busiest.city for row in candidates.orderBy(F.desc("busiest")).take(k)]


def _with_distances(assignments: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Add ``squares``, the squared distances from each city to every cluster centroid."""
    cluster = F.col("cluster")
    weight = F.col("weight")
    sums = F.array(
        *(F.sum(F.when(cluster == i, weight).otherwise(0.0)) for i in range(k))
    )
    tag_sums = (
        skew_join(vectors, assignments, "city").groupBy("tag").agg(sums.alias("sums"))
    )
    dot_products = F.array(*(F.sum(weight * F.col("sums")[i]) for i in range(k))).alias(
        "products"
    )
    cities = materialize(
        assignments.join(
            skew_join(vectors, tag_sums, "tag").groupBy("city").agg(dot_products),
            "city",
        )
    )
    # The squared norm of a cluster's sum vector equals the sum of its dot products with the members.
    squared_norm = F.sum(F.get("products", cluster))
    cluster_stats = cities.dropna().groupBy("cluster").agg(F.count("*"), squared_norm)
    squared_distances = [
        1 - 2 * F.col("products")[i] / size + sum_norm_sq / size**2
        for i, size, sum_norm_sq in sorted(cluster_stats.collect())
    ]
    return cities.withColumn("squares", F.array(*squared_distances))


def cluster_cities(traffic: DataFrame, k: int = 6, min_lines: int = 20) -> DataFrame:
    """Return the ``cluster`` and centroid ``distance`` for each city with enough tagged lines."""
    lines = traffic.select("city", "tags", "n_lines").dropna(subset="city")
    lines = materialize(lines.filter(F.size(distinct_non_empty_tags("tags")) > 0))
    cities = lines.groupBy("city").agg(F.sum("n_lines").alias("n_lines"))
    cities = materialize(cities.filter(F.col("n_lines") >= min_lines))
    vectors = materialize(
        skew_join(build_city_vectors(lines), cities, "city", "left_semi")
    )
    seeds = _select_seed_cities(cities, vectors, k)
    if not seeds:
        return cities.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    city, cluster = F.col("city"), F.col("cluster")
    current_sq_dist = F.get("squares", cluster)
    min_sq_dist = F.array_min("squares")
    is_stable = F.coalesce(current_sq_dist - min_sq_dist <= _MIN_GAIN, F.lit(False))
    next_cluster = F.nullif(F.array_position(F.lit(seeds), city), F.lit(0)) - 1
    while True:
        assignments = cities.select(
            "city", "n_lines", next_cluster.cast("int").alias("cluster")
        )
        cities = _with_distances(assignments, vectors, len(seeds))
        clusters = (
            cities.groupBy("cluster")
            .agg(
                F.bool_and(is_stable).alias("settled"),
                F.when(
                    cluster.isNotNull() & ~F.bool_or(is_stable), F.min("city")
                ).alias("keeper"),
            )
            .collect()
        )
        if all(row.settled for row in clusters):
            distance = F.when(
                current_sq_dist > _MIN_GAIN, F.sqrt(current_sq_dist)
            ).otherwise(0.0)
            return cities.select(
                "city", "n_lines", "cluster", distance.alias("distance")
            )
        # Prevent empty clusters: retain one city in any cluster that would lose all its members.
        is_retained = is_stable | city.isin(
            [row.keeper for row in clusters if row.keeper is not None]
        )
        next_cluster = F.when(is_retained, cluster).otherwise(
            F.array_position("squares", min_sq_dist) - 1
        )
