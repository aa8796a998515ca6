"""Exact set-similarity joins that avoid comparing all pairs of items."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.common.skew import skew_join, repartition_for_fan_out
from turnout.common.storage import materialize, materialize_with_count

TILE_SIZE = 256


def bucket_pairs(
    left: DataFrame, right: DataFrame, bucket: Sequence[str], tile_side: int = TILE_SIZE
) -> DataFrame:
    """Pair each ``a`` in ``left`` with each ``b`` in ``right`` within already pruned buckets.

    Every left member must also be in ``right``, so buckets with one right member are skipped.
    The cross product of a large bucket is split into square tiles to spread it across tasks.
    """
    sizes = (
        right.groupBy(*bucket)
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > 1)
    )
    combined = left.unionByName(right, allowMissingColumns=True)
    sized_members, n_rows = materialize_with_count(skew_join(combined, sizes, bucket))
    n_tiles = F.ceil(F.col("_size") / tile_side)

    def assign_tiles(member_col: str, hash_col: str, replica_col: str) -> DataFrame:
        return sized_members.filter(F.col(member_col).isNotNull()).select(
            *bucket,
            member_col,
            F.pmod(F.xxhash64(member_col), n_tiles).alias(hash_col),
            F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias(replica_col),
        )

    tile_key = [*bucket, "_x", "_y"]
    left = repartition_for_fan_out(
        assign_tiles("a", "_x", "_y"), *tile_key, n_rows=n_rows
    )
    return left.join(assign_tiles("b", "_y", "_x").hint("merge"), tile_key).select(
        *bucket, "a", "b"
    )


def candidate_pairs(
    df: DataFrame, bucket: Sequence[str], member_col: str, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return the member pairs ``a < b`` that share a bucket in the already pruned input."""
    df = materialize(df.select(*bucket, member_col))
    left, right = (df.withColumnRenamed(member_col, side) for side in "ab")
    return bucket_pairs(left, right, bucket, tile_side).filter(F.col("a") < F.col("b"))


def _meets_thresholds(
    shared: Column, union: Column, min_shared: int, min_jaccard: Fraction
) -> Column:
    return (shared >= min_shared) & (
        shared * min_jaccard.denominator >= union * min_jaccard.numerator
    )


def _build_prefixes(
    members: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Compute each item's prefix for both roles in a pair: ``as_smaller`` and ``as_larger``.

    A prefix holds the item's ``total`` weight, its popularity ``cutoff`` and the suffix weight
    above the cutoff (``set_aside``). The cutoff is the lowest popularity such that all more popular
    features combined cannot meet the thresholds. The window has one row per distinct popularity.
    """
    weights = members.groupBy("item", "popularity").agg(F.sum("weight").alias("weight"))
    item_window = Window.partitionBy("item")
    weights = weights.withColumns(
        {
            "total": F.sum("weight").over(item_window),
            "from_top": F.sum("weight").over(item_window.orderBy(F.desc("popularity"))),
        }
    )
    total, shared = F.col("total"), F.col("from_top")
    cutoff = F.col("popularity").alias("cutoff")
    suffix_weight = shared - F.col("weight")

    def prefix(min_union: Column) -> Column:
        can_match = _meets_thresholds(shared, min_union, min_shared, min_jaccard)
        return F.max(
            F.when(
                can_match,
                F.struct(cutoff, "item", total, suffix_weight.alias("set_aside")),
            )
        )

    return (
        weights.groupBy("item")
        .agg(
            prefix(2 * total - shared).alias("as_smaller"),
            prefix(total).alias("as_larger"),
        )
        .dropna()
    )


def _join_on_prefixes(members: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return ``(a, b, weight)`` for each shared prefix feature, with ``a`` the smaller item."""

    def select_prefix(role: str, side: str) -> DataFrame:
        in_prefix = members.filter(F.col("popularity") <= F.col(f"{role}.cutoff"))
        return in_prefix.select("feature", "weight", F.col(role).alias(side))

    def size_key(side: str) -> Column:
        return F.struct(f"{side}.total", f"{side}.item")

    smaller = select_prefix("as_smaller", "a")
    larger = select_prefix("as_larger", "b")
    bucket = ["feature", "weight"]
    if min_jaccard:
        # Size classes are wide enough that a matching larger item is in the same class or the next.
        bits = math.ceil(1 / min_jaccard).bit_length()
        class_a, class_b = (
            F.floor(F.length(F.bin(f"{side}.total")) / bits) for side in "ab"
        )
        smaller = smaller.withColumn("size_class", class_a)
        larger = larger.withColumn(
            "size_class", F.explode(F.array(class_b, class_b - 1))
        )
        bucket.append("size_class")
    return bucket_pairs(smaller, larger, bucket).filter(size_key("a") < size_key("b"))


def overlapping_pairs(
    members: DataFrame, min_shared: int, min_jaccard: Fraction = Fraction(0)
) -> DataFrame:
    """Return all item pairs that meet both the shared weight and Jaccard thresholds.

    ``members`` has one row per ``item`` and ``feature``, with the feature's ``weight``. The result
    has ``item_a < item_b``, their ``shared`` weight, and their totals ``total_a`` and ``total_b``.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). An item's suffix holds as many
    of its most popular features as cannot meet the thresholds alone; the rest form its prefix.
    Matching items must share a prefix feature, so only prefixes generate candidates, which keeps
    very common features out of the self-join. The smaller item must share 2t / (1 + t) of its
    weight to reach a Jaccard threshold t, so its prefix is shorter. Each candidate is then
    verified by looking up the suffix features.
    """
    members = materialize(members)
    popularity = members.groupBy("feature").agg(F.count("*").alias("popularity"))
    members = skew_join(members, popularity, "feature")
    members = materialize(
        skew_join(members, _build_prefixes(members, min_shared, min_jaccard), "item")
    )

    def is_match(shared: Column) -> Column:
        union = F.col("a.total") + F.col("b.total") - shared
        return _meets_thresholds(shared, union, min_shared, min_jaccard)

    # The item with the lower cutoff becomes ``a``; the overlap up to that cutoff is exact here.
    candidates = materialize(
        _join_on_prefixes(members, min_jaccard)
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.sum("weight").alias("weight"))
        .filter(
            is_match(F.least(F.col("weight") + F.col("a.set_aside"), F.col("b.total")))
        )
    )

    suffixes = members.filter(F.col("popularity") > F.col("as_smaller.cutoff"))
    suffixes = suffixes.select("item", "feature", "weight", "popularity")
    to_verify = skew_join(candidates.select("a", "b", "a.item"), suffixes, "item")
    to_verify = to_verify.filter(F.col("popularity") > F.col("a.cutoff"))
    verified = to_verify.withColumn("item", F.col("b.item"))
    verified = skew_join(verified, members, ["item", "feature"], "left_semi")
    matches = (
        candidates.unionByName(verified.select("a", "b", "weight"))
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("shared"))
        .filter(is_match(F.col("shared")))
    )
    pair = [F.struct(f"{side}.item", f"{side}.total") for side in "ab"]
    first, second = F.least(*pair), F.greatest(*pair)
    return matches.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        "shared",
        first["total"].alias("total_a"),
        second["total"].alias("total_b"),
    )
