"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.common.skew import skew_join, repartition_for_fan_out
from turnout.common.storage import materialize
from turnout.functions.fields import pushdown_barrier
from turnout.functions.text import content_words
from turnout.operators.pairs import candidate_pairs
from turnout.operators.tags import CITY_DAY

# 2^14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
HLL_BITS = 14
# Theta sketches of 2^10 hashes take 8 KB and estimate similarity with a standard error of 0.016.
THETA_BITS = 10
MINHASH_BINS = 512
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _to_sketch_input(col_name: str) -> Column:
    """Hash non-null strings, since sketches would otherwise skip empty strings like nulls."""
    return F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))


def city_day_tag_sketches(enriched: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of tags per city and date."""
    exploded = enriched.select(*CITY_DAY, F.explode_outer("tags").alias("tag"))
    sketch = F.hll_sketch_agg(_to_sketch_input("tag"), HLL_BITS)
    return exploded.groupBy(*CITY_DAY).agg(sketch.alias("sketch"))


def estimate_tag_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tag counts per city and date, per city and overall from the sketches."""
    merged_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        "approx_tags"
    )
    levels = {
        "city_day": sketches.withColumn("approx_tags", F.hll_sketch_estimate("sketch")),
        "city": sketches.groupBy("city").agg(merged_estimate),
        "all": sketches.agg(merged_estimate),
    }
    city_day, city, overall = (
        df.withColumn("level", F.lit(level)) for level, df in levels.items()
    )
    return (
        city_day.unionByName(city, allowMissingColumns=True)
        .unionByName(overall, allowMissingColumns=True)
        .select("level", *CITY_DAY, "approx_tags")
    )


def approx_tag_audience(hits: DataFrame, attendance: DataFrame) -> DataFrame:
    """Estimate distinct attendees per tag, reusing one sketch per event across its tags."""
    sketch = F.hll_sketch_agg(_to_sketch_input("id"), HLL_BITS).alias("sketch")
    event_sketches = attendance.groupBy("event_id").agg(sketch)
    return (
        skew_join(hits.select("tag", "event_id"), event_sketches, "event_id", "left")
        .groupBy("tag")
        .agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_people"),
        )
    )


def approx_attendance_quantiles(hits: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate quantiles of non-null attendance per tag, with rank error up to ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "attending_count", list(QUANTILES.values()), accuracy
    )
    return (
        hits.dropna(subset="attending_count")
        .groupBy("tag")
        .agg(
            F.count("*").alias("n_events"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_frequent_words(catalog: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find the description words with a relative frequency of at least ``1 / inverse_support``.

    Builds a frequent-items sketch in one pass. It never undercounts, and overcounts by less than
    a third of the threshold, so no frequent word is missed and no rare word is reported.
    """
    words = catalog.select(F.explode(content_words("description")).alias("word"))
    top_words = F.call_function(
        "approx_top_k",
        F.col("word"),
        F.lit(2 * inverse_support),
        F.lit(10 * inverse_support),
    )
    return (
        words.agg(F.count("*").alias("total"), top_words.alias("leaders"))
        .select("total", F.inline("leaders").alias("word", "approx_n"))
        .filter(F.col("approx_n") * inverse_support >= F.col("total"))
        .drop("total")
    )


def _minhash_buckets(
    hits: DataFrame, attendees: DataFrame, bands: int, hashes_per_band: int
) -> DataFrame:
    """Return ``(tag, bucket)`` for each LSH band of the MinHash signature of a tag's audience.

    Each attendee is hashed once, into a bin and a value, and only the minimum per bin is rolled up
    from events to tags (one permutation hashing; Li, Owen and Zhang, NIPS 2012). Each signature
    hash then takes the first non-empty bin in its own permutation of the bins.
    """
    person_hash = F.col("person")
    min_value = F.min("value").alias("value")
    binned = attendees.withColumns(
        {
            "bin": F.pmod(person_hash, F.lit(MINHASH_BINS)),
            "value": F.shiftrightunsigned(person_hash, 32),
        }
    )
    per_event = binned.groupBy("event_id", "bin").agg(min_value)
    per_tag = (
        skew_join(hits, per_event, "event_id").groupBy("tag", "bin").agg(min_value)
    )
    minhashes = [
        F.min(
            F.shiftleft(F.xxhash64("bin", "band", F.lit(i)), 32).bitwiseOR(
                F.col("value")
            )
        )
        for i in range(hashes_per_band)
    ]
    return (
        repartition_for_fan_out(per_tag, "tag")
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(bands))))
        .groupBy("tag", "band")
        .agg(F.xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )


def approx_similar_tag_audiences(
    hits: DataFrame,
    attendance: DataFrame,
    min_jaccard: float = 0.4,
    bands: int = 48,
    hashes_per_band: int = 3,
) -> DataFrame:
    """Find tag pairs with similar audiences by approximate Jaccard similarity.

    MinHash LSH generates candidates (by default with over 99% recall at similarity 0.5), and theta
    sketches score them. Both are built per event and merged per tag, so full audiences are never
    materialized.
    """
    attendees = attendance.select(
        "event_id", _to_sketch_input("id").alias("person")
    ).dropna()
    hits = materialize(hits.select("tag", "event_id"))
    buckets = materialize(_minhash_buckets(hits, attendees, bands, hashes_per_band))
    candidates = candidate_pairs(buckets, ["bucket"], "tag").select("a", "b").distinct()

    event_sketches = attendees.groupBy("event_id").agg(
        F.theta_sketch_agg("person", THETA_BITS).alias("list")
    )
    tag_sketches = materialize(
        skew_join(hits, event_sketches, "event_id")
        .groupBy("tag")
        .agg(F.theta_union_agg("list", THETA_BITS))
    )
    sketch_pairs = skew_join(candidates, tag_sketches.toDF("a", "of_a"), "a")
    sketch_pairs = skew_join(sketch_pairs, tag_sketches.toDF("b", "of_b"), "b")
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("of_a", "of_b"))
    union_size = F.theta_sketch_estimate(F.theta_union("of_a", "of_b", THETA_BITS + 1))
    return sketch_pairs.select(
        F.col("a").alias("tag_a"),
        F.col("b").alias("tag_b"),
        pushdown_barrier(
            approx_jaccard=F.least(intersection_size / union_size, F.lit(1.0))
        ),
    ).filter(F.col("approx_jaccard") >= min_jaccard)
