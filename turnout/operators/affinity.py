"""Tag co-occurrence analysis on log lines.

Operators work on *baskets*: the distinct tag sets in the log, weighted by line count. Each tag
list is therefore exploded once, however often it is logged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.common.skew import skew_join
from turnout.common.storage import materialize
from turnout.functions.text import distinct_non_empty_tags
from turnout.operators.pairs import candidate_pairs, overlapping_pairs
from turnout.operators.tags import list_traffic

_CHECKPOINT_INTERVAL = 5


def build_tag_baskets(logs: DataFrame, tag_dictionary: DataFrame) -> DataFrame:
    """Return ``(basket, tags, n_lines)`` per distinct set of non-empty tags, empty set included."""
    traffic = list_traffic(logs, tag_dictionary)
    return materialize(
        traffic.groupBy(
            F.sort_array(distinct_non_empty_tags("tags")).alias("tags")
        ).agg(F.min("tags_id").alias("basket"), F.sum("n_lines").alias("n_lines"))
    )


def tag_cooccurrence(baskets: DataFrame, min_lines: int = 5) -> DataFrame:
    """Return tag pairs that co-occur on at least ``min_lines`` lines, with their ``lift``."""
    memberships = baskets.select(
        F.explode("tags").alias("item"),
        F.col("basket").alias("feature"),
        F.col("n_lines").alias("weight"),
    )
    total_lines = baskets.agg(F.sum("n_lines").cast("double")).scalar()
    support_product = F.col("total_a").cast("double") * F.col("total_b")
    return overlapping_pairs(memberships, min_lines).select(
        F.col("item_a").alias("tag_a"),
        F.col("item_b").alias("tag_b"),
        F.col("shared").alias("n_lines"),
        (F.col("shared") * total_lines / support_product).alias("lift"),
    )


def frequent_tag_sets(
    baskets: DataFrame,
    max_size: int = 4,
    min_lines: int = 5,
    support_divisor: int = 1000,
) -> DataFrame:
    """Mine frequent itemsets of 2 to ``max_size`` tags.

    An itemset must appear on at least ``min_lines`` lines and ``1 / support_divisor`` of all lines.
    As in Apriori, candidates grow one tag at a time, and only from two frequent itemsets in the
    same basket that differ in their last tag. A long list of rare tags thus yields no candidates.
    """
    total_lines = baskets.agg(F.sum("n_lines")).first()[0] or 0
    min_support = max(min_lines, -(-total_lines // support_divisor))
    itemset_key = ["prefix", "tag"]

    def find_frequent_itemsets(candidates: DataFrame) -> DataFrame:
        counts = candidates.groupBy(*itemset_key).agg(F.sum("n_lines").alias("n_lines"))
        return materialize(counts.filter(F.col("n_lines") >= min_support))

    empty_prefix = F.array().cast("array<string>").alias("prefix")
    candidates = baskets.select(
        "basket", "n_lines", empty_prefix, F.explode("tags").alias("tag")
    )
    levels = [find_frequent_itemsets(candidates)]
    for _ in range(2, max_size + 1):
        frequent = materialize(
            skew_join(candidates, levels[-1], itemset_key, "left_semi")
        )
        candidates = candidate_pairs(
            frequent, ["basket", "n_lines", "prefix"], "tag"
        ).select(
            "basket",
            "n_lines",
            F.array_append("prefix", F.col("a")).alias("prefix"),
            F.col("b").alias("tag"),
        )
        levels.append(find_frequent_itemsets(candidates))
    return reduce(DataFrame.union, levels[1:]).select(
        F.concat_ws(",", *itemset_key).alias("tags"),
        (F.size("prefix") + 1).alias("n_tags"),
        "n_lines",
    )


def tag_communities(cooccurrence: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Detect tag communities by weighted label propagation on the co-occurrence graph.

    In each iteration a tag adopts the label with the highest total weight among its neighbours.
    A self-loop with the tag's maximum edge weight keeps labels from oscillating between two tags.
    """
    edges = cooccurrence.select("tag_a", "tag_b", "n_lines").toDF(
        "voter", "tag", "weight"
    )
    edges = materialize(edges)
    edges = edges.union(edges.select("tag", "voter", "weight"))
    self_loops = edges.groupBy("tag").agg(F.max("weight").alias("weight"))
    all_edges = materialize(
        edges.unionByName(self_loops.withColumn("voter", F.col("tag")))
    )

    labels = self_loops.select("tag", F.col("tag").alias("community"))
    top_label = F.min(F.struct(-F.col("votes"), "community"))["community"].alias(
        "community"
    )
    for iteration in range(1, n_iterations + 1):
        messages = skew_join(
            all_edges, labels.withColumnRenamed("tag", "voter"), "voter"
        )
        label_weights = messages.groupBy("tag", "community").agg(
            F.sum("weight").alias("votes")
        )
        labels = label_weights.groupBy("tag").agg(top_label)
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == n_iterations:
            labels = materialize(labels)
    community_sizes = labels.groupBy("community").agg(F.count("*").alias("n_tags"))
    return skew_join(labels, community_sizes, "community")
