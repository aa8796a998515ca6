"""Mix data sources to target weights using capped water-filling.

The word budget is allocated in proportion to weight. A source whose allocation would repeat it more
than ``max_epochs`` times is capped, and the excess is redistributed among the other sources until
none exceeds its cap. Each source is then repeated for as many full epochs as its target allows, and
the remainder is filled with documents sampled in a seeded random order.

Sources stay in a DataFrame throughout, so their number is unbounded. Running totals are computed
over range partitions, so a single source may hold most of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.common.ranking import (
    with_global_row_number,
    with_group_row_number,
    with_exclusive_prefix_sum,
)
from turnout.common.skew import broadcast_if_small, skew_join
from turnout.common.storage import materialize, materialize_with_size
from turnout.llm.columns import sanitize_text

BUDGET = 1.5
MAX_EPOCHS = 2.0

# Matches a word: a run of characters other than ASCII whitespace.
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, cycling ``weights`` over sources by code point, nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = with_global_row_number(sources, [F.asc_nulls_last("source")], "number")
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("number") - 1) % len(weights)
    ]
    return numbered.select("source", weight.alias("weight"))


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` to ``(source, weight, source_size)`` rows, allocating ``budget`` * total size.

    Each iteration collects only three aggregates. If the budget exceeds the sum of the caps, every
    source gets its cap.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("the budget and the number of epochs must not be negative")
    sources = materialize(sources)
    weight = F.col("weight")
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    allocation, prev_n_capped = F.lit(0.0), -1
    while True:
        is_capped = cap <= allocation
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, allocation))
        allocation = (word_budget - (capped_words or 0.0)) * weight / uncapped_weight
        prev_n_capped = n_capped


def _sampling_key(seed: int) -> Column:
    """Return a pseudorandom sort key that depends only on the seed, ``doc_id`` and ``text``."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = F.regexp_count(sanitize_text(), F.lit(_WORD_PATTERN)).cast("bigint")
    return materialize(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _sampling_key(seed).alias("draw"),
        )
    )


def _compute_quotas(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target, full ``epochs`` and partial-epoch cutoff key ``last_draw``.

    Duplicate rows share a sampling key. ``surplus`` is the number of rows at the cutoff key that
    would overshoot the target.
    """
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    sources = skew_join(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        valid_weights.groupBy("source").agg(
            F.max("weight").cast("double").alias("weight")
        ),
        "source",
        "left",
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = allocate_targets(sources.fillna(0.0, "weight"), budget, max_epochs)
    targets = targets.select("source", "source_size", "target", epochs.alias("epochs"))

    key_sizes = doc_sizes.groupBy("source", "draw").agg(
        F.sum("size").alias("size"), F.max("size").alias("each")
    )
    key_sizes = materialize(
        with_exclusive_prefix_sum(key_sizes, ["source", "draw"], "size", "before")
    )
    source_offsets = key_sizes.groupBy("source").agg(F.min("before").alias("first"))
    preceding_words = F.col("before") - F.col("first")
    remaining_words = (
        F.col("target") - F.col("epochs") * F.col("source_size") - preceding_words
    )
    surplus = F.greatest(
        F.floor(F.try_divide(F.col("size") - remaining_words, "each") + 0.5), F.lit(0)
    )
    cutoffs = (
        skew_join(
            key_sizes,
            broadcast_if_small(skew_join(targets, source_offsets, "source")),
            "source",
        )
        .filter(F.col("each") / 2 < remaining_words)
        .groupBy("source")
        .agg(
            F.max("draw").alias("last_draw"), F.max_by(surplus, "draw").alias("surplus")
        )
    )
    return skew_join(targets, cutoffs, "source", "left")


def _with_repeats(keyed_docs: DataFrame, quotas: DataFrame) -> DataFrame:
    """Join ``(source, draw, row)`` rows to their source's quota and add a ``repeats`` count."""
    quotas, n_bytes = materialize_with_size(quotas)
    repeats = F.col("epochs") + F.when(
        F.col("draw") <= F.col("last_draw"), 1
    ).otherwise(0)
    plan = skew_join(keyed_docs, broadcast_if_small(quotas, n_bytes), "source")
    plan = plan.withColumn("repeats", repeats.cast("int"))
    if quotas.filter(F.col("surplus") > 0).isEmpty():
        return plan

    # The cutoff falls within a group of duplicates. The group is unbounded, so it is numbered over
    # range partitions; materialized row ids let partition boundaries fall between identical rows.
    is_split_group = F.col("draw").eqNullSafe(
        F.when(F.col("surplus") > 0, F.col("last_draw"))
    )
    ranking_keys = {
        "group": F.struct("source"),
        "content": F.xxhash64(F.to_json("row")),
        "copy": F.monotonically_increasing_id(),
    }
    duplicates = materialize(plan.filter(is_split_group).withColumns(ranking_keys))
    numbered = with_group_row_number(
        duplicates, ["group"], ["content", "copy"], "number"
    )
    adjusted_repeats = F.col("repeats") - (F.col("number") <= F.col("surplus")).cast(
        "int"
    )
    numbered = numbered.withColumn("repeats", adjusted_repeats).select(plan.columns)
    return plan.filter(~is_split_group).union(numbered)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = BUDGET,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per ``(doc_id, text, source)`` row, with its number of ``repeats`` in the mix.

    ``size`` is the document's word count, ``source_size`` and ``target`` describe its source, and
    ``taken`` is ``size * repeats``. A source deviates from its target by at most half the size of
    its longest document.

    Null is treated as a regular source. A source with no positive, finite weight in the
    ``(source, weight)`` table is not sampled; if it has several, the largest is used. Null text has
    size 0, and long texts are counted in full. Duplicate rows and rows with null ids are preserved,
    and duplicates are sampled one at a time until the target is met. Other columns are ignored, and
    empty input returns an empty result.
    """
    doc_sizes = _compute_doc_sizes(docs, seed)
    keyed_docs = doc_sizes.select(
        "source", "draw", F.struct("doc_id", "size").alias("row")
    )
    sampled_words = (F.col("row.size") * F.col("repeats")).alias("taken")
    return _with_repeats(
        keyed_docs, _compute_quotas(doc_sizes, weights, budget, max_epochs)
    ).select("row.*", "source_size", "target", sampled_words, "source", "repeats")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = BUDGET,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build the mix by repeating each row, with all its columns, according to :func:`plan_mix`."""
    quotas = _compute_quotas(
        _compute_doc_sizes(docs, seed), weights, budget, max_epochs
    )
    keyed_docs = docs.select(
        "source", _sampling_key(seed).alias("draw"), F.struct("*").alias("row")
    )
    exploded_repeats = F.explode(F.array_repeat(F.lit(0), F.col("repeats")))
    return (
        _with_repeats(keyed_docs, quotas)
        .select("row", exploded_repeats)
        .select("row.*")
    )
