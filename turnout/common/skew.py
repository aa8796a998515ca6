"""Joins and per-group transformations that stay balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.common.storage import materialize_with_size

MAX_BROADCAST_BYTES = 64 << 20
MIN_ROWS_PER_TASK = 500
MAX_ROWS_PER_TASK = 500_000
HOT_SHARE_OF_TASK = 0.5


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join that lets Spark split hot keys.

    Spark broadcasts a side if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. A plain join adjacent to an aggregation on the same
    key violates those conditions and leaves the hot key in one task. Null-safe equality partitions
    by an expression of the key, which no aggregation shares, so the conditions hold.

    Only an inner join can split the right side. For other join types, ``right`` should have one
    row per key.
    """
    aliases = {key: f"_right_{key}" for key in ([on] if isinstance(on, str) else on)}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def fits_broadcast(n_bytes: int) -> bool:
    return n_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, to avoid shuffling the other side of a join.

    ``df`` is materialized and measured unless ``max_bytes`` gives an upper bound on its size.
    """
    if max_bytes is None:
        df, max_bytes = materialize_with_size(df)
    return F.broadcast(df) if fits_broadcast(max_bytes) else df


def choose_num_partitions(spark: SparkSession, n_rows: int | None = None) -> int:
    """Return the shuffle partition count, reduced towards the core count for small inputs."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured = int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
    if n_rows is None:
        return configured
    return min(
        configured,
        max(spark.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK),
    )


def repartition_for_fan_out(
    df: DataFrame, *keys: str, n_rows: int | None = None
) -> DataFrame:
    """Repartition before a fan-out, where sizing by input alone would give too few tasks."""
    return df.repartition(choose_num_partitions(df.sparkSession, n_rows), *keys)


def apply_per_group(
    df: DataFrame,
    group: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    hot_transform: Callable[[DataFrame], DataFrame] | None = None,
    fan_out: Column | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform``, which expands rows and then aggregates them by group.

    Regular groups are co-located first, so the expanded rows need no shuffle. Hot groups, which
    would dominate a task, are instead distributed round-robin across all tasks and aggregated in
    stages, using ``hot_transform`` if provided.

    Each row is weighted by ``fan_out``, the number of rows it expands into. If partitions would
    exceed ``MAX_ROWS_PER_TASK`` rows each, the partition count is raised to bound task memory.

    Group sizes are computed in a separate pass. To skip an expensive lookup in that pass, provide
    the pre-lookup rows as ``sized_by``. Sizes affect only the partitioning, never the result.
    """
    size_expr = F.count("*") if fan_out is None else F.sum(fan_out)
    group_sizes = (
        (df if sized_by is None else sized_by)
        .groupBy(*group)
        .agg(size_expr.alias("count"))
    )
    total_rows, max_group_size = (
        group_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    n_partitions = max(
        choose_num_partitions(df.sparkSession, total_rows),
        total_rows // MAX_ROWS_PER_TASK + 1,
    )
    skew_threshold = max(
        HOT_SHARE_OF_TASK * total_rows / n_partitions, MIN_ROWS_PER_TASK
    )
    if max_group_size <= skew_threshold:
        return transform(df.repartition(n_partitions, *group))
    hot_keys = broadcast_if_small(group_sizes.filter(F.col("count") > skew_threshold))
    regular_df = skew_join(df, hot_keys, group, "left_anti").repartition(
        n_partitions, *group
    )
    hot_df = skew_join(df, hot_keys, group, "left_semi").repartition(n_partitions)
    return transform(regular_df).union((hot_transform or transform)(hot_df))
