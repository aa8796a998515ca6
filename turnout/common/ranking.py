"""Distributed ranking and prefix sums that avoid processing a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.common.storage import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores a row's index within its partition in the lowest 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank`` column.

    For ``k`` up to 1,000, Spark limits each group to ``k`` rows per task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def collect_by_rank(value: Column | str) -> Column:
    """Aggregate ``value`` from the output of :func:`top_per_group` into an array ordered by rank."""
    column = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct("rank", column.alias("value"))))[
        "value"
    ]


def range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort rows into evenly sized range partitions.

    Adds ``_slice`` (the partition ID) and ``_index`` (the row index within the partition).
    Boundaries can fall anywhere, including inside a large group. The result is materialized
    because the boundaries are sampled and may change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return materialize(
        sorted_df.withColumns({"_slice": F.spark_partition_id(), "_index": index})
    )


def _partition_offset(sorted_df: DataFrame, value: Column) -> Column:
    """Sum ``value`` over all preceding partitions. Collects one total per partition."""
    totals = dict(sorted_df.groupBy("_slice").agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]")


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based global row number and return the rows sorted by ``order_by``."""
    sorted_df = range_partition_and_sort(df, order_by)
    row_number = _partition_offset(sorted_df, F.lit(1)) + F.col("_index") + 1
    return sorted_df.select(*df.columns, row_number.alias(output_col))


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer column ``value_col`` over all preceding rows."""
    sorted_df = range_partition_and_sort(df, order_by)
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_slice").orderBy("_index")
    ) - F.col(value_col)
    prefix_sum = _partition_offset(sorted_df, F.col(value_col)) + local_sum
    return sorted_df.select(*df.columns, prefix_sum.alias(output_col))


def with_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size.

    The only window runs over one row per group and partition. Group columns must not be null.
    """
    sorted_df = range_partition_and_sort(df, [*group_cols, *order_by])
    join_keys = [*group_cols, "_slice"]
    stats = sorted_df.groupBy(*join_keys).agg(
        F.count("*").alias("n"), F.max("_index").alias("last")
    )
    running_count = F.sum("n").over(Window.partitionBy(*group_cols).orderBy("_slice"))
    offsets = stats.select(*join_keys, (running_count - F.col("last")).alias("_shift"))
    row_number = F.col("_index") + F.col("_shift")
    return sorted_df.join(offsets, join_keys).select(
        *df.columns, row_number.alias(output_col)
    )


def collect_in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Return one row per group with an array of its non-null values sorted by ``order_by``.

    Large groups are sorted and collected per partition, so the final aggregation only has to
    concatenate the partial arrays.
    """

    def collect_sorted(sort_col: str, item: Column) -> Column:
        return F.sort_array(F.collect_list(F.struct(sort_col, item.alias("item"))))[
            "item"
        ]

    # Materialized row IDs break ties so that duplicate rows can be split across partitions.
    df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    return (
        range_partition_and_sort(df, [*group_cols, *order_by, "_row"])
        .groupBy(*group_cols, "_slice")
        .agg(collect_sorted("_index", value).alias("_listed"))
        .groupBy(*group_cols)
        .agg(F.flatten(collect_sorted("_slice", F.col("_listed"))).alias(output_col))
    )
