"""Read text files and assign line numbers in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.common.ranking import with_exclusive_prefix_sum
from turnout.common.skew import broadcast_if_small
from turnout.common.storage import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per ``line`` of a file, folder or glob, with metadata for :func:`number_lines`."""
    return spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.monotonically_increasing_id().alias("_row"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace :func:`read_lines` metadata with a 1-based ``line_no`` across files in name order.

    Rows are materialized once because a second scan may split the files differently; parse them
    first to reduce the stored size. Per-split line offsets avoid sorting the rows.
    """
    # A compact join key keeps the splits table small enough to broadcast, even with a million splits.
    split_key = {
        "_task": F.spark_partition_id(),
        "_split": F.xxhash64("_file", "_split_start"),
    }
    lines = materialize(lines.withColumns(split_key))
    splits = (
        lines.groupBy(*split_key, "_file", "_split_start")
        .agg(F.count("*").alias("n_lines"), F.min("_row").alias("first_row"))
        .withColumn("name", F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B"))))
    )
    offsets = with_exclusive_prefix_sum(
        splits, ["name", "_split_start"], "n_lines", "preceding"
    ).select(*split_key, (F.col("preceding") - F.col("first_row") + 1).alias("_shift"))
    return (
        lines.join(broadcast_if_small(offsets), list(split_key))
        .withColumn("line_no", F.col("_row") + F.col("_shift"))
        .drop(*split_key, "_file", "_split_start", "_row", "_shift")
    )


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(line_no, line)`` for every line under ``path``, including blanks and duplicates."""
    return number_lines(read_lines(spark, path)).select("line_no", "line")
