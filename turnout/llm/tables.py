"""DataFrame utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.common.skew import broadcast_if_small
from turnout.common.storage import materialize_with_size, output_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_HISTOGRAM_LOG_BASE = 1.2


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder and clean up its shuffle files.

    Arrow batches sent to Python are kept small, as their buffers live outside the executor heap.
    """
    spark = df.sparkSession
    path = output_folder(spark).path
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), setting(
        spark, _ARROW_BATCH_BYTES_CONF, "9m"
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def split_by_frequency(
    df: DataFrame, row_bytes: Column, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the most frequent rows (by ``n``) that fit in ``max_bytes``, and the rest.

    Only a log-scale histogram of fewer than 250 rows is collected to the driver.
    """
    log_bin = F.floor(F.log(_HISTOGRAM_LOG_BASE, F.col("n")))
    histogram = df.groupBy(log_bin.alias("level")).agg(F.sum(row_bytes)).collect()
    cutoff_bin = -1
    for bin_index, bin_bytes in sorted(histogram, reverse=True):
        max_bytes -= bin_bytes
        if max_bytes < 0:
            cutoff_bin = bin_index
            break
    return df.filter(log_bin > cutoff_bin), df.filter(log_bin <= cutoff_bin)


def exclude_keys(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows whose ``key`` is in the single-column ``excluded_keys``, via a null-safe anti join.

    If their measured size is small, the keys are broadcast to avoid shuffling ``df``.
    """
    key_col = unique_column_name(df, "unwanted")
    keys = broadcast_if_small(excluded_keys.toDF(key_col).distinct())
    return df.join(keys, key.eqNullSafe(F.col(key_col)), "left_anti")


def deduplicate_keys(
    df: DataFrame, key: Column, duplicate_keys: DataFrame
) -> DataFrame:
    """Keep one row per key in the single-column ``duplicate_keys``; leave other rows unchanged."""
    key_col = unique_column_name(df, "repeated")
    row_col = unique_column_name(df, "row")
    duplicate_keys, n_bytes = materialize_with_size(
        duplicate_keys.toDF(key_col).distinct()
    )
    if not n_bytes:
        return df
    duplicates = df.join(
        broadcast_if_small(duplicate_keys, n_bytes), key.eqNullSafe(F.col(key_col))
    )
    duplicates = duplicates.select(key_col, F.struct(df["*"]).alias(row_col))
    deduplicated = duplicates.groupBy(key_col).agg(
        F.min_by(row_col, F.xxhash64(F.to_json(row_col))).alias(row_col)
    )
    return exclude_keys(df, key, duplicate_keys).union(
        deduplicated.select(f"{row_col}.*")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
