"""Input table schemas and readers. Each table is a file or folder ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "log_lines": "line_no bigint, collector string, arrived_at timestamp, line string",
    "tag_lines": "line_no bigint, line string",
    "city_lines": "line_no bigint, line string",
    "event_catalog": (
        "event_id string, name string, description string, attending_count int, "
        "place struct<location: struct<city: string>>, start_time timestamp"
    ),
    "attendance": "event_id string, id string, name string",
    "search_pages": (
        "page_id bigint, fetch_id bigint, tag string, page_no int, fetched_at timestamp, "
        "body string"
    ),
    "attendee_pages": (
        "page_id bigint, fetch_id bigint, event_id string, page_no int, fetched_at timestamp, "
        "body string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stream(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read a table as a file stream, with at most ``bytes_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file source needs a directory or glob; the braces make even a single file path a glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
