"""Jobs that parse raw lines and pages into typed tables and run data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.common.storage import output_folder
from turnout.operators import audits, dictionaries, fetches, logs
from turnout.plans.inputs import (
    Inputs,
    screened_inputs,
    store_validated,
    with_joined_tags,
)
from turnout.sources.tables import read_table


def load_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the raw log into date, timestamp, city id and tag-list id."""
    output = output_folder(spark, output_dir)
    with screened_inputs(data_dir, output, strict) as inputs:
        parsed_logs = inputs.logs.select(
            "line_no", "date", "logged_at", "city_id", "tags_id"
        )
    return (output / "logs").write_table(parsed_logs)


def load_tag_dictionary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write one tag list per id, keeping the last definition of each id."""
    output = output_folder(spark, output_dir)
    with screened_inputs(data_dir, output, strict) as inputs:
        dictionary = inputs.tag_dictionary
    return with_joined_tags((output / "tag_dictionary").write_table(dictionary), "int")


def load_city_dictionary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write one city name per id, keeping the last definition of each id."""
    output = output_folder(spark, output_dir)
    with screened_inputs(data_dir, output, strict) as inputs:
        dictionary = inputs.city_dictionary
    return (output / "city_dictionary").write_table(dictionary)


def enrich_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the log enriched with each line's city name and tag list."""

    def select_enriched_logs(inputs: Inputs) -> DataFrame:
        return inputs.enriched.select("line_no", "date", "logged_at", "city", "tags")

    output = output_folder(spark, output_dir)
    enriched_logs = store_validated(
        select_enriched_logs, "enriched_logs", data_dir, output, strict
    )
    return with_joined_tags(enriched_logs).drop("n_tags")


def load_event_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the event records parsed from the raw search pages."""
    output = output_folder(spark, output_dir)
    with screened_inputs(data_dir, output, strict) as inputs:
        records = inputs.event_records
    return (output / "event_records").write_table(records)


def load_attendee_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the attendee records parsed from the raw attendee pages."""
    output = output_folder(spark, output_dir)
    with screened_inputs(data_dir, output, strict) as inputs:
        records = inputs.attendee_records
    return (output / "attendee_records").write_table(records)


def validate_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine and list every log or dictionary line that would fail a strict run."""
    output = output_folder(spark, output_dir)
    with screened_inputs(data_dir, output, strict) as inputs:
        dictionaries.parse_city_definitions(inputs.table("city_lines"), inputs.on_bad)
        logs.quarantine_unknown_tag_lists(
            inputs.logs, inputs.tag_dictionary, inputs.on_bad
        )
    return inputs.on_bad.bad_rows.select(
        "source", F.col("row_id").alias("line_no"), "reason"
    )


def fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated fetch completed and, if not, which page to resume from."""
    search_status, attendee_status = (
        fetches.fetch_status(read_table(spark, data_dir, table_name), key).select(
            F.lit(table_name).alias("source"), "*"
        )
        for table_name, key in (("search_pages", "tag"), ("attendee_pages", "event_id"))
    )
    return search_status.union(attendee_status)


def dictionary_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dictionary ids that are unused, redefined or missing, with their log traffic."""
    inputs = Inputs(spark, data_dir)
    return audits.dictionary_usage(
        inputs.logs,
        dictionaries.parse_tag_definitions(inputs.table("tag_lines"), "drop"),
        dictionaries.parse_city_definitions(inputs.table("city_lines"), "drop"),
    )


def log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, duplicate and late-arriving log lines per collector and day."""
    return audits.log_delivery_audit(read_table(spark, data_dir, "log_lines"))
