"""Jobs that compare demand (logged interest) with supply (scheduled events) in each city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import audits, demand
from turnout.plans.inputs import Inputs


def _load_logs_and_hits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir).keeping("logs")
    return inputs.enriched, demand.scheduled_hits(inputs.tags, inputs.catalog)


def tag_demand_vs_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare log line counts, event counts and attendance per tag, city and day."""
    return demand.tag_demand_vs_events(*_load_logs_and_hits(spark, data_dir))


def unmet_tag_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's ten tags most often logged with no local event in the following week."""
    return demand.unmet_tag_demand(*_load_logs_and_hits(spark, data_dir))


def pre_event_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines matching each hit's tag and city in the day and week before the event."""
    return demand.pre_event_interest(*_load_logs_and_hits(spark, data_dir))


def next_event_for_log_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each log line, find the next event in its city that matches one of its tags."""
    return demand.next_event_for_log_line(*_load_logs_and_hits(spark, data_dir))


def unmatched_event_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List event cities missing from the city dictionary; their events cannot match any demand."""
    inputs = Inputs(spark, data_dir)
    return audits.unmatched_event_cities(inputs.catalog, inputs.city_dictionary)
