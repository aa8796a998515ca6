"""Jobs that analyze the log's interest tags by location, time and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.common.storage import output_folder
from turnout.functions.times import utc_day
from turnout.operators import affinity, cities, sketches, tags, trends
from turnout.plans.inputs import Inputs, store_validated, with_joined_tags


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return affinity.build_tag_baskets(inputs.logs, inputs.tag_dictionary)


def city_day_tags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the distinct tags per city and day."""

    def build_sets(inputs: Inputs) -> DataFrame:
        return tags.city_day_tags(*inputs.log_and_dictionaries(), inputs.on_bad)

    output = output_folder(spark, output_dir)
    return with_joined_tags(
        store_validated(build_sets, "city_day_tags", data_dir, output, strict)
    )


def distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tags in the log, which are used as search terms."""
    return Inputs(spark, data_dir).tags


def top_tags_per_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags per city and day."""
    return trends.top_tags_per_city_day(Inputs(spark, data_dir).traffic("date"))


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a tag is logged three times as often as in the preceding week."""
    inputs = Inputs(spark, data_dir)
    return trends.trending_tags(
        trends.daily_tag_counts(inputs.logs, inputs.tag_dictionary)
    )


def tag_set_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day changes in each city's tag set."""
    traffic = Inputs(spark, data_dir).traffic(utc_day("logged_at").alias("day"))
    return trends.tag_set_turnover(traffic)


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence and lift for tag pairs."""
    return affinity.tag_cooccurrence(_load_baskets(spark, data_dir))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four tags across log lines."""
    return affinity.frequent_tag_sets(_load_baskets(spark, data_dir))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the tag co-occurrence graph."""
    return affinity.tag_communities(tag_cooccurrence(spark, data_dir))


def city_interest_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity between cities from their tag distributions."""
    return cities.city_interest_similarity(
        cities.build_city_vectors(Inputs(spark, data_dir).traffic())
    )


def approx_city_tag_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per city and day, then estimate distinct tag counts at three rollup levels."""
    sketch_df = sketches.city_day_tag_sketches(Inputs(spark, data_dir).traffic("date"))
    stored_df = (
        output_folder(spark, output_dir) / "city_day_tag_sketches"
    ).write_table(sketch_df)
    return sketches.estimate_tag_counts(stored_df)
