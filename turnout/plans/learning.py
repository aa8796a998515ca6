"""Jobs that train a model on the input tables and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.common.storage import output_folder
from turnout.models import (
    attendance,
    city_clusters,
    event_city,
    forecast,
    recommendations,
    topics,
    word_meanings,
)
from turnout.operators.trends import daily_tag_counts
from turnout.plans.inputs import Inputs


def predict_attendance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each event's attendance out of sample, and save a model for scoring new events."""
    model_folder = output_folder(spark, output_dir) / "attendance_model"
    return attendance.predict_attendance(Inputs(spark, data_dir).catalog, model_folder)


def infer_event_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's city from its text and attendees."""
    inputs = Inputs(spark, data_dir)
    return event_city.infer_event_city(inputs.catalog, inputs.attendance)


def recommend_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ten recommended events per attendee, holding out frequent attendees' last visits."""
    inputs = Inputs(spark, data_dir)
    visits = recommendations.get_timestamped_visits(inputs.catalog, inputs.attendance)
    training_visits = recommendations.hold_out_last_visits(visits).filter(
        ~F.col("hidden")
    )
    recommended_events = recommendations.recommend_events(training_visits)
    return (output_folder(spark, output_dir) / "recommendations").write_table(
        recommended_events
    )


def description_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each event one of twenty learned topics, and write each topic's top words."""
    topic_df = topics.assign_topics(Inputs(spark, data_dir).catalog)
    (output_folder(spark, output_dir) / "topic_words").write_table(
        topics.top_topic_words(topic_df)
    )
    return topic_df.select(
        "event_id", F.size("words").cast("bigint").alias("n_words"), "topic"
    )


def cluster_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into six clusters by tag distribution."""
    return city_clusters.cluster_cities(Inputs(spark, data_dir).traffic())


def forecast_tag_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each tag's daily log volume a week ahead, backtested on the log's last week."""
    inputs = Inputs(spark, data_dir)
    return forecast.forecast_tag_demand(
        daily_tag_counts(inputs.logs, inputs.tag_dictionary)
    )


def suggest_search_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest related search terms for each tag, with the additional events each would match."""
    inputs = Inputs(spark, data_dir)
    return word_meanings.suggest_search_words(inputs.tags, inputs.catalog)
