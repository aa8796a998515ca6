"""Jobs that search for events matching the log's tags and aggregate the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.common.storage import materialize, output_folder
from turnout.operators import audits, events, nesting, relevance, sketches, words
from turnout.plans.inputs import Inputs, store_validated
from turnout.sources.pages import parse_valid_pages

HIT_COLUMNS = ["tag", "event_id", "city", "date", "attending_count"]


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the catalog and fill missing city, date and attendance values with defaults."""
    return Inputs(spark, data_dir).events


def reposted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events reposted under a new id, which inflate attendance totals."""
    return audits.reposted_events(Inputs(spark, data_dir).catalog)


def search_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the search hits: catalog events whose name or description contains a logged tag."""
    hits = Inputs(spark, data_dir).hits.select(*HIT_COLUMNS)
    return (output_folder(spark, output_dir) / "hits").write_table(hits)


def search_events_by_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events for tags that contain punctuation, using phrase matching."""
    inputs = Inputs(spark, data_dir)
    return relevance.search_events_by_phrase(inputs.tags, inputs.catalog)


def rank_events_for_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant events for each tag."""
    inputs = Inputs(spark, data_dir)
    return relevance.rank_events_for_tag(inputs.tags, inputs.catalog)


def search_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-tag agreement between keyword matching and the service's search results."""
    inputs = Inputs(spark, data_dir).keeping("tags")
    parsed_pages = parse_valid_pages(inputs.table("search_pages"))
    return audits.search_agreement(
        inputs.tags, inputs.hits, inputs.catalog, parsed_pages
    )


def list_events_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every tag with its events, including tags with no matches."""
    inputs = Inputs(spark, data_dir).keeping("tags")
    hits = inputs.hits_with_texts.select("tag", "event_id", "name", *HIT_COLUMNS[2:])
    return events.list_events_by_tag(inputs.tags, hits)


def nest_events_by_tag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each tag with its nested event list, then unnest and summarize the lists."""
    inputs = Inputs(spark, data_dir).keeping("tags")
    nested_df = nesting.nest_events_by_tag(inputs.tags, inputs.hits_with_texts)
    stored_df = (output_folder(spark, output_dir) / "events_by_tag").write_table(
        nested_df
    )
    return nesting.describe_event_lists(stored_df)


def filter_unknown_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matched events whose city is unknown, with their unattributed attendance."""
    return events.unknown_city_attendance(Inputs(spark, data_dir).hits)


def event_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write total attendance and the ten most frequent description words per tag, city and day."""
    inputs = Inputs(spark, data_dir)
    summary = words.summarize_search(inputs.tags, inputs.events)
    return (output_folder(spark, output_dir) / "event_summary").write_table(summary)


def event_summary_clean_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events with case-insensitive stop word removal and no token for missing text."""
    inputs = Inputs(spark, data_dir)
    return words.summarize_search(inputs.tags, inputs.events, rules=words.CLEAN_WORDS)


def event_summary_from_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the event summary, computed from the service's search results."""

    def build_summary(inputs: Inputs) -> DataFrame:
        hits = events.hits_from_records(
            Inputs(spark, data_dir).tags, inputs.event_records
        )
        return words.event_summary(materialize(hits))

    output = output_folder(spark, output_dir)
    return store_validated(
        build_summary, "event_summary_from_pages", data_dir, output, strict
    )


def concat_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into one row per tag, city and day with concatenated descriptions."""
    return words.concat_descriptions(Inputs(spark, data_dir).hits_with_texts)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank description tokens per tag, city and day."""
    inputs = Inputs(spark, data_dir)
    return events.compute_per_term(inputs.tags, inputs.events, words.ranked_tokens)


def distinctive_words_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive description words for each tag."""
    inputs = Inputs(spark, data_dir)
    word_counts = events.compute_per_term(
        inputs.tags, inputs.events, relevance.words_per_tag
    )
    return relevance.distinctive_words_per_tag(word_counts)


def attendance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube event counts and attendance by tag, city and day without double-counting events."""
    return events.attendance_cube(Inputs(spark, data_dir).hits)


def approx_attendance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of event attendance for each tag."""
    inputs = Inputs(spark, data_dir)
    return sketches.approx_attendance_quantiles(
        events.search_events(inputs.tags, inputs.catalog)
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words across all descriptions, as stop word candidates."""
    return sketches.approx_frequent_words(Inputs(spark, data_dir).catalog)
