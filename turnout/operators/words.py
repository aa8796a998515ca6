"""Description word counts per tag, city and date, and the event summary built from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.common.ranking import (
    collect_in_order,
    with_group_row_number,
    top_per_group,
)
from turnout.common.skew import apply_per_group
from turnout.functions import text
from turnout.operators.events import GROUP_KEY, compute_per_term

_NULL_TOKEN = "null"


@dataclass(frozen=True)
class WordRules:
    """Word counting options. The defaults have two quirks, each controlled by a flag.

    ``case_sensitive``: stop words are dropped before lower-casing, so ``The`` counts as ``the``.
    ``null_as_token``: in a group of two or more hits, a null description counts as the word
    ``null``, matching the output of :func:`concat_descriptions`.
    """

    stop_words: Sequence[str] = text.STOP_WORDS
    case_sensitive: bool = True
    null_as_token: bool = True


CLEAN_WORDS = WordRules(case_sensitive=False, null_as_token=False)


def tokenize_descriptions(df: DataFrame) -> DataFrame:
    """Explode ``description`` into one row per ``word``, preserving case; nulls yield no rows."""
    return df.withColumn("word", F.explode(text.words("description"))).drop(
        "description"
    )


def drop_numeric_tokens(words: DataFrame) -> DataFrame:
    """Drop digit-only words; ``2nd`` is kept."""
    return words.filter(~text.is_number(F.col("word")))


def drop_stop_words(
    words: DataFrame,
    stop_words: Sequence[str] = text.STOP_WORDS,
    case_sensitive: bool = True,
) -> DataFrame:
    """Drop stop words, ignoring empty entries in ``stop_words``."""
    stop_list = [
        word if case_sensitive else word.lower() for word in stop_words if word
    ]
    word = F.col("word") if case_sensitive else F.lower("word")
    return words.filter(~word.isin(stop_list))


def _aggregate_tokens(hits: DataFrame, rules: WordRules) -> DataFrame:
    """Count occurrences (``n``) per group and lower-cased ``token``.

    Each hit adds an empty-string sentinel that is grouped under the token ``null``. That token's
    row therefore aggregates the group's ``attends`` and its hit count, which determines whether
    null descriptions are counted. This avoids a join with the group totals.
    """
    words = F.array_append(text.words(F.coalesce("description", F.lit(""))), "")
    is_missing = F.isnull("description").alias("is_missing")
    exploded = hits.select(
        *GROUP_KEY, "attending_count", is_missing, F.explode(words).alias("word")
    )
    filtered = drop_stop_words(
        drop_numeric_tokens(exploded), rules.stop_words, rules.case_sensitive
    )
    is_sentinel = F.col("word") == ""
    tokens = filtered.withColumn(
        "token", F.when(is_sentinel, _NULL_TOKEN).otherwise(F.lower("word"))
    )
    include_nulls = (F.count_if(is_sentinel) > 1) & F.lit(rules.null_as_token)
    n_null_tokens = F.when(include_nulls, F.count_if("is_missing")).otherwise(0)
    return tokens.groupBy(*GROUP_KEY, "token").agg(
        (F.count_if(~is_sentinel) + n_null_tokens).alias("n"),
        F.sum(F.when(is_sentinel, F.col("attending_count"))).alias("attends"),
    )


def _count_group_tokens(hits: DataFrame, rules: WordRules) -> DataFrame:
    return _aggregate_tokens(hits, rules).filter(F.col("n") > 0).drop("attends")


def _token_frequency_order() -> list[Column]:
    return [F.desc("n"), F.col("token")]


def count_tokens(hits: DataFrame, rules: WordRules = WordRules()) -> DataFrame:
    """Return ``(tag, city, date, token, n)``, tokenizing each hit's description separately."""
    return apply_per_group(hits, GROUP_KEY, lambda df: _count_group_tokens(df, rules))


def ranked_tokens(hits: DataFrame, rules: WordRules = WordRules()) -> DataFrame:
    """Return token counts with a ``rank`` within each group, by descending count, then token."""
    order = _token_frequency_order()

    def rank_with_window(df: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*GROUP_KEY).orderBy(*order))
        return _count_group_tokens(df, rules).withColumn("rank", rank)

    def rank_skewed_groups(df: DataFrame) -> DataFrame:
        ranked = with_group_row_number(
            _count_group_tokens(df, rules), GROUP_KEY, order, "rank"
        )
        return ranked.withColumn("rank", F.col("rank").cast("int"))

    return apply_per_group(hits, GROUP_KEY, rank_with_window, rank_skewed_groups)


def top_tokens(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` tokens per group, ranked as in :func:`ranked_tokens`."""
    return top_per_group(counts, GROUP_KEY, _token_frequency_order(), k)


def event_summary(
    hits: DataFrame,
    k: int = 10,
    rules: WordRules = WordRules(),
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return ``attends`` and ``top_tokens`` (``word:n`` entries, most frequent first) per group.

    Pass the same hits without their text as ``sized_by`` to compute group sizes without joining
    in the text.
    """
    entry = F.struct(
        -F.col("n"), "token", F.concat_ws(":", "token", "n").alias("shown")
    )
    entries = F.sort_array(F.collect_list(F.when(F.col("n") > 0, entry)))["shown"]
    # Sort the row holding the group's attendance first so it is kept along with the top k tokens.
    order = [F.isnull("attends"), *_token_frequency_order()]

    def summarize(df: DataFrame) -> DataFrame:
        top_rows = top_per_group(_aggregate_tokens(df, rules), GROUP_KEY, order, k + 1)
        return top_rows.groupBy(*GROUP_KEY).agg(
            F.max("attends").alias("attends"),
            F.array_join(F.slice(entries, 1, k), " ").alias("top_tokens"),
        )

    return apply_per_group(hits, GROUP_KEY, summarize, sized_by=sized_by)


def summarize_search(
    tags: DataFrame, events: DataFrame, k: int = 10, rules: WordRules = WordRules()
) -> DataFrame:
    """Build the event summary for a keyword search."""
    return compute_per_term(tags, events, lambda hits: event_summary(hits, k, rules))


def concat_descriptions(hits: DataFrame) -> DataFrame:
    """Return one row per group with its descriptions joined by spaces in ``event_id`` order.

    The joined text is a single value, which Spark limits to 2 GB. Word counts do not need it.
    """
    value_cols = ["attending_count", "description"]
    hits = hits.select(*GROUP_KEY, "event_id", *value_cols)
    counts, texts = (F.col(f"events.{name}") for name in value_cols)
    attends = F.aggregate(
        counts, F.lit(0).cast("bigint"), lambda total, count: total + count
    )
    joined = F.when(F.size(texts) == 1, F.get(texts, 0)).otherwise(
        F.array_join(texts, " ", _NULL_TOKEN)
    )
    return collect_in_order(
        hits, GROUP_KEY, ["event_id"], F.struct(*value_cols), "events"
    ).select(
        *GROUP_KEY,
        F.size("events").cast("bigint").alias("n_events"),
        attends.alias("attends"),
        joined.alias("description"),
    )
