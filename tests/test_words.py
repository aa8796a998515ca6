from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows, run_reference_sql
from turnout.common import skew
from turnout.operators import words
from turnout.operators.events import GROUP_KEY
from turnout.plans.inputs import Inputs
from turnout.plans.listing import discover_jobs


@pytest.fixture
def summary_of(frame):
    def summarize(*descriptions, **options):
        rows = [("t", "c", "d", 2_000_000_000, text) for text in descriptions]
        schema = "tag string, city string, date string, attending_count int, description string"
        (row,) = collect_rows(words.event_summary(frame(rows, schema), **options))
        return row[3:]

    return summarize


def test_null_description_counts_as_token_only_in_multi_row_groups(summary_of):
    assert summary_of(None) == (2_000_000_000, "")
    assert summary_of(None, "") == (4_000_000_000, "null:1")
    assert summary_of(None, None, "NULL x")[1] == "null:3 x:1"
    assert summary_of(None, "NULL The", rules=words.CLEAN_WORDS)[1] == "null:1"


def test_literal_null_is_ranked_as_regular_token(summary_of):
    assert summary_of("b c z z null", k=3)[1] == "z:2 b:1 c:1"
    assert summary_of("x y z null", k=2)[1] == "null:1 x:1"


def test_custom_stop_words_are_matched_literally(summary_of):
    rules = words.WordRules(stop_words=["band", ".*", "é", ""])
    assert (
        summary_of("the band Band bands 12 12a", rules=rules)[1]
        == "12a:1 band:1 bands:1 the:1"
    )


@pytest.mark.parametrize("case_sensitive", [True, False])
def test_per_hit_token_counts_match_concatenated_text_counts(
    spark, odd_dir, case_sensitive
):
    hits = Inputs(spark, odd_dir).hits_with_texts
    tokens = words.drop_numeric_tokens(
        words.tokenize_descriptions(words.concat_descriptions(hits))
    )
    tokens = words.drop_stop_words(tokens, case_sensitive=case_sensitive)
    assert_same_rows(
        words.count_tokens(hits, words.WordRules(case_sensitive=case_sensitive)),
        collect_rows(tokens.groupBy(*GROUP_KEY, F.lower("word")).count()),
    )


@pytest.mark.parametrize(
    "name", ["event_summary", "count_tokens", "distinctive_words_per_tag"]
)
def test_splitting_skewed_groups_preserves_results(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_TASK", 1)
    monkeypatch.setattr(skew, "HOT_SHARE_OF_TASK", 0)
    assert_same_rows(
        discover_jobs()[name](spark, odd_dir), run_reference_sql(odd_dir, name)
    )
