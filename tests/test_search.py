from __future__ import annotations

import pytest

from tests.helpers import collect_rows
from turnout.operators import events, relevance

TEXTS_SCHEMA = "event_id string, name string, description string"


@pytest.fixture
def search(frame):
    def run(
        operator, tags: list[str], name: str | None, description: str | None
    ) -> list[tuple]:
        catalog = frame([("e", name, description)], TEXTS_SCHEMA)
        return sorted(
            collect_rows(
                operator(frame(zip(tags), "tag string"), catalog).drop("event_id")
            )
        )

    return run


def test_tags_match_whole_terms_case_insensitively_in_any_script(search):
    matching = ["007", "JAZZ", "jazz", "set_1", "ÉTÉ", "ΟΔΟΣ", "йога"]
    non_matching = ["", "ete", "jaz", "jazz!", "set", "folk-dance"]
    actual = search(
        events.search_events,
        matching + non_matching,
        "Jazz, jazz",
        "été ЙОГА οδος set_1/007",
    )
    assert actual == list(zip(matching))


def test_phrase_matches_can_overlap_but_not_span_name_and_description(search):
    tags = ["la-la", "LA.la/la", "folk-dance", "la", "la!"]
    actual = search(
        relevance.search_events_by_phrase, tags, "la, la folk", "dance la La - la"
    )
    assert actual == [("LA.la/la", 1), ("la-la", 3)]
