from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, collect_rows
from tests.llm import corpus
from turnout.llm import queries, shingles, signature_trees, sql
from turnout.llm.jaccard_join import drop_near_duplicates, jaccard_join
from turnout.llm.shingles import SET_ID, TOKEN


def brute_force_jaccard_join(
    rows: list[tuple], threshold: float = 0.75, width: int = 5
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set[tuple]:
        words = corpus.split_words(corpus.ascii_lower(text))
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [extract_shingles(row[1]) for row in rows]
    groups = [{n} for n in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links[a] += 1
            n_links[b] += 1
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    group_doc_ids = [{rows[n][0] for n in group} - {None} for group in groups]
    return [
        (row[0], len(shingle_sets[n]), min(group_doc_ids[n], default=None), n_links[n])
        for n, row in enumerate(rows)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 2)] = [
            f"x{rng.randrange(5)}"
        ] * rng.randint(0, 2)
    return " ".join(words)


def generate_near_duplicates() -> list[str]:
    """Generate a large group, a transitive chain, shared-prefix texts and borderline pairs."""
    rng = random.Random(2)
    base = corpus.generate_text(1, 90)
    prefix = corpus.generate_text(2, 60)
    chain = corpus.generate_text(3, 500).split()
    boundary_words = [f"e{n}" for n in range(45)]
    return [
        *(apply_random_edits(base, rng.randint(0, 4), rng) for _ in range(220)),
        *(" ".join(chain[start : start + 80]) for start in range(0, 400, 10)),
        *(
            f"{prefix} {corpus.generate_text(100 + n, rng.randint(2, 30))}"
            for n in range(60)
        ),
        *(" ".join(boundary_words[:length]) for length in (34, 44, 45)),
        base.upper().replace(" ", "\t\n"),
        "ONE",
        "two words",
        "again " * 50,
        "again " * 5,
        "again " * 4,
    ]


@pytest.mark.parametrize(
    "threshold, width, members_per_page", [(0.75, 5, 1024), (0.75, 5, 4), (0.5, 2, 100)]
)
def test_jaccard_join_matches_brute_force(frame, threshold, width, members_per_page):
    rows = corpus.documents(generate_near_duplicates())
    docs = corpus.with_conflicting_columns(frame(rows, corpus.DOCUMENTS_SCHEMA))
    joined_df = jaccard_join(docs, threshold, width, members_per_page)
    assert_same_rows(joined_df, brute_force_jaccard_join(rows, threshold, width))


def test_multi_pass_shuffle_matches_brute_force(frame, monkeypatch):
    monkeypatch.setattr(shingles, "SHINGLES_PER_PASS", 1000)
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 200)
    rows = corpus.documents(generate_near_duplicates())
    assert_same_rows(
        jaccard_join(frame(rows, corpus.DOCUMENTS_SCHEMA)),
        brute_force_jaccard_join(rows),
    )


def test_deduplication_keeps_one_row_per_group(frame):
    text = corpus.generate_text(1, 100)
    rows = corpus.documents(
        [text, f"{text} more", text.upper(), corpus.generate_text(2, 100)]
    )
    rows += [(None, text, "de", "s9"), (None, corpus.generate_text(-3, 40), "fr", "s8")]
    docs = corpus.with_conflicting_columns(frame(rows, corpus.DOCUMENTS_SCHEMA))
    deduplicated = corpus.assert_conflicting_columns_preserved(
        drop_near_duplicates(docs), docs
    )
    expected = [rows[0], *rows[3:-6], *rows[-5:-2]]
    assert_same_rows([row[:2] for row in deduplicated], [row[:2] for row in expected])


def test_deduplication_keeps_groups_connected_across_pages(frame):
    rows = list(enumerate(generate_near_duplicates()))
    deduplicated_df = drop_near_duplicates(
        frame(rows, "doc_id bigint, text string"), members_per_page=4
    )
    assert {row[0] for row in collect_rows(deduplicated_df)} == {
        row[2] for row in brute_force_jaccard_join(rows)
    }


def test_traversal_prunes_leaves_by_bitmap_and_size():
    def make_members(token: int, size: int) -> list[tuple]:
        tokens = np.array([(token, 0, 64, size)], TOKEN)
        return [(np.array((token, n, size), SET_ID)[()], tokens) for n in range(64)]

    members = [
        *make_members(1 << 20, 100),
        *make_members(2 << 20, 100),
        *make_members(3 << 20, 40_000),
    ]
    signatures = pa.array(
        signature_trees.build_member_signatures(members, Fraction(3, 4))
    )
    root = signature_trees.build_tree(signatures, slice(0, len(members)))
    pairs = signature_trees.leaf_pairs(root, root, Fraction(3, 4))
    assert [(a.rows.start, b.rows.start) for a, b in pairs] == [
        (0, 0),
        (64, 64),
        (128, 128),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, "en", "s"), (2, " ", "en", "s")]])
def test_handles_empty_input_and_blank_text(frame, rows):
    assert_same_rows(
        jaccard_join(frame(rows, corpus.DOCUMENTS_SCHEMA)),
        brute_force_jaccard_join(rows),
    )
    assert (
        sorted(collect_rows(drop_near_duplicates(frame(rows, corpus.DOCUMENTS_SCHEMA))))
        == rows
    )


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    groups_df = queries.near_duplicate_groups(spark, sample_dir)
    corpus.assert_matches_sql(
        groups_df, sample_dir, "documents", sql.NEAR_DUPLICATE_GROUPS
    )
