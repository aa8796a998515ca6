from __future__ import annotations

import random
import re

import pytest

from tests.helpers import assert_same_rows, executed_plan, collect_rows
from tests.llm import corpus
from turnout.llm import licenses, queries, sql
from turnout.llm.license_notices import PHRASES, TEMPLATES, LicenseTemplate


def split_license_words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", corpus.ascii_lower(text))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_find_license_blocks_matches_brute_force(frame, threshold):
    rng = random.Random(1)

    def generate_words(count: int) -> str:
        return " ".join(f"w{int(rng.paretovariate(0.6)) % 25}" for _ in range(count))

    templates = [
        LicenseTemplate(f"t{n}", "", generate_words(rng.randint(1, 14)))
        for n in range(12)
    ]
    rows = corpus.documents([generate_words(rng.randint(0, 90)) for _ in range(60)])
    stride = max(len(split_license_words(template.text)) for template in templates)
    expected = []
    for doc_id, text, *_ in rows:
        words = split_license_words(text)
        for start in range(0, max(len(words) - stride, 1), stride):
            block = words[start : start + 2 * stride]
            for template_id, template in enumerate(templates):
                template_words = set(split_license_words(template.text))
                if (
                    containment := len(template_words.intersection(block))
                    / len(template_words)
                ) >= threshold:
                    end = start + len(block)
                    expected.append(
                        (doc_id, start, end, template_id, template.label, containment)
                    )
    matches_df = licenses.find_license_blocks(
        frame(rows, corpus.DOCUMENTS_SCHEMA), templates, threshold
    )
    assert len(expected) > 50
    assert_same_rows(matches_df, expected)


def test_counts_license_phrases_per_row(frame):
    texts = [
        "MIT License; mit-LICENSE",
        "x general public\nlicense apache license general public",
        "mİt license, émit license, mit licensed, license mit",
        f"{corpus.generate_text(1, 5000)} Apache License",
    ]
    rows = corpus.documents(texts)
    expected = []
    for doc_id, text, *_ in rows:
        words = split_license_words(text)
        matches = [
            (start, label)
            for start in range(len(words))
            for phrase, label in PHRASES.items()
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
        labels = sorted({label for _, label in matches})
        expected.append((doc_id, len(words), len(matches), first, last, labels))
    scanned_df = licenses.scan_licenses(
        corpus.with_conflicting_columns(frame(rows, corpus.DOCUMENTS_SCHEMA))
    )
    assert_same_rows(scanned_df.drop("labels", "score"), expected)
    assert not re.search("Python|Arrow|Pandas|NestedLoop", executed_plan(scanned_df))


def test_labels_wrapped_notices_without_false_positives(frame):
    def embed_notice(seed: int, notice: str) -> str:
        wrapped = notice.upper().replace(" ", "\n * ")
        return f"{corpus.generate_text(seed, 7 * seed)} {wrapped} {corpus.generate_text(-seed, 200)}"

    notices = [template.text for template in TEMPLATES]
    rows = [(n, embed_notice(n, notice)) for n, notice in enumerate([*notices, ""])]
    expected = [(n, [template.label], 1.0) for n, template in enumerate(TEMPLATES)]
    scanned_df = licenses.scan_licenses(
        frame(rows, "doc_id bigint, text string"), phrases={}
    )
    assert_same_rows(
        scanned_df.select("doc_id", "labels", "score"),
        [*expected, (len(notices), [], 0.0)],
    )


def test_detects_two_licenses_of_same_family_in_one_block(frame):
    format_gnu_name = "the GNU {} Public License".format
    cases = [
        ("CC BY-SA", "CC BY-ND", ["cc-by-nd", "cc-by-sa"]),
        ("CC BY-SA", "CC BY", ["cc-by", "cc-by-sa"]),
        (
            format_gnu_name("General"),
            format_gnu_name("Lesser General"),
            ["gpl", "lgpl"],
        ),
        ("either CC BY-SA", "just CC BY-ND", ["cc-by-nd", "cc-by-sa"]),
    ]
    rows = [
        (doc_id, f"Text is licensed under {first}. Images are licensed under {second}.")
        for doc_id, (first, second, _) in enumerate(cases)
    ]
    scanned_df = licenses.scan_licenses(
        frame(rows, "doc_id bigint, text string"), phrases={}
    )
    expected = [(doc_id, labels) for doc_id, (*_, labels) in enumerate(cases)]
    assert_same_rows(scanned_df.select("doc_id", "labels"), expected)


def test_empty_input_returns_no_rows(frame):
    assert (
        collect_rows(licenses.scan_licenses(frame([], corpus.DOCUMENTS_SCHEMA))) == []
    )


def test_license_report_matches_reference_sql(spark, sample_dir):
    report_df = queries.license_report(spark, sample_dir)
    corpus.assert_matches_sql(report_df, sample_dir, "documents", sql.LICENSE_PHRASES)
