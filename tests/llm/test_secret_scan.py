"""All credentials in this module are synthetic test data."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, executed_plan, collect_rows
from tests.llm import corpus
from turnout.llm import queries
from turnout.llm.secret_scan import (
    ALLOWLIST_PATTERNS,
    CHARACTER_CLASSES,
    MASK,
    find_secrets,
    mask_secrets,
    peak_entropy,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
PATTERNS_BY_KIND = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}
RANDOM_KEY = "q7Xb2LmZ9vR4tKc8WnY1pHd6"


def max_window_entropy(candidate: str, window: int) -> float:
    window_counts = (
        Counter(candidate[n : n + window]) for n in range(len(candidate) - window + 1)
    )
    return max(
        -sum(n / window * math.log2(n / window) for n in counts.values())
        for counts in window_counts
    )


def brute_force_secret_spans(text: str | None, values_only: bool = False) -> list[dict]:
    spans = {
        (match.start(group if values_only else 0), order, match.end(), kind)
        for order, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS_BY_KIND.items()
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    } | {
        (match.start(), len(PATTERNS_BY_KIND), match.end(), "entropy")
        for char_class in CHARACTER_CLASSES
        for match in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text or ""
        )
        if all(re.search(pattern, match[0]) for pattern in char_class.must_match)
        and not any(re.search(pattern, match[0]) for pattern in ALLOWLIST_PATTERNS)
        and max_window_entropy(match[0], char_class.window) >= char_class.min_bits
    }
    return [
        dict(kind=kind, start=start, end=end) for start, _, end, kind in sorted(spans)
    ]


def generate_docs_with_secrets() -> list[tuple]:
    rng = random.Random(6)

    def generate_fragment() -> str:
        alphabet = rng.choice(
            [char_class.alphabet for char_class in CHARACTER_CLASSES]
            + ["0123456789abcdef", "a1"]
        )
        key = "".join(rng.choices(alphabet, k=rng.choice([5, 6, 15, 16, 23, 24, 40])))
        prefixes = [
            "token=",
            "API_key': '",
            "paſſword=",
            "Secret :",
            "AKIA",
            " ",
            "\n",
            "é👍 ",
        ]
        return rng.choice([key, key, key, *prefixes])

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(1, 12)))
        for _ in range(400)
    ]
    multi_secret_texts = [
        " ".join(f"token=value{n}" for n in range(count))
        for count in (255, 256, 257, 3000)
    ]
    return corpus.documents(
        [*texts, *multi_secret_texts, "token=token: abcdefgh", "a1" * 5000 + RANDOM_KEY]
    )


def test_spans_match_brute_force(frame):
    rows = generate_docs_with_secrets()
    secrets_df = find_secrets(
        corpus.with_conflicting_columns(frame(rows, corpus.DOCUMENTS_SCHEMA))
    )
    assert_same_rows(
        secrets_df,
        [(doc_id, brute_force_secret_spans(text)) for doc_id, text, *_ in rows],
    )


def test_masking_replaces_only_merged_secret_spans(frame):
    def mask_text(text: str | None) -> str | None:
        value_spans = brute_force_secret_spans(text, values_only=True)
        masked_offsets = {
            i for span in value_spans for i in range(span["start"], span["end"])
        }
        return text and "".join(
            MASK * (i - 1 not in masked_offsets) if i in masked_offsets else char
            for i, char in enumerate(text)
        )

    rows = generate_docs_with_secrets()
    docs_df = corpus.with_conflicting_columns(frame(rows, corpus.DOCUMENTS_SCHEMA))
    result_df = corpus.assert_conflicting_columns_preserved(
        mask_secrets(docs_df), docs_df
    )
    assert_same_rows(
        result_df, [(doc_id, mask_text(text), *rest) for doc_id, text, *rest in rows]
    )


def test_reports_full_assignment_and_masks_only_value(frame):
    docs_df = frame(
        [(1, "👍 Token = 'hunter22', secret=short")], "doc_id bigint, text string"
    )
    assert collect_rows(find_secrets(docs_df)) == [
        (1, [dict(kind="assign", start=2, end=19)])
    ]
    assert collect_rows(mask_secrets(docs_df)) == [
        (1, f"👍 Token = '{MASK}', secret=short")
    ]


def test_incremental_entropy_matches_brute_force(frame):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcdef"[: 1 + n % 6], k=8 + n)) for n in range(60)]
    texts_df = frame([(text,) for text in texts], "text string").repartition(2)
    for text, bits in texts_df.select(
        "text", peak_entropy(F.col("text"), "abcdef", 8)
    ).collect():
        assert math.isclose(bits, max_window_entropy(text, 8), abs_tol=1e-8)


def test_allowlist_suppresses_entropy_matches_but_not_pattern_matches(frame):
    texts = [RANDOM_KEY, f"sha256-{RANDOM_KEY}", f"token={RANDOM_KEY}EXAMPLE"]
    secrets_df = find_secrets(
        frame(list(enumerate(texts)), "doc_id bigint, text string")
    )
    expected = [(0, ["entropy"]), (1, []), (2, ["assign"])]
    assert_same_rows(secrets_df.select("doc_id", "spans.kind"), expected)


def test_random_keys_are_fully_masked_across_alphabets_and_lengths(frame):
    rng = random.Random(2)
    n_keys = 100
    lengths = (16, 20, 22, 24, 32, 40)
    single_case = [ascii_lowercase, ascii_uppercase]
    base_alphabets = [
        "abcdef",
        "ABCDEF",
        *single_case,
        ascii_letters + "+/",
        ascii_letters + "_-",
    ]
    alphabets = [
        *(letters + digits for letters in base_alphabets),
        ascii_letters,
        *single_case,
    ]
    rows = [
        (alphabet, length, f"Bearer {''.join(rng.choices(alphabet, k=length))}.")
        for alphabet in alphabets
        for length in lengths * n_keys
    ]
    docs_df = frame(rows, "alphabet string, length int, text string").repartition(8)
    masked_counts = Counter(
        row[:2]
        for row in collect_rows(mask_secrets(docs_df))
        if row[2] == f"Bearer {MASK}."
    )
    for alphabet in alphabets:
        for length in lengths:
            # Some short strings of random letters resemble words, which lowers recall.
            min_recall = (
                (0.8 if length == 16 else 0.9) if alphabet in single_case else 0.97
            )
            assert masked_counts[alphabet, length] >= min_recall * n_keys, (
                alphabet,
                length,
            )


def test_ignores_long_words_identifiers_paths_and_numbers(frame):
    text = (
        "incomprehensibility Geschwindigkeitsbegrenzung ArrayIndexOutOfBoundsException "
        "getElementsByTagName MAX_PARTITION_BYTES org/apache/spark/v2/functions 3141592653589793"
    )
    assert collect_rows(
        find_secrets(frame([(1, text)], "doc_id bigint, text string"))
    ) == [(1, [])]


def test_empty_input_returns_no_rows(frame):
    docs_df = frame([], corpus.DOCUMENTS_SCHEMA)
    assert (
        collect_rows(find_secrets(docs_df)) == collect_rows(mask_secrets(docs_df)) == []
    )


def test_job_reports_sample_secrets_without_python_udfs_or_shuffle(spark, sample_dir):
    expected = []
    for doc_id, text, *_ in collect_rows(
        queries.read_table(spark, sample_dir, "documents")
    ):
        spans = [
            "{kind}:{start}:{end}".format(**span)
            for span in brute_force_secret_spans(text)
        ]
        pattern_spans = ",".join(
            span for span in spans if not span.startswith("entropy")
        )
        digest = hashlib.sha256(pattern_spans.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *map(pattern_spans.count, PATTERNS_BY_KIND),
                digest,
                ",".join(spans),
            )
        )
    report_df = queries.secret_report(spark, sample_dir)
    assert_same_rows(report_df, expected)
    assert not re.search("Python|Arrow|Pandas|Exchange", executed_plan(report_df))
