"""Secret detection based on known credential patterns and high-entropy strings.

A candidate is a run of characters from one character class. A sliding window tracks per-character
counts and the sum of ``count * log2(count)``, updating both incrementally as characters enter and
leave. A candidate is a secret if any window's Shannon entropy reaches the class's threshold and the
candidate matches no allowlist pattern.

The scan uses only row-level Spark SQL expressions, so it needs no shuffle.
"""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.columns import let, prefix_scan, sanitize_text

ENTROPY = "entropy"
MASK = "[SECRET]"

# Entropy sums use fixed-point arithmetic to avoid floating-point drift on long candidates.
_SCALE = 1 << 32
_MATCHES_TYPE = "array<struct<whole: string, value: string, end: int>>"


@dataclass(frozen=True)
class SecretPattern:
    """A credential regex that ends with the secret value, captured by ``group``.

    Values shorter than ``min_length`` are ignored.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Sliding-window entropy settings for runs of ``alphabet`` matching all of ``must_match``."""

    alphabet: str
    window: int
    min_bits: float
    must_match: tuple[str, ...] = ()


# Credential assignments, cloud access key IDs and long hexadecimal strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", min_length=20),
    SecretPattern("hex", "[0-9a-f]{24,}", min_length=24),
)

_BASE64 = ascii_letters + digits + "+/_-"

# Hexadecimal, single-case alphanumeric and base64, each with a short and a long window. Thresholds
# are about two to three standard deviations below the entropy of a random window. Paths and
# identifiers are mostly single-case, so such runs have a higher threshold in base64's short window.
CHARACTER_CLASSES = (
    CharacterClass(hexdigits, 16, 2.7),
    CharacterClass(hexdigits, 32, 3.2),
    CharacterClass(ascii_lowercase + digits, 16, 3.1),
    CharacterClass(ascii_lowercase + digits, 24, 3.7),
    CharacterClass(ascii_uppercase + digits, 16, 3.1),
    CharacterClass(ascii_uppercase + digits, 24, 3.7),
    CharacterClass(_BASE64, 16, 3.3, ("[a-z]", "[A-Z]")),
    CharacterClass(_BASE64, 16, 3.7),
    CharacterClass(_BASE64, 24, 4.0),
)

# A long word has as much entropy as a short key, but is pronounceable: it has at most two
# consonants between vowels, not counting h, l, n, r, s, t and a few digraphs, which cluster freely.
# In addition, j, q and x only occur next to certain letters.
_UNPRONOUNCEABLE_PATTERN = "(?:(?!ch|ck|pf)[bcdfgjkmpqvwxz][hlnrst]*+){3}|j[cfghjmpqrvwxz]|q[b-hjkm-tv-z]|[bcfghjkqvwz]x"
_WORD_PATTERN = "[A-Z]?[a-z]{2,}+|[A-Z]{3,}(?![a-z])|A[st]|By|I[dfns]|No|O[fnr]|To|Up"
# Also allow an abbreviation between separators, or a number before a separator.
_SHORT_PART_PATTERN = "(?:(?<![A-Za-z0-9])[A-Za-z]{1,2}[0-9]*+|[0-9]++)(?![A-Za-z0-9])"

# High-entropy false positives: placeholders, alphabets, UUIDs, integrity hashes, and words and
# numbers, including identifiers and paths built from them.
ALLOWLIST_PATTERNS = (
    "(?i)example|placeholder|changeme|dummy",
    "(?i)abcdefgh|01234567",
    "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "^sha(1|256|384|512)-",
    f"^(?!.*(?:{_UNPRONOUNCEABLE_PATTERN}|{_UNPRONOUNCEABLE_PATTERN.upper()}))(?:{_SHORT_PART_PATTERN}|{_WORD_PATTERN}|[+/_-])++$",
)


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. ``allowed`` applies only to entropy candidates, not to ``shapes``."""

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed: Sequence[str] = ALLOWLIST_PATTERNS


def _find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return ``(whole, value, end)`` for the leftmost non-overlapping matches, or null if none."""

    def with_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.slice(prefix_scan(lengths, lambda acc, x: acc + x), 2, F.size(matches))
        values = F.regexp_extract_all(text, F.lit(pattern), group) if group else matches
        return F.when(
            F.size(matches) > 0, F.arrays_zip(matches, values, ends).cast(_MATCHES_TYPE)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_offsets)


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window entropy, in bits per character.

    ``candidate`` must be at least ``window`` characters long.
    """
    terms = [round(n * math.log2(max(n, 1)) * _SCALE) for n in range(window + 1)]
    deltas = F.expr(
        f"array({', '.join(f'{b - a}L' for a, b in zip(terms, terms[1:]))})"
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def find_min_total(symbols: Column) -> Column:
        def slide_window(acc: Column, position: Column) -> Column:
            entering = symbols[position]
            leaving = F.get(symbols, position - window)
            counts = acc["counts"]
            decrement = F.when(
                position >= window, deltas[counts[leaving] - 1]
            ).otherwise(0)
            change = F.when(entering == leaving, 0).otherwise(
                deltas[counts[entering]] - decrement
            )

            def update_count(count: Column, symbol: Column) -> Column:
                is_leaving = symbol.eqNullSafe(leaving)
                return count + (symbol == entering).cast("int") - is_leaving.cast("int")

            return make_state(
                F.transform(counts, update_count),
                acc["total"] + change,
                F.when(position >= window, F.least(acc["lowest"], acc["total"])),
            )

        zero = F.lit(0).cast("bigint")
        null = F.lit(None).cast("bigint")
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1),
            make_state(F.array_repeat(F.lit(0), len(alphabet)), zero, null),
            slide_window,
            lambda acc: F.least(acc["lowest"], acc["total"]),
        )

    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    return math.log2(window) - let(symbols, find_min_total) / (window * _SCALE)


def secret_spans(
    text: Column, rules: SecretRules = SecretRules(), values_only: bool = False
) -> Column:
    """Return the ``(kind, start, end)`` spans of the secrets in ``text``.

    Spans are sorted by start, then by pattern order, with entropy matches last. Each covers the
    whole match, including an assignment's variable name, unless ``values_only`` is set.
    """
    kinds = [*(rule.kind for rule in rules.shapes), ENTROPY]

    def to_spans(matches: Column, order: int, offset: Column | int = 0) -> Column:
        def to_span(match: Column) -> Column:
            end = match["end"] + offset
            start = end - F.length(match["value" if values_only else "whole"])
            return F.struct(
                start.alias("start"), F.lit(order).alias("order"), end.alias("end")
            )

        return F.coalesce(F.transform(matches, to_span), F.array())

    def match_pattern(text: Column, rule: SecretPattern) -> Column:
        matches = _find_matches(text, rule.pattern, rule.group)
        return F.filter(
            matches, lambda match: F.length(match["value"]) >= rule.min_length
        )

    def match_high_entropy(text: Column, char_class: CharacterClass) -> Column:
        def is_secret(match: Column) -> Column:
            value = match["value"]
            conditions = [
                *(value.rlike(pattern) for pattern in char_class.must_match),
                *(~value.rlike(pattern) for pattern in rules.allowed),
                peak_entropy(value, char_class.alphabet, char_class.window)
                >= char_class.min_bits,
            ]
            return reduce(operator.and_, conditions)

        return F.filter(
            _find_matches(
                text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
            ),
            is_secret,
        )

    def find_entropy_spans(run: Column) -> Column:
        value, order = run["value"], len(rules.shapes)
        offset = run["end"] - F.length(value)
        return F.concat(
            *(
                to_spans(match_high_entropy(value, cc), order, offset)
                for cc in rules.classes
            )
        )

    def find_all_spans(text: Column) -> Column:
        spans = [
            to_spans(match_pattern(text, rule), order)
            for order, rule in enumerate(rules.shapes)
        ]
        if rules.classes:
            # Every candidate lies within a run of the combined alphabet; find those in one pass.
            alphabet = re.escape(
                "".join(sorted({c for cc in rules.classes for c in cc.alphabet}))
            )
            runs = _find_matches(
                text, f"[{alphabet}]{{{min(cc.window for cc in rules.classes)},}}"
            )
            spans.append(
                F.coalesce(F.flatten(F.transform(runs, find_entropy_spans)), F.array())
            )
        return F.concat(*spans)

    def label_span(span: Column) -> Column:
        kind = F.lit(kinds)[span["order"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    def deduplicate_sorted(spans: Column) -> Column:
        return F.filter(
            spans, lambda span, index: ~span.eqNullSafe(F.get(spans, index - 1))
        )

    return F.transform(
        let(F.sort_array(let(text, find_all_spans)), deduplicate_sorted), label_span
    )


def find_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return one ``(doc_id, spans)`` row per ``(doc_id, text)`` row; see :func:`secret_spans`.

    Offsets are zero-based, end-exclusive and measured in code points. Spans of different kinds may
    overlap. Texts are never truncated; null and empty texts have no spans. Duplicate rows and null
    IDs are preserved, other columns are ignored, and empty input produces empty output.
    """
    # Use a generator so the spans are evaluated once, however often the caller references them.
    spans = F.explode(F.array(secret_spans(sanitize_text(), rules)))
    return docs.select("doc_id", spans.alias("spans"))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each group of overlapping or adjacent spans with a single ``mask``."""

    def rewrite(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            starts_group = (index == 0) | (span["start"] > max_ends[index])
            return F.when(
                starts_group,
                F.concat(slice_text(max_ends[index], span["start"]), F.lit(mask)),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    running_max_end = prefix_scan(spans["end"], lambda acc, x: F.greatest(acc, x))
    return let(
        F.split(text, ""),
        lambda chars: let(running_max_end, lambda ends: rewrite(chars, ends)),
    )


def mask_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), mask: str = MASK
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, preserving all rows and columns.

    In assignments, only the value is masked. Texts without secrets, including null and empty ones,
    are unchanged. Texts are never truncated, duplicate rows and null IDs are preserved, and empty
    input produces empty output.
    """

    def apply_mask(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _mask_spans(sanitize_text(), spans, mask))

    masked = let(secret_spans(sanitize_text(), rules, values_only=True), apply_mask)
    return docs.withColumn("text", F.coalesce(masked, "text"))
