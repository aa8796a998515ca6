"""Licence detection using an exact set-containment join of text blocks with licence templates.

Each text is split into blocks twice the length of the longest template, with 50% overlap, so every
notice fits entirely within one block regardless of line wrapping. A block matches a template if
the fraction of the template's distinct words that it contains reaches the threshold.

Words are ordered by corpus frequency, rarest first. A matching pair must share a word within both
prefixes (prefix filtering), so only a template's rare words generate candidates. Length and
positional filters (Xiao et al., WWW 2008) prune further before the overlap is computed. Texts are
read once and never shuffled, and everything runs in Spark SQL.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.columns import let, sanitize_text
from turnout.llm.license_notices import PHRASES, TEMPLATES, LicenseTemplate
from turnout.llm.tables import store

THRESHOLD = 0.9

# Matches a word in ASCII-lowercased text: a run of letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _tokenize_notice(notice: str) -> list[str]:
    words = re.findall(
        _WORD_PATTERN, notice.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    if not words:
        raise ValueError(f"{notice!r} has no words")
    return words


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return ``(start, label)`` for every occurrence of each phrase in ``words``."""

    def find_occurrences(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0).cast("bigint"), F.size(words) - 1),
            lambda start: F.slice(words, (start + 1).cast("int"), len(phrase))
            == F.lit(phrase),
        )
        occurrences = F.transform(
            starts,
            lambda start: F.struct(start.alias("start"), F.lit(label).alias("label")),
        )
        return F.when(F.array_contains(words, phrase[-1]), occurrences).otherwise(
            F.array()
        )

    empty_array = F.array().cast("array<struct<start: bigint, label: string>>")
    return F.concat(
        empty_array,
        *(
            find_occurrences(_tokenize_notice(text), label)
            for text, label in phrases.items()
        ),
    )


class _TemplateJoin:
    """Containment join against a template list, whose size bounds all collected or broadcast data."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        if not templates or not 0 < threshold <= 1:
            raise ValueError(
                "give at least one template and a threshold above 0 and at most 1"
            )
        self._templates = templates
        self._words = [_tokenize_notice(template.text) for template in templates]
        self._vocabulary = sorted(set().union(*self._words))
        threshold_fraction = Fraction(str(threshold))
        self._needed = [
            math.ceil(threshold_fraction * len(set(words))) for words in self._words
        ]
        self._stride = max(map(len, self._words))

    def read(self, docs: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
        """Extract each document's phrase positions, exact-match labels and words per half block."""

        def extract_half_block(words: Column, start: Column) -> Column:
            chunk = F.slice(words, start, self._stride)
            return F.array_distinct(
                F.filter(chunk, lambda word: word.isin(self._vocabulary))
            )

        def extract_features(words: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(self._stride)
            )
            return F.struct(
                F.size(words).cast("bigint").alias("n_words"),
                _find_phrase_positions(words, phrases).alias("places"),
                self._quoted_labels(words).alias("quoted"),
                F.transform(
                    starts, lambda start: extract_half_block(words, start)
                ).alias("halves"),
            )

        lowercase_text = F.translate(sanitize_text(), ascii_uppercase, ascii_lowercase)
        words = F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0)
        doc_features = docs.select(
            "doc_id", F.inline(F.array(let(words, extract_features)))
        )
        return store(doc_features.withColumn("row", F.monotonically_increasing_id()))

    def matches(self, doc_features: DataFrame) -> DataFrame:
        """Return every (block, template) pair that reaches the containment threshold."""
        word_order = self._commonest_first(doc_features)
        min_overlap = min(self._needed)
        ranks = F.transform(
            "words", lambda word: F.array_position(F.lit(word_order), word).cast("int")
        )
        blocks = self._blocks(doc_features).filter(F.size("words") >= min_overlap)
        blocks = blocks.withColumn("ranks", F.sort_array(ranks, asc=False))
        size = F.size("ranks")
        prefixes = blocks.select(
            "*",
            F.posexplode(F.slice("ranks", 1, size - min_overlap + 1)).alias(
                "position", "rank"
            ),
        )

        length_filter = size >= F.col("needed")
        # At a pair's first shared word, the words remaining on each side bound the total overlap.
        positional_filter = F.least(size - F.col("position"), "remaining") >= F.col(
            "needed"
        )
        return (
            prefixes.join(
                F.broadcast(self._prefix_index(doc_features, word_order)), "rank"
            )
            .filter(length_filter & positional_filter)
            .withColumn("shared", F.array_intersect("ranks", "template_ranks"))
            .filter(
                (F.size("shared") >= F.col("needed"))
                & (F.array_max("shared") == F.col("rank"))
            )
            .withColumn("n_shared", F.size("shared"))
            .withColumn("containment", F.col("n_shared") / F.size("template_ranks"))
        )

    def _quoted_labels(self, words: Column) -> Column:
        """Return the labels of templates that match word for word, preferring the longest match."""
        notices = [f" {' '.join(notice)}" for notice in self._words]
        longest_first = sorted(notices, key=len, reverse=True)
        pattern = f" (?:{'|'.join(notice[1:] for notice in longest_first)})(?= )"
        text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        labels = F.lit([template.label for template in self._templates])
        return F.transform(
            F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 0)),
            lambda notice: labels[F.array_position(F.lit(notices), notice) - 1],
        )

    def _blocks(self, doc_features: DataFrame) -> DataFrame:
        half_blocks = F.col("halves")
        n_blocks = F.greatest(F.size(half_blocks) - 1, F.lit(1))
        blocks = F.zip_with(
            F.slice(half_blocks, 1, n_blocks),
            F.slice(half_blocks, 2, n_blocks),
            lambda first, second: F.array_union(first, F.coalesce(second, F.array())),
        )
        start = F.col("block").cast("bigint") * self._stride
        return doc_features.select(
            "row", "doc_id", "n_words", F.posexplode(blocks).alias("block", "words")
        ).withColumns(
            {"start": start, "end": F.least(start + 2 * self._stride, "n_words")}
        )

    def _commonest_first(self, doc_features: DataFrame) -> list[str]:
        words = doc_features.select(F.explode(F.flatten("halves")).alias("word"))
        counts = dict(words.groupBy("word").count().collect())
        return sorted(self._vocabulary, key=lambda word: -counts.get(word, 0))

    def _prefix_index(
        self, doc_features: DataFrame, word_order: list[str]
    ) -> DataFrame:
        """Build an index with one row per prefix word of each template. Rarer words rank higher."""
        rank_by_word = {word: rank for rank, word in enumerate(word_order, 1)}

        def build_entry(template_id: int) -> Column:
            ranks = sorted(
                {rank_by_word[word] for word in self._words[template_id]}, reverse=True
            )
            return F.struct(
                F.lit(template_id).alias("template"),
                F.lit(self._templates[template_id].label).alias("label"),
                F.lit(self._templates[template_id].family).alias("family"),
                F.lit(self._needed[template_id]).alias("needed"),
                F.expr(f"array({', '.join(map(str, ranks))})").alias("template_ranks"),
            )

        entries = F.array(*map(build_entry, range(len(self._templates))))
        size = F.size("template_ranks")
        prefix = F.slice("template_ranks", 1, size - F.col("needed") + 1)
        return (
            doc_features.sparkSession.tvf.inline(entries)
            .select("*", F.posexplode(prefix).alias("skipped", "rank"))
            .withColumn("remaining", size - F.col("skipped"))
        )


def find_license_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return every matching (block, template) pair for the given ``(doc_id, text)`` rows.

    ``start`` and ``end`` are zero-based word offsets, with ``end`` exclusive; ``template`` is an
    index into ``templates``. Null and empty texts have no matches, duplicate rows produce duplicate
    matches, a null ``doc_id`` is passed through, and other columns are ignored.
    """
    template_join = _TemplateJoin(templates, threshold)
    matches = template_join.matches(template_join.read(docs, phrases={}))
    return matches.select("doc_id", "start", "end", "template", "label", "containment")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = THRESHOLD,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return one row per ``(doc_id, text)`` row, with the licences that it names or quotes.

    ``n_base`` counts the occurrences of ``phrases``, ``first_word`` and ``last_word`` are the start
    offsets of the first and last (null if there are none), and ``base_labels`` holds their labels.
    ``labels`` adds the label of every template that a block matches, unless another match in the
    same family dominates it by covering a strict superset of the matched words, or the same words
    with higher containment. A word-for-word match that is not inside a longer one always counts.
    ``score`` is the highest containment, or 0 if no template matches.

    Texts are never truncated, and null text is treated as empty. Duplicate rows and rows with null
    ids are preserved, other columns are ignored, and empty input returns an empty result.
    """
    template_join = _TemplateJoin(templates, threshold)
    doc_features = template_join.read(docs, phrases)

    def is_non_dominated(match: Column) -> Column:
        def dominates(other: Column) -> Column:
            is_superset = F.size(F.array_except(match["shared"], other["shared"])) == 0
            has_larger_overlap = other["n_shared"] > match["n_shared"]
            return is_superset & (
                has_larger_overlap | (other["containment"] > match["containment"])
            )

        return ~F.exists("matches", dominates)

    doc_matches = (
        template_join.matches(doc_features)
        .groupBy("row", "start", "family")
        .agg(
            F.array_agg(F.struct("label", "containment", "shared", "n_shared")).alias(
                "matches"
            )
        )
        .select("row", F.inline(F.filter("matches", is_non_dominated)))
        .groupBy("row")
        .agg(F.collect_set("label").alias("found"), F.max("containment").alias("score"))
    )
    phrase_labels = F.array_distinct("places.label")
    template_labels = F.concat("quoted", F.coalesce("found", F.array()))
    return doc_features.join(doc_matches, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        F.sort_array(phrase_labels).alias("base_labels"),
        F.sort_array(F.array_union(phrase_labels, template_labels)).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
