"""Document quality filtering based on repetition and tokeniser fertility.

Vocabularies trained on high-quality text encode it in few, varied tokens. Symbol-heavy text,
broken encodings and link lists need many tokens, fall back to bytes, or repeat a few tokens. A
document must satisfy two sets of bounds:

* Script bounds are fixed and wide, and are checked with the vocabulary that best fits the document.
* Language bounds are narrow and are checked with every vocabulary. They are derived from the
  medians of all distinct texts with the same language, script and size. Small cohorts are pooled
  with the nearest size buckets, and rare languages with all languages in the same script.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.common.skew import broadcast_if_small, skew_join
from turnout.common.storage import materialize
from turnout.llm.batches import split_text_batches, to_utf8_bytes
from turnout.llm.columns import sanitize_text
from turnout.llm.fertility import FertilityMetrics, FertilityCalculator, main_script
from turnout.llm.tables import store, exclude_keys
from turnout.llm.vocabularies import MULTILINGUAL_BYTE_BPE, PIECE_BPE, load_vocabulary

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5
# Text length, in characters, at which sampling noise in the metrics equals the tolerances.
_NOISY_LENGTH = 200


class FertilityBounds(NamedTuple):
    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_token_entropy: float


# Generous bounds for normal prose in each script, assuming the default vocabularies.
SCRIPT_BOUNDS = {
    "latin": FertilityBounds(1.5, 9.0, 0.25, 0.45),
    "cyrillic": FertilityBounds(1.3, 8.0, 0.3, 0.45),
    "greek": FertilityBounds(1.0, 6.0, 0.4, 0.45),
    "arabic": FertilityBounds(0.9, 6.0, 0.5, 0.45),
    "hebrew": FertilityBounds(0.9, 6.0, 0.5, 0.45),
    "hangul": FertilityBounds(0.8, 4.0, 0.5, 0.45),
    "cjk": FertilityBounds(0.6, 4.0, 0.6, 0.45),
}
DEFAULT_SCRIPT_BOUNDS = FertilityBounds(0.25, 9.0, 1.0, 0.3)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Tolerances limit how much worse than its language median a long text is.

    The characters-per-token and entropy tolerances are fractions of the median. Each median uses at
    least ``min_texts`` distinct texts, or all texts in the script if the corpus has fewer.
    """

    vocabularies: Sequence[str] = (PIECE_BPE, MULTILINGUAL_BYTE_BPE)
    min_words: int = 10
    max_repeated_percent: int = 20
    script_bands: Mapping[str, FertilityBounds] = field(
        default_factory=lambda: SCRIPT_BOUNDS
    )
    other_scripts_band: FertilityBounds = DEFAULT_SCRIPT_BOUNDS
    chars_tolerance: float = 0.2
    fallback_tolerance: float = 0.1
    entropy_tolerance: float = 0.07
    min_texts: int = 20


class _WordCounts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram that occurs more than once."""

    def iter_ngrams() -> Iterator[tuple[bytes, ...]]:
        return zip(*(words[offset:] for offset in range(_WINDOW_WORDS)))

    counts = Counter(iter_ngrams())
    if len(counts) > len(words) - _WINDOW_WORDS:
        return 0
    is_repeated = [counts[ngram] > 1 for ngram in iter_ngrams()]
    return np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS, int)))


def _count_words(text: bytes) -> _WordCounts:
    words = text.split()
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return _WordCounts(
        n_words=len(words),
        word_chars=len(b"".join(words).decode()),
        n_symbols=len(text) - len(text.translate(None, _SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
    )


def _compute_metrics(docs: DataFrame, vocabulary_files: Sequence[str]) -> DataFrame:
    vocabularies = list(map(load_vocabulary, vocabulary_files))

    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        calculators = []
        for batch in split_text_batches(batches):
            calculators = calculators or list(map(FertilityCalculator, vocabularies))
            texts = to_utf8_bytes(batch["text"])
            counts = np.array(list(map(_count_words, texts)), np.int64).T
            metrics = np.stack(
                [calc.measure(batch["text"]) for calc in calculators], axis=-1
            )
            columns = [pa.array(values.ravel(), from_pandas=True) for values in metrics]
            fertility = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(calculators),
                pa.StructArray.from_arrays(columns, FertilityMetrics._fields),
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    **dict(zip(_WordCounts._fields, counts)),
                    "script": pa.array(map(main_script, texts), pa.string()),
                    "fertility": fertility,
                }
            )

    texts = docs.select(_quality_join_key().alias("key"), sanitize_text().alias("text"))
    metric_fields = ", ".join(f"{name}: double" for name in FertilityMetrics._fields)
    schema = texts.select(
        "key",
        *(F.lit(None).cast("bigint").alias(name) for name in _WordCounts._fields),
        F.lit(None).cast("string").alias("script"),
        F.lit(None).cast(f"array<struct<{metric_fields}>>").alias("fertility"),
    ).schema
    return store(texts.mapInArrow(measure_batches, schema))


def _quality_join_key() -> Column:
    """Build a join key from the document id and the fields that determine its quality result."""
    return F.struct("doc_id", "lang", F.xxhash64("text").alias("text_hash"))


def _assign_peer_pools(counts: DataFrame, min_texts: int) -> DataFrame:
    """Map each ``cohort`` of ``count`` texts to the ``pool`` and ``size`` buckets of its peers.

    The pool is its language, or its script if the language has fewer than ``min_texts`` texts. The
    size range expands symmetrically from the cohort's own bucket until it covers that many texts.
    """
    language, script = _pool_keys()
    language_count = F.sum("count").over(Window.partitionBy(language))
    cohort_pools = counts.select(
        "cohort",
        F.when(language_count >= min_texts, language).otherwise(script).alias("pool"),
    )
    distance = F.abs(F.col("size") - F.col("cohort.size"))
    window = Window.partitionBy("cohort").orderBy(distance)
    n_nearer = F.sum("count").over(window) - F.sum("count").over(
        window.rangeBetween(0, 0)
    )
    return (
        skew_join(cohort_pools, _sum_counts_by_pool(counts), "pool")
        .withColumn("n_nearer", n_nearer)
        .where((F.col("n_nearer") == 0) | (F.col("n_nearer") < min_texts))
        .select("cohort", "pool", "size")
    )


def _pool_keys() -> tuple[Column, Column]:
    """Return the language-level and script-level pool keys for a ``cohort``."""

    def make_key(lang: Column, is_script: bool) -> Column:
        return F.struct(
            "cohort.script", lang.alias("lang"), F.lit(is_script).alias("is_script")
        )

    return make_key(F.col("cohort.lang"), False), make_key(F.lit(None), True)


def _sum_counts_by_pool(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum the cohorts' ``count`` by ``pool``, ``size`` and the given keys."""
    pools = counts.withColumn("pool", F.explode(F.array(*_pool_keys())))
    size = F.col("cohort.size").alias("size")
    return pools.groupBy("pool", size, *keys).agg(F.sum("count").alias("count"))


def _language_medians(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute peer ``medians`` for each ``cohort``, with the same schema as ``fertility``.

    Values are binned to two decimal places, so histogram size does not grow with cohort size.
    """
    texts = metrics.where(~F.col("base_failed")).select(
        "cohort", "key.text_hash", "fertility"
    )
    histograms = materialize(
        texts.distinct()
        .select("cohort", F.posexplode("fertility").alias("vocabulary", "measures"))
        .select("cohort", "vocabulary", "measures.*")
        .unpivot(["cohort", "vocabulary"], FertilityMetrics._fields, "measure", "value")
        .groupBy("cohort", "vocabulary", "measure", F.round("value", 2).alias("value"))
        .count()
    )
    is_first = (F.col("vocabulary") == 0) & (
        F.col("measure") == FertilityMetrics._fields[0]
    )
    counts = (
        histograms.where(is_first).groupBy("cohort").agg(F.sum("count").alias("count"))
    )
    peers = broadcast_if_small(_assign_peer_pools(counts, rules.min_texts))
    medians = (
        skew_join(
            _sum_counts_by_pool(histograms, "vocabulary", "measure", "value"),
            peers,
            ["pool", "size"],
        )
        .groupBy("cohort", "vocabulary", "measure")
        .agg(F.percentile("value", 0.5, F.col("count")).alias("median"))
    )

    def build_median_struct(vocabulary_index: int) -> Column:
        def get_median(name: str) -> Column:
            is_match = (F.col("vocabulary") == vocabulary_index) & (
                F.col("measure") == name
            )
            return F.max(F.when(is_match, F.col("median"))).alias(name)

        return F.struct(*map(get_median, FertilityMetrics._fields))

    median_structs = map(build_median_struct, range(len(rules.vocabularies)))
    return medians.groupBy("cohort").agg(F.array(*median_structs).alias("medians"))


def _outside_script_bounds(rules: QualityRules) -> Column:
    def violates_bounds(bounds: FertilityBounds) -> Column:
        best = F.array_max("fertility")
        return (
            ~best["chars_per_token"].between(
                bounds.min_chars_per_token, bounds.max_chars_per_token
            )
            | (best["fallback_share"] > bounds.max_fallback_share)
            | (best["token_entropy"] < bounds.min_token_entropy)
        )

    is_outside = F.when(F.col("script").isNull(), True)
    for script, bounds in rules.script_bands.items():
        is_outside = is_outside.when(F.col("script") == script, violates_bounds(bounds))
    return is_outside.otherwise(violates_bounds(rules.other_scripts_band))


def _outside_language_bounds(rules: QualityRules) -> Column:
    scale = 1 + F.sqrt(F.try_divide(F.lit(_NOISY_LENGTH), "word_chars"))

    def violates_bounds(metrics: Column, median: Column) -> Column:
        def is_too_low(name: str, tolerance: float) -> Column:
            return metrics[name] < median[name] * (1 - tolerance * scale)

        return (
            is_too_low("chars_per_token", rules.chars_tolerance)
            | is_too_low("token_entropy", rules.entropy_tolerance)
            | (
                metrics["fallback_share"]
                > median["fallback_share"] + rules.fallback_tolerance * scale
            )
        )

    return F.array_contains(F.zip_with("fertility", "medians", violates_bounds), True)


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    too_short = F.col("n_words") < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col(
        "n_words"
    )
    size_bucket = F.floor(F.log2("word_chars")).alias("size")
    metrics = _compute_metrics(docs, rules.vocabularies).withColumns(
        {
            "base_failed": too_short | repetitive,
            "cohort": F.struct("key.lang", "script", size_bucket),
        }
    )
    reason = (
        F.when(too_short, "too short")
        .when(repetitive, "repetitive")
        .when(_outside_script_bounds(rules), "outside its script's band")
        .when(_outside_language_bounds(rules), "outside its language's band")
    )
    medians = broadcast_if_small(_language_medians(metrics, rules))
    return skew_join(metrics, medians, "cohort", "left").withColumn("reason", reason)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for each ``(doc_id, text, lang)`` row.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in repeated 5-grams. ``base_failed`` flags
    texts that are too short or repetitive. ``fertility`` has one entry per vocabulary, and
    ``reason`` names the first rule that failed. Bounds are inclusive.

    Texts are never truncated. Null text is treated as empty, so it is too short and has null
    fertility. Text without letters has no script and is rejected. A null ``lang`` is treated as its
    own language. Duplicate rows and null ids are preserved, other columns are ignored, and empty
    input produces an empty result.
    """
    is_kept = F.col("reason").isNull().alias("kept")
    return _apply_quality_rules(docs, rules).select(
        "key.doc_id",
        *_WordCounts._fields,
        "base_failed",
        is_kept,
        "reason",
        "script",
        "fertility",
    )


def drop_low_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns."""
    rejected = _apply_quality_rules(docs, rules).where(F.col("reason").isNotNull())
    return exclude_keys(docs, _quality_join_key(), rejected.select("key"))
