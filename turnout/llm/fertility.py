"""Tokenizer fertility metrics for public vocabularies, and Unicode script detection."""

from __future__ import annotations

import unicodedata
from collections import Counter
from itertools import pairwise
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnout.llm.batches import lookup_indices, run_starts
from turnout.llm.vocabularies import TOKEN_IDS_TYPE, Vocabulary

# Entropy is normalized by log2 of the token count, with the count capped at this value.
_MAX_ENTROPY_TOKENS = 256
_WORD_CACHE_BYTES = 16 << 20
_NOT_ASCII_LETTERS = bytes(set(range(256)) - set(ascii_letters.encode()))
_ASCII = bytes(range(128))

# Unicode character name prefixes that are treated as a single script.
_SCRIPT_ALIASES = {"HIRAGANA": "CJK", "KATAKANA": "CJK"}


class FertilityMetrics(NamedTuple):
    """Per-text metrics for a batch. Values are NaN for texts with no tokens."""

    chars_per_token: np.ndarray
    fallback_share: np.ndarray
    token_entropy: np.ndarray


class FertilityCalculator:
    """Computes fertility metrics for one vocabulary, with a bounded cache of token IDs per word."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._encode = vocabulary.encoder()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        words = self._vocabulary.words(texts)
        cache_indices = lookup_indices(self._words, words.distinct)
        uncached_words = words.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._ids, self._encode(uncached_words)])
        if self._words.nbytes + ids.nbytes <= _WORD_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return words.spell_out(ids.take(cache_indices))

    def measure(self, texts: pa.StringArray) -> FertilityMetrics:
        """Compute the metrics for each text.

        ``token_entropy`` ranges from 0 (one repeated token) to a cap of 1 (maximum diversity).
        """
        encoded = self.encode(texts)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        n_tokens = np.where(np.diff(offsets) > 0, np.diff(offsets), np.nan)
        fallback_indices = np.flatnonzero(self._vocabulary.is_fallback[ids])
        return FertilityMetrics(
            pc.utf8_length(texts).to_numpy() / n_tokens,
            np.diff(np.searchsorted(fallback_indices, offsets)) / n_tokens,
            np.array(
                [
                    _normalized_entropy(ids[start:end])
                    for start, end in pairwise(offsets)
                ]
            ),
        )


def _normalized_entropy(ids: np.ndarray) -> float:
    if len(ids) < 2:
        return 1.0 if len(ids) else np.nan
    probs = np.diff(run_starts(np.sort(ids)), append=len(ids)) / len(ids)
    return min(
        abs(probs @ np.log2(probs)) / np.log2(min(len(ids), _MAX_ENTROPY_TOKENS)), 1.0
    )


def main_script(text: bytes) -> str | None:
    """Return the script with the most letters, such as ``latin``, breaking ties alphabetically."""
    n_ascii_letters = len(text.translate(None, _NOT_ASCII_LETTERS))
    non_ascii_chars = text.translate(None, _ASCII).decode()
    if n_ascii_letters > len(non_ascii_chars):
        return "latin"
    script_counts = Counter({"LATIN": n_ascii_letters})
    for character, count in Counter(filter(str.isalpha, non_ascii_chars)).items():
        script = unicodedata.name(character, "UNNAMED").split()[0]
        script_counts[_SCRIPT_ALIASES.get(script, script)] += count
    script = min(script_counts, key=lambda name: (-script_counts[name], name))
    return script.lower() if script_counts[script] else None
