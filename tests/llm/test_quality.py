from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.helpers import assert_same_rows, collect_rows
from tests.llm import corpus
from turnout.llm import queries
from turnout.llm.fertility import FertilityCalculator, main_script
from turnout.llm.quality import evaluate_quality, drop_low_quality_documents
from turnout.llm.vocabularies import PRE_TOKEN_PATTERN, ByteRanks, PieceModel

# Synthetic test sentences, keyed by script.
SENTENCES = {
    "latin": "The committee met on Tuesday to discuss the proposed changes to the city's budget.",
    "cyrillic": "Комитет собрался во вторник, чтобы обсудить изменения бюджета города на этот год.",
    "greek": "Η επιτροπή συνεδρίασε την Τρίτη για να συζητήσει τις αλλαγές στον προϋπολογισμό.",
    "devanagari": "समिति ने मंगलवार को शहर के परिवहन बजट में बदलावों पर चर्चा करने के लिए बैठक की।",
}


def word_counts(text: str | None) -> tuple:
    words = corpus.split_words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            count - 1
            for line, count in Counter(lines).items()
            if corpus.split_words(line)
        ),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_word_counts_match_python_reference(frame):
    five_gram = "v w x y z"
    texts = [
        *(f"{five_gram} {corpus.generate_text(1, n)} {five_gram}" for n in (39, 40)),
        *(corpus.generate_text(2, n) for n in (9, 10)),
        "a a a a a a",
        " " * 1_200_000 + "a" * 100_000,
        "a#\n\n \n \na#\r\na#\n<b>|\na#",
    ]
    rows = corpus.documents(texts)
    report_df = evaluate_quality(
        corpus.with_conflicting_columns(frame(rows, corpus.DOCUMENTS_SCHEMA))
    )
    actual = collect_rows(report_df)
    assert_same_rows(
        [row[:7] for row in actual], [(row[0], *word_counts(row[1])) for row in rows]
    )
    assert not any(
        base_failed and is_kept for base_failed, is_kept in (row[6:8] for row in actual)
    )


@pytest.mark.parametrize("kind", [PieceModel, ByteRanks])
def test_fertility_metrics_match_reference_tokenizer(kind):
    vocabulary = kind.load()
    if kind is PieceModel:
        encode = SentencePieceProcessor(model_proto=vocabulary.definition).encode
    else:
        encoding_kwargs = dict(
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )
        encode = tiktoken.Encoding("test", **encoding_kwargs).encode_ordinary
    calculator = FertilityCalculator(vocabulary)
    for seed in range(2):
        texts = [
            *corpus.EDGE_CASE_TEXTS[4:],
            *SENTENCES.values(),
            corpus.generate_text(seed, 2000),
        ]
        assert calculator.encode(pa.array(texts)).to_pylist() == list(
            map(encode, texts)
        )
        for text, metrics in zip(texts, zip(*calculator.measure(pa.array(texts)))):
            ids = encode(text)
            entropy_bits = -sum(
                n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
            )
            normalized_entropy = min(entropy_bits / math.log2(min(len(ids), 256)), 1)
            fallback_rate = vocabulary.is_fallback[ids].mean()
            assert metrics == pytest.approx(
                (len(text) / len(ids), fallback_rate, normalized_entropy)
            )


def test_main_script_returns_most_frequent_script():
    assert [main_script(text.encode()) for text in SENTENCES.values()] == list(
        SENTENCES
    )
    texts = ["漢字かな ok", "é", "12 ?! €", "яz"]
    assert [main_script(text.encode()) for text in texts] == [
        "cjk",
        "latin",
        None,
        "cyrillic",
    ]


def test_bands_reject_corrupted_text_and_keep_clean_text_in_any_script(frame):
    rng = random.Random(7)
    clean_texts = [
        *(corpus.generate_text(seed, 250) for seed in range(30)),
        *SENTENCES.values(),
    ]
    # Deliberately corrupted texts, mapped to the band that should reject them.
    corrupted_texts = {
        " ".join(str(rng.random()) for _ in range(50)): "script's",
        " ".join(
            "".join(rng.choices("ƂƋƍƛƢƪƺȴȵȶ", k=6)) for _ in range(50)
        ): "script's",
        " ".join(
            word + "#$%&" for word in corpus.generate_text(40, 170).split()
        ): "language's",
    }
    rows = [
        (doc_id, text, "en", "s")
        for doc_id, text in enumerate([*clean_texts, *corrupted_texts])
    ]
    rows += [
        rows[0],
        (None, clean_texts[1], None, None),
        (None, None, None, None),
        (2, "", "en", "s"),
    ]
    docs = corpus.with_conflicting_columns(frame(rows, corpus.DOCUMENTS_SCHEMA))
    reasons = dict(evaluate_quality(docs).select("doc_id", "reason").collect())
    for doc_id, band in enumerate(corrupted_texts.values(), len(clean_texts)):
        assert reasons[doc_id] == f"outside its {band} band"
    filtered = corpus.assert_conflicting_columns_preserved(
        drop_low_quality_documents(docs), docs
    )
    assert_same_rows(filtered, [row for row in rows if row[1] in clean_texts])


@pytest.mark.parametrize("n_clean", [8, 30])
def test_bands_reject_corrupted_text_with_rare_length_or_language(frame, n_clean):
    def generate_corrupted_text(n_words: int) -> str:
        # Deliberately corrupted synthetic text.
        return " ".join(
            word + "#$%&" for word in corpus.generate_text(n_words, n_words).split()
        )

    rare_cases = [(40, "en"), (4000, "en"), (170, "eo"), (180, None)]
    cases = [*[(250, "en")] * n_clean, *rare_cases]
    clean_texts = [
        (corpus.generate_text(seed, n_words), lang)
        for seed, (n_words, lang) in enumerate(cases)
    ]
    texts = [
        *clean_texts,
        *((generate_corrupted_text(n_words), lang) for n_words, lang in rare_cases),
    ]
    docs = frame(
        [(n, text, lang, "s") for n, (text, lang) in enumerate(texts)],
        corpus.DOCUMENTS_SCHEMA,
    )
    reasons = [None] * len(clean_texts) + ["outside its language's band"] * len(
        rare_cases
    )
    assert_same_rows(
        evaluate_quality(docs).select("doc_id", "reason"), list(enumerate(reasons))
    )


def test_empty_input_returns_no_rows(frame):
    docs = frame([], corpus.DOCUMENTS_SCHEMA)
    assert (
        collect_rows(evaluate_quality(docs))
        == collect_rows(drop_low_quality_documents(docs))
        == []
    )


def test_bands_agree_with_sample_labels(spark, sample_dir):
    report_df = queries.quality_report(spark, sample_dir).filter(~F.col("base_failed"))
    labeled_df = report_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.3
