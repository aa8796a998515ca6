from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.helpers import to_arrow_table, assert_same_rows, collect_rows
from tests.llm import corpus
from turnout.llm.secret_scan import MASK
from turnout.llm.tables import store
from turnout.llm.vocabularies import PIECE_BPE, read_tokenizer_file

SCHEMA = f"{corpus.DOCUMENTS_SCHEMA}, n_chars bigint"


def test_each_stage_produces_expected_output(spark, frame):
    clean_texts = [corpus.generate_text(seed, 200) for seed in range(10, 50)]
    # Dummy password for testing only.
    text_with_secret = f"{corpus.generate_text(50, 200)} password=hunter22"
    rows = corpus.documents(
        [
            *clean_texts,
            clean_texts[3],
            f"{clean_texts[4]} more",
            text_with_secret,
            "buy now " * 50,
        ]
    )
    rows = [(*row, row[1] and len(row[1]) or None) for row in rows]
    docs = input_df = corpus.with_conflicting_columns(frame(rows, SCHEMA))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, ""))
        stage_outputs.append(
            corpus.assert_conflicting_columns_preserved(docs, input_df)
        )
    filtered, deduplicated, masked, mixed = stage_outputs

    assert set(rows[:43]) <= set(filtered) and rows[43] not in filtered
    assert all(len(corpus.split_words(row[1])) >= 10 for row in filtered)
    assert Counter(filtered) - Counter(deduplicated) == Counter(
        [rows[0], rows[40], rows[41]]
    )
    masked_text = text_with_secret.replace("hunter22", MASK)
    assert set(masked) ^ set(deduplicated) == {
        rows[42],
        (42, masked_text, "en", "s0", len(masked_text)),
    }
    assert set(mixed) <= set(masked) and set(Counter(mixed).values()) == {1, 2}

    tokenizer = SentencePieceProcessor(model_proto=read_tokenizer_file(PIECE_BPE))
    encoded = [(row[0], row[3], tokenizer.encode(row[1])) for row in mixed]
    result_df = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert_same_rows(result_df, [(*row, True, len(row[2])) for row in encoded])


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(to_arrow_table([], SCHEMA), tmp_path / "documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
