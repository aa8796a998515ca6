from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, collect_rows
from tests.llm import corpus
from turnout.llm import queries
from turnout.llm.token_counts import BROADCAST_BYTES, count_tokens
from turnout.llm.vocabularies import BYTE_BPE, read_tokenizer_file


def reference_token_counts(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_str(read_tokenizer_file(BYTE_BPE).decode())
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    return [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 5000, BROADCAST_BYTES])
def test_counts_match_reference_tokenizer_for_any_broadcast_size(
    frame, broadcast_bytes
):
    rng = random.Random(3)
    fragments = [*" \n\t\r\x1c\u0085  ᠎'a7²é.<|", "  ", "'s", "'ll", "<|endoftext|>"]
    characters = [chr(n) for n in range(0, 0x32400, 7) if not 0xD800 <= n < 0xE000]
    texts = [
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(300)),
        *(
            "'s ".join(characters[start : start + 20])
            for start in range(0, len(characters), 20)
        ),
        "a" * 20_000,
    ]
    rows = corpus.documents(texts)
    docs_df = corpus.with_conflicting_columns(frame(rows, corpus.DOCUMENTS_SCHEMA))
    assert_same_rows(
        count_tokens(docs_df, broadcast_bytes=broadcast_bytes),
        reference_token_counts(rows),
    )


def test_empty_input_returns_no_rows(frame):
    assert collect_rows(count_tokens(frame([], corpus.DOCUMENTS_SCHEMA))) == []


def test_rejects_non_byte_level_tokenizer(frame):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(frame([], corpus.DOCUMENTS_SCHEMA), "word_bpe_49k.json")


def test_job_counts_tokens_in_sample_documents(spark, sample_dir):
    counts = reference_token_counts(
        collect_rows(queries.read_table(spark, sample_dir, "documents"))
    )
    expected = [(*row, row[2] > 1024) for row in counts]
    assert_same_rows(queries.document_token_counts(spark, sample_dir), expected)
