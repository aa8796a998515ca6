from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.helpers import assert_same_rows, collect_rows
from tests.llm import corpus
from turnout.llm import queries
from turnout.llm.piece_coding import BROADCAST_BYTES, decode, encode
from turnout.llm.vocabularies import PIECE_BPE, read_tokenizer_file


def load_reference_tokenizer(model: str = PIECE_BPE) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_tokenizer_file(model))


def generate_edge_case_texts() -> list[str]:
    """Generate concatenations of all pieces, BPE merge ties and words too long for a lattice."""
    rng = random.Random(10)
    tokenizer = load_reference_tokenizer()
    pieces = [
        tokenizer.id_to_piece(n).replace("▁", " ")
        for n in range(tokenizer.vocab_size())
    ]
    rng.shuffle(pieces)
    return [
        *("".join(pieces[start : start + 50]) for start in range(0, len(pieces), 50)),
        *(
            f"x{pattern * n}y"
            for pattern in (" ", "a", "-", "ab", "=*")
            for n in range(1, 40)
        ),
        *("".join(rng.choices("aes ", k=30)) for _ in range(200)),
        *("e" * length for length in (254, 255, 256, 50_000)),
        "a▁b ▁ <s> </s> <unk> <0x41>",
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000, BROADCAST_BYTES])
def test_bpe_ids_match_sentencepiece_for_any_broadcast_size(frame, broadcast_bytes):
    rows = corpus.documents(generate_edge_case_texts())
    tokenizer = load_reference_tokenizer()
    docs = corpus.with_conflicting_columns(frame(rows, corpus.DOCUMENTS_SCHEMA))
    encoded_df = encode(docs, broadcast_bytes=broadcast_bytes).withColumn(
        "text", decode("ids")
    )
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    expected = [
        (doc_id, tokenizer.encode(text), "▁" not in text, text.replace("▁", " "))
        for doc_id, text in texts
    ]
    assert_same_rows(encoded_df, expected)


def test_unigram_ids_match_sentencepiece(frame, tmp_path):
    # Synthetic model whose scores are multiples of 1/4, so floating-point sums are exact.
    rng, model = random.Random(1), ModelProto()
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.normalizer_spec.remove_extra_whitespaces = True
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abcd", k=n % 4))
        for n in range(120)
    }
    for piece in sorted(pieces - {"", "d"}):
        model.pieces.add(piece=piece, score=-rng.randint(4, 40) / 4)
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())

    rows = [(n, "".join(rng.choices("aabbcd  xé", k=n % 40))) for n in range(300)]
    encoded_df = encode(frame(rows, "doc_id bigint, text string"), str(path)).drop(
        "round_trips"
    )
    assert_same_rows(
        encoded_df,
        [(n, load_reference_tokenizer(str(path)).encode(text)) for n, text in rows],
    )


def test_decode_matches_sentencepiece_for_arbitrary_ids(frame):
    rng = random.Random(2)
    tokenizer = load_reference_tokenizer()
    candidate_ids = [
        0,
        1,
        2,
        35,
        259,
        28705,
        *range(120, 259, 3),
        *rng.sample(range(32_000), 20),
    ]
    valid_sequences = [rng.choices(candidate_ids, k=n % 7) for n in range(2000)]
    rows = list(enumerate([*valid_sequences, None, [None], [-1], [5, 32_000]]))
    expected = [
        *(tokenizer.decode(ids) if ids else "" for ids in valid_sequences),
        *[None] * 4,
    ]
    decoded_df = frame(rows, "n int, ids array<int>").select("n", decode("ids"))
    assert_same_rows(decoded_df, list(enumerate(expected)))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_missing_text(frame, rows):
    encoded_df = encode(frame(rows, "doc_id bigint, text string"))
    assert_same_rows(encoded_df, [(doc_id, [], True) for doc_id, _ in rows])


def test_encoded_sample_documents_match_sentencepiece_and_round_trip(spark, sample_dir):
    tokenizer = load_reference_tokenizer()
    docs = collect_rows(queries.read_table(spark, sample_dir, "documents"))
    encoded = [(doc_id, tokenizer.encode(text)) for doc_id, text, *_ in docs]
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in encoded]
    assert_same_rows(queries.encoded_documents(spark, sample_dir), expected)
