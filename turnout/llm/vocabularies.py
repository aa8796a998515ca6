"""Load public tokenizer files and split text into words that can be encoded independently.

Files are read on the driver and their contents are serialized with the tasks, so executors need no
local copy. A bare file name is resolved against the ``TOKENIZER_DIR`` directory.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from string import ascii_letters, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as protos

BYTE_BPE = "byte_bpe_50k.json"
MULTILINGUAL_BYTE_BPE = "byte_bpe_multi_50k.tiktoken"
PIECE_BPE = "piece_bpe_32k.model"

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"

# The pre-tokenization regex for byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

WordEncoder = Callable[[pa.StringArray], pa.ListArray]


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file, resolving a bare file name against ``TOKENIZER_DIR``."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_bytes()


class Words(NamedTuple):
    """Dictionary-encoded words: text ``n`` is ``distinct[codes[offsets[n] : offsets[n + 1]]]``."""

    distinct: pa.StringArray
    codes: pa.Int32Array
    offsets: np.ndarray

    def spell_out(self, distinct_token_ids: pa.ListArray) -> pa.ListArray:
        """Assemble each text's token ids from the token ids of the distinct words."""
        ids_by_word = distinct_token_ids.take(self.codes)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(self.offsets), ids_by_word.values
        )


def split_words(texts: pa.StringArray, can_split: np.ndarray) -> Words:
    """Split texts between all adjacent bytes ``a``, ``b`` where ``can_split[a, b]`` is true."""
    texts = texts.cast(pa.string())
    text_offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split.ravel()[(data[:-1].astype(np.uint16) << 8) | data[1:]]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    words = words.dictionary_encode()
    return Words(
        words.dictionary, words.indices, np.searchsorted(offsets, text_offsets)
    )


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece unigram or BPE model. ``pieces`` uses plain spaces, not the space symbol."""

    definition: bytes
    verbatim_definition: bytes
    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    unknown_id: int
    is_bpe: bool
    prefix: str
    rewrites_text: bool
    may_cut: np.ndarray
    is_fallback: np.ndarray

    @classmethod
    def load(cls, path: str = PIECE_BPE) -> PieceModel:
        model_bytes = read_tokenizer_file(path)
        model = protos.ModelProto.FromString(model_bytes)
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        types = model.SentencePiece
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or trainer.treat_whitespace_as_suffix
            or any(
                piece.type in (types.USER_DEFINED, types.UNUSED)
                for piece in model.pieces
            )
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model")
        pieces = {
            piece.piece.replace(_SPACE_MARK, " "): (index, piece.score)
            for index, piece in enumerate(model.pieces)
            if piece.type == types.NORMAL
        }
        byte_ids = [
            index
            for index, piece in enumerate(model.pieces)
            if piece.type == types.BYTE
        ]

        # Splitting between two characters is safe if they are never adjacent within a piece.
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        byte_pairs = {
            pair for piece in map(str.encode, pieces) for pair in zip(piece, piece[1:])
        }
        for pair in byte_pairs:
            can_split[pair] = False

        # Exclude whitespace: newlines and tabs often have no piece but do not indicate low quality.
        is_fallback = np.zeros(len(model.pieces), bool)
        is_fallback[byte_ids] = [
            chr(byte) not in whitespace for byte in range(len(byte_ids))
        ]
        is_fallback[trainer.unk_id] = True

        verbatim_model = protos.ModelProto.FromString(model_bytes)
        verbatim_model.normalizer_spec.precompiled_charsmap = b""
        verbatim_model.normalizer_spec.add_dummy_prefix = False
        verbatim_model.normalizer_spec.remove_extra_whitespaces = False
        return cls(
            model_bytes,
            verbatim_model.SerializeToString(),
            pieces,
            byte_ids,
            trainer.unk_id,
            is_bpe=trainer.model_type == trainer.BPE,
            prefix=" " * normalizer.add_dummy_prefix,
            rewrites_text=bool(
                normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
            ),
            may_cut=can_split,
            is_fallback=is_fallback,
        )

    def words(self, texts: pa.StringArray) -> Words:
        """Apply the model's normalization and split the texts into words."""
        if self.rewrites_text:
            processor = SentencePieceProcessor(model_proto=self.definition)
            texts = pa.array(map(processor.normalize, texts.to_pylist()), pa.string())
        else:
            prefixed = pc.binary_replace_slice(texts, 0, 0, self.prefix)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return split_words(pc.replace_substring(texts, _SPACE_MARK, " "), self.may_cut)

    def encoder(self) -> WordEncoder:
        """Return the SentencePiece library's encoder for words that are already normalized."""
        processor = SentencePieceProcessor(model_proto=self.verbatim_definition)
        return lambda words: pa.array(
            processor.encode(words.to_pylist(), num_threads=1), TOKEN_IDS_TYPE
        )


@dataclass(frozen=True)
class ByteRanks:
    """A byte-level BPE vocabulary loaded from a ``.tiktoken`` merge ranks file."""

    ranks: dict[bytes, int]
    may_cut: np.ndarray
    is_fallback: np.ndarray

    @classmethod
    def load(cls, path: str = MULTILINGUAL_BYTE_BPE) -> ByteRanks:
        lines = map(bytes.split, read_tokenizer_file(path).splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

        # Within ASCII, a pre-token ends after a run of letters and before a run of whitespace.
        is_letter = np.isin(np.arange(128), list(ascii_letters.encode()))
        is_space = np.isin(np.arange(128), list(whitespace.encode()))
        can_split = np.zeros((256, 256), bool)
        can_split[:128, :128] = np.outer(is_letter, ~is_letter) | np.outer(
            ~is_space, is_space
        )

        # A token with no complete UTF-8 character is the equivalent of a byte fallback token.
        is_fallback = np.zeros(max(ranks.values()) + 1, bool)
        for token, rank in ranks.items():
            is_fallback[rank] = not token.decode(errors="ignore")
        return cls(ranks, can_split, is_fallback)

    def words(self, texts: pa.StringArray) -> Words:
        return split_words(texts, self.may_cut)

    def encoder(self) -> WordEncoder:
        # tiktoken overflows its stack on a million spaces, so match long whitespace runs in chunks.
        pattern = PRE_TOKEN_PATTERN.replace(r"\s+(?!", r"\s{1,65536}(?!")
        encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )
        return lambda words: pa.array(
            map(encoding.encode_ordinary, words.to_pylist()), TOKEN_IDS_TYPE
        )


Vocabulary = PieceModel | ByteRanks


def load_vocabulary(path: str) -> Vocabulary:
    return PieceModel.load(path) if path.endswith(".model") else ByteRanks.load(path)
