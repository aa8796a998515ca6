"""Corpus-scale SentencePiece encoding and decoding.

Texts are split into words at boundaries that no piece can span, and each distinct word in the
corpus is segmented once by :mod:`turnout.llm.piece_lattice`. Token ids of the most frequent words
are broadcast, up to a fixed byte limit. Token ids of rare words are joined to the documents that
contain them, so no word becomes a hot key and each text is shuffled at most once, compressed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from turnout.common.skew import skew_join
from turnout.llm.batches import (
    TEXT_BYTES_PER_BATCH,
    lookup_indices,
    split_batch_by_size,
    split_text_batches,
    to_utf8_bytes,
)
from turnout.llm.columns import sanitize_text
from turnout.llm.piece_lattice import MAX_WORD_LENGTH, segment_words
from turnout.llm.tables import split_by_frequency, store
from turnout.llm.vocabularies import TOKEN_IDS_TYPE, PIECE_BPE, PieceModel, Words

BROADCAST_BYTES = 32 << 20

_OFFSET_BYTES = 8
_IDS_PER_BATCH = 2_000_000
# Placeholder for control tokens during decoding. These bytes never occur in text.
_CONTROL = b"\xff\xc0\xfe\xc1\xfd\xc0\xfc\xc1"
# Matches the surrogate escapes that Python uses for invalid UTF-8 bytes.
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class _Decoder:
    """Decodes token ids to text using an id-to-bytes lookup table."""

    def __init__(self, model: PieceModel):
        processor = SentencePieceProcessor(model_proto=model.definition)
        bytes_by_id = {
            token_id: piece.encode() for piece, (token_id, _) in model.pieces.items()
        }
        bytes_by_id |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(model.byte_ids)
        }
        bytes_by_id[model.unknown_id] = processor.decode([model.unknown_id]).encode()
        all_ids = range(processor.vocab_size())
        self._surfaces = pa.array(
            [bytes_by_id.get(token_id, _CONTROL) for token_id in all_ids]
        )
        self._controls = set(all_ids) - bytes_by_id.keys()
        self._not_pieces = {model.unknown_id, *model.byte_ids}
        self._prefix = model.prefix.encode()

    def texts(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten()
        is_valid_id = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self._surfaces))
        )
        token_bytes = pa.ListArray.from_arrays(
            pc.subtract(id_lists.offsets, id_lists.offsets[0]),
            self._surfaces.take(pc.if_else(is_valid_id, ids, None)),
            mask=id_lists.is_null(),
        )
        text_bytes = pc.binary_join(token_bytes, b"").to_pylist()
        return pa.array(map(self._text, text_bytes, id_lists), pa.string())

    def _text(self, text_bytes: bytes | None, ids: pa.ListScalar) -> str | None:
        if text_bytes is None:
            return None
        segments = list(filter(None, text_bytes.split(_CONTROL)))
        non_control_ids = (
            token_id.as_py()
            for token_id in ids.values
            if token_id.as_py() not in self._controls
        )
        if segments and next(non_control_ids) not in self._not_pieces:
            segments[0] = segments[0].removeprefix(self._prefix)
        return "".join(map(_decode_utf8_lossy, segments))


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\ufffd", data.decode(errors="surrogateescape")
        )


def _encode_distinct_words(texts: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``(word, n, ids)`` for each distinct word, where ``n`` is its frequency.

    Lattice cost is quadratic in word length, so the few words over ``MAX_WORD_LENGTH`` fall back to
    the SentencePiece library, which produces the same ids.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = model.words(batch["text"])
            yield pa.record_batch(
                {"word": words.distinct, "n": np.bincount(words.codes)}
            )

    @F.arrow_udf("array<int>")
    def encode_long_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.encoder(), batches)

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word string, n bigint"
    )
    words = store(
        partial_counts.repartition("word").groupBy("word").agg(F.sum("n").alias("n"))
    )
    fits_lattice = F.length("word") <= MAX_WORD_LENGTH
    long_words = store(
        words.filter(~fits_lattice).withColumn("ids", encode_long_words("word"))
    )
    return segment_words(words.filter(fits_lattice), model).union(long_words)


def _find_rare_words(
    texts: DataFrame, model: PieceModel, common_words: Broadcast[pa.Table]
) -> DataFrame:
    """Return ``(key, word)`` for each text's distinct words that are not in ``common_words``."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = model.words(batch["text"])
            is_rare = lookup_indices(common_words.value["word"], words.distinct) < 0
            positions = np.flatnonzero(is_rare[words.codes.to_numpy()])
            row_indices = np.searchsorted(words.offsets, positions, side="right") - 1
            pairs = pa.table(
                {
                    "key": batch["key"].take(row_indices),
                    "code": words.codes.take(positions),
                }
            )
            pairs = pairs.group_by(["key", "code"], use_threads=False).aggregate([])
            pairs = pa.table(
                {"key": pairs["key"], "word": words.distinct.take(pairs["code"])}
            )
            yield from pairs.to_batches()

    return texts.select("key", "text").mapInArrow(
        extract_rare_words, "key bigint, word string"
    )


def _compress_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor().compress, to_utf8_bytes(texts)), pa.binary()
    )


def _decompress_texts(compressed: pa.Array) -> pa.StringArray:
    texts = map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist())
    return pa.array(texts, pa.binary()).view(pa.string())


def _lookup_token_ids(
    words: Words, common_words: pa.Table, rare_words: pa.StructArray
) -> pa.ListArray:
    """Look up each text's token ids in the broadcast common words and the joined rare words."""
    known_words = pa.chunked_array(
        [*common_words["word"].chunks, rare_words.field("word")]
    )
    ids = pa.concat_arrays(
        [
            chunk.cast(TOKEN_IDS_TYPE)
            for chunk in (*common_words["ids"].chunks, rare_words.field("ids"))
        ]
    )
    return words.spell_out(ids.take(lookup_indices(known_words, words.distinct)))


def encode(
    docs: DataFrame,
    model: str = PIECE_BPE,
    keep: Sequence[str] = ("doc_id",),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Encode each row's ``text``, returning the ``keep`` columns and the token ``ids``.

    The ids match the SentencePiece library's output, without BOS and EOS tokens. They are
    immediately decoded again, and ``round_trips`` indicates whether the result equals the input.

    Texts are never truncated; null and empty texts produce no tokens. Duplicate rows and rows with
    null ids are preserved, other columns are ignored, and empty input returns an empty result.
    """
    piece_model = PieceModel.load(model)
    decoder = _Decoder(piece_model)
    # The join key only attaches rare words to a text, so hash collisions are harmless.
    texts = docs.select(
        F.struct(*keep).alias("kept"),
        F.xxhash64(*keep, "text").alias("key"),
        sanitize_text().alias("text"),
    )
    entry_bytes = F.octet_length("word") + 4 * F.size("ids") + _OFFSET_BYTES
    common_words, rare_words = split_by_frequency(
        _encode_distinct_words(texts, piece_model), entry_bytes, broadcast_bytes
    )
    common_words = docs.sparkSession.sparkContext.broadcast(
        common_words.select("word", "ids").toArrow()
    )
    rare_words_by_key = store(
        skew_join(
            _find_rare_words(texts, piece_model, common_words), rare_words, "word"
        )
        .repartition("key")
        .groupBy("key")
        .agg(F.collect_set(F.struct("word", "ids")).alias("rare"))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_size(
                batch, batch["n_bytes"], TEXT_BYTES_PER_BATCH
            ):
                original_texts = _decompress_texts(chunk["compressed"])
                ids = _lookup_token_ids(
                    piece_model.words(original_texts),
                    common_words.value,
                    chunk["rare"].flatten(),
                )
                round_trips = pc.equal(decoder.texts(ids), original_texts)
                yield pa.record_batch(
                    {"kept": chunk["kept"], "ids": ids, "round_trips": round_trips}
                )

    compressed_texts = texts.select(
        "kept",
        "key",
        F.octet_length("text").alias("n_bytes"),
        F.arrow_udf(_compress_texts, "binary")("text").alias("compressed"),
    )
    result_fields = StructType.fromDDL("ids array<int>, round_trips boolean")
    schema = StructType([texts.schema["kept"], *result_fields])
    # Without a shuffle between them, compression and encoding would use two Python workers per task.
    encoded = skew_join(
        compressed_texts, rare_words_by_key.hint("merge"), "key", "left"
    ).mapInArrow(encode_batches, schema)
    ids = _collapse_unknown_runs(F.col("ids"), piece_model)
    return encoded.select("kept.*", ids.alias("ids"), "round_trips")


def _collapse_unknown_runs(ids: Column, model: PieceModel) -> Column:
    """Collapse consecutive unknown tokens into one if the model has no byte fallback."""
    if model.byte_ids:
        return ids
    unknown_id = model.unknown_id
    return F.filter(
        ids,
        lambda token_id, i: (token_id != unknown_id)
        | ~F.get(ids, i - 1).eqNullSafe(unknown_id),
    )


def decode(ids: Column | str, model: str = PIECE_BPE) -> Column:
    """Decode an array of token ids to text, reversing :func:`encode`.

    The model's normalisation is not reversed; in particular, U+2581 is decoded as a space. Control
    tokens are skipped, and each invalid UTF-8 byte is replaced with U+FFFD. The result is null if
    the array is null or contains a null or out-of-vocabulary id.
    """
    decoder = _Decoder(PieceModel.load(model))

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            chunks = split_batch_by_size(
                pa.record_batch({"ids": id_lists}),
                id_lists.value_lengths(),
                _IDS_PER_BATCH,
            )
            yield from (decoder.texts(chunk["ids"]) for chunk in chunks)

    return decoded(ids)
