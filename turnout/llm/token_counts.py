"""Count tokens per document without materializing token ids.

A byte-level BPE tokenizer encodes each pre-token independently. Each distinct pre-token in the
corpus is therefore encoded once to get its piece count. These counts are joined to each document's
pre-token frequencies and summed.

The most frequent pre-tokens are broadcast, up to a fixed byte budget. They would be hot join keys
and make up most of every text, so only rare pre-tokens are shuffled with their document.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from turnout.common.skew import skew_join, repartition_for_fan_out
from turnout.llm.batches import run_starts, split_batch_by_size
from turnout.llm.columns import sanitize_text
from turnout.llm.tables import split_by_frequency, store
from turnout.llm.vocabularies import BYTE_BPE, PRE_TOKEN_PATTERN, read_tokenizer_file

BROADCAST_BYTES = 32 << 20

_BYTES_PER_ENTRY = 48
_PRE_TOKENS_PER_BATCH = 250_000

# The JVM may support an older Unicode version than the tokenizer. Text containing a code point that
# is unassigned in the JVM is split on whitespace only, which yields runs of whole pre-tokens.
_UNASSIGNED_CODE_POINT_PATTERN = r"\p{Cn}"
_PRE_TOKEN_RUN_PATTERN = r" ?\S+|\s+(?!\S)|\s+"


def _get_special_tokens(config: dict) -> list[str]:
    """Return the special tokens, longest first. Raise ``ValueError`` for unsupported tokenizers."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
    ):
        raise ValueError(
            "only byte-level tokenizers that leave the text as it is are supported"
        )
    return sorted((token["content"] for token in added), key=len, reverse=True)


def _pre_tokenize(text: Column, special_tokens: list[str]) -> Column:
    def split_segment(segment: Column) -> Column:
        pre_tokens, runs = (
            F.regexp_extract_all(segment, F.lit(f"(?U){pattern}"), 0)
            for pattern in (PRE_TOKEN_PATTERN, _PRE_TOKEN_RUN_PATTERN)
        )
        return F.when(segment.rlike(_UNASSIGNED_CODE_POINT_PATTERN), runs).otherwise(
            pre_tokens
        )

    if not special_tokens:
        return split_segment(text)
    special_pattern = "|".join(map(re.escape, special_tokens))
    regular_pre_tokens = F.flatten(
        F.transform(F.split(text, special_pattern), split_segment)
    )
    return F.concat(
        regular_pre_tokens, F.regexp_extract_all(text, F.lit(special_pattern), 0)
    )


def _count_pre_tokens(documents: DataFrame) -> DataFrame:
    """Expand each row's ``pre_tokens`` array into ``(pre_token, frequency)`` rows.

    Counting happens within each task, since a ``groupBy`` would shuffle all of those rows.
    """

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = batch["pre_tokens"].flatten().dictionary_encode()
        row_indices = np.arange(len(batch)).repeat(batch["pre_tokens"].value_lengths())
        pair_keys = np.sort(
            row_indices * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
        starts = run_starts(pair_keys)
        row_indices, codes = np.divmod(pair_keys[starts], len(encoded.dictionary))
        return (
            batch.drop_columns("pre_tokens")
            .take(row_indices)
            .append_column("pre_token", encoded.dictionary.take(codes))
            .append_column(
                "frequency", pa.array(np.diff(starts, append=len(pair_keys)))
            )
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["pre_tokens"].value_lengths()
            yield from map(
                count_batch, split_batch_by_size(batch, lengths, _PRE_TOKENS_PER_BATCH)
            )

    count_schema = StructType.fromDDL("pre_token string, frequency bigint")
    return documents.mapInArrow(
        count_partition,
        StructType([*documents.drop("pre_tokens").schema, *count_schema]),
    )


def _count_pieces(pre_tokens: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return ``(pre_token, n, n_pieces)`` per distinct pre-token; ``n`` is its occurrence count."""

    @F.arrow_udf("bigint")
    def piece_count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            encodings = (
                tokenizer.encode(text, add_special_tokens=False)
                for text in batch.to_pylist()
            )
            yield pa.array(map(len, encodings), pa.int64())

    counts = pre_tokens.groupBy("pre_token").agg(F.count("*").alias("n"))
    return store(
        repartition_for_fan_out(counts, "pre_token").withColumn(
            "n_pieces", piece_count_udf("pre_token")
        )
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str = BYTE_BPE,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one ``(doc_id, n_bytes, n_tokens)`` row for each ``(doc_id, text)`` row.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. No tokens are added or truncated,
    regardless of text length, and a special token in the text counts as one token. Null text is
    treated as empty. Duplicate rows and null ids are preserved, other columns are ignored, and
    empty input produces an empty result.
    """
    tokenizer_json = read_tokenizer_file(tokenizer_path).decode()
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    pre_tokens = _pre_tokenize(
        F.col("text"), _get_special_tokens(json.loads(tokenizer_json))
    )
    counts = _count_pieces(
        texts.select(F.explode(pre_tokens).alias("pre_token")), tokenizer_json
    )
    entry_bytes = F.octet_length("pre_token") + _BYTES_PER_ENTRY
    common_counts, rare_counts = split_by_frequency(
        counts, entry_bytes, broadcast_bytes
    )

    doc_keys = ["doc_id", "text_hash", "n_bytes"]
    # Append an empty pre-token (zero pieces) to every row as a sentinel for counting duplicates.
    frequencies = _count_pre_tokens(
        texts.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.octet_length("text").cast("bigint").alias("n_bytes"),
            F.array_append(pre_tokens, "").alias("pre_tokens"),
        )
    )
    piece_sum = F.coalesce(F.sum(F.col("frequency") * F.col("n_pieces")), F.lit(0))
    is_rare = F.col("n_pieces").isNull() & (F.col("pre_token") != "")
    # Pre-tokens resolved by the broadcast join are aggregated into one row per document. That row
    # has a null frequency and a synthetic join key that only serves to avoid skew in the next join.
    rare_pre_token = F.when(is_rare, F.col("pre_token"))
    partial_totals = (
        frequencies.join(F.broadcast(common_counts.drop("n")), "pre_token", "left")
        .groupBy(*doc_keys, rare_pre_token.alias("pending"))
        .agg(
            piece_sum.alias("settled"),
            F.sum(F.when(is_rare, F.col("frequency"))).alias("frequency"),
            F.count_if(F.col("pre_token") == "").alias("n_copies"),
        )
        .withColumn("pre_token", F.coalesce("pending", F.hex("text_hash")))
    )
    totals = (
        skew_join(partial_totals, rare_counts.drop("n"), "pre_token", "left")
        .groupBy(*doc_keys)
        .agg(
            (F.sum("settled") + piece_sum).alias("total"),
            F.sum("n_copies").alias("n_copies"),
        )
    )
    per_copy_counts = F.array_repeat(
        F.expr("total div n_copies"), F.col("n_copies").cast("int")
    )
    return totals.select(
        "doc_id", "n_bytes", F.explode(per_copy_counts).alias("n_tokens")
    )
