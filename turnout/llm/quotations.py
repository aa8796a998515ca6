"""Reconstruct reply threads from quoted text and format them as chats.

In email and forum threads, a reply quotes its parent with one ``>`` prefix per level. Each message
is parsed into original text and quoted passages. Passages are normalised and hashed, and each
quoted hash is joined to the first message that contains it unquoted. The resulting reply tree is
traversed depth-first to produce the conversation with all quotes removed.
"""

from __future__ import annotations

import re
import unicodedata
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from turnout.common.ranking import with_global_row_number
from turnout.common.skew import skew_join
from turnout.llm.columns import sanitize_text
from turnout.llm.reply_order import depth_first_order
from turnout.llm.tables import store

MESSAGES_PER_PART = 128

# Template for one chat message, filled with its role and text.
MESSAGE_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "user"

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)*")
_CODE_FENCE = re.compile(r" {0,3}(```|~~~)")
_SENTENCE_END = re.compile(r"(?<=[.!?。]) ")
# Attribution line that email clients add before a quote, in English, German, French and Spanish.
_ATTRIBUTION = re.compile(
    r"\b(wrote|writes|a écrit|escribió|schrieb\b[^:]{0,80}) ?:\s*$"
)
_PARSED_SCHEMA = (
    "text string, passages array<struct<level: int, hash: bigint, length: int>>"
)


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return ``(quote level, line)`` pairs with quote prefixes and attribution lines removed."""
    lines, in_code = [], False
    for line in re.split(r"\r?\n", text):
        prefix = "" if in_code else _QUOTE_MARKS.match(line)[0]
        in_code ^= bool(_CODE_FENCE.match(line))
        lines.append((prefix.count(">"), line[len(prefix) :]))
    filtered_lines, next_level = [], 0
    for level, line in reversed(lines):
        if not (level < next_level and _ATTRIBUTION.search(line)):
            filtered_lines.append((level, line))
        if line.strip():
            next_level = level
    return filtered_lines[::-1]


def _extract_passages(lines: list[str]) -> set[str]:
    """Return a paragraph's normalised lines and sentences. Sentences still match if rewrapped."""
    lines = [
        " ".join(unicodedata.normalize("NFKC", line).casefold().split())
        for line in lines
    ]
    return {*lines, *_SENTENCE_END.split(" ".join(lines))}


def parse_message(text: str) -> dict:
    """Parse a message into unquoted ``text`` and distinct ``passages`` (level 0 is unquoted)."""
    lines = _parse_quote_levels(text)
    paragraphs = groupby(lines, lambda line: line[0] if line[1].strip() else None)
    passages = {
        (level, xxh3_64_intdigest(passage.encode()) - (1 << 63), len(passage))
        for level, paragraph in paragraphs
        if level is not None
        for passage in _extract_passages(list(map(itemgetter(1), paragraph)))
    }
    unquoted_blocks = (
        "\n".join(map(itemgetter(1), block)).strip("\n")
        for level, block in groupby(lines, itemgetter(0))
        if level == 0
    )
    return {
        "text": "\n\n".join(filter(str.strip, unquoted_blocks)),
        "passages": sorted(passages),
    }


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into ``(key, text, passages)`` rows.

    Keys sort by conversation and turn, and distinct rows have distinct keys.
    """
    parsed_type = to_arrow_type(StructType.fromDDL(_PARSED_SCHEMA))

    @F.arrow_udf(_PARSED_SCHEMA)
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array(map(parse_message, texts.to_pylist()), parsed_type)

    text_hash = F.xxhash64(sanitize_text()).alias("text_hash")
    key = F.struct(
        "conv_id", F.isnull("turn").alias("has_no_turn"), "turn", "role", text_hash
    )
    parsed = messages.select(key.alias("key"), parse(sanitize_text()).alias("parsed"))
    return store(parsed.select("key", "parsed.*"))


def _resolve_quote_parents(messages: DataFrame) -> DataFrame:
    """Find each quoting message's ``parent`` and the share of quoted text matched to a source."""
    passages = messages.select(
        "key.conv_id", "key.turn", "message", F.inline("passages")
    )
    originals = (
        passages.where(F.col("level") == 0)
        .groupBy("conv_id", "hash")
        .agg(F.min("message").alias("source"), F.min("turn").alias("source_turn"))
    )
    quoted = skew_join(
        passages.where(F.col("level") > 0), originals, ["conv_id", "hash"], "left"
    )
    source = F.when(F.col("source") < F.col("message"), F.col("source"))
    candidates = quoted.groupBy(
        "message", "level", source.alias("source"), "source_turn"
    ).agg(F.sum("length").alias("length"))
    is_linked = F.col("source").isNotNull()
    ranking_key = F.struct(-F.col("level"), "length", "source", "source_turn")
    best_match = F.max(F.when(is_linked, ranking_key))
    return candidates.groupBy("message").agg(
        best_match["source"].alias("parent"),
        best_match["source_turn"].alias("reply_to"),
        F.max("level").alias("quote_levels"),
        F.try_divide(
            F.sum(is_linked.cast("int") * F.col("length")), F.sum("length")
        ).alias("linked_share"),
    )


def thread_messages(messages: DataFrame) -> DataFrame:
    """Arrange distinct ``(conv_id, turn, role, text)`` rows into reply threads and strip quotes.

    A message's parent is the earlier message in its conversation that it quotes at the shallowest
    level. Ties go to the longest quoted text, then to the latest message. ``reply_to`` is the
    parent's turn. ``position`` is the zero-based depth-first index, with roots and siblings ordered
    by turn. Unmatched quotes are also removed; ``linked_share`` reports the matched fraction. A
    ``>`` inside a fenced code block is not treated as a quote.

    Texts are never truncated, and null text is treated as empty. A null ``conv_id`` is treated as
    its own conversation. Null turns sort last, equal turns are ordered by role and text hash, and
    rows are deduplicated. Other columns are ignored, and empty input produces an empty result.
    """
    parsed = _parse_messages(messages)
    numbered = with_global_row_number(
        parsed.select("key").distinct(), ["key"], "message"
    )
    parents = _resolve_quote_parents(parsed.join(numbered, "key"))
    linked = store(numbered.join(parents, "message", "left"))
    nodes = linked.select("key.conv_id", "message", "parent").toDF(
        "group", "node", "parent"
    )
    ordered = linked.join(
        depth_first_order(nodes).withColumnRenamed("node", "message"), "message"
    )
    return ordered.join(
        parsed.select("key", "text").dropDuplicates(["key"]), "key"
    ).select(
        "key.conv_id",
        "position",
        "key.turn",
        "reply_to",
        "depth",
        "key.role",
        "text",
        F.coalesce("quote_levels", F.lit(0)).alias("quote_levels"),
        "linked_share",
    )


def format_chats(
    threaded: DataFrame,
    message_format: str = MESSAGE_FORMAT,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Format the output of :func:`thread_messages` as ``(conv_id, part, messages, chat)`` rows.

    To bound row size, each conversation is split into zero-indexed parts of up to
    ``messages_per_part`` messages. ``chat`` is a part's rendered text. It omits messages that
    contained only quotes and renders a null role as ``user``.
    """

    def render_message(message: Column) -> Column:
        role = F.coalesce(message["role"], F.lit(UNKNOWN_ROLE))
        return F.when(
            message["text"] != "",
            F.format_string(message_format, role, message["text"]),
        )

    message = F.struct("position", "turn", "reply_to", "depth", "role", "text")
    return (
        threaded.groupBy(
            "conv_id", F.floor(F.col("position") / messages_per_part).alias("part")
        )
        .agg(F.sort_array(F.collect_list(message)).alias("messages"))
        .withColumn("chat", F.array_join(F.transform("messages", render_message), ""))
    )
