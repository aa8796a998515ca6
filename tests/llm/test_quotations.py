"""Tests for quote parsing and message threading. All messages are synthetic test data."""

from __future__ import annotations

import random
import textwrap

import pytest

from tests.helpers import assert_same_rows, collect_rows
from tests.llm import corpus
from turnout.llm import queries
from turnout.llm.quotations import format_chats, parse_message, thread_messages
from turnout.llm.reply_order import depth_first_order

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def quote_text(text: str) -> str:
    return "\n".join(f"> {line}" for line in text.split("\n"))


def generate_thread(
    conv_id: int, n_messages: int, lookback: int
) -> tuple[list[tuple], list[tuple]]:
    """Generate messages quoting one of the previous ``lookback`` turns, and the expected order."""
    rng = random.Random(conv_id)
    bodies = [
        corpus.generate_text(1000 * conv_id + turn, 30) + "."
        for turn in range(n_messages)
    ]
    parents = [
        (
            rng.randrange(max(turn - lookback, 0), turn)
            if turn and rng.random() < 0.98
            else None
        )
        for turn in range(n_messages)
    ]
    rows = []
    for turn, (text, parent) in enumerate(zip(bodies, parents)):
        if parent is not None:
            nested_quote = (
                ""
                if parents[parent] is None
                else quote_text(bodies[parents[parent]]) + "\n"
            )
            rewrapped = textwrap.fill(bodies[parent].upper())
            quote = f"On Monday, Sam wrote:\n{quote_text(nested_quote + rewrapped)}"
            text = rng.choice([f"{quote}\n\n{text}", f"{text}\n\n{quote}"])
        rows.append((conv_id, turn, "user", text))

    def walk_depth_first(parent: int | None, depth: int):
        for turn in (turn for turn in range(n_messages) if parents[turn] == parent):
            yield turn, parent, depth, bodies[turn]
            yield from walk_depth_first(turn, depth + 1)

    return rows, [
        (conv_id, position, *row)
        for position, row in enumerate(walk_depth_first(None, 0))
    ]


def test_reconstructs_deep_and_wide_threads_from_rewrapped_nested_quotes(frame):
    shapes = [(1, 1), (2, 1), (4, 1), (70, 1), (60, 60), (33, 3)]
    threads = [
        generate_thread(conv_id, *shape) for conv_id, shape in enumerate(shapes, 1)
    ]
    rows = [row for messages, _ in threads for row in messages]
    random.Random(0).shuffle(rows)
    threaded_df = thread_messages(
        corpus.with_conflicting_columns(frame(rows, MESSAGES_SCHEMA))
    )
    assert_same_rows(
        threaded_df.select("conv_id", "position", "turn", "reply_to", "depth", "text"),
        [row for _, expected in threads for row in expected],
    )


@pytest.mark.parametrize("max_gathered", [0, 33])
def test_depth_first_order_handles_forests_too_large_to_collect(frame, max_gathered):
    shapes = [(1, 1), (2, 1), (4, 1), (70, 1), (60, 60), (33, 3)]
    nodes, expected = [], []
    for conv_id, shape in enumerate(shapes):
        group = None if conv_id == 4 else conv_id
        offset = 100 * conv_id
        for _, position, turn, parent, depth, _ in generate_thread(conv_id, *shape)[1]:
            nodes.append(
                (group, offset + turn, None if parent is None else offset + parent)
            )
            expected.append((offset + turn, position, depth))
    forests_df = frame(nodes, "group bigint, node bigint, parent bigint")
    assert_same_rows(depth_first_order(forests_df, max_gathered), expected)


def test_threads_and_formats_edge_case_messages(frame):
    long_text = corpus.generate_text(1, 50_000)
    rows = [
        (None, 0, "user", "Which train?"),
        (None, 1, "user", "And when?"),
        (None, 1, "user", "And when?"),
        (None, None, None, "> which  TRAIN?\r\nThe red one."),
        (1, 0, "user", "> Said later.\n> Which train?\nHello."),
        (1, 1, "user", "Said later."),
        (1, 1, "assistant", None),
        (2, 0, "user", long_text),
        (2, 1, "assistant", quote_text(long_text)),
    ]
    threaded_df = thread_messages(frame(rows, MESSAGES_SCHEMA))
    assert_same_rows(
        threaded_df,
        [
            (None, 0, 0, None, 0, "user", "Which train?", 0, None),
            (None, 1, None, 0, 1, None, "The red one.", 1, 1.0),
            (None, 2, 1, None, 0, "user", "And when?", 0, None),
            (1, 0, 0, None, 0, "user", "Hello.", 1, 0.0),
            (1, 1, 1, None, 0, "assistant", "", 0, None),
            (1, 2, 1, None, 0, "user", "Said later.", 0, None),
            (2, 0, 0, None, 0, "user", long_text, 0, None),
            (2, 1, 1, 0, 1, "assistant", "", 1, 1.0),
        ],
    )
    assert_same_rows(
        format_chats(threaded_df, "%s: %s|", messages_per_part=2).drop("messages"),
        [
            (None, 0, "user: Which train?|user: The red one.|"),
            (None, 1, "user: And when?|"),
            (1, 0, "user: Hello.|"),
            (1, 1, "user: Said later.|"),
            (2, 0, f"user: {long_text}|"),
        ],
    )


def test_parses_quote_levels_code_blocks_and_inline_replies():
    parsed = parse_message(
        "Al wrote:\n> > a\n>>> b\n> c\nYes, 2 > 1.\n> d\n```\n>>> 1 + 1\n```"
    )
    assert parsed["text"] == "Yes, 2 > 1.\n\n```\n>>> 1 + 1\n```"
    assert [level for level, *_ in parsed["passages"] if level] == [1, 1, 2, 3]
    assert parse_message("Al wrote:\nno quote")["text"] == "Al wrote:\nno quote"


def test_empty_input_returns_no_rows(frame):
    assert collect_rows(format_chats(thread_messages(frame([], MESSAGES_SCHEMA)))) == []


def test_conversations_without_quotes_preserve_order_and_text(spark, sample_dir):
    chats_df = queries.formatted_chats(spark, sample_dir).selectExpr(
        "conv_id", "inline(messages)"
    )
    expected = collect_rows(queries.read_table(spark, sample_dir, "conversations"))
    assert_same_rows(chats_df.select("conv_id", "position", "role", "text"), expected)
