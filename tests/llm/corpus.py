"""Small document tables covering edge cases. All texts are synthetic test data."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "ids key kept label n n_links quota copy reason repeated row score size spans target unwanted "
    "weight word Words"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words ",
    "  it's 12,345.6 o'clock\r\n\r\nisn't it?!  ",
    "naïve ÉCOLE İstanbul Kelvin no break wide　space next\u0085line",
    "emoji 👩‍👩‍👧 𝒳 and 漢字かな交じり文 and \x00 and � and \U0001e4d0\U0001e4d1x",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic synthetic text with punctuation and line breaks."""
    rng = random.Random(f"prose {seed}")
    syllables = (
        "th er on an re he in ed nd ha at en es or nt ea ti st ly ing tion ble".split()
    )
    stop_words = "the of and to a in is that it was for with as by".split()
    words = (
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.sample(syllables, 3))
        )
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(texts: list[str | None]) -> list[tuple]:
    """Build rows from texts, adding edge cases, a long text, duplicate rows and IDs, and nulls."""
    texts = [*texts, *EDGE_CASE_TEXTS, generate_text(-1, 30_000)]
    rows = [(doc_id, text, "en", f"s{doc_id % 3}") for doc_id, text in enumerate(texts)]
    return [
        *rows,
        rows[0],
        (1, generate_text(-2, 40), "en", "s1"),
        (None, generate_text(-3, 40), None, None),
        (None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the conflicting columns, repartitioning to prevent constant folding of the input."""
    return df.repartition(3).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def assert_conflicting_columns_preserved(
    result_df: DataFrame, input_df: DataFrame
) -> list[tuple]:
    """Assert that the conflicting columns are unchanged, and return the rows without them."""
    assert result_df.columns == input_df.columns
    rows = result_df.collect()
    assert all(
        list(row[-len(CONFLICTING_COLUMNS) :]) == CONFLICTING_COLUMNS for row in rows
    )
    return [row[: -len(CONFLICTING_COLUMNS)] for row in rows]


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, table: str, statement: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir) / f"{table}.parquet")).create_view(
            table
        )
        cursor = connection.execute(statement)
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    assert expected
    assert_same_rows(result_df.select(*columns), expected)
