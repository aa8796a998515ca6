"""Column expressions for words, search terms and tag lists.

*Words* are runs of ASCII letters, digits and ``_``, used for word counts in summaries. *Terms* are
lowercased runs of Unicode letters, numbers and ``_``, used for tag matching.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words excluded from description word counts.
STOP_WORDS = ("a", "and", "for", "to", "the", "you", "in")


def words(text: Column | str) -> Column:
    """Extract all words in order, preserving case. Return null for null input."""
    return F.regexp_extract_all(text, F.lit(r"\w+"), 0)


def is_number(word: Column) -> Column:
    """Check whether a word is all digits. Words that sort after the digits skip the regex."""
    return (word < ":") & word.rlike(r"\A[0-9]+\z")


def content_words(text: Column | str) -> Column:
    """Extract lowercased words, excluding numbers and stop words. Null yields an empty array."""
    exclude_pattern = "|".join(["[0-9]+", *STOP_WORDS])
    pattern = rf"(?i)(?<!\w)(?!(?:{exclude_pattern})(?!\w))\w+"
    joined_words = F.concat_ws(" ", F.regexp_extract_all(text, F.lit(pattern), 0))
    # Lowercase the joined string rather than each element to stay eligible for codegen.
    return F.array_remove(F.split(F.lower(joined_words), " "), "")


def extract_terms(*texts: Column | str) -> Column:
    """Extract all search terms from the given text columns in order, skipping nulls."""
    return F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *texts)), F.lit(r"[\p{L}\p{N}_]+"), 0
    )


def distinct_non_empty_tags(tags: Column | str) -> Column:
    """Return the distinct non-empty tags, which a log line counts towards in traffic metrics."""
    return F.array_remove(F.array_distinct(tags), "")


def printed(value: Column | str) -> Column:
    """Format a value as a string for reports, rendering null as ``"null"``."""
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(column.cast("string"), F.lit("null"))
