"""Parse fields from text lines delimited by runs of ASCII whitespace.

Leading whitespace produces an empty first field; trailing whitespace is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
OTHER_WHITE_SPACE = " \x0b\f"


def first_field(line: Column) -> Column:
    return F.regexp_extract(line, r"\A\S*", 0)


def second_field(line: Column) -> Column:
    """Return the second field, or an empty string if the line has only one."""
    return F.regexp_extract(line, r"\A\S*+\s++(\S++)", 1)


def last_fields(line: Column, count: int) -> Column:
    """Return the last ``count`` fields (or all, if there are fewer) joined by single tabs.

    Most lines already end in this format and take a fast path that avoids decoding. Only the
    rest are normalized with a regular expression.
    """
    tail = F.substring_index(line, TAB, -count)
    needs_normalization = (
        tail.startswith(TAB) | tail.endswith(TAB) | tail.contains(TAB * 2)
    )
    for character in OTHER_WHITE_SPACE:
        needs_normalization |= tail.contains(character)
    normalized = F.regexp_replace(
        F.rtrim(line, F.lit(TAB + OTHER_WHITE_SPACE)), r"\s+", TAB
    )
    return F.when(
        needs_normalization, F.substring_index(normalized, TAB, -count)
    ).otherwise(tail)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``int`` or ``bigint``; return null if invalid."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def split_tags(field: Column) -> Column:
    """Split a comma-separated list, dropping empty elements only at the end."""
    trimmed = F.rtrim(field, F.lit(","))
    return F.when(trimmed != "", F.split(trimmed, ",")).otherwise(F.array())


def pushdown_barrier(**columns: Column) -> Column:
    """Project the named columns through a generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions, which repeats
    an expensive parse for every reference to its result. It cannot do so through a generator.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
