"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_CHUNK = 256


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark would otherwise re-evaluate it for every element in a higher-order function that uses it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sums or maxima of a non-negative integer array, with a leading zero.

    Appending to an array copies it, so the scan runs in chunks to limit the cost on long arrays.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_next(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

        return F.aggregate(items, F.array(initial).cast("array<int>"), append_next)

    def split_into_chunks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_CHUNK))
        return F.transform(starts, lambda start: F.slice(items, start, _SCAN_CHUNK))

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), combine)
        )
        initial_values = F.slice(scan(totals, F.lit(0)), 1, F.size(chunks))
        scanned = F.zip_with(chunks, initial_values, scan)
        return F.flatten(
            F.transform(scanned, lambda chunk: F.slice(chunk, 1, _SCAN_CHUNK))
        )

    return let(let(values, split_into_chunks), scan_chunks)
