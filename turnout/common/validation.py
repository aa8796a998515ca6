"""Policies for handling invalid input rows.

Parsers flag bad rows with a ``reason`` and their raw ``text``. The caller then chooses between
``"error"`` (fail when the row is evaluated), ``"drop"`` and a :class:`Quarantine`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.common.commits import AppendTable
from turnout.common.storage import Folder, materialize

_BAD_ROW_MESSAGE = "%s row %s is bad (%s): %s"


class BadInputError(ValueError):
    """Raised when an invalid row is found in strict mode."""


class Quarantine:
    """Context manager that accumulates bad rows from all inputs read inside its block.

    On exit, the rows are unioned and passed to ``sink``, whose result is exposed as ``bad_rows``.
    In strict mode, :class:`BadInputError` is then raised for the first bad row, if any.

    Parsers may register their input in ``raw_inputs``. Downstream steps that find more bad rows
    can then look up the raw text, so valid rows do not need to carry it.
    """

    def __init__(self, sink: Callable[[DataFrame], DataFrame], strict: bool = False):
        self._store = sink
        self._strict = strict
        self._parts: list[Callable[[], DataFrame]] = []
        self.raw_inputs: dict[str, DataFrame] = {}
        self.bad_rows: DataFrame | None = None

    def __enter__(self) -> Quarantine:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.close()

    def close(self) -> None:
        """Flush pending bad rows and apply the strict check, as on leaving the ``with`` block."""
        builders, self._parts = self._parts, []
        if not builders:
            return
        self.bad_rows = self._store(
            reduce(DataFrame.unionByName, (build() for build in builders))
        )
        if self._strict and (
            first_bad_row := self.bad_rows.orderBy("source", "row_id").first()
        ):
            raise BadInputError(_BAD_ROW_MESSAGE % tuple(first_bad_row))

    def take(
        self, flagged_df: DataFrame, source: str, row_id: str = "line_no"
    ) -> DataFrame:
        """Quarantine the bad rows in ``flagged_df`` and return the valid rows."""
        self.take_later(lambda: flagged_df, source, row_id)
        return _filter_valid_rows(flagged_df)

    def take_later(
        self, validate: Callable[[], DataFrame], source: str, row_id: str = "line_no"
    ) -> None:
        """Quarantine rows flagged by ``validate``, run on close to avoid blocking valid rows."""
        columns = (
            F.lit(source).alias("source"),
            F.col(row_id).alias("row_id"),
            "reason",
            "text",
        )
        self._parts.append(
            lambda: validate().filter(F.col("reason").isNotNull()).select(*columns)
        )


BadRowPolicy = Literal["error", "drop"] | Quarantine


def quarantine_table(output: Folder) -> AppendTable:
    """Return a job's table of bad rows. Each run or micro-batch appends one commit."""
    schema = "source string, row_id bigint, reason string, text string"
    return AppendTable(output / "quarantine", schema)


def flag_bad_rows(df: DataFrame, reason: Column, text: Column | str) -> DataFrame:
    """Add ``reason`` and ``text`` columns. Both are null for valid rows to keep those rows small."""
    raw_text = F.col(text) if isinstance(text, str) else text
    flagged_df = df.withColumn("reason", reason)
    return flagged_df.withColumn("text", F.when(F.col("reason").isNotNull(), raw_text))


def apply_bad_row_policy(
    flagged_df: DataFrame, source: str, on_bad: BadRowPolicy, row_id: str = "line_no"
) -> DataFrame:
    """Return the valid rows in ``flagged_df``, handling bad rows according to ``on_bad``."""
    if isinstance(on_bad, Quarantine):
        return on_bad.take(materialize(flagged_df), source, row_id)
    if on_bad == "drop":
        return _filter_valid_rows(flagged_df)
    if on_bad != "error":
        raise ValueError(f"expected 'error', 'drop' or a Quarantine, not {on_bad!r}")
    # Derive every output column from the check so no downstream filter or projection can skip it.
    row = F.array(F.struct(*flagged_df.drop("reason", "text").columns))
    error_message = F.format_string(
        _BAD_ROW_MESSAGE, F.lit(source), row_id, "reason", "text"
    )
    validated_row = F.when(F.col("reason").isNull(), row).otherwise(
        F.raise_error(error_message)
    )
    return flagged_df.select(F.inline(validated_row))


def _filter_valid_rows(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter(F.col("reason").isNull()).drop("reason", "text")
