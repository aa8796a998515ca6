"""Input DataFrames for jobs, derived lazily from a directory of input tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.common.concurrency import run_concurrently
from turnout.common.storage import Folder, materialize
from turnout.common.validation import BadRowPolicy, Quarantine, quarantine_table
from turnout.operators import dictionaries, events, logs, tags
from turnout.sources import pages
from turnout.sources.tables import read_table


@dataclass
class Inputs:
    """Lazily loaded job inputs. ``on_bad`` is the bad-row policy for the tables actually read."""

    spark: SparkSession
    data_dir: str
    on_bad: BadRowPolicy = "drop"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def keeping(self, *names: str) -> Inputs:
        """Eagerly materialize the named DataFrames to avoid recomputing them on reuse."""
        for name in names:
            setattr(self, name, materialize(getattr(self, name)))
        return self

    @cached_property
    def logs(self) -> DataFrame:
        return logs.load_logs(
            self.table("log_lines").select("line_no", "line"), self.on_bad
        )

    @cached_property
    def tag_dictionary(self) -> DataFrame:
        return dictionaries.load_tag_dictionary(self.table("tag_lines"), self.on_bad)

    @cached_property
    def city_dictionary(self) -> DataFrame:
        return dictionaries.load_city_dictionary(self.table("city_lines"), self.on_bad)

    def log_and_dictionaries(self) -> list[DataFrame]:
        """Load the log and both dictionaries concurrently, as a quarantine makes parsing eager."""
        return run_concurrently(
            self.spark,
            lambda: self.logs,
            lambda: self.tag_dictionary,
            lambda: self.city_dictionary,
        )

    @cached_property
    def enriched(self) -> DataFrame:
        return logs.enrich_logs(*self.log_and_dictionaries(), self.on_bad)

    def traffic(self, *group_cols: Column | str) -> DataFrame:
        return tags.city_traffic(*self.log_and_dictionaries(), group_cols, self.on_bad)

    @cached_property
    def tags(self) -> DataFrame:
        return tags.distinct_tags(self.logs, self.tag_dictionary)

    @cached_property
    def catalog(self) -> DataFrame:
        return events.flatten_catalog(self.table("event_catalog"))

    @cached_property
    def events(self) -> DataFrame:
        return events.normalize_events(self.catalog)

    @cached_property
    def hits(self) -> DataFrame:
        return events.search_events(self.tags, self.events)

    @cached_property
    def hits_with_texts(self) -> DataFrame:
        return events.with_texts(materialize(self.hits), self.events)

    @cached_property
    def attendance(self) -> DataFrame:
        return self.table("attendance")

    @cached_property
    def event_records(self) -> DataFrame:
        return pages.load_event_pages(self.table("search_pages"), self.on_bad)

    @cached_property
    def attendee_records(self) -> DataFrame:
        return pages.load_attendee_pages(self.table("attendee_pages"), self.on_bad)


@contextmanager
def screened_inputs(data_dir: str, output: Folder, strict: bool) -> Iterator[Inputs]:
    """Yield validated inputs. On exit, each bad row is quarantined once under ``output``."""
    with Quarantine(quarantine_table(output).append_missing, strict) as quarantine:
        yield Inputs(output.spark, data_dir, quarantine)


def store_validated(
    transform: Callable[[Inputs], DataFrame],
    name: str,
    data_dir: str,
    output: Folder,
    strict: bool,
) -> DataFrame:
    """Apply ``transform`` to validated inputs, write the result as table ``name`` and return it.

    The table and the quarantine are written concurrently, but the table is published only after
    the quarantine write completes. In strict mode, the table write starts only if no row is bad.
    """
    table = output / name
    with table.published() as staging, screened_inputs(
        data_dir, output, strict
    ) as inputs:
        df = transform(inputs)
        if strict:
            inputs.on_bad.close()
        run_concurrently(
            output.spark, inputs.on_bad.close, lambda: df.write.parquet(staging.path)
        )
    return output.spark.read.schema(df.schema).parquet(table.path)


def with_joined_tags(df: DataFrame, count_type: str = "bigint") -> DataFrame:
    """Replace the ``tags`` array with a comma-separated string and the array size ``n_tags``."""
    idx = df.columns.index("tags")
    cols = F.array_join("tags", ",").alias("tags"), F.size("tags").cast(
        count_type
    ).alias("n_tags")
    return df.select(*df.columns[:idx], *cols, *df.columns[idx + 1 :])
