"""Maintenance of stored data: backfills after dictionary changes, and erasure requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.common.commits import KeyedTable
from turnout.common.skew import broadcast_if_small, skew_join
from turnout.common.storage import Folder, materialize, materialize_with_size
from turnout.common.validation import Quarantine
from turnout.operators import erasure, logs
from turnout.sources.pages import load_attendee_pages


class EnrichedLog:
    """Keyed tables for the enriched log and its quarantine; lookup ids are kept for backfills."""

    def __init__(self, folder: Folder):
        self.lines = KeyedTable(
            folder / "current_enriched_logs",
            "line_no bigint, date string, logged_at timestamp, city_id int, tags_id bigint, "
            "city string, tags array<string>",
            ["line_no"],
        )
        self.quarantine = KeyedTable(
            folder / "current_quarantine",
            "row_id bigint, reason string, text string",
            ["row_id"],
        )

    def load(
        self, lines: DataFrame, tag_dictionary: DataFrame, city_dictionary: DataFrame
    ) -> None:
        """Enrich or quarantine raw ``(line_no, line)`` rows and write them, if not yet loaded."""

        def write_quarantine(bad_lines: DataFrame) -> DataFrame:
            self.quarantine.replace(bad_lines, commit=0)
            return bad_lines

        if self.lines.is_new():
            with Quarantine(write_quarantine) as quarantine:
                parsed = logs.load_logs(lines.select("line_no", "line"), quarantine)
                enriched = logs.enrich_logs(
                    parsed, tag_dictionary, city_dictionary, quarantine
                )
            self.lines.replace(enriched)

    def backfill(
        self, tag_dictionary: DataFrame, city_dictionary: DataFrame
    ) -> DataFrame:
        """Apply new or redefined dictionary ids and return all lines with a ``change`` status.

        Only changed lines are upserted. Replayed lines are removed from quarantine only after they
        are written, so an interrupted backfill loses no data and is safe to rerun.
        """
        lookups = materialize(tag_dictionary), materialize(city_dictionary)
        quarantined = self.quarantine.read().filter(
            F.col("reason") == logs.UNKNOWN_TAG_LIST
        )
        replayed = logs.load_logs(
            quarantined.select("row_id", "text").toDF("line_no", "line")
        )
        replayed = replayed.withColumn("change", F.lit("replayed"))
        corrected = self._outdated(*lookups).join(replayed, "line_no", "left_anti")
        candidates = replayed.unionByName(
            corrected.withColumn("change", F.lit("corrected"))
        )
        changed, size_bytes = materialize_with_size(
            logs.enrich_logs(candidates, *lookups, "drop")
        )

        self.lines.replace(changed)
        resolved_ids = changed.filter(F.col("change") == "replayed").select(
            F.col("line_no").alias("row_id")
        )
        self.quarantine.replace(quarantined.limit(0), remove=resolved_ids)
        statuses = broadcast_if_small(changed.select("line_no", "change"), size_bytes)
        return (
            self.lines.read()
            .join(statuses, "line_no", "left")
            .fillna({"change": "unchanged"})
        )

    def _outdated(
        self, tag_dictionary: DataFrame, city_dictionary: DataFrame
    ) -> DataFrame:
        """Return stored lines with a stale ``city`` or ``tags`` value, dropping both columns.

        Each distinct id is compared with its dictionary once, which avoids shuffling the lines.
        """
        lines = flagged = self.lines.read()
        for dictionary in (tag_dictionary, city_dictionary):
            _, value_col = lookup_cols = dictionary.columns
            current = dictionary.withColumnRenamed(value_col, "now")
            stale = lines.select(*lookup_cols).distinct().join(current, lookup_cols[0])
            stale = stale.filter(~F.col(value_col).eqNullSafe(F.col("now")))
            stale = stale.select(*lookup_cols, F.lit(True).alias(f"stale_{value_col}"))
            flagged = skew_join(flagged, broadcast_if_small(stale), lookup_cols, "left")
        return flagged.filter("stale_tags OR stale_city").select(
            *lines.drop("city", "tags").columns
        )


def erase_and_store(
    requests: DataFrame,
    attendance: DataFrame,
    attendee_pages: DataFrame,
    output: Folder,
) -> DataFrame:
    """Write both tables with the ``id``s in ``requests`` erased, and return a per-event audit.

    Erasure happens before the write, so no committed or staged data in ``output`` ever contains
    those ids. A rerun reuses completed tables and validates them like new ones. The outputs have
    the same schemas as the inputs: for later requests, pass them back in with a new ``output``.
    """
    requests = broadcast_if_small(requests.select("id").dropna().distinct())
    redacted_attendance = (output / "attendance.parquet").table_once(
        lambda: erasure.erase_from_lists(attendance, requests)
    )
    redacted_pages = (output / "attendee_pages.parquet").table_once(
        lambda: erasure.erase_from_pages(attendee_pages, requests)
    )
    records = materialize(load_attendee_pages(redacted_pages).select("event_id", "id"))
    stored_ids = redacted_attendance.select("id").union(records.select("id"))
    if not skew_join(stored_ids, requests, "id", "left_semi").isEmpty():
        raise FileExistsError(
            f"the tables in {output.path} name people who are to be erased"
        )

    def count_bodies(pages: DataFrame, sign: int) -> DataFrame:
        return pages.groupBy("event_id").agg((sign * F.count("body")).alias("n"))

    blanked_counts = count_bodies(attendee_pages, 1).union(
        count_bodies(redacted_pages, -1)
    )
    blanked_counts = blanked_counts.groupBy("event_id").agg(
        F.sum("n").alias("n_blanked")
    )
    zero_counts = attendance.select(
        "event_id", F.lit(0).cast("bigint").alias("n_blanked")
    ).distinct()
    audits = {
        "attendance": erasure.audit_erasure(
            attendance, redacted_attendance, zero_counts
        ),
        "attendee_pages": erasure.audit_erasure(
            load_attendee_pages(attendee_pages), records, blanked_counts
        ),
    }
    columns = ["event_id", "n_erased", "n_kept", "n_people", "n_blanked"]
    return reduce(
        DataFrame.union,
        (
            df.select(F.lit(source).alias("source"), *columns)
            for source, df in audits.items()
        ),
    )
