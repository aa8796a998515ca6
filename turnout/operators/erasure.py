"""Apply erasure requests to attendee lists and raw attendee pages.

``requests`` holds the ``id`` of each person to erase. Records are matched by id, never by name,
and records with a null id are retained.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.common.skew import broadcast_if_small, skew_join
from turnout.sources.pages import load_attendee_pages, parse_pages

_SEPARATORS = re.compile(r"[\s,:]*")

# Pickle this module by value so executors can run the UDF without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def remove_records(body: str, positions: set[int]) -> str:
    """Remove the records at ``positions`` from a valid page, keeping all other values verbatim."""
    decoder = json.JSONDecoder(parse_int=str)

    def skip_separators(offset: int) -> int:
        return _SEPARATORS.match(body, offset).end()

    field_name, offset = decoder.raw_decode(body, skip_separators(body.index("{") + 1))
    while field_name != "data":
        _, offset = decoder.raw_decode(body, skip_separators(offset))
        field_name, offset = decoder.raw_decode(body, skip_separators(offset))
    data_start = offset = skip_separators(offset) + 1
    records = []
    while body[record_start := skip_separators(offset)] != "]":
        _, offset = decoder.raw_decode(body, record_start)
        records.append(body[record_start:offset])
    retained = (
        record for position, record in enumerate(records) if position not in positions
    )
    return body[:data_start] + ", ".join(retained) + body[offset:]


def erase_from_lists(attendance: DataFrame, requests: DataFrame) -> DataFrame:
    return skew_join(attendance, requests.dropna(subset="id"), "id", "left_anti")


def erase_from_pages(attendee_pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all pages with the requested records removed. Unparseable pages get a null body.

    Only page bodies that contain a requested id are sent to the Python UDF.
    """

    @F.arrow_udf("string")
    def remove_records_udf(bodies: pa.Array, positions: pa.Array) -> pa.Array:
        pairs = zip(bodies.to_pylist(), positions.to_pylist())
        redacted_bodies = (
            body and remove_records(body, set(indices)) for body, indices in pairs
        )
        return pa.array(redacted_bodies, pa.string())

    matches = skew_join(
        load_attendee_pages(attendee_pages), requests.dropna(subset="id"), "id"
    )
    positions_by_page = matches.groupBy("page_id").agg(
        F.collect_set("pos").alias("positions")
    )
    parsed_pages = parse_pages(attendee_pages.withColumn("raw", F.col("body")))
    validated_pages = parsed_pages.withColumn(
        "body", F.when(F.isnull("reason"), F.col("raw"))
    )
    body_to_redact = F.when(F.col("positions").isNotNull(), F.col("body"))
    return (
        validated_pages.join(broadcast_if_small(positions_by_page), "page_id", "left")
        .withColumn(
            "body", F.coalesce(remove_records_udf(body_to_redact, "positions"), "body")
        )
        .select(*attendee_pages.columns)
    )


def audit_erasure(before: DataFrame, after: DataFrame, events: DataFrame) -> DataFrame:
    """Add counts of ``(event_id, id)`` entries before and after erasure to ``events``."""
    before_counts = before.groupBy("event_id").agg(F.count("*").alias("n_held"))
    after_counts = after.groupBy("event_id").agg(
        F.count("*").alias("n_kept"), F.count_distinct("id").alias("n_people")
    )
    audit = (
        events.join(before_counts, "event_id", "left")
        .join(after_counts, "event_id", "left")
        .fillna(0)
    )
    return audit.withColumn("n_erased", F.col("n_held") - F.col("n_kept"))
