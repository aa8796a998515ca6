"""Parse activity-log lines and look up their tag lists and cities."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.common.skew import broadcast_if_small, skew_join
from turnout.common.storage import materialize_with_size
from turnout.common.validation import (
    BadRowPolicy,
    Quarantine,
    flag_bad_rows,
    apply_bad_row_policy,
)
from turnout.functions import fields
from turnout.functions.times import parse_log_timestamp

# Log line layout. The second field is the timestamp, which starts with the date. Variable-length
# free text follows, so the two id fields are indexed from the end of the line.
DATE_LENGTH = 8
CITY_ID_FROM_END = 15
TAGS_ID_FROM_END = 2

SOURCE = "log_lines"
UNKNOWN_TAG_LIST = "unknown_tag_list"


def parse_log_lines(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Parse ``line`` into ``stamp``, ``city_id`` and ``tags_id``, and flag malformed lines."""
    line, tail = F.col("line"), F.col("_tail")
    tags_field = F.substring_index(
        F.substring_index(tail, fields.TAB, -TAGS_ID_FROM_END), fields.TAB, 1
    )
    parsed = lines.withColumn(
        "_tail", fields.last_fields(line, CITY_ID_FROM_END)
    ).select(
        *lines.columns,
        fields.pushdown_barrier(
            _too_short=F.substring_index(tail, fields.TAB, CITY_ID_FROM_END - 1)
            == tail,
            stamp=fields.second_field(line),
            city_id=fields.parse_integer(F.substring_index(tail, fields.TAB, 1), "int"),
            tags_id=fields.parse_integer(tags_field, "bigint"),
        ),
    )
    reason = (
        F.when(F.col("_too_short"), "too_few_tokens")
        .when(F.col("city_id").isNull() | F.col("tags_id").isNull(), "bad_id")
        .when(F.length("stamp") < DATE_LENGTH, "short_stamp")
    )
    flagged = flag_bad_rows(parsed, reason, line).drop("_too_short")
    return flagged if keep_text else flagged.drop("line")


def parse_timestamps(parsed: DataFrame) -> DataFrame:
    """Replace ``stamp`` with ``date`` (unvalidated string) and ``logged_at`` (null if invalid)."""
    raw_ts = F.col("stamp")
    time_cols = {
        "date": F.substring(raw_ts, 1, DATE_LENGTH),
        "logged_at": parse_log_timestamp(raw_ts),
    }
    return parsed.withColumns(time_cols).drop("stamp")


def load_logs(
    lines: DataFrame, on_malformed: BadRowPolicy = "error", keep_text: bool = False
) -> DataFrame:
    """Return one row per valid line with ``date``, ``logged_at``, ``city_id`` and ``tags_id``.

    Other input columns are preserved. Set ``keep_text`` to also keep the raw ``line``.
    """
    if isinstance(on_malformed, Quarantine):
        on_malformed.raw_inputs[SOURCE] = lines
    return parse_timestamps(
        apply_bad_row_policy(parse_log_lines(lines, keep_text), SOURCE, on_malformed)
    )


def lines_with_unknown_tag_lists(
    lines: DataFrame, logs: DataFrame, tag_dictionary: DataFrame
) -> DataFrame:
    """Parse and flag the raw ``lines`` whose tag list is missing from the dictionary.

    Unknown ids are taken from ``logs``, the parsed form of these lines. The raw lines are rescanned
    only if there are unknown ids, and only the matching lines are fully parsed.
    """
    unknown_ids = (
        logs.select("tags_id").distinct().join(tag_dictionary, "tags_id", "left_anti")
    )
    unknown_ids, size = materialize_with_size(unknown_ids)
    tail = fields.last_fields(F.col("line"), TAGS_ID_FROM_END)
    tags_id = fields.parse_integer(F.substring_index(tail, fields.TAB, 1), "bigint")
    keyed_lines = (lines if size else lines.limit(0)).select(
        "*", fields.pushdown_barrier(tags_id=tags_id)
    )
    bad_lines = skew_join(
        keyed_lines, broadcast_if_small(unknown_ids, size), "tags_id", "left_semi"
    )
    parsed = load_logs(bad_lines.drop("tags_id"), "drop", keep_text=True)
    return flag_bad_rows(parsed, F.lit(UNKNOWN_TAG_LIST), "line")


def quarantine_unknown_tag_lists(
    logs: DataFrame, tag_dictionary: DataFrame, on_missing: BadRowPolicy
) -> BadRowPolicy:
    """Quarantine the lines with an unknown tag list if ``on_missing`` is a :class:`Quarantine`.

    Their raw text is reread if :func:`load_logs` was given the same quarantine. Returns the policy
    that callers should apply to these lines when they join the tag dictionary later.
    """
    if not isinstance(on_missing, Quarantine):
        return on_missing
    if (lines := on_missing.raw_inputs.get(SOURCE)) is not None:
        find_bad_lines = partial(
            lines_with_unknown_tag_lists, lines, logs, tag_dictionary
        )
        on_missing.take_later(find_bad_lines, SOURCE)
    else:
        on_missing.take(
            _flag_unknown_tag_lists(skew_join(logs, tag_dictionary, "tags_id", "left")),
            SOURCE,
        )
    return "drop"


def _flag_unknown_tag_lists(joined: DataFrame) -> DataFrame:
    """Flag rows with null ``tags``, recording the raw line if present, else the fields as JSON."""
    text = (
        "line"
        if "line" in joined.columns
        else F.to_json(F.struct(*joined.drop("tags").columns))
    )
    return flag_bad_rows(joined, F.when(F.col("tags").isNull(), UNKNOWN_TAG_LIST), text)


def join_log_tags(
    logs: DataFrame, tag_dictionary: DataFrame, on_missing: BadRowPolicy = "error"
) -> DataFrame:
    """Add each line's ``tags``, applying ``on_missing`` to lines with an unknown tag list."""
    if quarantine_unknown_tag_lists(logs, tag_dictionary, on_missing) == "drop":
        return skew_join(logs, tag_dictionary, "tags_id")
    joined = skew_join(logs, tag_dictionary, "tags_id", "left")
    return apply_bad_row_policy(_flag_unknown_tag_lists(joined), SOURCE, on_missing)


def join_log_cities(logs: DataFrame, city_dictionary: DataFrame) -> DataFrame:
    """Add each line's ``city``, which is null if the id is unknown."""
    return skew_join(logs, city_dictionary, "city_id", "left")


def enrich_logs(
    logs: DataFrame,
    tag_dictionary: DataFrame,
    city_dictionary: DataFrame,
    on_missing: BadRowPolicy = "error",
) -> DataFrame:
    """Add each line's ``city`` and ``tags``, joining tags last to avoid shuffling the arrays."""
    on_missing = quarantine_unknown_tag_lists(logs, tag_dictionary, on_missing)
    return join_log_tags(
        join_log_cities(logs, city_dictionary), tag_dictionary, on_missing
    )
