"""Parse the tag and city dictionaries: a header, then ``<id> <value> [ignored ...]`` text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.common.validation import BadRowPolicy, flag_bad_rows, apply_bad_row_policy
from turnout.functions import fields


def is_header(lines: DataFrame) -> Column:
    """Check whether a line equals the first line. Concatenated files contain repeated headers."""
    return F.col("line") == lines.orderBy("line_no").select("line").limit(1).scalar()


def drop_header(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_header(lines))


def parse_definitions(
    lines: DataFrame, id_type: str, source: str, on_malformed: BadRowPolicy
) -> DataFrame:
    """Parse each valid dictionary line into ``(line_no, id, value)``, without deduplicating ids."""
    line = F.col("line")
    parsed = drop_header(lines).select(
        "line_no",
        "line",
        fields.pushdown_barrier(
            id=fields.parse_integer(fields.first_field(line), id_type),
            value=fields.second_field(line),
        ),
    )
    reason = F.when(F.col("value") == "", "too_few_tokens").when(
        F.col("id").isNull(), "bad_id"
    )
    return apply_bad_row_policy(
        flag_bad_rows(parsed, reason, line).drop("line"), source, on_malformed
    )


def parse_tag_definitions(
    lines: DataFrame, on_malformed: BadRowPolicy = "error"
) -> DataFrame:
    return parse_definitions(lines, "bigint", "tag_lines", on_malformed)


def parse_city_definitions(
    lines: DataFrame, on_malformed: BadRowPolicy = "error"
) -> DataFrame:
    return parse_definitions(lines, "int", "city_lines", on_malformed)


def last_value_per_key(
    df: DataFrame,
    key_col: str = "id",
    value_col: str = "value",
    order_col: str = "line_no",
) -> DataFrame:
    """Deduplicate by key, keeping the value with the highest ``order_col``."""
    return df.groupBy(key_col).agg(F.max_by(value_col, order_col).alias(value_col))


def load_tag_dictionary(
    lines: DataFrame, on_malformed: BadRowPolicy = "error"
) -> DataFrame:
    """Load each id's last tag list as ``(tags_id, tags)``, keeping order, duplicates and case."""
    return last_value_per_key(parse_tag_definitions(lines, on_malformed)).select(
        F.col("id").alias("tags_id"), fields.split_tags(F.col("value")).alias("tags")
    )


def load_city_dictionary(
    lines: DataFrame, on_malformed: BadRowPolicy = "error"
) -> DataFrame:
    """Load each id's last name as ``(city_id, city)``. A name is one field, so a space ends it."""
    return last_value_per_key(parse_city_definitions(lines, on_malformed)).toDF(
        "city_id", "city"
    )
