"""Tag trends by city and day.

All window functions run over daily aggregates, never over raw log lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.common.ranking import top_per_group
from turnout.common.skew import skew_join
from turnout.common.storage import materialize
from turnout.functions.text import distinct_non_empty_tags
from turnout.functions.times import utc_day
from turnout.operators.tags import CITY_DAY, list_traffic


def _explode_interests_with_total(df: DataFrame) -> DataFrame:
    """Explode into one row per distinct non-empty ``tag``, plus a null-tag row for totals."""
    tags = F.array_append(distinct_non_empty_tags("tags"), F.lit(None).cast("string"))
    return df.withColumn("tag", F.explode(tags))


def daily_tag_counts(logs: DataFrame, tag_dictionary: DataFrame) -> DataFrame:
    """Return ``(tag, day, n_lines)`` by UTC day; a null tag totals lines with a known tag list."""
    dated = logs.withColumn("day", utc_day("logged_at"))
    traffic = list_traffic(dated, tag_dictionary, by=["day"]).dropna(subset="day")
    grouped = _explode_interests_with_total(traffic).groupBy("tag", "day")
    return grouped.agg(F.sum("n_lines").alias("n_lines"))


def top_tags_per_city_day(traffic: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` tags by line count per city and date, with their share of its lines."""
    exploded = _explode_interests_with_total(traffic)
    counts = materialize(
        exploded.groupBy(*CITY_DAY, "tag").agg(F.sum("n_lines").alias("n_lines"))
    )
    totals = counts.filter(F.col("tag").isNull()).select(
        *CITY_DAY, F.col("n_lines").alias("total")
    )
    top_tags = top_per_group(
        counts.dropna(subset="tag"), CITY_DAY, [F.desc("n_lines"), "tag"], k
    )
    return skew_join(top_tags, totals, CITY_DAY).select(
        *CITY_DAY,
        "rank",
        "tag",
        "n_lines",
        (F.col("n_lines") / F.col("total")).alias("share"),
    )


def trending_tags(
    daily_counts: DataFrame, factor: int = 3, min_lines: int = 5, days: int = 7
) -> DataFrame:
    """Find the days on which a tag's count is at least ``factor`` times its trailing daily mean.

    The mean covers the previous ``days`` days. The log's first ``days`` days are excluded because
    they lack a full lookback window.
    """
    counts = materialize(daily_counts)
    lookback_window = (
        Window.partitionBy("tag").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    )
    return (
        counts.dropna(subset="tag")
        .withColumn(
            "prior_lines", F.coalesce(F.sum("n_lines").over(lookback_window), F.lit(0))
        )
        .filter(F.col("n_lines") >= min_lines)
        .filter(F.col("n_lines") * days >= F.col("prior_lines") * factor)
        .filter(F.datediff("day", counts.agg(F.min("day")).scalar()) >= days)
    )


def tag_set_turnover(traffic: DataFrame) -> DataFrame:
    """Count tags kept, added and dropped day over day, and first seen, per city and ``day``."""
    dated = traffic.dropna(subset="day")
    daily_tags = (
        _explode_interests_with_total(dated).select("city", "day", "tag").distinct()
    )
    tag_window = Window.partitionBy("city", "tag").orderBy("day")
    has_tag = F.col("tag").isNotNull()
    gap = F.col("gap")
    daily_counts = (
        daily_tags.withColumn("gap", F.datediff("day", F.lag("day").over(tag_window)))
        .groupBy("city", "day")
        .agg(
            F.count("tag").alias("n_tags"),
            F.count_if(has_tag & (gap == 1)).alias("n_kept"),
            F.count_if(has_tag & gap.isNull()).alias("n_first_seen"),
        )
    )
    prev_day_window = (
        Window.partitionBy("city").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    n_prev_tags = F.coalesce(F.sum("n_tags").over(prev_day_window), F.lit(0))
    return daily_counts.select(
        "city",
        "day",
        "n_kept",
        (F.col("n_tags") - F.col("n_kept")).alias("n_added"),
        (n_prev_tags - F.col("n_kept")).alias("n_dropped"),
        "n_first_seen",
    )
