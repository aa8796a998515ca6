"""Forecast each tag's daily log line count as a baseline level times a weekday factor.

Weekday factors are shared by all tags, as most tags are too sparse to estimate their own. Factors
and levels are both weighted medians, so historical spikes do not inflate the forecast. The full
history is used, with weights that decay exponentially with age.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.common.storage import materialize

WEEK_DAYS = 7
HALF_LIFE_DAYS = 56


def _estimate_weekday_traffic(totals: dict[int, int], decay: float) -> list[float]:
    """Return the weighted median line count per weekday, given daily totals keyed by age."""

    def compute_median(ages: list[int]) -> float:
        ages = sorted(ages, key=totals.get)
        cum_weights = list(accumulate(decay**age for age in ages))
        upper_half = (
            age
            for age, weight in zip(ages, cum_weights)
            if weight >= cum_weights[-1] / 2
        )
        return float(totals.get(next(upper_half, None), 1))

    weekday_ages = (
        [age for age in totals if age % WEEK_DAYS == day] for day in range(WEEK_DAYS)
    )
    return [compute_median(ages or list(totals)) for ages in weekday_ages]


def _weighted_median(entries: Column, total_weight: float) -> Column:
    """Return the weighted median of ``(share, weight)`` entries.

    Any part of ``total_weight`` that the entries do not cover is assigned to a share of zero.
    """

    def accumulate_weight(acc: Column, entry: Column) -> Column:
        updated = F.struct(
            entry["share"], (acc["weight"] + entry["weight"]).alias("weight")
        )
        return F.when(acc["weight"] > total_weight / 2, acc).otherwise(updated)

    return F.aggregate(
        F.sort_array(entries, asc=False),
        F.struct(F.lit(0.0).alias("share"), F.lit(0.0).alias("weight")),
        accumulate_weight,
        lambda acc: F.when(acc["weight"] > total_weight / 2, acc["share"]).otherwise(
            0.0
        ),
    )


def forecast_tag_demand(
    daily_counts: DataFrame, half_life_days: int = HALF_LIFE_DAYS
) -> DataFrame:
    """Return daily ``actual`` and ``forecast`` line counts per tag for the log's last week.

    ``daily_counts`` is the output of :func:`turnout.operators.trends.daily_tag_counts`. All days
    before the last week are used for training, with weights that halve every ``half_life_days``.
    Only tags seen in the training period are included.
    """
    counts = materialize(daily_counts)
    last_day = F.lit(counts.agg(F.max(F.unix_date("day"))).first()[0]).cast("int")
    counts = counts.withColumn("age", last_day - F.unix_date("day"))
    age = F.col("age")
    decay = 0.5 ** (1 / half_life_days)
    in_history = age >= WEEK_DAYS
    totals = dict(
        counts.filter(F.isnull("tag") & in_history).select("age", "n_lines").collect()
    )
    traffic = F.get(F.lit(_estimate_weekday_traffic(totals, decay)), age % WEEK_DAYS)

    entry = F.struct(
        (F.col("n_lines") / traffic).alias("share"), F.pow(decay, age).alias("weight")
    )
    total_weight = sum(decay**days_ago for days_ago in totals)
    level = _weighted_median(F.collect_list(F.when(in_history, entry)), total_weight)
    actuals = [
        F.sum(F.when(age == n, F.col("n_lines")).otherwise(0)) for n in range(WEEK_DAYS)
    ]
    return (
        counts.dropna(subset="tag")
        .groupBy("tag")
        .agg(
            level.alias("level"),
            F.array(*actuals).alias("actuals"),
            F.max(age).alias("oldest"),
        )
        .filter(F.col("oldest") >= WEEK_DAYS)
        .select("tag", "level", F.posexplode("actuals").alias("age", "actual"))
        .select(
            "tag",
            F.date_from_unix_date(last_day - age).alias("day"),
            "actual",
            (F.col("level") * traffic).alias("forecast"),
        )
    )
