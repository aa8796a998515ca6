"""Compare logged interest in a tag (demand) with the matching events in the same city.

Joining log lines to events on tag and city would be a many-to-many join. Instead, both sides are
reduced to whole seconds, unioned, and evaluated with a window partitioned by tag, city and week.
The number of seconds in a week bounds the partition size, even for hot keys. Log timestamps have
second precision, so comparing them with the last whole second before an event's start is exact.

When a result is needed per line, the lines enter the window unaggregated, which avoids joining
the results back. To keep partitions bounded, skewed ones are salted: their lines are split across
salt buckets (the ``lane`` column) and their events are replicated to every bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from turnout.common.ranking import top_per_group
from turnout.common.skew import broadcast_if_small, skew_join
from turnout.common.storage import materialize
from turnout.functions.places import city_key
from turnout.functions.times import SECONDS_PER_DAY, last_second_before, utc_day
from turnout.operators.events import search_events
from turnout.operators.tags import explode_interests

TAG_CITY_KEY = ["tag", "city"]
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
LINES_PER_LANE = 100_000


def scheduled_hits(tags: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the hits whose event has a city and a ``start_time``, with the city normalized."""
    hits = search_events(tags, catalog.dropna(subset=["city", "start_time"]))
    return hits.withColumn("city", city_key("city")).fillna({"attending_count": 0})


def _normalize_city_and_time(enriched_logs: DataFrame) -> DataFrame:
    valid_logs = enriched_logs.dropna(subset=["city", "logged_at"])
    return valid_logs.withColumns(
        {"city": city_key("city"), "second": F.unix_seconds("logged_at")}
    )


def _explode_tag_demand(enriched_logs: DataFrame) -> DataFrame:
    """Explode each line that has a city and a timestamp into one row per distinct non-empty tag."""
    return explode_interests(_normalize_city_and_time(enriched_logs))


def _previous_week_end(second: Column) -> Column:
    return second - F.pmod(second, F.lit(SECONDS_PER_WEEK)) - 1


def _week_key() -> Column:
    return _previous_week_end(F.col("second"))


def _weekly_window(*lane: str) -> WindowSpec:
    return Window.partitionBy(*TAG_CITY_KEY, _week_key(), *lane)


def _count_lines_per_second(demand: DataFrame) -> DataFrame:
    return demand.groupBy(*TAG_CITY_KEY, "second").agg(F.count("*").alias("n_lines"))


def _build_event_markers(hits: DataFrame) -> DataFrame:
    """Build marker rows holding the earliest ``event`` per tag, city and second.

    Each event emits a marker just before its start and another at the end of the previous week,
    so that it is also visible from that week's window partition.
    """
    cutoff = last_second_before("start_time")
    return (
        hits.withColumn(
            "second", F.explode(F.array(cutoff, _previous_week_end(cutoff)))
        )
        .groupBy(*TAG_CITY_KEY, "second")
        .agg(F.min(F.struct("start_time", "event_id")).alias("event"))
    )


def _upcoming_events(
    demand: DataFrame, announcements: DataFrame, *lane: str
) -> DataFrame:
    """Union demand with event markers and set each row's ``event`` to the next within a week."""
    is_within_week = (
        last_second_before("event.start_time") < F.col("second") + SECONDS_PER_WEEK
    )
    return (
        demand.unionByName(announcements, allowMissingColumns=True)
        .withColumn(
            "event",
            F.min("event").over(_weekly_window(*lane).orderBy(F.desc("second"))),
        )
        .withColumn("event", F.when(is_within_week, F.col("event")))
    )


def _find_skewed_partitions(lines: DataFrame) -> DataFrame:
    """Return the salt bucket count ``n_lanes`` for each tag, city and ``week`` that needs salting.

    A tag cannot have more lines than its city, so tags are counted only for the cities and weeks
    that exceed ``LINES_PER_LANE``.
    """
    weekly_lines = _normalize_city_and_time(lines).withColumn("second", _week_key())
    hot_keys = (
        weekly_lines.groupBy("city", "second")
        .count()
        .filter(F.col("count") > LINES_PER_LANE)
    )
    hot_lines = skew_join(
        weekly_lines, broadcast_if_small(hot_keys), ["city", "second"], "left_semi"
    )
    n_buckets = F.ceil(F.col("n_lines") / LINES_PER_LANE)
    return (
        _count_lines_per_second(explode_interests(hot_lines))
        .filter(n_buckets > 1)
        .select(
            *TAG_CITY_KEY, F.col("second").alias("week"), n_buckets.alias("n_lanes")
        )
    )


def _with_salt(df: DataFrame, skewed_keys: DataFrame, lane: Column) -> DataFrame:
    """Add the salt column ``lane``, an expression over the ``n_lanes`` of each row's partition."""
    joined = skew_join(
        df.withColumn("week", _week_key()), skewed_keys, [*TAG_CITY_KEY, "week"], "left"
    )
    return joined.fillna({"n_lanes": 1}).select(*df.columns, lane.alias("lane"))


def next_event_for_log_line(enriched_logs: DataFrame, hits: DataFrame) -> DataFrame:
    """For each line, find the next event in its city within a week that matches one of its tags."""
    lines = materialize(enriched_logs.select("line_no", "city", "logged_at", "tags"))
    skewed_keys = broadcast_if_small(_find_skewed_partitions(lines))
    hash_salt = F.pmod(F.xxhash64("line_no"), F.col("n_lanes"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
    demand = _with_salt(
        _explode_tag_demand(lines).select("line_no", *TAG_CITY_KEY, "second"),
        skewed_keys,
        hash_salt,
    )
    event_markers = _with_salt(_build_event_markers(hits), skewed_keys, all_salts)
    next_events = (
        _upcoming_events(demand, event_markers, "lane")
        .dropna(subset=["line_no", "event"])
        # A line's tags are in different tasks, so partial aggregation would only add a wasted sort.
        .repartition("line_no")
        .groupBy("line_no")
        .agg(F.min(F.struct("event.start_time", "event.event_id", "tag")).alias("next"))
    )
    return lines.join(next_events, "line_no", "left").select(
        "line_no", "next.event_id", "next.tag", "next.start_time"
    )


def unmet_tag_demand(
    enriched_logs: DataFrame, hits: DataFrame, k: int = 10
) -> DataFrame:
    """Return each city's top ``k`` tags by lines with no matching event in the following week."""
    n_unserved = F.sum(F.when(F.col("event").isNull(), F.col("n_lines")))
    totals = (
        _upcoming_events(
            _count_lines_per_second(_explode_tag_demand(enriched_logs)),
            _build_event_markers(hits),
        )
        .dropna(subset="n_lines")
        .groupBy(*TAG_CITY_KEY)
        .agg(F.sum("n_lines").alias("n_lines"), n_unserved.alias("n_unserved"))
        .dropna(subset="n_unserved")
    )
    top_tags = top_per_group(totals, ["city"], [F.desc("n_unserved"), "tag"], k)
    return top_tags.select("city", "rank", "tag", "n_lines", "n_unserved")


def _running_count_lookups(cutoff: Column, span: int) -> Column:
    """Build signed running-count lookups that sum to the count for ``span`` seconds to ``cutoff``.

    The running count resets in each weekly partition, so a span that starts in the previous week
    also needs that week's final count.
    """
    start = cutoff - span
    boundary = _previous_week_end(cutoff)
    signed_points = [
        (cutoff, F.lit(1)),
        (start, F.lit(-1)),
        (boundary, (start <= boundary).cast("int")),
    ]
    lookups = (
        F.struct(second.alias("second"), sign.alias("sign"), F.lit(span).alias("span"))
        for second, sign in signed_points
    )
    return F.array(*lookups)


def pre_event_interest(enriched_logs: DataFrame, hits: DataFrame) -> DataFrame:
    """For each hit, count the lines with its tag and city in the week and day before it starts."""
    spans = {"lines_week": SECONDS_PER_WEEK, "lines_day": SECONDS_PER_DAY}
    join_keys = [*TAG_CITY_KEY, "due"]
    hits = materialize(hits.withColumn("due", last_second_before("start_time")))
    lookup_array = F.concat(
        *(_running_count_lookups(F.col("due"), span) for span in spans.values())
    )
    lookups = (
        hits.select(*join_keys).distinct().select(*join_keys, F.inline(lookup_array))
    )

    running_count = F.coalesce(
        F.sum("n_lines").over(_weekly_window().orderBy("second")), F.lit(0)
    )
    agg_exprs = [
        F.sum(F.when(F.col("span") == span, F.col("term"))).alias(name)
        for name, span in spans.items()
    ]
    counts = (
        _count_lines_per_second(_explode_tag_demand(enriched_logs))
        .unionByName(lookups.filter(F.col("sign") != 0), allowMissingColumns=True)
        .withColumn("term", F.col("sign") * running_count)
        .dropna(subset="due")
        .groupBy(*join_keys)
        .agg(*agg_exprs)
    )
    return skew_join(hits, counts, join_keys).select(
        "tag", "event_id", "attending_count", *spans
    )


def tag_demand_vs_events(enriched_logs: DataFrame, hits: DataFrame) -> DataFrame:
    """Aggregate log line counts, event counts and attendance by tag, city and UTC day."""
    demand = (
        _explode_tag_demand(enriched_logs)
        .groupBy(*TAG_CITY_KEY, utc_day("logged_at").alias("day"))
        .agg(F.count("*").alias("n_lines"))
    )
    supply = (
        hits.filter(F.col("city") != "")
        .groupBy(*TAG_CITY_KEY, utc_day("start_time").alias("day"))
        .agg(F.count("*").alias("n_events"), F.sum("attending_count").alias("attends"))
    )
    return demand.join(supply, [*TAG_CITY_KEY, "day"], "full").fillna(0)
