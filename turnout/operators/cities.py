"""Compare cities by the distribution of tags in their log lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.common.skew import skew_join
from turnout.common.storage import materialize
from turnout.operators.tags import explode_interests

CITIES_PER_BLOCK = 512
TAGS_PER_BLOCK = 2048


def build_city_vectors(traffic: DataFrame) -> DataFrame:
    """Return each known city's L2-normalized line counts per tag as ``(city, tag, weight)``."""
    tag_traffic = explode_interests(traffic.dropna(subset="city"))
    counts = materialize(
        tag_traffic.groupBy("city", "tag").agg(F.sum("n_lines").alias("n"))
    )
    norms = counts.groupBy("city").agg(F.sqrt(F.sum(F.col("n") ** 2)).alias("length"))
    weight = (F.col("n") / F.col("length")).alias("weight")
    return skew_join(counts, norms, "city").select("city", "tag", weight)


def city_interest_similarity(
    vectors: DataFrame,
    cities_per_block: int = CITIES_PER_BLOCK,
    tags_per_slab: int = TAGS_PER_BLOCK,
) -> DataFrame:
    """Compute the ``n_shared`` tag count and ``cosine`` similarity for city pairs sharing a tag.

    Uses block matrix multiplication. Each task multiplies two city blocks over one tag block
    (``slab``), which bounds its memory and avoids exploding a common tag into a row per city pair.
    """

    def multiply_blocks(entries: pa.Table) -> pa.Table:
        cities = entries["city"].combine_chunks().dictionary_encode()
        tags = entries["tag"].combine_chunks().dictionary_encode()
        row_idx = cities.indices.to_numpy()
        weights = np.zeros((len(cities.dictionary), len(tags.dictionary)))
        weights[row_idx, tags.indices.to_numpy()] = entries["weight"].to_numpy()
        has_tag = np.sign(weights)
        shared_counts = has_tag @ has_tag.T
        city_block, paired_block = np.zeros((2, len(weights)), dtype=np.int64)
        city_block[row_idx], paired_block[row_idx] = (
            entries["own"].to_numpy(),
            entries["other"].to_numpy(),
        )
        a, b = np.nonzero(
            np.triu(shared_counts, 1) * (paired_block[:, None] == city_block[None, :])
        )
        return pa.table(
            {
                "a": cities.dictionary.take(a),
                "b": cities.dictionary.take(b),
                "shared": shared_counts[a, b].astype(np.int64),
                "product": (weights @ weights.T)[a, b],
            }
        )

    n_cities, n_tags = vectors.agg(
        *map(F.approx_count_distinct, ["city", "tag"])
    ).first()
    n_city_blocks = n_cities // cities_per_block + 1
    n_tag_blocks = n_tags // tags_per_slab + 1
    entries = vectors.select(
        "*",
        F.pmod(F.xxhash64("tag"), F.lit(n_tag_blocks)).alias("slab"),
        F.pmod(F.xxhash64("city"), F.lit(n_city_blocks)).alias("own"),
        F.explode(F.sequence(F.lit(0), F.lit(n_city_blocks - 1))).alias("other"),
    ).withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    return (
        entries.groupBy("slab", "low", "high")
        .applyInArrow(
            multiply_blocks, "a string, b string, shared bigint, product double"
        )
        .groupBy(
            F.least("a", "b").alias("city_a"), F.greatest("a", "b").alias("city_b")
        )
        .agg(F.sum("shared").alias("n_shared"), F.sum("product").alias("cosine"))
    )
