"""Cluster event descriptions into topics using k-means on L2-normalized TF-IDF vectors.

Feature hashing keeps the model size independent of the vocabulary size.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.common.ranking import top_per_group
from turnout.common.skew import skew_join, repartition_for_fan_out
from turnout.common.storage import materialize, materialize_with_count
from turnout.functions.fields import pushdown_barrier
from turnout.functions.text import content_words

HASH_BUCKETS = 1 << 15
# Weight of words with zero IDF (those in only one description or in all), to avoid zero vectors.
_MIN_WEIGHT = 0.01


def _with_features(documents: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=HASH_BUCKETS
    )
    term_counts = hashing_tf.transform(documents)
    idf_weights = (
        IDF(inputCol="counts", minDocFreq=2).fit(term_counts).idf + _MIN_WEIGHT
    )
    idf_scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="weights"
    )
    normalizer = Normalizer(inputCol="weights", outputCol="features")
    return normalizer.transform(idf_scaler.transform(term_counts))


def assign_topics(catalog: DataFrame, n_topics: int = 20, seed: int = 0) -> DataFrame:
    """Return ``(event_id, words, topic)`` for each event whose description has a content word."""
    documents = catalog.select(
        "event_id", pushdown_barrier(words=content_words("description"))
    )
    documents, n_documents = materialize_with_count(
        documents.filter(F.size("words") > 0)
    )
    single_topic = documents.withColumn("topic", F.lit(0))
    if not n_documents:
        return single_topic
    features = _with_features(documents)
    # Deduplicate so that a reposted description counts only once in training.
    points = repartition_for_fan_out(
        features.select("features").distinct(), n_rows=n_documents
    )
    points, n_points = materialize_with_count(points)
    if n_points == 1:
        return single_topic
    k = min(n_topics, n_points)
    model = KMeans(k=k, initMode="random", solver="row", maxIter=10, seed=seed).fit(
        points
    )
    return model.transform(features).select(
        "event_id", "words", F.col("prediction").alias("topic")
    )


def top_topic_words(assignments: DataFrame, k: int = 10) -> DataFrame:
    """Return each topic's top ``k`` words, favouring those frequent in it and rare elsewhere."""
    words = assignments.select("topic", F.explode("words").alias("word"))
    counts = materialize(words.groupBy("topic", "word").agg(F.count("*").alias("n")))
    totals = counts.groupBy("word").agg(F.sum("n").alias("total"))
    weight = F.col("n") * (F.col("n") / F.col("total"))
    top_k = top_per_group(
        skew_join(counts, totals, "word"), ["topic"], [weight.desc(), "word"], k
    )
    return top_k.select("topic", "rank", "word", "n")
