"""Convert raw documents to token IDs: filter, deduplicate, mask secrets, mix and encode.

Each stage consumes the output of the previous one. Results are persisted as Parquet in the shared
directory, so losing an executor never causes an earlier stage to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm import jaccard_join, mixing, piece_coding, quality, secret_scan
from turnout.llm.queries import SOURCE_WEIGHTS, read_table
from turnout.llm.tables import store


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.drop_low_quality_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets and adjust ``n_chars`` by the change in text length."""
    n_chars = F.col("n_chars")
    text_length = F.length(F.coalesce("text", F.lit("")))
    masked_df = secret_scan.mask_secrets(
        docs.withColumn("n_chars", n_chars - text_length)
    )
    return masked_df.withColumn("n_chars", n_chars + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each one zero, one or two times."""
    return mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``(doc_id, source, ids, round_trips, n_tokens)``."""
    encoded_df = piece_coding.encode(docs, keep=["doc_id", "source"])
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scans", mask_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
