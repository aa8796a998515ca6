"""Jobs that run each operator on an input table stored as ``<name>.parquet`` in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.common.storage import output_folder
from turnout.llm import (
    jaccard_join,
    licenses,
    mixing,
    piece_coding,
    pivot_search,
    quality,
    quotations,
    secret_scan,
    token_counts,
    warc,
)

CONTEXT_TOKENS = 1024
QUERY_EVERY = 50
SOURCE_WEIGHTS = (3, 1, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences named or quoted in each document."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of similar documents."""
    return jaccard_join.jaccard_join(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag those that exceed the 1,024-token context window."""
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back via the index and return record metadata."""
    archive_dir = output_folder(spark, output_dir)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    payload_bytes = F.length("payload").cast("bigint").alias("payload_bytes")
    return warc.read_records(archive_dir).select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to", "url"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as chat text, in reply order and with quotes removed."""
    threaded = quotations.thread_messages(read_table(spark, data_dir, "conversations"))
    return quotations.format_chats(threaded)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document. The digest covers only pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    pattern_spans = F.filter("spans", lambda span: span["kind"] != secret_scan.ENTROPY)
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in secret_scan.SECRET_PATTERNS
        ),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition, tokeniser fertility and quality filter result."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top five inner product matches of every 50th embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", pivot_search.quantize(F.col("embedding")).alias("vector")
    )
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return pivot_search.search(pivot_search.build_index(vectors), query_vectors, k=5)


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how much of each document to include in a data mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the text round-trips."""
    encoded = piece_coding.encode(read_table(spark, data_dir, "documents"))
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", "round_trips")
