"""Text relevance: BM25 ranking, phrase search and TF-IDF keywords per tag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.common.ranking import top_per_group
from turnout.common.skew import broadcast_if_small, apply_per_group, skew_join
from turnout.common.storage import materialize, materialize_with_size
from turnout.functions.fields import pushdown_barrier
from turnout.functions.text import content_words, extract_terms
from turnout.operators.events import TEXT_COLUMNS, with_search_terms

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def _score_order(tiebreak_col: str) -> list[Column]:
    """Order by descending score, rounded so that floating-point noise cannot break ties."""
    return [F.round("score", 9).desc(), F.col(tiebreak_col)]


def rank_events_for_tag(tags: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` events per tag by BM25 score over name and description."""
    docs = catalog.select(
        "event_id", pushdown_barrier(terms=extract_terms(*TEXT_COLUMNS))
    )
    docs = docs.withColumn("length", F.size("terms"))
    corpus_stats = docs.agg(
        F.struct(F.count("*").alias("n"), F.avg("length").alias("mean"))
    ).scalar()
    tag_terms, tag_bytes = materialize_with_size(with_search_terms(tags))
    query_terms = broadcast_if_small(tag_terms.select("term").distinct(), tag_bytes)
    occurrences = docs.select("event_id", "length", F.explode("terms").alias("term"))
    postings = materialize(
        skew_join(occurrences, query_terms, "term", "left_semi")
        .groupBy("term", "event_id", "length")
        .agg(F.count("*").alias("repeats"))
    )
    doc_counts = postings.groupBy("term").agg(F.count("*").alias("n_events"))

    term_freq = F.col("repeats")
    doc_freq = F.col("n_events")
    idf = F.log(1 + (corpus_stats["n"] - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.col("length") / corpus_stats["mean"]
    )
    score = idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
    scored = skew_join(postings, doc_counts, "term").withColumn("score", score)
    top_events = top_per_group(scored, ["term"], _score_order("event_id"), k)
    return skew_join(tag_terms, top_events, "term").select(
        "tag", "rank", "event_id", "score"
    )


def search_events_by_phrase(tags: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count phrase matches (``n_matches``) per event for multi-term tags such as ``folk-dance``.

    A join on each phrase's leading bigram gives candidate offsets and lengths. Only those n-grams
    are extracted and looked up, so the cost does not grow with the number of phrases that share
    a prefix.
    """
    phrases = tags.select("tag", extract_terms("tag").alias("phrase")).filter(
        F.size("phrase") > 1
    )
    phrases = materialize(phrases)
    prefixes = phrases.select(
        F.get("phrase", 0).alias("first"),
        F.get("phrase", 1).alias("second"),
        F.size("phrase").alias("length"),
    ).distinct()

    text_key = ["event_id", "field"]
    texts = catalog.select(
        "event_id", F.posexplode(F.array(*TEXT_COLUMNS)).alias("field", "text")
    )
    bigrams = (
        texts.select(*text_key, pushdown_barrier(terms=extract_terms("text")))
        .select(*text_key, "terms", F.posexplode("terms").alias("index", "first"))
        .select(
            *text_key,
            "index",
            "first",
            F.get("terms", F.col("index") + 1).alias("second"),
        )
    )
    candidate_spans = (
        skew_join(bigrams, broadcast_if_small(prefixes), ["first", "second"])
        .groupBy(*text_key)
        .agg(F.collect_list(F.struct("index", "length")).alias("starts"))
    )
    ngrams = (
        texts.join(candidate_spans, text_key)
        .select("event_id", "starts", pushdown_barrier(terms=extract_terms("text")))
        .select("event_id", "terms", F.inline("starts"))
        .filter(F.col("index") + F.col("length") <= F.size("terms"))
        .select(
            "event_id",
            F.slice("terms", F.col("index") + 1, F.col("length")).alias("phrase"),
        )
    )
    matches = skew_join(ngrams, phrases, "phrase")
    return matches.groupBy("tag", "event_id").agg(F.count("*").alias("n_matches"))


def words_per_tag(hits: DataFrame) -> DataFrame:
    """Count the content words in each tag's event descriptions as ``(tag, word, n)``."""

    def count_words(df: DataFrame) -> DataFrame:
        words = df.select("tag", F.explode(content_words("description")).alias("word"))
        return words.groupBy("tag", "word").agg(F.count("*").alias("n"))

    return apply_per_group(hits, ["tag"], count_words)


def distinctive_words_per_tag(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return each tag's top ``k`` of :func:`words_per_tag` by TF-IDF, with tags as documents."""
    counts = materialize(counts)
    total_tags = counts.agg(F.count_distinct("tag")).scalar()
    doc_counts = counts.groupBy("word").agg(F.count("*").alias("n_tags"))
    idf = doc_counts.select("word", F.log(total_tags / F.col("n_tags")).alias("rarity"))
    scored = skew_join(counts, idf, "word").withColumn(
        "score", F.col("n") * F.col("rarity")
    )
    top_words = top_per_group(scored, ["tag"], _score_order("word"), k)
    return top_words.select("tag", "rank", "word", "n", "score")
