"""Build word embeddings from event descriptions and use them to suggest search words.

Each word is represented by its positive pointwise mutual information (PPMI) with its context words
(Levy and Goldberg, NIPS 2014), reduced to a low-dimensional vector by signed feature hashing. This
needs only aggregations and joins, so no single machine has to hold the vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.common.ranking import top_per_group
from turnout.common.skew import broadcast_if_small, skew_join, repartition_for_fan_out
from turnout.common.storage import materialize, materialize_with_count
from turnout.functions.fields import pushdown_barrier
from turnout.functions.text import STOP_WORDS, is_number, extract_terms
from turnout.operators.events import TEXT_COLUMNS, with_search_terms

DIMENSIONS = 128
# Approximate block size. A task scores a term block against a word block, in batches of terms.
VECTORS_PER_BLOCK = 8192
_TERMS_PER_SLICE = 128
# Similarities are rounded to five decimals.
_QUANTIZATION_SCALE = 100_000


def compute_word_associations(
    catalog: DataFrame, window_size: int = 4, min_count: int = 2
) -> DataFrame:
    """Return PPMI as ``(word, near, strength)`` for words co-occurring within ``window_size``.

    Duplicate descriptions are counted once.
    """
    tokens = F.filter(
        extract_terms("description"),
        lambda term: ~(is_number(term) | term.isin(*STOP_WORDS)),
    )
    right_context = F.slice("words", F.col("index") + 2, window_size)
    counts = materialize(
        repartition_for_fan_out(catalog.select("description").distinct())
        .select(pushdown_barrier(words=tokens))
        .select("words", F.posexplode("words").alias("index", "a"))
        .select("a", F.explode(right_context).alias("b"))
        .filter(F.col("a") != F.col("b"))
        .groupBy(F.least("a", "b").alias("word"), F.greatest("a", "b").alias("near"))
        .agg(F.count("*").cast("double").alias("n"))
    )
    counts = counts.union(counts.select("near", "word", "n"))
    totals = materialize(counts.groupBy("word").agg(F.sum("n").alias("of_word")))
    pairs = skew_join(counts.filter(F.col("n") >= min_count), totals, "word")
    pairs = skew_join(pairs, totals.toDF("near", "of_near"), "near")
    expected = (
        F.col("of_word") * F.col("of_near") / totals.agg(F.sum("of_word")).scalar()
    )
    pmi_scores = pairs.select(
        "word", "near", F.log(F.col("n") / expected).alias("strength")
    )
    return pmi_scores.filter(F.col("strength") > 0)


def build_word_vectors(
    associations: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Hash word associations into L2-normalized vectors and return ``(word, vector)``."""
    sign = F.pmod(F.hash("near"), F.lit(2)) * 2 - 1
    entries = F.map_from_entries(F.collect_list(F.struct("dimension", "value")))
    vector = F.transform(
        F.sequence(F.lit(0), F.lit(dimensions - 1)),
        lambda i: (F.coalesce(F.col("entries")[i], F.lit(0.0)) / F.col("length")).cast(
            "float"
        ),
    )
    dimension = (
        F.pmod(F.xxhash64("near"), F.lit(dimensions)).cast("int").alias("dimension")
    )
    return (
        associations.groupBy("word", dimension)
        .agg(F.sum(sign * F.col("strength")).alias("value"))
        .groupBy("word")
        .agg(
            entries.alias("entries"), F.sqrt(F.sum(F.col("value") ** 2)).alias("length")
        )
        .filter(F.col("length") > 0)
        .select("word", vector.alias("vector"))
    )


def find_nearest_words(
    query_terms: DataFrame,
    vectors: DataFrame,
    k: int,
    block_size: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return each term's exact ``k`` nearest neighbours as ``(term, word, similarity, rank)``.

    Every term block is multiplied by every word block, and each block pair emits only the top
    matches per term. The term itself is excluded, and ties are broken by word in code point order.
    """
    vectors, n_words = materialize_with_count(vectors)
    query_words = query_terms.select(F.col("term").alias("word")).distinct()
    term_vectors, n_terms = materialize_with_count(
        skew_join(vectors, query_words, "word", "left_semi")
    )
    n_blocks = {
        "term_block": n_terms // block_size + 1,
        "word_block": n_words // block_size + 1,
    }

    def assign_block_pairs(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        return df.select(
            "*",
            F.lit(block_col == "term_block").alias("is_term"),
            F.pmod(F.xxhash64("word"), F.lit(n_blocks[block_col]))
            .cast("int")
            .alias(block_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_blocks[other_block_col] - 1))).alias(
                other_block_col
            ),
        )

    def find_top_matches(block_pair: pa.Table) -> pa.Table:
        def extract_vectors(is_term: bool) -> tuple[pa.Array, np.ndarray]:
            rows = block_pair.filter(pc.equal(block_pair["is_term"], is_term)).sort_by(
                "word"
            )
            values = pc.list_flatten(rows["vector"]).to_numpy().astype(np.float64)
            return rows["word"].combine_chunks(), values.reshape(
                -1, len(block_pair["vector"][0])
            )

        (terms, term_matrix), (words, word_matrix) = extract_vectors(
            True
        ), extract_vectors(False)
        # Keep k + 1 matches, since one of them may be the term itself.
        n_matches = min(k + 1, len(words))
        top_indices, top_scores = np.zeros((2, len(terms), n_matches), np.int64)
        for start in range(0, len(terms) if n_matches else 0, _TERMS_PER_SLICE):
            batch = slice(start, start + _TERMS_PER_SLICE)
            scores = np.rint(
                term_matrix[batch] @ word_matrix.T * _QUANTIZATION_SCALE
            ).astype(np.int64)
            sort_keys = np.arange(len(words)) - scores * len(words)
            top_indices[batch] = np.argpartition(sort_keys, n_matches - 1)[
                :, :n_matches
            ]
            top_scores[batch] = np.take_along_axis(scores, top_indices[batch], axis=1)
        return pa.table(
            {
                "term": terms.take(np.arange(len(terms)).repeat(n_matches)),
                "word": words.take(top_indices.ravel()),
                "similarity": top_scores.ravel() / _QUANTIZATION_SCALE,
            }
        )

    block_pairs = assign_block_pairs(
        term_vectors, "term_block", "word_block"
    ).unionByName(assign_block_pairs(vectors, "word_block", "term_block"))
    n_rows = n_terms * n_blocks["word_block"] + n_words * n_blocks["term_block"]
    scored = (
        repartition_for_fan_out(block_pairs, *n_blocks, n_rows=n_rows)
        .groupBy(*n_blocks)
        .applyInArrow(find_top_matches, "term string, word string, similarity double")
        .filter(F.col("term") != F.col("word"))
    )
    return top_per_group(scored, ["term"], [F.desc("similarity"), "word"], k)


def suggest_search_words(tags: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Suggest the ``k`` words with the highest cosine similarity to each tag.

    The whole vocabulary is searched, so synonyms that never co-occur with the tag are found too.

    ``n_new_events`` is the number of events that match the suggested word but not the tag.
    Tags that are too rare in the descriptions have no vector and get no suggestions.
    """
    tag_terms = materialize(with_search_terms(tags))
    neighbours = materialize(
        find_nearest_words(
            tag_terms, build_word_vectors(compute_word_associations(catalog)), k
        )
    )

    mentions = catalog.select(
        "event_id",
        F.explode(F.array_distinct(extract_terms(*TEXT_COLUMNS))).alias("word"),
    )
    relevant_words = neighbours.select(
        F.explode(F.array("term", "word")).alias("word")
    ).distinct()
    mentions = materialize(
        skew_join(mentions, broadcast_if_small(relevant_words), "word")
    )
    event_counts = mentions.groupBy("word").agg(F.count("*").alias("n_events"))
    term_hits = skew_join(
        mentions.toDF("event_id", "term"), neighbours.select("term", "word"), "term"
    )
    overlap_counts = (
        skew_join(term_hits, mentions, ["event_id", "word"], "left_semi")
        .groupBy("term", "word")
        .agg(F.count("*").alias("n_found"))
    )
    suggestions = (
        skew_join(neighbours, event_counts, "word")
        .join(overlap_counts, ["term", "word"], "left")
        .fillna(0)
    )
    n_new = (F.col("n_events") - F.col("n_found")).alias("n_new_events")
    return skew_join(tag_terms, suggestions, "term").select(
        "tag", "rank", "word", "similarity", n_new
    )
