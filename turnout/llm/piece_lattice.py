"""SentencePiece word segmentation using a lattice built with joins.

Each word's substrings, up to the maximum piece length, are joined to the piece table. The matches
form the edges of the word's lattice. They are grouped by word, and the Viterbi algorithm finds the
path with the highest gain.

For a unigram model, a piece's gain is its score and gains are summed. BPE scores are merge
priorities, so summing them would not reproduce BPE's segmentation. Instead, a piece's gain is the
list of merges that build it. Lists are merged in descending priority order and compared
lexicographically. BPE always applies the highest-priority available merge, so its path outranks any
other at the first differing merge, and the same Viterbi pass reproduces BPE exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.common.skew import choose_num_partitions
from turnout.functions.fields import pushdown_barrier
from turnout.llm.columns import let
from turnout.llm.tables import setting, store
from turnout.llm.vocabularies import PieceModel

# Bit layout of a packed merge priority.
_PLACE_BITS = 8
_RANK_BITS = 19
_STEP_BITS = 8
_TRIGGER_SHIFT = _STEP_BITS + _RANK_BITS + _PLACE_BITS

# Bit width of an edge index in a small lattice, and the scale factor for fixed-point scores.
_EDGE_BITS = 7
_FIXED_POINT_SCALE = 1 << 24

MAX_WORD_LENGTH = 1 << _PLACE_BITS

_WORDS_PER_TASK = 16_000
# Above this many groups (128 by default), a task falls back to sort-based aggregation.
_AGG_FALLBACK_THRESHOLD_SETTING = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)


def _merge_priorities(piece: str, ranks: Mapping[str, int]) -> list[int] | None:
    """Return the priorities of the BPE merges that build a piece, or None if it is unreachable.

    A merge is keyed by its rank and position. A merge enabled by a lower-priority merge (its
    trigger) runs right after it, so a priority is the negated ``(trigger, steps since, own key)``.
    """
    starts = list(range(len(piece) + 1))
    merges = []
    trigger = -1
    step = 0
    while len(starts) > 2:
        pairs = ((piece[start:end], start) for start, end in zip(starts, starts[2:]))
        keys = [
            ranks[pair] << _PLACE_BITS | start for pair, start in pairs if pair in ranks
        ]
        if not keys:
            return None
        key = min(keys)
        trigger, step = (key, 0) if key > trigger else (trigger, step + 1)
        merges.append(
            -(trigger << _TRIGGER_SHIFT | step << (_RANK_BITS + _PLACE_BITS) | key)
        )
        del starts[starts.index(key % MAX_WORD_LENGTH) + 1]
    return merges


def _viterbi(
    edges: Column,
    empty_path: Column,
    extend_path: Callable[[Column, Column], Column],
    get_last_edge: Callable[[Column], Column],
) -> Column:
    """Return the piece ids on the best path. ``edges`` must be sorted by end, then start.

    A path is encoded as a single comparable value, where greater is better.
    ``extend_path(path, n)`` appends edge ``n``, and ``get_last_edge`` returns that index. The
    accumulator holds the best path to each position.
    """

    def relax(best: Column, index: Column) -> Column:
        end = edges[index]["end"]
        path = extend_path(best[edges[index]["start"]], index)
        return (
            F.when(F.size(best) == end, F.array_append(best, path))
            .when(path > best[end], F.array_append(F.slice(best, 1, end), path))
            .otherwise(best)
        )

    def backtrack(best: Column) -> Column:
        def prepend_edge(indices: Column, _: Column) -> Column:
            start = edges[indices[0]]["start"]
            extended = F.array_prepend(indices, get_last_edge(best[start]))
            return F.when(start > 0, extended).otherwise(indices)

        last = F.array(get_last_edge(F.element_at(best, -1)))
        return F.transform(
            F.aggregate(best, last, prepend_edge), lambda index: edges[index]["id"]
        )

    edge_indices = F.sequence(F.lit(0), F.size(edges) - 1)
    return F.aggregate(edge_indices, F.array(empty_path), relax, backtrack)


def _viterbi_max_sum(edges: Column, gains: Column, number_bits: int) -> Column:
    """Run Viterbi on integer gains, packing each path's sum above its last edge index.

    The index occupies the lowest ``number_bits`` and is inverted so ties favour a longer last piece.
    """
    index_mask = (1 << number_bits) - 1

    def find_best_ids(gains: Column) -> Column:
        return _viterbi(
            edges,
            F.lit(0).cast("bigint"),
            lambda path, n: path.bitwiseOR(index_mask)
            + F.shiftleft(gains[n], number_bits)
            - n,
            lambda path: (index_mask - path.bitwiseAND(index_mask)).cast("int"),
        )

    return let(gains, find_best_ids)


class _UnigramGains:
    """Gains as fixed-point log-probabilities. Unknown characters score below every piece."""

    def __init__(self, model: PieceModel):
        self.of_piece = {
            piece: round(score * _FIXED_POINT_SCALE)
            for piece, (_, score) in model.pieces.items()
        }
        self.of_unknown = F.lit(min(self.of_piece.values()) - 10 * _FIXED_POINT_SCALE)

    def placed(self, gain: Column, start: Column) -> Column:
        return gain

    def best_ids(self, edges: Column) -> Column:
        return _viterbi_max_sum(edges, edges["gain"], number_bits=2 * _PLACE_BITS)


class _MergeGains:
    """Gains as lists of BPE merge priorities."""

    def __init__(self, model: PieceModel):
        scores = sorted({score for _, score in model.pieces.values()}, reverse=True)
        if len(scores) > 1 << _RANK_BITS:
            raise ValueError(f"a BPE model may have at most {1 << _RANK_BITS} pieces")
        rank_by_score = {score: rank for rank, score in enumerate(scores)}
        ranks = {
            piece: rank_by_score[score] for piece, (_, score) in model.pieces.items()
        }
        priorities = {
            piece: _merge_priorities(piece, ranks)
            for piece in ranks
            if len(piece) <= MAX_WORD_LENGTH
        }
        self.of_piece = {
            piece: merges for piece, merges in priorities.items() if merges is not None
        }
        self.of_unknown = F.array().cast("array<bigint>")

    def placed(self, gain: Column, start: Column) -> Column:
        """Add a piece's start offset to both position fields of each merge priority.

        The array is unrolled because higher-order functions do not support code generation.
        """
        offset = start * ((1 << _TRIGGER_SHIFT) + 1)
        shifted = [F.get(gain, n) - offset for n in range(max(map(len, self.of_piece)))]
        padded = F.when(F.size(gain) <= 2, F.array(*shifted[:2])).otherwise(
            F.array(*shifted)
        )
        return F.slice(padded, 1, F.size(gain))

    def best_ids(self, edges: Column) -> Column:
        """Return the piece ids on the best path.

        Small lattices use one bit per priority, so integer sums order the same way as the lists.
        """

        powers = [1 << n for n in range(63 - _EDGE_BITS)]

        def to_bitmasks(bit_lookup: Column) -> Column:
            def sum_bits(edge: Column) -> Column:
                zero = F.lit(0).cast("bigint")
                return F.aggregate(
                    edge["gain"], zero, lambda acc, merge: acc + bit_lookup[merge]
                )

            return F.transform(edges, sum_bits)

        def run_viterbi(priorities: Column) -> Column:
            bit_lookup = F.map_from_arrays(
                priorities, F.slice(F.lit(powers), 1, F.size(priorities))
            )
            is_small = (F.size(edges) <= 1 << _EDGE_BITS) & (
                F.size(priorities) <= len(powers)
            )
            max_sum_ids = _viterbi_max_sum(
                edges, let(bit_lookup, to_bitmasks), _EDGE_BITS
            )
            return F.when(is_small, max_sum_ids).otherwise(
                self._most_urgent_list(edges)
            )

        return let(
            F.sort_array(F.array_distinct(F.flatten(edges["gain"]))), run_viterbi
        )

    def _most_urgent_list(self, edges: Column) -> Column:
        def make_path(merges: Column, last: Column) -> Column:
            return F.struct(
                F.sort_array(merges, asc=False).alias("merges"), last.alias("last")
            )

        return _viterbi(
            edges,
            make_path(self.of_unknown, F.lit(0)),
            lambda path, n: make_path(F.concat(path["merges"], edges[n]["gain"]), n),
            lambda path: path["last"],
        )


def _build_piece_table(
    spark: SparkSession, model: PieceModel, gains: Mapping
) -> DataFrame:
    """Build the ``(piece, id, gain)`` lookup table. Its size depends only on the model."""
    ids = pa.array((model.pieces[piece][0] for piece in gains), pa.int32())
    table = pa.table({"piece": list(gains), "id": ids, "gain": list(gains.values())})
    return spark.createDataFrame(table)


def _apply_byte_fallback(word: Column, ids: Column, model: PieceModel) -> Column:
    """Replace each negative id (the negated position of an unknown character) with byte ids."""

    def encode_unknown(piece_id: Column) -> Column:
        if not model.byte_ids:
            return F.array(F.lit(model.unknown_id))
        hex_bytes = F.regexp_extract_all(
            F.hex(word.substr(-piece_id, F.lit(1))), F.lit(".."), 0
        )
        byte_ids = F.expr(f"array({', '.join(map(str, model.byte_ids))})")
        return F.transform(
            hex_bytes, lambda byte: byte_ids[F.conv(byte, 16, 10).cast("int")]
        )

    def expand_id(piece_id: Column) -> Column:
        return F.when(piece_id < 0, encode_unknown(piece_id)).otherwise(
            F.array(piece_id)
        )

    return F.when(
        F.array_min(ids) < 0, F.flatten(F.transform(ids, expand_id))
    ).otherwise(ids)


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add piece ``ids`` to distinct rows with a normalised ``word`` of 1 to 256 characters.

    Words are first repartitioned so that each partition's lattices fit in memory. This avoids
    shuffling or spilling the substrings and edges.
    """
    spark, n_words = words.sparkSession, words.count()
    words = words.repartition(
        max(choose_num_partitions(spark, n_words), n_words // _WORDS_PER_TASK + 1),
        "word",
    )
    gains = _MergeGains(model) if model.is_bpe else _UnigramGains(model)
    word = F.col("word")
    start = F.col("start")
    end = F.col("end")
    min_start = F.greatest(end - max(map(len, gains.of_piece)), F.lit(0))
    substrings = (
        words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length(word))))
        .withColumn("start", F.explode(F.sequence(min_start, end - 1)))
        .withColumn("piece", word.substr(start + 1, end - start))
    )
    pieces = F.broadcast(_build_piece_table(spark, model, gains.of_piece))
    edge = F.struct(
        end,
        start,
        F.coalesce("id", -end).alias("id"),
        gains.placed(F.coalesce("gain", gains.of_unknown), start).alias("gain"),
    )
    best_ids = let(F.sort_array(F.collect_list("edge")), gains.best_ids)
    segmented = (
        substrings.join(pieces, "piece", "left")
        .filter(F.col("id").isNotNull() | (end - start == 1))
        .select(*words.columns, pushdown_barrier(edge=edge))
        .groupBy(*words.columns)
        .agg(
            let(best_ids, lambda ids: _apply_byte_fallback(word, ids, model)).alias(
                "ids"
            )
        )
    )
    with setting(spark, _AGG_FALLBACK_THRESHOLD_SETTING, str(2 * _WORDS_PER_TASK)):
        return store(segmented)
