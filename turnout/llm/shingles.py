"""Build shingle sets and find the shingles that each set shares with others.

Shingles are 64-bit hashes. Sets are identified by a content digest, so exact duplicates map to one
set. Shingles that occur in exactly the same sets are interchangeable in any comparison, and are
merged into one *token* weighted by their count. Two near-duplicates thus share one token instead of
hundreds of shingles. Shingles that occur in only one set are dropped.

Shingles are packed into one row per batch and bucket for the shuffle, because a row per shingle
would cost several times its eight-byte payload.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from turnout.common.skew import choose_num_partitions
from turnout.llm.batches import (
    run_slices,
    run_starts,
    split_text_batches,
    to_utf8_bytes,
)
from turnout.llm.columns import sanitize_text
from turnout.llm.tables import split_by_frequency, store

HOT_LIST_BYTES = 32 << 20
SHINGLES_PER_BUCKET = 2_500_000
# With very many buckets, nearly every shingle is shuffled with its own copy of the set ID, tripling
# its size. A large corpus is therefore shuffled in passes, each of which frees its disk space.
SHINGLES_PER_PASS = 500_000_000
_MAX_PASSES = 3

SET_ID = np.dtype([("hash", "<i8"), ("more_hash", "<u4"), ("size", "<i4")])

# ``anchor`` is the minimum hash among the sets that contain the token.
TOKEN = np.dtype(
    [("token", "<i8"), ("anchor", "<i8"), ("n_holders", "<i8"), ("weight", "<i4")]
)

_HOT_SETS_PER_BATCH = 8
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PACKED_BUCKET_SCHEMA = "bucket int, sets binary, lengths binary, items binary"


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    return (values ^ (values >> np.uint64(29))) * _ODD_MULTIPLIER


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted distinct ``width``-word shingle hashes. A shorter text is one shingle."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = max(min(width, len(words)), 1)
    shingles = hashes[: len(words) - width + 1]
    for offset in range(1, width):
        shingles = mix_hash64(shingles) + hashes[offset : offset + len(shingles)]
    shingles = np.sort(shingles.view(np.int64))
    return shingles[run_starts(shingles)]


def _set_id(shingles: np.ndarray) -> bytes:
    return xxh3_128_digest(shingles.tobytes())[:12] + len(shingles).to_bytes(
        4, "little"
    )


def _pack_values(values: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` at ``starts`` and pack each slice into one binary value."""
    offsets = pa.array(np.append(starts, len(values)) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_values(packed: pa.ChunkedArray, value_type: np.dtype) -> np.ndarray:
    single_list = pa.ListArray.from_arrays([0, len(packed)], packed.combine_chunks())
    return np.frombuffer(pc.binary_join(single_list, b"")[0].as_buffer(), value_type)


class Postings(NamedTuple):
    """Shingle or token postings, where ``items[n]`` belongs to ``sets[owners[n]]``."""

    sets: np.ndarray
    owners: np.ndarray
    items: np.ndarray

    @classmethod
    def of_sets(cls, sets: dict[bytes, np.ndarray]) -> Postings:
        ids = np.frombuffer(b"".join(sets), SET_ID)
        owners = np.repeat(np.arange(len(ids), dtype=np.int32), ids["size"])
        return cls(ids, owners, np.concatenate(list(sets.values())))

    @classmethod
    def of_parcels(cls, packed: pa.Table, item_type: np.dtype) -> Postings:
        lengths = _unpack_values(packed["lengths"], np.dtype(np.int32))
        buffers = [
            None,
            pa.py_buffer(_unpack_values(packed["sets"], np.dtype(np.uint8))),
        ]
        runs = pa.Array.from_buffers(pa.binary(SET_ID.itemsize), len(lengths), buffers)
        runs = runs.dictionary_encode()
        ids = np.frombuffer(runs.dictionary.buffers()[1], SET_ID, len(runs.dictionary))
        owners = runs.indices.to_numpy().repeat(lengths)
        return cls(ids, owners, _unpack_values(packed["items"], item_type))

    def parcels(self, buckets: np.ndarray) -> pa.Table:
        """Pack the postings into one row per bucket, assigning ``items[n]`` to ``buckets[n]``."""
        order = buckets.astype(np.min_scalar_type(buckets.max(initial=0))).argsort(
            kind="stable"
        )
        buckets = buckets[order]
        owners = self.owners[order]
        starts = run_starts(buckets)
        runs = run_starts(buckets, owners)
        first_runs = np.searchsorted(runs, starts)
        return pa.table(
            {
                "bucket": buckets[starts].astype(np.int32),
                "sets": _pack_values(self.sets[owners[runs]], first_runs),
                "lengths": _pack_values(
                    np.diff(runs, append=len(owners)).astype(np.int32), first_runs
                ),
                "items": _pack_values(self.items[order], starts),
            }
        )

    def owner_hashes(self) -> np.ndarray:
        return self.sets["hash"][self.owners]

    def take(self, rows: np.ndarray) -> Postings:
        return Postings(self.sets, self.owners[rows], self.items[rows])


def _merge_token_weights(tokens: Postings) -> Postings:
    """Deduplicate each set's tokens, summing their weights, and sort by ascending frequency."""
    tokens = tokens.take(
        np.lexsort((tokens.items["token"], tokens.items["n_holders"], tokens.owners))
    )
    starts = run_starts(tokens.owners, tokens.items["token"])
    merged = tokens.take(starts)
    merged.items["weight"] = np.add.reduceat(tokens.items["weight"], starts)
    return merged


def _shingles_to_tokens(
    shingles: Postings, min_holders: int
) -> tuple[Postings, np.ndarray]:
    """Convert shingles that occur in at least ``min_holders`` sets to tokens of weight 1.

    Return the token postings and the corresponding shingle hashes.
    """
    shingles = shingles.take(shingles.items.argsort())
    n_rows = np.diff(run_starts(shingles.items), append=len(shingles.items))
    shingles = shingles.take(np.repeat(n_rows >= min_holders, n_rows))
    # Deduplicate the postings, since every batch that contains a copy of a set emits it.
    shingles = shingles.take(np.lexsort((shingles.owners, shingles.items)))
    shingles = shingles.take(run_starts(shingles.items, shingles.owners))

    starts = run_starts(shingles.items)
    set_hashes = shingles.owner_hashes()
    tokens = np.ones(len(starts), TOKEN)
    tokens["token"] = np.add.reduceat(set_hashes, starts)
    tokens["anchor"] = np.minimum.reduceat(set_hashes, starts)
    tokens["n_holders"] = np.diff(starts, append=len(set_hashes))
    postings = shingles._replace(items=tokens.repeat(tokens["n_holders"]))
    is_frequent = postings.items["n_holders"] >= min_holders
    return postings.take(is_frequent), shingles.items[is_frequent]


def _summarize_batch(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return each document's set ID and size. The last row also lists the batch's hot shingles."""
    shingles = [shingle_hashes(text, width) for text in to_utf8_bytes(batch["text"])]
    ids = list(map(_set_id, shingles))
    tokens, hot = _shingles_to_tokens(
        Postings.of_sets(dict(zip(ids, shingles))), _HOT_SETS_PER_BATCH
    )
    starts = run_starts(hot)
    columns = [
        hot[starts],
        tokens.items["anchor"][starts],
        tokens.items["n_holders"][starts],
    ]
    hot_stats = pa.StructArray.from_arrays(columns, ["token", "anchor", "n_holders"])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "set_id": pa.array(ids, pa.binary()),
            "n_shingles": pa.array(map(len, shingles), pa.int64()),
            "hot": pa.ListArray.from_arrays(
                [0] * len(batch) + [len(hot_stats)], hot_stats
            ),
        }
    )


class _ShinglePartitioner(NamedTuple):
    """Partition postings by shingle into ``n_buckets`` buckets.

    To avoid skew, each hot shingle becomes its own token, looked up in ``hot_tokens``, and its
    postings are partitioned by set instead.
    """

    n_buckets: int
    width: int
    hot_tokens: Broadcast[np.ndarray]

    def deal_shingles(
        self, pass_index: int, n_passes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Shingle the texts and yield the postings assigned to this pass, packed by bucket."""
        for batch in split_text_batches(batches):
            sets = (
                shingle_hashes(text, self.width)
                for text in to_utf8_bytes(batch["text"])
            )
            postings = Postings.of_sets(
                {_set_id(shingles): shingles for shingles in sets}
            )
            postings = postings.take((postings.items >> 32) % n_passes == pass_index)
            keys = np.where(
                self._places_among_hot(postings) >= 0,
                postings.owner_hashes(),
                postings.items,
            )
            yield from postings.parcels(keys % self.n_buckets).to_batches()

    def shared(self, packed: pa.Table) -> pa.Table:
        """Convert one bucket's packed shingles to packed shared tokens, bucketed by set."""
        postings = Postings.of_parcels(packed, np.dtype(np.int64))
        hot_indices = self._places_among_hot(postings)
        shared, _ = _shingles_to_tokens(postings.take(hot_indices < 0), min_holders=2)
        hot = postings._replace(items=hot_indices).take(hot_indices >= 0)
        hot = hot.take(np.lexsort((hot.items, hot.owners)))
        hot = hot.take(run_starts(hot.owners, hot.items))
        owners = np.concatenate([shared.owners, hot.owners])
        items = np.concatenate([shared.items, self.hot_tokens.value[hot.items]])
        tokens = _merge_token_weights(Postings(postings.sets, owners, items))
        return tokens.parcels(tokens.owner_hashes() % self.n_buckets)

    def _places_among_hot(self, shingles: Postings) -> np.ndarray:
        indices = pc.index_in(shingles.items, pa.array(self.hot_tokens.value["token"]))
        return indices.fill_null(-1).to_numpy()


def _group_by_bucket(packed: DataFrame) -> GroupedData:
    """Group by bucket, partitioning directly by ID because hashing would skew the tasks."""
    return packed.repartitionById(
        choose_num_partitions(packed.sparkSession), "bucket"
    ).groupBy("bucket")


class ShingleSets:
    """The shingle sets of ``(doc_id, text)`` rows. The texts themselves are never shuffled."""

    def __init__(self, docs: DataFrame, width: int):
        def summarize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _summarize_batch(batch, width) for batch in split_text_batches(batches)
            )

        self._width = width
        self._texts = docs.select(
            F.col("doc_id").cast("bigint"),
            F.xxhash64("text").alias("text_hash"),
            sanitize_text().alias("text"),
        )
        self._read = store(
            self._texts.mapInArrow(
                summarize_batches,
                "doc_id bigint, text_hash bigint, set_id binary, n_shingles bigint, "
                "hot array<struct<token: bigint, anchor: bigint, n_holders: bigint>>",
            )
        )

    def documents(self) -> DataFrame:
        """Return ``(doc_id, text_hash, set_id, n_shingles)`` for every input row."""
        return self._read.drop("hot")

    def map_shared(
        self,
        func: Callable[[Iterable[tuple[np.void, np.ndarray]]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to groups of ``(set_id, tokens)`` pairs, with the rarest tokens first."""

        def process_bucket(packed: pa.Table) -> pa.Table:
            sets, owners, tokens = _merge_token_weights(
                Postings.of_parcels(packed, TOKEN)
            )
            return func(
                (sets[owners[rows.start]], tokens[rows]) for rows in run_slices(owners)
            )

        spark = self._texts.sparkSession
        total = self._read.agg(F.sum("n_shingles")).first()[0] or 0
        n_buckets = choose_num_partitions(spark) * (
            total // (choose_num_partitions(spark) * SHINGLES_PER_BUCKET) + 1
        )
        partitioner = _ShinglePartitioner(
            n_buckets, self._width, spark.sparkContext.broadcast(self._hot_tokens())
        )
        n_passes = min(total // SHINGLES_PER_PASS + 1, _MAX_PASSES)

        def build_pass(pass_index: int) -> DataFrame:
            pack_shingles = partial(partitioner.deal_shingles, pass_index, n_passes)
            packed = self._texts.select("text").mapInArrow(
                pack_shingles, _PACKED_BUCKET_SCHEMA
            )
            return _group_by_bucket(packed).applyInArrow(
                lambda bucket: partitioner.shared(bucket), _PACKED_BUCKET_SCHEMA
            )

        stored_passes = (
            store(build_pass(pass_index)) for pass_index in range(1, n_passes)
        )
        return _group_by_bucket(
            reduce(DataFrame.union, stored_passes, build_pass(0))
        ).applyInArrow(process_bucket, schema)

    def _hot_tokens(self) -> np.ndarray:
        """Return the most frequent shingles as tokens. The selection affects skew, not results."""
        counts = store(
            self._read.select(F.inline("hot"))
            .groupBy("token")
            .agg(F.min("anchor").alias("anchor"), F.sum("n_holders").alias("n"))
        )
        most_frequent, _ = split_by_frequency(
            counts, F.lit(TOKEN.itemsize), HOT_LIST_BYTES
        )
        hot_stats = most_frequent.withColumnRenamed("n", "n_holders").toArrow()
        tokens = np.ones(len(hot_stats), TOKEN)
        for name in hot_stats.column_names:
            tokens[name] = hot_stats[name].to_numpy()
        return tokens
