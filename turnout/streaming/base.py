"""Shared utilities for the streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnout.common.skew import fits_broadcast
from turnout.common.storage import (
    Folder,
    empty_table,
    materialize,
    materialize_with_size,
)

# Assumed maximum size of one key's rows in a micro-batch: a third of a full batch after parsing.
HOT_KEY_BYTES = 8 << 30
_MAX_SALTS_PER_CORE = 4


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a function that reads its output so far."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.result()


def start_query(
    stream: DataFrame,
    folder: Folder,
    write_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None,
    output_mode: str = "update",
    has_state: bool = True,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its id to ``write_batch``.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise it
    stops after processing all available data.
    """
    checkpoint = folder / "checkpoint"
    if folder.names() and not checkpoint.exists():
        # Batch ids would restart at 0, so new batches would be skipped as already committed.
        raise FileExistsError(
            f"{folder.path} is not empty but has no checkpoint to resume from"
        )

    def materialize_and_write(batch: DataFrame, batch_id: int) -> None:
        # State is saved only when a batch is fully computed. That must happen exactly once,
        # even if ``write_batch`` reads the batch twice or skips it as already committed.
        materialized = materialize(batch)
        # The union moves the rows to the caller's session, where adaptive execution is enabled.
        write_batch(
            empty_table(folder.spark, batch.schema).union(materialized), batch_id
        )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(materialize_and_write if has_state else write_batch)
        .trigger(**trigger)
        .option("checkpointLocation", checkpoint.path)
        .start()
    )


def join_static_table(
    stream: DataFrame, table: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a stream to a snapshot of a static table.

    Stateful queries run without adaptive execution, so the join strategy is chosen here from the
    table's measured size. A small table is broadcast. Otherwise the join key is salted, with enough
    salts that each task's share of a hot key equals its share of the replicated table.
    """
    table, size_bytes = materialize_with_size(table)
    if fits_broadcast(size_bytes):
        return stream.join(F.broadcast(table), join_key, how)
    cores = table.sparkSession.sparkContext.defaultParallelism
    n_salts = min(
        math.ceil(math.sqrt(HOT_KEY_BYTES * cores / size_bytes)),
        _MAX_SALTS_PER_CORE * cores,
    )
    salted = stream.withColumn("_salt", F.pmod(F.hash(*stream.columns), F.lit(n_salts)))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted.join(replicated.hint("merge"), [join_key, "_salt"], how).drop("_salt")


def deduplicate_stream(
    stream: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit one row per key, only in the first micro-batch containing it. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task, whereas an aggregation
    combines them before the shuffle. A key is new if all its rows share one micro-batch timestamp.
    """
    aggregated = (
        stream.withColumn("_batch_at", F.current_timestamp())
        .groupBy(*key_cols)
        .agg((F.min("_batch_at") == F.max("_batch_at")).alias("_is_new"), *aggregates)
    )
    return aggregated.filter("_is_new").drop("_is_new")
