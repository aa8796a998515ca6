"""Parquet tables versioned by numbered commits.

Each commit is a directory that is published atomically, so a failed write leaves the table
unchanged. Existing commit numbers are skipped, which makes replayed writes idempotent.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.common.skew import broadcast_if_small, choose_num_partitions, skew_join
from turnout.common.storage import (
    Folder,
    empty_table,
    materialize,
    materialize_with_size,
)


def _list_partition_values(
    folder: Folder, partition_col: str, before: int | None = None
) -> list[int]:
    """Return the integer values of the ``partition_col=value`` directories in ascending order."""
    entries = (name.partition("=") for name in folder.names())
    values = (int(value) for prefix, _, value in entries if prefix == partition_col)
    return sorted(value for value in values if before is None or value < before)


class AppendTable:
    """An append-only table, partitioned by ``commit`` and readable with ``spark.read.parquet``."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self._empty = empty_table(folder.spark, StructType.fromDDL(schema))

    def commits(self, before: int | None = None) -> list[int]:
        """Return the commit numbers in ascending order."""
        return _list_partition_values(self.folder, "commit", before)

    def next_commit(self) -> int:
        return max(self.commits(), default=-1) + 1

    def append(self, df: DataFrame, commit: int | None = None) -> DataFrame:
        """Append ``df`` as ``commit`` (the next one by default) and return that commit's rows."""
        commit = self.next_commit() if commit is None else commit
        target = self.folder / f"commit={commit}"
        if not target.exists():
            target.write_table(df.to(self._empty.schema))
        return self.read_commit(commit)

    def append_missing(self, df: DataFrame) -> DataFrame:
        """Append the rows that are not already in the table and return all input rows."""
        if not self.commits():
            return self.append(df)
        df = materialize(df.to(self._empty.schema))
        self.append(df.exceptAll(self.read()))
        return df

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, optionally limited to commits earlier than ``before``."""
        return self.read_commits(self.commits(before)).drop("commit")

    def read_commit(self, commit: int) -> DataFrame:
        return self.read_commits([commit]).drop("commit")

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read only the rows of the latest commit."""
        return self.read_commits(self.commits(before)[-1:]).drop("commit")

    def read_commits(self, commits: Sequence[int]) -> DataFrame:
        """Read the given commits, including the ``commit`` column."""
        empty_df = self._empty.withColumn("commit", F.lit(None).cast("bigint"))
        if not commits:
            return empty_df
        reader = self.folder.spark.read.schema(empty_df.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(
            *((self.folder / f"commit={commit}").path for commit in commits)
        )


class KeyedTable:
    """A partitioned merge-on-read table in which a commit replaces all rows for its keys.

    ``part`` is an integer partition expression derived from the key, such as its day. It defaults
    to a hash bucket, with the bucket count fixed to the session's number of shuffle partitions
    when the table is first written.

    Commits write only changes, and reads prune unneeded partitions. Every ``snapshot_every``
    commits, the modified partitions are compacted into snapshots.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str],
        part: Column | None = None,
        snapshot_every: int = 20,
    ):
        self.key = list(key)
        self._folder = folder
        self._snapshot_every = snapshot_every
        if part is None:
            (n_buckets,) = _list_partition_values(folder, "buckets") or [
                choose_num_partitions(folder.spark)
            ]
            self._folder = folder / f"buckets={n_buckets}"
            part = F.pmod(F.xxhash64(*key), F.lit(n_buckets))
        self._part = part.cast("bigint")
        self._columns = StructType.fromDDL(schema).fieldNames()
        self._schema = StructType.fromDDL(f"{schema}, removed boolean, commit bigint")

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._commits("snapshots")

    def next_commit(self) -> int:
        return (
            max(self._commits("snapshots") + self._commits("changes"), default=-1) + 1
        )

    def replace(
        self, df: DataFrame, commit: int | None = None, remove: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in ``df`` and delete keys found only in ``remove``."""
        next_commit = self.next_commit()
        commit = next_commit if commit is None else commit
        if commit < next_commit:
            return
        changes = df.select(*self._columns, F.lit(False).alias("removed"))
        if self.is_new():
            self._write("snapshots", commit, changes)
            return
        if remove is not None:
            tombstones = remove.select(*self.key, F.lit(True).alias("removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write("changes", commit, changes)
        pending_commits = self._pending(None)
        if len(pending_commits) >= self._snapshot_every:
            self._fold(pending_commits)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        parts: Callable[[int], bool] = lambda part: True,
    ) -> DataFrame:
        """Read the current state of the table, or its state prior to commit ``before``.

        ``parts`` is a partition filter. ``matching`` holds distinct keys and limits the read to
        their partitions and rows. If it has a broadcast hint, the non-matching rows in those
        partitions are scanned but never shuffled.
        """
        if not self._commits("snapshots", before):
            return self._rows([]).select(*self._columns)
        key_parts = None if matching is None else self.parts_of(matching)

        def read_filtered(folders: list[tuple[int, Folder]]) -> DataFrame:
            folders = [
                entry for entry in folders if key_parts is None or entry[0] in key_parts
            ]
            df = self._rows([folder for part, folder in folders if parts(part)])
            return (
                df
                if matching is None
                else skew_join(df, matching, self.key, "left_semi")
            )

        latest_snapshots = dict(
            self._folders("snapshots", self._commits("snapshots", before))
        )
        df = read_filtered(list(latest_snapshots.items()))
        if pending_commits := self._pending(before):
            changes = read_filtered(self._folders("changes", pending_commits))
            latest_commits = changes.groupBy(*self.key).agg(
                F.max("commit").alias("commit")
            )
            if len(pending_commits) > 1:
                changes = skew_join(
                    changes, latest_commits, [*self.key, "commit"], "left_semi"
                )
            df = skew_join(
                df, latest_commits.drop("commit"), self.key, "left_anti"
            ).union(changes)
        return df.filter(~F.col("removed")).select(*self._columns)

    def parts_of(self, keys: DataFrame) -> set[int]:
        """Return the partition values for the given keys."""
        typed_keys = keys.to(StructType([self._schema[name] for name in self.key]))
        return {part for (part,) in typed_keys.select(self._part).distinct().collect()}

    def keys_changed(self, since: int) -> DataFrame:
        """Return the distinct keys changed in or after commit ``since``, excluding the initial load."""
        commits = [commit for commit in self._commits("changes") if commit >= since]
        changes = self._rows(
            [folder for _, folder in self._folders("changes", commits)]
        )
        return changes.select(*self.key).distinct()

    def _fold(self, pending_commits: list[int]) -> None:
        folders = self._folders("changes", pending_commits)
        changed_parts = {part for part, _ in folders}
        current_df = self.read(parts=changed_parts.__contains__).withColumn(
            "removed", F.lit(False)
        )
        # Keep tombstones so that a now-empty partition still supersedes its previous snapshot.
        tombstones = (
            self._rows([folder for _, folder in folders])
            .filter("removed")
            .drop("commit")
        )
        self._write("snapshots", pending_commits[-1], current_df.union(tombstones))

    def _write(self, layer: str, commit: int, df: DataFrame) -> None:
        df = df.withColumn("commit", F.lit(commit)).to(self._schema)
        partitioned_df = df.withColumn("part", self._part).hint("rebalance", "part")
        (self._folder / layer / f"commit={commit}").write_table(partitioned_df, "part")

    def _commits(self, layer: str, before: int | None = None) -> list[int]:
        return _list_partition_values(self._folder / layer, "commit", before)

    def _pending(self, before: int | None) -> list[int]:
        """Return the commits made since the latest snapshot."""
        snapshot_commit = self._commits("snapshots", before)[-1]
        return [
            commit
            for commit in self._commits("changes", before)
            if commit > snapshot_commit
        ]

    def _folders(self, layer: str, commits: list[int]) -> list[tuple[int, Folder]]:
        """Return the (partition, folder) pairs written by the given commits, oldest first."""
        commit_folders = (
            self._folder / layer / f"commit={commit}" for commit in commits
        )
        return [
            (part, folder / f"part={part}")
            for folder in commit_folders
            for part in _list_partition_values(folder, "part")
        ]

    def _rows(self, folders: list[Folder]) -> DataFrame:
        spark = self._folder.spark
        if not folders:
            return empty_table(spark, self._schema)
        return spark.read.schema(self._schema).parquet(
            *(folder.path for folder in folders)
        )


def materialize_with_keys(
    batch_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Materialize a batch and return it with its distinct keys for :meth:`KeyedTable.read`."""
    batch_df, n_bytes = materialize_with_size(batch_df)
    return batch_df, broadcast_if_small(batch_df.select(*key).distinct(), n_bytes)
