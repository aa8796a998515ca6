"""Shared storage utilities for atomic output and reliable checkpoints.

Nothing in this module overwrites or deletes a path.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, NumericType, StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8


@dataclass(frozen=True)
class Folder:
    """A directory on any Spark-accessible file system that supports atomic renames."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path())

    def create(self) -> None:
        self._file_system().mkdirs(self._hadoop_path())

    def uri(self) -> str:
        """Return the fully qualified URI, for readers unaware of Spark's default file system."""
        return (
            self._file_system()
            .makeQualified(self._hadoop_path())
            .toUri()
            .toASCIIString()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._file_system().listStatus(self._hadoop_path())
        return sorted(entry.getPath().getName() for entry in entries)

    @contextmanager
    def published(self) -> Iterator[Folder]:
        """Yield a hidden staging folder and atomically rename it to this path on success."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")
        parent = Folder(self.spark, self._hadoop_path().getParent().toString() or ".")
        staging = parent / f"_draft-{uuid.uuid4().hex}"
        yield staging
        file_system = self._file_system()
        if self.exists() or not file_system.rename(
            staging._hadoop_path(), self._hadoop_path()
        ):
            raise OSError(f"could not publish {staging.path} as {self.path}")

    def write_table(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Atomically write ``df`` as Parquet and return a DataFrame that reads it back."""
        with self.published() as staging:
            df.write.partitionBy(*partition_by).parquet(staging.path)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def write_text(self, df: DataFrame) -> None:
        """Atomically write the ``value`` column as text files named in partition order."""
        with self.published() as staging:
            df.select("value").write.text(staging.path)

    def read_table(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def table_once(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, building and writing it first if it does not exist."""
        return self.read_table() if self.exists() else self.write_table(build())

    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="turnout-"))
    return Folder(spark, configured_dir or sc.getCheckpointDir())


def output_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """Return the folder at ``path``, defaulting to a unique path under the shared folder."""
    return (
        Folder(spark, path)
        if path
        else shared_folder(spark) / f"turnout-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def _materialize_with_sum(df: DataFrame, value: Column) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.sum(value).alias("total")))
    return materialized_df, observation.get["total"] or 0


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count, computed in the same pass."""
    return _materialize_with_sum(df, F.lit(1))


def materialize_with_size(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the estimated in-memory size in bytes.

    ``where`` limits the estimate to matching rows; all rows are still materialized.
    """
    row_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)).cast(
        "bigint"
    )
    for field in df.schema:
        if not isinstance(field.dataType, (NumericType, DatetimeType)):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return _materialize_with_sum(
        df, row_bytes if where is None else F.when(where, row_bytes)
    )


def materialize_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that the planner knows the actual size."""
    return output_folder(df.sparkSession).write_table(df)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(F.inline(F.array(F.lit(None).cast(schema.toNullable()))))
        .limit(0)
    )
