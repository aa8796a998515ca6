"""Helpers for writing small input tables and comparing results."""

from __future__ import annotations

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnout.plans import sql
from turnout.sources.tables import SCHEMAS


def to_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def append_table_file(data_dir, table: str, rows) -> None:
    """Atomically add a Parquet file to a table so a running stream never reads a partial file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_landing"
    pq.write_table(to_arrow_table(rows, SCHEMAS[table]), staging_path)
    staging_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir, **tables) -> str:
    """Write all input tables; omitted tables are written with no rows."""
    for table in SCHEMAS:
        append_table_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def make_log_line(timestamp: str, city_id, tags_id, free_text: str = "x") -> str:
    return "\t".join(
        ["id", timestamp, free_text, str(city_id), *"x" * 12, str(tags_id), "0"]
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def run_reference_sql(data_dir: str, name: str) -> list[tuple]:
    """Run the library's reference SQL file with the given name and return its rows."""
    return run_sql(data_dir, sql.build_statement(name))[1]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal, ignoring order and floating-point rounding errors."""

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=non_float_key
    )
    expected = sorted(expected, key=non_float_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and non_float_key(
            actual_row
        ) == non_float_key(expected_row), (actual_row, expected_row)
        float_pairs = [
            pair for pair in zip(actual_row, expected_row) if isinstance(pair[0], float)
        ]
        assert all(math.isclose(*pair, abs_tol=1e-12) for pair in float_pairs), (
            actual_row,
            expected_row,
        )
    assert len(actual) == len(expected), (len(actual), len(expected))


def read_text(directory) -> str:
    """Concatenate the text part files in a directory, ordered by file name."""
    return "".join(
        file.read_text("utf-8") for file in sorted(Path(directory).glob("part-*"))
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def executed_plan(rows: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString()
