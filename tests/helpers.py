"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path
from random import Random
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rollbook.model import COLUMNS, TABLES, Database, schema_of

Row = dict[str, Any]
Tables = dict[str, list[Row]]

TODAY = date(2025, 1, 15)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
}

# Defaults for columns that a test leaves unspecified. Columns without a default are null.
_DEFAULT_VALUES = {
    "first_name": "Ada",
    "last_name": "Park",
    "registration_date": date(2024, 1, 1),
    "title": "Knots",
    "level": "Beginner",
    "credits": 3,
    "teacher_id": 1,
    "student_id": 1,
    "course_id": 1,
    "enrollment_id": 1,
    "enrollment_date": date(2024, 2, 1),
    "status": "active",
    "submitted_at": datetime(2025, 1, 10, 12),
}


def make_arrow_table(name: str, rows: Sequence[Row]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in COLUMNS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark: SparkSession, name: str, rows: Iterable[Row]) -> DataFrame:
    """Build a DataFrame from partial rows. By default, keys are sequential from 1 and emails are unique."""
    complete_rows = [
        {
            **_DEFAULT_VALUES,
            "id": n,
            "row_no": n,
            "request_id": n,
            "email": f"{name}{n}@example.org",
            **row,
        }
        for n, row in enumerate(rows, 1)
    ]
    return spark.createDataFrame(make_arrow_table(name, complete_rows), schema_of(name))


def database(spark: SparkSession, **tables: Iterable[Row]) -> Database:
    """Build a database from partial rows. An omitted parent table defaults to a single row with id 1."""
    rows_by_table = {
        "teacher": [{}],
        "student": [{}],
        "course": [{}],
        "enrollment": [],
        **tables,
    }
    return Database.of(
        **{
            table: make_dataframe(spark, table, rows_by_table[table])
            for table in TABLES
        }
    )


def make_csv_records(files: Iterable[tuple[str, str, Sequence[str]]]) -> list[Row]:
    """Build raw CSV records from (table name, file name, lines) tuples, in arrival order."""
    lines = [
        (table, name, record_no, text)
        for table, name, texts in files
        for record_no, text in enumerate(texts, 1)
    ]
    return [
        dict(zip(COLUMNS["csv_record"], (record_id, *line)))
        for record_id, line in enumerate(lines, 1)
    ]


def make_csv_blocks(
    files: dict[tuple[str, str], str], rng: Random, longest: int
) -> list[Row]:
    """Split files, keyed by (table name, file name), at random offsets into shuffled blocks with non-contiguous ids."""
    chunks = []
    for file_key, text in files.items():
        start = 0
        while start <= len(text):
            size = rng.randint(0, longest)
            chunks.append((*file_key, text[start : start + size]))
            start += size
    blocks = [
        dict(zip(COLUMNS["csv_block"], (7 * index - 900, *chunk)))
        for index, chunk in enumerate(chunks)
    ]
    return rng.sample(blocks, len(blocks))


def write_tables(tables: Tables, data_dir: Path, files_per_table: int = 2) -> str:
    """Write each table to `data_dir`, split across `files_per_table` Parquet files."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(files_per_table):
            pq.write_table(
                make_arrow_table(name, rows[part::files_per_table]),
                data_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in COLUMNS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [
        tuple(row[column] for column in columns) if columns else tuple(row)
        for row in df.collect()
    ]


def values(df: DataFrame, column: str) -> list[Any]:
    return [row[column] for row in df.collect()]


def collect_dicts(df: DataFrame) -> list[Row]:
    return [row.asDict() for row in df.collect()]


def index_by_key(rows: DataFrame | Iterable[Row], key: str = "id") -> dict[int, Row]:
    """Index rows by a column, which must be unique."""
    records = collect_dicts(rows) if isinstance(rows, DataFrame) else list(rows)
    records_by_key = {row[key]: row for row in records}
    assert len(records_by_key) == len(records)
    return records_by_key


def sort_for_comparison(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows so that two results can be compared. Floating-point values are ignored in the sort key."""
    return sorted(
        rows,
        key=lambda row: [
            (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
        ],
    )


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
