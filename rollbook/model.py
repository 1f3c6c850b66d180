"""Data model for the school database tables and their input datasets."""

from __future__ import annotations

import functools
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame

from rollbook.plans.frames import union_with_label

# In dependency order: parent tables precede the tables that reference them.
TABLES = ("teacher", "student", "course", "enrollment")

# Allowed column values. Grades are ordered from best to worst.
LEVELS = ("Beginner", "Intermediate", "Advanced")
STATUSES = ("active", "completed", "dropped")
GRADES = ("A", "B", "C", "D", "E", "F")

_PERSON = {
    "id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
}
_REQUEST = {"request_id": "bigint", "submitted_at": "timestamp_ntz"}

# Column names and types, in storage order.
COLUMNS: dict[str, dict[str, str]] = {
    "teacher": {**_PERSON, "bio": "string"},
    "student": {**_PERSON, "registration_date": "date"},
    "course": {
        "id": "bigint",
        "title": "string",
        "description": "string",
        "level": "string",
        "credits": "int",
        "start_date": "date",
        "end_date": "date",
        "teacher_id": "bigint",
    },
    "enrollment": {
        "id": "bigint",
        "student_id": "bigint",
        "course_id": "bigint",
        "enrollment_date": "date",
        "status": "string",
        "final_grade": "string",
    },
    "csv_record": {
        "record_id": "bigint",
        "table_name": "string",
        "file_name": "string",
        "record_no": "bigint",
        "record_text": "string",
    },
    "csv_block": {
        "block_id": "bigint",
        "table_name": "string",
        "file_name": "string",
        "block_text": "string",
    },
    "registration_request": {
        **_REQUEST,
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "registration_date": "date",
        "course_ids": "array<bigint>",
    },
    "grade_request": {
        **_REQUEST,
        "enrollment_id": "bigint",
        "final_grade": "string",
        "status": "string",
    },
    "admin_request": {
        **_REQUEST,
        "kind": "string",
        "student_id": "bigint",
        "course_id": "bigint",
        "teacher_id": "bigint",
    },
}
# Staging tables hold unvalidated extracts, with a leading `row_no` column for ingestion order.
COLUMNS.update(
    {f"staged_{table}": {"row_no": "bigint", **COLUMNS[table]} for table in TABLES}
)

# Each table's most common lookup key. Sorting files by it lets lookups skip most pages.
LOOKUP_COLUMNS = {
    "teacher": "id",
    "student": "email",
    "course": "teacher_id",
    "enrollment": "student_id",
}

# Default values for columns that are missing from the input entirely.
DEFAULTS = {("course", "credits"): 3}


def require_table(table: str) -> None:
    """Raise `ValueError` if `table` is not in `TABLES`."""
    if table not in TABLES:
        raise ValueError(
            f"Unknown table {table!r}; expected one of {', '.join(TABLES)}"
        )


def schema_of(name: str) -> str:
    """Return the declared schema of a table or input as DDL."""
    return ", ".join(f"{column} {dtype}" for column, dtype in COLUMNS[name].items())


def as_table(df: DataFrame, table: str) -> DataFrame:
    """Select, order and cast columns to match the declared schema of `table`."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in COLUMNS[table].items()
        )
    )


class Database:
    """A snapshot of the four tables, each loaded lazily on first access.

    `issued_ids` holds each table's id high-water mark, so the ids of deleted rows are never reused.
    `counted` lists the tables whose high-water mark is known to be up to date.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        issued_ids: Mapping[str, int] | None = None,
        tracked_tables: Collection[str] = (),
    ):
        self._open_table = functools.cache(open_table)
        self.issued_ids = dict(issued_ids or {})
        self.counted = frozenset(tracked_tables)

    @classmethod
    def of(cls, **tables: DataFrame) -> Database:
        """Create a database from DataFrames keyed by table name. Unused tables may be omitted."""
        return cls(lambda table: tables[table])

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    @property
    def teacher(self) -> DataFrame:
        return self["teacher"]

    @property
    def student(self) -> DataFrame:
        return self["student"]

    @property
    def course(self) -> DataFrame:
        return self["course"]

    @property
    def enrollment(self) -> DataFrame:
        return self["enrollment"]

    def tables(self) -> dict[str, DataFrame]:
        """Return all four tables by name, in dependency order."""
        return {table: self[table] for table in TABLES}

    def keyed(self, table: str, *columns: str) -> DataFrame:
        """Select a table's `id` aliased to its foreign key name (e.g. `course_id`), plus `columns`."""
        return self[table].selectExpr(f"id AS {table}_id", *columns)

    def replace(
        self, *, issued_ids: Mapping[str, int] | None = None, **tables: DataFrame
    ) -> Database:
        """Return a copy with the given tables and id high-water marks replaced."""
        return Database(
            lambda table: tables[table] if table in tables else self[table],
            {**self.issued_ids, **(issued_ids or {})},
            self.counted.difference(tables).union(issued_ids or ()),
        )

    def last_ids(self, *tables: str) -> dict[str, int]:
        """Return the highest id issued for each table, or 0 if the table has never had a row."""
        max_id_dfs = {
            table: self[table].selectExpr("max(id) AS id")
            for table in tables
            if table not in self.counted
        }
        max_ids = dict(union_with_label(max_id_dfs).collect()) if max_id_dfs else {}
        return {
            table: max(
                {max_ids.get(table), self.issued_ids.get(table)} - {None}, default=0
            )
            for table in tables
        }

    def last_id(self, table: str) -> int:
        return self.last_ids(table)[table]
