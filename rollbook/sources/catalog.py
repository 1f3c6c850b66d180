"""SQL access to the four database tables, through the Spark catalog or within a single query."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rollbook.model import TABLES, Database, schema_of
from rollbook.sources.store import Snapshot

_COMMENT_PATTERN = r"--[^\n]*+|(?>/\*.*?\*/)"
_QUOTED_PATTERN = r"""\b[rR]'[^']*'|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
# Matches trailing semicolons. Quoted text and comments are captured in group 1 so they are preserved.
_TRAILING_SEMICOLON_PATTERN = re.compile(
    rf"({_QUOTED_PATTERN}|{_COMMENT_PATTERN})|;(?=(?:[\s;]|{_COMMENT_PATTERN})*\Z)",
    re.DOTALL,
)


def register_tables(snapshot: Snapshot, database_name: str) -> Database:
    """Register a snapshot's tables in the catalog, creating the database if it does not exist.

    Existing tables with the same names are dropped. The new tables are external, so dropping them
    does not delete the store's files. They stay pinned to this version until `refresh_catalog` is run.
    """
    if not re.fullmatch(r"\w+", database_name, re.ASCII):
        raise ValueError(f"Not a plain database name: {database_name!r}")
    uncompacted_tables = [
        table for table in TABLES if len(snapshot.tables[table].folders) != 1
    ]
    if uncompacted_tables:
        raise ValueError(
            f"A catalog table needs a single folder; rewrite {', '.join(uncompacted_tables)} first"
        )

    spark = snapshot.store.spark
    location_params = {"folder": f"{snapshot.store.root}/catalog"}
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database_name}` LOCATION :folder",
        location_params,
    )
    for table in reversed(TABLES):
        spark.sql(f"DROP TABLE IF EXISTS `{database_name}`.{table}")
    for table in TABLES:
        definition = f"`{database_name}`.{table} ({schema_of(table)}) USING parquet LOCATION :folder"
        spark.sql(
            f"CREATE TABLE {definition}", {"folder": snapshot.tables[table].folders[0]}
        )
    return open_catalog_database(spark, database_name)


def open_catalog_database(spark: SparkSession, database_name: str) -> Database:
    """Open the four tables of a catalog database."""
    return Database(lambda table: spark.table(f"{database_name}.{table}"))


def run_sql(
    db: Database, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a Spark SQL query that can reference the four tables by name.

    `:name` markers are bound to the values in `parameters`: strings, numbers, dates, or lists for use
    with `array_contains`. The tables are exposed as CTEs wrapping the statement, so the session's
    views are unaffected and any statement other than a query fails to parse.
    """
    ctes = ", ".join(f"{table} AS (SELECT * FROM {{{table}}})" for table in TABLES)
    query = (
        _TRAILING_SEMICOLON_PATTERN.sub(r"\1", statement)
        .replace("{", "{{")
        .replace("}", "}}")
    )
    spark = db.enrollment.sparkSession
    return spark.sql(
        f"WITH {ctes} (\n{query}\n)", dict(parameters or {}), **db.tables()
    )
