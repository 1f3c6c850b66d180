"""Parquet inputs, always read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.model import Database, schema_of


def table_path(folder: str, name: str) -> str:
    """Return a table's path within a data folder: a file or folder named `<name>.parquet`."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read `path` using the declared schema of the table or input `name`."""
    return spark.read.schema(schema_of(name)).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table or input from a data folder."""
    return read_parquet(spark, name, table_path(folder, name))


def read_database(spark: SparkSession, folder: str) -> Database:
    """Open the four database tables in a data folder."""
    return Database(lambda table: read_table(spark, folder, table))


def read_extract(spark: SparkSession, folder: str) -> Database:
    """Open the unvalidated staging tables (`staged_<table>`) in a data folder."""
    return Database(lambda table: read_table(spark, folder, f"staged_{table}"))


def read_stream(
    spark: SparkSession, name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the table or input `name` from a landing folder or a single file."""
    reader = spark.readStream.schema(schema_of(name))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single file unless its path is a glob pattern.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")
