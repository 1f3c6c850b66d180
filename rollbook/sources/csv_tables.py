"""Lossless CSV export and import of tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# UTF-8 with a header row, quotes escaped by doubling and whitespace preserved.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files to a new folder. Nulls are written as empty fields and empty strings as two quotes."""
    df.write.options(**_DIALECT, nullValue="", emptyValue='""').csv(folder)


def read_csv(spark: SparkSession, schema: StructType | str, *paths: str) -> DataFrame:
    """Read files written by `write_csv`, failing on a malformed record.

    Values may contain line breaks, so each file is read by a single task; an export has one file per
    write task. For files from external sources, see `csv_files` and `csv_records`.
    """
    # Spark reads "" as null unless nullValue is set to a sentinel that never occurs in the data.
    options = {
        **_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(list(paths))
