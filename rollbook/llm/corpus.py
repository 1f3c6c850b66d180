"""Corpus inputs: documents, labels and tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from rollbook.sources.parquet import table_path

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LABELS).parquet(table_path(data_dir, "labels"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a deterministic predicate for whether `doc_id` hashes to `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file. The directory defaults to the TOKENIZER_DIR environment variable.

    Only the driver reads the file; executors receive its contents.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not tokenizer_dir:
        raise RuntimeError(
            f"Set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {name}"
        )
    return Path(tokenizer_dir) / name
