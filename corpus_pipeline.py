"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage, and all but the last preserve the input
columns. The first stage drops null or empty texts, and the second removes duplicate rows. Null ids,
languages and sources pass through, and empty input produces empty output. Each stage also accepts
these inputs when run on its own; see the underlying operator for its behavior.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from rollbook import build_session
from rollbook.llm.corpus import read_documents
from rollbook.llm.exact_dedup import drop_duplicates
from rollbook.llm.jaccard_join import drop_near_duplicates
from rollbook.llm.packing import pack_documents
from rollbook.llm.quality_rules import drop_rejected
from rollbook.llm.queries import packing_encoder
from rollbook.llm.secret_scan import redact_secrets, train_baseline_filter
from rollbook.plans.lineage import rolling_table, new_scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or symbol-heavy, and all documents from low-quality hosts."""
    return drop_rejected(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Keep the longest, breaking ties by smallest id."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.75 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return redact_secrets(docs, train_baseline_filter(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in a 4,096-token sequence."""
    return pack_documents(docs, packing_encoder())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing each stage's output as Parquet.

    The final result is written to the new directory `output_path` (by default in the shared scratch
    directory), then read back and returned. Each intermediate result is deleted once the next is
    complete, so at most two copies of the corpus are stored at a time.
    """
    output_path = output_path or new_scratch_path(spark, "sequences")
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    with rolling_table(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        packed = last_stage(spark, docs, sf_dir)
        packed.write.parquet(output_path)
    return spark.read.schema(packed.schema).parquet(output_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
