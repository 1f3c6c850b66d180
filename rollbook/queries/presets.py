"""Default parameters and output locations for the saved queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from rollbook.plans.lineage import new_scratch_path
from rollbook.sources.store import Store

TODAY = date(2025, 1, 15)
TRAINING_CUTOFF = date(2024, 7, 1)
SEED = 42
SAMPLE_FRACTION = 0.1

COURSE_ID = 42
TEACHER_ID = 5
TEACHER_NAME = "Tavik Orlund"
STUDENT_ID = 23
STUDENT_EMAIL = "alice.student23@student.example.com"

TITLE_TERM = "python"
HISTORY_TERM = "VAN"
GRADING_TERM = "orlund"
SEARCH_TERMS = (
    "l orl",
    "ÉLODRA",
    "o'q",
    "tav%lund",
    "mirel_",
    r"mirel\_",
    r"mir\el",
    "23@",
    "",
)


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, new_scratch_path(spark, "store"))


def create_seeded_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store in the shared scratch directory with the database in `data_dir` as its initial version."""
    return create_empty_store(spark).adopt(data_dir).store
