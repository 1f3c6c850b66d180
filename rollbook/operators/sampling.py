"""Database sampling for demos and tests, preserving referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.functions.draws import SeededRandom
from rollbook.model import Database, as_table
from rollbook.plans.lineage import checkpoint


def sample_database(db: Database, fraction: float, seed: int) -> Database:
    """Sample a `fraction` of the students, with all their enrollments and the referenced courses and teachers.

    Sampling is based on a hash of the student id, so it is deterministic and enrollments can
    be filtered on their own `student_id` before any shuffle.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")

    def sample_by_student(df: DataFrame, id_column: str) -> DataFrame:
        return df.where(
            expr(SeededRandom(seed, id_column).fraction("sample")) < fraction
        )

    def get_referenced_parents(table: str, children: DataFrame) -> DataFrame:
        return db[table].join(
            children.selectExpr(f"{table}_id AS id").distinct(), "id", "left_semi"
        )

    student = sample_by_student(db.student, "id")
    enrollment = sample_by_student(db.enrollment, "student_id").join(
        student.selectExpr("id AS student_id"), "student_id", "left_semi"
    )
    enrollment = checkpoint(as_table(enrollment, "enrollment"))
    course = checkpoint(get_referenced_parents("course", enrollment))
    return Database.of(
        teacher=get_referenced_parents("teacher", course),
        student=student,
        course=course,
        enrollment=enrollment,
    )
