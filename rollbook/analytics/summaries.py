"""Exact and approximate aggregates per course, teacher and student."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.functions.measures import (
    STATUS_COUNT_NAMES,
    STATUS_COUNTS,
    grade_points,
    rounded_average,
    sums,
    zero_if_missing,
)
from rollbook.functions.sql import exprs
from rollbook.functions.text import FULL_NAME
from rollbook.model import Database
from rollbook.plans.joins import hint_hash_join, lookup
from rollbook.plans.lineage import checkpoint

# 2^14 HyperLogLog registers give a standard error of about 0.8%. Smaller sets use a sparse representation.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def course_totals(db: Database) -> DataFrame:
    """Return each course's status counts, graded count and latest enrollment id."""
    extra_measures = (
        "count(final_grade) AS graded_count",
        "max(id) AS last_enrollment_id",
    )
    counts = db.enrollment.groupBy("course_id").agg(
        *exprs(*STATUS_COUNTS, *extra_measures)
    )
    totals = db.keyed("course").join(counts, "course_id", "left")
    return totals.selectExpr(
        "course_id AS id",
        *zero_if_missing(*STATUS_COUNT_NAMES, "graded_count"),
        "last_enrollment_id",
    )


def teacher_scorecard(db: Database) -> DataFrame:
    """Return each teacher's course count, status counts, distinct student count and mean grade points."""
    courses = db.keyed("course", "teacher_id")
    grade_measures = (
        f"sum({grade_points()}) AS points",
        f"count({grade_points()}) AS graded",
    )
    per_course = db.enrollment.groupBy("course_id").agg(
        *exprs(*STATUS_COUNTS, *grade_measures)
    )
    per_teacher = (
        courses.join(per_course, "course_id", "left")
        .groupBy("teacher_id")
        .agg(
            *exprs(
                "count(*) AS course_count",
                *sums(*STATUS_COUNT_NAMES, "points", "graded"),
            )
        )
    )
    student_counts = (
        db.enrollment.join(courses, "course_id")
        .groupBy("teacher_id")
        .agg(expr("count(DISTINCT student_id) AS distinct_students"))
    )
    return (
        db.keyed("teacher", f"{FULL_NAME} AS teacher_name")
        .join(per_teacher, "teacher_id", "left")
        .join(student_counts, "teacher_id", "left")
        .selectExpr(
            "teacher_id AS id",
            "teacher_name",
            *zero_if_missing("course_count", *STATUS_COUNT_NAMES, "distinct_students"),
            f"{rounded_average('points', 'graded')} AS avg_grade_points",
        )
    )


def student_standing(db: Database) -> DataFrame:
    """Return each graded student's credit-weighted average and rank within their registration-year cohort.

    An average has only 501 possible values, so ranks are computed from a histogram instead of sorting a
    whole cohort in one task. Equal averages share a rank.
    """
    graded = db.enrollment.selectExpr(
        "student_id", "course_id", f"{grade_points()} AS points"
    ).where("points >= 0")
    weighted_average = rounded_average(
        "sum(points * CAST(credits AS bigint))", "sum(credits)"
    )
    student_averages = checkpoint(
        graded.join(db.keyed("course", "credits").where("credits > 0"), "course_id")
        .groupBy("student_id")
        .agg(
            *exprs(
                "sum(credits) AS graded_credits", f"{weighted_average} AS grade_average"
            )
        )
        .join(
            db.keyed("student", "year(registration_date) AS cohort_year"), "student_id"
        )
    )
    cumulative_count = (
        "sum(count) OVER (PARTITION BY cohort_year ORDER BY grade_average DESC)"
    )
    rank_keys = ["cohort_year", "grade_average"]
    ranks = (
        student_averages.groupBy(*rank_keys)
        .count()
        .selectExpr(*rank_keys, f"{cumulative_count} - count + 1 AS cohort_rank")
    )
    ranked = lookup(student_averages, ranks, rank_keys)
    return ranked.select(
        "student_id", "cohort_year", "graded_credits", "grade_average", "cohort_rank"
    )


def approx_distinct_students(db: Database) -> DataFrame:
    """Estimate distinct student counts per teacher, per level, per month and overall.

    HyperLogLog sketches are built once per course and month, then merged for each scope.
    """
    sketches = db.enrollment.groupBy(
        "course_id", expr("trunc(enrollment_date, 'month') AS month")
    ).agg(
        *exprs(
            "count(*) AS enrollments",
            f"hll_sketch_agg(student_id, {SKETCH_BITS}) AS students",
        )
    )
    scopes = """stack(4,
        'teacher', CAST(teacher_id AS string),
        'level', level,
        'month', left(CAST(month AS string), 7),
        'all', 'all') AS (scope, member)"""
    return (
        sketches.join(db.keyed("course", "teacher_id", "level"), "course_id")
        .selectExpr(scopes, "enrollments", "students")
        .groupBy("scope", "member")
        .agg(
            *exprs(
                *sums("enrollments"),
                "hll_sketch_estimate(hll_union_agg(students)) AS approx_students",
            )
        )
    )


def approx_lead_time_quantiles(db: Database) -> DataFrame:
    """Estimate quantiles of the days from enrollment to course start, by level and status."""
    courses = db.keyed("course", "level", "start_date").where("start_date IS NOT NULL")
    lead_days = "datediff(start_date, enrollment_date)"
    quantiles = f"percentile_approx({lead_days}, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY}) AS leads"
    groups = db.enrollment.join(hint_hash_join(courses), "course_id").groupBy(
        "level", "status"
    )
    return groups.agg(*exprs("count(*) AS enrollments", quantiles)).selectExpr(
        "level",
        "status",
        "enrollments",
        "leads[0] AS p10",
        "leads[1] AS p50",
        "leads[2] AS p90",
    )
