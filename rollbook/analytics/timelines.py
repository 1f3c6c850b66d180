"""Course load and student retention over time.

Each date range is converted to a positive delta on its start date and a negative delta on the day
after its end date. Deltas are aggregated by day before any window function runs, so a window
partition has at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.functions.sql import exprs
from rollbook.model import Database
from rollbook.operators.reports import count_per_course
from rollbook.plans.frames import union_all
from rollbook.plans.joins import hint_hash_join
from rollbook.plans.skew import (
    deduplicate_rows,
    find_hot_keys,
    estimate_partition_count,
    split_off_hot,
)


def ongoing_by_day(db: Database) -> DataFrame:
    """Return ongoing course and enrollment counts for each day and level with an ongoing course."""
    courses = _dated_courses(db, "level").join(
        count_per_course(db.enrollment, "size"), "course_id", "left"
    )
    running_totals = _running_sums(
        courses, "level", ongoing_courses="1", enrolled_students="coalesce(size, 0)"
    )
    days_to_next_change = (
        "datediff(lead(day) OVER (PARTITION BY level ORDER BY day), day) AS days"
    )
    return (
        running_totals.selectExpr("*", days_to_next_change)
        .where("ongoing_courses > 0")
        .selectExpr("*", "explode(sequence(0, days - 1)) AS offset")
        .selectExpr(
            "date_add(day, offset) AS calendar_date",
            "level",
            "ongoing_courses",
            "enrolled_students",
        )
    )


def student_peak_load(db: Database) -> DataFrame:
    """Return each student's peak concurrent course count, its earliest date, and the credits on that date.

    Dropped enrollments are excluded.
    """
    num_partitions = estimate_partition_count(
        db.enrollment.sparkSession, 2 * db.enrollment.count()
    )
    non_dropped = db.enrollment.where("status <> 'dropped'").select(
        "student_id", "course_id"
    )
    student_courses = deduplicate_rows(non_dropped, num_partitions).join(
        hint_hash_join(_dated_courses(db, "credits")), "course_id"
    )
    peak_expr = "min(struct(-courses AS fewer, day, courses, credits)) AS peak"
    peaks = union_all(
        _running_sums(split_df, "student_id", courses="1", credits="credits")
        .groupBy("student_id")
        .agg(expr(peak_expr))
        for split_df in split_off_hot(
            student_courses,
            "student_id",
            find_hot_keys(non_dropped, "student_id"),
            num_partitions,
        )
    )
    return peaks.selectExpr(
        "student_id",
        "peak.courses AS peak_courses",
        "peak.day AS peak_date",
        "peak.credits AS peak_credits",
    )


def cohort_retention(db: Database) -> DataFrame:
    """Return the share of each monthly registration cohort that enrolls at each month offset."""
    students = db.keyed("student", "trunc(registration_date, 'month') AS cohort_month")
    cohort_sizes = students.groupBy("cohort_month").agg(expr("count(*) AS cohort_size"))
    month_offset = "12 * (year(enrolled_in) - year(cohort_month)) + month(enrolled_in) - month(cohort_month)"
    return (
        db.enrollment.selectExpr(
            "student_id", "trunc(enrollment_date, 'month') AS enrolled_in"
        )
        .distinct()
        .join(students, "student_id")
        .groupBy("cohort_month", expr(f"{month_offset} AS month_offset"))
        .agg(expr("count(*) AS enrolling_students"))
        .join(cohort_sizes, "cohort_month")
        .selectExpr("*", "enrolling_students / cohort_size AS share")
    )


def _dated_courses(db: Database, *columns: str) -> DataFrame:
    return db.keyed("course", "start_date", "end_date", *columns).where(
        "end_date >= start_date"
    )


def _running_sums(periods: DataFrame, group_col: str, **measures: str) -> DataFrame:
    """Return per-group running totals of `measures` for each `day` on which the active periods change."""
    deltas = periods.selectExpr(
        "*", "stack(2, start_date, 1L, date_add(end_date, 1), -1L) AS (day, direction)"
    )
    daily_deltas = deltas.groupBy(group_col, "day").agg(
        *exprs(
            *(
                f"sum(direction * {measure}) AS {name}"
                for name, measure in measures.items()
            )
        )
    )
    running_sum_exprs = (
        f"sum({name}) OVER (PARTITION BY {group_col} ORDER BY day) AS {name}"
        for name in measures
    )
    return daily_deltas.selectExpr(group_col, "day", *running_sum_exprs)
