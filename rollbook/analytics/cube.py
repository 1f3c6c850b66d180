"""Overview totals, pre-aggregated for every combination of filter dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.functions.measures import STATUS_COUNT_NAMES, sums
from rollbook.functions.sql import exprs, one_of_ids
from rollbook.model import Database
from rollbook.operators.overview import status_counts_per_course
from rollbook.plans.frames import union_all
from rollbook.plans.joins import hint_hash_join
from rollbook.plans.skew import find_hot_keys, estimate_partition_count

_DIMENSIONS = ("teacher_id", "level", "start_month")
_ADDITIVE_MEASURES = ("course_count", *STATUS_COUNT_NAMES)


def overview_cube(db: Database) -> DataFrame:
    """Aggregate courses that have a start date by every combination of teacher, level and start month.

    A null dimension means all values. Additive measures are rolled up from one row per course.
    `distinct_students` is exact: hot students are counted separately from the rest, and the two
    counts can be summed because the sets are disjoint.
    """
    courses = (
        db.keyed(
            "course",
            "teacher_id",
            "level",
            "trunc(start_date, 'month') AS start_month",
            "1L AS course_count",
        )
        .where("start_month IS NOT NULL")
        .join(db.keyed("teacher"), "teacher_id", "left_semi")
    )
    students = db.enrollment.join(hint_hash_join(courses), "course_id").select(
        "student_id", *_DIMENSIONS
    )
    is_hot = one_of_ids("student_id", find_hot_keys(db.enrollment, "student_id"))
    # Each task sorts its rows once per dimension.
    partitions = estimate_partition_count(
        db.enrollment.sparkSession, len(_DIMENSIONS) * db.enrollment.count()
    )
    course_measures = courses.join(
        status_counts_per_course(db.enrollment), "course_id", "left"
    )
    parts = [
        course_measures.cube(*_DIMENSIONS).agg(*exprs(*sums(*_ADDITIVE_MEASURES))),
        _count_distinct_students(
            students.where(f"NOT ({is_hot})").repartition(partitions, "student_id")
        ),
        students.where(is_hot)
        .cube(*_DIMENSIONS)
        .agg(expr("count(DISTINCT student_id) AS distinct_students")),
    ]
    total_exprs = (
        f"coalesce(sum({column}), 0) AS {column}"
        for column in (*_ADDITIVE_MEASURES, "distinct_students")
    )
    return union_all(parts).groupBy(*_DIMENSIONS).agg(*exprs(*total_exprs))


def _count_distinct_students(students: DataFrame) -> DataFrame:
    """Count distinct students in all eight grouping sets, shuffling each row once rather than eight times.

    Every grouping set is a prefix of one of the three rotations of the dimensions. With a student's rows
    sorted in that order, a row is their first in a group if its prefix differs from the previous row's.
    """
    first_row_conditions = {}
    for rotation in range(len(_DIMENSIONS)):
        sort_columns = _DIMENSIONS[rotation:] + _DIMENSIONS[:rotation]
        window = f"OVER (PARTITION BY student_id ORDER BY {', '.join(sort_columns)})"
        for prefix_length in range(len(_DIMENSIONS) + 1):
            prefix = sort_columns[:prefix_length]
            grouping_id = int(
                "".join(
                    "0" if dimension in prefix else "1" for dimension in _DIMENSIONS
                ),
                2,
            )
            change_conditions = (
                f"{column} IS DISTINCT FROM lag({column}) {window}"
                for column in prefix or ["student_id"]
            )
            first_row_conditions.setdefault(grouping_id, " OR ".join(change_conditions))

    flags = [f"first_{grouping_id}" for grouping_id in sorted(first_row_conditions)]
    flagged = students.selectExpr(
        *_DIMENSIONS,
        *(
            f"IF({condition}, 1, 0) AS {flags[key]}"
            for key, condition in first_row_conditions.items()
        ),
    )
    cells = flagged.groupBy(*_DIMENSIONS).agg(*exprs(*sums(*flags)))
    distinct_count = f"array({', '.join(f'sum({flag})' for flag in flags)})[CAST(grouping_id() AS int)]"
    return cells.cube(*_DIMENSIONS).agg(expr(f"{distinct_count} AS distinct_students"))
