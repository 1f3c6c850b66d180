"""Course grade totals over time, and course averages adjusted for student ability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from rollbook.functions.measures import grade_points, sums
from rollbook.functions.sql import exprs
from rollbook.model import STATUSES, Database
from rollbook.operators.grading import net_changes
from rollbook.plans.joins import repeated_join
from rollbook.plans.lineage import iterate_with_checkpoints

_TOTALS = (*(f"{status}_count" for status in STATUSES), "graded_count", "grade_points")


def adjusted_course_grades(
    db: Database, iterations: int = 10, shrinkage: int = 2
) -> DataFrame:
    """Return each course's mean grade points, both raw and adjusted for student ability.

    A grade is modelled as the global mean plus a course effect plus a student effect. The effects are
    fitted by alternating least squares, starting with the courses. Each is shrunk towards 0 as if it
    had `shrinkage` additional grades with zero residual.
    """
    graded = db.enrollment.selectExpr(
        "student_id", "course_id", f"{grade_points()} AS points"
    ).where("points >= 0")
    global_mean = lit(graded.selectExpr("coalesce(avg(points), 0D)").first()[0])
    residuals = graded.select(
        "student_id", "course_id", (col("points") - global_mean).alias("residual")
    )

    def fit_effects(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(
            expr(f"sum(residual - effect) / (count(*) + {shrinkage:d}) AS effect")
        )

    with (
        repeated_join(
            residuals, "course_id", spread_by="student_id"
        ) as join_course_effects,
        repeated_join(
            residuals, "student_id", spread_by="course_id"
        ) as join_student_effects,
    ):

        def refit(course_effects: DataFrame) -> DataFrame:
            student_effects = fit_effects(
                join_course_effects(course_effects), "student_id"
            )
            return fit_effects(join_student_effects(student_effects), "course_id")

        initial_effects = fit_effects(
            residuals.selectExpr("*", "0D AS effect"), "course_id"
        )
        course_effects = iterate_with_checkpoints(
            initial_effects, refit, iterations - 1, pin_every=3
        )

    raw = graded.groupBy("course_id").agg(
        *exprs("count(*) AS graded_count", "avg(points) AS raw_points")
    )
    adjusted = course_effects.select(
        "course_id", (col("effect") + global_mean).alias("adjusted_points")
    )
    return raw.join(adjusted, "course_id")


def opening_deltas(enrollment: DataFrame) -> DataFrame:
    """Return each course's totals before any request is applied, as a delta with a null `batch_date`."""
    total_exprs = (
        f"sum({contribution}) AS {name}"
        for name, contribution in _contribution_exprs("status", "final_grade").items()
    )
    return enrollment.groupBy("course_id").agg(
        *exprs("CAST(NULL AS date) AS batch_date", *total_exprs)
    )


def daily_deltas(requests: DataFrame) -> DataFrame:
    """Return the daily change in totals for each course affected by `requests`.

    `requests` are valid rows of `match_grade_requests` with a `batch_date`, and must include every request
    for their enrollments. They are first reduced to one per enrollment and day to keep the window small.
    """
    daily_changes = net_changes(
        requests, "enrollment_id", "batch_date", "course_id", "old_status", "old_grade"
    )
    lag_window = "IGNORE NULLS OVER (PARTITION BY enrollment_id ORDER BY batch_date)"
    transitions = daily_changes.selectExpr(
        "*",
        f"coalesce(lag(new_status) {lag_window}, old_status) AS status_before",
        f"coalesce(lag(new_grade) {lag_window}, old_grade) AS grade_before",
    )
    before = _contribution_exprs("status_before", "grade_before")
    after = _contribution_exprs("coalesce(new_status, status_before)", "new_grade")
    delta_exprs = (f"sum({after[name]} - {before[name]}) AS {name}" for name in _TOTALS)
    return transitions.groupBy("course_id", "batch_date").agg(*exprs(*delta_exprs))


def negate_deltas(deltas: DataFrame) -> DataFrame:
    """Return deltas that reverse the given ones."""
    return deltas.selectExpr(
        "course_id", "batch_date", *(f"-{name} AS {name}" for name in _TOTALS)
    )


def totals_by_day(deltas: DataFrame) -> DataFrame:
    """Return each course's running totals for every day on which it has a delta."""
    per_day = deltas.groupBy("batch_date", "course_id").agg(*exprs(*sums(*_TOTALS)))
    running_window = "OVER (PARTITION BY course_id ORDER BY batch_date NULLS FIRST)"
    totals = per_day.selectExpr(
        "batch_date",
        "course_id",
        *(f"sum({name}) {running_window} AS {name}" for name in _TOTALS),
    )
    return totals.where("batch_date IS NOT NULL")


def _contribution_exprs(status: str, grade: str) -> dict[str, str]:
    """Return SQL expressions for one enrollment's contribution to each total."""
    counts = [f"IF({status} = '{value}', 1, 0)" for value in STATUSES]
    points = grade_points(grade)
    return dict(
        zip(_TOTALS, [*counts, f"IF({points} IS NULL, 0, 1)", f"coalesce({points}, 0)"])
    )
