"""Status counts, grade points and averages."""

from __future__ import annotations

from rollbook.model import STATUSES

# Grade points by letter grade.
POINTS = {"A": 5, "B": 4, "C": 3, "D": 2, "E": 1, "F": 0}

STATUS_COUNT_NAMES = ("total_enrollments", *(f"{status}_count" for status in STATUSES))

# Aggregates over enrollment rows. An unknown status counts only in the total.
STATUS_COUNTS = (
    "count(*) AS total_enrollments",
    *(f"count_if(status = '{status}') AS {status}_count" for status in STATUSES),
)


def grade_points(grade_col: str = "final_grade") -> str:
    """Return SQL that maps a letter grade to points, or to null unless it exactly matches one of A-F."""
    when_clauses = " ".join(
        f"WHEN '{letter}' THEN {points}" for letter, points in POINTS.items()
    )
    return f"CASE {grade_col} {when_clauses} END"


def rounded_average(total: str, count: str) -> str:
    """Return SQL for `total / count` rounded half-up to two decimal places, or null if `count` is 0.

    Uses integer division in hundredths. A floating-point mean rounds ties such as 41/40
    incorrectly, and a decimal mean would introduce double rounding.
    """
    hundredths = f"(200 * CAST({total} AS decimal(20, 0)) + {count}) DIV (2 * nullif({count}, 0))"
    return f"CAST(({hundredths}) * 0.01 AS decimal(3, 2))"


def zero_if_missing(*columns: str) -> list[str]:
    """Return SQL expressions that coalesce null counts from an outer join to 0."""
    return [f"coalesce({column}, 0) AS {column}" for column in columns]


def sums(*columns: str) -> list[str]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [f"sum({column}) AS {column}" for column in columns]
