"""Search for students by partial name or email.

Terms use SQL LIKE syntax: `%` matches any sequence of characters, `_` matches one character, and a
backslash escapes the next character. Matching ignores case, but not accents or whitespace. An empty
term matches nothing. A search returns one page: the first matches by last name, first name and id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when

from rollbook.functions.sql import exprs
from rollbook.functions.text import FULL_NAME, contains_term, fold_case
from rollbook.model import COLUMNS, Database
from rollbook.operators.listings import (
    ENROLLMENT_LABEL,
    HISTORY_COLUMNS,
    NEWEST_FIRST,
    STUDENT_LABEL,
    with_course_details,
)
from rollbook.plans.joins import filter_by_keys
from rollbook.plans.lineage import checkpoint
from rollbook.plans.ordering import top_n_rows, top_n_rows_per_group

PAGE_SIZE = 50

_NAME_ORDER = ("last_name", "first_name", "id")


def search_students(db: Database, term: str, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the first page of students that match `term`."""
    return _find_matching_students(db, term).orderBy(*_NAME_ORDER).limit(limit)


def search_students_by_terms(
    db: Database, terms: Sequence[str], limit: int = PAGE_SIZE
) -> DataFrame:
    """Run several searches in one scan of the student table, adding each row's `term` and `position`."""
    match_exprs = [
        when(_matches_term(term), lit(term)) for term in dict.fromkeys(terms)
    ]
    exploded = _get_searchable_students(db).withColumn(
        "term", explode(array(*match_exprs).cast("array<string>"))
    )
    matches = exploded.where("term IS NOT NULL").select("term", *COLUMNS["student"])
    return top_n_rows_per_group(matches, "term", _NAME_ORDER, limit).select(
        "term", "position", *COLUMNS["student"]
    )


def students_for_grading(db: Database, term: str, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the first page of matching students with their display labels for the grading form."""
    matches = search_students(db, term, limit)
    return matches.selectExpr(
        "id", "first_name", "last_name", "email", f"{STUDENT_LABEL} AS label"
    )


def student_search_with_history(
    db: Database, term: str, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page of matching students with their enrollments, newest first.

    `found` is the number of students on the page. A student without enrollments has one row.
    """
    student_columns = (
        "student_id",
        "first_name",
        "last_name",
        "email",
        "registration_date",
    )
    page = _get_page_with_history(db, term, limit)
    return page.select(
        "position", "found", *student_columns, "enrollment_id", *HISTORY_COLUMNS
    )


def grading_worksheet(db: Database, term: str, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the grading form's selection options: matching students and their enrollments."""
    return _get_page_with_history(db, term, limit).selectExpr(
        "student_id",
        f"{STUDENT_LABEL} AS student_label",
        "enrollment_id",
        *HISTORY_COLUMNS,
        f"IF(enrollment_id IS NULL, NULL, {ENROLLMENT_LABEL}) AS enrollment_label",
    )


def _get_searchable_students(db: Database) -> DataFrame:
    """Add case-folded name and email columns. Matching on the full name also covers first and last names."""
    folded_exprs = (
        f"{fold_case(FULL_NAME)} AS folded_name",
        f"{fold_case('email')} AS folded_email",
    )
    return db.student.selectExpr("*", *folded_exprs)


def _matches_term(term: str) -> Column:
    if not term:
        return lit(False)
    return contains_term("folded_name", term) | contains_term("folded_email", term)


def _find_matching_students(db: Database, term: str) -> DataFrame:
    return (
        _get_searchable_students(db)
        .where(_matches_term(term))
        .select(*COLUMNS["student"])
    )


def _get_page_with_history(db: Database, term: str, limit: int) -> DataFrame:
    """Run the search once, then read and join enrollments only for the students on the page."""
    ranked = top_n_rows(_find_matching_students(db, term), _NAME_ORDER, limit)
    page = checkpoint(ranked.withColumnsRenamed({"id": "student_id", "kept": "found"}))
    enrollment = filter_by_keys(db.enrollment, page, "student_id")
    with_history = page.join(with_course_details(enrollment, db), "student_id", "left")
    return with_history.orderBy("position", *exprs(*NEWEST_FIRST))
