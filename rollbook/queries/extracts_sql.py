"""DuckDB reference SQL for the `extracts` queries."""

from rollbook.model import COLUMNS, TABLES
from rollbook.queries.shared_sql import (
    COURSE_IS_VALID,
    DATE_ALLOWED,
    GRADE_ALLOWED,
    LEVEL_ALLOWED,
    PERSON_LENGTHS_VALID,
    STATUS_ALLOWED,
)

# Each rule is a tuple of (table, rule name, SQL predicate matching the staged rows that violate it).
_Rule = tuple[str, str, str]


def _is_duplicate_sql(table: str, column: str) -> str:
    return f"{column} IN (SELECT {column} FROM staged_{table} GROUP BY ALL HAVING count(*) > 1)"


_NOT_NULL_RULES = [
    (table, f"not_null:{column}", f"{column} IS NULL")
    for table, columns in (
        ("teacher", "first_name last_name email"),
        ("student", "first_name last_name email registration_date"),
        ("course", "title level credits teacher_id"),
        ("enrollment", "student_id course_id enrollment_date status"),
    )
    for column in columns.split()
]
_LENGTH_RULES = [
    (table, f"length:{column}", f"regexp_matches({column}[{max_length + 1}:], '[^ ]')")
    for table, column, max_length in (
        ("teacher", "first_name", 50),
        ("teacher", "last_name", 50),
        ("teacher", "email", 100),
        ("student", "first_name", 50),
        ("student", "last_name", 50),
        ("student", "email", 100),
        ("course", "title", 100),
        ("course", "level", 20),
        ("enrollment", "status", 20),
        ("enrollment", "final_grade", 5),
    )
]
_DOMAIN_RULES = [
    ("student", "chk_student_registration_date", f"NOT {DATE_ALLOWED}"),
    ("course", "chk_course_level", f"NOT {LEVEL_ALLOWED}"),
    ("course", "chk_course_dates", "end_date < start_date"),
    ("course", "chk_course_credits", "credits < 1"),
    ("enrollment", "chk_enrollment_status", f"NOT {STATUS_ALLOWED}"),
    ("enrollment", "chk_enrollment_grade", f"NOT {GRADE_ALLOWED}"),
]
_PRIMARY_KEY_RULES = [
    (table, "primary_key", f"id IS NULL OR {_is_duplicate_sql(table, 'id')}")
    for table in TABLES
]
_UNIQUE_EMAIL_RULES = [
    (table, "unique:email", _is_duplicate_sql(table, "email"))
    for table in ("teacher", "student")
]
_FOREIGN_KEY_RULES = [
    (
        child,
        f"fk_{child}_{parent}",
        f"{parent}_id IS NOT NULL AND NOT EXISTS (FROM staged_{parent} parent WHERE parent.id = {parent}_id)",
    )
    for child, parent in (
        ("course", "teacher"),
        ("enrollment", "student"),
        ("enrollment", "course"),
    )
]


def _violations_sql(rules: list[_Rule]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, row_no, id AS row_id FROM staged_{table} WHERE {predicate}"
        for table, rule, predicate in rules
    )


CHECK_NOT_NULL = _violations_sql(_NOT_NULL_RULES)
CHECK_PRIMARY_KEYS = _violations_sql(_PRIMARY_KEY_RULES)
CHECK_UNIQUE_EMAILS = _violations_sql(_UNIQUE_EMAIL_RULES)
CHECK_FOREIGN_KEYS = _violations_sql(_FOREIGN_KEY_RULES)
CHECK_DOMAINS = _violations_sql(_DOMAIN_RULES)
CHECK_LENGTHS = _violations_sql(_LENGTH_RULES)

INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, (SELECT count(*) FROM staged_{table}) AS rows_checked,
            count(*) AS violations, min(row_no) AS first_row_no
        FROM staged_{table} WHERE {predicate}"""
    for table, rule, predicate in _NOT_NULL_RULES
    + _LENGTH_RULES
    + _DOMAIN_RULES
    + _PRIMARY_KEY_RULES
    + _UNIQUE_EMAIL_RULES
    + _FOREIGN_KEY_RULES
)

_LATEST_PER_ID = "QUALIFY row_no = max(row_no) OVER (PARTITION BY id)"


def _reconcile_sql(table: str) -> str:
    column_diffs = ", ".join(
        f"CASE WHEN staged.{column} IS DISTINCT FROM held.{column} THEN '{column}' END"
        for column in COLUMNS[table]
    )
    return f"""
        SELECT '{table}' AS table_name, staged.id, row_no,
            CASE WHEN held.id IS NULL THEN 'new'
                WHEN coalesce({column_diffs}) IS NULL THEN 'same' ELSE 'changed' END AS state,
            CASE WHEN state = 'changed' THEN concat_ws(',', {column_diffs}) END AS changed_columns
        FROM (FROM staged_{table} WHERE id IS NOT NULL {_LATEST_PER_ID}) staged
        LEFT JOIN {table} held ON held.id = staged.id"""


RECONCILE_STAGED_TABLES = " UNION ALL ".join(map(_reconcile_sql, TABLES))


def _merge_sql(table: str, source_sql: str) -> str:
    return f"""
        WITH changes AS (SELECT * EXCLUDE (row_no) FROM ({source_sql}) EXCEPT FROM {table})
        SELECT *, CASE WHEN id IN (SELECT id FROM {table}) THEN 'updated' ELSE 'inserted' END AS outcome FROM changes
        UNION ALL SELECT *, 'unchanged' FROM {table} ANTI JOIN changes USING (id)"""


def _accepted_people_sql(table: str, valid_predicate: str) -> str:
    return f"""
    FROM (
        SELECT * REPLACE (first_name[:50] AS first_name, last_name[:50] AS last_name, email[:100] AS email)
        FROM staged_{table} WHERE {valid_predicate} AND {PERSON_LENGTHS_VALID} {_LATEST_PER_ID}
    ) candidate
    WHERE NOT EXISTS (FROM {table} held WHERE held.email = candidate.email AND held.id <> candidate.id)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY email)"""


MERGE_STAGED_TEACHERS = _merge_sql(
    "teacher", _accepted_people_sql("teacher", "COLUMNS(* EXCLUDE (bio)) IS NOT NULL")
)

MERGE_STAGED_STUDENTS = _merge_sql(
    "student",
    _accepted_people_sql("student", f"COLUMNS(*) IS NOT NULL AND {DATE_ALLOWED}"),
)

MERGE_STAGED_COURSES = _merge_sql(
    "course",
    f"""
    SELECT * REPLACE (title[:100] AS title) FROM staged_course
    WHERE id IS NOT NULL AND {COURSE_IS_VALID} AND teacher_id IN (SELECT id FROM teacher)
    {_LATEST_PER_ID}""",
)

MERGE_STAGED_ENROLLMENTS = _merge_sql(
    "enrollment",
    f"""
    FROM staged_enrollment
    WHERE id IS NOT NULL AND enrollment_date IS NOT NULL AND status IS NOT NULL
        AND {STATUS_ALLOWED} AND {GRADE_ALLOWED}
        AND student_id IN (SELECT id FROM student) AND course_id IN (SELECT id FROM course)
    {_LATEST_PER_ID}""",
)

ASSIGN_IDS = """
    SELECT row_no,
        (SELECT greatest(max(id), 0) FROM enrollment)
        + row_number() OVER (ORDER BY enrollment_date NULLS LAST, row_no) AS new_id
    FROM staged_enrollment"""
