"""DuckDB reference SQL for the `dashboard` queries."""

from rollbook.queries.reporting_sql import (
    ACTIVE_BY_LEVEL,
    COURSES_PER_TEACHER,
    STATUS_DISTRIBUTION,
    STUDENTS_PER_COURSE,
)
from rollbook.queries.shared_sql import STATUS_COUNTS

_TEACHER_NAMES = (
    "(SELECT id, concat_ws(' ', first_name, last_name) AS name FROM teacher)"
)

_ENROLLMENT_HISTORIES = """(
    SELECT student_id, enrollment.id AS enrollment_id, title AS course_title, level,
        enrollment_date, status, final_grade
    FROM enrollment JOIN course ON course.id = course_id)"""

_ENROLLMENT_LABEL = (
    "course_title || ' | ' || status || ' | ' || coalesce(final_grade, '—')"
)


def _overview_sql(condition: str) -> str:
    return f"""
        SELECT course.id, title, level, start_date, end_date, name AS teacher_name, {STATUS_COUNTS}
        FROM course
        JOIN {_TEACHER_NAMES} named ON named.id = teacher_id
        LEFT JOIN enrollment e ON course_id = course.id
        WHERE {condition}
        GROUP BY ALL"""


def _search_page_sql(term: str) -> str:
    return f"""(
        SELECT row_number() OVER (ORDER BY last_name, first_name, id)::INTEGER AS position,
            id AS student_id, * EXCLUDE (id)
        FROM student
        WHERE contains(lower(email), '{term}') OR contains(lower(first_name || ' ' || last_name), '{term}')
        QUALIFY position <= 50)"""


COURSE_OVERVIEW = f"""
    FROM ({_overview_sql("level IN ('Beginner', 'Intermediate', 'Advanced')")})
    WHERE start_date BETWEEN (SELECT min(start_date) FROM course) AND (SELECT max(start_date) FROM course)
    ORDER BY start_date, id"""

COURSE_OVERVIEW_FOR_TEACHER = f"""
    SELECT *, CASE WHEN row_number() OVER largest <= 10 THEN row_number() OVER largest END::INTEGER AS chart_rank
    FROM ({_overview_sql(f"teacher_id = (SELECT min(id) FROM {_TEACHER_NAMES} WHERE name = 'Tavik Orlund')")})
    WHERE level IN ('Beginner', 'Advanced') AND year(start_date) = 2024
    WINDOW largest AS (ORDER BY total_enrollments DESC, id)
    ORDER BY start_date, id"""

TOP_COURSES_BY_ENROLLMENT = f"""
    FROM ({_overview_sql("year(start_date) IN (2023, 2024)")}) ORDER BY total_enrollments DESC, id LIMIT 10"""

COURSE_START_BOUNDS = "SELECT min(start_date) AS min_start_date, max(start_date) AS max_start_date FROM course"

TEACHER_DIRECTORY = f"FROM {_TEACHER_NAMES} ORDER BY name, id"

RESOLVE_TEACHER = f"SELECT name, min(id) AS id, count(*) AS namesakes FROM {_TEACHER_NAMES} GROUP BY name"

COURSE_CATALOG = "SELECT * EXCLUDE (description, credits), format('{} (#{})', title, id) AS label FROM course"

SAMPLE_STUDENTS = "FROM student ORDER BY id LIMIT 10"

SEARCH_STUDENTS = r"""
    WITH terms(term, pattern) AS (VALUES
        ('l orl', 'l orl'), ('ÉLODRA', 'élodra'), ('o''q', 'o''q'), ('tav%lund', 'tav.*lund'),
        ('mirel_', 'mirel.'), ('mirel\_', 'mirel_'), ('mir\el', 'mirel'), ('23@', '23@'))
    SELECT term, row_number() OVER (PARTITION BY term ORDER BY last_name, first_name, id)::INTEGER AS position,
        student.*
    FROM terms JOIN student
        ON regexp_matches(lower(first_name || ' ' || last_name), pattern, 's')
        OR regexp_matches(lower(email), pattern, 's')
    QUALIFY position <= 50"""

STUDENT_SEARCH_WITH_HISTORY = f"""
    WITH page AS {_search_page_sql("van")}
    SELECT position, (SELECT count(*) FROM page)::INTEGER AS found, * EXCLUDE (position)
    FROM page LEFT JOIN {_ENROLLMENT_HISTORIES} USING (student_id)
    ORDER BY position, enrollment_date DESC, enrollment_id"""

STUDENT_ENROLLMENTS = f"""
    SELECT * EXCLUDE (student_id, enrollment_id) FROM {_ENROLLMENT_HISTORIES}
    WHERE student_id = 23 ORDER BY enrollment_date DESC, enrollment_id"""

STUDENTS_FOR_GRADING = f"""
    SELECT student_id AS id, first_name, last_name, email, concat_ws(' ', first_name, last_name, email) AS label
    FROM {_search_page_sql("orlund")} ORDER BY position"""

ENROLLMENTS_FOR_GRADING = f"""
    SELECT enrollment_id AS id, * EXCLUDE (student_id, enrollment_id), {_ENROLLMENT_LABEL} AS label
    FROM {_ENROLLMENT_HISTORIES} WHERE student_id = 23 ORDER BY enrollment_date DESC, enrollment_id"""

GRADING_WORKSHEET = f"""
    SELECT student_id, concat_ws(' ', first_name, last_name, email) AS student_label,
        histories.* EXCLUDE (student_id), {_ENROLLMENT_LABEL} AS enrollment_label
    FROM {_search_page_sql("orlund")} LEFT JOIN {_ENROLLMENT_HISTORIES} histories USING (student_id)
    ORDER BY position, enrollment_date DESC, enrollment_id"""

INSIGHT_PREVIEW = f"""
    WITH bars(report, id, label, amount) AS (
        SELECT 'students_per_course', * FROM ({STUDENTS_PER_COURSE})
        UNION ALL SELECT 'courses_per_teacher', * FROM ({COURSES_PER_TEACHER})
        UNION ALL SELECT 'status_distribution', NULL, * FROM ({STATUS_DISTRIBUTION})
        UNION ALL SELECT 'active_by_level', NULL, * FROM ({ACTIVE_BY_LEVEL}))
    SELECT report, row_number() OVER (PARTITION BY report ORDER BY amount DESC, label, id)::INTEGER AS position,
        id, label, amount, count(*) OVER (PARTITION BY report) AS total_rows
    FROM bars QUALIFY position <= 10"""
