"""DuckDB SQL defining the expected results of the `requests` queries."""

from rollbook.queries.analysis_sql import DUPLICATE_STUDENT_GROUPS
from rollbook.queries.shared_sql import (
    REGISTRATION_FORMS,
    GRADE_REQUESTS,
    GRADE_POINTS_SQL,
    STATUS_COUNTS,
)


def _next_id_sql(table: str, condition: str, order_by: str) -> str:
    """Return SQL that assigns sequential ids to rows matching `condition`, starting after the max id of `table`."""
    row_number = f"row_number() OVER (PARTITION BY {condition} ORDER BY {order_by})"
    return f"CASE WHEN {condition} THEN (SELECT coalesce(max(id), 0) FROM {table}) + {row_number} END"


_REGISTRATION_OUTCOMES = f"""
    SELECT *, {_next_id_sql("student", "outcome = 'created'", "request_id")} AS student_id
    FROM (
        SELECT *, CASE
            WHEN defect IS NOT NULL THEN defect
            WHEN email IN (SELECT email FROM student) THEN 'email_taken'
            WHEN request_id > min(request_id) OVER (PARTITION BY email, defect) THEN 'email_taken'
            ELSE 'created' END AS outcome
        FROM ({REGISTRATION_FORMS}))"""

ADD_STUDENTS = f"""
    WITH forms AS ({_REGISTRATION_OUTCOMES})
    SELECT request_id, forms.outcome, created.student_id AS id,
        created.first_name, created.last_name, created.email, created.registration_date
    FROM forms LEFT JOIN (FROM forms WHERE outcome = 'created') created USING (request_id)"""

REGISTER_AND_ENROLL = f"""
    WITH forms AS ({_REGISTRATION_OUTCOMES}),
    entries AS (
        SELECT request_id, list_position(course_ids, course_id) AS item, student_id, course_id,
            course_id NOT IN (SELECT id FROM course) AS missing
        FROM (SELECT *, unnest(list_distinct(course_ids)) AS course_id FROM forms WHERE outcome = 'created')),
    decided AS (
        SELECT *, CASE
            WHEN bool_or(missing) OVER earlier THEN 'skipped'
            WHEN missing THEN 'unknown_course'
            ELSE 'enrolled' END AS outcome
        FROM entries
        WINDOW earlier AS (PARTITION BY request_id ORDER BY item ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT request_id, item, outcome, student_id, course_id,
        {_next_id_sql("enrollment", "outcome = 'enrolled'", "request_id, item")} AS enrollment_id,
        CASE WHEN outcome = 'enrolled' THEN DATE '2025-01-15' END AS stored_date
    FROM decided
    UNION ALL
    SELECT request_id, 0, outcome, student_id, NULL, NULL, CASE WHEN outcome = 'created' THEN registration_date END
    FROM forms"""

UPDATE_GRADES = f"""
    SELECT e.id, student_id, course_id, enrollment_date,
        coalesce(last(r.status ORDER BY request_id) FILTER (valid AND r.status IS NOT NULL), e.status) AS status,
        coalesce(last(r.final_grade ORDER BY request_id) FILTER (valid), e.final_grade) AS final_grade,
        count(*) FILTER (valid) AS applied, count(*) FILTER (NOT valid) AS refused
    FROM enrollment e LEFT JOIN ({GRADE_REQUESTS}) r ON enrollment_id = e.id
    GROUP BY e.id, student_id, course_id, enrollment_date, e.status, e.final_grade"""

# Each enrollment's current row (with a null request_id), unioned with its valid grade requests.
_GRADE_EVENTS = f"""
    SELECT id AS enrollment_id, status, final_grade, NULL AS request_id, NULL AS submitted_at FROM enrollment
    UNION ALL
    SELECT enrollment_id, status, final_grade, request_id, submitted_at FROM ({GRADE_REQUESTS})
    WHERE valid AND enrollment_id IN (SELECT id FROM enrollment)"""

_REQUEST_ORDER_WINDOW = (
    "WINDOW in_order AS (PARTITION BY enrollment_id ORDER BY request_id NULLS FIRST)"
)

GRADE_CHANGE_HISTORY = f"""
    WITH states AS (
        SELECT * REPLACE (last_value(status IGNORE NULLS) OVER in_order AS status)
        FROM ({_GRADE_EVENTS}) {_REQUEST_ORDER_WINDOW}),
    versions AS (
        FROM states {_REQUEST_ORDER_WINDOW}
        QUALIFY [status, final_grade] IS DISTINCT FROM lag([status, final_grade]) OVER in_order)
    SELECT enrollment_id, (row_number() OVER in_order - 1)::INTEGER AS version, status, final_grade, request_id,
        submitted_at AS changed_at, lead(request_id) OVER in_order AS replaced_by
    FROM versions {_REQUEST_ORDER_WINDOW}"""

REFRESH_COURSE_COUNTS = f"""
    WITH changes AS (
        SELECT happened.*, course_id, submitted_at::DATE AS changed_on
        FROM ({_GRADE_EVENTS}) happened JOIN enrollment ON id = enrollment_id),
    batches AS (SELECT DISTINCT changed_on AS batch_date, course_id FROM changes WHERE changed_on IS NOT NULL),
    states AS (
        SELECT batch_date, course_id, enrollment_id AS id,
            last(status ORDER BY changed_on NULLS FIRST, request_id) FILTER (status IS NOT NULL) AS status,
            last(final_grade ORDER BY changed_on NULLS FIRST, request_id) AS final_grade
        FROM batches JOIN changes USING (course_id)
        WHERE changed_on IS NULL OR changed_on <= batch_date
        GROUP BY ALL)
    SELECT * EXCLUDE (total_enrollments) FROM (
        SELECT batch_date, course_id, {STATUS_COUNTS},
            count({GRADE_POINTS_SQL}) AS graded_count, coalesce(sum({GRADE_POINTS_SQL}), 0)::BIGINT AS grade_points
        FROM states e GROUP BY ALL)"""

ENROLL_STUDENTS = f"""
    SELECT *, {_next_id_sql("enrollment", "outcome = 'enrolled'", "request_id")} AS enrollment_id,
        CASE WHEN outcome = 'enrolled' THEN DATE '2025-01-15' END AS enrollment_date,
        CASE WHEN outcome = 'enrolled' THEN 'active' END AS status
    FROM (
        SELECT DISTINCT request_id, CASE
            WHEN NOT EXISTS (FROM student WHERE id = student_id) THEN 'unknown_student'
            WHEN NOT EXISTS (FROM course WHERE id = course_id) THEN 'unknown_course'
            ELSE 'enrolled' END AS outcome, student_id, course_id
        FROM admin_request WHERE kind = 'enroll')"""


def _delete_outcomes_sql(table: str) -> str:
    return f"""
        SELECT id,
            CASE WHEN target.id IS NULL THEN 'kept' WHEN {table}.id IS NULL THEN 'unknown' ELSE 'deleted' END AS outcome
        FROM {table} FULL JOIN (
            SELECT DISTINCT {table}_id AS id FROM admin_request WHERE kind = 'delete_{table}' AND {table}_id IS NOT NULL
        ) target USING (id)"""


def _cascade_delete_sql(table: str) -> str:
    return f"""
        WITH parents AS ({_delete_outcomes_sql(table)})
        SELECT '{table}' AS table_name, * FROM parents
        UNION ALL
        SELECT 'enrollment', id, if({table}_id IN (SELECT id FROM parents WHERE outcome = 'deleted'), 'deleted', 'kept')
        FROM enrollment"""


DELETE_STUDENTS = _cascade_delete_sql("student")
DELETE_COURSES = _cascade_delete_sql("course")
DELETE_TEACHERS = f"""
    SELECT id, if(outcome = 'deleted' AND id IN (SELECT teacher_id FROM course), 'restricted', outcome) AS outcome
    FROM ({_delete_outcomes_sql("teacher")})"""


def _replay_ctes(student_table: str, enrollment_table: str) -> str:
    """Return the CTEs that replay the admin queue against the given student and enrollment tables.

    A row's `until` is the id of the request that deletes it, or the max bigint if it is never deleted.
    """
    until_expr = "coalesce(min(request_id), 9223372036854775807) AS until"
    return f"""
    queue AS (SELECT DISTINCT * FROM admin_request),
    student_life AS (
        SELECT id, {until_expr} FROM {student_table} LEFT JOIN queue ON kind = 'delete_student' AND student_id = id GROUP BY ALL),
    course_life AS (
        SELECT id, course.teacher_id, {until_expr}
        FROM course LEFT JOIN queue ON kind = 'delete_course' AND course_id = id GROUP BY ALL),
    teacher_deletes AS (
        SELECT request_id, teacher_id,
            EXISTS (FROM course_life c WHERE c.teacher_id = queue.teacher_id AND until > request_id) AS teaches
        FROM queue WHERE kind = 'delete_teacher' AND teacher_id IN (SELECT id FROM teacher)),
    outcomes AS (
        SELECT queue.*, CASE
            WHEN kind = 'enroll' THEN if(request_id < s.until AND request_id < c.until, 'applied', 'not_found')
            WHEN kind = 'delete_student' THEN if(request_id = s.until, 'applied', 'not_found')
            WHEN kind = 'delete_course' THEN if(request_id = c.until, 'applied', 'not_found')
            WHEN kind IS DISTINCT FROM 'delete_teacher' THEN 'bad_kind'
            WHEN request_id IN (SELECT request_id FROM teacher_deletes WHERE teaches) THEN 'restricted'
            WHEN request_id IN (SELECT min(request_id) FROM teacher_deletes WHERE NOT teaches GROUP BY teacher_id)
                THEN 'applied'
            ELSE 'not_found' END AS outcome
        FROM queue LEFT JOIN student_life s ON s.id = student_id LEFT JOIN course_life c ON c.id = course_id),
    numbered AS (
        SELECT *, {_next_id_sql(enrollment_table, "(kind = 'enroll' AND outcome = 'applied')", "request_id")} AS enrollment_id
        FROM outcomes),
    enrollment_life AS (
        SELECT e.*, nullif(least(s.until, c.until), 9223372036854775807) AS removed_by
        FROM (
            SELECT id, student_id, course_id, status, final_grade FROM {enrollment_table}
            UNION ALL
            SELECT enrollment_id, student_id, course_id, 'active', NULL FROM numbered WHERE enrollment_id IS NOT NULL
        ) e LEFT JOIN student_life s ON s.id = student_id LEFT JOIN course_life c ON c.id = course_id)"""


REPLAY_ADMIN_REQUESTS = f"""
    WITH {_replay_ctes("student", "enrollment")}
    SELECT request_id, kind, outcome, enrollment_id,
        (SELECT count(*) FROM enrollment_life WHERE removed_by = request_id) AS removed_enrollments
    FROM numbered"""

APPLY_REQUEST_BATCH = f"""
    WITH registered AS ({REGISTER_AND_ENROLL}),
    all_students AS (SELECT id FROM student UNION ALL SELECT student_id FROM registered WHERE outcome = 'created'),
    all_enrollments AS (
        SELECT id, student_id, course_id, status, final_grade FROM ({UPDATE_GRADES})
        UNION ALL
        SELECT enrollment_id, student_id, course_id, 'active', NULL FROM registered WHERE outcome = 'enrolled'),
    {_replay_ctes("all_students", "all_enrollments")}
    SELECT c.id, {STATUS_COUNTS}, count(final_grade) AS graded_count, max(e.id) AS last_enrollment_id
    FROM course_life c LEFT JOIN enrollment_life e ON course_id = c.id AND removed_by IS NULL
    WHERE c.until = 9223372036854775807
    GROUP BY ALL"""

MERGE_DUPLICATE_STUDENTS = f"""
    WITH people AS MATERIALIZED ({DUPLICATE_STUDENT_GROUPS}),
    moved AS (
        SELECT e.*, coalesce(group_id, student_id) AS person,
            min(e.id) OVER (
                PARTITION BY coalesce(group_id, student_id), course_id, enrollment_date, status, final_grade) AS kept_id
        FROM enrollment e LEFT JOIN people ON people.id = student_id)
    SELECT 'student' AS table_name, id, group_id AS kept_id, NULL::BIGINT AS student_id,
        if(id = group_id, 'kept', 'removed') AS outcome
    FROM people
    UNION ALL
    SELECT 'enrollment', id, kept_id, person,
        CASE WHEN id <> kept_id THEN 'removed' WHEN person <> student_id THEN 'moved' ELSE 'kept' END
    FROM moved"""
