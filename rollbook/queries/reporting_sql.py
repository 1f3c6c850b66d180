"""DuckDB SQL defining the expected results of the `reporting` queries."""

from rollbook.queries.shared_sql import GRADE_POINTS_SQL, rounded_ratio_sql

_JOIN_STUDENT = "JOIN student ON student.id = student_id"
_JOIN_COURSE = "JOIN course ON course.id = course_id"
_JOIN_TEACHER = "JOIN teacher ON teacher.id = teacher_id"
_TEACHER_NAME = "concat_ws(' ', first_name, last_name) AS teacher_name"
_COURSE_SIZE = "(SELECT count(*) FROM enrollment WHERE course_id = course.id)"

STUDENTS_PER_COURSE = f"SELECT id, title, {_COURSE_SIZE} AS student_count FROM course ORDER BY 3 DESC, title, id"

COURSE_ROSTER = f"""
    SELECT student.* EXCLUDE (registration_date), status, final_grade FROM enrollment {_JOIN_STUDENT}
    WHERE course_id = 42 ORDER BY last_name, first_name, student.id, enrollment.id"""

ROSTER_BY_TITLE = f"""
    SELECT title, first_name, last_name, status, final_grade FROM enrollment {_JOIN_STUDENT} {_JOIN_COURSE}
    WHERE contains(lower(title), 'python') ORDER BY title, last_name, enrollment.id"""

TRANSCRIPT_BY_EMAIL = f"""
    SELECT first_name, last_name, email, title AS course_title, level, enrollment_date, status, final_grade
    FROM enrollment {_JOIN_STUDENT} {_JOIN_COURSE}
    WHERE email = 'alice.student23@student.example.com' ORDER BY enrollment_date DESC, enrollment.id"""

STATUS_BY_COURSE = f"""
    SELECT course.id, title, status, count(*) AS count_status FROM enrollment {_JOIN_COURSE}
    GROUP BY ALL ORDER BY title, status, course.id"""

STATUS_BY_TEACHER = f"""
    SELECT teacher_id, {_TEACHER_NAME}, status, count(*) AS count_status
    FROM enrollment {_JOIN_COURSE} {_JOIN_TEACHER} WHERE teacher_id = 5 GROUP BY ALL ORDER BY status"""

UPCOMING_COURSES = f"""
    SELECT course.id, title, level, start_date, end_date, {_TEACHER_NAME} FROM course {_JOIN_TEACHER}
    WHERE start_date > DATE '2025-01-15' ORDER BY start_date, course.id"""

ONGOING_COURSES = f"""
    SELECT id, title, level, start_date, end_date, {_COURSE_SIZE} AS enrolled_students FROM course
    WHERE DATE '2025-01-15' BETWEEN start_date AND end_date ORDER BY start_date, id"""

TOP_COURSES_BY_COMPLETION = f"""
    SELECT id, title, count_status AS completed_count FROM ({STATUS_BY_COURSE})
    WHERE status = 'completed' ORDER BY 3 DESC, id LIMIT 10"""

AVERAGE_GRADE_BY_COURSE = f"""
    SELECT course.id, title, {rounded_ratio_sql(f"sum({GRADE_POINTS_SQL})", f"count({GRADE_POINTS_SQL})")} AS avg_grade_points
    FROM enrollment {_JOIN_COURSE}
    GROUP BY course.id, title HAVING count(final_grade) > 0 ORDER BY 3 DESC NULLS FIRST, course.id"""

STATUS_DISTRIBUTION = "SELECT status, count(*) AS enrollment_count FROM enrollment GROUP BY ALL ORDER BY 2 DESC, 1"

ACTIVE_BY_LEVEL = f"""
    SELECT level, count(*) AS active_enrollments FROM enrollment {_JOIN_COURSE}
    WHERE status = 'active' GROUP BY ALL ORDER BY 2 DESC, 1"""

COURSES_PER_TEACHER = f"""
    SELECT id, {_TEACHER_NAME}, (SELECT count(*) FROM course WHERE teacher_id = teacher.id) AS course_count
    FROM teacher ORDER BY 3 DESC, 2, 1"""

TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ("teacher", "student", "course", "enrollment")
)

ALL_TRANSCRIPTS = f"""
    SELECT student_id,
        row_number() OVER (PARTITION BY student_id ORDER BY enrollment_date DESC, enrollment.id)::INTEGER AS line_no,
        email, enrollment.id AS enrollment_id, title AS course_title, level, credits,
        enrollment_date, status, final_grade
    FROM enrollment {_JOIN_STUDENT} {_JOIN_COURSE}"""

ALL_ROSTERS = f"""
    SELECT course_id,
        row_number() OVER (PARTITION BY course_id ORDER BY last_name, first_name, student_id, enrollment.id) AS line_no,
        count(*) OVER (PARTITION BY course_id) AS roster_size,
        enrollment.id AS enrollment_id, student_id, first_name, last_name, status, final_grade
    FROM enrollment {_JOIN_STUDENT} {_JOIN_COURSE}"""

_STANDARD_REPORTS = {
    "students_per_course": STUDENTS_PER_COURSE,
    "course_roster": COURSE_ROSTER,
    "roster_by_title": ROSTER_BY_TITLE,
    "transcript_by_email": TRANSCRIPT_BY_EMAIL,
    "status_by_course": STATUS_BY_COURSE,
    "status_by_teacher": STATUS_BY_TEACHER,
    "upcoming_courses": UPCOMING_COURSES,
    "ongoing_courses": ONGOING_COURSES,
    "top_courses_by_completion": TOP_COURSES_BY_COMPLETION,
    "average_grade_by_course": AVERAGE_GRADE_BY_COURSE,
}

PUBLISH_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({query})"
    for name, query in _STANDARD_REPORTS.items()
)

RUN_SQL = f"""
    SELECT level, status, count(*) AS enrollments, count(DISTINCT teacher_id) AS teachers
    FROM enrollment {_JOIN_STUDENT} {_JOIN_COURSE} {_JOIN_TEACHER}
    WHERE student.last_name = 'O''Quarn' AND level IN ('Beginner', 'Advanced') AND enrollment_date >= DATE '2023-06-01'
    GROUP BY ALL"""
