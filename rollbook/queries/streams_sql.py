"""DuckDB SQL defining the expected results of the `streams` queries after all input is processed."""

from rollbook.queries.requests_sql import UPDATE_GRADES
from rollbook.queries.shared_sql import (
    REGISTRATION_FORMS,
    GRADE_REQUESTS,
    STATUS_COUNTS,
)
from rollbook.queries.transfer_sql import validated_records_sql

STREAM_COURSE_OVERVIEW = f"""
    SELECT course.id, title, concat_ws(' ', first_name, last_name) AS teacher_name, {STATUS_COUNTS},
        max(enrollment_date) AS last_enrollment_date
    FROM enrollment e JOIN course ON course.id = course_id JOIN teacher ON teacher.id = teacher_id
    GROUP BY ALL"""

STREAM_ENROLL_REQUESTS_HOURLY = """
    SELECT course_id, date_trunc('hour', submitted_at) AS hour_start, count(DISTINCT request_id) AS requests
    FROM admin_request WHERE kind = 'enroll' AND course_id IN (SELECT id FROM course) GROUP BY ALL"""

STREAM_CSV_INGEST = f"""
    SELECT id, student_id, course_id, enrollment_date, status, final_grade, record_id
    FROM {validated_records_sql("enrollment")} WHERE valid
    QUALIFY record_id = min(record_id) OVER (PARTITION BY id)"""

STREAM_REGISTRATIONS = f"""
    SELECT email, request_id, first_name, last_name, registration_date, count(*) OVER (PARTITION BY email) AS attempts
    FROM ({REGISTRATION_FORMS}) ANTI JOIN student USING (email) WHERE defect IS NULL
    QUALIFY request_id = min(request_id) OVER (PARTITION BY email)"""

STREAM_UPDATE_GRADES = f"""
    SELECT enrollment_id, status, final_grade, last_request_id
    FROM ({UPDATE_GRADES}) JOIN (
        SELECT enrollment_id, max(request_id) AS last_request_id FROM ({GRADE_REQUESTS}) WHERE valid GROUP BY ALL
    ) ON enrollment_id = id"""
