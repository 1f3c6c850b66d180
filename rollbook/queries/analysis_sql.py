"""DuckDB reference SQL for the `analysis` queries that have exact results."""

from rollbook.queries.shared_sql import (
    GRADE_POINTS_SQL,
    STATUS_COUNTS,
    rounded_ratio_sql,
)

TEACHER_SCORECARD = f"""
    SELECT teacher.id, concat_ws(' ', first_name, last_name) AS teacher_name, count(DISTINCT course.id) AS course_count,
        {STATUS_COUNTS}, count(DISTINCT student_id) AS distinct_students,
        {rounded_ratio_sql(f"sum({GRADE_POINTS_SQL})", f"count({GRADE_POINTS_SQL})")} AS avg_grade_points
    FROM teacher LEFT JOIN course ON teacher_id = teacher.id LEFT JOIN enrollment e ON course_id = course.id
    GROUP BY ALL"""

OVERVIEW_CUBE = f"""
    SELECT teacher_id, level, start_month, count(DISTINCT c.id) AS course_count, {STATUS_COUNTS},
        count(DISTINCT student_id) AS distinct_students
    FROM (SELECT *, date_trunc('month', start_date)::DATE AS start_month FROM course) c
    LEFT JOIN enrollment e ON course_id = c.id
    WHERE start_date IS NOT NULL AND teacher_id IN (SELECT id FROM teacher)
    GROUP BY CUBE (teacher_id, level, start_month) HAVING count(*) > 0"""

STUDENT_STANDING = f"""
    SELECT *, rank() OVER (PARTITION BY cohort_year ORDER BY grade_average DESC) AS cohort_rank
    FROM (
        SELECT student_id, year(registration_date)::INTEGER AS cohort_year, sum(credits)::BIGINT AS graded_credits,
            {rounded_ratio_sql(f"sum({GRADE_POINTS_SQL} * credits::BIGINT)", "sum(credits)")} AS grade_average
        FROM enrollment JOIN student ON student.id = student_id JOIN course ON course.id = course_id
        WHERE {GRADE_POINTS_SQL} IS NOT NULL AND credits > 0 GROUP BY ALL)"""

ONGOING_BY_DAY = """
    SELECT start_date + days::INTEGER AS calendar_date, level, count(*) AS ongoing_courses,
        sum(size)::BIGINT AS enrolled_students
    FROM (
        SELECT start_date, level, (SELECT count(*) FROM enrollment WHERE course_id = course.id) AS size,
            unnest(generate_series(0, end_date - start_date)) AS days
        FROM course)
    GROUP BY ALL"""

STUDENT_PEAK_LOAD = """
    WITH held AS (
        SELECT DISTINCT student_id, course_id, start_date, end_date, credits
        FROM enrollment JOIN course ON course.id = course_id WHERE status <> 'dropped' AND start_date <= end_date)
    SELECT student_id, count(*) AS peak_courses, peak_date, sum(credits)::BIGINT AS peak_credits
    FROM (SELECT DISTINCT student_id, start_date AS peak_date FROM held) JOIN held USING (student_id)
    WHERE peak_date BETWEEN start_date AND end_date
    GROUP BY student_id, peak_date
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY count(*) DESC, peak_date) = 1"""

COHORT_RETENTION = """
    WITH cohorts AS (
        SELECT id AS student_id, date_trunc('month', registration_date)::DATE AS cohort_month,
            count(*) OVER (PARTITION BY date_trunc('month', registration_date)) AS cohort_size
        FROM student)
    SELECT *, enrolling_students / cohort_size AS share
    FROM (
        SELECT cohort_month, date_diff('month', cohort_month, enrollment_date)::INTEGER AS month_offset,
            count(DISTINCT student_id) AS enrolling_students, cohort_size
        FROM enrollment JOIN cohorts USING (student_id) GROUP BY ALL)"""

REPEAT_ENROLLMENTS = """
    SELECT student_id, course_id, count(*) AS attempts, count(*) - count(DISTINCT enrollment_date) AS same_day_repeats,
        min(enrollment_date) AS first_date, max(enrollment_date) AS last_date,
        last(status ORDER BY enrollment_date, id) AS latest_status,
        last(final_grade ORDER BY enrollment_date, id) AS latest_grade
    FROM enrollment GROUP BY ALL HAVING count(*) > 1"""

DUPLICATE_STUDENT_GROUPS = """
    WITH RECURSIVE accounts AS (
        SELECT id, lower(trim(email, ' ')) AS address,
            [lower(trim(first_name, ' ')), lower(trim(last_name, ' ')), registration_date::VARCHAR] AS person
        FROM student),
    links(a, b) AS (
        SELECT id, min(id) OVER (PARTITION BY address) FROM accounts
        UNION SELECT id, min(id) OVER (PARTITION BY person) FROM accounts),
    reached(id, origin) AS (
        SELECT a, a FROM links GROUP BY a HAVING min(b) = a
        UNION SELECT b, origin FROM reached JOIN (FROM links UNION SELECT b, a FROM links) ON a = id WHERE b > origin)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT id, min(origin) AS group_id FROM reached GROUP BY id)"""

SEARCH_REGISTRANTS = """
    SELECT request_id, count(id) AS match_count, min(id) AS first_match_id
    FROM (
        SELECT DISTINCT request_id, lower(first_name || ' ' || last_name) AS term
        FROM registration_request WHERE first_name <> '' AND last_name <> '')
    LEFT JOIN (SELECT id, lower(first_name || ' ' || last_name) AS name FROM student) ON contains(name, term)
    GROUP BY ALL"""

COURSES_TAKEN_TOGETHER = """
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY course_id) AS audience
        FROM (SELECT DISTINCT student_id, course_id FROM enrollment))
    SELECT own.course_id,
        row_number() OVER (PARTITION BY own.course_id ORDER BY count(*) DESC, other.course_id)::INTEGER AS position,
        other.course_id AS other_course_id, count(*) AS shared_students,
        count(*) / (own.audience + other.audience - count(*)) AS similarity
    FROM members own JOIN members other ON own.student_id = other.student_id AND own.course_id <> other.course_id
    GROUP BY own.course_id, other.course_id, own.audience, other.audience
    QUALIFY position <= 5"""

_RANK_ITERATIONS = ",".join(f"""
    scores_{iteration + 1} AS MATERIALIZED (
        SELECT id, 0.15 / (FROM size) + 0.85 * (coalesce(received, 0) + (
            SELECT coalesce(sum(score), 0) FROM scores_{iteration} WHERE id NOT IN (SELECT source FROM edges)
        ) / (FROM size)) AS score
        FROM course LEFT JOIN (
            SELECT target AS id, sum(score * share) AS received
            FROM edges JOIN scores_{iteration} ON id = source GROUP BY target
        ) USING (id))""" for iteration in range(20))

COURSE_PATH_RANK = f"""
    WITH size AS MATERIALIZED (SELECT count(*)::DOUBLE FROM course),
    edges AS MATERIALIZED (
        SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
        FROM (
            SELECT course_id AS source,
                lead(course_id) OVER (PARTITION BY student_id ORDER BY enrollment_date, id) AS target
            FROM enrollment WHERE course_id IN (SELECT id FROM course))
        WHERE source <> target GROUP BY source, target),
    scores_0 AS (SELECT id, 1 / (FROM size) AS score FROM course), {_RANK_ITERATIONS}
    FROM scores_20"""

_EFFECT_ITERATIONS = ",".join(
    f"""
    courses_{iteration + 1} AS MATERIALIZED (
        SELECT course_id, sum(points - mean - effect) / (count(*) + 2) AS effect
        FROM graded JOIN students_{iteration} USING (student_id) GROUP BY ALL),
    students_{iteration + 1} AS MATERIALIZED (
        SELECT student_id, sum(points - mean - effect) / (count(*) + 2) AS effect
        FROM graded JOIN courses_{iteration + 1} USING (course_id) GROUP BY ALL)"""
    for iteration in range(10)
)

ADJUSTED_COURSE_GRADES = f"""
    WITH graded AS MATERIALIZED (
        SELECT student_id, course_id, {GRADE_POINTS_SQL} AS points, avg({GRADE_POINTS_SQL}) OVER () AS mean
        FROM enrollment WHERE {GRADE_POINTS_SQL} IS NOT NULL),
    students_0 AS (SELECT DISTINCT student_id, 0 AS effect FROM graded), {_EFFECT_ITERATIONS}
    SELECT course_id, count(*) AS graded_count, avg(points) AS raw_points, any_value(mean + effect) AS adjusted_points
    FROM graded JOIN courses_10 USING (course_id) GROUP BY ALL"""
