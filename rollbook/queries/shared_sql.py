"""DuckDB SQL fragments shared by the expected-result queries."""

# Grade points for `final_grade`; null unless it exactly matches one of the six letter grades.
GRADE_POINTS_SQL = "(list_position(['F', 'E', 'D', 'C', 'B', 'A'], final_grade) - 1)"

# Aggregates over an enrollment table aliased as `e`, which may be outer-joined.
STATUS_COUNTS = """
    count(e.id) AS total_enrollments,
    count(*) FILTER (e.status = 'active') AS active_count,
    count(*) FILTER (e.status = 'completed') AS completed_count,
    count(*) FILTER (e.status = 'dropped') AS dropped_count"""

# Validation predicates that fail only when a non-null value violates its rule.
PERSON_LENGTHS_VALID = """(
    length(rtrim(first_name, ' ')) <= 50 AND length(rtrim(last_name, ' ')) <= 50 AND length(rtrim(email, ' ')) <= 100
) IS NOT FALSE"""
DATE_ALLOWED = "(registration_date >= DATE '2000-01-01') IS NOT FALSE"
LEVEL_ALLOWED = "(level IN ('Beginner', 'Intermediate', 'Advanced')) IS NOT FALSE"
STATUS_ALLOWED = "(status IN ('active', 'completed', 'dropped')) IS NOT FALSE"
GRADE_ALLOWED = "(final_grade IN ('A', 'B', 'C', 'D', 'E', 'F')) IS NOT FALSE"

COURSE_IS_VALID = f"""length(rtrim(title, ' ')) <= 100 AND level IS NOT NULL AND {LEVEL_ALLOWED} AND credits > 0
    AND (start_date <= end_date) IS NOT FALSE AND teacher_id IS NOT NULL"""

# Deduplicated grade requests with a `valid` flag and whitespace trimmed from the grade.
GRADE_REQUESTS = rf"""
    SELECT *, final_grade IS NOT NULL AND {GRADE_ALLOWED} AND {STATUS_ALLOWED} AS valid
    FROM (
        SELECT DISTINCT * REPLACE (
            regexp_replace(final_grade, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS final_grade)
        FROM grade_request)"""

# Deduplicated registration requests, normalized for storage, with any row-level validation error in `defect`.
REGISTRATION_FORMS = f"""
    SELECT DISTINCT request_id, course_ids,
        CASE WHEN '' IN (coalesce(first_name, ''), coalesce(last_name, ''), coalesce(email, '')) THEN 'missing_field'
             WHEN NOT ({PERSON_LENGTHS_VALID} AND {DATE_ALLOWED}) THEN 'invalid' END AS defect,
        first_name[:50] AS first_name, last_name[:50] AS last_name, email[:100] AS email,
        coalesce(registration_date, DATE '2025-01-15') AS registration_date
    FROM registration_request"""


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for `numerator / denominator`, rounded half up to two decimal places."""
    return f"CAST(((1000 * {numerator}) // {denominator} + 5) // 10 / 100 AS DECIMAL(3, 2))"
