"""Streaming counts per course.

Both streams aggregate in Spark's state store and emit only the counts updated by each micro-batch.
Counts never decrease, so the maximum stored value is the current one. Courses are joined after
aggregation, once each hot key has been reduced to one row, to avoid a skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.measures import STATUS_COUNT_NAMES, STATUS_COUNTS
from rollbook.functions.sql import exprs
from rollbook.model import Database
from rollbook.operators.changes import deduplicate_requests
from rollbook.operators.listings import with_teacher_name
from rollbook.sources.store import Store
from rollbook.streaming.live import LiveTable, start_live_table_stream

LIVE_OVERVIEW = LiveTable(
    "live_course_overview",
    schema="id bigint, title string, teacher_name string, total_enrollments bigint, active_count bigint,"
    " completed_count bigint, dropped_count bigint, last_enrollment_date date",
    key=("id",),
    fold=(
        *(
            f"max_by({column}, total_enrollments) AS {column}"
            for column in ("title", "teacher_name")
        ),
        *(
            f"max({column}) AS {column}"
            for column in (*STATUS_COUNT_NAMES, "last_enrollment_date")
        ),
    ),
)

HOURLY_REQUESTS = LiveTable(
    "hourly_enroll_requests",
    schema="course_id bigint, hour_start timestamp_ntz, requests bigint",
    key=("course_id", "hour_start"),
    fold=("max(requests) AS requests",),
)


def stream_course_overview(
    enrollments: DataFrame, db: Database, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates `LIVE_OVERVIEW` with status counts for every course that has an enrollment."""
    measures = exprs(*STATUS_COUNTS, "max(enrollment_date) AS last_enrollment_date")
    counts = enrollments.groupBy("course_id").agg(*measures)

    def route_batch(updated_counts: DataFrame) -> dict[LiveTable, DataFrame]:
        courses = updated_counts.join(
            db.keyed("course", "id", "title", "teacher_id"), "course_id"
        )
        return {LIVE_OVERVIEW: with_teacher_name(courses, db)}

    return start_live_table_stream(
        counts, store, "course_overview", route_batch, output_mode="update", every=every
    )


def stream_enroll_requests_hourly(
    requests: DataFrame, db: Database, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates `HOURLY_REQUESTS` with distinct enroll request counts per existing course and hour."""
    enroll_requests = requests.where("kind = 'enroll' AND course_id IS NOT NULL")
    counts = (
        deduplicate_requests(
            enroll_requests.select("request_id", "course_id", "submitted_at")
        )
        .groupBy("course_id", window("submitted_at", "1 hour"))
        .count()
        .selectExpr("course_id", "window.start AS hour_start", "count AS requests")
    )

    def route_batch(updated_counts: DataFrame) -> dict[LiveTable, DataFrame]:
        return {HOURLY_REQUESTS: updated_counts.join(db.keyed("course"), "course_id")}

    return start_live_table_stream(
        counts,
        store,
        "enroll_requests_hourly",
        route_batch,
        output_mode="update",
        every=every,
    )
