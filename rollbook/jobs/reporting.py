"""Jobs that publish reports for downstream consumers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from rollbook.analytics import grades
from rollbook.model import Database
from rollbook.operators import listings, reports
from rollbook.operators.changes import deduplicate_requests
from rollbook.operators.grading import present_values, screen_grade_requests
from rollbook.plans.frames import map_concurrently, count_rows, union_all
from rollbook.plans.joins import lookup, filter_by_keys
from rollbook.plans.lineage import checkpoint
from rollbook.sources.store import Store

DAILY_TOTALS = "course_totals_by_day"
UNMATCHED = "uncounted_grade_requests"

_DELTAS = "course_total_movements"
_COUNTED = "counted_grade_requests"
_OPENING = "course_totals_opening_enrollment"
_REQUEST = ("request_id", "enrollment_id", "batch_date", "new_status", "new_grade")


@dataclass(frozen=True)
class ReportParameters:
    """Filter values and limits for the standard reports."""

    course_id: int
    title_term: str
    email: str
    teacher_id: int
    today: date
    top_courses: int = 10


def publish_table(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Write `df` as table `name`, overwriting any previous version, and return the committed table."""
    return store.latest().write({name: df}).commit().table(name)


def publish_reports(db: Database, store: Store, params: ReportParameters) -> DataFrame:
    """Write each of the ten standard reports to its own directory, and return their row counts."""
    counts = reports.preaggregate_enrollments(db)
    standard_reports = {
        "students_per_course": lambda: reports.students_per_course(counts),
        "course_roster": lambda: listings.course_roster(db, params.course_id),
        "roster_by_title": lambda: listings.roster_by_title(db, params.title_term),
        "transcript_by_email": lambda: listings.transcript_by_email(db, params.email),
        "status_by_course": lambda: reports.status_by_course(counts),
        "status_by_teacher": lambda: reports.status_by_teacher(
            counts, params.teacher_id
        ),
        "upcoming_courses": lambda: listings.upcoming_courses(db, params.today),
        "ongoing_courses": lambda: reports.ongoing_courses(counts, params.today),
        "top_courses_by_completion": lambda: reports.top_courses_by_completion(
            counts, params.top_courses
        ),
        "average_grade_by_course": lambda: reports.average_grade_by_course(counts),
    }
    results = map_concurrently(
        store.spark, lambda build_report: build_report(), standard_reports.values()
    )
    published = store.latest().write(dict(zip(standard_reports, results))).commit()
    return count_rows(
        {name: published.table(name) for name in standard_reports}, "report"
    )


def refresh_course_counts(store: Store, requests: DataFrame) -> DataFrame:
    """Incrementally refresh the stored status and grade totals per course and day, and return them.

    The totals always match a full recompute over the current enrollments and all requests so far. Only
    new enrollments and requests are processed. A late-arriving request can change its enrollment's
    deltas on later days, so that enrollment's deltas are reversed and recomputed. If the enrollment
    table was rewritten, e.g. by a delete or a merge, the totals are rebuilt from it. Valid requests
    with no matching enrollment are kept in `UNMATCHED` and retried on the next run.
    """
    draft = store.latest()
    folders = draft.tables["enrollment"].folders
    processed_folders = (
        draft.tables[_OPENING].folders if _OPENING in draft.tables else []
    )
    counted = draft.table_if_any(_COUNTED)
    unmatched = draft.table_if_any(UNMATCHED)
    is_incremental = (
        bool(processed_folders)
        and folders[: len(processed_folders)] == processed_folders
    )

    valid = screen_grade_requests(requests).where("reason IS NULL")
    sources = (
        valid.selectExpr("*", "date(submitted_at) AS batch_date"),
        unmatched,
        None if is_incremental else counted,
    )
    incoming = union_all(df.select(*_REQUEST) for df in sources if df is not None)
    pending = checkpoint(
        deduplicate_requests(
            lookup(incoming, counted, "request_id", "left_anti")
            if is_incremental
            else incoming
        )
    )
    current_values = filter_by_keys(
        present_values(draft.table("enrollment")), pending, "enrollment_id"
    )
    joined = checkpoint(lookup(pending, current_values, "enrollment_id", "left"))
    new_requests = joined.where("course_id IS NOT NULL")

    if is_incremental:
        prior_requests = checkpoint(
            filter_by_keys(counted, new_requests, "enrollment_id")
        )
        deltas = [grades.negate_deltas(grades.daily_deltas(prior_requests))]
        deltas.append(grades.daily_deltas(prior_requests.unionByName(new_requests)))
    else:
        deltas = [grades.daily_deltas(new_requests)]
        processed_folders = []
    if len(folders) > len(processed_folders):
        new_enrollments = draft.with_folders(
            "enrollment", slice(len(processed_folders), None)
        ).table("enrollment")
        deltas.append(grades.opening_deltas(new_enrollments))

    state = {_COUNTED: new_requests, _DELTAS: union_all(deltas)}
    draft = (
        draft.write(append=state) if is_incremental else draft.write(state)
    ).with_copy("enrollment", _OPENING)
    totals = grades.totals_by_day(draft.table(_DELTAS))
    draft = draft.write(
        {
            DAILY_TOTALS: totals,
            UNMATCHED: joined.where("course_id IS NULL").select(*_REQUEST),
        }
    )
    return draft.commit().table(DAILY_TOTALS)
