"""Apply streaming grade changes, handling late and duplicate requests.

Each micro-batch stores only the affected enrollments. `get_current_enrollments` merges them with the
store's enrollment table on read, and `write_through` is run periodically to rewrite that table. Both
respect the batch job's high-water marks, so the highest request id wins across batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.jobs.queues import GRADE_MARKS
from rollbook.model import schema_of
from rollbook.operators import grading
from rollbook.plans.joins import filter_by_keys
from rollbook.plans.lineage import checkpoint
from rollbook.sources.store import Snapshot, Store
from rollbook.streaming.live import LiveTable, start_live_table_stream

# Grade and status each track the id of the request that set them, so a late request can still
# update the status without overwriting a newer grade. A status not set by any request ranks lowest.
REGRADED = LiveTable(
    "regraded_enrollment",
    schema="enrollment_id bigint, status string, final_grade string, last_request_id bigint, status_request_id bigint",
    key=("enrollment_id",),
    fold=(
        "max_by(status, struct(status_request_id, last_request_id)) AS status",
        "max_by(final_grade, last_request_id) AS final_grade",
        "max(last_request_id) AS last_request_id",
        "max(status_request_id) AS status_request_id",
    ),
)

REFUSED_GRADES = LiveTable(
    "refused_grade_changes", schema=f"{schema_of('grade_request')}, reason string"
)


def stream_update_grades(
    requests: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Stream grade changes for the store's enrollments into `REGRADED`. Rejected requests go to `REFUSED_GRADES`."""

    def route_batch(batch: DataFrame) -> dict[LiveTable, DataFrame]:
        match_results = checkpoint(
            grading.match_grade_requests(batch, store.latest().table("enrollment"))
        )
        return {
            REGRADED: match_results.where("reason IS NULL").selectExpr(
                "enrollment_id",
                "coalesce(new_status, old_status) AS status",
                "new_grade AS final_grade",
                "request_id AS last_request_id",
                "IF(new_status IS NULL, NULL, request_id) AS status_request_id",
            ),
            REFUSED_GRADES: match_results.where("reason IS NOT NULL").select(
                *grading.REQUEST_COLUMNS, "reason"
            ),
        }

    return start_live_table_stream(
        grading.screen_grade_requests(requests),
        store,
        "update_grades",
        route_batch,
        every=every,
    )


def get_current_enrollments(snapshot: Snapshot) -> DataFrame:
    """Return the enrollment table with all streamed changes applied."""
    db = snapshot.database()
    return grading.regraded_tables(db, _get_pending_changes(snapshot)).get(
        "enrollment", db.enrollment
    )


def write_through(store: Store) -> Snapshot:
    """Merge pending changes into the base enrollment table, for consumers that read it directly."""
    snapshot = store.latest()
    db = snapshot.database()
    pending_changes = _get_pending_changes(snapshot)
    draft = snapshot.write(
        grading.regraded_tables(db, pending_changes),
        append={GRADE_MARKS: pending_changes},
    )
    return draft.commit(draft.id_counters(db))


def _get_pending_changes(snapshot: Snapshot) -> DataFrame:
    changes = REGRADED.read(snapshot).selectExpr(
        "enrollment_id",
        "final_grade AS new_grade",
        "IF(status_request_id IS NULL, NULL, status) AS new_status",
        "last_request_id AS grade_mark",
        "status_request_id AS status_mark",
    )
    changes = checkpoint(changes)
    current_values = filter_by_keys(
        grading.present_values(snapshot.table("enrollment")), changes, "enrollment_id"
    )
    return grading.winning_changes(
        changes.join(current_values, "enrollment_id"),
        snapshot.table_if_any(GRADE_MARKS),
    )
