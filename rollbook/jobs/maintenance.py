"""Delete, merge and audit jobs. All of them are idempotent."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollbook.model import Database
from rollbook.operators import deduplication, deletes, integrity, merge
from rollbook.sources.store import Store

_DELETES = {
    "student": deletes.delete_students,
    "course": deletes.delete_courses,
    "teacher": deletes.delete_teachers,
}


@dataclass(frozen=True)
class Audit:
    """Audit result for an extract: a `clean` flag, a per-rule `summary`, and all `violations`."""

    clean: bool
    summary: DataFrame
    violations: DataFrame


def delete_rows(store: Store, table: str, targets: DataFrame) -> DataFrame:
    """Delete students, courses or teachers by `id`, and return the outcome for each row.

    Targets that do not exist or cannot be deleted are written to `delete_<table>_refused`.
    """
    if table not in _DELETES:
        raise ValueError(
            f"Cannot delete from {table!r}; expected one of {', '.join(_DELETES)}"
        )
    snapshot = store.latest()
    db = snapshot.database()
    change = _DELETES[table](db, targets)
    draft = snapshot.write(
        {**change.rewritten, f"delete_{table}_refused": change.refused}
    )
    draft.commit(draft.id_counters(change.applied_to(db)))
    return change.outcomes


def merge_duplicate_students(store: Store) -> DataFrame:
    """Merge duplicate student accounts, deduplicate submissions, and return the outcome for each row.

    Removed rows are appended to `merged_rows`, each with the `kept_id` of the surviving row.
    """
    snapshot = store.latest()
    db = snapshot.database()
    change = deduplication.merge_duplicate_students(db)
    draft = snapshot.write(change.rewritten, append={"merged_rows": change.refused})
    draft.commit(draft.id_counters(change.applied_to(db)))
    return change.outcomes


def merge_staged(store: Store, table: str, staged: DataFrame) -> DataFrame:
    """Merge one staged table into the store, and return the merged table with each row's `outcome`.

    Invalid and rejected rows are written to `merge_<table>_quarantine` with their rejection reasons.
    """
    snapshot = store.latest()
    db = snapshot.database()
    change = merge.merge_staged(db, staged, table)
    draft = snapshot.write(
        {**change.rewritten, f"merge_{table}_quarantine": change.refused},
        append=change.added,
    )
    published = draft.commit(draft.id_counters(change.applied_to(db)))
    return merge.with_merge_outcome(published.table(table), change.outcomes)


def audit_extract(extract: Database, store: Store) -> Audit:
    """Validate an extract against all integrity rules, and store `violations`, `audit_summary` and the `clean` flag."""
    draft = store.latest().write({"violations": integrity.find_all_violations(extract)})
    violations = draft.table("violations")
    draft = draft.write({"audit_summary": integrity.audit_summary(extract, violations)})
    is_clean = violations.isEmpty()
    return Audit(
        is_clean, draft.commit({"clean": is_clean}).table("audit_summary"), violations
    )
