"""Merge duplicate student accounts and deduplicate enrollments."""

from __future__ import annotations

from pyspark.sql.functions import coalesce

from rollbook.analytics.duplicates import find_duplicate_accounts
from rollbook.functions.sql import exprs, first_match
from rollbook.model import COLUMNS, Database, as_table
from rollbook.operators.changes import ChangeSet
from rollbook.plans.frames import union_with_label
from rollbook.plans.joins import broadcast_if_small, lookup
from rollbook.plans.lineage import checkpoint


def merge_duplicate_students(db: Database) -> ChangeSet:
    """Keep the lowest id in each group of duplicate students and reassign the group's enrollments to it.

    Enrollments are then deduplicated on all columns but the id, keeping the lowest id. Retakes differ in
    date, status or grade, so they are preserved. Every row is 'kept', 'moved' or 'removed', with the
    surviving row's id as `kept_id`. Removed rows are returned in full as `refused`. The merge is idempotent.
    """
    id_mapping = broadcast_if_small(find_duplicate_accounts(db))
    students = db.student.join(id_mapping, "id", "left")
    enrollments = db.enrollment.join(
        id_mapping.toDF("student_id", "moved_to"), "student_id", "left"
    )
    enrollments = enrollments.withColumn(
        "student_id", coalesce("moved_to", "student_id")
    )

    # Use a struct as the join key because its fields are compared with null-safe equality.
    keyed = enrollments.selectExpr(
        "id", f"struct({', '.join(list(COLUMNS['enrollment'])[1:])}) AS content"
    )
    duplicate_groups = (
        keyed.groupBy("content")
        .agg(*exprs("min(id) AS kept_id", "count(*) AS copies"))
        .where("copies > 1")
    )
    duplicates = checkpoint(
        lookup(keyed, duplicate_groups, "content")
        .where("id > kept_id")
        .select("id", "kept_id")
    )
    flagged = {
        "student": students,
        "enrollment": enrollments.join(broadcast_if_small(duplicates), "id", "left"),
    }

    removed = {
        table: df.dropna(subset="kept_id").drop("moved_to")
        for table, df in flagged.items()
    }
    kept_id = "coalesce(kept_id, id) AS kept_id"
    outcome = first_match(
        {"removed": "kept_id IS NOT NULL", "moved": "moved_to IS NOT NULL"}, "kept"
    )
    changed_tables = (
        list(flagged)
        if not id_mapping.isEmpty()
        else ["enrollment"] if not duplicates.isEmpty() else []
    )
    return ChangeSet(
        outcomes=union_with_label(flagged).selectExpr(
            "table_name", "id", kept_id, "student_id", f"{outcome} AS outcome"
        ),
        refused=union_with_label(removed),
        rewritten={
            table: as_table(flagged[table].where("kept_id IS NULL"), table)
            for table in changed_tables
        },
        issued_ids=db.last_ids("student", "enrollment"),
    )
