"""Shared types and helpers for bulk database changes.

Requests are applied with set-based operations, giving the same result as applying them sequentially
in `request_id` order. Rows that share a `request_id` are redeliveries of one request.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit

from rollbook.model import Database, as_table
from rollbook.plans.ordering import assign_row_numbers


@dataclass(frozen=True)
class ChangeSet:
    """The changes produced by a batch. Nothing is written until a job publishes them.

    Attributes:
        outcomes: The outcome of each request or row.
        refused: Rejected input rows, each with a `reason`.
        added: New rows for tables that are only appended to.
        rewritten: Full replacement contents for the other changed tables.
        issued_ids: The id high-water mark of each table with inserts or deletes.
        receipts: Results of the successful requests, when these are not one row per request.
    """

    outcomes: DataFrame
    refused: DataFrame
    added: Mapping[str, DataFrame] = field(default_factory=dict)
    rewritten: Mapping[str, DataFrame] = field(default_factory=dict)
    issued_ids: Mapping[str, int] = field(default_factory=dict)
    receipts: DataFrame | None = None

    def applied_to(self, db: Database) -> Database:
        """Return the state of `db` after this change."""
        appended = {
            table: db[table].unionByName(df) for table, df in self.added.items()
        }
        return db.replace(issued_ids=self.issued_ids, **appended, **self.rewritten)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Keep one row per `request_id`."""
    return requests.dropDuplicates(["request_id"])


def assign_ids(
    df: DataFrame,
    existing: DataFrame,
    order_by: Sequence[str],
    last_id: int = 0,
    name: str = "id",
) -> DataFrame:
    """Assign consecutive ids starting after the maximum id in `existing`, or after `last_id` if higher.

    `order_by` must hold ascending SQL expressions with no ties, so that the ids are deterministic.
    """
    return assign_row_numbers(df, order_by, name, after=get_max_id(existing, last_id))


def assign_ids_to_accepted(
    df: DataFrame, condition: str, order_by: Sequence[str], name: str, last_id: int
) -> DataFrame:
    """Assign consecutive ids to rows that match the SQL `condition`, and null to the rest.

    Matching rows are sorted first, so one materialized pass covers both accepted and rejected rows.
    """
    numbered = assign_row_numbers(df, [f"NOT ({condition})", *order_by], name, last_id)
    return numbered.withColumn(name, expr(f"IF({condition}, {name}, NULL)"))


def get_max_id(df: DataFrame, lower_bound: int) -> int:
    """Return the maximum `id` in `df`, or `lower_bound` if that is higher."""
    return df.select(greatest(F.max("id"), lit(lower_bound))).first()[0]


def build_enrollments(requests: DataFrame, today: date) -> DataFrame:
    """Build active, ungraded enrollments dated `today` from `enrollment_id`, `student_id` and `course_id`."""
    enrollments = requests.selectExpr(
        "enrollment_id AS id",
        "student_id",
        "course_id",
        "'active' AS status",
        "NULL AS final_grade",
    )
    return as_table(enrollments.withColumn("enrollment_date", lit(today)), "enrollment")
