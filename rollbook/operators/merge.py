"""Reconcile an unvalidated extract with the database and upsert its valid rows.

An extract is partial and may contain duplicate ids. A higher `row_no` means a later record, and
rows missing from the extract are never deleted. Target tables are filtered to the extract's keys
before any join, so a small extract shuffles none of them. A large extract is co-partitioned with the
target table, with a bounded number of rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from rollbook.functions.sql import exprs, first_match
from rollbook.model import COLUMNS, Database, as_table
from rollbook.operators.changes import ChangeSet, get_max_id
from rollbook.operators.integrity import with_missing_parent
from rollbook.plans.joins import (
    fits_broadcast,
    lookup,
    prefilter_for_join,
    filter_by_keys,
)
from rollbook.plans.lineage import checkpoint
from rollbook.plans.skew import estimate_partition_count
from rollbook.rules import (
    truncate_text_columns,
    first_violated_rule_sql,
    get_foreign_keys,
)


def reconcile(db: Database, staged: DataFrame, table: str) -> DataFrame:
    """Classify the latest staged row for each id, valid or not, as 'new', 'same' or 'changed'.

    `changed_columns` lists the columns that differ in a changed row, in schema order.
    """
    latest = _get_latest_per_id(staged.where("id IS NOT NULL"), table)
    compared = _detect_changes(*_prepare_join_sides(latest, db[table], staged), table)
    return compared.select("id", "row_no", "state", "changed_columns")


def merge_staged(db: Database, staged: DataFrame, table: str) -> ChangeSet:
    """Upsert the latest valid staged row for each id, enforcing all constraints of `table`.

    A row is valid if it passes the row-level rules and foreign key checks; an invalid row never
    supersedes an earlier valid one. In tables with an email column, a row is then rejected if its email
    belonged to another id before the merge, or if a row with a lower `row_no` has the same email.

    The outcomes list each id that is 'inserted' or 'updated'. The merge is idempotent,
    unless the first run freed an email that a rejected row had requested.
    """
    validated = checkpoint(_validate_staged_rows(db, staged, table))
    rejected = validated.where("reason IS NOT NULL")
    valid = truncate_text_columns(validated.where("reason IS NULL"), table)
    accepted = _get_latest_per_id(valid, table)
    if "email" in COLUMNS[table]:
        email_checked = checkpoint(
            _flag_email_conflicts(accepted, filter_by_keys(db[table], valid, "email"))
        )
        rejected = rejected.unionByName(email_checked.where("reason IS NOT NULL"))
        accepted = email_checked.where("reason IS NULL")

    changes = checkpoint(
        _detect_changes(*_prepare_join_sides(accepted, db[table], valid), table).where(
            "state <> 'same'"
        )
    )
    outcomes = changes.selectExpr(
        "id", "IF(state = 'new', 'inserted', 'updated') AS outcome"
    )
    if fits_broadcast(outcomes):
        target = db[table]
        outcomes = broadcast(outcomes)
    else:
        target, outcomes = _copartition_by_id(
            db[table], outcomes, row_count=db[table].count() + outcomes.count()
        )
    states = {row.state for row in changes.select("state").distinct().collect()}
    merged = target.join(outcomes, "id", "left_anti").unionByName(
        as_table(changes, table)
    )
    return ChangeSet(
        outcomes=outcomes,
        refused=rejected,
        added={table: as_table(changes, table)} if states == {"new"} else {},
        rewritten={table: merged} if "changed" in states else {},
        issued_ids=(
            {table: get_max_id(changes, db.last_id(table))}
            if table in db.counted
            else {}
        ),
    )


def with_merge_outcome(merged: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Mark every row of a merged table as 'inserted', 'updated' or 'unchanged'."""
    return merged.join(outcomes, "id", "left").fillna({"outcome": "unchanged"})


def _value_columns(table: str) -> list[str]:
    return [column for column in COLUMNS[table] if column != "id"]


def _get_latest_per_id(staged: DataFrame, table: str) -> DataFrame:
    """Keep the latest row per id. Unlike a window rank, aggregation reduces hot keys before the shuffle."""
    latest_expr = (
        f"max_by(struct(row_no, {', '.join(_value_columns(table))}), row_no) AS latest"
    )
    return staged.groupBy("id").agg(expr(latest_expr)).selectExpr("id", "latest.*")


def _prepare_join_sides(
    source: DataFrame, target: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, ...]:
    """Prepare `source` and `target` for a join on id. `keys_df` must contain all source ids and be cheap to read."""
    if fits_broadcast(keys_df.select("id")):
        return source, filter_by_keys(target, keys_df, "id")
    return _copartition_by_id(
        source,
        prefilter_for_join(target, keys_df, "id"),
        row_count=target.count() + keys_df.count(),
    )


def _copartition_by_id(*dfs: DataFrame, row_count: int) -> tuple[DataFrame, ...]:
    """Co-partition join inputs by id, with enough partitions for each task to sort its share of `row_count` rows."""
    num_partitions = estimate_partition_count(dfs[0].sparkSession, row_count)
    return tuple(df.repartition(num_partitions, "id") for df in dfs)


def _detect_changes(source: DataFrame, target: DataFrame, table: str) -> DataFrame:
    """Compare `source` with `target`, adding `state` and `changed_columns`. Source ids must be unique."""
    columns = _value_columns(table)
    stored = target.selectExpr("id", f"struct({', '.join(columns)}) AS stored")
    diff_exprs = ", ".join(
        f"IF({column} <=> stored.{column}, NULL, '{column}')" for column in columns
    )
    changed_columns_expr = f"IF(stored IS NULL, NULL, nullif(concat_ws(',', {diff_exprs}), '')) AS changed_columns"
    state_expr = first_match(
        {"new": "stored IS NULL", "same": "changed_columns IS NULL"}, "changed"
    )
    compared = source.join(stored, "id", "left").selectExpr("*", changed_columns_expr)
    return compared.selectExpr("*", f"{state_expr} AS state").drop("stored")


def _validate_staged_rows(db: Database, staged: DataFrame, table: str) -> DataFrame:
    """Add `reason`: the first row-level rule or foreign key that a staged row violates, or null."""
    reason_expr = (
        f"coalesce({first_violated_rule_sql(table)}, missing_parent) AS reason"
    )
    parent_tables = {
        fk.parent: filter_by_keys(
            db[fk.parent], staged.selectExpr(f"{fk.column} AS id"), "id"
        )
        for fk in get_foreign_keys(table)
    }
    return with_missing_parent(staged, table, Database.of(**parent_tables)).selectExpr(
        "row_no", *COLUMNS[table], reason_expr
    )


def _flag_email_conflicts(candidates: DataFrame, target: DataFrame) -> DataFrame:
    """Add `reason`: 'email_taken' by an existing row, 'email_repeated' among the candidates, or null.

    An existing email can only be kept by its owner, so `row_no` order matters only for unused emails.
    """
    owners = target.groupBy("email").agg(
        *exprs("min(id) AS owner_id", "count(*) AS owners")
    )
    first_occurrences = candidates.groupBy("email").agg(
        expr("min(row_no) AS first_row_no")
    )
    reason_expr = first_match(
        {
            "email_taken": "owners > 1 OR owner_id <> id",
            "email_repeated": "owners IS NULL AND row_no > first_row_no",
        }
    )
    joined = lookup(
        candidates, first_occurrences.join(owners, "email", "left"), "email"
    )
    return joined.selectExpr(*candidates.columns, f"{reason_expr} AS reason")
