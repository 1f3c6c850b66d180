"""Import another campus's records into an existing database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from rollbook.model import COLUMNS, TABLES, Database, as_table
from rollbook.operators.changes import ChangeSet, assign_ids_to_accepted
from rollbook.operators.loading import load_valid_records
from rollbook.plans.frames import union_all
from rollbook.plans.joins import filter_by_keys
from rollbook.rules import get_foreign_keys


def import_campuses(db: Database, records: DataFrame) -> ChangeSet:
    """Insert the valid records of a CSV batch with new ids and remap their foreign keys.

    Source ids are unrelated to ids in `db`. A teacher or student whose exact email already exists is
    'matched' to that row, and all other records are 'inserted' in arrival order. The outcomes
    map each `record_id` and `source_id` to its `new_id` and remapped foreign keys. Records
    rejected by `load_valid_records` are returned as `refused`.
    """
    load_result = load_valid_records(records)
    last_ids = db.last_ids(*TABLES)
    mapped: dict[str, DataFrame] = {}
    outcomes = []
    for table in TABLES:
        df = _with_email_match_id(
            load_result.accepted[table].selectExpr("record_id", *COLUMNS[table]),
            db[table],
        )
        fk_columns = [key.column for key in get_foreign_keys(table)]
        for key in get_foreign_keys(table):
            parent_ids = mapped[key.parent].selectExpr(
                f"id AS {key.column}", "new_id AS parent_id"
            )
            df = (
                df.join(parent_ids, key.column)
                .drop(key.column)
                .withColumnRenamed("parent_id", key.column)
            )
        numbered = assign_ids_to_accepted(
            df, "match_id IS NULL", ["record_id"], "new_id", last_ids[table]
        )
        mapped[table] = numbered.withColumn("new_id", coalesce("match_id", "new_id"))
        outcome = "IF(match_id IS NULL, 'inserted', 'matched') AS outcome"
        columns = (
            "record_id",
            f"'{table}' AS table_name",
            "id AS source_id",
            outcome,
            "new_id",
            *fk_columns,
        )
        outcomes.append(mapped[table].selectExpr(*columns))

    added = {
        table: as_table(
            df.where("match_id IS NULL").withColumn("id", col("new_id")), table
        )
        for table, df in mapped.items()
    }
    return ChangeSet(
        outcomes=union_all(outcomes),
        refused=load_result.verdicts.where("outcome <> 'loaded'"),
        added=added,
        issued_ids=Database(added.__getitem__, last_ids).last_ids(*added),
    )


def _with_email_match_id(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Add `match_id`, the lowest existing id with the same email, or null."""
    if "email" not in existing.columns:
        return incoming.selectExpr("*", "CAST(NULL AS bigint) AS match_id")
    email_matches = (
        filter_by_keys(existing, incoming, "email")
        .groupBy("email")
        .agg(expr("min(id) AS match_id"))
    )
    return incoming.join(email_matches, "email", "left")
