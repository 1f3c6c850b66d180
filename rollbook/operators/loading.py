"""Validate a CSV batch and load the subset that forms a consistent database.

There are two policies: `load_valid_files` accepts or rejects each file as a whole, and
`load_valid_records` rejects only invalid records and their dependents. Both preserve the
source ids and process parent tables before child tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.functions.sql import exprs, first_match, set_fingerprint
from rollbook.model import COLUMNS, Database, as_table
from rollbook.operators.integrity import with_missing_parent
from rollbook.plans.claims import find_rejected_claimants
from rollbook.plans.frames import map_concurrently, union_all
from rollbook.plans.joins import broadcast_if_small, lookup
from rollbook.plans.lineage import checkpoint
from rollbook.rules import get_unique_keys
from rollbook.sources.csv_records import IS_HEADER, RECORD_COLUMNS, validate_records

# Tables in each stage depend only on tables in earlier stages.
_LOAD_STAGES = (("teacher", "student"), ("course",), ("enrollment",))


@dataclass(frozen=True)
class LoadResult:
    """Each table's `accepted` records with typed columns, and the validation result per file or record."""

    accepted: Mapping[str, DataFrame]
    verdicts: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {table: as_table(df, table) for table, df in self.accepted.items()}


def load_valid_files(records: DataFrame) -> LoadResult:
    """Load each file atomically, with the same result as loading them sequentially in arrival order.

    A file is rejected if any record is malformed, violates a row rule, references a parent that is not
    loaded, or duplicates an id or email from the same file or a previously loaded one.

    `verdicts` has one row per file: `table_name`, `file_name`, `records`, `loaded`, and for a
    rejected file its `reason` and the `record_no` of a failing record.
    """
    return _load_tables(records, _validate_files)


def load_valid_records(records: DataFrame) -> LoadResult:
    """Load every valid record, deduplicating on id and email by keeping the first occurrence.

    `verdicts` has one row per record: its raw columns, `row_id`, the `outcome` ('unreadable',
    'invalid', 'duplicate', 'orphan' or 'loaded') and the violated rule as `reason`.
    """
    return _load_tables(records, _validate_records)


def _load_tables(
    records: DataFrame, validate: Callable[..., tuple[DataFrame, DataFrame]]
) -> LoadResult:
    """Run `validate` on each table against its loaded parents, gathering accepted rows and outcomes."""
    tables, outcomes = {}, []
    for stage in _LOAD_STAGES:
        results = map_concurrently(
            records.sparkSession,
            partial(validate, records, parents=Database.of(**tables)),
            stage,
        )
        for table, (accepted, table_outcomes) in zip(stage, results):
            tables[table] = accepted
            outcomes.append(table_outcomes)
    return LoadResult(tables, union_all(outcomes))


def _validate_records(
    records: DataFrame, table: str, parents: Database
) -> tuple[DataFrame, DataFrame]:
    """Return one table's loaded rows and per-record outcomes. Duplicate detection ignores invalid records."""
    df = validated = checkpoint(validate_records(records, table))
    unique_keys = get_unique_keys(table)
    for key in unique_keys:
        by_key = validated.where("reason IS NULL").groupBy(key.column)
        key_counts = by_key.agg(
            *exprs(f"min(record_id) AS first_with_{key.column}", "count(*) AS holders")
        )
        df = lookup(
            df, key_counts.where("holders > 1").drop("holders"), key.column, "left"
        )
    duplicate_key = first_match(
        {key.name: f"record_id > first_with_{key.column}" for key in unique_keys}
    )
    df = with_missing_parent(
        df.selectExpr("*", f"{duplicate_key} AS repeated_key"), table, parents
    )

    # Map each failure outcome to its reason column, in order of precedence.
    reason_columns = {
        "unreadable": "unreadable",
        "invalid": "reason",
        "duplicate": "repeated_key",
        "orphan": "missing_parent",
    }
    outcome = first_match(
        {
            outcome: f"{column} IS NOT NULL"
            for outcome, column in reason_columns.items()
        },
        "loaded",
    )
    reason = f"coalesce({', '.join(reason_columns.values())}) AS reason"
    outcomes = checkpoint(
        df.selectExpr(*RECORD_COLUMNS, *COLUMNS[table], f"{outcome} AS outcome", reason)
    )
    row_id = "IF(outcome = 'unreadable', NULL, id) AS row_id"
    return outcomes.where("outcome = 'loaded'"), outcomes.selectExpr(
        *RECORD_COLUMNS, row_id, "outcome", "reason"
    )


def _validate_files(
    records: DataFrame, table: str, parents: Database
) -> tuple[DataFrame, DataFrame]:
    """Return one table's loaded rows and per-file outcomes.

    Files are validated individually first. Those that pass are checked for cross-file id and email conflicts.
    """
    validated = with_missing_parent(validate_records(records, table), table, parents)
    reason = "coalesce(reason, missing_parent) AS reason"
    df = checkpoint(
        validated.selectExpr("file_name", "record_no", reason, *COLUMNS[table])
    )
    key_values = union_all(
        df.where("reason IS NULL").selectExpr(
            "file_name",
            "record_no",
            f"'{key.name}' AS rule",
            f"CAST({key.column} AS string) AS value",
        )
        for key in get_unique_keys(table)
    )
    files = checkpoint(
        _summarize_files(records, table).join(
            _find_first_file_errors(df, key_values), "file_name", "left"
        )
    )

    valid_files = broadcast_if_small(
        files.where("reason IS NULL").select("file_name", "arrival")
    )
    conflicts = _find_conflicting_files(
        checkpoint(_find_contested_keys(key_values.join(valid_files, "file_name")))
    )
    outcomes = checkpoint(
        files.join(conflicts, "arrival", "left").selectExpr(
            f"'{table}' AS table_name",
            "file_name",
            "records",
            "coalesce(reason, clash) IS NULL AS loaded",
            "coalesce(reason, clash) AS reason",
            "coalesce(record_no, clash_no) AS record_no",
        )
    )
    rejected_files = broadcast_if_small(
        outcomes.where("NOT loaded").select("file_name")
    )
    return df.join(rejected_files, "file_name", "left_anti"), outcomes


def _summarize_files(records: DataFrame, table: str) -> DataFrame:
    """Return each file's number of `records` and its `arrival`, which is its lowest record id."""
    by_file = records.where(f"table_name = '{table}'").groupBy("file_name")
    return by_file.agg(
        *exprs("min(record_id) AS arrival", f"count_if(NOT {IS_HEADER}) AS records")
    )


def _find_first_file_errors(df: DataFrame, key_values: DataFrame) -> DataFrame:
    """Return a `record_no` and `reason` for each file that is invalid regardless of the other files."""
    invalid_rows = df.where("reason IS NOT NULL").select(
        "file_name", "record_no", "reason"
    )
    duplicates = (
        key_values.groupBy("file_name", "rule", "value")
        .agg(*exprs("count(*) AS holders", "max(record_no) AS record_no"))
        .where("holders > 1")
        .selectExpr("file_name", "record_no", "rule AS reason")
    )
    first_errors = (
        invalid_rows.union(duplicates)
        .groupBy("file_name")
        .agg(expr("min(struct(record_no, reason)) AS first"))
    )
    return first_errors.selectExpr("file_name", "first.*")


def _find_contested_keys(key_values: DataFrame) -> DataFrame:
    """Return one claim per file (`claimant`) and group of keys shared with other files (`prize`).

    Ids and emails shared by the same set of files form one group, so a file that is sent twice
    produces only two claims regardless of its size.
    """
    by_key = key_values.groupBy("rule", "value")
    shared_keys = by_key.agg(
        *exprs("count(*) AS files", f"{set_fingerprint('arrival')} AS prize")
    ).where("files > 1")
    claims = lookup(key_values, shared_keys, ["rule", "value"]).groupBy(
        expr("arrival AS claimant"), "prize"
    )
    return claims.agg(expr("min(record_no) AS record_no"))


def _find_conflicting_files(claims: DataFrame) -> DataFrame:
    """Return each rejected file's `arrival` and `clash_no`, its first record with an already loaded key."""
    rejected_files = checkpoint(find_rejected_claimants(claims))
    accepted_claims = claims.join(rejected_files, "claimant", "left_anti").selectExpr(
        "prize", "claimant AS winner"
    )
    conflicts = lookup(
        claims.join(rejected_files, "claimant", "left_semi"), accepted_claims, "prize"
    ).where("winner < claimant")
    return conflicts.groupBy(expr("claimant AS arrival")).agg(
        *exprs("'repeats_loaded_key' AS clash", "min(record_no) AS clash_no")
    )
