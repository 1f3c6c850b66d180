"""Validate a raw extract against the database constraints.

The extract is a `Database` whose tables also have a unique `row_no`. Every check returns one row
per violation: `table_name`, `rule`, `row_no` and `row_id`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from rollbook import rules
from rollbook.functions.measures import zero_if_missing
from rollbook.functions.sql import exprs, first_match, text_list
from rollbook.model import TABLES, Database
from rollbook.plans.frames import union_with_label, union_all
from rollbook.plans.joins import broadcast_if_small
from rollbook.plans.lineage import checkpoint

_KeyConstraint = rules.UniqueKey | rules.ForeignKey


def check_not_null(extract: Database) -> DataFrame:
    """Find nulls in required columns other than the id."""
    return _find_violations(extract, rules.NOT_NULL_RULES)


def check_lengths(extract: Database) -> DataFrame:
    """Find strings that exceed their column's maximum length, ignoring trailing spaces."""
    return _find_violations(extract, rules.LENGTH_RULES)


def check_domains(extract: Database) -> DataFrame:
    """Find invalid dates, levels, credits, statuses and grades."""
    return _find_violations(extract, rules.DOMAIN_RULES)


def check_primary_keys(extract: Database) -> DataFrame:
    """Find all rows whose id is null or not unique."""
    return _find_violations(extract, rules.ID_RULES, rules.PRIMARY_KEYS)


def check_unique_emails(extract: Database) -> DataFrame:
    """Find all teachers and students whose exact email occurs more than once in their own table."""
    return _find_violations(extract, (), rules.UNIQUE_EMAILS)


def check_foreign_keys(extract: Database) -> DataFrame:
    """Find courses and enrollments that reference a parent missing from the extract."""
    return _find_violations(extract, (), rules.FOREIGN_KEYS)


def with_missing_parent(df: DataFrame, table: str, parents: Database) -> DataFrame:
    """Add `missing_parent`, the first foreign key with no match in `parents`. Parent ids must be unique."""
    foreign_keys = rules.get_foreign_keys(table)
    joined = df
    for key in foreign_keys:
        joined = joined.join(
            parents.keyed(key.parent, f"true AS has_{key.parent}"), key.column, "left"
        )
    first_missing = first_match(
        {key.name: f"has_{key.parent} IS NULL" for key in foreign_keys}
    )
    return joined.selectExpr(*df.columns, f"{first_missing} AS missing_parent")


def find_all_violations(extract: Database) -> DataFrame:
    """Run every check, with one pass over each table's keys and one over its rows."""
    return _find_violations(
        extract, rules.ROW_RULES, (*rules.UNIQUE_KEYS, *rules.FOREIGN_KEYS)
    )


def audit_summary(extract: Database, violations: DataFrame) -> DataFrame:
    """Return the violation count and first failing row per table and rule, including rules that pass."""
    checked_rules = union_with_label(
        {
            table: extract[table].selectExpr(
                f"array({text_list(rules.get_rule_names(table))}) AS rules",
                "count(*) AS rows_checked",
            )
            for table in TABLES
        }
    ).selectExpr("table_name", "explode(rules) AS rule", "rows_checked")
    violation_counts = violations.groupBy("table_name", "rule").agg(
        *exprs("count(*) AS violations", "min(row_no) AS first_row_no")
    )
    # Safe to broadcast: at most one row per rule, regardless of the extract's size.
    summary = checked_rules.join(
        broadcast(violation_counts), ["table_name", "rule"], "left"
    )
    return summary.selectExpr(
        "table_name",
        "rule",
        "rows_checked",
        *zero_if_missing("violations"),
        "first_row_no",
    )


def _find_violations(
    extract: Database,
    row_rules: Sequence[rules.RowRule],
    keys: Sequence[_KeyConstraint] = (),
) -> DataFrame:
    """Check the given rules in one scan per table. Rows shuffle only if the invalid keys are too many to broadcast."""
    invalid_keys = (
        broadcast_if_small(checkpoint(_find_invalid_key_values(extract, keys)))
        if keys
        else None
    )
    violations = {}
    for table in TABLES:
        df = extract[table]
        checks = [(rule.name, rule.broken) for rule in row_rules if rule.table == table]
        for key in (key for key in keys if key.table == table):
            value_col = f"{key.column}_value"
            count_col = f"{key.column}_holders"
            df = df.join(
                invalid_keys.toDF(value_col, count_col),
                expr(f"{value_col} = {_value(key)}"),
                "left",
            )
            checks.append(
                (
                    key.name,
                    (
                        f"{count_col} = 0"
                        if isinstance(key, rules.ForeignKey)
                        else f"{count_col} > 1"
                    ),
                )
            )
        if checks:
            failed_rules = ", ".join(
                f"IF({condition}, '{name}', NULL)" for name, condition in checks
            )
            invalid_rows = df.where(" OR ".join(condition for _, condition in checks))
            violations[table] = invalid_rows.selectExpr(
                f"explode(array({failed_rules})) AS rule", "row_no", "id AS row_id"
            )
    return union_with_label(violations).where("rule IS NOT NULL")


def _get_referenced_key(key: _KeyConstraint) -> rules.UniqueKey:
    """Return the parent's primary key if `key` is a foreign key, otherwise `key` itself."""
    return (
        rules.get_unique_keys(key.parent)[0]
        if isinstance(key, rules.ForeignKey)
        else key
    )


def _value(key: _KeyConstraint) -> str:
    """Return SQL for a key value, prefixed with the referenced key's index so all keys can share one column."""
    return (
        f"concat('{rules.UNIQUE_KEYS.index(_get_referenced_key(key))}:', {key.column})"
    )


def _find_invalid_key_values(
    extract: Database, keys: Sequence[_KeyConstraint]
) -> DataFrame:
    """Return each key `value` that is duplicated (`holders` > 1) or references a missing parent (`holders` = 0)."""
    pairs_by_table = defaultdict(list)
    for key in dict.fromkeys([*keys, *map(_get_referenced_key, keys)]):
        pairs_by_table[key.table].append(
            f"{_value(key)}, {key == _get_referenced_key(key)}"
        )
    key_values = union_all(
        extract[table].selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (value, held)"
        )
        for table, pairs in pairs_by_table.items()
    )
    key_counts = (
        key_values.where("value IS NOT NULL")
        .groupBy("value")
        .agg(expr("count_if(held) AS holders"))
    )
    return key_counts.where("holders <> 1")
