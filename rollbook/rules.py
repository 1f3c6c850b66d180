"""Database constraints shared by audits, loads, merges and request queues."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.functions.sql import first_match, one_of
from rollbook.model import GRADES, LEVELS, STATUSES, TABLES


@dataclass(frozen=True)
class RowRule:
    """A row-level constraint. As with SQL CHECK, only false is a violation; null passes."""

    table: str
    name: str
    condition: str

    @property
    def broken(self) -> str:
        return f"NOT ({self.condition})"


@dataclass(frozen=True)
class UniqueKey:
    """A constraint requiring non-null values of `column` to be unique within the table."""

    table: str
    name: str
    column: str


@dataclass(frozen=True)
class ForeignKey:
    """A constraint requiring non-null values of `column` to reference an id in the `parent` table."""

    table: str
    name: str
    parent: str

    @property
    def column(self) -> str:
        return f"{self.parent}_id"


REQUIRED_COLUMNS = {
    "teacher": ("first_name", "last_name", "email"),
    "student": ("first_name", "last_name", "email", "registration_date"),
    "course": ("title", "level", "credits", "teacher_id"),
    "enrollment": ("student_id", "course_id", "enrollment_date", "status"),
}

# Maximum length of each column, in characters. Trailing spaces beyond the limit are truncated, not rejected.
MAX_TEXT_LENGTHS = {
    "teacher": {"first_name": 50, "last_name": 50, "email": 100},
    "student": {"first_name": 50, "last_name": 50, "email": 100},
    "course": {"title": 100, "level": 20},
    "enrollment": {"status": 20, "final_grade": 5},
}

ID_RULES = tuple(RowRule(table, "primary_key", "id IS NOT NULL") for table in TABLES)

NOT_NULL_RULES = tuple(
    RowRule(table, f"not_null:{column}", f"{column} IS NOT NULL")
    for table, columns in REQUIRED_COLUMNS.items()
    for column in columns
)

LENGTH_RULES = tuple(
    RowRule(table, f"length:{column}", f"length(rtrim({column})) <= {limit}")
    for table, limits in MAX_TEXT_LENGTHS.items()
    for column, limit in limits.items()
)

DOMAIN_RULES = (
    RowRule(
        "student",
        "chk_student_registration_date",
        "registration_date >= DATE '2000-01-01'",
    ),
    RowRule("course", "chk_course_level", one_of("level", LEVELS)),
    RowRule("course", "chk_course_dates", "end_date >= start_date"),
    RowRule("course", "chk_course_credits", "credits > 0"),
    RowRule("enrollment", "chk_enrollment_status", one_of("status", STATUSES)),
    RowRule("enrollment", "chk_enrollment_grade", one_of("final_grade", GRADES)),
)

ROW_RULES = (*ID_RULES, *NOT_NULL_RULES, *LENGTH_RULES, *DOMAIN_RULES)

PRIMARY_KEYS = tuple(UniqueKey(table, "primary_key", "id") for table in TABLES)
UNIQUE_EMAILS = tuple(
    UniqueKey(table, "unique:email", "email") for table in ("teacher", "student")
)
UNIQUE_KEYS = (*PRIMARY_KEYS, *UNIQUE_EMAILS)

FOREIGN_KEYS = (
    ForeignKey("course", "fk_course_teacher", "teacher"),
    ForeignKey("enrollment", "fk_enrollment_student", "student"),
    ForeignKey("enrollment", "fk_enrollment_course", "course"),
)


def get_unique_keys(table: str) -> list[UniqueKey]:
    return [key for key in UNIQUE_KEYS if key.table == table]


def get_foreign_keys(table: str) -> list[ForeignKey]:
    return [key for key in FOREIGN_KEYS if key.table == table]


def get_rule_names(table: str) -> list[str]:
    """Return the distinct rule names for `table`."""
    rules = (*ROW_RULES, *UNIQUE_KEYS, *FOREIGN_KEYS)
    return list(dict.fromkeys(rule.name for rule in rules if rule.table == table))


def first_violated_rule_sql(table: str) -> str:
    """Return SQL for the name of the first row rule that a row violates, or null if all pass."""
    return first_match(
        {rule.name: rule.broken for rule in ROW_RULES if rule.table == table}
    )


def truncated_column_sql(table: str, column: str) -> str:
    """Return SQL that truncates a text column to its maximum stored length."""
    return f"left({column}, {MAX_TEXT_LENGTHS[table][column]})"


def truncate_text_columns(df: DataFrame, table: str) -> DataFrame:
    """Truncate text columns to their maximum lengths. Rows that pass the length rules lose only trailing spaces."""
    return df.withColumns(
        {
            column: expr(truncated_column_sql(table, column))
            for column in MAX_TEXT_LENGTHS[table]
        }
    )
