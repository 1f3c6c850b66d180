"""Parse raw CSV records into typed rows.

The input has one row per record: `record_id` (arrival order), `table_name`, `file_name`,
`record_no` (1 is the header) and `record_text`. Records are parsed independently, so even a single
very large file is processed in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.functions.csv_fields import (
    broken_quoting,
    unquote_field,
    split_fields,
    cast_field,
)
from rollbook.functions.sql import with_optimizer_barrier, exprs, first_match, text_list
from rollbook.model import COLUMNS, DEFAULTS, TABLES, Database, require_table
from rollbook.plans.frames import map_concurrently, union_all
from rollbook.plans.joins import broadcast_if_small
from rollbook.plans.lineage import checkpoint
from rollbook.rules import truncate_text_columns, first_violated_rule_sql

RECORD_COLUMNS = tuple(COLUMNS["csv_record"])
IS_HEADER = "record_no = 1"


def filter_table_records(records: DataFrame, table: str) -> DataFrame:
    """Return the records for `table`, excluding headers."""
    require_table(table)
    return records.where(f"table_name = '{table}' AND NOT {IS_HEADER}")


def parse_records(records: DataFrame, table: str) -> DataFrame:
    """Parse the records for `table`, mapping fields to columns by position.

    Adds the typed columns and `unreadable`, which holds the parse error, or null if there is none.
    """
    positions = {column: str(index) for index, column in enumerate(COLUMNS[table])}
    return _read_fields(
        filter_table_records(records, table), table, positions, str(len(positions))
    )


def validate_records(records: DataFrame, table: str) -> DataFrame:
    """Parse records, validate them against the row-level rules and truncate text to the column limits.

    Adds `reason`: the parse error if any, otherwise the first violated rule, or null for a valid record.
    """
    reason = f"coalesce(unreadable, {first_violated_rule_sql(table)}) AS reason"
    return truncate_text_columns(
        parse_records(records, table).selectExpr("*", reason), table
    )


def parse_all_tables(records: DataFrame) -> dict[str, DataFrame]:
    """Parse each table's records once and checkpoint them. Raw text is retained only for malformed records."""

    def parse_table(table: str) -> DataFrame:
        raw_text = expr("IF(unreadable IS NULL, NULL, record_text)")
        return checkpoint(
            parse_records(records, table).withColumn("record_text", raw_text)
        )

    return dict(
        zip(TABLES, map_concurrently(records.sparkSession, parse_table, TABLES))
    )


def find_unreadable_files(parsed_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each file's first malformed record and its `reason`, given the output of `parse_all_tables`."""
    malformed_records = union_all(
        df.select(*RECORD_COLUMNS, "unreadable") for df in parsed_tables.values()
    ).dropna(subset="unreadable")
    first_error = (
        "min(struct(record_no, record_id, unreadable AS reason, record_text)) AS first"
    )
    return (
        malformed_records.groupBy("table_name", "file_name")
        .agg(expr(first_error))
        .selectExpr("table_name", "file_name", "first.*")
    )


def load_csv(
    parsed_tables: Mapping[str, DataFrame], failed_files: DataFrame
) -> Database:
    """Return `record_id` and the typed columns of each table, excluding files reported by `find_unreadable_files`."""
    join_keys = ["table_name", "file_name"]
    return Database(
        lambda table: parsed_tables[table]
        .join(failed_files, join_keys, "left_anti")
        .select("record_id", *COLUMNS[table])
    )


def conform_records(records: DataFrame, table: str) -> DataFrame:
    """Parse the records for `table`, mapping fields to columns using each file's header.

    Columns missing from the header get their default, or null. Adds the typed columns and `reason`;
    rejected records have a non-null `reason` and null in every typed column.
    """
    data_records = filter_table_records(records, table)
    layouts = checkpoint(_get_header_layouts(records, table))
    columns = COLUMNS[table]
    with_layout = data_records.join(broadcast_if_small(layouts), "file_name", "left")
    parsed_records = _read_fields(
        with_layout, table, {column: f"{column}_at" for column in columns}, "width"
    )
    with_reason = parsed_records.selectExpr(
        "*", "IF(width IS NULL, 'bad_header', unreadable) AS reason"
    )

    def build_column_sql(column: str) -> str:
        default = DEFAULTS.get((table, column), "NULL")
        return f"IF(reason IS NULL, IF({column}_at < 0, {default}, {column}), NULL) AS {column}"

    return with_reason.selectExpr(
        *RECORD_COLUMNS, "reason", *map(build_column_sql, columns)
    )


def _with_fields(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "*", f"{with_optimizer_barrier(split_fields('record_text'))} AS fields"
    )


def _read_fields(
    records: DataFrame, table: str, positions: Mapping[str, str], field_count: str
) -> DataFrame:
    """Add typed columns and `unreadable`, given SQL for each column's field index and the expected field count."""
    column_types = COLUMNS[table]
    text_exprs = [
        f"{unquote_field(f'get(fields, {index})')} AS {column}_text"
        for column, index in positions.items()
    ]
    cast_exprs = [
        f"{cast_field(f'{column}_text', data_type)} AS {column}"
        for column, data_type in column_types.items()
    ]
    error_conditions = {
        "broken_quoting": broken_quoting("record_text", "fields"),
        "field_count": f"size(fields) <> {field_count}",
        **{
            f"bad_{data_type}:{column}": f"{column}_text IS NOT NULL AND {column} IS NULL"
            for column, data_type in column_types.items()
            if data_type != "string"
        },
    }
    typed_records = (
        _with_fields(records).selectExpr("*", *text_exprs).selectExpr("*", *cast_exprs)
    )
    return typed_records.selectExpr(
        *records.columns,
        *column_types,
        f"{with_optimizer_barrier(first_match(error_conditions))} AS unreadable",
    )


def _get_header_layouts(records: DataFrame, table: str) -> DataFrame:
    """Return the field count (`width`) and column indexes (-1 if missing) for each file with a valid header."""
    columns = COLUMNS[table]
    headers = (
        records.where(f"table_name = '{table}' AND {IS_HEADER}")
        .groupBy("file_name")
        .agg(*exprs("min_by(record_text, record_id) AS record_text"))
    )
    parsed_headers = _with_fields(headers).selectExpr(
        "*", f"transform(fields, field -> {unquote_field('field')}) AS names"
    )
    has_valid_names = (
        f"size(array_intersect(names, array({text_list(columns)}))) = size(names)"
    )
    return parsed_headers.where(
        f"NOT ({broken_quoting('record_text', 'fields')}) AND {has_valid_names}"
    ).selectExpr(
        "file_name",
        "size(names) AS width",
        *(
            f"CAST(array_position(names, '{column}') - 1 AS int) AS {column}_at"
            for column in columns
        ),
    )
