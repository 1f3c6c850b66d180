"""DuckDB SQL defining the expected results of the non-random `transfer` queries."""

from rollbook.model import COLUMNS, TABLES
from rollbook.queries.reporting_sql import TABLE_COUNTS
from rollbook.queries.shared_sql import (
    COURSE_IS_VALID,
    DATE_ALLOWED,
    GRADE_ALLOWED,
    PERSON_LENGTHS_VALID,
    STATUS_ALLOWED,
)

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

# Each CSV record with its unquoted `fields` array, which is null if the quoting is malformed.
_TOKENIZED_RECORDS = f"""(
    SELECT *, CASE WHEN regexp_full_match(record_text, '(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*') THEN [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), nullif(field, ''))
        FOR field IN regexp_extract_all(record_text || ',', '({_FIELD_PATTERN}),', 1)] END AS fields
    FROM csv_record)"""

_PERSON_FIELDS_NOT_NULL = (
    "first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL"
)
_VALID_ROW_CONDITIONS = {
    "teacher": f"{_PERSON_FIELDS_NOT_NULL} AND {PERSON_LENGTHS_VALID}",
    "student": f"{_PERSON_FIELDS_NOT_NULL} AND {PERSON_LENGTHS_VALID} AND registration_date IS NOT NULL AND {DATE_ALLOWED}",
    "course": COURSE_IS_VALID,
    "enrollment": f"""student_id IS NOT NULL AND course_id IS NOT NULL AND enrollment_date IS NOT NULL
        AND status IS NOT NULL AND {STATUS_ALLOWED} AND {GRADE_ALLOWED}""",
}


def _safe_cast_sql(expr: str, data_type: str) -> str:
    if data_type == "string":
        return expr
    if data_type == "date":
        format_check = f"regexp_full_match({expr}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *') AND {expr} NOT LIKE '%0000-%'"
    else:
        format_check = f"regexp_full_match({expr}, ' *[-+]?[0-9]+ *')"
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS {data_type}) END"


def _parsed_records_sql(table: str, records_sql: str, header_sql: str) -> str:
    """Return SQL adding typed columns and `readable` to a table's data records, using the names in `header_sql`."""
    field_exprs = {
        column: f"fields[list_position({header_sql}, '{column}')]"
        for column in COLUMNS[table]
    }
    typed_columns = ", ".join(
        f"{_safe_cast_sql(field_exprs[column], data_type)} AS {column}"
        for column, data_type in COLUMNS[table].items()
    )
    cast_check = " AND ".join(
        f"({column} IS NULL) = ({expr} IS NULL)" for column, expr in field_exprs.items()
    )
    return f"""(
        SELECT *, coalesce(len(fields) = len({header_sql}) AND {cast_check}, false) AS readable
        FROM (SELECT *, {typed_columns} FROM {records_sql} WHERE table_name = '{table}' AND record_no <> 1))"""


def validated_records_sql(table: str) -> str:
    """Return SQL that parses a table's records by column position and adds `readable` and `valid` flags."""
    valid_expr = f"(readable AND id IS NOT NULL AND {_VALID_ROW_CONDITIONS[table]}) IS TRUE AS valid"
    return f"(SELECT *, {valid_expr} FROM {_parsed_records_sql(table, _TOKENIZED_RECORDS, str(list(COLUMNS[table])))})"


CREATE_TABLES = TABLE_COUNTS

WRITE_CSV = " UNION ALL BY NAME ".join(
    f"SELECT '{table}' AS table_name, * FROM {table}" for table in TABLES
)

LOAD_CSV = " UNION ALL BY NAME ".join(
    f"""SELECT record_id, table_name, {", ".join(COLUMNS[table])} FROM {validated_records_sql(table)}
        QUALIFY bool_and(readable) OVER (PARTITION BY file_name)"""
    for table in TABLES
)

_RECORDS_WITH_VALID_HEADERS = f"""(
    FROM {_TOKENIZED_RECORDS} LEFT JOIN (
        SELECT table_name, file_name, first(fields ORDER BY record_id) AS names FROM {_TOKENIZED_RECORDS} WHERE record_no = 1
        GROUP BY ALL HAVING list_unique(names) = len(names) AND list_has_all({list(COLUMNS["course"])}, names)
    ) USING (table_name, file_name))"""

CONFORM = f"""
    WITH parsed AS {_parsed_records_sql("course", _RECORDS_WITH_VALID_HEADERS, "names")}
    SELECT record_id, 'ok' AS outcome, id, title, description, level,
        if(list_contains(names, 'credits'), credits, 3) AS credits, start_date, end_date, teacher_id
    FROM parsed WHERE readable
    UNION ALL BY NAME SELECT record_id, 'rejected' AS outcome FROM parsed WHERE NOT readable"""


def _record_outcomes_sql(table: str, unique_keys: list[str], parents: list[str]) -> str:
    duplicate_check = " OR ".join(
        f"record_id > min(record_id) OVER (PARTITION BY valid, {key})"
        for key in unique_keys
    )
    orphan_check = " OR ".join(
        f"{parent}_id NOT IN (SELECT row_id FROM {parent}_records WHERE outcome = 'loaded')"
        for parent in parents
    )
    return f"""{table}_records AS (
        SELECT record_id, table_name, CASE
            WHEN NOT readable THEN 'unreadable' WHEN NOT valid THEN 'invalid' WHEN {duplicate_check} THEN 'duplicate'
            WHEN {orphan_check or "false"} THEN 'orphan' ELSE 'loaded' END AS outcome,
            CASE WHEN readable THEN id END AS row_id
        FROM {validated_records_sql(table)})"""


BULK_LOAD_WITH_QUARANTINE = f"""
    WITH {_record_outcomes_sql("teacher", ["id", "email[:100]"], [])},
        {_record_outcomes_sql("student", ["id", "email[:100]"], [])},
        {_record_outcomes_sql("course", ["id"], ["teacher"])},
        {_record_outcomes_sql("enrollment", ["id"], ["student", "course"])}
    {" UNION ALL ".join(f"FROM {table}_records" for table in TABLES)}"""


# Concatenate each file's blocks and split them with one regex. A record's last field may have an unclosed quote.
_CLOSED_RECORD_PATTERN = """(?:"[^"]*"|[^",\n][^,\n]*,|,)*(?:[^",\n][^,\n]*)?(?:\n|$)"""
_UNCLOSED_RECORD_PATTERN = """(?:"[^"]*"|[^",\n][^,\n]*,|,)*"[^"]*$"""

SPLIT_CSV_FILES = f"""
    WITH files AS (
        SELECT table_name, file_name, regexp_extract_all(
            string_agg(block_text, '' ORDER BY block_id), '{_CLOSED_RECORD_PATTERN}|{_UNCLOSED_RECORD_PATTERN}') AS cut
        FROM csv_block GROUP BY ALL),
    records AS (
        SELECT *, len(string_split(text, chr(10))) - 1 AS breaks,
            regexp_full_match(text, '{_UNCLOSED_RECORD_PATTERN}') AS unclosed
        FROM (SELECT table_name, file_name, unnest(range(1, len(cut) + 1)) AS record_no, unnest(cut) AS text FROM files)
        WHERE text <> '')
    SELECT table_name, file_name, record_no,
        (1 + sum(breaks) OVER (PARTITION BY table_name, file_name ORDER BY record_no) - breaks)::BIGINT AS first_line,
        if(unclosed, text, regexp_replace(text, '\r?\n$', '')) AS record_text, unclosed
    FROM records"""


def _id_mapping_sql(table: str) -> str:
    """Return a CTE of a table's loaded records with the existing id matched by email (`match`) and their `new_id`."""
    has_email = "email" in COLUMNS[table]
    matched_id = (
        f"(SELECT min(id) FROM {table} WHERE {table}.email = delivered.email[:100])"
        if has_email
        else "NULL"
    )
    max_id = f"(SELECT coalesce(max(id), 0) FROM {table})"
    return f"""new_{table} AS (
        SELECT *, coalesce(match, {max_id} + row_number() OVER (PARTITION BY match ORDER BY record_id)) AS new_id
        FROM (
            SELECT *, {matched_id} AS match FROM {validated_records_sql(table)} delivered
            WHERE record_id IN (SELECT record_id FROM verdicts WHERE outcome = 'loaded')))"""


def _import_outcomes_sql(table: str) -> str:
    foreign_key_columns = ", ".join(
        (
            f"(SELECT new_id FROM new_{parent} WHERE id = own.{parent}_id) AS {parent}_id"
            if f"{parent}_id" in COLUMNS[table]
            else f"NULL::BIGINT AS {parent}_id"
        )
        for parent in TABLES[:3]
    )
    outcome_expr = "if(match IS NULL, 'inserted', 'matched') AS outcome"
    return f"SELECT record_id, table_name, id AS source_id, {outcome_expr}, new_id, {foreign_key_columns} FROM new_{table} own"


IMPORT_CAMPUSES = f"""
    WITH verdicts AS MATERIALIZED ({BULK_LOAD_WITH_QUARANTINE}), {", ".join(map(_id_mapping_sql, TABLES))}
    {" UNION ALL ".join(map(_import_outcomes_sql, TABLES))}"""
