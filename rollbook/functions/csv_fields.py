"""Strict parsing of individual CSV records.

Spark's built-in CSV reader tolerates malformed quoting and parses numbers and dates leniently.
Loads must reject such records, so these expressions enforce the exact format instead.
"""

from __future__ import annotations

# Matches a field and its trailing comma: fully quoted with inner quotes doubled, or without quotes.
# Possessive quantifiers avoid backtracking and stack overflows on long fields.
_FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "date": r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *+\z",
}


def split_fields(record: str) -> str:
    """Return SQL that splits a record into fields, preserving quotes and stopping at malformed quoting."""
    regex_split = f"regexp_extract_all(concat({record}, ','), r'{_FIELD}', 1)"
    return f"""IF(contains({record}, '"'), {regex_split}, split({record}, ','))"""


def broken_quoting(record: str, fields: str) -> str:
    """Return SQL that tests whether `split_fields` stopped early because of malformed quoting."""
    return f"array_join({fields}, ',') <> {record}"


def unquote_field(field: str) -> str:
    """Return SQL that unquotes a field. An empty field becomes null if unquoted, or an empty string if quoted."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN startswith({field}, '"') THEN {unquoted} WHEN {field} <> '' THEN {field} END"""


def cast_field(field: str, data_type: str) -> str:
    """Return SQL that casts a field to `data_type`, yielding null if it is malformed or out of range."""
    if data_type == "string":
        return field
    return f"IF({field} RLIKE r'{_TYPE_PATTERNS[data_type]}', try_cast({field} AS {data_type}), NULL)"
