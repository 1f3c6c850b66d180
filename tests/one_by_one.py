"""Sequential reference implementations of the bulk jobs that process one request or file at a time."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date

from rollbook.model import COLUMNS, TABLES
from tests.helpers import TODAY, Row, Tables

_MAX_LENGTHS = {"first_name": 50, "last_name": 50, "email": 100, "title": 100}
_NULLABLE_COLUMNS = {"bio", "description", "start_date", "end_date", "final_grade"}
_ALLOWED_VALUES = {
    "level": {"Beginner", "Intermediate", "Advanced"},
    "status": {"active", "completed", "dropped"},
    "final_grade": {None, *"ABCDEF"},
}


class UnreadableRecord(ValueError):
    pass


def split_file(text: str) -> list[tuple[int, str, bool]]:
    """Split CSV text into records, returning (starting line number, text, has unclosed quote) for each."""
    records = []
    start = 0
    line_number = 1
    state = "start"
    for index, character in enumerate(text):
        if state == "quoted":
            state = "start" if character == '"' else state
        elif character == "\n":
            records.append((line_number, text[start:index].removesuffix("\r"), False))
            start, line_number, state = (
                index + 1,
                line_number + text.count("\n", start, index + 1),
                "start",
            )
        else:
            state = (
                "start"
                if character == ","
                else "quoted" if (character, state) == ('"', "start") else "plain"
            )
    return records + [(line_number, text[start:], state == "quoted")] * (
        start < len(text)
    )


def split_record(text: str) -> list[str | None]:
    """Parse a CSV record into fields, one character at a time."""
    fields, field, state = [], "", "start"
    for character in text + ",":
        if state == "quoted":
            field, state = (
                (field, "closed") if character == '"' else (field + character, state)
            )
        elif character == ",":
            fields.append(None if state == "start" else field)
            field, state = "", "start"
        elif character == '"' and state != "plain":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif character == '"' or state == "closed":
            raise UnreadableRecord(text)
        else:
            field, state = field + character, "plain"
    if state == "quoted":
        raise UnreadableRecord(text)
    return fields


def read_record(text: str, table: str) -> Row:
    fields = split_record(text)
    if len(fields) != len(COLUMNS[table]):
        raise UnreadableRecord(text)
    return {
        column: _parse_field(field, data_type)
        for (column, data_type), field in zip(COLUMNS[table].items(), fields)
    }


def _parse_field(field: str | None, data_type: str) -> object:
    if field is None or data_type == "string":
        return field
    text = field.strip(" ")
    if data_type == "date" and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        try:
            return date.fromisoformat(text)
        except ValueError as error:
            raise UnreadableRecord(field) from error
    bound = 2**31 if data_type == "int" else 2**63
    if (
        data_type != "date"
        and re.fullmatch("[-+]?[0-9]+", text)
        and -bound <= int(text) < bound
    ):
        return int(text)
    raise UnreadableRecord(field)


def is_valid_row(row: Row) -> bool:
    return (
        all(
            value is not None
            for column, value in row.items()
            if column not in _NULLABLE_COLUMNS
        )
        and all(
            len(row[column].rstrip(" ")) <= limit
            for column, limit in _MAX_LENGTHS.items()
            if column in row
        )
        and all(
            row[column] in allowed
            for column, allowed in _ALLOWED_VALUES.items()
            if column in row
        )
        and row.get("registration_date", TODAY) >= date(2000, 1, 1)
        and row.get("credits", 1) > 0
        and (row.get("start_date") or date.min) <= (row.get("end_date") or date.max)
    )


def truncate_text_columns(row: Row) -> Row:
    return {
        column: value[: _MAX_LENGTHS[column]] if column in _MAX_LENGTHS else value
        for column, value in row.items()
    }


def _deduplicate_and_sort(requests: list[Row]) -> list[Row]:
    requests_by_id = {request["request_id"]: request for request in requests}
    return [requests_by_id[request_id] for request_id in sorted(requests_by_id)]


class ReferenceSchool:
    """In-memory reference model of the four tables, each stored as a dictionary keyed by ID."""

    def __init__(self, tables: Tables | None = None):
        self.tables = {
            table: {row["id"]: dict(row) for row in (tables or {}).get(table, [])}
            for table in TABLES
        }
        self._last_ids = {
            table: max(rows, default=0) for table, rows in self.tables.items()
        }

    def register(self, requests: list[Row]) -> dict[tuple[int, int], str]:
        """Apply registration requests and return outcomes keyed by (request ID, item)."""
        outcomes = {}
        for request in _deduplicate_and_sort(requests):
            outcome, student_id = self._add_student(request)
            outcomes[request["request_id"], 0] = outcome
            if student_id is None:
                continue
            course_ids = request["course_ids"] or []
            failed = False
            for item, course_id in enumerate(course_ids, 1):
                if course_id is None or course_id in course_ids[: item - 1]:
                    continue
                if failed:
                    outcome = "skipped"
                elif course_id not in self.tables["course"]:
                    outcome, failed = "unknown_course", True
                else:
                    outcome = "enrolled"
                    self._enroll(student_id, course_id)
                outcomes[request["request_id"], item] = outcome
        return outcomes

    def grade(self, requests: list[Row]) -> set[int]:
        """Apply grade updates and return the IDs of rejected requests."""
        rejected_ids = set()
        for request in _deduplicate_and_sort(requests):
            grade = (request["final_grade"] or "").strip()
            status = request["status"]
            enrollment = self.tables["enrollment"].get(request["enrollment_id"])
            if (
                enrollment
                and grade in _ALLOWED_VALUES["final_grade"]
                and status in {None, *_ALLOWED_VALUES["status"]}
            ):
                enrollment.update(
                    final_grade=grade, status=status or enrollment["status"]
                )
            else:
                rejected_ids.add(request["request_id"])
        return rejected_ids

    def administer(self, requests: list[Row]) -> dict[int, tuple[str, int | None, int]]:
        """Apply admin requests and return (outcome, new enrollment ID, deleted enrollment count) by request ID."""
        return {
            request["request_id"]: self._administer(request)
            for request in _deduplicate_and_sort(requests)
        }

    def load_files(self, records: list[Row]) -> dict[tuple[str, str], bool]:
        """Load each file atomically and return success flags keyed by (table name, file name)."""
        lines_by_file = defaultdict(list)
        for record in sorted(records, key=lambda record: record["record_id"]):
            lines_by_file[record["table_name"], record["file_name"]] += [
                record["record_text"]
            ] * (record["record_no"] != 1)
        return {
            file_key: self._load_file(table, lines)
            for table in TABLES
            for file_key, lines in lines_by_file.items()
            if file_key[0] == table
        }

    def _insert(self, table: str, row: Row) -> int:
        self._last_ids[table] += 1
        self.tables[table][self._last_ids[table]] = {"id": self._last_ids[table], **row}
        return self._last_ids[table]

    def _enroll(self, student_id: int, course_id: int) -> int:
        defaults = {"enrollment_date": TODAY, "status": "active", "final_grade": None}
        return self._insert(
            "enrollment", {"student_id": student_id, "course_id": course_id, **defaults}
        )

    def _add_student(self, request: Row) -> tuple[str, int | None]:
        student = {
            column: request[column] for column in ("first_name", "last_name", "email")
        }
        student["registration_date"] = request["registration_date"] or TODAY
        if not all(student.values()):
            return "missing_field", None
        if not is_valid_row(student):
            return "invalid", None
        student = truncate_text_columns(student)
        if any(
            existing["email"] == student["email"]
            for existing in self.tables["student"].values()
        ):
            return "email_taken", None
        return "created", self._insert("student", student)

    def _administer(self, request: Row) -> tuple[str, int | None, int]:
        referenced_tables = {
            "enroll": ("student", "course"),
            **{f"delete_{table}": (table,) for table in TABLES[:3]},
        }
        if request["kind"] not in referenced_tables:
            return "bad_kind", None, 0
        if any(
            request[f"{table}_id"] not in self.tables[table]
            for table in referenced_tables[request["kind"]]
        ):
            return "not_found", None, 0
        if request["kind"] == "enroll":
            return (
                "applied",
                self._enroll(request["student_id"], request["course_id"]),
                0,
            )
        (table,) = referenced_tables[request["kind"]]
        target_id = request[f"{table}_id"]
        if table == "teacher" and any(
            course["teacher_id"] == target_id
            for course in self.tables["course"].values()
        ):
            return "restricted", None, 0
        del self.tables[table][target_id]
        previous_enrollments = self.tables["enrollment"]
        self.tables["enrollment"] = {
            key: row
            for key, row in previous_enrollments.items()
            if row.get(f"{table}_id") != target_id
        }
        return (
            "applied",
            None,
            len(previous_enrollments) - len(self.tables["enrollment"]),
        )

    def _load_file(self, table: str, lines: list[str]) -> bool:
        staged_rows = dict(self.tables[table])
        seen_emails = {row.get("email") for row in staged_rows.values()}
        for line in lines:
            try:
                row = read_record(line, table)
            except UnreadableRecord:
                return False
            if not is_valid_row(row):
                return False
            row = truncate_text_columns(row)
            if row["id"] in staged_rows or (
                "email" in row and row["email"] in seen_emails
            ):
                return False
            if any(
                row[f"{parent}_id"] not in self.tables[parent]
                for parent in TABLES
                if f"{parent}_id" in row
            ):
                return False
            staged_rows[row["id"]] = row
            seen_emails.add(row.get("email"))
        self.tables[table] = staged_rows
        return True
