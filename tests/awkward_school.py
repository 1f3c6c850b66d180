"""A small synthetic school dataset that covers edge cases.

Ids are unique and required columns are non-null, but no other constraints hold: there are orphaned
rows, unknown statuses, duplicate emails, negative and 64-bit ids, and hot keys in every table. The
staged extract and the CSV files are deliberately corrupted.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from rollbook.model import COLUMNS, GRADES, LEVELS, STATUSES, TABLES
from tests.helpers import TODAY, Row, Tables, make_csv_blocks, make_csv_records

_LARGE_ID = 2**40
_MISSING_ID = 987_654

_FIRST_NAMES = [
    "Tavik",
    "Mirel",
    "mirel ",
    " Mirel",
    "Élodra",
    "E\u0301lodra",
    "ÉLODRA",
    "Ivan",
    "𠮷岚",
    "An na",
    "a%_\\",
    "",
]
_LAST_NAMES = [
    "Orlund",
    "orlund ",
    "ORLUNDSEN",
    "O'Quarn",
    "van Dijk",
    "Åker",
    'Say "hi", ok',
    "Жук",
    "na na na",
    " ",
]
_TITLES = [
    "Python Lab",
    "PYTHON lab",
    "Knots 100%s",
    " Knots",
    "Ünder (#3)",
    "Monty\npython",
    "Ｚed",
    "𠮷 Class",
    "",
]
_FREE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    '"',
    '""',
    '"a"b"',
    ",",
    "\\",
    '\\"',
    "\\N",
    "#note",
    "\ttab\t",
    "a\nb",
    "a\rb",
    "a\r\nb",
    "\n",
    "\r",
    "end\r\n",
    "\ufeffmark",
    "a\u2028b\x85c",
    'long "text", ' * 3000,
]
_RAW_GRADES = [
    *GRADES * 3,
    "\tA ",
    "\xa0B",
    "C\u3000",
    "D\r\n",
    "\u2028E\x85",
    "\u200bA",
    "a",
    "A+",
    "A B",
    "Pass",
    "",
    " ",
    None,
    "\x1c \x1fF\x1d",
]


def build_edge_case_school(seed: int = 7) -> Tables:
    rng = Random(seed)
    tables = {"teacher": _make_teachers(rng), "student": _make_students(rng)}
    tables["course"] = _make_courses(rng, tables)
    tables["enrollment"] = _make_enrollments(rng, tables)
    return {
        **tables,
        **{
            f"staged_{table}": _make_staged_rows(rng, table, tables[table])
            for table in TABLES
        },
        "csv_record": _make_csv_records(rng),
        "registration_request": _make_request_queue(
            rng, _make_registrations(rng, tables)
        ),
        "grade_request": _make_request_queue(rng, _make_grade_requests(rng, tables)),
        "admin_request": _make_request_queue(rng, _make_admin_requests(rng, tables)),
        "csv_block": _make_uploads(rng),
    }


def _make_ids(count: int) -> list[int]:
    return [-3, 0, *range(1, count - 3), _LARGE_ID, _LARGE_ID + 5]


def _random_date(rng: Random, start: date, days: int) -> date:
    return start + timedelta(rng.randrange(days))


def _pick_foreign_key(rng: Random, parent_rows: list[Row], hot: int) -> int:
    """Pick a parent id, returning the hot key a third of the time and occasionally a nonexistent id."""
    return rng.choices([hot, _MISSING_ID, rng.choice(parent_rows)["id"]], [33, 4, 63])[
        0
    ]


def _make_person(rng: Random, person_id: int) -> Row:
    local_part = rng.choice(["mirel_x", "mirelx", "van", "p"]) + str(rng.randrange(90))
    email = rng.choice(["{}@example.org", "{}@EXAMPLE.org", " {}@example.org "]).format(
        local_part
    )
    names = {
        "first_name": rng.choice(_FIRST_NAMES),
        "last_name": rng.choice(_LAST_NAMES),
    }
    return {"id": person_id, **names, "email": email}


def _make_teachers(rng: Random) -> list[Row]:
    teachers = [
        {**_make_person(rng, n), "bio": bio}
        for n, bio in zip(_make_ids(len(_FREE_TEXTS)), _FREE_TEXTS)
    ]
    for teacher in teachers:
        if teacher["id"] in (5, 11):
            teacher.update(first_name="Tavik", last_name="Orlund")
        elif teacher["id"] < 5:
            teacher.update(first_name="tavik")
    return teachers


def _make_students(rng: Random) -> list[Row]:
    dates = [
        date(2022, 12, 31),
        date(2023, 1, 1),
        date(2024, 2, 29),
        date(2024, 11, 30),
    ]
    students = [
        {**_make_person(rng, n), "registration_date": rng.choice(dates)}
        for n in _make_ids(300)
    ]
    for student in students:
        if student["id"] == 23:
            student["email"] = "alice.student23@student.example.com"
    return students


def _make_courses(rng: Random, tables: Tables) -> list[Row]:
    boundary_dates = [
        TODAY,
        TODAY + timedelta(1),
        TODAY - timedelta(30),
        date(2024, 1, 1),
        date(2024, 12, 31),
        date(2023, 1, 1),
    ]
    courses = []
    for course_id in _make_ids(110):
        start = rng.choice(
            [rng.choice(boundary_dates), _random_date(rng, date(2023, 10, 1), 480)]
        )
        end = start + timedelta(rng.choice([-2, 0, 30, 30, 90, 400]))
        courses.append(
            {
                "id": course_id,
                "title": rng.choice(_TITLES),
                "description": rng.choice(_FREE_TEXTS),
                "level": rng.choice([*LEVELS, "Beginner", "Advanced", "beginner"]),
                "credits": rng.choice([3, 4, 5, 12, 0, -1, 2**31 - 1]),
                "start_date": None if rng.random() < 0.07 else start,
                "end_date": None if rng.random() < 0.07 else end,
                "teacher_id": _pick_foreign_key(rng, tables["teacher"][:-4], hot=5),
            }
        )
    return courses


def _make_enrollments(rng: Random, tables: Tables) -> list[Row]:
    enrollments = [
        {
            "id": enrollment_id,
            "student_id": _pick_foreign_key(
                rng, tables["student"][:-30] + tables["student"][-2:], hot=23
            ),
            "course_id": _pick_foreign_key(
                rng, tables["course"][:-12] + tables["course"][-2:], hot=42
            ),
            "enrollment_date": date(2023, 5, 1) + timedelta(31 * rng.randrange(21)),
            "status": rng.choice([*STATUSES * 4, "Active", "dropped ", ""]),
            "final_grade": rng.choice([*GRADES, None, None, "Pass", "a", ""]),
        }
        for enrollment_id in _make_ids(900)
    ]
    enrollments[0].update(course_id=tables["course"][-3]["id"], final_grade="Pass")
    return enrollments


def _inject_edge_case_value(rng: Random, table: str, row: Row) -> Row:
    """Return a copy of the row with one random column set to an invalid or boundary value."""
    column, data_type = rng.choice(list(COLUMNS[table].items()))
    max_length = rng.choice([5, 20, 50, 100])
    replacements = {
        "string": [
            "",
            "same@example.org",
            "Expert",
            "𠮷" * max_length,
            "x" * (max_length + 1),
            "y" * max_length + "  ",
            "z" * max_length + "\t",
        ],
        "date": [date(1999, 12, 31), date(2000, 1, 1), date(2030, 1, 1)],
        "int": [0, 1, -4],
        "bigint": [1, 5, _MISSING_ID],
    }
    return {**row, column: rng.choice([None, *replacements[data_type]])}


def _make_staged_rows(rng: Random, table: str, existing_rows: list[Row]) -> list[Row]:
    rows = []
    for row_no in rng.sample(range(1000), 400):
        row = dict(rng.choice(existing_rows))
        if rng.random() < 0.25:
            row["id"] = 5000 + rng.randrange(60)
        if "email" in row and rng.random() < 0.3:
            row["email"] = f"new{rng.randrange(70)}@example.org"
        while rng.random() < 0.35:
            row = _inject_edge_case_value(rng, table, row)
        rows.append({"row_no": row_no, **row})
    return rows


def _make_request_queue(rng: Random, requests: list[Row]) -> list[Row]:
    """Assign non-contiguous ids, duplicate some requests, and shuffle. Timestamps are independent of id order."""
    start = datetime(2024, 9, 27)
    rows = [
        {
            "request_id": 3 * n - 10,
            "submitted_at": start + timedelta(minutes=20 * rng.randrange(300)),
            **request,
        }
        for n, request in enumerate(requests)
    ]
    rows += rng.sample(rows, len(rows) // 10)
    return rng.sample(rows, len(rows))


def _make_registrations(rng: Random, tables: Tables) -> list[Row]:
    forms = []
    for n in range(200):
        emails = [
            f"applicant{n}@example.org",
            "test@example.org",
            rng.choice(tables["student"])["email"],
        ]
        emails += [
            "w" * 100 + " " * rng.randrange(3),
            f"pad{n % 5}" + " " * rng.randrange(95, 99),
        ]
        course_ids = [
            rng.choice([None, *[_pick_foreign_key(rng, tables["course"], hot=42)] * 8])
            for _ in range(rng.randrange(9))
        ]
        form = {
            **_make_person(rng, n),
            "email": rng.choices(emails, [5, 3, 1, 1, 1])[0],
            "registration_date": rng.choice([None, date(2025, 1, 2)]),
        }
        if rng.random() < 0.4:
            form = _inject_edge_case_value(rng, "student", form)
        del form["id"]
        forms.append({**form, "course_ids": None if rng.random() < 0.1 else course_ids})
    return forms


def _make_grade_requests(rng: Random, tables: Tables) -> list[Row]:
    return [
        {
            "enrollment_id": (
                None
                if rng.random() < 0.03
                else _pick_foreign_key(rng, tables["enrollment"][:80], hot=7)
            ),
            "final_grade": rng.choice(_RAW_GRADES),
            "status": rng.choice([None] * 12 + [*STATUSES, "Completed", ""]),
        }
        for _ in range(900)
    ]


def _make_admin_requests(rng: Random, tables: Tables) -> list[Row]:
    kind_weights = {
        "enroll": 60,
        "delete_student": 14,
        "delete_course": 8,
        "delete_teacher": 12,
        "Enroll": 2,
        None: 2,
    }
    students = tables["student"] + [{"id": _LARGE_ID + n} for n in range(6, 40)]
    requests = [
        {
            "kind": rng.choices(list(kind_weights), list(kind_weights.values()))[0],
            "student_id": rng.choice(
                [None, _MISSING_ID, *[rng.choice(students)["id"]] * 12]
            ),
            "course_id": rng.choice(
                [None, *[_pick_foreign_key(rng, tables["course"], hot=41)] * 12]
            ),
            "teacher_id": rng.choice(
                [None, *[_pick_foreign_key(rng, tables["teacher"], hot=2)] * 12]
            ),
        }
        for _ in range(500)
    ]
    for course in tables["course"]:
        if course["teacher_id"] in (2, 3):
            delete_request = {
                "kind": "delete_course",
                "student_id": None,
                "course_id": course["id"],
                "teacher_id": None,
            }
            requests.insert(rng.randrange(300), delete_request)
    return requests


def _make_campus_tables(rng: Random, campus_index: int) -> Tables:
    """Return valid tables whose first ids and emails may overlap with the previous campus's last ones."""
    ids = range(10 * campus_index, 10 * campus_index + rng.choice([6, 6, 11]))
    person = {"first_name": "Ada", "last_name": 'Park, "Jr"'}
    course = {
        "title": "",
        "level": "Advanced",
        "credits": 4,
        "start_date": TODAY,
        "end_date": None,
    }
    return {
        "teacher": [
            {
                "id": n,
                **person,
                "email": f"t{n}".ljust(101),
                "bio": rng.choice(_FREE_TEXTS),
            }
            for n in ids
        ],
        "student": [
            {"id": n, **person, "email": f"s{n % 195}", "registration_date": TODAY}
            for n in ids
        ],
        "course": [
            {
                "id": n,
                **course,
                "description": rng.choice(_FREE_TEXTS),
                "teacher_id": rng.choice(ids),
            }
            for n in ids
        ],
        "enrollment": [
            dict(
                zip(
                    COLUMNS["enrollment"],
                    (n, rng.choice(ids), rng.choice(ids), TODAY, "completed", grade),
                )
            )
            for n, grade in zip(ids, [*GRADES, None] * 2)
        ],
    }


def _format_csv_line(rng: Random, fields: list[object]) -> str:
    def format_field(value: object) -> str:
        if value is None:
            return ""
        text = (
            value
            if isinstance(value, str)
            else rng.choice(["{}", "{}", " {} "]).format(value)
        )
        omit_quotes = text and not set(text) & set(',"\r\n') and rng.random() < 0.8
        return text if omit_quotes else '"' + text.replace('"', '""') + '"'

    return ",".join(map(format_field, fields))


def _mutate_csv_line(rng: Random, line: str) -> str:
    """Corrupt a CSV record, or rewrite it in an unusual but valid format."""
    remaining_fields = line.partition(",")[2]
    numbers = [
        "1.0",
        "1e3",
        '""',
        " ",
        "١٢",
        "9223372036854775808",
        "7\n",
        "\t7",
        "7L",
        "+0007001",
        "-9223372036854775808",
    ]
    dates = [
        "2025-1-15",
        "2025-02-30",
        "0000-01-01",
        "2025-01-15T00:00",
        "2025-01-15 x",
        "20250115",
        "1500-03-01",
        "NULL",
    ]
    return rng.choice(
        [
            rng.choice(
                [
                    "",
                    line + ",",
                    remaining_fields,
                    line + '"',
                    '"' + line,
                    ' "1",' + remaining_fields,
                    '"1"x,' + remaining_fields,
                ]
            ),
            f"{rng.choice(numbers)},{remaining_fields}",
            line.replace("2025-01-15", rng.choice(dates)),
        ]
    )


def _make_csv_file(rng: Random, table: str, rows: list[Row]) -> list[str]:
    columns = list(COLUMNS[table])
    header = columns
    if table == "course" and rng.random() < 0.35:
        header = columns = rng.choice(
            [sorted(columns), columns[:4] + columns[5:], columns[:2]]
        )
    if rng.random() < 0.15:
        header = [*columns[:-1], rng.choice(["id", "Title", None])]
    corruption_rate = rng.choice([0, 0, 0, 0.4])
    rows = [
        (
            _inject_edge_case_value(rng, table, row)
            if rng.random() < corruption_rate
            else row
        )
        for row in rows
    ]
    lines = [_format_csv_line(rng, [row[column] for column in columns]) for row in rows]
    lines = [
        _mutate_csv_line(rng, line) if rng.random() < corruption_rate else line
        for line in lines
    ]
    return [
        _format_csv_line(rng, header),
        *lines,
        *(lines[:1] if rng.random() < 0.08 else []),
    ]


def _make_csv_records(rng: Random) -> list[Row]:
    files = [
        ("course", "only_a_header.csv", ["id"]),
        ("room", "campus0/first.csv", ["id", "1"]),
    ]
    for campus_index in range(22):
        for table, rows in _make_campus_tables(rng, campus_index).items():
            for name in ("first", "again", "once_more")[: rng.choice([1, 2, 3])]:
                files.append(
                    (
                        table,
                        f"campus{campus_index}/{name}.csv",
                        _make_csv_file(rng, table, rows),
                    )
                )
    records = make_csv_records(rng.sample(files, len(files)))
    return [
        record
        for record in records
        if record["record_no"] > 1 or "campus3/" not in record["file_name"]
    ]


def _make_uploads(rng: Random) -> list[Row]:
    """Return blocks of raw CSV files, including a fuzzed file of random quotes, delimiters and line breaks."""
    files = {
        ("course_archive", "jumble.csv"): "".join(rng.choices('",\r\nx', k=3000)),
        ("course", "empty.csv"): "",
    }
    for campus_index in range(6):
        for table, rows in _make_campus_tables(rng, campus_index).items():
            text = rng.choice(["\n", "\r\n"]).join(_make_csv_file(rng, table, rows))
            files[table, f"upload {campus_index}/{table}.csv"] = rng.choice(
                ["{}", "{}\n", "\ufeff{}\r\n"]
            ).format(text)
    return make_csv_blocks(files, rng, longest=200)
