"""Tests for reading, loading and exporting CSV. The malformed records are synthetic test data."""

from __future__ import annotations

from itertools import product
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest

from rollbook.jobs import exports, loading
from rollbook.model import COLUMNS, TABLES
from rollbook.sources.catalog import open_catalog_database
from rollbook.sources.csv_blocks import split_blocks_into_records
from rollbook.sources.csv_files import read_csv_records, read_csv_table, split_csv_files
from rollbook.sources.csv_records import conform_records, parse_records
from tests.helpers import (
    index_by_key,
    make_csv_blocks,
    make_csv_records,
    database,
    collect_dicts,
    make_dataframe,
    collect_tuples,
    values,
)
from tests.one_by_one import ReferenceSchool, UnreadableRecord, split_file, read_record


def enumerate_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def try_read_record(text: str, table: str):
    try:
        return read_record(text, table)
    except UnreadableRecord:
        return None


@pytest.fixture(scope="module")
def small_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    return session


def test_parser_matches_reference_for_all_short_quote_and_comma_sequences(spark):
    lines = [f"1,a,b,{suffix}" for suffix in enumerate_strings('",x \\\n', 5)]
    parsed_df = parse_records(
        make_dataframe(
            spark,
            "csv_record",
            make_csv_records([("teacher", "f", ["header", *lines])]),
        ),
        "teacher",
    )
    actual = {
        row["record_text"]: (
            None
            if row["unreadable"]
            else {column: row[column] for column in COLUMNS["teacher"]}
        )
        for row in collect_dicts(parsed_df)
    }
    assert actual == {line: try_read_record(line, "teacher") for line in lines}


def test_multi_megabyte_field_is_not_truncated(spark):
    bio = 'say "hello", twice\n' * 200_000
    line = '1,a,b,c,"' + bio.replace('"', '""') + '"'
    records_df = make_dataframe(
        spark,
        "csv_record",
        make_csv_records([("teacher", "f", ["header", line, line[:-1]])]),
    )
    parsed_df = parse_records(records_df, "teacher").orderBy("record_no")
    assert collect_tuples(parsed_df, "bio", "unreadable") == [
        (bio, None),
        (None, "broken_quoting"),
    ]


def test_each_failed_file_is_reported_with_its_first_malformed_record(spark, store):
    files = [
        ("student", "a", ["header", "1,a,b,c,2024-02-29", "2,a,b,c,2023-02-29", "3"]),
        ("teacher", "a", ["header", "1,a,b,c,"]),
        ("teacher", "b", ["header", ""]),
    ]
    loaded_db = loading.load_csv(
        make_dataframe(spark, "csv_record", make_csv_records(files)), store
    )
    failed_files = collect_tuples(
        store.latest().table("failed_files"),
        "table_name",
        "file_name",
        "record_no",
        "reason",
    )
    assert sorted(failed_files) == [
        ("student", "a", 3, "bad_date:registration_date"),
        ("teacher", "b", 2, "field_count"),
    ]
    assert (loaded_db.student.count(), loaded_db.teacher.count()) == (0, 1)


def test_credits_default_only_when_missing_from_header(spark, store):
    files = [
        ("course", "a", ["title,id", "x,1"]),
        ("course", "b", ['"credits",id', ",2"]),
        ("course", "c", ["id,id", "3,3"]),
    ]
    conformed_df = loading.conform(
        make_dataframe(spark, "csv_record", make_csv_records(files)), "course", store
    )
    expected = [("ok", 1, 3), ("ok", 2, None), ("rejected", None, None)]
    assert (
        collect_tuples(conformed_df.orderBy("record_id"), "outcome", "id", "credits")
        == expected
    )
    assert collect_tuples(
        store.latest().table("rejected_course_records"), "record_text", "reason"
    ) == [("3,3", "bad_header")]


@pytest.mark.parametrize("table", TABLES)
def test_conform_records_supports_every_table(spark, table):
    records_df = make_dataframe(
        spark, "csv_record", make_csv_records([(table, "a", ["id", " +7 "])])
    )
    assert collect_tuples(conform_records(records_df, table), "reason", "id") == [
        (None, 7)
    ]


def test_bulk_load_matches_sequential_file_loads(spark, awkward, awkward_store):
    reference = ReferenceSchool()
    expected = reference.load_files(awkward["csv_record"])
    assert all(reference.tables.values())

    report = collect_dicts(
        loading.bulk_load_database(
            make_dataframe(spark, "csv_record", awkward["csv_record"]),
            awkward_store,
            "loaded",
        )
    )
    assert {
        (file["table_name"], file["file_name"]): file["loaded"] for file in report
    } == expected
    loaded_db = open_catalog_database(spark, "loaded")
    assert {
        table: index_by_key(loaded_db[table]) for table in TABLES
    } == reference.tables
    for file in report:
        rows = reference.tables[file["table_name"]]
        assert (file["table_rows"], file["next_id"]) == (len(rows), max(rows) + 1)
        assert file["loaded"] == (file["reason"] is None)
    reasons = {file["reason"] for file in report}
    assert reasons >= {
        "repeats_loaded_key",
        "primary_key",
        "fk_course_teacher",
        "field_count",
    }


def test_rejected_file_does_not_block_later_files(spark, store):
    files = [
        ("teacher", f"{n:02d}", ["header", f"{n},a,b,{n},", f"{n + 100},a,b,{n + 1},"])
        for n in range(40)
    ]
    report_df = loading.bulk_load_database(
        make_dataframe(spark, "csv_record", make_csv_records(files)), store
    )
    assert values(report_df.orderBy("file_name"), "loaded") == [True, False] * 20


def test_load_with_quarantine_enforces_constraints_and_accounts_for_every_record(
    spark, awkward, awkward_store
):
    outcomes_df = loading.bulk_load_with_quarantine(
        make_dataframe(spark, "csv_record", awkward["csv_record"]), awkward_store
    )
    snapshot = awkward_store.latest()
    table_stats = collect_dicts(exports.inspect_dataset(snapshot.database()))
    quarantined_rows = collect_dicts(snapshot.table("quarantine"))

    assert [stats["bad_rows"] for stats in table_stats] == [0] * 4
    assert (
        sum(stats["row_count"] for stats in table_stats) + len(quarantined_rows)
        == outcomes_df.count()
    )
    input_by_id = index_by_key(awkward["csv_record"], "record_id")
    assert all(
        record["reason"] and input_by_id[record["record_id"]].items() <= record.items()
        for record in quarantined_rows
    )


def test_export_round_trips_through_store_and_record_parser(spark, store):
    bios = [None, *enumerate_strings('",\\\n\r \0#é', 3)]
    db = database(
        spark, teacher=[{"bio": bio, "first_name": bio or ""} for bio in bios]
    )
    exports.export_csv(database(spark, teacher=[{"id": -1}]), store)
    exported = exports.export_csv(db, store)

    assert index_by_key(exported.table("teacher")) == index_by_key(db.teacher)
    records_df = read_csv_records(
        spark, {"teacher": exported.tables["teacher"].folders[0]}
    )
    assert index_by_key(
        parse_records(records_df, "teacher").select(*COLUMNS["teacher"])
    ) == index_by_key(db.teacher)


def test_export_writes_nulls_empty_strings_and_quotes_as_standard_csv(spark, store):
    db = database(
        spark, teacher=[{"first_name": "", "last_name": ' a\\b, "c" ', "email": " d"}]
    )
    export_dir = Path(
        urlparse(exports.export_csv(db, store).tables["teacher"].folders[0]).path
    )
    assert [file.read_text() for file in export_dir.glob("*.csv")] == [
        'id,first_name,last_name,email,bio\n1,""," a\\b, ""c"" ", d,\n'
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_are_reassembled_across_blocks(
    small_blocks, tmp_path, line_end
):
    rng = Random(3)
    fields = [
        "plain",
        "",
        '""',
        '"one\ntwo"',
        '"say ""x""\r\n\nend"',
        '"' + "long\n" * 130 + '"',
    ]
    files = {
        name: [
            ",".join(rng.choices(fields, [9, 3, 3, 4, 4, 1], k=2)) for _ in range(40)
        ]
        for name in "ab"
    }
    for name, records in files.items():
        (tmp_path / f"{name}.csv").write_bytes(
            (line_end.join(records) + line_end).encode()
        )

    records_df = read_csv_records(small_blocks, {"teacher": str(tmp_path)}).orderBy(
        "record_id"
    )
    assert values(records_df, "record_text") == files["a"] + files["b"]
    assert values(records_df.where("record_no = 1"), "record_text") == [
        files["a"][0],
        files["b"][0],
    ]


def test_record_splitting_matches_reference_regardless_of_block_boundaries(spark):
    files = {("teacher", repr(text)): text for text in enumerate_strings('",\r\nx', 5)}
    records_df = split_blocks_into_records(
        make_dataframe(spark, "csv_block", make_csv_blocks(files, Random(1), longest=3))
    )
    expected = [
        (*file_key, record_no, *record)
        for file_key, text in files.items()
        for record_no, record in enumerate(split_file(text), 1)
    ]
    assert sorted(collect_tuples(records_df)) == sorted(expected)


def test_file_splitting_matches_reference_with_boms_and_trailing_newlines(
    small_blocks, tmp_path
):
    rng = Random(2)
    texts = [
        bom + text
        for bom in ("", "\ufeff")
        for text in ("", "\n", "a\r", '"a\nb"', '"a\r\n', 'x\n"é\n\n')
    ]
    texts += ["".join(rng.choices('",\r\nx\ufeff', k=900)) for _ in range(3)]
    for file_no, text in enumerate(texts):
        (tmp_path / f"{file_no}.csv").write_bytes(text.encode())
    records_df = split_csv_files(small_blocks, {"teacher": str(tmp_path)}).drop(
        "table_name"
    )
    expected = [
        (n, record_no, *record)
        for n, text in enumerate(texts)
        for record_no, record in enumerate(split_file(text), 1)
    ]
    assert (
        sorted(
            (int(Path(name).stem), *record)
            for name, *record in collect_tuples(records_df)
        )
        == expected
    )


def test_invalid_utf8_does_not_shift_record_boundaries(small_blocks, tmp_path):
    (tmp_path / "latin.csv").write_bytes("\n".join(['é,"é\né"'] * 60).encode("latin-1"))
    records_df = split_csv_files(small_blocks, {"course_archive": str(tmp_path)})
    assert (
        values(records_df, "record_text") == ['é,"é\né"'.replace("é", chr(0xFFFD))] * 60
    )


def test_unescaped_quote_rejects_one_record_and_large_multiline_field_is_not_split(
    spark, store, tmp_path
):
    bio = f"9,looks,like,a,record{'.' * 1000}\n" * 17_000
    lines = [
        "header",
        '1,a,O"Neil,e1,x',
        f'2,a,b,e2,"{bio}"',
        *(f"{n},a,b,e{n}," for n in range(10, 2000)),
    ]
    (tmp_path / "teachers.csv").write_text("\n".join(lines))
    records_df = read_csv_records(spark, {"teacher": str(tmp_path / "teachers.csv")})
    outcomes_df = loading.bulk_load_with_quarantine(records_df, store)

    assert collect_tuples(
        outcomes_df.where("outcome <> 'loaded'"), "record_no", "reason"
    ) == [(2, "broken_quoting")]
    assert dict(collect_tuples(store.latest().table("teacher"), "id", "bio")) == {
        2: bio,
        **dict.fromkeys(range(10, 2000)),
    }


def test_oversized_record_error_reports_file_and_line(small_blocks, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join(['"i\nd"', '1,"never closed', *(f"{n},fine" for n in range(2, 60))])
    )
    with pytest.raises(ValueError, match="a.csv, line 3: a record of 471 bytes"):
        split_csv_files(small_blocks, {"teacher": str(tmp_path)}, largest_record=100)


def test_folder_load_follows_given_order_and_reports_rejected_lines(store, tmp_path):
    files = {
        "z+1 [a]%.csv": ("teacher", 'h\n1,a,b,one,"two\nlines"\r\n'),
        "again.csv": ("teacher", 'h\n2,a,b,two,"x\ny"\n3,a,b,one,\n'),
        "empty.csv": ("student", ""),
        "orphan.csv": ("course", "h\n1,t,,Beginner,3,,,1\n2,t,,Beginner,3,,,2"),
        "courses.csv": ("course", "h\n1,t,,Beginner,3,,,1"),
    }
    for name, (_, text) in files.items():
        (tmp_path / name).write_bytes(text.encode())
    loaded_df = loading.load_csv_folder(
        str(tmp_path), [(table, name) for name, (table, _) in files.items()], store
    )

    expected = [
        ("course", "courses.csv", 1, None),
        ("teacher", "z+1 [a]%.csv", 1, "two\nlines"),
    ]
    assert (
        sorted(collect_tuples(loaded_df, "table_name", "file_name", "id", "bio"))
        == expected
    )
    rejected_files = collect_tuples(
        store.latest().table("load_report").where("NOT loaded"),
        "file_name",
        "record_no",
        "reason",
    )
    assert sorted(rejected_files) == [
        ("again.csv", 4, "repeats_loaded_key"),
        ("orphan.csv", 3, "fk_course_teacher"),
    ]
    with pytest.raises(ValueError, match="hidden file"):
        loading.load_csv_folder(
            str(tmp_path), [("teacher", "campus/_teachers.csv")], store
        )


def test_import_remaps_primary_and_foreign_keys_and_is_idempotent(spark, store):
    db = database(
        spark,
        teacher=[{"id": 5, "email": "known"}],
        enrollment=[{"id": 30}],
        course=[{"teacher_id": 5}],
    )
    store.latest().write(db.tables()).commit()
    files = [
        ("teacher", "t", ["h", "1,a,b,Known,", "2,a,b,known,"]),
        ("student", "s", ["h", "1,a,b,new,2024-01-01"]),
        (
            "course",
            "c",
            ["h", "9,t,,Beginner,3,,,2", "1,t,,Beginner,3,,,1", "3,t,,Beginner,3,,,5"],
        ),
        ("enrollment", "e", ["h", "1,1,1,2024-01-01,active,"]),
    ]
    for _ in range(2):
        imported_df = loading.import_campuses(
            make_dataframe(spark, "csv_record", make_csv_records(files)), store
        )
        assert collect_tuples(imported_df.orderBy("record_id").drop("record_id")) == [
            ("teacher", 1, "inserted", 6, None, None, None),
            ("teacher", 2, "matched", 5, None, None, None),
            ("student", 1, "inserted", 2, None, None, None),
            ("course", 9, "inserted", 2, 5, None, None),
            ("course", 1, "inserted", 3, 6, None, None),
            ("enrollment", 1, "inserted", 31, None, 2, 3),
        ]
    snapshot = store.latest()
    assert sorted(
        collect_tuples(snapshot.table("enrollment"), "id", "student_id", "course_id")
    ) == [(30, 1, 1), (31, 2, 3)]
    assert values(snapshot.table("import_quarantine"), "reason") == [
        "fk_course_teacher"
    ]


def test_read_csv_table_uses_given_columns_and_raises_on_malformed_record(
    spark, tmp_path
):
    path = tmp_path / "courses.csv"
    path.write_text('any header\n"Knots,\nand more",7\nOptics,x\n')
    courses_df = read_csv_table(spark, "course", str(path), ["title", "level"])
    assert sorted(collect_tuples(courses_df, "title", "level", "credits")) == [
        ("Knots,\nand more", "7", 3),
        ("Optics", "x", 3),
    ]
    with pytest.raises(ValueError, match="courses.csv, line 4: bad_bigint:id"):
        read_csv_table(spark, "course", str(path), ["title", "id"])
