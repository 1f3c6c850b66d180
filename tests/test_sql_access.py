"""Tests for the catalog, user-supplied SQL, and JDBC access to an embedded Derby database."""

from __future__ import annotations

import uuid
from datetime import date

import pytest
from pyspark.errors import ParseException

from rollbook.jobs.loading import create_tables, refresh_catalog
from rollbook.jobs.maintenance import delete_rows
from rollbook.model import COLUMNS, TABLES
from rollbook.sources.catalog import run_sql
from tests.helpers import index_by_key, database, make_dataframe, collect_tuples, values


def test_tables_can_be_recreated_from_existing_data_or_empty(
    store, awkward, awkward_db
):
    recreated_db = create_tables(
        store, "recreated", create_tables(store, "recreated", awkward_db)
    )
    assert {table: index_by_key(recreated_db[table]) for table in TABLES} == {
        table: index_by_key(awkward[table]) for table in TABLES
    }

    empty_db = create_tables(store, "recreated")
    assert all(
        empty_db[table].isEmpty()
        and empty_db[table].dtypes == list(COLUMNS[table].items())
        for table in TABLES
    )
    assert store.at(1).table("course").count() == len(awkward["course"])


def test_refresh_catalog_reflects_deletes_and_appends(spark, store):
    create_tables(store, "refreshed", database(spark, student=[{}, {}]))
    delete_rows(store, "student", spark.range(1, 2))
    store.latest().write(
        append={"student": make_dataframe(spark, "student", [{"id": 7}])}
    ).commit()
    refresh_catalog(store, "refreshed")
    assert sorted(values(spark.sql("SELECT id FROM refreshed.student"), "id")) == [2, 7]


@pytest.mark.parametrize(
    "ending", ["", "; -- it's the end;", " /* ; */ ;; /* done */\n-- really\n"]
)
def test_run_sql_ignores_trailing_semicolons_and_comments_but_preserves_literals(
    spark, ending
):
    assert collect_tuples(
        run_sql(database(spark), f"SELECT 'a; -- b' FROM student{ending}")
    ) == [("a; -- b",)]


@pytest.mark.parametrize(
    "name", ["O'Quarn", "x' OR '1'='1", "back\\", "{student} :id ${spark.app.name} --"]
)
def test_parameter_binding_prevents_sql_injection(spark, name):
    db = database(spark, student=[{}, {"last_name": name}])
    assert values(
        run_sql(db, "SELECT id FROM student WHERE last_name = :name;", {"name": name}),
        "id",
    ) == [2]


def test_run_sql_supports_ctes_order_by_braces_and_comments(spark):
    statement = """
        WITH chosen AS (SELECT * FROM student WHERE array_contains(:ids, id) AND registration_date >= :since)
        SELECT id * :factor, '{x}' FROM chosen ORDER BY id DESC -- newest first"""
    parameters = {"ids": [1, 3], "since": date(2024, 1, 1), "factor": 0.5}
    assert collect_tuples(
        run_sql(database(spark, student=[{}] * 3), statement, parameters)
    ) == [(1.5, "{x}"), (0.5, "{x}")]
    assert not spark.catalog.tableExists("student")


@pytest.mark.parametrize(
    "statement", ["DROP TABLE student", "INSERT INTO student SELECT * FROM student"]
)
def test_run_sql_rejects_ddl_and_dml(spark, statement):
    with pytest.raises(ParseException):
        run_sql(database(spark), statement)
