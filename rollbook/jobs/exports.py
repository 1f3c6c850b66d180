"""Jobs that export full, sampled or synthetic databases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from rollbook.functions.sql import exprs
from rollbook.model import TABLES, Database, as_table
from rollbook.operators import generate, sampling
from rollbook.operators.integrity import find_all_violations
from rollbook.plans.frames import map_concurrently, union_with_label
from rollbook.plans.lineage import checkpoint
from rollbook.sources.store import Snapshot, Store


def export_csv(db: Database, store: Store) -> Snapshot:
    """Publish a lossless CSV export with one directory per table, replacing any previous export."""
    return _write_csv(db, store).commit()


def export_sample(db: Database, store: Store, fraction: float, seed: int) -> Snapshot:
    """Publish a referentially consistent sample with a `fraction` of the students."""
    return (
        store.latest()
        .write(sampling.sample_database(db, fraction, seed).tables())
        .commit()
    )


def generate_dataset(
    store: Store,
    sizes: generate.Sizes,
    seed: int = generate.DEFAULT_SEED,
    today: date = generate.DEFAULT_TODAY,
) -> DataFrame:
    """Write a synthetic database as four CSV tables, and commit only if the written files pass validation.

    Returns each table's `row_count`, `ids_consecutive` (ids are exactly 1 to `row_count`) and `bad_rows`.
    """
    draft = _write_csv(
        generate.generate_database(store.spark, sizes, seed, today), store
    )
    validation_report = checkpoint(inspect_dataset(draft.database()))
    invalid_tables = validation_report.where(
        "bad_rows > 0 OR NOT ids_consecutive"
    ).collect()
    if invalid_tables:
        raise RuntimeError(
            f"The generated files are not a valid database: {invalid_tables}"
        )
    draft.commit({"seed": seed})
    return validation_report


def inspect_dataset(db: Database) -> DataFrame:
    """Return each table's `row_count`, `ids_consecutive` (starting at 1) and `bad_rows` (invalid row count)."""

    def with_row_numbers(table: str) -> DataFrame:
        return checkpoint(
            db[table]
            .drop("bio", "description")
            .selectExpr("monotonically_increasing_id() AS row_no", "*")
        )

    numbered_tables = dict(
        zip(TABLES, map_concurrently(db.teacher.sparkSession, with_row_numbers, TABLES))
    )
    id_range_check = (
        "coalesce(min(id) = 1 AND max(id) = count(*), true) AS spans_its_count"
    )
    table_stats = union_with_label(
        {
            table: df.selectExpr("count(*) AS row_count", id_range_check)
            for table, df in numbered_tables.items()
        }
    )
    violation_summary = (
        find_all_violations(Database.of(**numbered_tables))
        .groupBy("table_name")
        .agg(
            *exprs(
                "count(DISTINCT row_no) AS bad_rows",
                "bool_or(rule = 'primary_key') AS bad_ids",
            )
        )
    )
    # The summary has at most one row per table, so it is safe to broadcast.
    return table_stats.join(
        broadcast(violation_summary), "table_name", "left"
    ).selectExpr(
        "table_name",
        "row_count",
        "spans_its_count AND bad_ids IS NOT TRUE AS ids_consecutive",
        "coalesce(bad_rows, 0) AS bad_rows",
    )


def _write_csv(db: Database, store: Store) -> Snapshot:
    return store.latest().write(
        {table: as_table(db[table], table) for table in TABLES}, file_format="csv"
    )
