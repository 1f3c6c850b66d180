"""Database setup and CSV ingestion jobs. Creating a database replaces the entire contents of its store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from rollbook.functions.sql import set_fingerprint
from rollbook.model import COLUMNS, TABLES, Database, as_table, schema_of
from rollbook.operators import imports
from rollbook.operators.loading import LoadResult, load_valid_records, load_valid_files
from rollbook.plans.frames import create_literal_df, union_with_label
from rollbook.plans.lineage import checkpoint
from rollbook.sources import csv_records
from rollbook.sources.catalog import register_tables
from rollbook.sources.csv_files import read_csv_folder
from rollbook.sources.store import Snapshot, Store

_IMPORTED = "imported_deliveries"


def create_tables(
    store: Store, database_name: str, source: Database | None = None
) -> Database:
    """Recreate the four tables of a catalog database, populated from `source` or left empty.

    Data is written before the old tables are dropped, so `source` may read from the tables being replaced.
    """
    source = source or Database(
        lambda table: create_literal_df(store.spark, [], schema_of(table))
    )
    tables = {table: as_table(source[table], table) for table in TABLES}
    return register_tables(
        store.latest().emptied().write(tables).commit(), database_name
    )


def refresh_catalog(store: Store, database_name: str) -> Database:
    """Point a catalog database at the store's latest version. It stays pinned there until the next refresh.

    A catalog table has a single location, so tables that span multiple directories after appends are compacted first.
    """
    snapshot = store.latest()
    db = snapshot.database()
    tables_to_compact = {
        table: db[table] for table in TABLES if len(snapshot.tables[table].folders) > 1
    }
    if tables_to_compact:
        draft = snapshot.write(tables_to_compact)
        snapshot = draft.commit(draft.id_counters(db))
    return register_tables(snapshot, database_name)


def bulk_load_database(
    records: DataFrame, store: Store, database_name: str | None = None
) -> DataFrame:
    """Build the database from raw CSV records, accepting or rejecting each file as a whole.

    Writes the four tables, `load_report` with the outcome and reason for each file, and
    `table_totals` with each table's row count and next id. If `database_name` is given, that
    catalog database is recreated over the new tables. Returns the report joined with the table totals.
    """
    snapshot = _publish_load(load_valid_files(records), store, {})
    if database_name is not None:
        register_tables(snapshot, database_name)
    return snapshot.table("load_report").join(
        broadcast(snapshot.table("table_totals")), "table_name"
    )


def load_csv_folder(
    input_dir: str, files: Sequence[tuple[str, str]], store: Store
) -> DataFrame:
    """Like `bulk_load_database`, but read `files`, an ordered list of (table, file name) pairs, from `input_dir`.

    `record_no` in the report is a line number, and `row_sources` maps each id to its source file.
    Returns the loaded rows of all four tables, each with its `table_name` and `file_name`.
    """
    result = load_valid_files(read_csv_folder(store.spark, input_dir, files))
    sources = union_with_label(
        {table: df.select("file_name", "id") for table, df in result.accepted.items()}
    )
    snapshot = _publish_load(result, store, {"row_sources": sources})
    loaded_df = union_with_label(snapshot.database().tables())
    return (
        snapshot.table("row_sources")
        .join(loaded_df, ["table_name", "id"])
        .select(*sources.columns, *loaded_df.columns[2:])
    )


def import_campuses(records: DataFrame, store: Store) -> DataFrame:
    """Import raw CSV records from other campuses and return the mapping from source ids to new ids.

    The mapping is appended to `import_map` and rejected records to `import_quarantine`, both with the batch
    fingerprint in `delivery`. Imports are idempotent: a previously imported batch returns its existing mapping.
    """
    snapshot = store.latest()
    fingerprint_expr = set_fingerprint(
        f"struct({', '.join(csv_records.RECORD_COLUMNS)})"
    )
    delivery_id = records.selectExpr(f"md5(to_json({fingerprint_expr}))").first()[0]
    imported_deliveries = snapshot.properties.get(_IMPORTED, [])
    if delivery_id not in imported_deliveries:
        db = snapshot.database()
        changes = imports.import_campuses(db, records)
        audit_tables = {
            "import_map": changes.outcomes,
            "import_quarantine": changes.refused,
        }
        audit_tables = {
            name: df.withColumn("delivery", lit(delivery_id))
            for name, df in audit_tables.items()
        }
        draft = snapshot.write(append={**changes.added, **audit_tables})
        snapshot = draft.commit(
            {
                **draft.id_counters(changes.applied_to(db)),
                _IMPORTED: [*imported_deliveries, delivery_id],
            }
        )
    return (
        snapshot.table("import_map")
        .where(col("delivery") == delivery_id)
        .drop("delivery")
    )


def bulk_load_with_quarantine(records: DataFrame, store: Store) -> DataFrame:
    """Build the database from valid raw CSV records and return the outcome of every record.

    Rejected records are written to `quarantine` with their file, position, raw text and reason.
    """
    result = load_valid_records(records)
    quarantine = result.verdicts.where("outcome <> 'loaded'")
    store.latest().emptied().write(
        {**result.tables(), "quarantine": quarantine}
    ).commit()
    return result.verdicts


def load_csv(records: DataFrame, store: Store) -> Database:
    """Return typed rows from the files that parse successfully, without applying validation rules.

    Each file that fails to parse is recorded in `failed_files` with its first malformed record.
    """
    parsed = csv_records.parse_all_tables(records)
    snapshot = (
        store.latest()
        .write({"failed_files": csv_records.find_unreadable_files(parsed)})
        .commit()
    )
    return csv_records.load_csv(parsed, snapshot.table("failed_files"))


def conform(records: DataFrame, table: str, store: Store) -> DataFrame:
    """Conform a table's CSV files to its declared schema, regardless of the columns in their headers.

    Returns every record with an `outcome` of 'ok' or 'rejected'. Rejected records are also written to
    `rejected_<table>_records` with their raw text and reason.
    """
    conformed = checkpoint(csv_records.conform_records(records, table))
    rejected = conformed.where("reason IS NOT NULL").select(
        *csv_records.RECORD_COLUMNS, "reason"
    )
    store.latest().write({f"rejected_{table}_records": rejected}).commit()
    return conformed.selectExpr(
        "record_id", "IF(reason IS NULL, 'ok', 'rejected') AS outcome", *COLUMNS[table]
    )


def _publish_load(
    result: LoadResult, store: Store, extra_tables: Mapping[str, DataFrame]
) -> Snapshot:
    """Overwrite the store with a file-level load, committing only if row counts reconcile with the load report."""
    draft = (
        store.latest()
        .emptied()
        .write({**result.tables(), "load_report": result.verdicts, **extra_tables})
    )
    agg_exprs = (
        "count(*) AS table_rows",
        "coalesce(max(id), 0) AS last_id",
        "try_add(last_id, 1) AS next_id",
    )
    draft = draft.write(
        {
            "table_totals": union_with_label(
                {table: draft.table(table).selectExpr(*agg_exprs) for table in TABLES}
            )
        }
    )

    expected_counts = (
        draft.table("load_report")
        .where("loaded")
        .groupBy("table_name")
        .agg(expr("sum(records) AS records"))
    )
    totals = (
        draft.table("table_totals")
        .join(expected_counts, "table_name", "left")
        .fillna({"records": 0})
        .collect()
    )
    for row in totals:
        if row.table_rows != row.records:
            raise RuntimeError(
                f"{row.table_name} has {row.table_rows} rows from {row.records} loaded records"
            )
    last_ids = {row.table_name: row.last_id for row in totals}
    return draft.commit(
        draft.id_counters(draft.database().replace(issued_ids=last_ids))
    )
