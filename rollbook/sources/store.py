"""A versioned table store with atomic multi-table commits.

Each commit writes its data to new folders and then adds one numbered manifest listing the folders
of each table. Readers start from the latest manifest, so they never see a partial commit, and a job
that fails midway has no visible effect. Existing files are immutable.

    <root>/manifests/00000002.json
    <root>/data/<time>-<run>/<table>/part-*.parquet
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook import files
from rollbook.model import LOOKUP_COLUMNS, TABLES, Database, schema_of
from rollbook.plans.frames import map_concurrently
from rollbook.sources.csv_tables import read_csv, write_csv
from rollbook.sources.parquet import read_database, table_path

FileFormat = Literal["parquet", "csv"]

ISSUED_IDS = "issued_ids"
# Each table's latest folder when its id counter was saved. After any other write, the counter is only a lower bound.
_ID_WATERMARK_KEY = "ids_counted_up_to"


class ConcurrentPublicationError(RuntimeError):
    """Another job committed conflicting changes first. Nothing was published, so the job is safe to retry."""


@dataclass(frozen=True)
class StoredTable:
    """The manifest entry for one table. `folders` are listed oldest first."""

    schema: dict[str, Any]
    folders: list[str]
    file_format: FileFormat = "parquet"


class Store:
    """A set of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualified(spark, str(root))

    def latest(self) -> Snapshot:
        """Return the latest snapshot. Version 0 is the empty store."""
        return self.at(self._newest_version())

    def at(self, version: int) -> Snapshot:
        """Return the snapshot as of `version`."""
        if version == 0:
            return Snapshot(self, 0)
        manifest = self._manifest(version)
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self, version, tables, manifest["properties"])

    def adopt(self, data_folder: str) -> Snapshot:
        """Initialize an empty store from the four Parquet tables in a data folder, without copying them."""
        if self._newest_version() > 0:
            raise ValueError(f"{self.root} already holds tables")
        folder = files.qualified(self.spark, str(data_folder))
        tables = {
            table: StoredTable(
                StructType.fromDDL(schema_of(table)).jsonValue(),
                [table_path(folder, table)],
            )
            for table in TABLES
        }
        return Snapshot(self, 0, tables).commit()

    def superseded_folders(self, cutoff: datetime) -> list[str]:
        """List data folders not referenced by any version current since `cutoff`, for a retention job to delete.

        Choose a cutoff earlier than the start of every running job and query.
        """
        referenced_folders = set()
        for version in range(self._newest_version(), 0, -1):
            manifest = self._manifest(version)
            referenced_folders.update(
                folder
                for entry in manifest["tables"].values()
                for folder in entry["folders"]
            )
            if datetime.fromisoformat(manifest["published_at"]) < cutoff.astimezone(
                UTC
            ):
                break
        all_folders = files.matching(self.spark, f"{self.root}/data/*/*")
        return sorted(
            folder
            for folder in set(all_folders) - referenced_folders
            if folder < self.run_prefix(cutoff)
        )

    def run_prefix(self, timestamp: datetime) -> str:
        """Return the path prefix for data folders written at `timestamp`. Prefixes sort chronologically."""
        return f"{self.root}/data/{timestamp.astimezone(UTC):%Y%m%dT%H%M%S}"

    def manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:08d}.json"

    def _manifest(self, version: int) -> dict[str, Any]:
        return json.loads(files.read_text(self.spark, self.manifest_path(version)))

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, since versions are contiguous and streams create many."""
        low, high = 0, 1
        while files.exists(self.spark, self.manifest_path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if files.exists(self.spark, self.manifest_path(mid)):
                low = mid
            else:
                high = mid
        return low


@dataclass(frozen=True)
class Snapshot:
    """An immutable version of a store: its tables and metadata such as id counters.

    Methods such as `write` return a draft, which is an uncommitted snapshot. A draft can be read and
    validated like any snapshot, but is invisible to other readers until `commit` publishes it.
    """

    store: Store
    version: int
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        entry = self.tables[name]
        schema = StructType.fromJson(entry.schema)
        if entry.file_format == "csv":
            return read_csv(self.store.spark, schema, *entry.folders)
        return self.store.spark.read.schema(schema).parquet(*entry.folders)

    def table_if_any(self, name: str) -> DataFrame | None:
        return self.table(name) if name in self.tables else None

    def database(self) -> Database:
        """Open the four database tables of this version."""
        missing_tables = [table for table in TABLES if table not in self.tables]
        if missing_tables:
            raise ValueError(
                f"{self.store.root} holds no database: it lacks {', '.join(missing_tables)}"
            )
        id_watermarks = self.properties.get(_ID_WATERMARK_KEY, {})
        tables_with_current_counter = [
            table
            for table, folder in id_watermarks.items()
            if self.tables[table].folders[-1] == folder
        ]
        return Database(
            self.table, self.properties.get(ISSUED_IDS), tables_with_current_counter
        )

    def id_counters(self, db: Database) -> dict[str, Any]:
        """Return the commit properties that persist the id counters of `db`, whose tables are in this draft.

        Returns an empty dict if the draft changes none of those tables, as another job may have advanced the counters.
        """
        if self._changed_since(self.store.at(self.version)).isdisjoint(TABLES):
            return {}
        id_watermarks = {
            table: self.tables[table].folders[-1] for table in sorted(db.counted)
        }
        return {ISSUED_IDS: db.issued_ids, _ID_WATERMARK_KEY: id_watermarks}

    def emptied(self) -> Snapshot:
        """Return a draft with no tables or properties."""
        return Snapshot(self.store, self.version)

    def with_copy(self, name: str, copy_name: str) -> Snapshot:
        """Return a draft in which `copy_name` is a shallow clone of table `name`. No data is copied."""
        return self._with_tables({copy_name: self.tables[name]})

    def with_folders(self, name: str, folder_slice: slice) -> Snapshot:
        """Return a draft with table `name` restricted to a slice of its folders."""
        entry = self.tables[name]
        return self._with_tables(
            {
                name: StoredTable(
                    entry.schema, entry.folders[folder_slice], entry.file_format
                )
            }
        )

    def write(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        *,
        append: Mapping[str, DataFrame] | None = None,
        file_format: FileFormat = "parquet",
    ) -> Snapshot:
        """Return a draft with the given tables replaced or appended to, and all others unchanged.

        Only the given rows are written, so the cost of an append does not depend on the table's size.
        Parquet files of the four database tables are sorted by their lookup columns.
        """
        append = append or {}
        tables_to_write = {**(replace or {}), **append}
        run_folder = (
            f"{self.store.run_prefix(datetime.now(UTC))}-{uuid.uuid4().hex[:12]}"
        )

        def write_table(name: str) -> StoredTable:
            df = tables_to_write[name]
            folder = f"{run_folder}/{name}"
            existing_folders = []
            if name in append and name in self.tables:
                existing = self.tables[name]
                if existing.file_format != file_format:
                    raise ValueError(
                        f"Cannot append {file_format} to the {existing.file_format} table {name}"
                    )
                df = df.to(StructType.fromJson(existing.schema))
                existing_folders = existing.folders
            if file_format == "csv":
                write_csv(df, folder)
            elif LOOKUP_COLUMNS.get(name) in df.columns:
                df.sortWithinPartitions(LOOKUP_COLUMNS[name]).write.parquet(folder)
            else:
                df.write.parquet(folder)
            return StoredTable(
                df.schema.toNullable().jsonValue(),
                [*existing_folders, folder],
                file_format,
            )

        return self._with_tables(
            dict(
                zip(
                    tables_to_write,
                    map_concurrently(self.store.spark, write_table, tables_to_write),
                )
            )
        )

    def commit(self, properties: Mapping[str, Any] | None = None) -> Snapshot:
        """Commit this draft as the next version, merging `properties` into the inherited ones.

        Jobs that write different tables, such as a stream and the nightly batch, can run concurrently.
        """
        draft, new_properties = self, properties or {}
        while True:
            next_snapshot = Snapshot(
                self.store,
                draft.version + 1,
                draft.tables,
                {**draft.properties, **new_properties},
            )
            try:
                path = self.store.manifest_path(next_snapshot.version)
                files.create_file(
                    self.store.spark, path, next_snapshot._as_json().encode()
                )
            except FileExistsError:
                draft = draft._moved_onto(self.store.latest())
            else:
                return next_snapshot

    def _as_json(self) -> str:
        manifest = {
            "published_at": datetime.now(UTC).isoformat(),
            "tables": {name: asdict(entry) for name, entry in self.tables.items()},
            "properties": self.properties,
        }
        return json.dumps(manifest, indent=1)

    def _moved_onto(self, new_base: Snapshot) -> Snapshot:
        """Rebase this draft onto a newer version. Constraints span the four tables, so they conflict as a unit."""
        base = self.store.at(self.version)
        our_changes = self._changed_since(base)
        their_changes = new_base._changed_since(base)
        if our_changes & their_changes or (
            our_changes & set(TABLES) and their_changes & set(TABLES)
        ):
            raise ConcurrentPublicationError(
                f"Another job changed {', '.join(sorted(their_changes))} in {self.store.root}"
            )
        tables = {
            name: entry
            for name, entry in new_base.tables.items()
            if name not in our_changes
        }
        tables |= {
            name: entry for name, entry in self.tables.items() if name in our_changes
        }
        return Snapshot(self.store, new_base.version, tables, new_base.properties)

    def _changed_since(self, base: Snapshot) -> set[str]:
        return {
            name
            for name in {*self.tables, *base.tables}
            if self.tables.get(name) != base.tables.get(name)
        }

    def _with_tables(self, entries: Mapping[str, StoredTable]) -> Snapshot:
        return Snapshot(
            self.store, self.version, {**self.tables, **entries}, self.properties
        )


def open_database(spark: SparkSession, location: str) -> Database:
    """Open the latest version of the store at `location`, or read it as a data folder if it is not a store."""
    snapshot = Store(spark, location).latest()
    return snapshot.database() if snapshot.version else read_database(spark, location)
