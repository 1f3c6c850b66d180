from __future__ import annotations

import time
from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from rollbook.sources.store import ConcurrentPublicationError
from tests.helpers import values


def ids(snapshot, table_name):
    return sorted(values(snapshot.table(table_name), "id"))


def test_commit_overwrites_appends_to_or_preserves_tables(spark, store):
    first = (
        store.latest()
        .write({name: spark.range(2) for name in "abc"})
        .commit({"kept": 1})
    )
    first.write({"a": spark.range(5, 6)}, append={"b": spark.range(5, 6)}).commit(
        {"added": 2}
    )

    latest = store.latest()
    assert [ids(latest, name) for name in "abc"] == [[5], [0, 1, 5], [0, 1]]
    assert latest.properties == {"kept": 1, "added": 2}
    assert [ids(store.at(1), name) for name in "ab"] == [[0, 1], [0, 1]]


def test_database_table_files_are_sorted_by_lookup_column(awkward_db, store):
    stored_df = (
        store.latest()
        .write({"enrollment": awkward_db.enrollment.coalesce(1)})
        .table("enrollment")
    )
    assert values(stored_df, "student_id") == sorted(
        values(awkward_db.enrollment, "student_id")
    )


def test_failed_or_uncommitted_write_is_not_visible(spark, store):
    first = store.latest().write({"a": spark.range(1), "b": spark.range(1)}).commit()
    with pytest.raises(SparkRuntimeException):
        first.write(
            {
                "a": spark.range(9),
                "b": spark.range(9).where("assert_true(id < 5) IS NULL"),
            }
        )
    uncommitted = first.write({"a": spark.range(3)})

    assert ids(uncommitted, "a") == [0, 1, 2]
    assert store.latest() == first


def test_latest_returns_highest_version(store):
    for version in range(1, 12):
        assert store.latest().commit().version == version


def test_concurrent_writes_to_independent_tables_both_commit(spark, store):
    base = store.latest()
    pending = base.write({"enrollment": spark.range(1)})
    base.write({"live": spark.range(2)}).commit({"batches": 1})
    committed = pending.commit({"nightly": True})
    assert (committed.version, set(committed.tables)) == (2, {"enrollment", "live"})
    assert store.latest().properties == {"batches": 1, "nightly": True}


@pytest.mark.parametrize(
    ("ours", "theirs"), [("report", "report"), ("enrollment", "student")]
)
def test_conflicting_concurrent_commit_is_rejected(spark, store, ours, theirs):
    base = store.latest()
    pending = base.write({ours: spark.range(1)})
    committed = base.write({theirs: spark.range(2)}).commit()
    with pytest.raises(ConcurrentPublicationError):
        pending.commit()
    assert store.latest() == committed


def test_folder_is_superseded_only_after_replacement(spark, store):
    first = (
        store.latest()
        .write({"a": spark.range(1), "b": spark.range(1)})
        .with_copy("b", "kept")
        .commit()
    )
    time.sleep(1)
    before_overwrite = datetime.now(UTC)
    first.write({"a": spark.range(2), "b": spark.range(2)}).commit()
    assert store.superseded_folders(before_overwrite) == []
    assert store.superseded_folders(datetime.now(UTC)) == first.tables["a"].folders


def test_adopt_requires_empty_store(store, awkward, awkward_dir):
    with pytest.raises(ValueError, match="holds no database"):
        store.latest().database()
    assert store.adopt(awkward_dir).database().course.count() == len(awkward["course"])
    with pytest.raises(ValueError, match="already"):
        store.adopt(awkward_dir)
