"""Streaming tables whose update cost scales with the micro-batch size rather than the table size.

Each micro-batch appends its rows, and rows that share a key are merged on read. The batch count is
committed together with the rows, so a batch that Spark replays after a restart is not written twice.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.sql import exprs
from rollbook.plans.frames import create_literal_df
from rollbook.plans.lineage import scratch_tables
from rollbook.sources.store import Snapshot, Store

# This many folders of similar age are compacted into one, so the folder count grows only logarithmically.
FOLDERS_PER_FOLD = 8

# PySpark starts its callback server on the first `foreachBatch` call, which is not thread-safe.
_FIRST_CALLBACK = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table with one row per `key`.

    `fold` holds the aggregate expressions that merge rows with the same key. Partial aggregation
    must not change the result. If `fold` is empty, rows with the same key must be identical.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    fold: Sequence[str] = ()

    def folded(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*self.key).agg(*exprs(*self.fold))
            if self.fold
            else rows.distinct()
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current rows, or an empty DataFrame if no batch has been committed yet."""
        if self.name not in snapshot.tables:
            return create_literal_df(snapshot.store.spark, [], self.schema)
        return self.folded(snapshot.table(self.name))


def start_live_table_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    route_batch: Callable[[DataFrame], Mapping[LiveTable, DataFrame]],
    *,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that uses `route_batch` to map each micro-batch to new rows for one or more live tables.

    `every` is the trigger interval, such as '1 minute'. If omitted, the query processes all
    available input and then stops.
    """
    batch_count_key = f"{name}_batches"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch evaluates it exactly once, as its state stores require even on a replay.
        # Reading it back provides size statistics and adaptive execution, which a streaming plan lacks.
        with scratch_tables(store.spark) as materialize:
            materialized_df = materialize(batch_df)
            snapshot = store.latest()
            committed_batches = snapshot.properties.get(batch_count_key, 0)
            if batch_id == committed_batches:
                _append(
                    snapshot,
                    route_batch(materialized_df),
                    _count_folders_to_compact(committed_batches + 1),
                ).commit({batch_count_key: committed_batches + 1})
            elif batch_id != committed_batches - 1:
                raise RuntimeError(
                    f"The stream {name} is at batch {batch_id}, but {store.root} holds {committed_batches}"
                )

    with _FIRST_CALLBACK:
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    )
    return writer.option("checkpointLocation", f"{store.root}/streams/{name}").start()


def _count_folders_to_compact(batch_count: int) -> int:
    """Return how many recent folders to compact into this batch, summed over all full compaction tiers."""
    folder_count = 0
    while batch_count % FOLDERS_PER_FOLD == 0:
        batch_count //= FOLDERS_PER_FOLD
        folder_count += FOLDERS_PER_FOLD - 1
    return folder_count


def _append(
    snapshot: Snapshot, new_rows: Mapping[LiveTable, DataFrame], folders_to_compact: int
) -> Snapshot:
    appends = {}
    for table, df in new_rows.items():
        if folders_to_compact:
            recent_df = snapshot.with_folders(
                table.name, slice(-folders_to_compact, None)
            ).table(table.name)
            df = recent_df.unionByName(df.select(*recent_df.columns))
            snapshot = snapshot.with_folders(table.name, slice(-folders_to_compact))
        appends[table.name] = table.folded(df)
    return snapshot.write(append=appends)
