"""Streaming ingestion of enrollment records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.model import COLUMNS, schema_of
from rollbook.sources.csv_records import RECORD_COLUMNS, validate_records
from rollbook.sources.store import Store
from rollbook.streaming.live import LiveTable, start_live_table_stream

INGESTED = LiveTable(
    "ingested_enrollment",
    schema=f"{schema_of('enrollment')}, record_id bigint",
    key=("id",),
    fold=(
        *(
            f"min_by({column}, record_id) AS {column}"
            for column in COLUMNS["enrollment"]
            if column != "id"
        ),
        "min(record_id) AS record_id",
    ),
)

QUARANTINE = LiveTable(
    "ingest_quarantine", schema=f"{schema_of('csv_record')}, reason string"
)


def stream_csv_ingest(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that loads the first valid record for each enrollment id into `INGESTED`.

    Records that are malformed or violate a row-level rule go to `QUARANTINE`. Foreign keys are not checked.
    """

    def route_batch(batch: DataFrame) -> dict[LiveTable, DataFrame]:
        return {
            INGESTED: batch.where("reason IS NULL"),
            QUARANTINE: batch.where("reason IS NOT NULL").select(
                *RECORD_COLUMNS, "reason"
            ),
        }

    return start_live_table_stream(
        validate_records(records, "enrollment"),
        store,
        "csv_ingest",
        route_batch,
        every=every,
    )
