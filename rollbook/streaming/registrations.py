"""Streaming validation of registration requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import StreamingQuery

from rollbook.model import Database, schema_of
from rollbook.operators.changes import deduplicate_requests
from rollbook.operators.registration import FORM_COLUMNS, screen_forms
from rollbook.plans.joins import lookup, filter_by_keys
from rollbook.plans.lineage import checkpoint
from rollbook.sources.store import Store
from rollbook.streaming.live import LiveTable, start_live_table_stream

SIGN_UPS = LiveTable(
    "sign_ups",
    schema="email string, request_id bigint, first_name string, last_name string,"
    " registration_date date, attempts bigint",
    key=("email",),
    fold=(
        "min(request_id) AS request_id",
        *(
            f"min_by({column}, request_id) AS {column}"
            for column in ("first_name", "last_name", "registration_date")
        ),
        "sum(attempts) AS attempts",
    ),
)

REFUSED_SIGN_UPS = LiveTable(
    "refused_sign_ups", schema=f"{schema_of('registration_request')}, reason string"
)


def stream_registrations(
    forms_df: DataFrame,
    db: Database,
    store: Store,
    today: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `SIGN_UPS` with the first valid form for each email not already used by a student.

    Rejected forms go to `REFUSED_SIGN_UPS`. A missing date is set to `today`, which defaults to the
    batch's processing date. Request ids are kept in streaming state so `attempts` counts each once.
    """

    def route_batch(batch_df: DataFrame) -> dict[LiveTable, DataFrame]:
        validated_df = screen_forms(batch_df, today or date.today()).selectExpr(
            "*", "student.email AS stored_email"
        )
        existing_emails_df = db.student.selectExpr(
            "email AS stored_email", "'email_taken' AS conflict"
        )
        conflicts_df = filter_by_keys(
            existing_emails_df, validated_df, "stored_email"
        ).distinct()
        joined_df = checkpoint(
            lookup(validated_df, conflicts_df, "stored_email", "left")
        )
        result_df = joined_df.withColumn("reason", coalesce("reason", "conflict"))
        return {
            SIGN_UPS: result_df.where("reason IS NULL").selectExpr(
                "request_id", "student.*", "1L AS attempts"
            ),
            REFUSED_SIGN_UPS: result_df.where("reason IS NOT NULL").select(
                *FORM_COLUMNS, "reason"
            ),
        }

    return start_live_table_stream(
        deduplicate_requests(forms_df), store, "registrations", route_batch, every=every
    )
