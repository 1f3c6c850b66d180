"""Helpers that prevent name collisions between input columns and an operator's working columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def wrap(
    df: DataFrame, *, without: str | None = None, **working_cols: Column
) -> DataFrame:
    """Pack all columns of `df` except `without` into a `carried` struct, and add the working columns."""
    names = [name for name in df.columns if name.lower() != without]
    passthrough = struct(*(col("`" + name.replace("`", "``") + "`") for name in names))
    return df.select(
        passthrough.alias("carried"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unwrap(df: DataFrame, *output_cols: str) -> DataFrame:
    """Unpack the `carried` struct and append `output_cols`, which replace fields of the same name."""
    names = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in output_cols
    ]
    return df.select(
        *(col("carried").getField(name).alias(name) for name in names), *output_cols
    )
