"""Seeded hash keys that distribute documents evenly, even if a third of the rows are duplicates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from rollbook.functions.sql import exprs
from rollbook.llm.columns import wrap
from rollbook.plans.joins import broadcast_if_small
from rollbook.plans.lineage import checkpoint
from rollbook.plans.ordering import assign_row_numbers


@dataclass(frozen=True)
class KeyedRows:
    """Wrapped `rows` with a pseudorandom 64-bit `key`, the `keys` alone, and the corpus row count and text size."""

    rows: DataFrame
    keys: DataFrame
    count: int
    text_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, seed: int = 0) -> KeyedRows:
        """Key each row by a hash of the seed, ID and text. Duplicate keys are salted with a row number and rehashed."""
        rows = wrap(docs, key=expr(f"xxhash64({seed:d}L, doc_id, text)"))
        key_stats = checkpoint(
            rows.groupBy("key").agg(
                *exprs("count(*) AS copies", "sum(octet_length(carried.text)) AS size")
            )
        )
        row_count, key_count, text_bytes = key_stats.selectExpr(
            "nvl(sum(copies), 0)", "count(*)", "nvl(sum(size), 0)"
        ).first()
        keys = key_stats.where("copies = 1").select("key")
        if key_count < row_count:
            duplicate_keys = broadcast_if_small(
                key_stats.where("copies > 1").select("key")
            )
            duplicates = checkpoint(
                rows.join(duplicate_keys, "key", "semi").withColumn(
                    "place", monotonically_increasing_id()
                )
            )
            duplicates = assign_row_numbers(
                duplicates, ["key", "place"], "copy"
            ).selectExpr("carried", "xxhash64(key, copy) AS key")
            rows = rows.join(duplicate_keys, "key", "anti").unionByName(duplicates)
            keys = keys.union(duplicates.select("key"))
        return cls(rows, keys, row_count, text_bytes)
