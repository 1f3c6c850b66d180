"""Row numbering and ranking that avoid processing a whole table or a large group in a single task.

An `order_by` is a list of SQL expressions, all ascending, that together form a unique sort key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from rollbook.functions.sql import exprs, id_list, one_of_ids
from rollbook.plans.lineage import checkpoint

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def top_n_rows(
    rows: DataFrame, order_by: Sequence[str], limit: int, name: str = "position"
) -> DataFrame:
    """Return the first `limit` rows, numbered from 1, with the result's row count in `kept`.

    Each task applies the limit locally, and at most `limit` rows are collected into the array.
    """
    sort_key = (
        f"struct({', '.join(order_by)}, struct({', '.join(rows.columns)}) AS row)"
    )
    top_n = (
        rows.orderBy(*exprs(*order_by))
        .limit(limit)
        .selectExpr(f"sort_array(collect_list({sort_key})).row AS rows")
    )
    numbered = top_n.selectExpr(
        "posexplode(rows) AS (index, row)", "size(rows) AS kept"
    )
    return numbered.selectExpr("row.*", f"index + 1 AS {name}", "kept")


def top_n_rows_per_group(
    rows: DataFrame,
    group_key: str,
    order_by: Sequence[str],
    limit: int,
    name: str = "position",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    Spark applies the limit in each task, so a skewed group is reduced before the shuffle.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {group_key} ORDER BY {', '.join(order_by)})"
    )
    return rows.selectExpr("*", f"{row_number_sql} AS {name}").where(
        f"{name} <= {limit:d}"
    )


def _range_partition(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows, adding the partition id (`_slice`) and the row index within it (`_place`).

    Spark resamples the range boundaries in every job, so the result is checkpointed.
    """
    sort_cols = exprs(*order_by)
    sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return checkpoint(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS _slice", f"{_ROW_IN_PARTITION} AS _place"
        )
    )


def assign_row_numbers(
    rows: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers starting at `after + 1`. The result is backed by a checkpoint.

    Rows are numbered within each partition; only the partition row counts are collected to compute offsets.
    """
    partitioned = _range_partition(rows, order_by)
    row_counts = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=after,
    )
    row_number = expr(f"array({id_list(offsets)})[_slice] + _place + 1")
    return partitioned.withColumn(name, row_number).drop("_slice", "_place")


@dataclass(frozen=True)
class SkewAwareWindow:
    """Window functions that scale to skewed groups.

    A non-skewed group is a single window partition. A skewed group is range-partitioned into slices
    that are evaluated independently, then adjusted using one summary row per slice. There are at
    most two summary rows per shuffle partition, so they are broadcast.
    """

    _rows: DataFrame
    _group: str
    _order_by: Sequence[str]
    _has_slices: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        group_key: str,
        order_by: Sequence[str],
        hot: Sequence[int],
    ) -> SkewAwareWindow:
        """Group `rows` by a non-null id column. `hot` lists the keys to range-partition; see `find_hot_keys`."""
        is_hot = one_of_ids(group_key, hot)
        grouped = rows.where(f"NOT ({is_hot})").selectExpr(
            "*", "-1 AS _slice", "0L AS _place"
        )
        if hot:
            grouped = grouped.unionByName(
                _range_partition(rows.where(is_hot), [group_key, *order_by])
            )
        return cls(grouped, group_key, order_by, bool(hot))

    def with_position(self, name: str) -> SkewAwareWindow:
        """Add the 1-based row number within each group."""
        return self._add(
            name,
            within=f"CAST(row_number() OVER ({self._ordered_window}) AS bigint)",
            per_slice="count(*)",
            across=f"sum(_summary) OVER ({self._slice_window}) - _summary",
            combined=f"{name} + coalesce(_carried, 0)",
        )

    def with_size(self, name: str) -> SkewAwareWindow:
        """Add the number of rows in each row's group."""
        unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        return self._add(
            name,
            within=f"count(*) OVER ({self._ordered_window} {unbounded_frame})",
            per_slice="count(*)",
            across=f"sum(_summary) OVER ({self._slice_window} {unbounded_frame})",
            combined=f"coalesce(_carried, {name})",
        )

    def with_previous(self, name: str, column: str) -> SkewAwareWindow:
        """Add the nearest non-null value of `column` before each row in its group."""
        return self._with_neighbour(name, column, "lag", "max_by")

    def with_next(self, name: str, column: str) -> SkewAwareWindow:
        """Add the nearest non-null value of `column` after each row in its group."""
        return self._with_neighbour(name, column, "lead", "min_by")

    def where(self, condition: str) -> SkewAwareWindow:
        """Filter rows by a SQL condition; subsequent window functions see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def rows(self) -> DataFrame:
        return self._rows.drop("_slice", "_place")

    @property
    def _ordered_window(self) -> str:
        return (
            f"PARTITION BY {self._group}, _slice ORDER BY {', '.join(self._order_by)}"
        )

    @property
    def _slice_window(self) -> str:
        return f"PARTITION BY {self._group} ORDER BY _slice"

    def _with_neighbour(
        self, name: str, column: str, offset_func: str, boundary_agg: str
    ) -> SkewAwareWindow:
        return self._add(
            name,
            within=f"{offset_func}({column}) IGNORE NULLS OVER ({self._ordered_window})",
            per_slice=f"{boundary_agg}({column}, _place) FILTER (WHERE {column} IS NOT NULL)",
            across=f"{offset_func}(_summary) IGNORE NULLS OVER ({self._slice_window})",
            combined=f"coalesce({name}, _carried)",
        )

    def _add(
        self, name: str, *, within: str, per_slice: str, across: str, combined: str
    ) -> SkewAwareWindow:
        """Evaluate `within` per window partition, then adjust it with `across`, computed over the slice summaries."""
        rows = self._rows.selectExpr("*", f"{within} AS {name}")
        if self._has_slices:
            join_keys = [self._group, "_slice"]
            summaries = (
                self._rows.where("_slice >= 0")
                .groupBy(*join_keys)
                .agg(expr(f"{per_slice} AS _summary"))
            )
            adjustments = broadcast(
                summaries.selectExpr(*join_keys, f"{across} AS _carried")
            )
            rows = (
                rows.join(adjustments, join_keys, "left")
                .withColumn(name, expr(combined))
                .select(*rows.columns)
            )
        return replace(self, _rows=rows)
