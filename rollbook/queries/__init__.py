"""Saved queries that run each operator and job on a data directory as `query(spark, data_dir)`.

Parameters come from `presets`; dashboard and report queries accept keyword overrides. Queries that
write output use a new store in the shared scratch directory and never modify the data directory.
Each module has a `<module>_sql` counterpart with equivalent DuckDB SQL, which the tests use as the
reference implementation.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollbook.queries import (
    analysis,
    dashboard,
    extracts,
    reporting,
    requests,
    streams,
    transfer,
)

SavedQuery = Callable[[SparkSession, str], DataFrame]


def saved_queries() -> dict[str, SavedQuery]:
    """Return all saved queries, keyed by name."""
    return {
        name: query
        for module in (
            dashboard,
            reporting,
            extracts,
            requests,
            transfer,
            analysis,
            streams,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
