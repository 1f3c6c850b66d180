"""Utilities for running Python functions on executors over Arrow batches with bounded memory."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.files import create_file
from rollbook.llm.columns import unwrap, wrap
from rollbook.plans.lineage import new_scratch_path

# Maps input columns to output columns, returned as Arrow arrays or values convertible to them.
BatchFunction = Callable[..., Sequence[Any]]

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}.zip"
_SHIP_LOCK = threading.Lock()
_SLICE_BYTES = 3 * 2**20


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if _PACKAGE.is_dir() and not any(
            path.endswith(f"/{_ARCHIVE}") for path in sc.listFiles
        ):
            path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE}"
            create_file(spark, path, _zipped_package())
            sc.addPyFile(path)


def _zipped_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def flat_map(
    df: DataFrame, batch_fn: BatchFunction, output_schema: str | StructType
) -> DataFrame:
    """Apply `batch_fn` to the columns of `df` in batches of a few megabytes. It may return any number of rows."""
    ship_package(df.sparkSession)
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch):
                yield pa.record_batch(
                    list(batch_fn(*chunk.columns)), schema=arrow_schema
                )
            release_memory()

    return df.mapInArrow(process_batches, schema)


def map_column(
    df: DataFrame, column: str, batch_fn: BatchFunction, output_schema: str
) -> DataFrame:
    """Replace `column` with the columns that `batch_fn` derives from it, one output row per input row."""
    wrapped_df = wrap(df, without=column, value=col(column))
    fields = StructType.fromDDL(output_schema)
    schema = StructType([wrapped_df.schema["carried"], *fields])
    return unwrap(
        flat_map(
            wrapped_df, lambda carried, values: (carried, *batch_fn(values)), schema
        ),
        *fields.names,
    )


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each chunk fits in `_SLICE_BYTES` or is a single row."""
    if batch.num_rows > 1 and batch.nbytes > _SLICE_BYTES:
        yield from split_batch(batch.slice(0, batch.num_rows // 2))
        yield from split_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


def release_memory() -> None:
    """Release unused Arrow memory to the OS. The allocator would otherwise retain it while the worker is idle."""
    pa.default_memory_pool().release_unused()


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to UTF-8 bytes. Nulls become empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def as_lists(values: np.ndarray | pa.Array, sizes: Sequence[int]) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


class WordCache(dict):
    """Bounded cache that memoizes a function for short words.

    When full, it evicts the newest half of its entries, since frequent words tend to be cached first.
    """

    MOST_ENTRIES = 600_000
    LONGEST_KEY = 64

    def __init__(self, function: Callable[[Any], Any]) -> None:
        super().__init__()
        self._function = function

    def __missing__(self, key: Any) -> Any:
        value = self._function(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self.MOST_ENTRIES:
                for _ in range(self.MOST_ENTRIES // 2):
                    self.popitem()
            self[key] = value
        return value
