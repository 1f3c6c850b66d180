"""Read uncompressed UTF-8 CSV files into the raw records that `csv_records` parses.

Files are read using Spark's standard input splits and split into records by `csv_blocks`, so the
result does not depend on file or field size. Invalid UTF-8 bytes are replaced with U+FFFD.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from rollbook.files import qualified
from rollbook.functions.sql import exprs
from rollbook.model import COLUMNS, require_table, schema_of
from rollbook.plans.frames import create_literal_df, union_with_label
from rollbook.plans.joins import broadcast_if_small
from rollbook.plans.lineage import checkpoint
from rollbook.plans.ordering import assign_row_numbers
from rollbook.sources.csv_blocks import MAX_RECORD_BYTES, split_blocks_into_records
from rollbook.sources.csv_records import IS_HEADER, conform_records

Paths = Mapping[str, str | list[str]]

_IDS_PER_FILE = 2**38
_BLOCK_BYTES = 2**18
_FILE_KEY_COLUMNS = ["table_name", "file_name"]
_SCHEME_AND_HOST = "^[^:/]+:(//[^/]*)?"


def read_csv_table(
    spark: SparkSession, table: str, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read CSV files into typed rows of `table`, raising `ValueError` on the first malformed record.

    Headers are skipped. Fields map by position to `columns`, which defaults to all table columns in schema order.
    """
    records = read_csv_records(spark, {table: path})
    header_override = when(
        expr(IS_HEADER), ",".join(columns or COLUMNS[table])
    ).otherwise(col("record_text"))
    parsed_records = checkpoint(
        conform_records(records.withColumn("record_text", header_override), table)
    )
    first_error = (
        parsed_records.where("reason IS NOT NULL").orderBy("record_id").first()
    )
    if first_error is not None:
        raise ValueError(
            f"{first_error.file_name}, line {first_error.record_no}: {first_error.reason}"
        )
    return parsed_records.select(*COLUMNS[table])


def split_csv_files(
    spark: SparkSession, paths: Paths, largest_record: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Split each table's `paths` (files, folders or glob patterns) into records. See `split_blocks_into_records`."""
    return split_blocks_into_records(_read_blocks(spark, paths), largest_record)


def read_csv_records(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read raw records, using file name order as arrival order. `record_no` is the record's starting line number."""
    for table in paths:
        require_table(table)
    files = assign_row_numbers(
        _list_files(spark, paths).select(*_FILE_KEY_COLUMNS),
        _FILE_KEY_COLUMNS,
        "file_no",
    )
    return _assign_record_ids(split_csv_files(spark, paths), files)


def read_csv_folder(
    spark: SparkSession, folder: str, files: Sequence[tuple[str, str]]
) -> DataFrame:
    """Like `read_csv_records`, but `files` lists (table, path relative to `folder`) pairs in arrival order."""
    if not files:
        return create_literal_df(spark, [], schema_of("csv_record"))
    root, paths = qualified(spark, folder), {}
    for table, name in files:
        require_table(table)
        if name.rpartition("/")[2].startswith(("_", ".")):
            raise ValueError(f"Spark would skip {name} as a hidden file; rename it")
        paths.setdefault(table, []).append(
            re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", f"{root}/{name}")
        )
    file_rows = [
        {"table_name": table, "file_name": name, "file_no": file_no}
        for file_no, (table, name) in enumerate(files, 1)
    ]
    files_df = create_literal_df(
        spark, file_rows, "table_name string, file_name string, file_no bigint"
    )

    decoded_path = f"url_decode(replace(regexp_replace(file_name, '{_SCHEME_AND_HOST}', ''), '+', '%2B'))"
    relative_path = expr(
        f"substr({decoded_path}, {len(re.sub(_SCHEME_AND_HOST, '', root)) + 2})"
    )
    records = split_csv_files(spark, paths).withColumn("file_name", relative_path)
    return _assign_record_ids(records, files_df)


def _assign_record_ids(records: DataFrame, files: DataFrame) -> DataFrame:
    record_id = f"file_no * {_IDS_PER_FILE} + first_line AS record_id"
    with_file_no = records.join(broadcast_if_small(files), _FILE_KEY_COLUMNS)
    return checkpoint(
        with_file_no.selectExpr(
            record_id, *_FILE_KEY_COLUMNS, "first_line AS record_no", "record_text"
        )
    )


def _list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List each file and its `length` in bytes without reading its contents."""
    listings = {
        table: spark.read.load(path, "binaryFile") for table, path in paths.items()
    }
    columns = ("_metadata.file_path AS file_name", "length")
    return union_with_label(
        {table: listing.selectExpr(*columns) for table, listing in listings.items()}
    )


def _read_blocks(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files as text blocks that concatenate to the exact file contents.

    Spark's line reader strips the byte order mark (BOM) and does not report a missing trailing newline.
    A BOM is three bytes and a newline is one, so both can be inferred from the file length.
    """
    columns = (
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        r"concat(value, '\n') AS line",
    )
    lines = union_with_label(
        {
            table: spark.read.text(path, lineSep="\n").selectExpr(*columns)
            for table, path in paths.items()
        }
    )
    cumulative_bytes = "sum(octet_length(line)) OVER (PARTITION BY table_name, file_name, split ORDER BY place)"
    with_block_id = lines.selectExpr(
        "*",
        f"split + ({cumulative_bytes} - octet_length(line)) DIV {_BLOCK_BYTES} AS block_id",
    )
    block_text = expr(
        "concat_ws('', sort_array(collect_list(struct(place, line))).line) AS block_text"
    )
    blocks = checkpoint(
        with_block_id.groupBy(*_FILE_KEY_COLUMNS, "split", "block_id")
        .agg(block_text)
        .drop("split")
    )

    read_stats = blocks.groupBy(*_FILE_KEY_COLUMNS).agg(
        *exprs("sum(octet_length(block_text)) AS size", "max(block_id) AS last_id")
    )
    file_sizes = _list_files(spark, paths).join(read_stats, _FILE_KEY_COLUMNS, "left")
    files = checkpoint(
        file_sizes.selectExpr(
            *_FILE_KEY_COLUMNS, "last_id", "length - coalesce(size, 0) AS unread"
        )
    )
    has_extra_newline = "block_id = last_id AND unread IN (-1, 2)"
    restored_text = expr(
        f"IF({has_extra_newline}, left(valid, length(valid) - 1), valid)"
    )
    decoded_blocks = blocks.selectExpr("*", "make_valid_utf8(block_text) AS valid")
    restored_blocks = decoded_blocks.join(
        broadcast_if_small(files), _FILE_KEY_COLUMNS
    ).withColumn("block_text", restored_text)
    bom_blocks = files.where("unread IN (2, 3)").selectExpr(
        *_FILE_KEY_COLUMNS, "-1L AS block_id", r"'\ufeff' AS block_text"
    )
    return restored_blocks.select(*bom_blocks.columns).union(bom_blocks)
