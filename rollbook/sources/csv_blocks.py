"""Split CSV text into records in parallel, without reading a whole file in one task.

Records end at LF or CRLF outside quoted fields. A quote opens a field only at the start of a record
or directly after a comma; anywhere else it is a literal character. Inside a quoted field, a doubled
quote is an escaped quote and a lone quote closes the field. An unclosed field consumes the rest of the file.

Files are read as blocks with arbitrary boundaries. The parser can enter a block in one of three
states, so each block is scanned once per state. A prefix scan over these small summaries resolves
the actual start state of every block, and all blocks are then split in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.functions.sql import with_optimizer_barrier, exprs
from rollbook.plans.joins import broadcast_if_small
from rollbook.plans.lineage import checkpoint

MAX_RECORD_BYTES = 256 * 2**20

_FILE_KEY = ["table_name", "file_name"]
_BLOCK_KEY = [*_FILE_KEY, "block_id"]
# Each level of the prefix scan merges up to 2^6 block summaries per group.
_FANOUT_BITS = 6

# Each state is encoded as the prefix that puts the parser in it: field start, quoted field, unquoted field.
_PARSER_STATES = """array('', '"', 'x')"""
# Match a complete record with its line ending, and the first character of a partial record's open field.
# Possessive quantifiers avoid backtracking and stack overflows on long fields.
_RECORD_PATTERN = r'\G(?:"[^"]*+"|[^",\n][^,\n]*+|,)*+\n'
_OPEN_FIELD_PATTERN = r'(?s)\A(?:"[^"]*+"|[^",][^,]*+,|,)*+(.?)'


def split_blocks_into_records(
    blocks: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Split file blocks (`table_name`, `file_name`, `block_id`, `block_text`) into CSV records.

    Returns `table_name`, `file_name`, 1-based `record_no` and `first_line`, `record_text` without
    its line ending, and an `unclosed` flag for unterminated quoted fields. Headers and empty lines
    count as records. Sizes are checked before records are assembled: a record over `max_record_bytes`,
    including its line ending, raises a `ValueError` with the file name and line number.
    """
    positioned_blocks = blocks.join(
        broadcast_if_small(_get_block_start_positions(blocks)), _BLOCK_KEY
    )
    parts = _split_blocks_into_parts(positioned_blocks)
    # Fast path for the common case: complete records in a block of single-line records need no assembly.
    is_simple = (
        f"whole AND one_line_each AND octet_length(part) <= {max_record_bytes:d}"
    )
    records = parts.where(is_simple).selectExpr(
        *_FILE_KEY, "record_no", "lines + index + 1 AS first_line", "part AS text"
    )
    records = records.selectExpr("*", "false AS unclosed").unionByName(
        _assemble_records(parts.where(f"NOT ({is_simple})"), max_record_bytes)
    )
    line_ending_length = r"CASE WHEN unclosed THEN 0 WHEN endswith(text, '\r\n') THEN 2 WHEN endswith(text, '\n') THEN 1 END"
    record_text = (
        f"left(text, length(text) - coalesce({line_ending_length}, 0)) AS record_text"
    )
    return records.selectExpr(
        *_FILE_KEY, "record_no", "first_line", record_text, "unclosed"
    )


def _newline_count_sql(text: str) -> str:
    return (
        rf"CAST(octet_length({text}) - octet_length(replace({text}, '\n')) AS bigint)"
    )


def _complete_records_sql(text: str) -> str:
    return f"regexp_extract_all({text}, r'{_RECORD_PATTERN}', 0)"


def _remainder_sql(text: str, complete_records: str) -> str:
    return f"substr({text}, length(concat_ws('', {complete_records})) + 1)"


def _end_state_sql(remainder: str) -> str:
    """Return SQL for the parser state at the end of a partial record, as an index into `_PARSER_STATES`."""
    return f"""CASE regexp_extract({remainder}, r'{_OPEN_FIELD_PATTERN}', 1) WHEN '' THEN 0 WHEN '"' THEN 1 ELSE 2 END"""


def _position_struct_sql(state: str, record_count: str, line_count: str) -> str:
    return f"named_struct('state', {state}, 'records', CAST({record_count} AS bigint), 'lines', CAST({line_count} AS bigint))"


def _get_block_start_positions(blocks: DataFrame) -> DataFrame:
    """Return each block's start `state` and the number of `records` and `lines` completed before it."""
    text = "concat(lead, block_text)"
    transition = _position_struct_sql(
        _end_state_sql(_remainder_sql(text, "ended")),
        "size(ended)",
        _newline_count_sql("block_text"),
    )
    transitions = f"zip_with({_PARSER_STATES}, transform({_PARSER_STATES}, lead -> {_complete_records_sql(text)}), (lead, ended) -> {transition})"
    summaries = checkpoint(blocks.selectExpr(*_BLOCK_KEY, f"{transitions} AS moves"))
    min_block_id, max_block_id = summaries.selectExpr(
        "coalesce(min(block_id), 0)", "coalesce(max(block_id), 0)"
    ).first()
    return checkpoint(
        _prefix_scan_positions(summaries, max_block_id - min_block_id).selectExpr(
            *_BLOCK_KEY, "entry.*"
        )
    )


def _prefix_scan_positions(summaries: DataFrame, id_range: int) -> DataFrame:
    """Compute each block's start position (`entry`) by a prefix scan over its file's state transitions (`moves`).

    Adjacent blocks are grouped recursively until only a few groups remain per file. Each group's
    start position then determines the start positions of its members.
    """

    def apply_transitions_sql(members: str, start_position: str) -> str:
        transition = "member.moves[at.state]"
        next_position = _position_struct_sql(
            f"{transition}.state",
            f"at.records + {transition}.records",
            f"at.lines + {transition}.lines",
        )
        return (
            f"aggregate({members}, {start_position}, (at, member) -> {next_position})"
        )

    members = expr("sort_array(collect_list(struct(block_id, moves))) AS members")
    if id_range >> _FANOUT_BITS:
        groups = summaries.groupBy(
            *_FILE_KEY, expr(f"shiftright(block_id, {_FANOUT_BITS}) AS block_id")
        ).agg(members)
        transitions = f"transform({_PARSER_STATES}, (lead, state) -> {apply_transitions_sql('members', _position_struct_sql('state', '0', '0'))}) AS moves"
        groups = groups.join(
            _prefix_scan_positions(
                groups.selectExpr(*_BLOCK_KEY, transitions), id_range >> _FANOUT_BITS
            ),
            _BLOCK_KEY,
        )
    else:
        groups = summaries.groupBy(*_FILE_KEY).agg(
            members, expr(f"{_position_struct_sql('0', '0', '0')} AS entry")
        )
    block_start = apply_transitions_sql("slice(members, 1, index)", "entry")
    return groups.selectExpr(
        *_FILE_KEY,
        f"inline(transform(members, (own, index) -> struct(own.block_id AS block_id, {block_start} AS entry)))",
    )


def _split_blocks_into_parts(positioned_blocks: DataFrame) -> DataFrame:
    """Split each block at record boundaries. The first and last `part` may belong to records that span blocks."""
    state_prefix = f"{_PARSER_STATES}[state]"
    text = f"concat({state_prefix}, block_text)"
    scanned_blocks = positioned_blocks.selectExpr(
        "*", f"{with_optimizer_barrier(_complete_records_sql(text))} AS ended"
    ).selectExpr(
        *_BLOCK_KEY,
        "state",
        "records",
        "lines",
        "size(ended) AS ends",
        f"size(ended) = {_newline_count_sql('block_text')} AS one_line_each",
        f"{with_optimizer_barrier(f'concat(ended, array({_remainder_sql(text, 'ended')}))')} AS parts",
    )
    return (
        scanned_blocks.selectExpr(
            "* EXCEPT (parts)", "posexplode(parts) AS (index, part)"
        )
        .withColumn(
            "part",
            expr(f"IF(index = 0, substr(part, length({state_prefix}) + 1), part)"),
        )
        .where("part <> ''")
        .selectExpr(
            "*",
            "records + index + 1 AS record_no",
            "index > 0 AND index < ends AS whole",
        )
    )


def _assemble_records(parts: DataFrame, max_record_bytes: int) -> DataFrame:
    """Concatenate the parts of each record. Line numbering assumes each part filtered out of a block is one line."""
    embedded_newlines = f"{_newline_count_sql('part')} - 1"
    prior_embedded_newlines = f"sum({embedded_newlines}) OVER (PARTITION BY {', '.join(_BLOCK_KEY)} ORDER BY index) - ({embedded_newlines})"
    numbered_parts = checkpoint(
        parts.selectExpr(
            *_BLOCK_KEY,
            "record_no",
            f"lines + index + 1 + {prior_embedded_newlines} AS line",
            "part",
        )
    )
    parts_by_record = numbered_parts.groupBy(*_FILE_KEY, "record_no")

    record_sizes = parts_by_record.agg(
        *exprs("min(line) AS line", "sum(octet_length(part)) AS size")
    )
    for oversized in (
        record_sizes.where(f"size > {max_record_bytes:d}")
        .orderBy(*_FILE_KEY, "line")
        .take(1)
    ):
        raise ValueError(
            f"{oversized.file_name}, line {oversized.line}: a record of {oversized.size} bytes is too large to hold"
        )

    text = (
        "concat_ws('', sort_array(collect_list(struct(block_id, part))).part) AS text"
    )
    records = parts_by_record.agg(*exprs("min(line) AS first_line", text))
    return records.selectExpr("*", f"{_end_state_sql('text')} = 1 AS unclosed")
