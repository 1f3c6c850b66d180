"""Exact deduplication with a Bloom filter pre-pass. No Python runs on executors.

The first pass builds a filter of potentially duplicated text hashes. The second shuffles and
compares only the rows that match the filter; all others skip the shuffle.

Texts of any length are duplicates if they are identical after removing ASCII whitespace, so null, empty
and blank texts are all equal. The row with the most characters is kept, with ties broken by smallest
id, nulls last. Exactly one row is kept even if rows are identical or tie on all these criteria.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from rollbook.functions.sql import with_optimizer_barrier, exprs
from rollbook.llm.columns import unwrap, wrap
from rollbook.plans.joins import lookup
from rollbook.plans.lineage import checkpoint
from rollbook.plans.ordering import top_n_rows_per_group

# A 16 MB filter has a false positive rate of about 1% with 10 million duplicated texts.
FILTER_WORDS = 2**21

_WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_NORMALISED = functools.reduce(
    lambda expr, code: f"replace({expr}, chr({code}))",
    _WHITE_SPACE,
    "coalesce(text, '')",
)
_DIGEST = with_optimizer_barrier(f"sha2({_NORMALISED}, 256)")
_LENGTH = "coalesce(char_length(text), 0)"

# Blocked Bloom filter: each digest sets three bits in one 64-bit word, so a membership test is a single lookup.
_WORD = "shiftrightunsigned(xxhash64(text_sha256), 24)"
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(xxhash64(text_sha256), {shift}) & 63))"
    for shift in (0, 6, 12)
)


def find_duplicates(docs: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Return each row's deduplication result: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    `keep_id` is the id of the row kept for that text, and `text_sha256` is the digest of the text
    with whitespace removed. Other columns are ignored. Empty input returns an empty result.
    """
    row_id = "monotonically_increasing_id() AS row"
    digests = checkpoint(
        docs.selectExpr(
            "doc_id", f"{_LENGTH} AS length", f"{_DIGEST} AS text_sha256"
        ).selectExpr("*", row_id)
    )
    unique, candidates = _split_by_filter(digests, filter_words)

    sort_key = "struct(-length, doc_id IS NULL, doc_id, row)"
    groups = candidates.groupBy("text_sha256").agg(
        *exprs(f"min({sort_key}) AS best", "count(*) AS group_size")
    )
    candidate_results = lookup(candidates, groups, "text_sha256").selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "row = best.row AS kept",
        "text_sha256",
    )
    unique_results = unique.selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    )
    return unique_results.unionByName(candidate_results)


def drop_duplicates(docs: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Return the deduplicated rows with all columns unchanged. Empty input returns an empty result.

    Each task shuffles only its top-ranked row per text, so heavily duplicated texts are cheap to process.
    """
    rows = wrap(
        docs, doc_id=col("doc_id"), length=F.expr(_LENGTH), text_sha256=F.expr(_DIGEST)
    )
    unique, candidates = _split_by_filter(rows, filter_words)
    deduplicated = top_n_rows_per_group(
        candidates,
        "text_sha256",
        ["-length", "doc_id IS NULL", "doc_id", "carried.text"],
        1,
    )
    return unwrap(unique.select("carried").union(deduplicated.select("carried")))


def _build_duplicate_filter(rows: DataFrame, filter_words: int) -> DataFrame:
    """Return the non-zero words of a Bloom filter that matches every duplicated `text_sha256`.

    All digests are first inserted into a sparse filter wide enough to make collisions rare. If a word's
    bit count is less than the sum over its inputs, some bit was set twice. Those words are OR-ed into
    at most `filter_words` words, which bounds the broadcast size. An undersized filter produces more
    false positives, but never a false negative.
    """
    by_word = rows.selectExpr(f"{_WORD} AS word", f"{_BITS} AS own").groupBy("word")
    sparse_filter = by_word.agg(
        *exprs("bit_or(own) AS bits", "sum(bit_count(own)) AS settings")
    )
    collisions = sparse_filter.where("settings > bit_count(bits)")
    return checkpoint(
        collisions.groupBy(F.expr(f"word % {filter_words:d} AS word")).agg(
            F.expr("bit_or(bits) AS bits")
        )
    )


def _split_by_filter(rows: DataFrame, filter_words: int) -> tuple[DataFrame, DataFrame]:
    """Split rows into definitely unique rows and duplicate candidates, without shuffling them."""
    bloom_filter = broadcast(_build_duplicate_filter(rows, filter_words))
    joined = rows.selectExpr("*", f"{_WORD} % {filter_words:d} AS word").join(
        bloom_filter, "word", "left"
    )
    in_filter = f"({_BITS}) & ~coalesce(bits, 0) = 0"
    return joined.where(f"NOT ({in_filter})").select(*rows.columns), joined.where(
        in_filter
    ).select(*rows.columns)
