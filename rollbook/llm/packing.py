"""Pack tokenized documents into training sequences using best-fit vector bin packing.

Each sequence has three capacity limits: tokens, documents, and attention cost (the sum of squared
piece lengths). Pieces are placed in descending length order. Among the sequences where a piece fits
within all three limits, it is assigned to the one left with the smallest weighted residual norm.

Token ids are stored in the binary format that trainers read: little-endian uint32.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, expr
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from rollbook.llm.columns import unwrap, wrap
from rollbook.llm.scatter import KeyedRows
from rollbook.llm.tasks import as_bytes, as_lists, map_column
from rollbook.llm.words import Words
from rollbook.plans.skew import get_shuffle_partitions

POOL_PIECES = 8192

_ID = np.dtype("<u4")
_SEPARATOR = b" \x01 "
_WORDS_PER_CALL = 256
_KNOWN_WORDS = pa.schema({"word": pa.string(), "ids": pa.binary()})
_KNOWN_BYTES = 64 * 2**20
# A tokenizer is treated as whitespace-insensitive if encoding this whole or word by word gives the same ids.
_PROBE = " It's  one\ttwo,\nthree\r\n4 5\x0b6\x0c(é) e \u0301. New York  ".encode()
# If these two encode identically, it is also case-insensitive and tokenizes trailing punctuation separately.
_VARIANTS_PROBE = (
    b"The END. Of, McCoy! Qzx?! A; it: So...",
    b"the end . of , mccoy ! qzx ?! a ; it : so ...",
)
_CLOSING_MARKS = ".,!?;:"


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits and the residual weights used to select the best fit.

    `attention_share` is a fraction of the attention cost of a single full-length piece. A piece
    that exceeds this limit on its own is placed in a dedicated sequence.
    """

    tokens: int = 4096
    documents: int = 512
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.25, 0.25)


class DocumentEncoder:
    """Encodes texts with a `tokenizers` model and appends the end-of-document id to each.

    If the tokenizer ignores whitespace, ids are cached per word and only cache misses are tokenized.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._arguments = tokenizer_json, end_id
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array(end_id, _ID).tobytes()
        self._known = _KNOWN_WORDS.empty_table()
        self._drops_white_space = self._whole(_PROBE) == b"".join(
            map(self._whole, _PROBE.split())
        )
        self._folds_variants = len(set(map(self._whole, _VARIANTS_PROBE))) == 1

    def __reduce__(self) -> tuple:
        return type(self), self._arguments

    @classmethod
    def load(cls, path: str | Path, end_id: int) -> DocumentEncoder:
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._drops_white_space:
            return [self._whole(text) + self._end for text in as_bytes(texts)]
        words = Words.of(texts, lower=False)
        joined = pc.binary_join(
            as_lists(self._word_ids(words.distinct).take(words.codes), words.counts),
            b"",
        )
        return [ids + self._end for ids in as_bytes(joined)]

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, normalizing "Word," to "word" and "," if the tokenizer does too."""
        if not self._folds_variants:
            return self._look_up(words)
        stems = pc.ascii_rtrim(words, _CLOSING_MARKS)
        punctuation = pc.ascii_ltrim(words, string.ascii_letters)
        is_alpha = pc.ascii_is_alpha(stems)
        normalized = [
            pc.if_else(is_alpha, pc.ascii_lower(stems), words),
            pc.if_else(is_alpha, punctuation, ""),
        ]
        parts = pa.concat_arrays(normalized).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words via the cache. A full cache evicts its newer, less frequent half."""
        if self._known.nbytes > _KNOWN_BYTES:
            self._known = self._known.slice(0, len(self._known) // 2)
        indices = pc.index_in(self._known["word"], words)
        hits = indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(indices.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        new_ids = pa.array(self._each(as_bytes(new_words)), pa.binary())
        self._known = pa.concat_tables(
            [self._known, pa.table([new_words, new_ids], schema=_KNOWN_WORDS)]
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _each(self, words: Sequence[bytes]) -> Iterator[bytes]:
        """Yield each word's token ids, encoding in separator-delimited batches for a 2x speedup."""
        sep_ids = self._whole(_SEPARATOR)
        for batch in batched(words, _WORDS_PER_CALL):
            ids = self._whole(b"".join(word + _SEPARATOR for word in batch))
            ends = (
                np.flatnonzero(
                    np.isin(np.frombuffer(ids, _ID), np.frombuffer(sep_ids, _ID))
                )
                * _ID.itemsize
            )
            if len(ends) == len(batch):
                yield from (
                    ids[prev + len(sep_ids) : end]
                    for prev, end in pairwise([-len(sep_ids), *ends.tolist()])
                )
            else:
                yield from map(self._whole, batch)

    def _whole(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, _ID).tobytes()


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: Capacity = Capacity(),
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Tokenize and pack all documents, and return one row per piece.

    Each row has `doc_id`, the zero-based `piece` index, `start` and `length` within the document's
    tokens, `token_ids`, their checksum `ids_crc32`, `sequence_id`, and the `offset` in that sequence,
    where pieces are contiguous. Only documents longer than a sequence are split, and no tokens are
    dropped. Null or empty text yields one piece containing just the end id. Rows with null or duplicate
    ids are packed normally, other columns are ignored, and empty input produces empty output.

    Pieces are hash-partitioned into pools of about `pool_pieces`, each packed by one task. Every pool
    follows the corpus's length distribution, so parallelizing wastes about half a sequence per pool.
    Length ties are broken by hash, so the result does not depend on input partitioning.
    """
    keyed = KeyedRows.of(docs.select("doc_id", "text"))
    max_pieces = keyed.count + keyed.text_bytes // capacity.tokens
    n_pools = max(math.ceil(max_pieces / pool_pieces), 1)
    return _pack_pools(
        _split_into_pieces(
            keyed.rows.select("carried.*", "key"), encoder, capacity.tokens
        ),
        capacity,
        n_pools,
    )


def _split_into_pieces(
    docs: DataFrame, encoder: DocumentEncoder, longest: int
) -> DataFrame:
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)
    encoded = map_column(
        docs, "text", lambda texts: [encoder_bc.value.encode(texts)], "ids binary"
    )
    n_tokens = f"(octet_length(ids) DIV {_ID.itemsize})"
    starts = encoded.selectExpr(
        "*", f"posexplode(sequence(0L, {n_tokens} - 1, {longest:d}L)) AS (piece, start)"
    )
    pieces = starts.selectExpr(
        "xxhash64(key, piece) AS key",
        "doc_id",
        "piece",
        "start",
        f"least({n_tokens} - start, {longest}) AS length",
        f"substring(ids, CAST(start * {_ID.itemsize} + 1 AS int), {longest * _ID.itemsize}) AS token_ids",
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def _pack_pools(pieces: DataFrame, capacity: Capacity, n_pools: int) -> DataFrame:
    pool_id = expr(f"CAST(pmod(key, {n_pools}) AS int)")
    wrapped = wrap(
        pieces, without="key", length=col("length"), key=col("key"), pool=pool_id
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        lengths = pool["length"].to_numpy()
        sequences, offsets = best_fit(
            lengths, np.lexsort((pool["key"].to_numpy(), -lengths)), capacity
        )
        sequence_ids = sequences * n_pools + pool["pool"].to_numpy()
        return pa.table(
            {"carried": pool["carried"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = StructType(
        [
            wrapped.schema["carried"],
            *StructType.fromDDL("sequence_id bigint, offset bigint"),
        ]
    )
    partitioned = wrapped.repartitionById(
        min(n_pools, get_shuffle_partitions(pieces.sparkSession)), "pool"
    )
    return unwrap(
        partitioned.groupBy("pool").applyInArrow(pack_pool, schema),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, its `token_ids`, and its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, token_ids))) AS pieces"
    )
    concatenated_ids = (
        "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more))"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            f"{concatenated_ids} AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def best_fit(
    lengths: np.ndarray, order: np.ndarray, capacity: Capacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each piece's zero-based sequence index and token offset."""
    limits = np.array(
        [
            capacity.tokens,
            capacity.documents,
            int(capacity.attention_share * capacity.tokens**2),
        ]
    )
    weights = np.array(capacity.weights) / limits.astype(float) ** 2
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)

    n_open = 0
    for piece in order:
        remaining = residuals[:, :n_open] - demands[piece, :, None]
        feasible = np.flatnonzero(remaining.min(axis=0) >= 0)
        best = (
            feasible[np.argmin(weights @ remaining[:, feasible].astype(float) ** 2)]
            if len(feasible)
            else n_open
        )
        n_open = max(n_open, best + 1)
        sequences[piece], offsets[piece] = best, capacity.tokens - residuals[0, best]
        residuals[:, best] -= demands[piece]
    return sequences, offsets
