"""Byte-level BPE using dynamic programming over prefixes. Produces the same ids as tiktoken.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's bytes yields the same two tokens. Each prefix of a text therefore
has one valid last token: the one that ends there and is compatible with the last token of the
preceding prefix. Appending bytes only adds entries to the table of last tokens, and backtracking
through it gives the encoding of any prefix.
"""

from __future__ import annotations

import base64
import functools
import sys
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from rollbook.llm.tasks import WordCache, as_lists, as_strings, map_column

# Pre-tokenization pattern for the 50,000-token rank files. Merges never cross piece boundaries.
# Letter matching follows the Unicode version of `regex`, which may be ahead of tiktoken's for the newest scripts.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE_RANK = sys.maxsize


def encode_documents(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Replace `text` with its `token_ids`, without special tokens. Other columns are passed through.

    Each row is encoded independently, with no truncation or deduplication. Null or empty text yields
    an empty list. An existing `token_ids` column is overwritten. Empty input returns an empty result.
    """
    broadcast_bpe = docs.sparkSession.sparkContext.broadcast(bpe)

    def encode_batch(texts: pa.Array) -> tuple[pa.Array]:
        encoded = [broadcast_bpe.value.encode(text) for text in as_strings(texts)]
        return (as_lists(np.concatenate(encoded), [len(ids) for ids in encoded]),)

    return map_column(docs, "text", encode_batch, "token_ids array<int>")


def decode_documents(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode each row's `token_ids` into a `decoded` column of bytes. Null ids decode to null.

    The result is binary because a truncated list of ids may end mid-character. An out-of-vocabulary
    id fails the job.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(
        pa.array(bpe.tokens, pa.binary())
    )

    def decode_batch(ids: pa.ListArray) -> tuple[pa.Array, pa.Array]:
        token_bytes = as_lists(
            broadcast_vocab.value.take(ids.flatten()),
            ids.value_lengths().fill_null(0).to_numpy(),
        )
        return ids, pc.if_else(ids.is_valid(), pc.binary_join(token_bytes, b""), None)

    return map_column(
        encoded, "token_ids", decode_batch, "token_ids array<int>, decoded binary"
    )


def apply_edits(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Update `token_ids` to reflect replacing the byte range [`edit_start`, `edit_end`) with `edit_text`.

    Only the words around the edit are re-encoded. Rows with null ids or offsets are left unchanged,
    and a null `edit_text` deletes the range.
    """
    broadcast_bpe = encoded.sparkSession.sparkContext.broadcast(bpe)

    def edit_batch(edits: pa.StructArray) -> tuple[list]:
        rows = zip(*(column.to_pylist() for column in edits.flatten()))
        splice = broadcast_bpe.value.splice
        return (
            [
                ids if None in (ids, *span) else splice(ids, *span, text or "")
                for ids, *span, text in rows
            ],
        )

    edits = encoded.withColumn(
        "token_ids", struct("token_ids", "edit_start", "edit_end", "edit_text")
    )
    return map_column(edits, "token_ids", edit_batch, "token_ids array<int>")


class _MergeState(NamedTuple):
    """One step in a token's merge sequence: the rank of the next merge, and the first and last parts."""

    rank: float
    first: bytes
    last: bytes


class ByteBpe:
    """Byte-level BPE tokenizer in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError("Ranks must count up from 0 and cover every single byte")
        self.ranks = ranks
        self.tokens = sorted(ranks, key=ranks.get)
        self._longest = max(map(len, ranks))
        self._split = regex.compile(SPLIT_PATTERN)
        # The automaton operates on strings, so decode as Latin-1 to map each byte to the same code point.
        self._endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self._endings.make_automaton()
        self._stages = functools.cache(self._merge_stages)
        self._fits = WordCache(self._stay_apart)
        self._pieces = WordCache(self._encode_piece)

    def __reduce__(self) -> tuple:
        return type(self), (self.ranks,)

    @classmethod
    def load(cls, path: str | Path) -> ByteBpe:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(self._pieces.__getitem__, self._split.findall(text))), np.intc
        )

    def splice(
        self, ids: Sequence[int], start: int, end: int, replacement: str
    ) -> list[int]:
        """Return the token ids after replacing the byte range [`start`, `end`) with `replacement`.

        The pre-tokenizer always splits between a visible ASCII character and a space, so ids beyond the
        nearest such boundary on either side are reused. The offsets must not split a character.
        """
        token_bytes = [self.tokens[token] for token in ids]
        data = b"".join(token_bytes)
        offsets = [0, *accumulate(map(len, token_bytes))]
        if not 0 <= start <= end <= len(data):
            raise ValueError(
                f"Bytes {start} to {end} do not lie in a text of {len(data)} bytes"
            )

        def is_boundary(index: int) -> bool:
            return (
                token_bytes[index].startswith(b" ")
                and 0x20 < data[offsets[index] - 1] < 0x7F
            )

        left = next(
            filter(is_boundary, range(bisect_left(offsets, start) - 1, 0, -1)), 0
        )
        right = next(
            filter(is_boundary, range(bisect_right(offsets, end), len(ids))), len(ids)
        )
        edited_text = (
            data[offsets[left] : start].decode()
            + replacement
            + data[end : offsets[right]].decode()
        )
        return [*ids[:left], *self.encode(edited_text).tolist(), *ids[right:]]

    def extend(self, last_tokens: list[int], piece: bytes) -> None:
        """Extend `last_tokens` in place with the valid last token of each prefix of `piece`, shortest first.

        Entries never depend on later bytes, so only the new ones are computed after an append. After
        an edit, truncate the table to the unchanged prefix and extend it again.
        """
        scan_start = max(len(last_tokens) - self._longest, 0)
        for end, (token, length) in self._endings.iter(
            piece.decode("latin-1"), scan_start
        ):
            if (
                end == len(last_tokens)
                and self._fits[last_tokens[-length] if length <= end else None, token]
            ):
                last_tokens.append(token)

    def read_back(self, last_tokens: Sequence[int]) -> list[int]:
        """Backtrack through `last_tokens` and return the encoding of the longest prefix it covers."""
        ids, end = [], len(last_tokens)
        while end:
            ids.append(last_tokens[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def _encode_piece(self, piece: str) -> bytes:
        """Return a piece's packed ids. As in tiktoken, a piece already in the vocabulary skips merging."""
        data, last_tokens = piece.encode(), []
        if data in self.ranks:
            return array("i", [self.ranks[data]]).tobytes()
        self.extend(last_tokens, data)
        return array("i", self.read_back(last_tokens)).tobytes()

    def _merge_stages(self, token: int) -> list[_MergeState]:
        """Return the merge states that build a token from its bytes, or an empty list if it is unreachable."""
        parts = [bytes([byte]) for byte in self.tokens[token]]
        states = []
        while True:
            merges = (
                (self.ranks.get(a + b, _NO_MERGE_RANK), index)
                for index, (a, b) in enumerate(pairwise(parts))
            )
            rank, index = min(merges, default=(_NO_MERGE_RANK, 0))
            states.append(_MergeState(rank, parts[0], parts[-1]))
            if rank == _NO_MERGE_RANK:
                return states if len(parts) == 1 else []
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    def _stay_apart(self, pair: tuple[int | None, int]) -> bool:
        """Return whether a token can be built after the previous one, if any, with no merge across their boundary.

        Both merge sequences are replayed together, lowest rank first, with ties going to the leftmost merge.
        """
        prev_token, token = pair
        if prev_token is None or not self._stages(token):
            return bool(self._stages(token))
        left_states = iter(self._stages(prev_token))
        right_states = iter(self._stages(token))
        left = next(left_states)
        right = next(right_states)
        while True:
            boundary_rank = self.ranks.get(left.last + right.first, _NO_MERGE_RANK)
            if boundary_rank < left.rank and boundary_rank <= right.rank:
                return False
            if left.rank == right.rank == _NO_MERGE_RANK:
                return True
            left, right = (
                (next(left_states), right)
                if left.rank <= right.rank
                else (left, next(right_states))
            )
