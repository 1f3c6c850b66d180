"""Token counting for unigram tokenizers, without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary pieces that end at each character, and a Viterbi
pass tracks only two values per position: the best path's score and its token count.
"""

from __future__ import annotations

import heapq
import math
import re
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from rollbook.llm.tasks import WordCache, as_strings, map_column

# SentencePiece's whitespace marker, and its penalty for unknown characters relative to the lowest piece score.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0


def count_tokens(docs_df: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Replace `text` with its token count, `n_tokens`, excluding special tokens. Other columns pass through.

    Each row is counted independently, without truncation or deduplication. Null or empty text counts
    as 0. An existing `n_tokens` column is overwritten, and empty input produces empty output.
    """
    broadcast_counter = docs_df.sparkSession.sparkContext.broadcast(counter)

    def count_batch(texts: pa.Array) -> tuple[list[int]]:
        return ([broadcast_counter.value.count(text) for text in as_strings(texts)],)

    return map_column(docs_df, "text", count_batch, "n_tokens bigint")


class UnigramCounter:
    """Unigram token counter that uses the vocabulary, scores and normalization of a SentencePiece model.

    Segmentation follows the tokenizer's rules. Ties go to the path with the longer final piece. An
    out-of-vocabulary character may be treated as unknown, which has the lowest priority in ties. Unknown
    characters count as one token per byte with byte fallback, otherwise one per consecutive run. Scores are
    summed in double precision, as in the `tokenizers` library, so a word's count is independent of its position.
    """

    def __init__(self, model: bytes) -> None:
        self._model = model
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        self.scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in normal_ids
        }
        self._has_bytes = any(map(processor.is_byte, piece_ids))
        self._characters = {piece for piece in self.scores if len(piece) == 1}
        self._unknown = (1, min(self.scores.values()) - _UNKNOWN_PENALTY, True)

        self._pieces = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            self._pieces.add_word(piece, (len(piece), score, False))
        self._pieces.make_automaton()

        # If no piece spans a word and the following space, each word can be segmented independently.
        split_on_words = _SPACE in self.scores and not any(
            _SPACE in piece.lstrip(_SPACE) for piece in self.scores
        )
        self._stretch = re.compile(
            f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+" if split_on_words else ".+", re.DOTALL
        )
        self._counts = WordCache(self._viterbi)

    def __reduce__(self) -> tuple:
        return type(self), (self._model,)

    @classmethod
    def load(cls, path: str | Path) -> UnigramCounter:
        return cls(Path(path).read_bytes())

    def count(self, text: str) -> int:
        return sum(
            map(
                self._counts.__getitem__,
                self._stretch.findall(self._processor.normalize(text)),
            )
        )

    def _viterbi(self, text: str) -> int:
        """Return the token count of the highest-scoring segmentation of normalized text."""
        scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        matches = self._pieces.iter(text)
        if not self._characters.issuperset(text):
            unknown_matches = (
                (pos, self._unknown)
                for pos, char in enumerate(text)
                if char not in self._characters
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))
        unknown_ends = set()
        # Matches are ordered by end position, then longest first, so keeping the first best path breaks ties.
        for last_pos, (length, score, is_unknown) in matches:
            end = last_pos + 1
            score += scores[end - length]
            if score > scores[end]:
                scores[end], counts[end] = score, counts[end - length] + 1
                if is_unknown:
                    added_tokens = (
                        len(text[last_pos].encode())
                        if self._has_bytes
                        else last_pos not in unknown_ends
                    )
                    counts[end] = counts[last_pos] + added_tokens
                    unknown_ends.add(end)
        return counts[-1]
