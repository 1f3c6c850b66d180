"""Extract candidate secrets from text and compute their features for classification."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc

# Keywords that indicate a credential or a harmless identifier, respectively.
CREDENTIAL_WORDS = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "key",
    "apikey",
    "credential",
    "credentials",
    "auth",
    "authorization",
    "bearer",
)
HARMLESS_WORDS = (
    "commit",
    "revision",
    "version",
    "build",
    "hash",
    "checksum",
    "digest",
    "sha",
    "md",
    "etag",
    "fingerprint",
    "id",
    "uuid",
    "request",
    "trace",
    "order",
    "file",
    "image",
    "cache",
    "public",
    "primary",
    "example",
)
# Path keywords that suggest real configuration or example data, respectively.
SETTINGS_PATH_WORDS = (
    "env",
    "config",
    "settings",
    "secrets",
    "credentials",
    "deploy",
    "production",
)
EXAMPLE_PATH_WORDS = (
    "test",
    "tests",
    "example",
    "examples",
    "sample",
    "docs",
    "readme",
    "fixtures",
)
# Common words in placeholder values. These are always added to the dictionary.
PLACEHOLDER_WORDS = (
    "your",
    "here",
    "change",
    "changeme",
    "replace",
    "insert",
    "example",
    "sample",
    "dummy",
    "placeholder",
    "redacted",
    "hidden",
    "value",
    "string",
    "required",
    "optional",
    "default",
    "none",
    "null",
    "true",
    "false",
)

# The patterns favour recall; the classifier filters out false positives. The capture group is the candidate.
_PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s{0,4}([A-Za-z0-9+/=]{16,}(?:\r?\n[A-Za-z0-9+/=]+)*)",
    "url_password": r"://[^\s:/@]{1,64}:([^\s:/@]{4,128})@",
    "assigned": rf"""(?i:{"|".join(CREDENTIAL_WORDS)})["']?[ \t]{{0,8}}[:=][ \t]{{0,8}}["']?([^\s"',;]{{6,}})""",
    "opaque": r"([A-Za-z0-9+/_-]{20,}={0,2})",
}
_COMPILED = {kind: re.compile(pattern, re.ASCII) for kind, pattern in _PATTERNS.items()}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ASSIGNMENT = re.compile(r"""[:=][ \t]*["']?\Z""")
_VALUE_START = re.compile(r"""["']?\w""")
_NEIGHBOURS = 4

CONTEXT_CHARACTERS = 48


class Candidate(NamedTuple):
    """A potential secret `value` at character offsets [`start`, `end`), with its surrounding context."""

    start: int
    end: int
    kind: str
    before: str
    value: str
    after: str


def may_have_candidates(texts: pa.Array) -> list[bool]:
    """Return whether each text matches any pattern, using a single vectorized pass."""
    return (
        pc.match_substring_regex(texts, "|".join(_PATTERNS.values()))
        .fill_null(False)
        .to_pylist()
    )


def extract_candidates(text: str) -> list[Candidate]:
    """Return pattern matches ordered by offset, skipping any contained in a longer match."""
    spans = [
        (*match.span(1), kind)
        for kind, pattern in _COMPILED.items()
        for match in pattern.finditer(text)
    ]
    candidates: list[Candidate] = []
    for start, end, kind in sorted(spans, key=lambda span: (span[0], -span[1])):
        if not candidates or end > candidates[-1].end:
            before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
            after = text[end : end + CONTEXT_CHARACTERS]
            candidates.append(
                Candidate(start, end, kind, before, text[start:end], after)
            )
    return candidates


class FeatureExtractor:
    """Computes a candidate's features, given a dictionary of lower-case words."""

    def __init__(self, dictionary: Iterable[str]) -> None:
        self._words = ahocorasick.Automaton()
        for word in (*dictionary, *PLACEHOLDER_WORDS, *CREDENTIAL_WORDS):
            self._words.add_word(word, len(word))
        self._words.make_automaton()

    def features(self, before: str, value: str, after: str, path: str) -> list[float]:
        """Return features for length, character transitions, dictionary coverage, path and surrounding context."""
        path_words = set(_name_parts(path))
        words_before = _name_parts(before)[::-1]
        words_after = _name_parts(after)
        return [
            len(value),
            *_transition_features(value),
            self._coverage(value),
            *(
                float(not path_words.isdisjoint(keywords))
                for keywords in (SETTINGS_PATH_WORDS, EXAMPLE_PATH_WORDS)
            ),
            *(
                _keyword_distance(words, keywords)
                for words in (words_before, words_after)
                for keywords in (CREDENTIAL_WORDS, HARMLESS_WORDS)
            ),
            float(bool(_ASSIGNMENT.search(before))),
            float(after.startswith("@")),
            # A trailing "=" is base64 padding, unless a value follows, in which case the candidate is a variable name.
            float(value.endswith("=") and bool(_VALUE_START.match(after))),
        ]

    def _coverage(self, value: str) -> float:
        """Return the fraction of characters covered by dictionary words."""
        lowered = value.lower()
        covered = bytearray(len(lowered))
        for last_index, length in self._words.iter(lowered):
            covered[last_index + 1 - length : last_index + 1] = b"\x01" * length
        return covered.count(1) / max(len(lowered), 1)


def _name_parts(text: str) -> list[str]:
    """Split text, including camelCase and snake_case identifiers, into lower-case words."""
    return [part.lower() for part in _NAME_PART.findall(text)]


def _keyword_distance(neighbours: list[str], keywords: tuple[str, ...]) -> int:
    return next(
        (
            distance
            for distance, word in enumerate(neighbours[:_NEIGHBOURS])
            if word in keywords
        ),
        _NEIGHBOURS,
    )


def _transition_features(value: str) -> list[float]:
    """Return character-class transition rates, repeated and sequential character rates, and Shannon entropy."""
    char_classes = (
        "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-"
        for c in value
    )
    transitions = Counter(pairwise(char_classes))
    deltas = Counter(ord(b) - ord(a) for a, b in pairwise(value))
    counts = [
        *(transitions[first, second] for first in "aA0-" for second in "aA0-"),
        deltas[0],
        deltas[1],
    ]
    entropy = sum(
        count / len(value) * math.log2(len(value) / count)
        for count in Counter(value).values()
    )
    return [*(count / max(len(value) - 1, 1) for count in counts), entropy]
