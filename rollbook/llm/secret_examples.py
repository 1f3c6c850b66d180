"""Synthetic training data for bootstrapping a secret filter before real findings have been labelled.

All values are generated from a seed: random strings in credential formats, and common false
positives. They are embedded in words from the corpus so that the classifier sees its vocabulary.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.secret_candidates import (
    CREDENTIAL_WORDS,
    EXAMPLE_PATH_WORDS,
    HARMLESS_WORDS,
    PLACEHOLDER_WORDS,
    SETTINGS_PATH_WORDS,
    extract_candidates,
)

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"

# The documented prefix, alphabet and length of common access token formats.
_ISSUED_FORMATS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ASIA", string.ascii_uppercase, 16),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("xoxb-", _ALPHANUMERIC, 40),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("AIza", _ALPHANUMERIC + "-_", 35),
    ("eyJ", _ALPHANUMERIC + "-_", 90),
)
# Assignment syntaxes, as (separator between name and value, suffix after the value).
_ASSIGNMENTS = (
    ("=", ""),
    (" = ", ""),
    (": ", ""),
    (' = "', '"'),
    ("='", "'"),
    ('": "', '",'),
)


def synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], count: int = 8000, seed: int = 0
) -> DataFrame:
    """Return `count` findings with `before`, `value`, `after`, `path` and `is_secret`, nearly half of them secrets."""
    generator = _ExampleGenerator(
        random.Random(seed), [*dictionary, *PLACEHOLDER_WORDS]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(islice(generator.findings(), count)))
    )


class _ExampleGenerator:
    def __init__(self, rng: random.Random, words: Sequence[str]) -> None:
        self._draws = rng
        self._words = words

    def findings(self) -> Iterator[dict]:
        """Yield labelled candidates from synthetic passages, using the same extraction as for real documents.

        A long variable name is a separate candidate, and is labelled negative even if its value is a secret.
        """
        while True:
            is_secret = self._draws.random() < 0.5
            prefix, value, suffix = self._secret() if is_secret else self._look_alike()
            before = f"{self._prose()} {prefix}".lstrip()
            text = f"{before}{value}{suffix} {self._prose()}".rstrip()
            path = self._path(is_secret)
            for candidate in extract_candidates(
                text.upper() if self._draws.random() < 0.08 else text
            ):
                overlaps_value = candidate.start < len(before) + len(
                    value
                ) and candidate.end > len(before)
                context = {
                    "before": candidate.before,
                    "value": candidate.value,
                    "after": candidate.after,
                }
                yield {
                    **context,
                    "path": path,
                    "is_secret": is_secret and overlaps_value,
                }

    def _secret(self) -> tuple[str, str, str]:
        prefix, alphabet, length = self._one(*_ISSUED_FORMATS)
        access_token = prefix + self._string(alphabet, length, length)
        password = self._one(
            self._string(
                self._one(_HEX, _ALPHANUMERIC, _ALPHANUMERIC + "!#$%&*"), 8, 24
            ),
            self._word().title()
            + self._string(string.digits, 2, 4)
            + self._one("", "!", "#"),
        )
        key_lines = "\n".join(
            self._string(_BASE64, 64, 64) for _ in range(self._draws.randint(1, 6))
        )
        return self._one(
            ("", access_token, ""),
            ("", access_token, ""),
            self._assigned(CREDENTIAL_WORDS, self._one(access_token, self._uuid())),
            self._assigned(CREDENTIAL_WORDS, self._opaque()),
            self._assigned(CREDENTIAL_WORDS, password),
            (
                f"{self._one(*CREDENTIAL_WORDS)} {self._one('', 'is ')}",
                self._opaque(),
                "",
            ),
            (f"https://{self._word()}:", password, f"@{self._word()}.example"),
            (
                f"-----BEGIN {self._one('', 'RSA ', 'EC ', 'OPENSSH ')}PRIVATE KEY-----\n",
                key_lines,
                "\n-----END",
            ),
        )

    def _look_alike(self) -> tuple[str, str, str]:
        words = [
            self._one(self._word(), self._word(), self._unknown_word())
            for _ in range(self._draws.randint(3, 6))
        ]
        name = self._one("", "", "_", "-", "/").join(
            self._one(words, words, [word.title() for word in words])
        )
        placeholder_name = self._one("_", "-", "").join(
            [self._one(*PLACEHOLDER_WORDS), self._one(*CREDENTIAL_WORDS)]
        )
        placeholder = self._one(
            self._one(
                "<{}>", "[{}]", "${{{}}}", "{}", "settings.{}", "get_{}()"
            ).format(self._one(placeholder_name, placeholder_name.upper())),
            self._one("x", "X", "*", "0") * self._draws.randint(8, 40),
            self._one(string.digits * 2, string.ascii_lowercase)[
                : self._draws.randint(8, 20)
            ],
            self._word() + self._one("", "."),
        )
        digest = self._one(
            self._uuid(),
            *(self._string(_HEX, length, length) for length in (32, 40, 64)),
        )
        return self._one(
            ("", self._one(name, name.upper()), ""),
            (
                "",
                self._one(words[0], words[0].title())
                + "".join(word.title() for word in words[1:]),
                "",
            ),
            (
                f"https://{self._word()}.",
                f"example/{name}/{self._string(string.digits, 1, 8)}",
                "",
            ),
            (
                "",
                self._one(
                    digest,
                    self._string(string.digits, 20, 30),
                    self._one("-", "_") * len(digest),
                ),
                "",
            ),
            (f"{self._one(*HARMLESS_WORDS)} ", self._one(digest, self._opaque()), ""),
            self._assigned(HARMLESS_WORDS, self._one(digest, self._opaque())),
            self._assigned(
                [self._unknown_word()],
                self._one(self._word(), self._string(string.digits, 1, 5)),
            ),
            self._assigned(CREDENTIAL_WORDS, placeholder),
            self._assigned(CREDENTIAL_WORDS, self._one(placeholder, name)),
        )

    def _assigned(self, keywords: Sequence[str], value: str) -> tuple[str, str, str]:
        separator, suffix = self._one(*_ASSIGNMENTS)
        numbered_word = self._unknown_word() + self._string(string.digits, 1, 2)
        qualifiers = (
            self._word(),
            self._unknown_word(),
            numbered_word,
            self._one(*keywords),
        )
        first, *rest = parts = [
            *self._draws.sample(qualifiers, self._one(0, 0, 1, 2, 3, 4)),
            self._one(*keywords),
        ]
        name = self._one(
            "_".join(parts),
            "_".join(parts).upper(),
            first + "".join(map(str.title, rest)),
        )
        return name + separator, value, suffix

    def _path(self, is_secret: bool) -> str:
        likely_folders = SETTINGS_PATH_WORDS if is_secret else EXAMPLE_PATH_WORDS
        folders = self._one(
            self._words,
            self._words,
            likely_folders,
            SETTINGS_PATH_WORDS + EXAMPLE_PATH_WORDS,
        )
        return f"{self._draws.choice(folders)}/{self._word()}"

    def _opaque(self) -> str:
        return self._string(self._one(_HEX, _HEX, _ALPHANUMERIC, _BASE64), 20, 64)

    def _uuid(self) -> str:
        return str(uuid.UUID(int=self._draws.getrandbits(128), version=4))

    def _prose(self) -> str:
        return " ".join(self._word() for _ in range(self._draws.randint(0, 6)))

    def _word(self) -> str:
        return self._draws.choice(self._words)

    def _unknown_word(self) -> str:
        """Return a reversed word to simulate the out-of-vocabulary words found in identifiers."""
        return self._word()[::-1]

    def _string(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._draws.choices(alphabet, k=self._draws.randint(min_length, max_length))
        )

    def _one[Option](self, *options: Option) -> Option:
        return self._draws.choice(options)
