"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_SYLLABLES = "ta ren lo mi sur ve kan do ül pe".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = (
    "carried",
    "value",
    "key",
    "row",
    "rank",
    "bucket",
    "task",
    "position",
    "shard",
    "Slot",
    "score",
    "kept",
    "host",
    "length",
    "size",
    "word",
    "bits",
    "count",
    "n_tokens",
    "token_ids",
    "text_sha256",
    "text_hash",
    "fingerprint",
    "secrets",
    "redacted",
    "offset",
    "lift",
    "a.b",
    "c `d`",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words, in which phrases repeat only by chance."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "It's  <|endoftext|> I'M 12345\u00a0ΟΔΟΣ e\u0301 \u0301İ 𠮷野家\u2028\x00\x1c\x85 \ufeff🙂 \n\n end ",
    "z" * 30_000,
    generate_text(1, 60_000),
]


def documents(spark: SparkSession, rows: Iterable[str | None | dict]) -> DataFrame:
    """Build a multi-partition DataFrame of documents from texts or partial rows. Default ids are sequential from 0."""
    complete_rows = []
    for doc_id, row in enumerate(rows):
        row = row if isinstance(row, dict) else {"text": row}
        length = None if row["text"] is None else len(row["text"])
        complete_rows.append(
            {"doc_id": doc_id, "lang": "xx", "source": "site", "n_chars": length, **row}
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(complete_rows, _SCHEMA)
    ).repartition(3)


def make_edge_case_rows() -> list[dict]:
    """Return the edge-case texts, three identical rows, two texts with the same id, and rows with null fields."""
    nulls = {"doc_id": None, "lang": None, "source": None, "n_chars": None}
    return [
        *(
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *[{"doc_id": -5, "text": generate_text(2, 40)}] * 3,
        *({"doc_id": 2**62, "text": generate_text(seed, 40 + seed)} for seed in (3, 4)),
        {**nulls, "text": generate_text(5, 40)},
        {**nulls, "text": None},
    ]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def stored(data_dir: str, table: str, key: str, column: str) -> dict:
    """Read a Parquet table without Spark and return a mapping from `key` to `column`."""
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns[key], columns[column]))


def split_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def make_ngrams(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
