"""Rule-based quality filters for documents and their source hosts. No Python runs on executors.

Each document is checked against five rules, and failures are aggregated by host. Each host's failure
rate is shrunk towards the corpus mean using a beta prior fitted to all hosts, so a small host is not
blocked based on a few documents. Blocking a host rejects all of its documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollbook.functions.sql import exprs
from rollbook.llm.columns import unwrap, wrap
from rollbook.plans.joins import broadcast_if_small, lookup
from rollbook.plans.lineage import checkpoint

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 8

# `source` is either a URL or a bare hostname.
_HOST = r"nullif(regexp_replace(lower(coalesce(try_parse_url(source, 'HOST'), source)), r'^www\.', ''), '')"
# Rows with the same fingerprint and `doc_id` get the same filter result.
_FINGERPRINT = "xxhash64(coalesce(text, ''), source)"

# Prior strength, in documents, when sampling noise explains all variation between hosts.
_MAX_PRIOR_STRENGTH = 1e6


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document and host quality rules.

    A document is rejected if it has fewer than `least_words` words, if more than `repeated_word_percent`
    of its words are in repeated n-grams or repeat the previous word, or if it exceeds
    `symbols_per_100_words`. Exceeding `duplicate_line_percent` only counts against the host, because
    duplicate lines also occur in high-quality text. A host is blocked if its smoothed pass rate is
    below `host_pass_ratio` times the corpus pass rate.
    """

    least_words: int = 20
    repeated_word_percent: int = 30
    symbols_per_100_words: int = 25
    duplicate_line_percent: int = 30
    host_pass_ratio: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over failure rates, parameterized by mean and strength (a pseudo-count of documents)."""

    mean: float
    strength: float


def evaluate_documents(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Evaluate each row's `text` and `source`, and return its `doc_id`, `host`, metrics and rule results.

    - `n_words`, `word_chars` and `n_symbols` count words, their characters, and `#*$%&|<>`.
    - `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    - `n_repeat_words` counts words covered by 8-grams that occur more than once in the text.
    - `n_echo_words` counts words that repeat the previous word.
    - `base_failed` flags a length or repeated n-gram failure, and `failed` flags any rule failure.
    - `host_failure_rate` and `host_blocked` come from `evaluate_hosts`, and `kept` is the final result.

    Text is never truncated; null or empty text has no words and is rejected. Rows without a source have
    no host, so only the document rules apply. Duplicate rows are counted individually regardless of id.
    Other columns are ignored, and empty input produces empty output.
    """
    return _apply_rules(docs, thresholds).drop("fingerprint")


def drop_rejected(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that `evaluate_documents` marks as `kept`, with all columns unchanged."""
    rejected = checkpoint(
        _apply_rules(docs, thresholds)
        .where("NOT kept")
        .selectExpr("doc_id AS bad_id", "fingerprint AS bad")
    )
    wrapped = wrap(docs, doc_id=col("doc_id"), fingerprint=F.expr(_FINGERPRINT))
    return unwrap(
        wrapped.join(
            broadcast_if_small(rejected),
            F.expr("fingerprint = bad AND doc_id <=> bad_id"),
            "anti",
        )
    )


def evaluate_hosts(
    results: DataFrame, pass_ratio: float = QualityThresholds.host_pass_ratio
) -> DataFrame:
    """Aggregate per-document `failed` flags into one row per `host`.

    Each row has `documents`, `failures`, the posterior mean `host_failure_rate`, and `host_blocked`.
    """
    by_host = results.where("host IS NOT NULL").groupBy("host")
    hosts = checkpoint(
        by_host.agg(*exprs("count(*) AS documents", "count_if(failed) AS failures"))
    )
    prior = fit_prior(hosts)
    rate = (col("failures") + prior.mean * prior.strength) / (
        col("documents") + prior.strength
    )
    return hosts.withColumns(
        {
            "host_failure_rate": rate,
            "host_blocked": 1 - rate < pass_ratio * (1 - prior.mean),
        }
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to the hosts' `failures` and `documents` by the method of moments.

    The overdispersion of host failure rates gives the intraclass correlation between documents
    from the same host, which equals 1 / (strength + 1).
    """
    sum_terms = (
        "documents",
        "failures",
        "pow(documents, 2)",
        "pow(failures, 2) / documents",
    )
    n_hosts, n_docs, n_failures, size_squares, rate_squares = hosts.selectExpr(
        "count(*)", *(f"sum({term})" for term in sum_terms)
    ).first()
    mean = n_failures / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_hosts == n_docs or mean in (0, 1):
        return BetaPrior(mean, _MAX_PRIOR_STRENGTH)
    chi_square = (rate_squares - n_docs * mean**2) / (mean * (1 - mean))
    correlation = (chi_square - (n_hosts - 1)) / (
        n_docs - size_squares / n_docs - (n_hosts - 1)
    )
    return BetaPrior(
        mean, max(1 / max(correlation, 1 / (_MAX_PRIOR_STRENGTH + 1)) - 1, 0.0)
    )


def _apply_rules(docs: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    repeats_ngrams = (
        f"100 * n_repeat_words > {thresholds.repeated_word_percent} * n_words"
    )
    base_failed = f"n_words < {thresholds.least_words} OR {repeats_ngrams}"
    repeats_words = f"100 * n_echo_words > {thresholds.repeated_word_percent} * n_words"
    rejected = f"{base_failed} OR {repeats_words} OR 100 * n_symbols > {thresholds.symbols_per_100_words} * n_words"
    failed = f"{rejected} OR 100 * n_dup_lines > {thresholds.duplicate_line_percent} * n_lines"
    results = checkpoint(_compute_text_metrics(docs)).selectExpr(
        "*", f"{base_failed} AS base_failed", f"{failed} AS failed"
    )
    blocked = "coalesce(host_blocked, false)"
    return lookup(
        results, evaluate_hosts(results, thresholds.host_pass_ratio), "host", "left"
    ).selectExpr(
        *results.columns,
        "host_failure_rate",
        f"{blocked} AS host_blocked",
        f"NOT ({rejected} OR {blocked}) AS kept",
    )


def _compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute metrics over each document's full text using only row-level expressions."""
    df = docs.selectExpr(
        "doc_id",
        f"{_HOST} AS host",
        f"{_FINGERPRINT} AS fingerprint",
        "coalesce(text, '') AS text",
    )
    tokenized = df.selectExpr(
        "* EXCEPT (text)",
        f"regexp_extract_all(text, r'{_WORD}', 0) AS words",
        f"filter(split(text, chr(10)), line -> line RLIKE r'{_WORD}') AS lines",
        f"regexp_count(text, r'{_SYMBOL}') AS n_symbols",
    )
    # Count each repeated n-gram only up to the start of the next to avoid double-counting overlaps.
    covered = f"transform(repeat_starts, (start, i) -> least({_WINDOW_WORDS}, get(repeat_starts, i + 1) - start))"
    metrics = {
        "n_words": "size(words)",
        "word_chars": "char_length(concat_ws('', words))",
        "n_symbols": "n_symbols",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"aggregate({covered}, 0, (total, more) -> total + more)",
        "n_echo_words": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
    }
    return _with_repeat_starts(tokenized).selectExpr(
        "doc_id",
        "host",
        "fingerprint",
        *(f"CAST({expr} AS bigint) AS {name}" for name, expr in metrics.items()),
    )


def _with_repeat_starts(df: DataFrame) -> DataFrame:
    """Add `repeat_starts`, the sorted start positions in `words` of 8-grams that occur more than once.

    N-grams are compared by 64-bit hashes, built by combining adjacent pairs into 2-, 4- and 8-grams.
    Sorting by hash makes duplicates adjacent, and is skipped for texts with no duplicate hashes.
    """
    ngrams = "words"
    for half in (1, 2, 4):
        count = f"greatest(size({ngrams}) - {half}, 0)"
        hashes = f"zip_with(slice({ngrams}, 1, {count}), slice({ngrams}, {half + 1}, {count}), (a, b) -> xxhash64(a, b))"
        ngrams = f"runs_of_{2 * half}"
        df = df.selectExpr("*", f"{hashes} AS {ngrams}")
    by_hash = f"sort_array(transform({ngrams}, (hash, start) -> named_struct('hash', hash, 'start', start)))"
    df = df.selectExpr(
        "*",
        f"IF(size(array_distinct({ngrams})) < size({ngrams}), {by_hash}, array()) AS windows",
    )
    repeated = "filter(windows, (own, i) -> own.hash IN (get(windows, i - 1).hash, get(windows, i + 1).hash))"
    return df.selectExpr("*", f"sort_array({repeated}.start) AS repeat_starts")
