"""Corpus operators with default parameters, each callable on a data directory as `query(spark, data_dir)`.

Queries process the full `documents` table and return digests in place of token ids and pass-through
text. `queries_sql` has reference implementations for those that plain DuckDB SQL can express.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.llm.byte_bpe import ByteBpe, decode_documents, encode_documents
from rollbook.llm.corpus import in_fold, read_documents, read_labels, tokenizer_file
from rollbook.llm.exact_dedup import find_duplicates
from rollbook.llm.jaccard_join import similar_groups
from rollbook.llm.packing import DocumentEncoder, pack_documents
from rollbook.llm.quality_classifier import score_quality, train_quality_model
from rollbook.llm.quality_rules import evaluate_documents
from rollbook.llm.secret_scan import scan_secrets, train_baseline_filter
from rollbook.llm.sharding import write_shards
from rollbook.llm.suffix_tree import score_documents, train_suffix_tree
from rollbook.llm.token_counts import UnigramCounter, count_tokens
from rollbook.plans.lineage import new_scratch_path

SHARDS = 8
SEED = 42
MIN_QUALITY_SCORE = 0.3

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
PACKING_FILE = "word_bpe_49k.json"
PACKING_END_ID = 1


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shards in random order and return each document's location."""
    stored = write_shards(
        read_documents(spark, data_dir), new_scratch_path(spark, "shards"), SHARDS, SEED
    )
    return stored.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and then decode every text with the multilingual byte-level BPE vocabulary."""
    bpe = ByteBpe.load(tokenizer_file(BYTE_BPE_FILE, tokenizer_dir))
    return decode_documents(
        encode_documents(_texts(spark, data_dir), bpe), bpe
    ).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS bigint) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the document-level and host-level quality rules."""
    return evaluate_documents(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier from positive labels, holding out a fifth of the corpus, and score all texts."""
    docs = _texts(spark, data_dir).withColumn("held_out", in_fold(0, 5))
    positives = read_labels(spark, data_dir).where("quality = 1")
    model = train_quality_model(docs.where("NOT held_out"), positives)
    return score_quality(docs, model).withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its exact-duplicate group, ignoring whitespace."""
    return find_duplicates(read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected credential spans and redacted text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    scanned = scan_secrets(docs, train_baseline_filter(docs))
    return scanned.selectExpr(
        "doc_id",
        "n_candidates",
        "bigint(size(secrets)) AS n_secrets",
        "secrets",
        "redacted",
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model, holding out a seventh of the corpus, and return each text's log10 probability."""
    docs = _texts(spark, data_dir).withColumn("held_out", in_fold(2, 7))
    tree = train_suffix_tree(docs.where("NOT held_out"))
    return score_documents(docs, tree).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{tree.train_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return similar_groups(read_documents(spark, data_dir))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document, treating the 32,000-piece vocabulary as a unigram model."""
    counter = UnigramCounter.load(tokenizer_file(PIECES_FILE, tokenizer_dir))
    return count_tokens(
        read_documents(spark, data_dir).select("doc_id", "lang", "source", "text"),
        counter,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's location."""
    packed = pack_documents(
        read_documents(spark, data_dir), packing_encoder(tokenizer_dir)
    )
    return packed.drop("token_ids")


SAVED_QUERIES = (
    host_quality_rules,
    quality_scores,
    suffix_tree_scores,
    exact_duplicates,
    near_duplicate_groups,
    secret_findings,
    unigram_token_counts,
    byte_bpe_round_trip,
    packed_pieces,
    shuffled_shards,
)


def packing_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    return DocumentEncoder.load(
        tokenizer_file(PACKING_FILE, tokenizer_dir), PACKING_END_ID
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
