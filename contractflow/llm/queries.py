"""Queries that run each operator with its production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.llm import (
    backoff,
    exact_dedup,
    jaccard,
    packing,
    quality,
    sharding,
    substring_dedup,
    urls,
)
from contractflow.llm.corpus import TEXT_EXPR
from contractflow.llm.tokenization import PieceCodec
from contractflow.sources.tables import read_table

ARRIVAL_BATCHES = 2
SHARDS = 8
QUALITY_THRESHOLD = 0.3

# Selects the 20% of documents held out from quality model training.
HOLDOUT_CONDITION = "crc32(CAST(doc_id AS string)) % 5 = 0"

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# DuckDB SQL equivalent of exact_copies.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the exact duplicate to keep. Newer ids are checked against a snapshot of older ones."""
    return exact_dedup.find_exact_duplicates(
        exact_dedup.split_by_id_range(
            read_table(spark, data_dir, "documents"), ARRIVAL_BATCHES
        )
    )


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and source distribution across shards.

    ``size`` is the text's byte length plus one separator. ``grown_shard`` is null: adding a shard reshards all rows.
    """
    metric_exprs = (
        f"octet_length({TEXT_EXPR}) + 1L AS size",
        f"crc32({TEXT_EXPR}) AS text_crc32",
    )
    manifest_df = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "source", *metric_exprs
    )
    return sharding.assign_shards(manifest_df, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "source",
    )


def piece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document, checking token id parity with SentencePiece and the decode round trip."""
    encoded_col = (
        PieceCodec.load(model_path).encode_and_verify(F.col("text")).alias("encoded")
    )
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", encoded_col)
        .select("doc_id", "encoded.*")
        .selectExpr(
            "doc_id",
            "ids AS token_ids",
            "size(ids) AS n_tokens",
            "parity",
            "round_trip",
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes and spans removed from each document by deduplicating 100-byte substrings."""
    return substring_dedup.find_duplicate_spans(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return backoff.score_leave_one_out(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard.cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's spam ratio."""
    return urls.classify_urls(
        read_table(spark, data_dir, "pages"),
        urls.contains_spam_terms(F.col("html")),
        URL_RULES,
    )


def pack_documents(docs_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Pack documents by token count, plus one separator each. Duplicate texts never share a sequence."""
    token_count = PieceCodec.load(model_path, threads=1).count(F.col("text"))
    return packing.pack(docs_df, token_count + 1, F.expr(f"xxhash64({TEXT_EXPR})"))


def packed_sequences(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Pack all tokens of every document into 2,048-token training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), model_path)


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(f"NOT ({HOLDOUT_CONDITION})")
        .select("doc_id", "quality")
    )
    return quality.train(read_table(spark, data_dir, "documents"), labels_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text alone, and predict its label."""
    score_col = quality_model(spark, data_dir).score().alias("score")
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", F.expr(f"{HOLDOUT_CONDITION} AS held_out"), score_col
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )
