"""Named jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm import (
    byte_bpe,
    compression_rules,
    decontamination,
    html_extraction,
    line_dedup,
    maxent_lm,
    near_dedup,
    quality_classifier,
    substring_dedup,
    token_files,
    whitening,
)
from leadscope.sources.tables import fresh_path, read_table


def rank_path() -> str:
    """Rank file of the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics, compression ratios and verdict of every document."""
    return compression_rules.assess_documents(read_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tokens = byte_bpe.encode_documents(docs, rank_path()).select("doc_id", "tokens")
    return byte_bpe.decode_documents(tokens, rank_path()).select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write every document's tokens to token files under ``output``; each document's place and checksum, read from them."""
    path = output or fresh_path(spark, "token-files")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        token_files.write_token_files(read_table(spark, folder, "documents"), path, file.read())
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items and words found in every document."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without multi-line passages that an earlier document holds."""
    return line_dedup.drop_repeated_chunks(read_table(spark, folder, "documents"))


def repeated_spans_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document and a digest of what is left without repeated 50-word windows."""
    found = substring_dedup.remove_repeated_spans(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), size=2, threshold=80, lower=True)


def fold(of: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``of``."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    labels = read_table(spark, folder, "labels").where(fold(4) != 2).select("doc_id", F.col("quality").alias("label"))
    scored = quality_classifier.score_quality(read_table(spark, folder, "documents"), labels)
    return scored.select(
        "doc_id",
        F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under the language model and under word counts alone."""
    training = F.coalesce(fold(10) != 0, F.lit(True))
    scored = maxent_lm.score_documents(read_table(spark, folder, "documents"), training)
    return scored.select(
        "doc_id", (~training).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    found = html_extraction.extract_pages(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's leading whitened components, one row each, with figures of the fit."""
    vectors = read_table(spark, folder, "embeddings")
    model = whitening.fit_whitening(vectors)
    shares = F.array(*map(F.lit, model.explained)) if model.explained else F.array().cast("array<double>")
    found = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
