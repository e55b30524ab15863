"""Jobs of (spark, tables folder) that apply the text operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    benchmark_overlap,
    byte_shards,
    language_id,
    licence_scan,
    near_duplicates,
    page_text,
    quality_rules,
    secret_links,
    source_mixture,
    token_counts,
    token_files,
)
from vitrine.session import read_table, run_dir, stored


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its shingle count, its group of near copies and whether it is the one to keep.

    Links documents whose sets of four-word shingles are at least 80 percent alike.
    """
    groups = near_duplicates.near_duplicate_groups(read_table(spark, sf_dir, "documents"), words=4, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def byte_balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal bytes, equal texts next to each other.

    A document takes the bytes of its text and eight more for its length.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64("text").alias("text_hash"),
    )
    rows = stored(rows, "document-sizes")
    placed = byte_shards.shard_by_bytes(rows, F.col("size"), F.col("text_hash"), F.col("doc_id"), shards=24)
    return placed.drop("text_hash").withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold at least 80 percent of a benchmark item, with the item and its share found."""
    return benchmark_overlap.contained_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def linked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the strong matches, and all reported spans."""
    found = secret_links.secret_spans(read_table(spark, sf_dir, "documents"))
    strong = F.filter("spans", lambda s: s["kind"] < len(secret_links.STRONG))
    names = F.transform("spans", lambda s: s["name"])
    counts = [
        (F.size("spans") - F.size(F.array_remove(names, k))).cast("long").alias(f"n_{k}") for k in secret_links.STRONG
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secret_links.span_text(strong), 256).alias("base_sha256"),
        secret_links.span_text(F.col("spans")).alias("spans"),
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_model(folder: str | None = None) -> bytes:
    """Content of the sentencepiece model with byte fallback."""
    with open(tokenizer_file("piece_bpe_32k.model", folder), "rb") as file:
        return file.read()


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    pieces = token_counts.read_pieces(tokenizer_file("byte_bpe_50k.tiktoken"))
    return token_counts.token_counts(read_table(spark, sf_dir, "documents"), pieces)


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token ids in training order; returns where each one lies."""
    return token_files.write_token_files(
        read_table(spark, sf_dir, "documents"), tokenizer_model(), run_dir(spark, "token-files")
    )


def licence_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and covered licence texts of every document."""
    return licence_scan.licence_labels(read_table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for every document."""
    return quality_rules.judged(read_table(spark, sf_dir, "documents"), tokenizer_model()).drop("_id", "_text_hash")


def source_mixture_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every reading of every document in the mixture of sources, with its pass and position."""
    docs = read_table(spark, sf_dir, "documents")
    return source_mixture.mixed(docs).select("doc_id", "source", "epoch", "mix_position")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page with its length in characters."""
    texts = page_text.main_text(spark, read_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name theirs."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    vocabulary = language_id.read_vocabulary(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    languages, chances = language_id.learned_pieces(spark, docs.where(~held_out), vocabulary)
    found = language_id.text_languages(docs, vocabulary, languages, chances)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
