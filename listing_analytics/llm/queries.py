"""The corpus operators over the tables of one folder, with digests of their outputs.

Each function takes the session and the folder that holds ``documents`` and
the other tables, applies one operator to the whole table and returns columns
that are small enough to compare between runs: ids, counts and checksums in
place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm import (
    decontamination, jaccard_join, language_id, lexical_search, packing, quality_classifier, quality_rules, sharding, substring_dedup,
    suffix_dedup, window_packing,
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words left of each document once passages of earlier documents are gone."""
    out = substring_dedup.remove_repeated_passages(_table(spark, source_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_strings_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes left of each document once strings that occur twice are gone."""
    out = suffix_dedup.remove_repeated_strings(_table(spark, source_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept_bytes", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of each document in a reproducible shuffle into 40 shards."""
    docs = _table(spark, source_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    out = sharding.shuffle_into_shards(docs, ["doc_id", "text_crc32", "size"], shards=40)
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of each document's tokens in training sequences of 1024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, source_dir, "documents"), tokenizer)


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of the labelled ones; the others are held out."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit_language_model(docs.filter(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_rules.judge_documents(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 % common four-word shingles."""
    return jaccard_join.link_documents(_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, verbatim or with other values."""
    return decontamination.find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is good, and whether it is kept."""
    docs = _table(spark, source_dir, "documents")
    return quality_classifier.score_documents(docs, quality_classifier.fit_quality_model(docs, _table(spark, source_dir, "labels")))


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def packed_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of each document's tokens in training windows of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return window_packing.pack_into_windows(_table(spark, source_dir, "documents"), tokenizer)
