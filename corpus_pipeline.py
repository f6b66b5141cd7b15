"""Prepares a raw document table for training: keep the good, drop copies, passages and leaks, pack the rest.

Each stage takes the documents that the one before left, stored as Parquet,
and the folder of the other tables (labels, benchmark). The first stage gives
each row a ``row_id``, by which all stages apply their decisions, since a
``doc_id`` can be null or repeated.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm import decontamination, jaccard_join, packing, quality_classifier, substring_dedup
from listing_analytics.session import new_run_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _with_row_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a stored ``row_id``, different for each row and in the order of ``doc_id``, null ones last."""
    target = f"{new_run_dir(spark, 'corpus_rows')}/documents"
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    ordered.withColumn("row_id", F.monotonically_increasing_id()).write.parquet(target)
    return spark.read.parquet(target)


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents with their ``row_id`` as ``doc_id``, for operators that return ids."""
    return docs.withColumn("doc_id", F.col("row_id")).drop("row_id")


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents less those whose ``row_id`` is a ``doc_id`` of ``rows``."""
    return docs.join(rows.select(F.col("doc_id").alias("row_id")), "row_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that the quality classifier keeps, with their ``row_id``."""
    docs = _with_row_ids(spark, docs)
    model = quality_classifier.fit_quality_model(docs, _table(spark, source_dir, "labels"))
    return _without(docs, quality_classifier.score_documents(_by_row(docs), model).filter("not kept"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the least id."""
    return _without(docs, jaccard_join.link_documents(_by_row(docs), words=5, share=80).filter("component_id < doc_id"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents less the passages that earlier ones hold; those left without a word go, others keep their text as it was."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "row_id")]
    out = substring_dedup.remove_repeated_passages(_by_row(docs.withColumn("own_id", F.col("doc_id"))), carry=["own_id", *others])
    cut = F.col("n_removed") > 0
    return (out.filter(~cut | (F.col("kept_text") != ""))
            .withColumns({"row_id": F.col("doc_id"), "doc_id": F.col("own_id"), "text": F.when(cut, F.col("kept_text")).otherwise(F.col("text")),
                          "n_chars": F.when(cut, F.length("kept_text")).otherwise(F.col("n_chars")).cast("long")})
            .select(docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return _without(docs, decontamination.find_leaks(_by_row(docs), _table(spark, source_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where each document's tokens stand in the training sequences."""
    places = packing.pack_documents(_by_row(docs), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    places = places.withColumnRenamed("doc_id", "row_id")
    return places.join(docs.select("row_id", "doc_id"), "row_id").select("doc_id", *places.columns)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder, storing what each returns."""
    target = new_run_dir(spark, "corpus_pipeline")
    docs = _table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
