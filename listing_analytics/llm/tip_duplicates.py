"""Groups of tips with nearly the same text, by similarity joins of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions.text import text_key
from listing_analytics.llm.jaccard_join import link_documents, shingle_sets
from listing_analytics.llm.short_text_join import link_short_texts
from listing_analytics.llm.text_hash import Spans, Texts, lists, long_array, slices
from listing_analytics.operators.graph import connected_components
from listing_analytics.plans import loads
from listing_analytics.session import checkpoint_dir

#: Texts with more different shingles than this are joined as documents.
SHORT = 64
SET_COLUMNS = "src_file string, src_line long, node long, n_shingles long, shingles array<long>, text string"


def _with_sets(words: int, share: int):
    """Tips with the hash ``node`` of their shingle set, the set if it is short, and the text if a long one may be similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, first = shingle_sets(Texts(batch.column("text")), words)
            size = np.diff(first)
            node = Spans(shingles).hash(first[:-1], first[1:])
            short = size <= SHORT
            given = lists(long_array(shingles[np.repeat(short, size)]), np.r_[0, np.cumsum(size * short)])
            text = pc.if_else(pa.array(100 * size >= share * SHORT), batch.column("text"), None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("src_file"), batch.column("src_line"), long_array(node), pa.array(size), given, text],
                ["src_file", "src_line", "node", "n_shingles", "shingles", "text"])
    return run


def near_duplicate_tips(spark: SparkSession, source_dir: str, share: int = 60, shingle: int = 3) -> DataFrame:
    """Group tips whose texts are nearly the same.

    Texts are case-folded with white space collapsed and cut into word
    shingles. Two texts are linked if they have at least ``share`` percent of
    their different shingles in common; all such links are found, and groups
    are what links connect. Equal texts are always grouped. Returns tips in
    groups of two or more with the group's id (its least tip key) and size.
    """
    tips = loads.tip_table(spark, source_dir, columns=["text"]).filter(F.col("text").isNotNull())
    keyed = tips.select("src_file", "src_line", text_key(F.col("text")).alias("text"))
    checkpoint_dir(spark)
    # Dealt out first, as storing a table computes all steps since the last shuffle twice.
    made = keyed.mapInArrow(_with_sets(shingle, share), SET_COLUMNS).repartition("src_file", "src_line").checkpoint()
    sets = made.filter(F.col("n_shingles").between(1, SHORT)).select("node", "shingles").dropDuplicates(["node"]).checkpoint()
    links = link_short_texts(sets, share)
    if not made.filter(F.col("n_shingles") > SHORT).isEmpty():
        texts = made.filter("text IS NOT NULL").select(F.col("node").alias("doc_id"), "text").dropDuplicates(["doc_id"]).checkpoint()
        documents = link_documents(texts, words=shingle, share=share)
        links = links.unionByName(documents.select(F.col("doc_id").alias("src"), F.col("component_id").alias("dst")))
    links = links.checkpoint()
    groups = connected_components(links.select(F.col("src").alias("id")).union(links.select("dst")), links)
    tip_labels = (made.select("src_file", "src_line", "node").join(groups.withColumnRenamed("id", "node"), "node", "left")
                  .select("src_file", "src_line", F.coalesce("label", "node").alias("label")))
    tip = F.concat_ws("#", "src_file", F.col("src_line").cast("string"))
    sizes = tip_labels.groupBy("label").agg(F.count("*").alias("group_size"), F.min(tip).alias("group_id"))
    return tip_labels.join(sizes.filter("group_size >= 2"), "label").select("src_file", "src_line", "group_id", "group_size")
