"""The few tips of a business that together say most of what all its tips say."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions.text import words
from listing_analytics.plans import loads
from listing_analytics.session import checkpoint_dir

TIP = ["business_id", "src_file", "src_line"]


#: The tips of a business are compared in one task up to this number, and spread over the tasks beyond it.
MOST_TIPS = 100_000
#: Smaller businesses are compared together, about so many tips at a time.
GROUP_TIPS = 20_000
HIGHLIGHT_COLUMNS = "business_id string, rank int, src_file string, src_line long, text string, gain long"


def business_tip_highlights(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Up to ``k`` tips for each business, chosen one after the other.

    A word weighs as much as the business has tips with it, and a tip gains the
    weight of its words that no chosen tip has. The tip that gains most comes
    next, of equal ones the one landed first; one that gains nothing is never chosen.

    Tips are shuffled whole, to their business, and only those of businesses
    with very many tips word by word.
    """
    checkpoint_dir(spark)
    tips = loads.tip_table(spark, source_dir, columns=["business_id", "text"]).filter("business_id is not null")
    lines = loads.tip_table(spark, source_dir, columns=["business_id"]).filter("business_id is not null")
    counts = lines.groupBy("business_id").agg(F.count("*").alias("n")).checkpoint()
    groups = (counts.agg(F.sum("n")).first()[0] or 0) // GROUP_TIPS + 1
    many = counts.filter(F.col("n") > MOST_TIPS).select("business_id")
    said = (tips.join(F.broadcast(many), "business_id", "left_anti")
            .select(*TIP, "text", F.array_distinct(words(F.col("text"))).alias("said"), F.pmod(F.xxhash64("business_id"), F.lit(groups)).alias("group")))
    chosen = said.groupBy("group").applyInArrow(_choose(k), HIGHLIGHT_COLUMNS)
    return chosen if many.isEmpty() else chosen.unionByName(_choose_spread(tips.join(F.broadcast(many), "business_id", "left_semi"), k))


def _choose(k: int):
    """Chooses among the tips of some businesses, all of each."""
    def run(tips: pa.Table) -> pa.Table:
        tips = tips.combine_chunks()
        said = tips["said"].combine_chunks()
        size = pc.fill_null(pc.list_value_length(said), 0).to_numpy(zero_copy_only=False)
        codes = lambda values: values.dictionary_encode().indices.to_numpy().astype(np.int64)
        business, word, tip = codes(tips["business_id"].combine_chunks()), codes(said.flatten()), np.repeat(np.arange(len(size)), size)
        _, word = np.unique(business[tip] * (word.max(initial=0) + 1) + word, return_inverse=True)
        weight, place = np.bincount(word), np.empty(len(size), np.int64)
        place[pc.sort_indices(tips, [("src_file", "ascending"), ("src_line", "ascending")]).to_numpy()] = np.arange(len(size))
        parts = []
        for rank in range(1, k + 1):
            gain = np.bincount(tip, weight[word], len(size)).astype(np.int64)
            order = np.lexsort((place, -gain, business))
            best = order[np.r_[True, np.diff(business[order]) > 0]]
            best = best[gain[best] > 0]
            weight[word[np.isin(tip, best)]] = 0
            rows = tips.select([*TIP, "text"]).take(pa.array(best))
            parts.append(rows.add_column(1, "rank", pa.array(np.full(len(best), rank, np.int32))).append_column("gain", pa.array(gain[best])))
        return pa.concat_tables(parts)
    return run


def _choose_spread(tips: DataFrame, k: int) -> DataFrame:
    """The same choice with all businesses choosing their next tip together.

    Gains and choices are sums and minima, so the tips of a business may lie in any number of tasks.
    """
    said = tips.select(*TIP, F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    weights = said.groupBy("business_id", "word").agg(F.count("*").alias("weight"))
    left = said.join(weights, ["business_id", "word"]).checkpoint()
    chosen = None
    for rank in range(1, k + 1):
        gains = left.groupBy(*TIP).agg(F.sum("weight").alias("gain"))
        best = (gains.groupBy("business_id").agg(F.min(F.struct(-F.col("gain"), "src_file", "src_line")).alias("best"))
                .select("business_id", F.lit(rank).alias("rank"), "best.src_file", "best.src_line", (-F.col("best.col1")).alias("gain"))).checkpoint()
        chosen = best if chosen is None else chosen.unionByName(best)
        if rank < k:
            covered = left.join(best.select(*TIP), TIP).select("business_id", "word")
            left = left.join(covered, ["business_id", "word"], "left_anti").checkpoint()
    return chosen.join(tips, TIP).select("business_id", "rank", "src_file", "src_line", "text", "gain")
