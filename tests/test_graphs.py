"""Graph jobs against plain-Python union-find and power iteration."""

from __future__ import annotations

import collections

import pandas as pd
import pytest

from listing_analytics.operators.graph import bipartite_pagerank, connected_components


def tip_pairs(source):
    t = pd.read_parquet(f"{source}/tip_feed.parquet")
    t = t[t.user_id.notna() & (t.user_id != "")].drop_duplicates(["src_file", "src_line"])
    return t


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/odd"


def test_cotip_rank_settles_in_few_rounds(spark):
    # A chain of businesses, along which scores take long to spread.
    pairs = spark.createDataFrame([(f"u{i}", f"b{i + j}") for i in range(60) for j in (0, 1)], "user string, item string")
    scores = {row.item: row.score for row in bipartite_pagerank(pairs, max_rounds=60).collect()}
    assert sum(scores.values()) == pytest.approx(1)
    for i in range(61):
        near = [j for j in (i - 1, i + 1) if 0 <= j <= 60]
        passed = sum(scores[f"b{j}"] / (1 if j in (0, 60) else 2) for j in near)
        assert scores[f"b{i}"] == pytest.approx(0.15 / 61 + 0.85 * passed, abs=1e-12)


def test_edges_of_a_hub_are_not_gathered_in_one_task(spark):
    # A star around node 0, a path, and a pair.
    edges = [(0, i) for i in range(1, 200)] + [(i, i + 1) for i in range(300, 340)] + [(500, 501)]
    nodes = spark.createDataFrame([(i,) for i in sorted({i for edge in edges for i in edge} | {999})], "id long")
    got = dict(map(tuple, connected_components(nodes, spark.createDataFrame(edges, "src long, dst long"), hubs=20).collect()))
    assert got == {i: 0 if i < 200 else 300 if i <= 340 else 500 if i <= 501 else 999 for (i,) in nodes.collect()}
