"""Word, sample and percentile jobs against brute-force Python over the same tables."""

from __future__ import annotations

import collections
import math
import sys

import pandas as pd
import pytest
import regex
from listing_analytics.plans import business, tips

WORD = regex.compile(r"[\p{L}\p{Nd}]+")


def py_words(text):
    return [] if text is None else WORD.findall(text.casefold())


def tip_frame(source):
    t = pd.read_parquet(f"{source}/tip_feed.parquet")
    t = t[t.user_id.notna() & (t.user_id != "")]
    return t.drop_duplicates(["src_file", "src_line"]).reset_index(drop=True)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


def test_word_counts(spark, source):
    occ, tip_n = collections.Counter(), collections.Counter()
    for text in tip_frame(source).text:
        ws = py_words(text)
        occ.update(ws)
        tip_n.update(set(ws))
    got = {r.word: (r.occurrences, r.tips) for r in tips.tip_word_counts(spark, source).collect()}
    assert got == {w: (occ[w], tip_n[w]) for w in occ}


def test_top_words(spark, source):
    occ = collections.Counter(w for text in tip_frame(source).text for w in py_words(text))
    got = tips.approx_top_words(spark, source).collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    twentieth = sorted(occ.values(), reverse=True)[19]
    for r in got:
        assert abs(r.occurrences_estimate - occ[r.word]) <= 0.01 * occ[r.word]
    must = {w for w, n in occ.items() if n > 1.02 * twentieth}
    assert must <= {r.word for r in got}


def test_keyword_mentions(spark, source):
    t = tip_frame(source)
    t = t[t.business_id.notna()]
    want = {}
    for bid, text in zip(t.business_id, t.text):
        n, m = want.get(bid, (0, 0))
        want[bid] = (n + 1, m + ("bad" in py_words(text)))
    got = {r.business_id: (r.tips, r.mentions, r.share) for r in
           tips.keyword_mentions_per_business(spark, source).collect()}
    assert {k: v[:2] for k, v in got.items()} == want
    assert all(math.isclose(s, m / n) for n, m, s in got.values())


def test_multi_keyword(spark, source):
    words = {"bad", "rude", "dirty", "slow"}
    want = {}
    for f, line, bid, text in tip_frame(source)[["src_file", "src_line", "business_id", "text"]].itertuples(index=False):
        hit = sorted(words & set(py_words(text)))
        if hit:
            want[(f, line)] = (bid, hit)
    got = {(r.src_file, r.src_line): (r.business_id, list(r.matched)) for r in
           tips.multi_keyword_tip_search(spark, source).collect()}
    assert got == want


def test_duplicate_texts(spark, source):
    groups = collections.defaultdict(list)
    for user, bid, text in tip_frame(source)[["user_id", "business_id", "text"]].itertuples(index=False):
        if text is None:
            continue
        key = " ".join(text.casefold().split())
        if key:
            groups[key].append((user, bid))
    want = {k: (len(v), len({b for _, b in v if b is not None}), len({u for u, _ in v}))
            for k, v in groups.items() if len(v) >= 2}
    got = {r.text_key: (r.tips, r.businesses, r.users) for r in tips.duplicate_tip_texts(spark, source).collect()}
    assert got == want


def test_name_search(spark, source):
    b = pd.read_parquet(f"{source}/business_feed.parquet")
    b = b[b.business_id.notna() & (b.business_id != "")].sort_values(["src_file", "src_line"])
    b = b.drop_duplicates("business_id", keep="last")
    want = {(i, n) for i, n in zip(b.business_id, b.name)
            if n is not None and {"golden", "kettle"} <= set(py_words(n))}
    got = {(r.business_id, r.name) for r in business.business_name_search(spark, source, "Golden  KETTLE!").collect()}
    assert got == want and got


def test_sample_per_business(spark, source):
    t = tip_frame(source)
    sizes = t[t.business_id.notna()].groupby("business_id").size()
    got = tips.sample_tips_per_business(spark, source, k=5).toPandas()
    assert not got.duplicated(["src_file", "src_line"]).any()
    counts = got.groupby("business_id").size()
    assert counts.to_dict() == {b: min(5, n) for b, n in sizes.items()}
    keys = set(zip(t.src_file, t.src_line, t.business_id))
    assert set(zip(got.src_file, got.src_line, got.business_id)) <= keys


def test_star_percentiles(spark, source):
    b = pd.read_parquet(f"{source}/business_feed.parquet")
    b = b[b.business_id.notna() & (b.business_id != "")].sort_values(["src_file", "src_line"])
    b = b.drop_duplicates("business_id", keep="last")
    b = b[b.city.notna()]
    b["city_key"] = b.city.str.strip().str.lower()
    b["stars"] = b.stars.fillna(0.0)
    got = business.approx_star_percentiles_by_city(spark, source).collect()
    groups = {k: sorted(g.stars) for k, g in b.groupby("city_key")}
    assert {r.city_key for r in got} == set(groups)
    for r in got:
        values = groups[r.city_key]
        n = len(values)
        assert r.businesses == n
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(q - target) for q in positions) <= 0.01 * n + 1e-9


def test_tips_of_a_business_lie_together_unless_very_many(spark, source, monkeypatch):
    texts = tip_frame(source)
    texts = texts[texts.business_id.notna() & texts.text.notna()]
    want = collections.Counter((b, w) for b, text in zip(texts.business_id, texts.text) for w in set(py_words(text)))
    monkeypatch.setattr(tips, "MOST_TIPS", 20)
    few, many = (tips.business_words(part) for part in tips.tips_by_business(spark, source))
    # The shuffle by business is the only one of all the texts.
    assert few._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    few, many = ({(r.business_id, r.word): r.tips for r in part.collect()} for part in (few, many))
    assert few | many == want and many and not {b for b, _ in few} & {b for b, _ in many}
