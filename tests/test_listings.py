"""Duplicate listings, recommendations, highlights and forecasts against brute force."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from listing_analytics.plans import forecast, highlights, loads, recommend
from listing_analytics.sources import feeds


def test_recommendations_beat_popularity(spark, mid_dir, tmp_path):
    rows = recommend.recommend_businesses(spark, mid_dir, out_dir=str(tmp_path)).collect()
    firsts = defaultdict(dict)
    for tip in loads.tips(feeds.guide_tips(spark, mid_dir)).filter("business_id is not null").collect():
        at = (tip.src_file, tip.src_line)
        firsts[tip.user_id][tip.business_id] = min(at, firsts[tip.user_id].get(tip.business_id, at))
    held_out = {user: max(own, key=own.get) for user, own in firsts.items() if len(own) >= 3}
    known = {user: own.keys() - {held_out.get(user)} for user, own in firsts.items()}
    got = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.rank):
        got[row.user_id].append(row.business_id)
    assert got.keys() == firsts.keys()
    assert all(len(set(ids)) == len(ids) == 10 and not known[user] & set(ids) for user, ids in got.items())
    popular = sorted(Counter(b for own in known.values() for b in own).items(), key=lambda pair: (-pair[1], pair[0]))
    plain = sum(business in [b for b, _ in popular if b not in known[user]][:10] for user, business in held_out.items())
    hits = sum(business in got[user] for user, business in held_out.items())
    assert tuple(spark.read.parquet(str(tmp_path / "metrics")).first()) == (len(held_out), hits, plain)
    assert hits >= 1.2 * plain


def test_highlights_do_not_depend_on_how_tips_are_spread(spark, data_root, monkeypatch):
    source = f"{data_root}/odd"
    together = sorted(map(tuple, highlights.business_tip_highlights(spark, source).collect()))
    monkeypatch.setattr(highlights, "GROUP_TIPS", 50)
    monkeypatch.setattr(highlights, "MOST_TIPS", 3)
    assert sorted(map(tuple, highlights.business_tip_highlights(spark, source).collect())) == together


def test_forecast_beats_repeating_the_year_before(spark, mid_dir, tmp_path):
    rows = forecast.forecast_city_tips(spark, mid_dir, out_dir=str(tmp_path)).collect()
    city = {b.business_id: b.city.strip().lower() for b in loads.business_table(spark, mid_dir, ["city"]).collect() if b.city is not None}
    real = Counter()
    for tip in loads.tip_table(spark, mid_dir, columns=["business_id", "date"]).collect():
        if tip.business_id in city and re.fullmatch(r"\d{4}-\d\d-\d\d", tip.date or ""):
            real[city[tip.business_id], tip.date[:7]] += 1
    cities = {name for name, month in real if month < "2016-07"}
    assert {(row.city_key, str(row.month)) for row in rows} == {(name, f"2016-{month:02d}-01") for name in cities for month in range(7, 13)}
    error = sum(abs(row.forecast - real[row.city_key, str(row.month)[:7]]) for row in rows)
    repeated = sum(abs(real[row.city_key, f"2015{str(row.month)[4:7]}"] - real[row.city_key, str(row.month)[:7]]) for row in rows)
    metrics = spark.read.parquet(str(tmp_path / "metrics")).first()
    assert (metrics.error, metrics.error_of_repeating) == (pytest.approx(error), repeated)
    assert error <= 0.9 * repeated and min(row.forecast for row in rows) >= 0


def test_recommendations_do_not_depend_on_the_length_of_lists(spark, small_dir, tmp_path, monkeypatch):
    short = recommend.recommend_businesses(spark, small_dir, out_dir=str(tmp_path / "short")).collect()
    monkeypatch.setattr(recommend, "SHORT_LIST", 15)
    assert sorted(recommend.recommend_businesses(spark, small_dir, out_dir=str(tmp_path / "long")).collect()) == sorted(short)
