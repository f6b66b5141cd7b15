"""Load jobs: write modes, reruns and agreement between the two business tables."""

from __future__ import annotations

import collections
import os

import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from listing_analytics import tables
from listing_analytics.plans import loads, tips


def test_business_load_refuses_existing_tables(spark, small_dir, tmp_path):
    target = str(tmp_path / "t")
    first = loads.load_businesses(spark, small_dir, target).count()
    with pytest.raises(tables.TableExistsError):
        loads.load_businesses(spark, small_dir, target)
    assert loads.load_businesses(spark, small_dir, target, mode="overwrite").count() == first


def test_business_tables_share_keys(spark, small_dir, tmp_path):
    paths = loads.load_businesses_job(spark, small_dir, str(tmp_path / "t"))
    b = spark.read.parquet(paths["business"]).select("business_id")
    c = spark.read.parquet(paths["business_categories"]).select("business_id")
    assert b.subtract(c).count() == 0 and c.subtract(b).count() == 0
    assert b.count() == b.distinct().count()


def test_unfinished_folder_is_replaced(spark, small_dir, tmp_path):
    target = tmp_path / "t"
    (target / "tip").mkdir(parents=True)
    (target / "tip" / "part-00000-left-by-a-stopped-run.parquet").write_bytes(b"")
    df = loads.load_tips(spark, small_dir, str(target))
    assert df.count() == loads.tip_table(spark, small_dir).count()


def test_append_is_rejected(spark, small_dir, tmp_path):
    with pytest.raises(ValueError):
        loads.load_tips(spark, small_dir, str(tmp_path / "t"), mode="append")


def test_quarantine_and_tips_cover_every_line(spark, data_root):
    source = os.path.join(data_root, "odd")
    feed = pd.read_parquet(f"{source}/tip_feed.parquet").drop_duplicates(["src_file", "src_line"])
    kept = loads.tip_table(spark, source).count()
    rejected = loads.tip_feed_rejects(spark, source).count()
    assert kept + rejected == len(feed)


def test_top_words_by_category(spark, data_root):
    source = os.path.join(data_root, "odd")
    word = regex.compile(r"[\p{L}\p{Nd}]+")
    t = pd.read_parquet(f"{source}/tip_feed.parquet")
    t = t[t.user_id.notna() & (t.user_id != "")].drop_duplicates(["src_file", "src_line"])
    b = pd.read_parquet(f"{source}/business_feed.parquet")
    b = b[b.business_id.notna() & (b.business_id != "")].sort_values(["src_file", "src_line"])
    b = b.drop_duplicates("business_id", keep="last")
    cats = {i: {c for c in (cs if cs is not None else []) if c is not None} for i, cs in zip(b.business_id, b.categories)}
    counts = collections.defaultdict(collections.Counter)
    for bid, text in zip(t.business_id, t.text):
        if bid in cats and text is not None:
            ws = {w for w in word.findall(text.casefold()) if len(w) >= 3}
            for c in cats[bid]:
                counts[c].update(ws)
    want = {}
    for c, counter in counts.items():
        ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for i, (w, n) in enumerate(ranked, 1):
            want[(c, i)] = (w, n)
    got = {(r.category, r.rank): (r.word, r.tips) for r in tips.top_words_by_category(spark, source).collect()}
    assert got == want


def test_report_batch_needs_tables_unless_loading(spark, small_dir, tmp_path):
    from listing_analytics.plans import reports

    with pytest.raises(tables.TableMissingError, match="load the tables first"):
        reports.tip_report_batch(spark, small_dir, str(tmp_path / "empty"), load_missing=False)
    first = sorted(map(str, reports.tip_report_batch(spark, small_dir, str(tmp_path / "t")).collect()))
    again = sorted(map(str, reports.tip_report_batch(spark, small_dir, str(tmp_path / "t"), load_missing=False).collect()))
    assert first == again and len(again) <= 40


def test_sql_report_equals_dataframe_report(spark, mid_dir):
    from listing_analytics.plans import reports, views

    via_sql = [tuple(r) for r in views.high_rated_business_categories_sql(spark, mid_dir).collect()]
    via_df = [tuple(r) for r in reports.high_rated_business_categories_top10(spark, mid_dir).collect()]
    assert via_sql == via_df and len(via_sql) == 10
    assert spark.table("tip").count() == loads.tip_table(spark, mid_dir).count()


def test_second_tip_drop_updates_only_its_own_users(spark, small_dir, tmp_path):
    target = str(tmp_path / "t")
    before = {r.user_id: r.text for r in loads.load_tips_latest_per_user(spark, small_dir, target).collect()}
    user = min(before)
    feed = spark.read.parquet(f"{small_dir}/tip_feed.parquet")
    changed = feed.filter(feed.user_id == user).limit(1).withColumns({"text": F.lit("made up for the test"), "src_file": F.lit("")})
    changed.write.parquet(str(tmp_path / "drop" / "tip_feed.parquet"))
    for _ in range(2):
        after = {r.user_id: r.text for r in loads.load_tips_latest_per_user(spark, str(tmp_path / "drop"), target).collect()}
        assert after == before | {user: "made up for the test"}
