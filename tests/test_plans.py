"""Physical plans: filters reach the scan, columns are pruned, reports stay in the JVM,
and keyed selections aggregate partially before the shuffle."""

from __future__ import annotations

import re

from listing_analytics.plans import business, lines, loads, reports, tips
from listing_analytics.sources import feeds


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyword_filter_reaches_scan(spark, mid_dir):
    text = plan(reports.tips_with_keyword(spark, mid_dir))
    assert "StringContains(text,bad)" in text


def test_business_scan_reads_only_needed_columns(spark, mid_dir):
    text = plan(reports.high_rated_businesses(spark, mid_dir))
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", text).group(1)
    assert "full_address" not in scanned and "categories" not in scanned and "stars#" in scanned


def test_reports_have_no_python(spark, mid_dir):
    for df in (reports.tips_with_keyword_top10(spark, mid_dir), reports.liked_tips_top10(spark, mid_dir),
               reports.high_rated_businesses_top10(spark, mid_dir),
               reports.high_rated_business_categories_top10(spark, mid_dir)):
        text = plan(df)
        assert "EvalPython" not in text and "Scan ExistingRDD" not in text


def test_latest_record_aggregates_before_shuffle(spark, mid_dir):
    text = plan(loads.business_table(spark, mid_dir))
    before_exchange = text.split("Exchange")[-1]
    assert re.search(r"(Hash|Sort|ObjectHash)Aggregate", before_exchange)
    assert "partial_max_by" in text


def test_top_k_per_group_limits_before_shuffle(spark, mid_dir):
    text = plan(tips.top_liked_tips_per_business(spark, mid_dir))
    assert text.count("WindowGroupLimit") >= 2


def test_category_queries_need_no_join(spark, mid_dir):
    text = plan(business.category_summary(spark, mid_dir))
    assert "Join" not in text


def test_tip_counts_leave_texts_unread(spark, mid_dir):
    for df in (tips.tips_per_month(spark, mid_dir), tips.user_tip_activity(spark, mid_dir), tips.business_tip_stats(spark, mid_dir)):
        scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan(df)).group(1)
        assert "date#" in scanned and "text#" not in scanned


def test_json_is_parsed_once_per_use(spark, mid_dir):
    accepted = lines.accepted_lines(feeds.business_lines(spark, mid_dir))
    optimised = accepted._jdf.queryExecution().optimizedPlan().toString()
    assert 3 <= len(re.findall("parse_?json", optimised, re.IGNORECASE)) <= 6
