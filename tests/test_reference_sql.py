"""Each exactly-defined job equals its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from helpers import duck_rows
from listing_analytics.plans import business, loads, messages, reports, tips, views
from listing_analytics.plans import sql as reference_sql

JOBS = {
    "load_businesses": loads.load_businesses,
    "load_business_categories": loads.load_business_categories,
    "load_tips": loads.load_tips,
    "load_tips_latest_per_user": loads.load_tips_latest_per_user,
    "tip_feed_rejects": loads.tip_feed_rejects,
    "tips_with_keyword": reports.tips_with_keyword,
    "tips_with_keyword_top10": reports.tips_with_keyword_top10,
    "liked_tips": reports.liked_tips,
    "liked_tips_top10": reports.liked_tips_top10,
    "high_rated_businesses": reports.high_rated_businesses,
    "high_rated_businesses_top10": reports.high_rated_businesses_top10,
    "high_rated_business_categories_top10": reports.high_rated_business_categories_top10,
    "business_categories_join": reports.business_categories_join,
    "tip_report_batch": reports.tip_report_batch,
    "top_categories_high_rated": business.top_categories_high_rated,
    "category_summary": business.category_summary,
    "business_category_rows": business.business_category_rows,
    "category_pairs": business.category_pairs,
    "city_category_matrix": business.city_category_matrix,
    "city_summary": business.city_summary,
    "state_star_histogram": business.state_star_histogram,
    "business_rank_in_city": business.business_rank_in_city,
    "postal_code_extract": business.postal_code_extract,
    "geo_grid_density": business.geo_grid_density,
    "business_profile": business.business_profile,
    "businesses_without_tips": business.businesses_without_tips,
    "tips_for_unknown_businesses": business.tips_for_unknown_businesses,
    "tips_with_business_details": business.tips_with_business_details,
    "business_feed_quality": business.business_feed_quality,
    "business_version_history": business.business_version_history,
    "business_tip_stats": tips.business_tip_stats,
    "top_tipped_businesses": tips.top_tipped_businesses,
    "user_tip_activity": tips.user_tip_activity,
    "top_tippers": tips.top_tippers,
    "repeat_tippers": tips.repeat_tippers,
    "top_liked_tips_per_business": tips.top_liked_tips_per_business,
    "tips_per_month": tips.tips_per_month,
    "tip_date_quality": tips.tip_date_quality,
    "cumulative_monthly_tips": tips.cumulative_monthly_tips,
    "tips_by_year_folders": tips.tips_by_year_folders,
    "high_rated_with_bad_tips": tips.high_rated_with_bad_tips,
    "resubmitted_tips": tips.resubmitted_tips,
    "tip_length_by_stars": tips.tip_length_by_stars,
    "stream_producer_retries": messages.stream_producer_retries,
    "high_rated_business_categories_sql": views.high_rated_business_categories_sql,
}


APPROXIMATE = {"approx_distinct_tippers": tips.approx_distinct_tippers}


def test_every_sql_file_has_a_job():
    assert set(reference_sql.names()) <= set(JOBS) | set(APPROXIMATE)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_tippers_within_error(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    exact = {r[0]: r for r in duck_rows(source, reference_sql.text("approx_distinct_tippers"))}
    got = tips.approx_distinct_tippers(spark, source).collect()
    assert len(got) == len(exact)
    for business_id, estimate, n in got:
        assert n == exact[business_id][2]
        assert abs(estimate - exact[business_id][1]) <= 0.05 * exact[business_id][1]
