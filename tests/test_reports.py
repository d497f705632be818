import pytest

from leadscope.plans import reports, reports_sql
from tests.oracle import assert_same

NAMES = [
    "hourly_impressions_by_metro",
    "daily_visitors_by_metro",
    "anonymous_traffic_by_metro",
    "top_visitors_by_impressions",
    "multi_metro_visitors",
    "line_item_lead_reach",
    "lead_rate_by_metro",
    "profile_size_histogram",
    "segment_reach",
    "segment_reach_by_metro",
    "segment_lift",
    "segment_cooccurrence",
    "unknown_segment_ids",
    "late_arrivals",
    "dedupe_impressions",
    "log_quality_report",
    "approx_heavy_hitter_visitors",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, small_dir, name):
    job = getattr(reports, name)
    assert_same(job(spark, small_dir), small_dir, getattr(reports_sql, name.upper() + "_SQL"))
