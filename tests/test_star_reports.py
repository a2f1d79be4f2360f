import pytest

from starledger.plans import star_reports as s
from tests.oracle import assert_matches, duck

CASES = [
    ("book_snapshot", s.BOOK_SNAPSHOT_SQL),
    ("revenue_by_category", s.REVENUE_BY_CATEGORY_SQL),
    ("top_advisers", s.TOP_ADVISERS_SQL),
    ("monthly_ytd", s.MONTHLY_YTD_SQL),
    ("age_buckets", s.AGE_BUCKETS_SQL),
    ("quarter_over_quarter", s.QUARTER_OVER_QUARTER_SQL),
    ("status_mix", s.STATUS_MIX_SQL),
    ("weekend_share", s.WEEKEND_SHARE_SQL),
    ("clean_record_advisers", s.CLEAN_RECORD_ADVISERS_SQL),
    ("top_products_per_region", s.TOP_PRODUCTS_PER_REGION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, table_dir, name, sql):
    assert_matches(getattr(s, name)(spark, table_dir), duck(table_dir), sql)
