import pytest

from starledger.plans import assets as a
from tests.oracle import assert_matches, duck

CASES = [
    ("assets_box_summary", a.ASSETS_BOX_SUMMARY_SQL),
    ("assets_cohort_bands", a.ASSETS_COHORT_BANDS_SQL),
    ("assets_gini", a.ASSETS_GINI_SQL),
    ("assets_lorenz_curve", a.ASSETS_LORENZ_CURVE_SQL),
    ("top_percentile_share", a.TOP_PERCENTILE_SHARE_SQL),
    ("top_rank_share", a.TOP_RANK_SHARE_SQL),
    ("assets_quintile_shares", a.ASSETS_QUINTILE_SHARES_SQL),
    ("assets_pareto_tail", a.ASSETS_PARETO_TAIL_SQL),
    ("wealth_inequality_timeline", a.WEALTH_INEQUALITY_TIMELINE_SQL),
    ("assets_tail_fit_curve", a.ASSETS_TAIL_FIT_CURVE_SQL),
    ("wealth_mobility", a.WEALTH_MOBILITY_SQL),
    ("assets_change_by_channel", a.ASSETS_CHANGE_BY_CHANNEL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_asset_measure_matches_reference_sql(spark, table_dir, name, sql):
    assert_matches(getattr(a, name)(spark, table_dir), duck(table_dir), sql)


def test_approx_percentiles_within_rank_error(spark, sf001):
    exact = {r["valuation_date"]: r for r in a.assets_box_summary(spark, sf001).collect()}
    con = duck(sf001)
    holdings = a.holdings(a.tables(spark, sf001).portfolio_valuations)
    values = {}
    for r in holdings.collect():
        values.setdefault(r["valuation_date"], []).append(r["assets_eur"])
    for r in a.approx_assets_percentiles(spark, sf001).collect():
        xs = sorted(values[r["valuation_date"]])
        n = len(xs)
        assert r["n"] == n == exact[r["valuation_date"]]["n"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions, "an approximate percentile must be one of the values"
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1
    con.close()
