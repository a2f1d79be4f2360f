import pytest

from starledger.plans import conversion as c
from tests.oracle import assert_matches, duck

CASES = [
    ("channel_strata_comparison", c.CHANNEL_STRATA_COMPARISON_SQL),
    ("pooled_conversion_rates", c.POOLED_CONVERSION_RATES_SQL),
    ("conversion_rate_decomposition", c.CONVERSION_RATE_DECOMPOSITION_SQL),
    ("simpson_reversals", c.SIMPSON_REVERSALS_SQL),
    ("prospect_belief_trajectory", c.PROSPECT_BELIEF_TRAJECTORY_SQL),
    ("channel_reach_curve", c.CHANNEL_REACH_CURVE_SQL),
    ("consultation_count_frequencies", c.CONSULTATION_COUNT_FREQUENCIES_SQL),
    ("consultation_running_tally", c.CONSULTATION_RUNNING_TALLY_SQL),
    ("conversion_running_mean", c.CONVERSION_RUNNING_MEAN_SQL),
    ("prospect_scoring", c.PROSPECT_SCORING_SQL),
    ("regional_adviser_league", c.REGIONAL_ADVISER_LEAGUE_SQL),
    ("consultation_surge_days", c.CONSULTATION_SURGE_DAYS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[x[0] for x in CASES])
def test_matches_reference_sql(spark, table_dir, name, sql):
    assert_matches(getattr(c, name)(spark, table_dir), duck(table_dir), sql)


def test_approx_distinct_clients_within_five_percent(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute(
        "SELECT CAST(date_trunc('month', held_at) AS DATE), count(DISTINCT client_sk) FROM consultations "
        "WHERE client_sk IS NOT NULL GROUP BY 1").fetchall())
    got = {r["month"]: r["approx_clients"] for r in c.approx_distinct_clients_monthly(spark, sf001).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n
