import math

import pytest

from starledger.plans import contract_stats as c
from starledger.plans import screening as s
from tests.oracle import assert_matches, duck

CASES = [
    (s, "screening_confusion_matrix", s.SCREENING_CONFUSION_MATRIX_SQL),
    (s, "screening_posterior", s.SCREENING_POSTERIOR_SQL),
    (s, "screening_observed_vs_expected", s.SCREENING_OBSERVED_VS_EXPECTED_SQL),
    (s, "screening_metric_stability", s.SCREENING_METRIC_STABILITY_SQL),
    (s, "screening_cutoff_choice", s.SCREENING_CUTOFF_CHOICE_SQL),
    (s, "screening_review_queue", s.SCREENING_REVIEW_QUEUE_SQL),
    (s, "risk_score_bin_matrix", s.RISK_SCORE_BIN_MATRIX_SQL),
    (s, "bin_count_model_fit", s.BIN_COUNT_MODEL_FIT_SQL),
    (s, "bin_correlation_matrix", s.BIN_CORRELATION_MATRIX_SQL),
    (c, "contract_value_moments", c.CONTRACT_VALUE_MOMENTS_SQL),
    (c, "contract_value_histogram", c.CONTRACT_VALUE_HISTOGRAM_SQL),
    (c, "commission_linear_fit", c.COMMISSION_LINEAR_FIT_SQL),
    (c, "contract_value_ecdf", c.CONTRACT_VALUE_ECDF_SQL),
    (c, "contract_value_tail_trim", c.CONTRACT_VALUE_TAIL_TRIM_SQL),
    (c, "contract_value_running_median", c.CONTRACT_VALUE_RUNNING_MEDIAN_SQL),
    (c, "contract_value_error_scaling", c.CONTRACT_VALUE_ERROR_SCALING_SQL),
    (c, "cancellation_root_cause", c.CANCELLATION_ROOT_CAUSE_SQL),
    (c, "commission_concentration", c.COMMISSION_CONCENTRATION_SQL),
    (c, "lost_value_attribution", c.LOST_VALUE_ATTRIBUTION_SQL),
    (c, "typical_value_stability", c.TYPICAL_VALUE_STABILITY_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[x[1] for x in CASES])
def test_matches_reference_sql(spark, table_dir, module, name, sql):
    assert_matches(getattr(module, name)(spark, table_dir), duck(table_dir), sql)


def test_score_quantiles_solve_their_distribution_functions(spark, table_dir):
    ranks = dict(duck(table_dir).execute("""
        SELECT screening_id, (row_number() OVER (PARTITION BY rule_set ORDER BY risk_score, screening_id) - 0.5)
                             / count(*) OVER (PARTITION BY rule_set)
        FROM (SELECT DISTINCT screening_id, rule_set, risk_score FROM screening_results WHERE risk_score IS NOT NULL)
        """).fetchall())
    rows = s.score_quantile_map(spark, table_dir).collect()
    assert {r["screening_id"] for r in rows} == set(ranks)
    for r in rows:
        x, u = r["beta"], float(ranks[r["screening_id"]])
        assert r["u"] == pytest.approx(u, abs=1e-12)
        assert 1 - (1 - x) ** 6 - 6 * x * (1 - x) ** 5 == pytest.approx(u, abs=1e-9)
        assert 0.5 + math.atan(r["cauchy"]) / math.pi == pytest.approx(u, abs=1e-9)
