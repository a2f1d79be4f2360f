import pytest

from starledger.plans import ledger as l
from tests.oracle import assert_matches, duck

CASES = [
    ("returned_debit_streaks", l.RETURNED_DEBIT_STREAKS_SQL),
    ("ledger_first_breach", l.LEDGER_FIRST_BREACH_SQL),
    ("breach_cohort_outcomes", l.BREACH_COHORT_OUTCOMES_SQL),
    ("exemplar_ledgers", l.EXEMPLAR_LEDGERS_SQL),
    ("dunning_risk_report", l.DUNNING_RISK_REPORT_SQL),
    ("payment_delay_model_fit", l.PAYMENT_DELAY_MODEL_FIT_SQL),
    ("payment_delay_pit", l.PAYMENT_DELAY_PIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[x[0] for x in CASES])
def test_matches_reference_sql(spark, table_dir, name, sql):
    assert_matches(getattr(l, name)(spark, table_dir), duck(table_dir), sql)


def test_clean_ledger_matches_reference_sql(spark, table_dir):
    got = l.clean_ledger(l.tables(spark, table_dir).premium_payments)
    assert_matches(got, duck(table_dir), l.CLEAN_LEDGER_SQL)
