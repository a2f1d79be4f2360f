import pytest

from starledger.plans import audit
from tests.oracle import assert_matches, duck

CASES = [("commission_audit", audit.COMMISSION_AUDIT_SQL), ("premium_reconciliation", audit.PREMIUM_RECONCILIATION_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[x[0] for x in CASES])
def test_matches_reference_sql(spark, table_dir, name, sql):
    assert assert_matches(getattr(audit, name)(spark, table_dir), duck(table_dir), sql) > 0


def test_commission_range_includes_its_rounded_ends(spark):
    # Base 10.005: the accepted range is 8.00 to 12.01.
    facts = spark.createDataFrame([(1, "7.99"), (2, "8.00"), (3, "12.01"), (4, "12.02"), (5, None)], "id int, paid string")
    facts = facts.selectExpr("id", "cast(paid as decimal(18,2)) paid", "cast('10.005' as decimal(24,6)) base")
    out = audit.commission_verdict(facts, facts.base, "paid", audit.COMMISSION_RANGE)
    assert [r.verdict for r in out.orderBy("id").collect()] == ["low", "ok", "ok", "high", "unknown"]
    assert str(out.first().standard_commission) == "10.01"
