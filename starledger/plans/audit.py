"""Audits of the contract book: recorded commissions against the rate card, paid premiums against what is owed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.cleaning import money
from starledger.plans.common import tables
from starledger.plans.loading import CATEGORY_RULES

# A recorded commission may lie this far from the standard one.
COMMISSION_RANGE = (0.8, 1.2)


def commission_verdict(facts: DataFrame, base: Column, commission: str, accepted: tuple[float, float]) -> DataFrame:
    """``facts`` with ``standard_commission``, ``factor`` and ``verdict`` of the recorded commission.

    ``base`` is the unrounded commission by the rate card.  The accepted range
    is rounded half-up to cents and includes both ends.  Without a base, a
    recorded commission or with a base that isn't positive, nothing can be
    judged and the verdict is ``unknown``.
    """
    low, high = (F.round(F.col("_base") * F.lit(a).cast("decimal(3,2)"), 2) for a in accepted)
    paid = F.col(commission)
    factor = F.when(F.col("_base") != 0, F.try_divide(paid.cast("double"), F.col("_base").cast("double")))
    verdict = (F.when(F.col("_base").isNull() | paid.isNull() | (F.col("_base") <= 0), "unknown")
               .when(paid < low, "low").when(paid > high, "high").otherwise("ok"))
    return facts.withColumn("_base", base).select(
        *facts.columns, F.round("_base", 2).cast("decimal(18,2)").alias("standard_commission"),
        factor.alias("factor"), verdict.alias("verdict"))


def commission_audit(spark: SparkSession, base_path: str) -> DataFrame:
    """Each contract's recorded commission beside the one that its product category's rate gives."""
    t = tables(spark, base_path)
    recorded = t.contracts.select("contract_sk", "adviser_sk", "product_sk", money("contract_value").alias("contract_value"),
                                  money("commission").alias("commission")).distinct()
    rate = F.lit(None).cast("decimal(5,4)")
    for category, share, _ in CATEGORY_RULES:
        rate = F.when(F.col("product_category") == category, F.lit(share).cast("decimal(5,4)")).otherwise(rate)
    rates = t.product_catalog.select("product_sk", rate.alias("_rate")).distinct()
    judged = commission_verdict(recorded.join(rates, "product_sk"), F.col("contract_value") * F.col("_rate"),
                                "commission", COMMISSION_RANGE)
    return judged.select("contract_sk", "adviser_sk", "product_sk", "contract_value", "commission",
                         "standard_commission", "factor", "verdict")


def premium_reconciliation(spark: SparkSession, base_path: str) -> DataFrame:
    """Per contract, the premiums due by its ledger, what was paid on them and what is still open.

    Payments are summed per due date before they are summed per contract, so a
    contract with a large part of the ledger is spread over many tasks.
    """
    t = tables(spark, base_path)
    payments = t.premium_payments.where((F.col("kind") == "premium") & F.col("outcome").isNotNull()).select(
        "payment_id", "contract_sk", "amount", "outcome", "due_date").distinct()
    paid = F.when(F.col("outcome") == "paid", F.coalesce(money("amount"), F.lit(0).cast("decimal(18,2)")))
    per_date = payments.groupBy("contract_sk", "due_date").agg(F.sum(paid).alias("paid"))
    per_contract = per_date.groupBy("contract_sk").agg(
        F.count("due_date").alias("premiums_due"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,2)").alias("paid_amount"))
    agreed = t.contracts.groupBy("contract_sk").agg(F.max(money("premium_monthly")).alias("premium_monthly")).where(
        "premium_monthly IS NOT NULL")
    expected = (F.col("premiums_due").cast("decimal(9,0)") * F.col("premium_monthly")).cast("decimal(28,2)")
    return agreed.join(per_contract, "contract_sk").select(
        "contract_sk", "premium_monthly", "premiums_due", expected.alias("expected_amount"), "paid_amount",
        (expected - F.col("paid_amount")).cast("decimal(28,2)").alias("open_amount"))


# Reference SQL (DuckDB) for the audits.
COMMISSION_AUDIT_SQL = """
WITH c AS (
  SELECT DISTINCT contract_sk, adviser_sk, product_sk, TRY_CAST(contract_value AS DECIMAL(18,2)) AS contract_value,
         TRY_CAST(commission AS DECIMAL(18,2)) AS commission FROM contracts
), b AS (
  SELECT c.*, contract_value * CASE product_category WHEN 'Insurance' THEN 0.04 WHEN 'Pension' THEN 0.05
                                    WHEN 'Investment' THEN 0.02 WHEN 'Mortgage' THEN 0.01 END AS base
  FROM c JOIN product_catalog USING (product_sk)
)
SELECT contract_sk, adviser_sk, product_sk, contract_value, commission, round(base, 2) AS standard_commission,
       CASE WHEN base <> 0 THEN CAST(commission AS DOUBLE) / CAST(base AS DOUBLE) END AS factor,
       CASE WHEN base IS NULL OR commission IS NULL OR base <= 0 THEN 'unknown'
            WHEN commission < round(base * 0.8, 2) THEN 'low' WHEN commission > round(base * 1.2, 2) THEN 'high'
            ELSE 'ok' END AS verdict
FROM b
"""

PREMIUM_RECONCILIATION_SQL = """
WITH p AS (
  SELECT DISTINCT payment_id, contract_sk, amount, outcome, due_date FROM premium_payments
  WHERE kind = 'premium' AND outcome IS NOT NULL
), l AS (
  SELECT contract_sk, count(DISTINCT due_date) AS premiums_due,
         coalesce(sum(coalesce(TRY_CAST(amount AS DECIMAL(18,2)), 0)) FILTER (WHERE outcome = 'paid'), 0) AS paid_amount
  FROM p GROUP BY 1
), c AS (
  SELECT contract_sk, max(TRY_CAST(premium_monthly AS DECIMAL(18,2))) AS premium_monthly FROM contracts GROUP BY 1
)
SELECT contract_sk, premium_monthly, premiums_due, premiums_due * premium_monthly AS expected_amount, paid_amount,
       premiums_due * premium_monthly - paid_amount AS open_amount
FROM c JOIN l USING (contract_sk) WHERE premium_monthly IS NOT NULL
"""
