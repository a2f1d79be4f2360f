"""One-row-per-entity summaries that combine several feeds.

Every feed is reduced to one row per key with a partial aggregate before the
joins, so the joins meet one row per client or adviser, never raw fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.cleaning import is_cancelled, money
from starledger.operators.ordered import competition_rank
from starledger.plans.assets import holdings
from starledger.plans.common import tables
from starledger.plans.conversion import adviser_counts
from starledger.plans.ledger import LEDGER_COLUMNS, clean_ledger


def client_book_summary(spark: SparkSession, base_path: str) -> DataFrame:
    t = tables(spark, base_path)
    clients = t.client_profiles.select("client_sk").distinct()
    per_contract = t.contracts.select("client_sk", "contract_sk", money("contract_value").alias("v")).distinct() \
        .groupBy("client_sk", "contract_sk").agg(F.max("v").alias("v"))
    contracts = per_contract.groupBy("client_sk").agg(
        F.count(F.lit(1)).alias("n_contracts"), F.sum("v").cast("decimal(28,2)").alias("total_value_eur"))
    consults = t.consultations.where(F.col("client_sk").isNotNull()).groupBy("client_sk").agg(
        F.count_distinct("consultation_id").alias("n_consultations"), F.max("held_at").alias("last_consultation_at"))
    latest = holdings(t.portfolio_valuations).groupBy("client_sk").agg(
        F.max(F.struct("valuation_date", "assets_eur")).alias("_l")).select(
        "client_sk", F.col("_l.assets_eur").alias("latest_assets_eur"))
    owner = t.contracts.select("contract_sk", "client_sk").distinct()
    returned = clean_ledger(t.premium_payments, LEDGER_COLUMNS[:-1]).where(
        (F.col("kind") == "premium") & (F.col("outcome") == "returned")).groupBy("contract_sk").agg(
        F.count(F.lit(1)).alias("_r"))
    returned_per_client = returned.join(owner, "contract_sk").groupBy("client_sk").agg(
        F.sum("_r").alias("returned_debits"))
    out = (clients.join(contracts, "client_sk", "left").join(consults, "client_sk", "left")
           .join(latest, "client_sk", "left").join(returned_per_client, "client_sk", "left"))
    return out.select(
        "client_sk", F.coalesce("n_contracts", F.lit(0)).cast("long").alias("n_contracts"), "total_value_eur",
        F.coalesce("n_consultations", F.lit(0)).cast("long").alias("n_consultations"), "last_consultation_at",
        "latest_assets_eur", F.coalesce("returned_debits", F.lit(0)).cast("long").alias("returned_debits"))


def adviser_scorecard(spark: SparkSession, base_path: str) -> DataFrame:
    t = tables(spark, base_path)
    roster = t.adviser_roster.select("adviser_sk", "adviser_id")
    fact = t.contracts.distinct().groupBy("adviser_sk").agg(
        F.count(F.lit(1)).alias("contracts"), F.sum(money("commission")).alias("_commission"),
        F.count_if(is_cancelled("status")).alias("cancelled"))
    conv = adviser_counts(spark, base_path).groupBy(F.col("entity").alias("adviser_sk")).agg(
        F.sum("trials").alias("trials"), F.sum("successes").alias("successes"))
    out = roster.join(fact, "adviser_sk", "left").join(conv, "adviser_sk", "left")
    total = F.coalesce(F.col("_commission"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
    contracts = F.coalesce("contracts", F.lit(0)).cast("long")
    trials = F.coalesce("trials", F.lit(0)).cast("long")
    scored = out.select(
        "adviser_sk", "adviser_id", contracts.alias("contracts"), total.alias("total_commission"),
        F.coalesce("cancelled", F.lit(0)).cast("long").alias("cancelled"),
        F.when(contracts > 0, F.coalesce("cancelled", F.lit(0)) / contracts).alias("cancellation_rate"),
        trials.alias("trials"), F.coalesce("successes", F.lit(0)).cast("long").alias("successes"),
        F.when(trials > 0, F.col("successes") / trials).alias("conversion_rate"))
    return competition_rank(scored, "total_commission", rank_col="commission_rank", label="adviser-rank")


# Reference SQL (DuckDB) for the entity summaries.
CLIENT_BOOK_SUMMARY_SQL = """
WITH cl AS (SELECT DISTINCT client_sk FROM client_profiles),
pc AS (
  SELECT client_sk, contract_sk, max(TRY_CAST(contract_value AS DECIMAL(18,2))) AS v
  FROM contracts GROUP BY 1, 2
),
ct AS (SELECT client_sk, count(*) AS n_contracts, sum(v) AS total_value_eur FROM pc GROUP BY 1),
cs AS (
  SELECT client_sk, count(DISTINCT consultation_id) AS n_consultations, max(held_at) AS last_consultation_at
  FROM consultations WHERE client_sk IS NOT NULL GROUP BY 1
),
pv AS (
  SELECT *, row_number() OVER (PARTITION BY valuation_date, client_sk ORDER BY (source = 'manual') DESC) AS rn
  FROM (SELECT DISTINCT * FROM portfolio_valuations)
),
h AS (SELECT valuation_date, client_sk, assets_eur FROM pv WHERE rn = 1 AND assets_eur IS NOT NULL),
la AS (SELECT client_sk, arg_max(assets_eur, valuation_date) AS latest_assets_eur FROM h GROUP BY 1),
ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY received_at) AS rn FROM premium_payments
    WHERE outcome IS NOT NULL AND kind IN ('premium', 'withdrawal', 'fee', 'refund')) WHERE rn = 1
),
rd AS (
  SELECT o.client_sk, count(*) AS returned_debits
  FROM ledger l JOIN (SELECT DISTINCT contract_sk, client_sk FROM contracts) o USING (contract_sk)
  WHERE l.kind = 'premium' AND l.outcome = 'returned' GROUP BY 1
)
SELECT cl.client_sk, coalesce(n_contracts, 0) AS n_contracts, total_value_eur, coalesce(n_consultations, 0) AS n_consultations,
       last_consultation_at, latest_assets_eur, coalesce(returned_debits, 0) AS returned_debits
FROM cl LEFT JOIN ct USING (client_sk) LEFT JOIN cs USING (client_sk) LEFT JOIN la USING (client_sk)
LEFT JOIN rd USING (client_sk)
"""

ADVISER_SCORECARD_SQL = """
WITH f AS (
  SELECT adviser_sk, count(*) AS contracts, sum(TRY_CAST(commission AS DECIMAL(18,2))) AS c,
         count(*) FILTER (WHERE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'cancelled') AS cancelled
  FROM (SELECT DISTINCT * FROM contracts) GROUP BY 1
),
cv AS (
  SELECT adviser_sk, count(*) FILTER (WHERE outcome IS NOT NULL) AS trials,
         count(*) FILTER (WHERE lower(regexp_replace(outcome, '^\\s+|\\s+$', '', 'g')) = 'signed') AS successes
  FROM (SELECT DISTINCT * FROM consultations) GROUP BY 1
),
s AS (
  SELECT a.adviser_sk, a.adviser_id, coalesce(f.contracts, 0) AS contracts, coalesce(f.c, 0) AS total_commission,
         coalesce(f.cancelled, 0) AS cancelled, f.cancelled / f.contracts AS cancellation_rate,
         coalesce(cv.trials, 0) AS trials, coalesce(cv.successes, 0) AS successes,
         CASE WHEN cv.trials > 0 THEN cv.successes / cv.trials END AS conversion_rate
  FROM adviser_roster a LEFT JOIN f USING (adviser_sk) LEFT JOIN cv USING (adviser_sk)
)
SELECT *, rank() OVER (ORDER BY total_commission DESC)::INTEGER AS commission_rank FROM s
"""
