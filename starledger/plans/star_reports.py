"""The ten star reports over the raw contract warehouse tables.

Each function takes ``(spark, base_path)``: the folder with the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.cleaning import is_cancelled
from starledger.operators import reports
from starledger.plans.common import business_calendar, contract_fact, tables

AS_OF = "2026-12-31"


def book_snapshot(spark: SparkSession, base_path: str) -> DataFrame:
    return reports.book_snapshot(contract_fact(tables(spark, base_path).contracts))


def revenue_by_category(spark: SparkSession, base_path: str) -> DataFrame:
    t = tables(spark, base_path)
    return reports.revenue_by_category(contract_fact(t.contracts), t.product_catalog)


def top_advisers(spark: SparkSession, base_path: str) -> DataFrame:
    t = tables(spark, base_path)
    return reports.top_advisers(contract_fact(t.contracts), t.adviser_roster, n=10)


def monthly_ytd(spark: SparkSession, base_path: str) -> DataFrame:
    t = tables(spark, base_path)
    return reports.monthly_ytd(contract_fact(t.contracts), business_calendar(spark))


def age_buckets(spark: SparkSession, base_path: str) -> DataFrame:
    t = tables(spark, base_path)
    return reports.age_buckets(t.client_profiles, contract_fact(t.contracts), as_of=AS_OF)


def quarter_over_quarter(spark: SparkSession, base_path: str) -> DataFrame:
    t = tables(spark, base_path)
    return reports.quarter_over_quarter(contract_fact(t.contracts), business_calendar(spark))


def status_mix(spark: SparkSession, base_path: str) -> DataFrame:
    t = tables(spark, base_path)
    return reports.status_mix(contract_fact(t.contracts), t.product_catalog)


def weekend_share(spark: SparkSession, base_path: str) -> DataFrame:
    t = tables(spark, base_path)
    return reports.weekend_share(contract_fact(t.contracts), t.product_catalog, business_calendar(spark))


def clean_record_advisers(spark: SparkSession, base_path: str) -> DataFrame:
    t = tables(spark, base_path)
    fact = t.contracts.select("adviser_sk", "status")
    return reports.clean_record(t.adviser_roster, fact, is_cancelled(F.col("status")))


def top_products_per_region(spark: SparkSession, base_path: str) -> DataFrame:
    t = tables(spark, base_path)
    return reports.top_products_per_region(contract_fact(t.contracts), t.adviser_roster, t.product_catalog, n=3)


# Reference SQL (DuckDB) stating what each report returns, over the raw tables.
_FACT = """
WITH fact AS (
  SELECT DISTINCT * FROM contracts
), f AS (
  SELECT contract_sk, adviser_sk, client_sk, product_sk, signing_date_sk,
         TRY_CAST(contract_value AS DECIMAL(18,2)) AS v,
         TRY_CAST(commission AS DECIMAL(18,2)) AS c,
         lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS s
  FROM fact
), cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, d,
         CAST(year(d) AS SMALLINT) AS year_num, CAST(month(d) AS TINYINT) AS month_num,
         CAST(quarter(d) AS TINYINT) AS quarter_num, isodow(d) >= 6 AS is_weekend
  FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 DAY))
)
"""

BOOK_SNAPSHOT_SQL = _FACT + """
SELECT count(*) AS total_contracts, sum(v) AS total_contract_value_eur, sum(c) AS total_commission_eur,
       avg(v) AS avg_contract_value_eur
FROM f
"""

REVENUE_BY_CATEGORY_SQL = _FACT + """
SELECT p.product_category, count(*) AS contracts_signed, sum(v) AS total_value_eur, sum(c) AS total_commission_eur,
       avg(v) AS avg_value_eur
FROM f JOIN product_catalog p USING (product_sk)
GROUP BY 1
"""

TOP_ADVISERS_SQL = _FACT + """
, g AS (
  SELECT a.adviser_id, a.first_name, a.last_name, a.region, a.experience_level, sum(c) AS total_commission
  FROM f JOIN adviser_roster a USING (adviser_sk)
  GROUP BY ALL
), kept AS (
  SELECT * FROM g ORDER BY total_commission DESC NULLS LAST, adviser_id, first_name, last_name LIMIT 10
)
SELECT CAST(rank() OVER (ORDER BY total_commission DESC NULLS LAST) AS INTEGER) AS commission_rank,
       coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS adviser_name, region, experience_level,
       total_commission
FROM kept
"""

MONTHLY_YTD_SQL = _FACT + """
, m AS (
  SELECT year_num, month_num, sum(v) AS monthly_total
  FROM f JOIN cal ON f.signing_date_sk = cal.date_sk GROUP BY 1, 2
)
SELECT year_num, month_num,
       ['Januar','Februar','März','April','Mai','Juni','Juli','August','September','Oktober','November','Dezember'][month_num] AS month_name,
       monthly_total,
       sum(monthly_total) OVER (PARTITION BY year_num ORDER BY month_num ROWS UNBOUNDED PRECEDING) AS ytd_running_total
FROM m
"""

AGE_BUCKETS_SQL = _FACT + """
, clients AS (SELECT DISTINCT client_sk, date_of_birth FROM client_profiles),
j AS (
  SELECT cl.client_sk, 2026 - year(cl.date_of_birth) AS age, f.contract_sk, f.v
  FROM clients cl LEFT JOIN f ON f.client_sk = cl.client_sk
)
SELECT CASE WHEN age < 30 THEN '< 30' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59' ELSE '60+' END AS age_group,
       count(DISTINCT client_sk) AS clients, count(contract_sk) AS contracts_signed, sum(v) AS total_value_eur
FROM j GROUP BY 1
"""

QUARTER_OVER_QUARTER_SQL = _FACT + """
, q AS (
  SELECT year_num, quarter_num, sum(v) AS quarter_total
  FROM f JOIN cal ON f.signing_date_sk = cal.date_sk GROUP BY 1, 2
), l AS (
  SELECT *, lag(quarter_total) OVER (ORDER BY year_num, quarter_num) AS prev_quarter_total FROM q
)
SELECT year_num, quarter_num, quarter_total, prev_quarter_total, quarter_total - prev_quarter_total AS qoq_delta,
       CASE WHEN prev_quarter_total IS NULL OR prev_quarter_total = 0 THEN NULL
            ELSE round(CAST(quarter_total - prev_quarter_total AS DOUBLE) / CAST(prev_quarter_total AS DOUBLE), 2) END
         AS qoq_pct_change
FROM l
"""

STATUS_MIX_SQL = _FACT + """
SELECT p.product_category, count(*) AS total_contracts,
       count(*) FILTER (WHERE s = 'active') AS active_cnt,
       count(*) FILTER (WHERE s = 'cancelled') AS cancelled_cnt,
       count(*) FILTER (WHERE s = 'completed') AS completed_cnt,
       round(100.0 * count(*) FILTER (WHERE s = 'cancelled') / count(*), 2) AS cancellation_rate_pct
FROM f JOIN product_catalog p USING (product_sk) GROUP BY 1
"""

WEEKEND_SHARE_SQL = _FACT + """
, w AS (
  SELECT p.product_category, coalesce(sum(v) FILTER (WHERE NOT is_weekend), 0) AS weekday_revenue_eur,
         coalesce(sum(v) FILTER (WHERE is_weekend), 0) AS weekend_revenue_eur
  FROM f JOIN product_catalog p USING (product_sk) JOIN cal ON f.signing_date_sk = cal.date_sk
  GROUP BY 1
)
SELECT *, CASE WHEN weekday_revenue_eur + weekend_revenue_eur = 0 THEN NULL
               ELSE round(CAST(weekend_revenue_eur AS DOUBLE) / CAST(weekday_revenue_eur + weekend_revenue_eur AS DOUBLE), 2) END
          AS weekend_share_pct
FROM w
"""

CLEAN_RECORD_ADVISERS_SQL = """
SELECT a.adviser_id, coalesce(a.first_name, '') || ' ' || coalesce(a.last_name, '') AS adviser_name, a.region,
       a.experience_level
FROM adviser_roster a
WHERE EXISTS (SELECT 1 FROM contracts c WHERE c.adviser_sk = a.adviser_sk)
  AND NOT EXISTS (SELECT 1 FROM contracts c WHERE c.adviser_sk = a.adviser_sk
                  AND lower(regexp_replace(c.status, '^\\s+|\\s+$', '', 'g')) = 'cancelled')
"""

TOP_PRODUCTS_PER_REGION_SQL = _FACT + """
, g AS (
  SELECT a.region, p.product_name, p.product_category, sum(v) AS revenue_eur
  FROM f JOIN adviser_roster a USING (adviser_sk) JOIN product_catalog p USING (product_sk)
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY revenue_eur DESC NULLS LAST, product_name, product_category) AS rank_in_region
  FROM g
)
SELECT region, CAST(rank_in_region AS INTEGER) AS rank_in_region, product_name, product_category, revenue_eur
FROM r WHERE rank_in_region <= 3
"""
