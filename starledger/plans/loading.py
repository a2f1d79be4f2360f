"""Loading and validation jobs over the raw contract feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.calendar import is_calendar_key
from starledger.functions.cleaning import money, stratum
from starledger.operators import load
from starledger.plans.common import tables
from starledger.plans.warehouse_spec import SOURCES

# Standard commission rate per product category, and whether it carries a monthly premium.
CATEGORY_RULES = [
    ("Insurance", 0.04, True),
    ("Pension", 0.05, True),
    ("Investment", 0.02, False),
    ("Mortgage", 0.01, True),
]
# Campaign arms and their weights.
CAMPAIGN_ARMS = {"A": 5, "B": 3, "C": 2}
CAMPAIGN_SEED = 42
# Consultation sampling rate per channel; other channels are not sampled.
CHANNEL_RATES = {"referral": 0.01, "web": 0.05, "partner": 0.02, "event": 0.10}
SAMPLE_SEED = 7


def normalize_missing(spark: SparkSession, base_path: str) -> DataFrame:
    return load.normalize_missing(tables(spark, base_path).contracts)


def conform_contracts(spark: SparkSession, base_path: str) -> DataFrame:
    return load.conform_schema(tables(spark, base_path).contracts, SOURCES["fact_contracts"][1])


def contract_constraint_check(spark: SparkSession, base_path: str) -> DataFrame:
    """Declared not-null, length and key rules over the raw fact and its three masters."""
    t = tables(spark, base_path)
    out = None
    for raw_name, spec in SOURCES.values():
        part = load.check_constraints(getattr(t, raw_name), spec, table_name=raw_name)
        out = part if out is None else out.unionByName(part)
    return out


def orphan_keys(spark: SparkSession, base_path: str) -> DataFrame:
    t = tables(spark, base_path)
    return load.find_orphans(t.contracts, [
        ("adviser_sk", t.adviser_roster.select("adviser_sk")),
        ("client_sk", t.client_profiles.select("client_sk")),
        ("product_sk", t.product_catalog.select("product_sk")),
        ("signing_date_sk", is_calendar_key("signing_date_sk")),
    ])


def client_surrogate_keys(spark: SparkSession, base_path: str) -> DataFrame:
    return load.assign_keys(tables(spark, base_path).client_profiles, "client_id", "CUS-", 9)


def derive_measures(spark: SparkSession, base_path: str) -> DataFrame:
    """Standard commission and monthly premium from each contract's category rule, half-up to cents."""
    t = tables(spark, base_path)
    base = t.contracts.select("contract_sk", "product_sk", money("contract_value").alias("contract_value"),
                              "duration_months").distinct()
    priced = load.derive_measures(base.join(t.product_catalog.select("product_sk", "product_category"), "product_sk"),
                                  CATEGORY_RULES, "product_category", "contract_value", "duration_months")
    return priced.select("contract_sk", "product_category", "standard_commission", "premium_monthly")


def weighted_assignment(spark: SparkSession, base_path: str) -> DataFrame:
    return load.weighted_assign(tables(spark, base_path).client_profiles, "client_sk", CAMPAIGN_ARMS, CAMPAIGN_SEED)


def stratified_sample(spark: SparkSession, base_path: str) -> DataFrame:
    c = tables(spark, base_path).consultations
    return load.sample_by_rate(c, "consultation_id", stratum("channel"), CHANNEL_RATES, SAMPLE_SEED)


# Reference SQL (DuckDB) for the loading jobs.  NaN is recognised by its text
# form, which DuckDB keeps when filters are pushed into the Parquet scan, and
# the premium is rounded half-up in integer cents because DuckDB divides
# decimals in floating point.
def _nan_null(col: str) -> str:
    return f"CASE WHEN CAST({col} AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE {col} END"


NORMALIZE_MISSING_SQL = f"""
SELECT * REPLACE ({_nan_null('contract_value')} AS contract_value, {_nan_null('commission')} AS commission,
                  {_nan_null('premium_monthly')} AS premium_monthly)
FROM contracts
"""

CONFORM_CONTRACTS_SQL = """
SELECT contract_sk, contract_id, adviser_sk, client_sk, product_sk, signing_date_sk,
       TRY_CAST(contract_value AS DECIMAL(18,2)) AS contract_value, TRY_CAST(commission AS DECIMAL(18,2)) AS commission,
       TRY_CAST(premium_monthly AS DECIMAL(18,2)) AS premium_monthly, duration_months, status
FROM contracts
"""

ORPHAN_KEYS_SQL = """
WITH cal AS (SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS k
             FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 DAY)))
SELECT 'adviser_sk' AS foreign_key, CAST(adviser_sk AS BIGINT) AS key_value, count(*) AS fact_rows FROM contracts
WHERE adviser_sk IS NOT NULL AND adviser_sk NOT IN (SELECT adviser_sk FROM adviser_roster WHERE adviser_sk IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'client_sk', client_sk, count(*) FROM contracts
WHERE client_sk IS NOT NULL AND client_sk NOT IN (SELECT client_sk FROM client_profiles WHERE client_sk IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'product_sk', product_sk, count(*) FROM contracts
WHERE product_sk IS NOT NULL AND product_sk NOT IN (SELECT product_sk FROM product_catalog WHERE product_sk IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'signing_date_sk', signing_date_sk, count(*) FROM contracts
WHERE signing_date_sk IS NOT NULL AND signing_date_sk NOT IN (SELECT k FROM cal) GROUP BY 2
"""

CLIENT_SURROGATE_KEYS_SQL = """
SELECT client_id, row_number() OVER (ORDER BY client_id COLLATE "binary") AS new_sk,
       'CUS-' || lpad(CAST(row_number() OVER (ORDER BY client_id COLLATE "binary") AS VARCHAR), 9, '0') AS new_id
FROM (SELECT DISTINCT client_id FROM client_profiles WHERE client_id IS NOT NULL)
"""

DERIVE_MEASURES_SQL = """
WITH b AS (
  SELECT DISTINCT contract_sk, product_sk, TRY_CAST(contract_value AS DECIMAL(18,2)) AS v, duration_months FROM contracts
), r AS (
  SELECT * FROM (VALUES ('Insurance', 0.04, true), ('Pension', 0.05, true), ('Investment', 0.02, false),
                        ('Mortgage', 0.01, true)) t(product_category, rate, has_premium)
)
SELECT b.contract_sk, p.product_category, round(b.v * CAST(r.rate AS DECIMAL(4,2)), 2) AS standard_commission,
       CASE WHEN r.has_premium AND b.duration_months <> 0 THEN
         sign(b.v) * ((abs(CAST(b.v * 100 AS BIGINT)) * 2 + abs(b.duration_months)) // (2 * abs(b.duration_months)))
         * sign(b.duration_months) / 100.0 END AS premium_monthly
FROM b JOIN product_catalog p USING (product_sk) JOIN r USING (product_category)
"""

WEIGHTED_ASSIGNMENT_SQL = """
WITH u AS (
  SELECT client_sk, CAST(('0x' || substr(md5('42:' || CAST(client_sk AS VARCHAR)), 1, 13)) AS BIGINT) / pow(2, 52) AS u
  FROM (SELECT DISTINCT client_sk FROM client_profiles)
)
SELECT client_sk, u, CASE WHEN u < 0.5 THEN 'A' WHEN u < 0.8 THEN 'B' ELSE 'C' END AS arm FROM u
"""

STRATIFIED_SAMPLE_SQL = """
WITH c AS (
  SELECT consultation_id, any_value(lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g'))) AS stratum
  FROM consultations GROUP BY 1
), u AS (
  SELECT *, CAST(('0x' || substr(md5('7:' || CAST(consultation_id AS VARCHAR)), 1, 13)) AS BIGINT) / pow(2, 52) AS u FROM c
)
SELECT consultation_id, stratum, u FROM u
WHERE u < CASE stratum WHEN 'referral' THEN 0.01 WHEN 'web' THEN 0.05 WHEN 'partner' THEN 0.02 WHEN 'event' THEN 0.10 ELSE 0 END
"""


def _constraint_sql() -> str:
    """One SELECT per declared rule over the raw tables, from the warehouse specification."""
    parts = []
    for raw, spec in SOURCES.values():
        for c in spec.columns:
            if not c.nullable:
                missing = f"{c.name} IS NULL" if c.data_type not in ("decimal(18,2)",) else \
                    f"({c.name} IS NULL OR CAST({c.name} AS VARCHAR) ILIKE '%nan%')"
                parts.append(f"SELECT '{raw}' AS table_name, 'not_null' AS rule, '{c.name}' AS column_name, "
                             f"count(*) FILTER (WHERE {missing}) AS violations FROM {raw}")
            if c.max_length is not None:
                parts.append(f"SELECT '{raw}', 'max_length', '{c.name}', "
                             f"count(*) FILTER (WHERE length({c.name}) > {c.max_length}) FROM {raw}")
        for rule, key in [("primary_key", spec.primary_key)] + [("unique", u) for u in spec.unique]:
            parts.append(f"SELECT '{raw}', '{rule}', '{key}', count(*) FROM "
                         f"(SELECT {key} FROM {raw} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")
    return "\nUNION ALL ".join(parts)


CONTRACT_CONSTRAINT_CHECK_SQL = _constraint_sql()
