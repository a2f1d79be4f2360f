"""Distribution of contract values and commissions per product category."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.calendar import is_calendar_key
from starledger.functions.cleaning import is_cancelled, money, nan_to_null
from starledger.operators import bayes
from starledger.operators import distributions as dist
from starledger.operators import inequality as ineq
from starledger.operators.ordered import rank_rows
from starledger.operators.sequences import error_scaling, running_median, running_medians
from starledger.plans.common import tables
from starledger.session import durable_root
from starledger.sources.versioned import publish

CAT = ["product_category"]


def category_values(spark: SparkSession, base_path: str) -> DataFrame:
    """contract_value of distinct contract rows with a known product; NULL and NaN out."""
    t = tables(spark, base_path)
    fact = t.contracts.distinct()
    cats = t.product_catalog.select("product_sk", "product_category")
    return fact.join(cats, "product_sk").select(
        "product_category", "contract_sk", nan_to_null("contract_value").alias("contract_value"),
        nan_to_null("commission").alias("commission")).where(F.col("contract_value").isNotNull())


def contract_value_moments(spark: SparkSession, base_path: str) -> DataFrame:
    return dist.moments(category_values(spark, base_path), CAT, "contract_value")


def contract_value_histogram(spark: SparkSession, base_path: str) -> DataFrame:
    return dist.histogram(category_values(spark, base_path), CAT, "contract_value", 20)


def commission_linear_fit(spark: SparkSession, base_path: str) -> DataFrame:
    pts = category_values(spark, base_path).where(F.col("commission").isNotNull())
    return dist.linear_fit(pts, CAT, "contract_value", "commission")


def contract_value_ecdf(spark: SparkSession, base_path: str) -> DataFrame:
    return dist.ecdf(category_values(spark, base_path), CAT, "contract_value", every=100)


def contract_value_tail_trim(spark: SparkSession, base_path: str) -> DataFrame:
    """Report of the 99th-percentile trim; the kept rows are published as the table ``contract_value_trimmed``.

    ``versioned.read_current`` finds it under ``durable_root(spark, "contract_value_trimmed", base_path)``.
    """
    report, kept = dist.trim_tails(category_values(spark, base_path), CAT, "contract_value", 0.99)
    publish(spark, durable_root(spark, "contract_value_trimmed", base_path), {"contract_value_trimmed": kept})
    return report


def signing_sequence(spark: SparkSession, base_path: str):
    """One value per contract in signing order (date, then contract key), ranked 1..n over the whole table."""
    seq = (tables(spark, base_path).contracts
           .select("contract_sk", "signing_date_sk", nan_to_null("contract_value").alias("contract_value"))
           .where(F.col("contract_value").isNotNull()).distinct())
    return rank_rows(seq, [], ["signing_date_sk", "contract_sk"], label="signing-order")


def log_checkpoints(n: int, count: int = 200) -> list[int]:
    """floor(10 ** (j * log10(n) / (count - 1))) for j = 0..count-1, plus n, without repeats."""
    if n <= 0:
        return []
    last = count - 1
    ks = [math.floor(10 ** (j * math.log10(n) / last)) for j in range(count)] + [n]
    return sorted(set(ks))


def contract_value_running_median(spark: SparkSession, base_path: str, checkpoints: int = 200) -> DataFrame:
    """Median of the first k contracts at log-spaced k (and k = n).

    The medians are exact and come from bucketed counting over the signing
    sequence (see ``sequences.running_median``): about one pass over the
    contracts plus a narrow second pass, never a copy per checkpoint.  Only n
    (one number) reaches the driver, to lay out the checkpoints.
    """
    ranked = signing_sequence(spark, base_path)
    first = ranked.sizes.first()
    ks = log_checkpoints(int(first["n"]) if first else 0, checkpoints)
    return running_median(ranked.rows, "rank", "contract_value", ks)


def typical_value_stability(spark: SparkSession, base_path: str, checkpoints: int = 200) -> DataFrame:
    """Per product category, mean and median value of the first k contracts, beside those of all its contracts.

    Whichever settles early can be quoted as typical.  The checkpoints are
    log-spaced within each category.
    """
    t = tables(spark, base_path)
    category = ["product_category"]
    values = (t.contracts.select("contract_sk", "product_sk", "signing_date_sk", nan_to_null("contract_value").alias("value"))
              .where("value IS NOT NULL").join(t.product_catalog.select("product_sk", *category), "product_sk")
              .select("contract_sk", *category, "signing_date_sk", "value").distinct())
    ranked = rank_rows(values, category, ["signing_date_sk", "contract_sk", "value"], sums=["value"], label="category-order")
    steps = F.transform(F.sequence(F.lit(0), F.lit(checkpoints - 2)),
                        lambda j: F.floor(F.pow(F.col("n").cast("double"), j / (checkpoints - 1))))
    ks = ranked.sizes.select(*category, F.explode(F.array_distinct(F.array_append(steps, F.col("n")))).alias("k"))
    medians = running_medians(ranked.rows, category, "rank", "value", ks)
    means = ranked.rows.select(*category, F.col("rank").alias("k"), (F.col("cum_value") / F.col("rank")).alias("running_mean"))
    both = medians.join(means, [*category, "k"]).withColumnRenamed("median", "running_median")
    final = both.groupBy(*category).agg(F.max_by("running_mean", "k").alias("_mean"), F.max_by("running_median", "k").alias("_median"))
    share = lambda a, b: F.when(F.col(b) != 0, F.col(a) / F.col(b))
    return dist.with_group_values(both, final, category).select(
        *category, "k", "running_mean", "running_median", share("running_mean", "_mean").alias("mean_ratio"),
        share("running_median", "_median").alias("median_ratio"))


def contract_value_error_scaling(spark: SparkSession, base_path: str,
                                 sizes=(100, 500, 1000, 5000, 10000, 50000)) -> DataFrame:
    """Std of complete-batch means for each batch size beside 1/sqrt(m) and its rescaled curve."""
    return error_scaling(signing_sequence(spark, base_path).rows, "rank", "contract_value", sizes)


def cancellation_root_cause(spark: SparkSession, base_path: str) -> DataFrame:
    t = tables(spark, base_path)
    fact = t.contracts.distinct().join(t.product_catalog.select("product_sk", "provider"), "product_sk")
    return bayes.root_cause(fact, "provider", is_cancelled(F.col("status")))


def lost_value_attribution(spark: SparkSession, base_path: str) -> DataFrame:
    """Split cancelled contract value by provider, product risk, adviser region and experience, and client channel.

    Contracts without a positive value have none to lose.
    """
    t = tables(spark, base_path)
    fact = t.contracts.distinct().select("product_sk", "adviser_sk", "client_sk", money("contract_value").alias("value"),
                                         is_cancelled("status").alias("cancelled")).where("value > 0")
    # One row per combination of masters meets them, not one per contract.
    fact = fact.groupBy("product_sk", "adviser_sk", "client_sk", "cancelled").agg(F.sum("value").alias("value"))
    known = (fact.join(t.product_catalog.select("product_sk", "provider", "risk_level"), "product_sk", "left")
             .join(t.adviser_roster.select("adviser_sk", "region", "experience_level"), "adviser_sk", "left")
             .join(t.client_profiles.select("client_sk", "acquisition_channel").dropDuplicates(["client_sk"]), "client_sk", "left"))
    causes = bayes.root_causes(known, ["provider", "risk_level", "region", "experience_level", "acquisition_channel"],
                               F.col("cancelled"), "value")
    return causes.select("dimension", "source", F.col("total").cast("decimal(28,2)").alias("total_value"),
                         F.col("failed").cast("decimal(28,2)").alias("cancelled_value"), "share",
                         F.col("failure_rate").alias("loss_rate"), "posterior")


def commission_concentration(spark: SparkSession, base_path: str) -> DataFrame:
    """Per signing year: Gini of commission across advisers and the top-decile share."""
    fact = tables(spark, base_path).contracts.distinct().where(is_calendar_key("signing_date_sk"))
    per = fact.groupBy((F.col("signing_date_sk") / 10000).cast("int").alias("year"), "adviser_sk").agg(
        F.sum(nan_to_null("commission")).alias("commission"))
    ranked = ineq.rank_values(per.where(F.col("commission").isNotNull()), ["year"], "commission", label="concentration")
    g = ineq.gini(ranked, "commission").select("year", F.col("n").alias("advisers"),
                                               F.col("total_assets").alias("total_commission"), "gini")
    top = ineq.top_share_rank(ranked, "commission", 0.1).select("year", F.col("top_share").alias("top_decile_share"))
    return g.join(top, "year").select("year", "advisers", "total_commission", "gini", "top_decile_share")


# Reference SQL (DuckDB) for the contract-value measures.  NaN is recognised
# by its text form: DuckDB drops the isnan() test when it pushes a filter
# into a Parquet scan.
_VALUES = """
WITH d AS (SELECT DISTINCT * FROM contracts),
v0 AS (
  SELECT p.product_category, d.contract_sk,
         CASE WHEN CAST(d.contract_value AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE d.contract_value END AS x,
         CASE WHEN CAST(d.commission AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE d.commission END AS y
  FROM d JOIN product_catalog p USING (product_sk)
),
v AS (SELECT * FROM v0 WHERE x IS NOT NULL)
"""

CONTRACT_VALUE_MOMENTS_SQL = _VALUES + """
SELECT product_category, count(*) AS n, avg(x) AS mean, var_pop(x) AS var_pop, stddev_pop(x) AS std_pop,
       min(x) AS min_value, max(x) AS max_value
FROM v GROUP BY 1
"""

CONTRACT_VALUE_HISTOGRAM_SQL = _VALUES + """
, b AS (
  SELECT product_category, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(*) AS n
  FROM v GROUP BY 1
), e AS (
  SELECT product_category, n, i AS bin, lo + i * ((hi - lo) / 20) AS bin_low,
         CASE WHEN i = 19 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 20) END AS bin_high, (hi - lo) / 20 AS step
  FROM b, range(20) r(i)
)
SELECT e.product_category, e.bin::INTEGER AS bin, e.bin_low, e.bin_high, count(v.x) AS count,
       count(v.x) / (any_value(e.n) * any_value(e.step)) AS density
FROM e LEFT JOIN v ON v.product_category = e.product_category AND v.x >= e.bin_low
  AND (v.x < e.bin_high OR (e.bin = 19 AND v.x <= e.bin_high))
GROUP BY 1, 2, 3, 4
"""

COMMISSION_LINEAR_FIT_SQL = _VALUES + """
SELECT product_category, count(*) AS n,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM v WHERE y IS NOT NULL GROUP BY 1
"""

CONTRACT_VALUE_ECDF_SQL = _VALUES + """
, r AS (SELECT product_category, x, row_number() OVER (PARTITION BY product_category ORDER BY x) AS i,
               count(*) OVER (PARTITION BY product_category) AS n FROM v)
SELECT product_category, i AS rank, x AS value, i / n AS ecdf, 1 - i / n AS ccdf FROM r WHERE (i - 1) % 100 = 0
"""

CONTRACT_VALUE_TAIL_TRIM_SQL = _VALUES + """
, t AS (SELECT product_category, quantile_cont(x, 0.99) AS threshold FROM v GROUP BY 1)
SELECT product_category, threshold, count(*) AS n, count(*) FILTER (WHERE x < threshold) AS kept,
       count(*) FILTER (WHERE x >= threshold) AS tail, count(*) FILTER (WHERE x < threshold) / count(*) AS kept_share,
       count(*) FILTER (WHERE x >= threshold) / count(*) AS tail_share
FROM v JOIN t USING (product_category) GROUP BY 1, 2
"""

_SEQUENCE = """
WITH s0 AS (
  SELECT DISTINCT contract_sk, signing_date_sk,
         CASE WHEN CAST(contract_value AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE contract_value END AS x
  FROM contracts
), s AS (SELECT * FROM s0 WHERE x IS NOT NULL), r AS (SELECT x, row_number() OVER (ORDER BY signing_date_sk, contract_sk) AS rn, count(*) OVER () AS n FROM s)
"""

CONTRACT_VALUE_RUNNING_MEDIAN_SQL = _SEQUENCE + """
, ks AS (
  SELECT DISTINCT k FROM (
    SELECT floor(pow(10, j * log10(n) / 199))::BIGINT AS k FROM (SELECT DISTINCT n FROM r), range(200) t(j)
    UNION ALL SELECT DISTINCT n FROM r)
)
SELECT k, (SELECT median(x) FROM r WHERE rn <= k) AS median FROM ks
"""

CONTRACT_VALUE_ERROR_SCALING_SQL = _SEQUENCE + """
, sizes AS (SELECT * FROM (VALUES (100), (500), (1000), (5000), (10000), (50000)) t(m)),
means AS (
  SELECT m, (rn - 1) // m AS batch, avg(x) AS mean, count(*) AS c FROM r, sizes GROUP BY 1, 2
),
per AS (SELECT m, count(*) AS n_batches, stddev_pop(mean) AS std_of_means FROM means WHERE c = m GROUP BY 1)
SELECT m::INTEGER AS size, n_batches, std_of_means, 1 / sqrt(m) AS inv_sqrt,
       (SELECT std_of_means FROM per WHERE m = 100) * sqrt(100 / m) AS scaled_reference
FROM per
"""

CANCELLATION_ROOT_CAUSE_SQL = """
WITH f AS (
  SELECT p.provider, coalesce(lower(regexp_replace(d.status, '^\\s+|\\s+$', '', 'g')) = 'cancelled', false) AS bad
  FROM (SELECT DISTINCT * FROM contracts) d JOIN product_catalog p USING (product_sk)
), per AS (SELECT provider, count(*) AS contracts, count(*) FILTER (WHERE bad) AS cancelled FROM f GROUP BY 1),
tot AS (SELECT sum(contracts) AS n, sum(cancelled) AS bad FROM per)
SELECT provider, contracts, cancelled, contracts / n AS share, cancelled / contracts AS failure_rate, bad / n AS overall_rate,
       CASE WHEN bad > 0 THEN cancelled / bad END AS posterior
FROM per, tot
"""

COMMISSION_CONCENTRATION_SQL = """
WITH d AS (
  SELECT DISTINCT * FROM contracts
  WHERE try_strptime(CAST(signing_date_sk AS VARCHAR), '%Y%m%d') IS NOT NULL
    AND strftime(try_strptime(CAST(signing_date_sk AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(signing_date_sk AS VARCHAR)
    AND signing_date_sk BETWEEN 20200101 AND 20261231
), per AS (
  SELECT signing_date_sk // 10000 AS year, adviser_sk, sum(CASE WHEN CAST(commission AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE commission END) AS c
  FROM d GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY c) AS i, count(*) OVER (PARTITION BY year) AS n
  FROM per WHERE c IS NOT NULL
)
SELECT year::INTEGER AS year, count(*) AS advisers, sum(c) AS total_commission,
       CASE WHEN sum(c) = 0 THEN NULL ELSE 2 * sum(i * c) / (count(*) * sum(c)) - (count(*) + 1) / count(*) END AS gini,
       CASE WHEN sum(c) = 0 THEN NULL
            ELSE sum(c) FILTER (WHERE i > n - greatest(1, floor(0.1 * n))) / sum(c) END AS top_decile_share
FROM r GROUP BY 1
"""

LOST_VALUE_ATTRIBUTION_SQL = """
WITH f AS (
  SELECT product_sk, adviser_sk, client_sk, TRY_CAST(contract_value AS DECIMAL(18,2)) AS v,
         coalesce(lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'cancelled', false) AS bad
  FROM (SELECT DISTINCT * FROM contracts) WHERE TRY_CAST(contract_value AS DECIMAL(18,2)) > 0
), j AS (
  SELECT v, bad, provider, risk_level, region, experience_level, acquisition_channel
  FROM f LEFT JOIN product_catalog USING (product_sk) LEFT JOIN adviser_roster USING (adviser_sk)
         LEFT JOIN (SELECT DISTINCT client_sk, acquisition_channel FROM client_profiles) USING (client_sk)
), l AS (
  SELECT 'provider' AS dimension, provider AS source, v, bad FROM j UNION ALL SELECT 'risk_level', risk_level, v, bad FROM j
  UNION ALL SELECT 'region', region, v, bad FROM j UNION ALL SELECT 'experience_level', experience_level, v, bad FROM j
  UNION ALL SELECT 'acquisition_channel', acquisition_channel, v, bad FROM j
), s AS (
  SELECT dimension, coalesce(source, 'unknown') AS source, sum(v) AS total_value, coalesce(sum(v) FILTER (WHERE bad), 0) AS cancelled_value
  FROM l GROUP BY 1, 2
)
SELECT *, total_value::DOUBLE / sum(total_value::DOUBLE) OVER (PARTITION BY dimension) AS share,
       cancelled_value::DOUBLE / total_value::DOUBLE AS loss_rate,
       cancelled_value::DOUBLE / nullif(sum(cancelled_value::DOUBLE) OVER (PARTITION BY dimension), 0) AS posterior
FROM s
"""

TYPICAL_VALUE_STABILITY_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY signing_date_sk, contract_sk, value) AS i,
         count(*) OVER (PARTITION BY product_category) AS n
  FROM (SELECT DISTINCT contract_sk, product_category, signing_date_sk, contract_value AS value
        FROM contracts JOIN product_catalog USING (product_sk)
        WHERE contract_value IS NOT NULL AND CAST(contract_value AS VARCHAR) NOT ILIKE '%nan%')
), k AS (
  SELECT DISTINCT product_category, CASE WHEN j = 199 THEN n ELSE floor(pow(n, j / 199))::BIGINT END AS k
  FROM (SELECT DISTINCT product_category, n FROM v), range(0, 200) t(j)
), r AS (
  SELECT product_category, k, avg(value) AS running_mean, median(value) AS running_median
  FROM k JOIN v USING (product_category) WHERE i <= k GROUP BY 1, 2
)
SELECT *, running_mean / nullif(last_value(running_mean) OVER w, 0) AS mean_ratio,
       running_median / nullif(last_value(running_median) OVER w, 0) AS median_ratio
FROM r WINDOW w AS (PARTITION BY product_category ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""
