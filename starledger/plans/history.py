"""What happened to each contract over time: its status periods and the consultation that led to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.cleaning import canon_status, outcome_is, stratum
from starledger.operators.asof import asof_join, latest_earlier
from starledger.plans.common import tables
from starledger.plans.conversion import consultations
from starledger.plans.warehouse import base_statuses


def status_periods(updates: DataFrame) -> DataFrame:
    """``contract_sk, status, valid_from, valid_to`` from status changes ``(contract_sk, changed_at, update_id, status)``.

    Neighbouring changes to the same status (NULL equals NULL) are one period;
    the last period has no end.  Of changes at the same time the one with the
    greatest ``update_id`` counts, so copies of a row do no harm.
    """
    changes = updates.groupBy("contract_sk", "changed_at").agg(
        F.max(F.struct("update_id", "status")).alias("_last")).select("contract_sk", "changed_at", F.col("_last.status").alias("status"))
    changes = latest_earlier(changes, ["contract_sk"], ["changed_at"], ["status"], name="before", label="status-changes")
    starts = changes.where(F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status")))
    periods = latest_earlier(starts.drop("before"), ["contract_sk"], [F.desc("changed_at")], ["changed_at"], name="next",
                             label="status-periods")
    return periods.select("contract_sk", "status", F.col("changed_at").alias("valid_from"),
                          F.col("next.changed_at").alias("valid_to"))


def contract_status_history(spark: SparkSession, base_path: str) -> DataFrame:
    """Which status each known contract had from when until when, by business time."""
    t = tables(spark, base_path)
    updates = t.contract_updates.select("contract_sk", "changed_at", "update_id", canon_status("new_status").alias("status"))
    return status_periods(updates.join(t.contracts.select("contract_sk").distinct(), "contract_sk", "left_semi"))


LAST_DAY = "2026-12-31"


def contract_persistency(spark: SparkSession, base_path: str) -> DataFrame:
    """Per product category, the share of contracts not cancelled at each age in months.

    Contracts still running, and completed ones, count until they drop out of
    sight.  Those that ended without a dated change are left out.
    """
    t = tables(spark, base_path)
    signed = t.contracts.select("contract_sk", "product_sk", "signing_date_sk").join(
        t.product_catalog.select("product_sk", "product_category"), "product_sk").withColumn("_signed", signing_day()).where(
        F.col("_signed").between("2020-01-01", LAST_DAY)).select("contract_sk", "product_category", "_signed").distinct()
    ends = contract_status_history(spark, base_path).where(
        F.col("status").isin("Cancelled", "Completed") & (F.col("valid_from").cast("date") <= LAST_DAY)).groupBy("contract_sk").agg(
        F.min(F.struct("valid_from", "status")).alias("_end"))
    known = signed.join(ends, "contract_sk", "left").join(base_statuses(t.contracts), "contract_sk", "left")
    known = known.where(F.col("_end").isNotNull() | ~F.coalesce(F.col("base_status"), F.lit("")).isin("Cancelled", "Completed"))
    months = lambda day: F.year(day) * 12 + F.month(day)
    until = F.coalesce(F.col("_end.valid_from").cast("date"), F.lit(LAST_DAY).cast("date"))
    ages = known.select("product_category", F.greatest(months(until) - months("_signed"), F.lit(0)).alias("age_months"),
                        F.coalesce(F.col("_end.status") == "Cancelled", F.lit(False)).alias("_cancelled"))
    counts = ages.groupBy("product_category", "age_months").agg(F.count("*").alias("_ended"), F.count_if("_cancelled").alias("cancelled"))
    # From here on there is one row per category and month.
    grid = counts.groupBy("product_category").agg(F.max("age_months").alias("_last")).select(
        "product_category", F.explode(F.sequence(F.lit(0), "_last")).alias("age_months"))
    full = grid.join(counts, ["product_category", "age_months"], "left").fillna(0, ["_ended", "cancelled"])
    by_age = Window.partitionBy("product_category").orderBy("age_months")
    later = by_age.rowsBetween(0, Window.unboundedFollowing)
    full = full.withColumn("at_risk", F.sum("_ended").over(later))
    kept = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, 0))
    return full.select("product_category", "age_months", "at_risk", "cancelled", kept.alias("persistency"))


def signing_day() -> Column:
    """The day that ``signing_date_sk`` (YYYYMMDD) names, NULL if there is none."""
    return F.try_to_date(F.col("signing_date_sk").cast("string"), "yyyyMMdd")


def signing_attribution(spark: SparkSession, base_path: str) -> DataFrame:
    """Credit each signed contract to its client's last consultation up to the signing day.

    A consultation that nobody attended took no place.  Contracts without an
    earlier consultation keep their row, with NULL in its columns.
    """
    signed = tables(spark, base_path).contracts.select("contract_sk", "client_sk", "adviser_sk", "signing_date_sk").distinct()
    signed = signed.withColumn("_day", signing_day()).where(F.col("_day").between("2020-01-01", "2026-12-31")).withColumn(
        "_until", F.date_add("_day", 1).cast("timestamp_ntz"))
    held = consultations(spark, base_path).where(~outcome_is("outcome", "no_show")).select(
        "client_sk", "held_at", "consultation_id", stratum("channel").alias("channel"), F.col("adviser_sk").alias("_adviser"))
    out = asof_join(signed, held, ["client_sk"], "_until", "held_at", ["held_at", "consultation_id", "channel", "_adviser"],
                    order=["consultation_id"], inclusive=False, label="signing-attribution")
    return out.select("contract_sk", "client_sk", "adviser_sk", "signing_date_sk", "match.consultation_id", "match.channel",
                      F.date_diff("_day", F.col("match.held_at").cast("date")).alias("days_before"),
                      (F.col("match._adviser") == F.col("adviser_sk")).alias("same_adviser"))


# Reference SQL (DuckDB) for status periods and attributed signings.
CONTRACT_STATUS_HISTORY_SQL = """
WITH u AS (
  SELECT contract_sk, changed_at, update_id,
         CASE lower(regexp_replace(new_status, '^\\s+|\\s+$', '', 'g')) WHEN 'active' THEN 'Active'
              WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled' END AS status
  FROM (SELECT DISTINCT * FROM contract_updates) WHERE contract_sk IN (SELECT contract_sk FROM contracts)
), c AS (
  SELECT *, row_number() OVER (PARTITION BY contract_sk, changed_at ORDER BY update_id DESC) AS place FROM u
), l AS (
  SELECT *, lag(status) OVER w AS before, row_number() OVER w AS k FROM c WHERE place = 1
  WINDOW w AS (PARTITION BY contract_sk ORDER BY changed_at)
)
SELECT contract_sk, status, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY contract_sk ORDER BY changed_at) AS valid_to
FROM l WHERE k = 1 OR status IS DISTINCT FROM before
"""

SIGNING_ATTRIBUTION_SQL = """
WITH s AS (
  SELECT DISTINCT contract_sk, client_sk, adviser_sk, signing_date_sk,
         CAST(try_strptime(CAST(signing_date_sk AS VARCHAR), '%Y%m%d') AS DATE) AS day
  FROM contracts
), c AS (
  SELECT DISTINCT * FROM consultations
  WHERE client_sk IS NOT NULL AND lower(regexp_replace(coalesce(outcome, ''), '^\\s+|\\s+$', '', 'g')) <> 'no_show'
), j AS (
  SELECT s.*, c.consultation_id, c.channel, c.held_at, c.adviser_sk AS holder,
         row_number() OVER (PARTITION BY s.contract_sk, s.client_sk, s.adviser_sk, s.signing_date_sk
                            ORDER BY c.held_at DESC NULLS LAST, c.consultation_id DESC) AS place
  FROM s LEFT JOIN c ON c.client_sk = s.client_sk AND CAST(c.held_at AS DATE) <= s.day
  WHERE s.day BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
)
SELECT contract_sk, client_sk, adviser_sk, signing_date_sk, consultation_id,
       lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')) AS channel, day - CAST(held_at AS DATE) AS days_before,
       holder = adviser_sk AS same_adviser
FROM j WHERE place = 1
"""

CONTRACT_PERSISTENCY_SQL = f"""
WITH hist AS ({CONTRACT_STATUS_HISTORY_SQL}),
e AS (
  SELECT contract_sk, min(valid_from) AS ended, arg_min(status, valid_from) AS how
  FROM hist WHERE status IN ('Cancelled', 'Completed') AND CAST(valid_from AS DATE) <= DATE '2026-12-31' GROUP BY 1
), b AS (
  SELECT contract_sk, CASE WHEN count(DISTINCT coalesce(s, '?')) = 1 THEN any_value(s) END AS base FROM (
    SELECT contract_sk, CASE WHEN lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) IN ('active', 'completed', 'cancelled')
                             THEN lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) END AS s FROM contracts) GROUP BY 1
), s AS (
  SELECT DISTINCT contract_sk, product_category, CAST(try_strptime(CAST(signing_date_sk AS VARCHAR), '%Y%m%d') AS DATE) AS day
  FROM contracts JOIN product_catalog USING (product_sk)
), a AS (
  SELECT product_category, how = 'Cancelled' AS cancelled,
         greatest(0, datediff('month', day, coalesce(CAST(ended AS DATE), DATE '2026-12-31'))) AS age
  FROM s LEFT JOIN e USING (contract_sk) LEFT JOIN b USING (contract_sk)
  WHERE day BETWEEN DATE '2020-01-01' AND DATE '2026-12-31' AND (ended IS NOT NULL OR coalesce(base, '') NOT IN ('completed', 'cancelled'))
), g AS (
  SELECT product_category, unnest(range(0, max(age) + 1)) AS m FROM a GROUP BY 1
), r AS (
  SELECT product_category, m AS age_months, count(*) FILTER (WHERE age >= m) AS at_risk, count(*) FILTER (WHERE age = m AND cancelled) AS cancelled
  FROM g JOIN a USING (product_category) GROUP BY 1, 2
)
SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY product_category ORDER BY age_months) AS persistency FROM r
"""
