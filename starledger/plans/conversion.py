"""Consultation conversion: stratified rates, Simpson reversals, beliefs and running rates.

A trial is a consultation with a recorded outcome; a success is an outcome
that reads ``signed`` (trimmed, any case).  The stratum is the channel in
lower case without surrounding white space.  Repeated rows count once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.cleaning import outcome_is, stratum, trim_space
from starledger.functions.distributions import poisson_log_tail
from starledger.operators import bayes, rates, sequences
from starledger.operators import distributions as dist
from starledger.plans.common import tables

# Advisers compared side by side by channel_strata_comparison.
ADVISER_A = 7
ADVISER_B = 13
# Buyer belief: prior, P(declined | buyer), P(declined | not a buyer).
BELIEF_PRIOR = 0.2
P_DECLINED_BUYER = 0.55
P_DECLINED_OTHER = 0.92
# Reach: success chance per attempt for a likely buyer and for anyone else.
P_FIT = 0.45
P_OTHER = 0.08


def consultations(spark: SparkSession, base_path: str) -> DataFrame:
    """Distinct consultations (rows equal in consultation_id are copies)."""
    return tables(spark, base_path).consultations.dropDuplicates(["consultation_id"])


def adviser_counts(spark: SparkSession, base_path: str) -> DataFrame:
    c = consultations(spark, base_path)
    return rates.stratum_counts(c, "adviser_sk", stratum("channel"), outcome_is("outcome", "signed"),
                                F.col("outcome").isNotNull())


def channel_strata_comparison(spark: SparkSession, base_path: str) -> DataFrame:
    return rates.compare_strata(adviser_counts(spark, base_path), ADVISER_A, ADVISER_B)


def pooled_conversion_rates(spark: SparkSession, base_path: str) -> DataFrame:
    out = rates.pooled_rates(adviser_counts(spark, base_path))
    return out.select(F.col("entity").cast("int").alias("adviser_sk"), "successes", "trials", "pooled_rate",
                      "mean_stratum_rate", "n_strata")


def conversion_rate_decomposition(spark: SparkSession, base_path: str) -> DataFrame:
    out = rates.rate_decomposition(adviser_counts(spark, base_path))
    return out.withColumnRenamed("entity", "adviser_sk")


def simpson_reversals(spark: SparkSession, base_path: str) -> DataFrame:
    out = rates.simpson_reversals(adviser_counts(spark, base_path), min_shared=2)
    return out.select(F.col("stratum_winner").cast("int"), F.col("pooled_winner").cast("int"), "n_shared_strata",
                      "stratum_winner_pooled_rate", "pooled_winner_pooled_rate")


def prospect_belief_trajectory(spark: SparkSession, base_path: str) -> DataFrame:
    c = consultations(spark, base_path).where(F.col("client_sk").isNotNull())
    return bayes.belief_trajectory(
        c, "client_sk", ["held_at", "consultation_id"], "consultation_id",
        negative=outcome_is("outcome", "declined"), prior=BELIEF_PRIOR,
        p_neg_given_h=P_DECLINED_BUYER, p_neg_given_not=P_DECLINED_OTHER,
        step_filter=F.col("outcome").isNotNull(),
    ).select("client_sk", "step", "consultation_id", "belief")


def channel_reach_curve(spark: SparkSession, base_path: str) -> DataFrame:
    """Per acquisition channel: prior = share of clients with a signed consultation, then the reach curve."""
    t = tables(spark, base_path)
    clients = t.client_profiles.select("client_sk", trim_space("acquisition_channel").alias("channel")).dropDuplicates(
        ["client_sk"])
    signed = consultations(spark, base_path).where(outcome_is("outcome", "signed")).select("client_sk").distinct() \
        .withColumn("_signed", F.lit(1))
    seg = clients.join(signed, "client_sk", "left").groupBy("channel").agg(
        (F.count("_signed") / F.count(F.lit(1))).alias("prior"))
    return bayes.reach_curve(seg, ["channel"], "prior", P_FIT, P_OTHER, 20, 0.8).select(
        "channel", F.col("n").cast("int").alias("n"), "prior", "rate", "reach", "attempts_needed")


def prospect_scoring(spark: SparkSession, base_path: str) -> DataFrame:
    """Score every client without a contract: how likely they buy, and how many contacts that takes.

    The prior is the share of the client's city and channel with a signed
    consultation; the client's own outcomes update it.
    """
    t = tables(spark, base_path)
    segment = ["city", "acquisition_channel"]
    clients = t.client_profiles.select("client_sk", *segment).dropDuplicates(["client_sk"])
    held = consultations(spark, base_path).where(F.col("client_sk").isNotNull() & F.col("outcome").isNotNull())
    evidence = bayes.log_likelihood_ratio(stratum("outcome"), {"declined": (P_DECLINED_BUYER, P_DECLINED_OTHER)},
                                          default=(1 - P_DECLINED_BUYER, 1 - P_DECLINED_OTHER))
    record = held.groupBy("client_sk").agg(F.count("*").alias("n_outcomes"), F.sum(evidence).alias("_evidence"),
                                           F.max(outcome_is("outcome", "signed")).alias("_signed"))
    known = clients.join(record, "client_sk", "left")
    priors = known.groupBy(*segment).agg((F.count_if("_signed") / F.count("*")).alias("prior"))
    prospects = known.join(t.contracts.select("client_sk").distinct(), "client_sk", "left_anti")
    belief = bayes.updated_belief(F.col("prior"), F.coalesce("_evidence", F.lit(0.0)))
    scored = dist.with_group_values(prospects, priors, segment).select(
        "client_sk", "prior", F.coalesce("n_outcomes", F.lit(0)).cast("long").alias("n_outcomes"), belief.alias("belief"))
    rate = F.lit(P_FIT) * F.col("belief") + F.lit(P_OTHER) * (F.lit(1.0) - F.col("belief"))
    return scored.withColumn("rate", rate).withColumn(
        "attempts_needed", F.ceil(F.lit(math.log(1 - 0.8)) / F.log(F.lit(1.0) - F.col("rate"))).cast("int"))


def regional_adviser_league(spark: SparkSession, base_path: str) -> DataFrame:
    """Rank advisers within their region by conversion, as measured and as if all had the region's channel mix.

    ``masked_wins`` counts colleagues who convert worse in every shared channel
    and yet better overall.
    """
    roster = tables(spark, base_path).adviser_roster.select(F.col("adviser_sk").alias("entity"), "region")
    counts = adviser_counts(spark, base_path).join(roster, "entity")
    masked = rates.simpson_reversals(counts, min_shared=2, by=["region"]).groupBy(
        F.col("stratum_winner").alias("entity")).agg(F.count("*").alias("masked_wins"))
    place = lambda rate: F.rank().over(Window.partitionBy("region").orderBy(F.round(rate, 9).desc()))
    return rates.standardised_rates(counts, ["region"]).join(masked, "entity", "left").select(
        "region", F.col("entity").alias("adviser_sk"), "trials", "pooled_rate", "adjusted_rate",
        place("pooled_rate").alias("pooled_rank"), place("adjusted_rate").alias("adjusted_rank"),
        F.coalesce("masked_wins", F.lit(0)).cast("long").alias("masked_wins"))


SURGE_FROM, SURGE_DAYS = "2020-01-01", 2557


def consultation_surge_days(spark: SparkSession, base_path: str) -> DataFrame:
    """Days on which a region held more consultations than a Poisson model with its mean explains.

    A day counts if chance alone would bring fewer than one such day in the
    whole span.  Days without consultations lower the mean.
    """
    roster = tables(spark, base_path).adviser_roster.select("adviser_sk", "region")
    day = F.col("held_at").cast("date")
    held = consultations(spark, base_path).groupBy("adviser_sk", day.alias("day")).agg(F.count("*").alias("n"))
    within = F.date_diff("day", F.lit(SURGE_FROM).cast("date")).between(0, SURGE_DAYS - 1)
    counts = held.where(within).join(roster, "adviser_sk").groupBy("region", "day").agg(F.sum("n").alias("consultations"))
    model = counts.groupBy("region").agg((F.sum("consultations") / SURGE_DAYS).alias("expected"),
                                         (F.sum(F.col("consultations") * F.col("consultations")) / SURGE_DAYS).alias("_square"))
    high = dist.with_group_values(counts, model, ["region"]).where("consultations > expected")
    tail = high.withColumn("_tail", poisson_log_tail(F.col("consultations"), F.col("expected")))
    return tail.where(F.col("_tail") < -math.log(SURGE_DAYS)).select(
        "region", "day", "consultations", "expected", (-F.col("_tail") / math.log(10)).alias("surprise"),
        ((F.col("_square") - F.col("expected") * F.col("expected")) / F.col("expected")).alias("dispersion"))


def consultation_count_frequencies(spark: SparkSession, base_path: str) -> DataFrame:
    c = tables(spark, base_path).consultations.where(F.col("client_sk").isNotNull())
    per_client = c.groupBy("client_sk").agg(F.count_distinct("consultation_id").alias("c"))
    return dist.count_frequencies(per_client, "c")


def _with_outcome(spark: SparkSession, base_path: str) -> DataFrame:
    c = consultations(spark, base_path).where(F.col("outcome").isNotNull())
    return c.withColumn("_signed", outcome_is("outcome", "signed"))


def consultation_running_tally(spark: SparkSession, base_path: str) -> DataFrame:
    c = _with_outcome(spark, base_path).select("adviser_sk", "held_at", "consultation_id", "_signed")
    return sequences.running_tally(c, ["adviser_sk"], ["held_at", "consultation_id"], "_signed",
                                   keep=["consultation_id"]).select(
        "consultation_id", "adviser_sk", "signed_before", "other_before", "imbalance", "trailing")


def conversion_running_mean(spark: SparkSession, base_path: str) -> DataFrame:
    c = _with_outcome(spark, base_path).select(
        stratum("channel").alias("channel"), "held_at", "consultation_id",
        F.when(F.col("_signed"), 1.0).otherwise(0.0).alias("x"))
    return sequences.running_mean(c, ["channel"], ["held_at", "consultation_id"], "x", keep=["consultation_id"]).select(
        "channel", "k", "consultation_id", "running_rate", "abs_error", "rel_error", "band_low", "band_high")


def approx_distinct_clients_monthly(spark: SparkSession, base_path: str) -> DataFrame:
    """Distinct clients with a consultation per month by HyperLogLog++ (1% relative error)."""
    c = tables(spark, base_path).consultations.where(F.col("client_sk").isNotNull())
    return c.groupBy(F.trunc(F.col("held_at").cast("date"), "month").alias("month")).agg(
        F.approx_count_distinct("client_sk", 0.01).cast("double").alias("approx_clients"))


# Reference SQL (DuckDB) for the conversion measures.
_COUNTS = """
WITH c AS (SELECT DISTINCT * FROM consultations),
t AS (
  SELECT adviser_sk, lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')) AS stratum,
         count(*) FILTER (WHERE outcome IS NOT NULL) AS trials,
         count(*) FILTER (WHERE lower(regexp_replace(outcome, '^\\s+|\\s+$', '', 'g')) = 'signed') AS successes
  FROM c GROUP BY 1, 2
),
k AS (SELECT * FROM t WHERE trials > 0)
"""

CHANNEL_STRATA_COMPARISON_SQL = _COUNTS + """
, a AS (SELECT * FROM k WHERE adviser_sk = 7), b AS (SELECT * FROM k WHERE adviser_sk = 13)
SELECT coalesce(a.stratum, b.stratum) AS stratum, coalesce(a.successes, 0) AS a_successes, coalesce(a.trials, 0) AS a_trials,
       a.successes / a.trials AS a_rate, coalesce(b.successes, 0) AS b_successes, coalesce(b.trials, 0) AS b_trials,
       b.successes / b.trials AS b_rate,
       CASE WHEN a.trials > 0 AND b.trials > 0 AND a.successes * b.trials > b.successes * a.trials THEN 'a' ELSE 'b' END AS winner
FROM a FULL JOIN b ON a.stratum = b.stratum
"""

POOLED_CONVERSION_RATES_SQL = _COUNTS + """
SELECT adviser_sk, sum(successes) AS successes, sum(trials) AS trials, sum(successes) / sum(trials) AS pooled_rate,
       avg(successes / trials) AS mean_stratum_rate, count(*) AS n_strata
FROM k GROUP BY 1
"""

CONVERSION_RATE_DECOMPOSITION_SQL = _COUNTS + """
SELECT adviser_sk, stratum, trials, successes, trials / sum(trials) OVER (PARTITION BY adviser_sk) AS trial_share,
       sum(trials) OVER (PARTITION BY adviser_sk ORDER BY stratum ROWS UNBOUNDED PRECEDING)
         / sum(trials) OVER (PARTITION BY adviser_sk) AS cumulative_share,
       successes / trials AS stratum_rate,
       trials / sum(trials) OVER (PARTITION BY adviser_sk) * (successes / trials) AS contribution
FROM k
"""

SIMPSON_REVERSALS_SQL = _COUNTS + """
SELECT x.adviser_sk AS stratum_winner, y.adviser_sk AS pooled_winner, count(*) AS n_shared_strata,
       sum(x.successes) / sum(x.trials) AS stratum_winner_pooled_rate,
       sum(y.successes) / sum(y.trials) AS pooled_winner_pooled_rate
FROM k x JOIN k y ON x.stratum = y.stratum AND x.adviser_sk <> y.adviser_sk
GROUP BY 1, 2
HAVING count(*) >= 2 AND bool_and(x.successes * y.trials > y.successes * x.trials)
   AND sum(x.successes) * sum(y.trials) < sum(y.successes) * sum(x.trials)
"""

PROSPECT_BELIEF_TRAJECTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM consultations WHERE client_sk IS NOT NULL),
s AS (
  SELECT client_sk, consultation_id,
         row_number() OVER (PARTITION BY client_sk ORDER BY held_at, consultation_id) AS step,
         sum(CASE WHEN lower(regexp_replace(outcome, '^\\s+|\\s+$', '', 'g')) = 'declined' THEN ln(0.55 / 0.92)
                  ELSE ln(0.45 / 0.08) END)
           OVER (PARTITION BY client_sk ORDER BY held_at, consultation_id ROWS UNBOUNDED PRECEDING) AS llr
  FROM c WHERE outcome IS NOT NULL
)
SELECT DISTINCT client_sk, 0 AS step, NULL::BIGINT AS consultation_id, 0.2 AS belief FROM c
UNION ALL
SELECT client_sk, step::INTEGER, consultation_id, 1 / (1 + exp(-(ln(0.2 / 0.8) + llr))) FROM s
"""

CHANNEL_REACH_CURVE_SQL = """
WITH cl AS (SELECT DISTINCT client_sk, regexp_replace(acquisition_channel, '^\\s+|\\s+$', '', 'g') AS channel FROM client_profiles),
signed AS (
  SELECT DISTINCT client_sk FROM consultations
  WHERE lower(regexp_replace(outcome, '^\\s+|\\s+$', '', 'g')) = 'signed'
),
p AS (
  SELECT channel, count(s.client_sk) / count(*) AS prior FROM cl LEFT JOIN signed s USING (client_sk) GROUP BY 1
),
r AS (SELECT channel, prior, prior * 0.45 + (1 - prior) * 0.08 AS rate FROM p)
SELECT channel, n::INTEGER AS n, prior, rate, 1 - pow(1 - rate, n) AS reach,
       ceil(ln(1 - 0.8) / ln(1 - rate))::INTEGER AS attempts_needed
FROM r, range(1, 21) t(n)
"""

CONSULTATION_COUNT_FREQUENCIES_SQL = """
WITH per AS (SELECT client_sk, count(DISTINCT consultation_id) AS c FROM consultations WHERE client_sk IS NOT NULL GROUP BY 1),
span AS (SELECT range AS k FROM range((SELECT min(c) FROM per), (SELECT max(c) FROM per) + 1))
SELECT span.k, count(per.c) AS clients, count(per.c) / (SELECT count(*) FROM per) AS frequency
FROM span LEFT JOIN per ON per.c = span.k GROUP BY 1
"""

CONSULTATION_RUNNING_TALLY_SQL = """
WITH c AS (SELECT DISTINCT * FROM consultations WHERE outcome IS NOT NULL),
x AS (
  SELECT consultation_id, adviser_sk,
         coalesce(sum(CASE WHEN lower(regexp_replace(outcome, '^\\s+|\\s+$', '', 'g')) = 'signed' THEN 1 ELSE 0 END)
           OVER (PARTITION BY adviser_sk ORDER BY held_at, consultation_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS signed_before,
         row_number() OVER (PARTITION BY adviser_sk ORDER BY held_at, consultation_id) - 1 AS before
  FROM c
)
SELECT consultation_id, adviser_sk, signed_before, before - signed_before AS other_before,
       signed_before - (before - signed_before) AS imbalance,
       CASE WHEN signed_before < before - signed_before THEN 'signed'
            WHEN signed_before > before - signed_before THEN 'other' ELSE 'tie' END AS trailing
FROM x
"""

CONVERSION_RUNNING_MEAN_SQL = """
WITH c AS (
  SELECT DISTINCT consultation_id, held_at, lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')) AS channel,
         CASE WHEN lower(regexp_replace(outcome, '^\\s+|\\s+$', '', 'g')) = 'signed' THEN 1.0 ELSE 0.0 END AS x
  FROM consultations WHERE outcome IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY channel ORDER BY held_at, consultation_id) AS k,
         avg(x) OVER (PARTITION BY channel ORDER BY held_at, consultation_id ROWS UNBOUNDED PRECEDING) AS running_rate,
         avg(x) OVER (PARTITION BY channel) AS target
  FROM c
)
SELECT channel, k, consultation_id, running_rate, abs(running_rate - target) AS abs_error,
       CASE WHEN target = 0 THEN NULL ELSE abs(running_rate - target) / target END AS rel_error,
       target - 1 / sqrt(k) AS band_low, target + 1 / sqrt(k) AS band_high
FROM r
"""

PROSPECT_SCORING_SQL = """
WITH c AS (
  SELECT client_sk, count(*) AS n,
         sum(CASE WHEN o = 'declined' THEN ln(0.55 / 0.92) ELSE ln(0.45 / 0.08) END) AS llr, bool_or(o = 'signed') AS signed
  FROM (SELECT client_sk, lower(regexp_replace(outcome, '^\\s+|\\s+$', '', 'g')) AS o
        FROM (SELECT DISTINCT * FROM consultations) WHERE client_sk IS NOT NULL AND outcome IS NOT NULL)
  GROUP BY 1
), k AS (
  SELECT client_sk, city, acquisition_channel, coalesce(n, 0) AS n_outcomes, coalesce(llr, 0) AS llr,
         avg(CASE WHEN signed THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY city, acquisition_channel) AS prior
  FROM (SELECT DISTINCT client_sk, city, acquisition_channel FROM client_profiles) LEFT JOIN c USING (client_sk)
), b AS (
  SELECT *, CASE WHEN prior IN (0, 1) THEN prior ELSE 1 / (1 + exp(-ln(prior / (1 - prior)) - llr)) END AS belief
  FROM k WHERE client_sk NOT IN (SELECT client_sk FROM contracts)
)
SELECT client_sk, prior, n_outcomes, belief, 0.45 * belief + 0.08 * (1 - belief) AS rate,
       ceil(ln(0.2) / ln(1 - (0.45 * belief + 0.08 * (1 - belief))))::INTEGER AS attempts_needed
FROM b
"""

REGIONAL_ADVISER_LEAGUE_SQL = _COUNTS + """
, g AS (SELECT k.*, r.region FROM k JOIN adviser_roster r USING (adviser_sk)),
w AS (SELECT region, stratum, sum(trials) AS weight FROM g GROUP BY 1, 2),
a AS (
  SELECT region, adviser_sk, sum(trials) AS trials, sum(successes) / sum(trials) AS pooled_rate,
         sum(weight * successes / trials) / sum(weight) AS adjusted_rate
  FROM g JOIN w USING (region, stratum) GROUP BY 1, 2
), s AS (
  SELECT x.adviser_sk, y.adviser_sk AS other
  FROM g x JOIN g y ON x.stratum = y.stratum AND x.region = y.region AND x.adviser_sk <> y.adviser_sk
  GROUP BY 1, 2
  HAVING count(*) >= 2 AND bool_and(x.successes * y.trials > y.successes * x.trials)
     AND sum(x.successes) * sum(y.trials) < sum(y.successes) * sum(x.trials)
)
SELECT a.*, rank() OVER (PARTITION BY region ORDER BY round(pooled_rate, 9) DESC) AS pooled_rank,
       rank() OVER (PARTITION BY region ORDER BY round(adjusted_rate, 9) DESC) AS adjusted_rank,
       (SELECT count(*) FROM s WHERE s.adviser_sk = a.adviser_sk) AS masked_wins
FROM a
"""

CONSULTATION_SURGE_DAYS_SQL = """
WITH c AS (
  SELECT region, CAST(held_at AS DATE) AS day, count(*) AS n
  FROM (SELECT DISTINCT * FROM consultations) JOIN adviser_roster USING (adviser_sk)
  WHERE CAST(held_at AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2026-12-31' GROUP BY 1, 2
), m AS (SELECT region, sum(n) / 2557 AS expected, sum(n * n) / 2557 AS square FROM c GROUP BY 1),
t AS (
  SELECT region, day, n, expected, square,
         n * ln(expected) - expected - lgamma(n + 1) + ln(list_sum(list_transform(range(0, 400), lambda j:
           exp(j * ln(expected) - lgamma(n + 1 + j) + lgamma(n + 1))))) AS tail
  FROM c JOIN m USING (region) WHERE n > expected
)
SELECT region, day, n AS consultations, expected, -tail / ln(10) AS surprise, (square - expected * expected) / expected AS dispersion
FROM t WHERE 2557 * exp(tail) < 1
"""
