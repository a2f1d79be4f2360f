"""Compliance screening quality: confusion matrices, posteriors, stability and score bins.

A reviewed screening has a non-NULL ``confirmed``; ``flagged`` is the rule's
verdict and ``confirmed`` the truth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.distributions import beta_quantile, cauchy_quantile
from starledger.operators import bayes
from starledger.operators import distributions as dist
from starledger.operators.ordered import group_table, rank_rows
from starledger.plans.common import tables

# Stated rule quality: prevalence of truly suspicious contracts, hit rate, false alarm rate.
PRIOR = 0.02
TPR = 0.97
FPR = 0.05


def reviewed(spark: SparkSession, base_path: str) -> DataFrame:
    """Screenings with a confirmed outcome.  screening_id never repeats, so no row can have a copy to remove."""
    return tables(spark, base_path).screening_results.where(F.col("confirmed").isNotNull())


def screening_confusion_matrix(spark: SparkSession, base_path: str) -> DataFrame:
    return bayes.confusion_matrix(reviewed(spark, base_path), ["rule_set"], F.col("confirmed"), F.col("flagged"))


def screening_posterior(spark: SparkSession, base_path: str) -> DataFrame:
    m = screening_confusion_matrix(spark, base_path)
    rates = m.select("rule_set", F.col("sensitivity").alias("tpr"), F.col("false_positive_rate").alias("fpr"))
    ks = rates.select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("k"))
    post = F.when(F.col("tpr").isNotNull() & F.col("fpr").isNotNull(),
                  bayes.posterior_after(F.lit(PRIOR), F.col("tpr"), F.col("fpr"), F.col("k")))
    return ks.select("rule_set", F.col("k").cast("int").alias("k"), F.lit(PRIOR).alias("prior"), "tpr", "fpr",
                     post.alias("posterior"))


def screening_observed_vs_expected(spark: SparkSession, base_path: str) -> DataFrame:
    return bayes.observed_vs_expected(screening_confusion_matrix(spark, base_path), ["rule_set"], PRIOR, TPR, FPR)


CATCH_PERCENT = 97


def screening_cutoff_choice(spark: SparkSession, base_path: str) -> DataFrame:
    """How well the risk score separates suspicious contracts, and the highest cut-off that catches 97% of them.

    Equal scores are counted together first, so a common score is one row of
    the ranking that gives the running counts.
    """
    by = ["rule_set"]
    scored = reviewed(spark, base_path).where(F.col("risk_score").isNotNull() & ~F.isnan("risk_score"))
    per_score = scored.groupBy(*by, "risk_score").agg(F.count_if("confirmed").alias("hits"), F.count_if(~F.col("confirmed")).alias("others"))
    ranked = rank_rows(per_score, by, ["risk_score"], sums=["hits", "others"], label="cutoffs")
    totals = ranked.sizes.select(*by, F.col("total_hits").alias("p"), F.col("total_others").alias("q")).where("p > 0")
    rows = ranked.rows.join(group_table(totals), by)
    caught, alarms = F.expr("p - cum_hits + hits"), F.expr("q - cum_others + others")
    chosen = rows.groupBy(*by, "p", "q").agg(
        F.sum(F.col("hits") * (F.col("cum_others") - F.col("others") / 2)).alias("_won"),
        F.max(F.when(caught * 100 >= F.col("p") * CATCH_PERCENT, F.struct(F.col("risk_score").alias("cutoff"), caught.alias("tp"),
                                                                         alarms.alias("fp")))).alias("c"))
    n = F.col("p") + F.col("q")
    return chosen.select(
        *by, n.alias("n"), F.try_divide(F.col("_won"), F.col("p").cast("double") * F.col("q")).alias("auc"), "c.cutoff",
        (F.col("c.tp") / F.col("p")).alias("sensitivity"), F.try_divide("c.fp", "q").alias("false_positive_rate"),
        (F.col("c.tp") / (F.col("c.tp") + F.col("c.fp"))).alias("precision"), ((F.col("c.tp") + F.col("c.fp")) / n).alias("positive_rate"))


def screening_review_queue(spark: SparkSession, base_path: str) -> DataFrame:
    """Contracts with pending screenings by the chance that they are suspicious, and the share of all suspicion up to each place.

    Each rule set's measured rates say how much its verdicts count; where they
    are missing or certain, the stated quality stands in.
    """
    measured = screening_confusion_matrix(spark, base_path)
    usable = lambda c, stated: F.when((F.col(c) > 0) & (F.col(c) < 1), F.col(c)).otherwise(F.lit(stated))
    quality = measured.select("rule_set", usable("sensitivity", TPR).alias("_hit"), usable("false_positive_rate", FPR).alias("_alarm"))
    pending = tables(spark, base_path).screening_results.where(F.col("confirmed").isNull()).join(group_table(quality), "rule_set", "left")
    hit, alarm = F.coalesce("_hit", F.lit(TPR)), F.coalesce("_alarm", F.lit(FPR))
    evidence = F.when(F.col("flagged"), F.log(hit / alarm)).otherwise(F.log((1 - hit) / (1 - alarm)))
    queue = pending.groupBy("contract_sk").agg(F.count("*").alias("n_pending"), F.count_if("flagged").alias("n_flagged"),
                                               F.sum(evidence).alias("_evidence"))
    queue = queue.withColumn("belief", bayes.updated_belief(F.lit(PRIOR), F.col("_evidence"))).withColumn("_level", F.round("belief", 9))
    # Equal beliefs share a place, so places come from one row for each belief.
    levels = queue.groupBy("_level").agg(F.count("*").alias("_n"), F.sum("belief").alias("_sum"))
    ranked = rank_rows(levels, [], [F.desc("_level")], sums=["_n", "_sum"], label="review-queue")
    places = ranked.rows.join(F.broadcast(ranked.sizes.select("total__sum"))).select(
        "_level", F.expr("cum__n - _n + 1").alias("queue_rank"), (F.col("cum__sum") / F.col("total__sum")).alias("covered"))
    return queue.join(places, "_level").select("contract_sk", "n_pending", "n_flagged", "belief", "queue_rank", "covered")


def screening_metric_stability(spark: SparkSession, base_path: str) -> DataFrame:
    """Precision per screening month, then its spread around the stated-quality precision."""
    r = reviewed(spark, base_path).withColumn("replicate", F.date_trunc("month", "screened_at"))
    per = r.groupBy("rule_set", "replicate").agg(
        F.count_if(F.col("confirmed") & F.col("flagged")).alias("_tp"), F.count_if(F.col("flagged")).alias("_pos"))
    per = per.select("rule_set", "replicate", F.when(F.col("_pos") > 0, F.col("_tp") / F.col("_pos")).alias("precision"))
    expected = TPR * PRIOR / (TPR * PRIOR + FPR * (1 - PRIOR))
    return bayes.metric_stability(per, ["rule_set"], "precision", expected)


def _scores(spark: SparkSession, base_path: str) -> DataFrame:
    return tables(spark, base_path).screening_results.where(F.col("risk_score").isNotNull())


def risk_score_bin_matrix(spark: SparkSession, base_path: str) -> DataFrame:
    s = _scores(spark, base_path).withColumn("batch", F.floor(F.col("screening_id") / 100).cast("long"))
    return dist.bin_count_matrix(s, "batch", "risk_score", 5, 0.0, 1.0)


def bin_count_model_fit(spark: SparkSession, base_path: str) -> DataFrame:
    m = risk_score_bin_matrix(spark, base_path).where(F.col("batch_total") == 100)
    return dist.count_model_fit(m.select("count"), "count", 100, 0.2)


def bin_correlation_matrix(spark: SparkSession, base_path: str) -> DataFrame:
    m = risk_score_bin_matrix(spark, base_path)
    wide = m.groupBy("batch").agg(*[F.sum(F.when(F.col("bin") == b, F.col("count"))).alias(f"b{b}") for b in range(5)])
    corr = dist.correlation_matrix(wide, [f"b{b}" for b in range(5)], list(range(5)))
    return corr.select(F.col("bin_a").cast("int"), F.col("bin_b").cast("int"), "r",
                       F.lit(-1.0 / (5 - 1)).alias("expected_r"))


def score_quantile_map(spark: SparkSession, base_path: str) -> DataFrame:
    """Rank within the rule set -> u = (i - 0.5) / n -> Cauchy(0, 2) and Beta(2, 5) quantiles."""
    s = tables(spark, base_path).screening_results.where(F.col("risk_score").isNotNull()).select(
        "screening_id", "rule_set", "risk_score")
    ranked = rank_rows(s, ["rule_set"], ["risk_score", "screening_id"], label="score-map")
    rows = ranked.rows.join(group_table(ranked.sizes, bound=ranked.sizes), "rule_set")
    u = (F.col("rank") - F.lit(0.5)) / F.col("n")
    return rows.select("screening_id", "rule_set", u.alias("u")).select(
        "screening_id", "rule_set", "u", cauchy_quantile(F.col("u"), 0.0, 2.0).alias("cauchy"),
        beta_quantile(F.col("u"), 2, 5).alias("beta"))


# Reference SQL (DuckDB) for the screening measures.
_REVIEWED = """
WITH rv AS (SELECT DISTINCT * FROM screening_results WHERE confirmed IS NOT NULL),
cm AS (
  SELECT rule_set,
         count(*) FILTER (WHERE confirmed AND flagged) AS tp, count(*) FILTER (WHERE confirmed AND NOT flagged) AS fn,
         count(*) FILTER (WHERE NOT confirmed AND flagged) AS fp, count(*) FILTER (WHERE NOT confirmed AND NOT flagged) AS tn
  FROM rv GROUP BY 1
)
"""

SCREENING_CONFUSION_MATRIX_SQL = _REVIEWED + """
SELECT rule_set, tp, fn, fp, tn,
       (tp + fn) / nullif(tp + fn + fp + tn, 0) AS prevalence, tp / nullif(tp + fn, 0) AS sensitivity,
       fp / nullif(fp + tn, 0) AS false_positive_rate, tp / nullif(tp + fp, 0) AS precision,
       (tp + fp) / nullif(tp + fn + fp + tn, 0) AS positive_rate
FROM cm
"""

SCREENING_POSTERIOR_SQL = _REVIEWED + """
, rates AS (SELECT rule_set, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr FROM cm)
SELECT rule_set, k::INTEGER AS k, 0.02 AS prior, tpr, fpr,
       (pow(tpr, k) * 0.02) / nullif(pow(tpr, k) * 0.02 + pow(fpr, k) * 0.98, 0) AS posterior
FROM rates, (VALUES (1), (2)) ks(k)
"""

SCREENING_OBSERVED_VS_EXPECTED_SQL = _REVIEWED + """
, obs AS (
  SELECT rule_set, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS sensitivity,
         fp / nullif(fp + tn, 0) AS false_positive_rate, (tp + fp) / nullif(tp + fn + fp + tn, 0) AS positive_rate
  FROM cm
), long AS (
  UNPIVOT obs ON precision, sensitivity, false_positive_rate, positive_rate INTO NAME metric VALUE observed
), exp AS (
  SELECT * FROM (VALUES ('precision', 0.97 * 0.02 / (0.97 * 0.02 + 0.05 * 0.98)), ('sensitivity', 0.97),
                        ('false_positive_rate', 0.05), ('positive_rate', 0.97 * 0.02 + 0.05 * 0.98)) e(metric, expected)
)
SELECT o.rule_set, m.metric, o.observed, m.expected, abs(o.observed - m.expected) AS gap
FROM (SELECT rule_set FROM cm) r CROSS JOIN exp m
LEFT JOIN long o ON o.rule_set = r.rule_set AND o.metric = m.metric
"""

SCREENING_METRIC_STABILITY_SQL = """
WITH rv AS (SELECT DISTINCT * FROM screening_results WHERE confirmed IS NOT NULL),
per AS (
  SELECT rule_set, date_trunc('month', screened_at) AS rep,
         count(*) FILTER (WHERE confirmed AND flagged) / nullif(count(*) FILTER (WHERE flagged), 0) AS precision
  FROM rv GROUP BY 1, 2
)
SELECT rule_set, count(*) AS n_replicates, avg(precision) AS mean_precision, stddev_pop(precision) AS std_precision,
       avg(precision) - stddev_pop(precision) AS band_low, avg(precision) + stddev_pop(precision) AS band_high,
       max(abs(precision - 0.97 * 0.02 / (0.97 * 0.02 + 0.05 * 0.98))) AS max_abs_deviation
FROM per WHERE precision IS NOT NULL GROUP BY 1
"""

_BINS = """
WITH s AS (SELECT DISTINCT * FROM screening_results WHERE risk_score IS NOT NULL AND risk_score >= 0 AND risk_score <= 1),
b AS (
  SELECT floor(screening_id / 100)::BIGINT AS batch,
         CASE WHEN risk_score >= 4 * 0.2 THEN 4 WHEN risk_score >= 3 * 0.2 THEN 3 WHEN risk_score >= 2 * 0.2 THEN 2
              WHEN risk_score >= 1 * 0.2 THEN 1 ELSE 0 END AS bin
  FROM s
),
batches AS (SELECT batch, count(*) AS batch_total FROM b GROUP BY 1),
grid AS (
  SELECT g.batch, bins.bin, count(b.bin) AS count, any_value(g.batch_total) AS batch_total
  FROM batches g CROSS JOIN (VALUES (0), (1), (2), (3), (4)) bins(bin)
  LEFT JOIN b ON b.batch = g.batch AND b.bin = bins.bin
  GROUP BY 1, 2
),
m AS (SELECT *, avg(count) OVER (PARTITION BY bin) AS bin_mean FROM grid)
"""

RISK_SCORE_BIN_MATRIX_SQL = _BINS + """
SELECT batch, bin::INTEGER AS bin, count, batch_total, bin_mean FROM m
"""

BIN_COUNT_MODEL_FIT_SQL = _BINS + """
, c AS (SELECT count AS k FROM m WHERE batch_total = 100),
span AS (SELECT range AS k FROM range((SELECT min(k) FROM c), (SELECT max(k) FROM c) + 1)),
f AS (
  SELECT span.k, count(c.k) / (SELECT count(*) FROM c) AS observed FROM span LEFT JOIN c ON c.k = span.k GROUP BY 1
),
models AS (
  SELECT k, observed,
         exp(lgamma(101) - lgamma(k + 1) - lgamma(101 - k) + k * ln(0.2) + (100 - k) * ln(0.8)) AS binomial,
         exp(k * ln(20) - 20 - lgamma(k + 1)) AS poisson,
         exp(-((k - 20) * (k - 20)) / 32.0) / sqrt(2 * pi() * 16) AS normal
  FROM f
)
SELECT k, observed, binomial, poisson, normal, observed - binomial AS residual_binomial,
       observed - poisson AS residual_poisson, observed - normal AS residual_normal,
       (SELECT var_pop(k) FROM c) AS observed_var, 16.0 AS binomial_var, 20.0 AS poisson_var
FROM models
"""

BIN_CORRELATION_MATRIX_SQL = _BINS + """
, pairs AS (
  SELECT a.bin AS bin_a, b.bin AS bin_b, a.count AS ca, b.count AS cb
  FROM m a JOIN m b ON a.batch = b.batch AND a.bin < b.bin
)
SELECT bin_a::INTEGER AS bin_a, bin_b::INTEGER AS bin_b,
       CASE WHEN stddev_pop(ca) * stddev_pop(cb) > 0 THEN covar_pop(ca, cb) / (stddev_pop(ca) * stddev_pop(cb)) END AS r,
       -0.25 AS expected_r
FROM pairs GROUP BY 1, 2
"""

SCREENING_CUTOFF_CHOICE_SQL = """
WITH r AS (
  SELECT rule_set, risk_score AS s, confirmed AS c FROM screening_results
  WHERE confirmed IS NOT NULL AND risk_score IS NOT NULL AND CAST(risk_score AS VARCHAR) NOT ILIKE '%nan%'
), t AS (SELECT rule_set, count(*) FILTER (WHERE c) AS p, count(*) FILTER (WHERE NOT c) AS q FROM r GROUP BY 1 HAVING p > 0),
v AS (SELECT rule_set, s, count(*) FILTER (WHERE c) AS hits, count(*) FILTER (WHERE NOT c) AS others FROM r GROUP BY 1, 2),
w AS (
  SELECT v.*, p, q, sum(hits) OVER (PARTITION BY rule_set ORDER BY s DESC) AS tp, sum(others) OVER (PARTITION BY rule_set ORDER BY s DESC) AS fp
  FROM v JOIN t USING (rule_set)
), a AS (SELECT rule_set, sum(hits * (q - fp + others / 2)) / nullif(any_value(p) * any_value(q), 0) AS auc FROM w GROUP BY 1),
b AS (SELECT *, row_number() OVER (PARTITION BY rule_set ORDER BY s DESC) AS k FROM w WHERE 100 * tp >= 97 * p)
SELECT rule_set, p + q AS n, auc, s AS cutoff, tp / p AS sensitivity, fp / nullif(q, 0) AS false_positive_rate,
       tp / (tp + fp) AS precision, (tp + fp) / (p + q) AS positive_rate
FROM b JOIN a USING (rule_set) WHERE k = 1
"""

SCREENING_REVIEW_QUEUE_SQL = _REVIEWED + """
, q AS (
  SELECT rule_set, tp / nullif(tp + fn, 0) AS hit, fp / nullif(fp + tn, 0) AS alarm FROM cm
), e AS (
  SELECT s.*, CASE WHEN hit > 0 AND hit < 1 THEN hit ELSE 0.97 END AS h, CASE WHEN alarm > 0 AND alarm < 1 THEN alarm ELSE 0.05 END AS a
  FROM (SELECT DISTINCT * FROM screening_results WHERE confirmed IS NULL) s LEFT JOIN q USING (rule_set)
), b AS (
  SELECT contract_sk, count(*) AS n_pending, count(*) FILTER (WHERE flagged) AS n_flagged,
         1 / (1 + exp(-ln(0.02 / 0.98) - sum(CASE WHEN flagged THEN ln(h / a) ELSE ln((1 - h) / (1 - a)) END))) AS belief
  FROM e GROUP BY 1
)
SELECT *, rank() OVER (ORDER BY round(belief, 9) DESC) AS queue_rank,
       sum(belief) OVER (ORDER BY round(belief, 9) DESC) / sum(belief) OVER () AS covered
FROM b
"""
