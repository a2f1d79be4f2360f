"""Bayesian scoring and classifier evaluation over grouped tables."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.ordered import rank_rows


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def posterior_after(prior, tpr, fpr, k) -> Column:
    """P(H | k positives) = tpr^k p / (tpr^k p + fpr^k (1 - p)); NULL on a zero denominator."""
    p, t, f = _lit(prior), _lit(tpr), _lit(fpr)
    num = F.pow(t, _lit(k)) * p
    den = num + F.pow(f, _lit(k)) * (F.lit(1.0) - p)
    return F.when(den != 0, num / den)


def confusion_matrix(df: DataFrame, by, truth: Column, predicted: Column) -> DataFrame:
    """TP, FN, FP, TN and the derived rates per group, in one pass."""
    tp = F.count_if(truth & predicted)
    fn = F.count_if(truth & ~predicted)
    fp = F.count_if(~truth & predicted)
    tn = F.count_if(~truth & ~predicted)
    agg = df.groupBy(*by).agg(tp.alias("tp"), fn.alias("fn"), fp.alias("fp"), tn.alias("tn"))
    d = lambda a, b: F.try_divide(a.cast("double"), b.cast("double"))
    n = F.col("tp") + F.col("fn") + F.col("fp") + F.col("tn")
    return agg.select(
        *by, "tp", "fn", "fp", "tn",
        d(F.col("tp") + F.col("fn"), n).alias("prevalence"),
        d(F.col("tp"), F.col("tp") + F.col("fn")).alias("sensitivity"),
        d(F.col("fp"), F.col("fp") + F.col("tn")).alias("false_positive_rate"),
        d(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        d(F.col("tp") + F.col("fp"), n).alias("positive_rate"),
    )


def observed_vs_expected(matrix: DataFrame, by, prior: float, tpr: float, fpr: float) -> DataFrame:
    """Four rows per group: measured rate, the rate the stated quality implies, the gap."""
    expected = {
        "precision": tpr * prior / (tpr * prior + fpr * (1 - prior)),
        "sensitivity": tpr,
        "false_positive_rate": fpr,
        "positive_rate": tpr * prior + fpr * (1 - prior),
    }
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("observed"), F.lit(e).alias("expected"))
                      for m, e in expected.items()])
    return matrix.select(*by, F.explode(pairs).alias("m")).select(
        *by, "m.metric", "m.observed", "m.expected",
        F.abs(F.col("m.observed") - F.col("m.expected")).alias("gap"),
    )


def metric_stability(per_replicate: DataFrame, by, metric: str, expected: float) -> DataFrame:
    """Mean, population std, one-sigma band and worst deviation of a per-replicate metric."""
    agg = per_replicate.where(F.col(metric).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_replicates"),
        F.avg(metric).alias("mean_precision"),
        F.stddev_pop(metric).alias("std_precision"),
        F.max(F.abs(F.col(metric) - F.lit(expected))).alias("max_abs_deviation"),
    )
    return agg.select(
        *by, "n_replicates", "mean_precision", "std_precision",
        (F.col("mean_precision") - F.col("std_precision")).alias("band_low"),
        (F.col("mean_precision") + F.col("std_precision")).alias("band_high"),
        "max_abs_deviation",
    )


def root_cause(df: DataFrame, source: str, failed: Column, weight: str | None = None, by=()) -> DataFrame:
    """Within each ``by`` group, per source: share, failure rate, overall rate and posterior share of failures.

    ``weight`` names a column that says how many cases a row stands for, so
    that a summarised table can be used; a row without it stands for none.
    """
    cases = F.lit(1) if weight is None else F.coalesce(F.col(weight), F.lit(0))
    per = df.groupBy(*by, source).agg(F.sum(cases).alias("contracts"),
                                 F.sum(F.when(failed, cases).otherwise(0)).alias("cancelled"))
    everything = Window.partitionBy(*by)
    j = per.select("*", F.sum("contracts").over(everything).alias("_all"),
                   F.sum("cancelled").over(everything).alias("_bad"))
    share = F.try_divide("contracts", "_all")
    rate = F.try_divide("cancelled", "contracts")
    overall = F.try_divide("_bad", "_all")
    return j.select(
        *by, source, "contracts", "cancelled",
        share.alias("share"), rate.alias("failure_rate"), overall.alias("overall_rate"),
        F.when(F.col("_bad") > 0, F.try_divide("cancelled", "_bad")).alias("posterior"),
    )


def root_causes(df: DataFrame, sources: list[str], failed: Column, weight: str) -> DataFrame:
    """``dimension, source, total, failed`` and their shares: several columns each split all cases by possible cause.

    The rows are first reduced to one per combination of the sources; grouping
    sets then sum that small table by each column alone.  A NULL source reads
    ``unknown``.  ``weight`` says how much a row counts.
    """
    cells = df.groupBy(*[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in sources]).agg(
        F.sum(weight).alias("_total"), F.sum(F.when(failed, F.col(weight)).otherwise(0)).alias("_failed"))
    sums = cells.groupingSets([[F.col(c)] for c in sources], *[F.col(c) for c in sources]).agg(
        F.sum("_total").alias("total"), F.sum("_failed").alias("failed"))
    dimension = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in sources])
    long = sums.select(dimension.alias("dimension"), F.coalesce(*sources).alias("source"), "total", "failed")
    every = Window.partitionBy("dimension")
    whole, lost = (F.sum(c).over(every).cast("double") for c in ("total", "failed"))
    return long.select("dimension", "source", "total", "failed", F.try_divide(F.col("total").cast("double"), whole).alias("share"),
                       F.try_divide(F.col("failed").cast("double"), F.col("total").cast("double")).alias("failure_rate"),
                       F.try_divide(F.col("failed").cast("double"), lost).alias("posterior"))


def log_likelihood_ratio(outcome: Column, chances: dict[str, tuple[float, float]], default: tuple[float, float]) -> Column:
    """How much an outcome speaks for H: the log of its chance under H over its chance otherwise.

    ``chances`` lists both for the outcomes that have their own; all others,
    NULL included, have those of ``default``.
    """
    out = F
    for value, (given_h, given_not) in chances.items():
        out = out.when(outcome == value, F.lit(math.log(given_h / given_not)))
    rest = F.lit(math.log(default[0] / default[1]))
    return out.otherwise(rest) if chances else rest


def updated_belief(prior: Column, evidence: Column) -> Column:
    """The belief after all evidence, a sum of log-likelihood ratios.  No evidence changes a prior of 0 or 1."""
    odds = F.log(prior / (F.lit(1.0) - prior)) + evidence
    return F.when((prior <= 0) | (prior >= 1), prior).otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(-odds)))


def belief_trajectory(events: DataFrame, entity: str, order, id_col: str, negative: Column, prior: float,
                      p_neg_given_h: float, p_neg_given_not: float, step_filter: Column) -> DataFrame:
    """Belief in H after each event per entity, as a running sum of log-likelihood ratios.

    Step 0 carries the prior; entities whose events are all filtered out
    keep only that row.  Multiplying odds is a sum in log-odds, so one
    distributed running sum gives every step, however long an entity's history.
    """
    llr_neg = math.log(p_neg_given_h / p_neg_given_not)
    llr_pos = math.log((1 - p_neg_given_h) / (1 - p_neg_given_not))
    certain = prior in (0, 1)  # no event changes such a belief
    logit0 = 0.0 if certain else math.log(prior / (1 - prior))
    cols = [entity] + [c for c in dict.fromkeys(list(order) + [id_col]) if c != entity]
    steps = events.where(step_filter).select(
        *cols, F.when(negative, F.lit(llr_neg)).otherwise(F.lit(llr_pos)).alias("_llr"),
    )
    ranked = rank_rows(steps, [entity], order, sums=["_llr"], label="belief")
    belief = F.lit(float(prior)) if certain else F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(logit0) + F.col("cum__llr"))))
    later = ranked.rows.select(entity, F.col("rank").cast("int").alias("step"), id_col, belief.alias("belief"))
    id_type = events.schema[id_col].dataType.simpleString()
    starts = events.select(entity).distinct().select(
        entity, F.lit(0).alias("step"), F.lit(None).cast(id_type).alias(id_col), F.lit(float(prior)).alias("belief"))
    return starts.unionByName(later)


def reach_curve(segments: DataFrame, by, prior: str, p_fit: float, p_other: float, n_max: int = 20,
                target: float = 0.8) -> DataFrame:
    """Per segment: success rate per attempt, reach after 1..n_max attempts, attempts for target."""
    rate = F.col(prior) * F.lit(p_fit) + (F.lit(1.0) - F.col(prior)) * F.lit(p_other)
    base = segments.select(*by, prior, rate.alias("rate"))
    needed = F.ceil(F.try_divide(F.lit(math.log(1 - target)), F.ln(F.lit(1.0) - F.col("rate")))).cast("int")
    return base.select(
        *by, F.explode(F.sequence(F.lit(1), F.lit(n_max))).alias("n"), prior, "rate",
    ).select(
        *by, "n", prior, "rate",
        (F.lit(1.0) - F.pow(F.lit(1.0) - F.col("rate"), F.col("n"))).alias("reach"),
        needed.alias("attempts_needed"),
    )
