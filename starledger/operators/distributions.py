"""Distribution profiling per group: moments, histograms, ECDFs, fits and trims."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.binning import bin_edge, equal_width_bin
from starledger.functions.distributions import binomial_pmf, family_functions, normal_pdf, poisson_pmf
from starledger.operators.ordered import group_table, percentiles, rank_rows


def moments(df: DataFrame, by, x: str) -> DataFrame:
    """Count, mean, population variance and std, min and max (NULL values left out)."""
    return df.where(F.col(x).isNotNull()).groupBy(*by).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.var_pop(x).alias("var_pop"),
        F.stddev_pop(x).alias("std_pop"), F.min(x).alias("min_value"), F.max(x).alias("max_value"),
    )


def with_group_values(rows: DataFrame, per_group: DataFrame, by: list[str]) -> DataFrame:
    """Attach a per-group table's columns to every row of its group.

    With groups, the table is joined by the group columns (broadcast behind a
    size check); without, it has one row, whose values travel as literals.
    """
    if by:
        return rows.join(group_table(per_group), by)
    first = per_group.first()
    extra = [c for c in per_group.columns if c not in rows.columns]
    return rows.select("*", *[F.lit(first[c] if first else None).cast(per_group.schema[c].dataType).alias(c)
                              for c in extra])


def histogram(df: DataFrame, by, x: str, bins: int, bounds: tuple[float, float] | None = None,
              log10: bool = False) -> DataFrame:
    """Equal-width bins with counts and density, empty bins included.

    Without ``bounds`` the edges run from each group's min to its max (a
    constant group is widened by 0.5 on both sides); with ``bounds=(lo, hi)``
    every group shares those edges and values outside them are left out.
    ``log10=True`` bins log10(x), leaving out x <= 0, and reports the edges in
    units of x.  Density is count / (binned values x bin width), the width
    measured on the binned scale.  Counts are a partial aggregate on
    (group, bin); the bin spine comes from the per-group edges, so no group is
    ever collected.
    """
    by = list(by)
    v = F.col(x)
    vals = df.where(v.isNotNull())
    if log10:
        vals = vals.where(v > 0)
        v = F.log10(v)
    vals = vals.select(*by, v.cast("double").alias("_x"))
    if bounds is None:
        edges = vals.groupBy(*by).agg(F.min("_x").alias("_mn"), F.max("_x").alias("_mx"), F.count("_x").alias("_n"))
        lo = F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn"))
        hi = F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx"))
        edges = edges.select(*by, lo.alias("_lo"), hi.alias("_hi"), "_n").withColumn(
            "_step", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
        binned = with_group_values(vals, edges, by).select(
            *by, equal_width_bin(F.col("_x"), F.col("_lo"), F.col("_step"), bins, F.col("_hi")).alias("bin"))
        counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
        spine = edges.select(*by, "_lo", "_hi", "_step", "_n",
                             F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
        out = spine.join(counts, by + ["bin"], "left")
    else:
        # Shared edges are literals, so the values are binned in one pass; the
        # groups and their sizes come from the bin counts of the same query.
        b_lo, b_hi = (math.log10(b) for b in bounds) if log10 else (float(b) for b in bounds)
        step = (b_hi - b_lo) / bins
        inside = vals.where((F.col("_x") >= b_lo) & (F.col("_x") <= b_hi))
        binned = inside.select(*by, equal_width_bin(F.col("_x"), F.lit(b_lo), F.lit(step), bins, F.lit(b_hi)).alias("bin"))
        counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
        groups = counts.select(*by).distinct() if by else vals.sparkSession.range(1).select()
        spine = groups.select(*by, F.lit(b_lo).alias("_lo"), F.lit(b_hi).alias("_hi"), F.lit(step).alias("_step"),
                              F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
        out = spine.join(counts, by + ["bin"], "left")
        # At most ``bins`` rows per group.
        out = out.withColumn("_n", F.sum(F.coalesce(F.col("count"), F.lit(0))).over(Window.partitionBy(*by)))
    low = bin_edge(F.col("_lo"), F.col("_step"), F.col("bin"), bins, F.col("_hi"))
    high = bin_edge(F.col("_lo"), F.col("_step"), F.col("bin") + 1, bins, F.col("_hi"))
    if log10:
        low, high = F.pow(F.lit(10.0), low), F.pow(F.lit(10.0), high)
    return out.select(
        *by, F.col("bin").cast("int").alias("bin"), low.alias("bin_low"), high.alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.when(F.col("_n") > 0, F.coalesce(F.col("count"), F.lit(0)) / (F.col("_n") * F.col("_step")))
        .alias("density"),
    )


def model_fit_curve(df: DataFrame, by, x: str, family: str, params: dict | None = None, bins: int = 50,
                    bounds: tuple[float, float] | None = None) -> DataFrame:
    """Observed density and CDF of x in equal bins beside a model's PDF and CDF.

    ``family`` is one of cauchy, exponential, normal, beta or uniform, with
    ``params`` as in ``functions.distributions.FAMILY_PARAMS``.  The observed
    CDF at a bin's upper edge is the share of the group's values at or below
    it (values under a shared lower bound included); the model PDF is taken at
    the bin middle and the model CDF at the upper edge.
    """
    by = list(by)
    pdf, cdf, _ = family_functions(family, params)
    hist = histogram(df, by, x, bins, bounds=bounds)
    vals = df.where(F.col(x).isNotNull())
    below = F.count_if(F.col(x) < F.lit(float(bounds[0]))) if bounds is not None else F.lit(0).cast("long")
    totals = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_all"), below.alias("_below"))
    # The window runs over at most ``bins`` rows per group.
    running = F.sum("count").over(Window.partitionBy(*by).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0))
    rows = with_group_values(hist, totals, by)
    mid = (F.col("bin_low") + F.col("bin_high")) / F.lit(2.0)
    return rows.select(
        *by, "bin", "bin_low", "bin_high", "count", F.col("density").alias("observed_density"),
        ((F.col("_below") + running) / F.col("_all")).alias("observed_cdf"),
        pdf(mid).alias("model_pdf"), cdf(F.col("bin_high")).alias("model_cdf"))


def pit_uniformity(df: DataFrame, by, x: str, family: str, params: dict | None = None,
                   bins: int = 50) -> DataFrame:
    """x through the model CDF, binned on [0, 1]; a density near 1 in every bin means the model fits."""
    by = list(by)
    _, cdf, _ = family_functions(family, params)
    u = df.where(F.col(x).isNotNull()).select(*by, cdf(F.col(x)).cast("double").alias("u"))
    return histogram(u, by, "u", bins, bounds=(0.0, 1.0))


def quantile_map(df: DataFrame, u: str, family: str, params: dict | None = None,
                 out: str | None = None) -> DataFrame:
    """Add the model quantile of a uniform score or rank share column ``u`` (named ``out``, default the family)."""
    _, _, quantile = family_functions(family, params)
    return df.withColumn(out or family, quantile(F.col(u)))


def bin_count_matrix(df: DataFrame, batch: str, x: str, bins: int, lo: float = 0.0, hi: float = 1.0,
                     by=()) -> DataFrame:
    """Zero-filled counts per (batch, bin) with batch totals and each bin's mean count, all within the ``by`` group.

    NULL groups are left out.
    """
    keys = [*by, batch]
    step = (hi - lo) / bins
    binned = df.select(*keys, equal_width_bin(F.col(x), F.lit(lo), F.lit(step), bins).alias("bin")).where(
        F.col("bin").isNotNull())
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("batch_total"))
    spine = totals.select(*keys, "batch_total", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = spine.join(counts, [*keys, "bin"], "left").select(
        *keys, F.col("bin").cast("int").alias("bin"), F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.col("batch_total").cast("long").alias("batch_total"))
    # Each bin's mean over all batches is a small aggregate, joined back by bin.
    means = full.groupBy(*by, "bin").agg(F.avg("count").alias("bin_mean"))
    return full.join(group_table(means) if by else F.broadcast(means), [*by, "bin"]).select(*keys, "bin", "count", "batch_total", "bin_mean")


SPINE_BLOCK = 4096


def count_frequencies(counts: DataFrame, k: str, by=()) -> DataFrame:
    """Relative frequency of every integer from min(k) to max(k), gaps as 0, per ``by`` group; NULL groups are left out."""
    by = list(by)
    if by:
        span = counts.groupBy(*by).agg(F.min(k).alias("_low"), F.max(k).alias("_high"), F.count(F.lit(1)).alias("_total")).where(
            "_low IS NOT NULL")
        # A wide range is laid out in blocks, so no row holds all its numbers.
        blocks = span.withColumn("_from", F.explode(F.sequence("_low", "_high", F.lit(SPINE_BLOCK).cast(counts.schema[k].dataType))))
        spine = blocks.select(*by, "_total", F.explode(F.sequence("_from", F.least(F.col("_from") + SPINE_BLOCK - 1, "_high"))).alias(k))
        freq = counts.groupBy(*by, k).agg(F.count(F.lit(1)).alias("clients"))
        clients = F.coalesce("clients", F.lit(0))
        return spine.join(freq, [*by, k], "left").select(*by, F.col(k).cast("long").alias("k"), clients.cast("long").alias("clients"),
                                                         (clients / F.col("_total")).alias("frequency"))
    freq = counts.groupBy(k).agg(F.count(F.lit(1)).alias("clients"))
    low, high, total = counts.agg(F.min(k), F.max(k), F.count(F.lit(1))).first()
    bounds = (0, 0) if low is None else (int(low), int(high) + 1)
    spine = counts.sparkSession.range(*bounds).select(F.col("id").alias(k), F.lit(total).alias("_total"))
    return spine.join(freq, k, "left").select(
        F.col(k).cast("long").alias("k"), F.coalesce("clients", F.lit(0)).cast("long").alias("clients"),
        (F.coalesce("clients", F.lit(0)) / F.col("_total")).alias("frequency"),
    )


def count_model_fit(values: DataFrame, k: str, n: int, p: float, by=()) -> DataFrame:
    """Observed shares of integer counts beside Binomial(n, p), Poisson(np) and Normal(np, np(1-p))."""
    mean, var = n * p, n * p * (1 - p)
    freq = count_frequencies(values, k, by)
    # The population variance of the counts follows from the frequency table itself.
    whole = Window.partitionBy(*by)
    weight = F.col("clients").cast("double")
    n_all = F.sum(weight).over(whole)
    mean_k = F.sum(weight * F.col("k")).over(whole) / n_all
    second = F.sum(weight * F.col("k") * F.col("k")).over(whole) / n_all
    freq = freq.withColumn("observed_var", second - mean_k * mean_k)
    kk = F.col("k")
    return freq.select(
        *by, "k",
        F.col("frequency").alias("observed"),
        binomial_pmf(kk, n, p).alias("binomial"),
        poisson_pmf(kk, mean).alias("poisson"),
        normal_pdf(kk.cast("double"), mean, var).alias("normal"),
        (F.col("frequency") - binomial_pmf(kk, n, p)).alias("residual_binomial"),
        (F.col("frequency") - poisson_pmf(kk, mean)).alias("residual_poisson"),
        (F.col("frequency") - normal_pdf(kk.cast("double"), mean, var)).alias("residual_normal"),
        "observed_var",
        F.lit(float(var)).alias("binomial_var"),
        F.lit(float(mean)).alias("poisson_var"),
    )


def correlation_matrix(wide: DataFrame, cols: list[str], names: list[int], by=()) -> DataFrame:
    """Per ``by`` group, Pearson r for every pair of columns (population form), in long form; NULL for a constant column."""
    aggs = []
    for i in range(len(cols)):
        aggs.append(F.stddev_pop(cols[i]).alias(f"_sd{i}"))
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"_cv{i}_{j}"))
    stats = wide.groupBy(*by).agg(*aggs)
    pairs = []
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            den = F.col(f"_sd{i}") * F.col(f"_sd{j}")
            r = F.when(den > 0, F.col(f"_cv{i}_{j}") / den)
            pairs.append(F.struct(F.lit(names[i]).alias("bin_a"), F.lit(names[j]).alias("bin_b"), r.alias("r")))
    return stats.select(*by, F.explode(F.array(*pairs)).alias("p")).select(*by, "p.bin_a", "p.bin_b", "p.r")


def linear_fit(df: DataFrame, by, x: str, y: str) -> DataFrame:
    """Least-squares slope and intercept per group; NULL when x is constant."""
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop(y, x).alias("_cov"), F.var_pop(x).alias("_var"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    slope = F.when(F.col("_var") > 0, F.col("_cov") / F.col("_var"))
    return agg.select(*by, "n", slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"))


def ecdf(df: DataFrame, by, x: str, every: int = 1) -> DataFrame:
    """Sorted values with i/n and 1 - i/n, keeping ranks 1, 1+every, ... (ties get distinct ranks)."""
    by = list(by)
    ranked = rank_rows(df.where(F.col(x).isNotNull()).select(*by, x), by, [x], label="ecdf")
    rows = ranked.rows.where((F.col("rank") - 1) % every == 0).join(group_table(ranked.sizes, bound=ranked.sizes), by)
    share = F.col("rank") / F.col("n")
    return rows.select(*by, "rank", F.col(x).alias("value"), share.alias("ecdf"), (F.lit(1.0) - share).alias("ccdf"))


def trim_tails(df: DataFrame, by, x: str, upper_q: float | None = None,
               bounds: tuple[float, float] | None = None):
    """Trim a tail and report kept and tail counts and shares per group.

    With ``upper_q``, values strictly below the group's interpolated upper
    percentile are kept and the report carries it as ``threshold``.  With
    ``bounds=(lo, hi)``, values strictly inside the bounds are kept and the
    report carries ``lower`` and ``upper``.  Returns (report, kept_rows).
    """
    if (upper_q is None) == (bounds is None):
        raise ValueError("give exactly one of upper_q and bounds")
    by = list(by)
    vals = df.where(F.col(x).isNotNull())
    if bounds is None:
        thresholds = percentiles(vals, by, x, {"threshold": upper_q}, label="trim")
        marked = with_group_values(vals, thresholds.select(*by, "threshold"), by)
        keep = F.col(x) < F.col("threshold")
        cuts = ["threshold"]
    else:
        marked = vals.withColumn("lower", F.lit(float(bounds[0]))).withColumn("upper", F.lit(float(bounds[1])))
        keep = (F.col(x) > F.col("lower")) & (F.col(x) < F.col("upper"))
        cuts = ["lower", "upper"]
    report = marked.groupBy(*by, *cuts).agg(F.count(F.lit(1)).alias("n"), F.count_if(keep).alias("kept"))
    report = report.select(
        *by, *cuts, "n", "kept", (F.col("n") - F.col("kept")).alias("tail"),
        (F.col("kept") / F.col("n")).alias("kept_share"), ((F.col("n") - F.col("kept")) / F.col("n")).alias("tail_share"))
    kept_rows = marked.where(keep).drop(*cuts)
    return report, kept_rows


BOX_QUANTILES = {"p05": 0.05, "q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}


def box_summary(df: DataFrame, by, x: str, quantiles: dict[str, float] = BOX_QUANTILES) -> DataFrame:
    """Interpolated quartiles and whisker percentiles per group, exact at any group size."""
    return percentiles(df, by, x, quantiles, label="box")


def cohort_bands(df: DataFrame, by, x: str, low_q: float = 0.1, high_q: float = 0.9,
                 cuts: tuple[float, float] | None = None) -> DataFrame:
    """Low, middle or high per row; counts per band, zero-filled.

    Percentile cuts (the default) are inclusive: low is x <= p_low, high is
    x >= p_high, and the result carries them as ``p10`` and ``p90``.  Fixed
    ``cuts=(low, high)`` are strict: low is x < low, high is x > high, and the
    result carries them as ``low_cut`` and ``high_cut``.
    """
    by = list(by)
    vals = df.where(F.col(x).isNotNull())
    if cuts is None:
        edges = percentiles(vals, by, x, {"p10": low_q, "p90": high_q}, label="bands").select(*by, "p10", "p90")
        names = ["p10", "p90"]
        band = F.when(F.col(x) <= F.col("p10"), "low").when(F.col(x) >= F.col("p90"), "high").otherwise("middle")
    else:
        names = ["low_cut", "high_cut"]
        edges = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).select(
            *by, F.lit(float(cuts[0])).alias("low_cut"), F.lit(float(cuts[1])).alias("high_cut"))
        band = F.when(F.col(x) < F.col("low_cut"), "low").when(F.col(x) > F.col("high_cut"), "high").otherwise("middle")
    counts = with_group_values(vals, edges, by).groupBy(*by, band.alias("band")).agg(
        F.count(F.lit(1)).alias("clients"))
    spine = edges.select(*by, *names, F.explode(F.array(F.lit("low"), F.lit("middle"), F.lit("high"))).alias("band"))
    return spine.join(counts, by + ["band"], "left").select(
        *by, "band", F.coalesce("clients", F.lit(0)).cast("long").alias("clients"), *names)
