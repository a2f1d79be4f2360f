"""Inequality and concentration of non-negative values per group.

All measures share one ranked table (``rank_values``): the rank of every
value in ascending order and the running sum, computed without sending a
group to one task.  A zero total gives NULL shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.operators.asof import asof_join
from starledger.operators.distributions import with_group_values
from starledger.operators.ordered import Ranked, group_table, interpolated_percentiles, rank_rows


def rank_values(df: DataFrame, by, x: str, label: str = "inequality") -> Ranked:
    """Non-NULL values ranked ascending per group, with running sums."""
    by = list(by)
    return rank_rows(df.where(F.col(x).isNotNull()).select(*by, x), by, [x], sums=[x], label=label)


def gini(ranked: Ranked, x: str) -> DataFrame:
    """``2 sum(i x_i) / (n sum x) - (n + 1) / n`` over ascending values; NULL for a zero total."""
    by = ranked.by
    agg = ranked.rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("total_assets"),
        F.sum(F.col("rank").cast("double") * F.col(x)).alias("_weighted"))
    n = F.col("n").cast("double")
    value = F.lit(2.0) * F.col("_weighted") / (n * F.col("total_assets")) - (n + 1) / n
    return agg.select(*by, "n", "total_assets", F.when(F.col("total_assets") != 0, value).alias("gini"))


def lorenz_curve(ranked: Ranked, x: str, every: int = 100) -> DataFrame:
    """Cumulative population share against cumulative value share at every ``every``-th rank and the last."""
    by = ranked.by
    rows = ranked.rows.join(group_table(ranked.sizes.select(*by, "n", F.col(f"total_{x}").alias("_total")),
                                          bound=ranked.sizes), by)
    kept = rows.where(((F.col("rank") - 1) % every == 0) | (F.col("rank") == F.col("n")))
    return kept.select(
        *by, "rank", (F.col("rank") / F.col("n")).alias("pop_share"),
        F.when(F.col("_total") != 0, F.col(f"cum_{x}") / F.col("_total")).alias("value_share"))


def top_share_threshold(ranked: Ranked, x: str, q: float = 0.99) -> DataFrame:
    """Share of the total held by values at or above the interpolated q-th percentile (ties included)."""
    by = ranked.by
    thr = interpolated_percentiles(ranked, x, {"threshold": q})
    rows = ranked.rows.join(group_table(thr, bound=ranked.sizes), by)
    top = F.col(x) >= F.col("threshold")
    agg = rows.groupBy(*by, "threshold").agg(
        F.count_if(top).alias("n_top"), F.sum(F.when(top, F.col(x))).alias("_top"), F.sum(x).alias("_total"))
    return agg.select(*by, "threshold", "n_top",
                      F.when(F.col("_total") != 0, F.coalesce("_top", F.lit(0.0)) / F.col("_total")).alias("top_share"))


def top_share_rank(ranked: Ranked, x: str, frac: float = 0.01) -> DataFrame:
    """Share of the total held by exactly the max(1, floor(frac n)) largest values."""
    by = ranked.by
    sizes = ranked.sizes.select(*by, "n", F.greatest(F.lit(1), F.floor(F.lit(frac) * F.col("n"))).alias("n_top"))
    rows = ranked.rows.join(group_table(sizes, bound=ranked.sizes), by)
    top = F.col("rank") > F.col("n") - F.col("n_top")
    agg = rows.groupBy(*by, "n_top").agg(F.sum(F.when(top, F.col(x))).alias("_top"), F.sum(x).alias("_total"))
    return agg.select(*by, F.col("n_top").cast("long").alias("n_top"),
                      F.when(F.col("_total") != 0, F.col("_top") / F.col("_total")).alias("top_share"))


def equal_group(rank, n, k: int) -> Column:
    """Which of k equal-count groups a rank from 1 to n falls in; the first n mod k groups are one row larger."""
    base, extra = F.floor(n / k), n % k
    big_rows = extra * (base + 1)
    return F.when(rank <= big_rows, F.floor((rank - 1) / (base + 1)) + 1).otherwise(
        extra + F.floor((rank - 1 - big_rows) / F.greatest(base, F.lit(1))) + 1).cast("int")


def count_up_to(ranked: Ranked, x: str, points: DataFrame, at: str, name: str = "up_to") -> DataFrame:
    """``points`` with the number of the group's values at or below ``at``.

    The points are merged into the ranked values, so neither many points nor a
    large group fills a task.
    """
    merged = asof_join(points, ranked.rows, ranked.by, at, x, ["rank"], order=["rank"], name="_found", label="value-ranks")
    return merged.select(*points.columns, F.coalesce("_found.rank", F.lit(0)).alias(name))


def quantile_shares(ranked: Ranked, x: str, k: int = 5) -> DataFrame:
    """Share of the total per equal-count group, the first n mod k groups one row larger."""
    by = ranked.by
    sizes = ranked.sizes.select(*by, "n", F.col(f"total_{x}").alias("_total"))
    rows = ranked.rows.join(group_table(sizes, bound=ranked.sizes), by)
    group = equal_group(F.col("rank"), F.col("n"), k)
    agg = rows.groupBy(*by, group.alias("quintile"), "_total").agg(
        F.count(F.lit(1)).alias("clients"), F.sum(x).alias("_sum"))
    return agg.select(*by, "quintile", "clients",
                      F.when(F.col("_total") != 0, F.col("_sum") / F.col("_total")).alias("share"))


def pareto_tail(ranked: Ranked, x: str, q: float = 0.8) -> DataFrame:
    """Pareto fit to values strictly above the q-th percentile, location 0: x_m and alpha."""
    by = ranked.by
    thr = interpolated_percentiles(ranked, x, {"threshold": q}).join(ranked.sizes.select(*by, "n"), by)
    tail = ranked.rows.join(group_table(thr, bound=ranked.sizes), by).where(F.col(x) > F.col("threshold"))
    fit = tail.groupBy(*by).agg(F.count(F.lit(1)).alias("m"), F.min(x).alias("x_m"), F.max(x).alias("_top"),
                                F.sum(F.ln(F.col(x))).alias("_logs"))
    out = thr.join(fit, by, "left")
    return out.select(
        *by, "threshold", F.coalesce("m", F.lit(0)).cast("long").alias("m"), "x_m",
        F.when(F.col("_top") > F.col("x_m"), F.col("m") / (F.col("_logs") - F.col("m") * F.ln("x_m"))).alias("alpha"),
        (F.coalesce("m", F.lit(0)) / F.col("n")).alias("tail_fraction"))


def pareto_survival(df: DataFrame, fit: DataFrame, by, x: str) -> DataFrame:
    """Add the fitted chance of a larger value to every row, from a table that ``pareto_tail`` returned.

    ``survival`` is (x_m / x)^alpha within the tail and 1 below x_m;
    ``population_survival`` is its share of all values, NULL below x_m.  Both
    are NULL for a NULL value or a group without a fit.
    """
    by = list(by)
    curve = with_group_values(df, fit.select(*by, *[F.col(c).alias(f"_{c}") for c in ("x_m", "alpha", "tail_fraction")]), by)
    in_tail = F.pow(F.col("_x_m") / F.col(x), F.col("_alpha"))
    return curve.select(
        *df.columns,
        F.when(F.col("_alpha").isNotNull() & (F.col(x) < F.col("_x_m")), F.lit(1.0))
        .when(F.col(x) >= F.col("_x_m"), in_tail).alias("survival"),
        F.when(F.col(x) >= F.col("_x_m"), F.col("_tail_fraction") * in_tail).alias("population_survival"))


def inequality_timeline(df: DataFrame, period: str, x: str, periods=None, label: str = "timeline") -> DataFrame:
    """Per period (or only the chosen ``periods``): total, mean, median, mean/median, Gini and top-1% share.

    All measures come from one ranking of the values per period.
    """
    if periods is not None:
        df = df.where(F.col(period).isin(list(periods)))
    ranked = rank_values(df, [period], x, label=label)
    g = gini(ranked, x)
    med = interpolated_percentiles(ranked, x, {"median": 0.5})
    top = top_share_threshold(ranked, x, 0.99)
    out = g.join(med, [period]).join(top.select(period, F.col("top_share").alias("top1_share")), [period])
    mean = F.col("total_assets") / F.col("n")
    return out.select(
        period, "n", F.col("total_assets").alias("total"), mean.alias("mean"), "median",
        F.when(F.col("median") != 0, mean / F.col("median")).alias("mean_over_median"), "gini", "top1_share")
