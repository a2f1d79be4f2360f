"""Client asset distribution per quarter end, from the portfolio valuations.

A holding is one value per (valuation_date, client_sk): the manual
restatement when there is one, else the custodian value; NULL amounts are
left out.  Every measure is exact at any group size: percentiles, shares and
the Gini coefficient come from one distributed ranking per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.operators import distributions as dist
from starledger.operators import inequality as ineq
from starledger.operators.ordered import group_table, rank_rows
from starledger.plans.common import tables

BY = ["valuation_date"]
X = "assets_eur"


def holdings(valuations: DataFrame) -> DataFrame:
    """One value per (date, client): manual over custodian, NULL values dropped."""
    pick = F.max(F.struct(F.when(F.col("source") == "manual", 1).otherwise(0).alias("_manual"), F.col(X).alias("v")))
    return (
        valuations.groupBy("valuation_date", "client_sk").agg(pick.alias("_p"))
        .select("valuation_date", "client_sk", F.col("_p.v").alias(X))
        .where(F.col(X).isNotNull())
    )


def _holdings(spark: SparkSession, base_path: str) -> DataFrame:
    return holdings(tables(spark, base_path).portfolio_valuations)


def assets_box_summary(spark: SparkSession, base_path: str) -> DataFrame:
    out = dist.box_summary(_holdings(spark, base_path), BY, X)
    return out.select("valuation_date", "n", "p05", "q1", "median", "q3", "p95")


def assets_cohort_bands(spark: SparkSession, base_path: str) -> DataFrame:
    return dist.cohort_bands(_holdings(spark, base_path), BY, X, 0.1, 0.9)


def assets_gini(spark: SparkSession, base_path: str) -> DataFrame:
    return ineq.gini(ineq.rank_values(_holdings(spark, base_path), BY, X), X)


def assets_lorenz_curve(spark: SparkSession, base_path: str) -> DataFrame:
    return ineq.lorenz_curve(ineq.rank_values(_holdings(spark, base_path), BY, X), X, every=100)


def top_percentile_share(spark: SparkSession, base_path: str) -> DataFrame:
    return ineq.top_share_threshold(ineq.rank_values(_holdings(spark, base_path), BY, X), X, 0.99)


def top_rank_share(spark: SparkSession, base_path: str) -> DataFrame:
    return ineq.top_share_rank(ineq.rank_values(_holdings(spark, base_path), BY, X), X, 0.01)


def assets_quintile_shares(spark: SparkSession, base_path: str) -> DataFrame:
    return ineq.quantile_shares(ineq.rank_values(_holdings(spark, base_path), BY, X), X, 5)


def assets_pareto_tail(spark: SparkSession, base_path: str) -> DataFrame:
    return ineq.pareto_tail(ineq.rank_values(_holdings(spark, base_path), BY, X), X, 0.8)


CURVE_POINTS = 200


def assets_tail_fit_curve(spark: SparkSession, base_path: str) -> DataFrame:
    """The share of holdings above each of 200 values beside what the fitted Pareto tail implies."""
    ranked = ineq.rank_values(_holdings(spark, base_path), BY, X)
    fit = ineq.pareto_tail(ranked, X, 0.8).join(ranked.rows.groupBy(*BY).agg(F.max(X).alias("top")), BY).join(
        ranked.sizes.select(*BY, "n"), BY)
    spread = fit.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(CURVE_POINTS))))
    x = F.when(F.col("point") == CURVE_POINTS, F.col("top")).otherwise(
        F.col("threshold") + (F.col("point") - 1) * (F.col("top") - F.col("threshold")) / (CURVE_POINTS - 1))
    points = spread.select(*BY, "point", x.alias("x"), "n", "tail_fraction")
    curve = ineq.pareto_survival(ineq.count_up_to(ranked, X, points, "x"), fit, BY, "x")
    return curve.select("valuation_date", "point", "x", ((F.col("n") - F.col("up_to")) / F.col("n")).alias("observed_share"),
                        F.col("survival").alias("fitted_survival"),
                        (F.col("tail_fraction") * F.col("survival")).alias("fitted_share"))


def wealth_mobility(spark: SparkSession, base_path: str) -> DataFrame:
    """How many clients moved from each wealth fifth to each other one within a year.

    Only clients with a holding on both dates count; each date ranks these
    clients anew, so both have equally many in a fifth.
    """
    h = _holdings(spark, base_path)
    later = h.select("client_sk", F.col("valuation_date").alias("to_date"), F.col(X).alias("later"))
    both = h.withColumn("to_date", F.add_months("valuation_date", 12)).join(later, ["client_sk", "to_date"])
    by = ["valuation_date", "to_date"]
    first = rank_rows(both, by, [X, "client_sk"], rank_col="from_rank", label="mobility-from")
    second = rank_rows(first.rows, by, ["later", "client_sk"], rank_col="to_rank", label="mobility-to")
    sized = second.rows.join(group_table(first.sizes, bound=first.sizes), by)
    moves = sized.groupBy(*by, ineq.equal_group(F.col("from_rank"), F.col("n"), 5).alias("from_quintile"),
                          ineq.equal_group(F.col("to_rank"), F.col("n"), 5).alias("to_quintile")).agg(F.count("*").alias("_moved"))
    fifths = F.sequence(F.lit(1), F.lit(5))
    grid = first.sizes.select(*by, F.explode(fifths).alias("from_quintile")).withColumn("to_quintile", F.explode(fifths))
    clients = F.coalesce("_moved", F.lit(0)).cast("long")
    origin = F.sum(clients).over(Window.partitionBy("valuation_date", "from_quintile"))
    return grid.join(moves, [*by, "from_quintile", "to_quintile"], "left").select(
        F.col("valuation_date").alias("from_date"), "to_date", "from_quintile", "to_quintile", clients.alias("clients"),
        F.try_divide(clients, origin).alias("share"))


def assets_change_by_channel(spark: SparkSession, base_path: str) -> DataFrame:
    """What moved client assets between neighbouring dates, per acquisition channel: clients who came or left, gains, losses.

    Each holding closes its own date and opens the next one, so both meet in
    one aggregate per client instead of a join of the table with itself.
    """
    h = _holdings(spark, base_path)
    dates = h.select("valuation_date").distinct()  # one row per quarter
    steps = dates.select("valuation_date", F.lead("valuation_date").over(Window.orderBy("valuation_date")).alias("_next"))
    sides = h.join(F.broadcast(steps), "valuation_date").select("client_sk", F.explode(F.array(
        F.struct(F.col("valuation_date").alias("at"), F.lit(None).cast("double").alias("opening"), F.col(X).alias("closing")),
        F.struct(F.col("_next").alias("at"), F.col(X).alias("opening"), F.lit(None).cast("double").alias("closing")))).alias("s"))
    first = steps.agg(F.min("valuation_date").alias("_first"))
    per_client = sides.where("s.at IS NOT NULL").groupBy(F.col("s.at").alias("valuation_date"), "client_sk").agg(
        F.max("s.opening").alias("opening"), F.max("s.closing").alias("closing")).join(F.broadcast(first), F.col("valuation_date") > F.col("_first"))
    channels = tables(spark, base_path).client_profiles.select("client_sk", "acquisition_channel").dropDuplicates(["client_sk"])
    known = per_client.join(channels, "client_sk", "left").withColumn("channel", F.coalesce("acquisition_channel", F.lit("unknown")))
    change = F.col("closing") - F.col("opening")
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0.0)).alias(name)
    return known.groupBy("valuation_date", "channel").agg(
        total(F.col("opening"), "opening"), total(F.when(F.col("opening").isNull(), F.col("closing")), "joined_assets"),
        total(F.when(F.col("closing").isNull(), F.col("opening")), "left_assets"), total(F.when(change > 0, change), "gains"),
        total(F.when(change < 0, -change), "losses"), total(F.col("closing"), "closing"))


def wealth_inequality_timeline(spark: SparkSession, base_path: str) -> DataFrame:
    """Total, mean, median, mean/median, Gini and top-1% share per valuation date, from one ranking."""
    return ineq.inequality_timeline(_holdings(spark, base_path), "valuation_date", X)


def approx_assets_percentiles(spark: SparkSession, base_path: str) -> DataFrame:
    """Sketch-based median, p90 and p99 per date (rank error well under 1%); memory per date is fixed."""
    h = _holdings(spark, base_path)
    q = F.percentile_approx(X, [0.5, 0.9, 0.99], 10000)
    return h.groupBy(*BY).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "valuation_date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


# Reference SQL (DuckDB) for the holdings measures.
_HOLDINGS = """
WITH d AS (SELECT DISTINCT * FROM portfolio_valuations),
pick AS (
  SELECT *, row_number() OVER (PARTITION BY valuation_date, client_sk ORDER BY (source = 'manual') DESC) AS rn FROM d
),
h AS (SELECT valuation_date, client_sk, assets_eur AS x FROM pick WHERE rn = 1 AND assets_eur IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY valuation_date ORDER BY x) AS i,
         count(*) OVER (PARTITION BY valuation_date) AS n,
         sum(x) OVER (PARTITION BY valuation_date) AS total,
         sum(x) OVER (PARTITION BY valuation_date ORDER BY x ROWS UNBOUNDED PRECEDING) AS cum
  FROM h
)
"""

ASSETS_BOX_SUMMARY_SQL = _HOLDINGS + """
SELECT valuation_date, count(*) AS n, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, quantile_cont(x, 0.95) AS p95
FROM h GROUP BY 1
"""

ASSETS_COHORT_BANDS_SQL = _HOLDINGS + """
, cuts AS (SELECT valuation_date, quantile_cont(x, 0.1) AS p10, quantile_cont(x, 0.9) AS p90 FROM h GROUP BY 1),
bands AS (SELECT * FROM cuts, (VALUES ('low'), ('middle'), ('high')) b(band)),
labelled AS (
  SELECT h.valuation_date, CASE WHEN x <= p10 THEN 'low' WHEN x >= p90 THEN 'high' ELSE 'middle' END AS band
  FROM h JOIN cuts USING (valuation_date)
)
SELECT b.valuation_date, b.band, count(l.band) AS clients, b.p10, b.p90
FROM bands b LEFT JOIN labelled l ON l.valuation_date = b.valuation_date AND l.band = b.band
GROUP BY ALL
"""

ASSETS_GINI_SQL = _HOLDINGS + """
SELECT valuation_date, count(*) AS n, sum(x) AS total_assets,
       CASE WHEN sum(x) = 0 THEN NULL ELSE 2 * sum(i * x) / (count(*) * sum(x)) - (count(*) + 1) / count(*) END AS gini
FROM r GROUP BY 1
"""

ASSETS_LORENZ_CURVE_SQL = _HOLDINGS + """
SELECT valuation_date, i AS rank, i / n AS pop_share, CASE WHEN total = 0 THEN NULL ELSE cum / total END AS value_share
FROM r WHERE (i - 1) % 100 = 0 OR i = n
"""

TOP_PERCENTILE_SHARE_SQL = _HOLDINGS + """
, t AS (SELECT valuation_date, quantile_cont(x, 0.99) AS threshold, sum(x) AS total FROM h GROUP BY 1)
SELECT valuation_date, threshold, count(*) FILTER (WHERE x >= threshold) AS n_top,
       CASE WHEN total = 0 THEN NULL ELSE coalesce(sum(x) FILTER (WHERE x >= threshold), 0) / total END AS top_share
FROM h JOIN t USING (valuation_date) GROUP BY valuation_date, threshold, total
"""

TOP_RANK_SHARE_SQL = _HOLDINGS + """
SELECT valuation_date, greatest(1, floor(0.01 * n))::BIGINT AS n_top,
       CASE WHEN any_value(total) = 0 THEN NULL
            ELSE sum(x) FILTER (WHERE i > n - greatest(1, floor(0.01 * n))) / any_value(total) END AS top_share
FROM r GROUP BY valuation_date, n
"""

ASSETS_QUINTILE_SHARES_SQL = _HOLDINGS + """
, q AS (SELECT *, ntile(5) OVER (PARTITION BY valuation_date ORDER BY x) AS quintile FROM r)
SELECT valuation_date, quintile::INTEGER AS quintile, count(*) AS clients,
       CASE WHEN any_value(total) = 0 THEN NULL ELSE sum(x) / any_value(total) END AS share
FROM q GROUP BY 1, 2
"""

ASSETS_PARETO_TAIL_SQL = _HOLDINGS + """
, t AS (SELECT valuation_date, quantile_cont(x, 0.8) AS threshold, count(*) AS n FROM h GROUP BY 1),
tail AS (SELECT h.valuation_date, x FROM h JOIN t USING (valuation_date) WHERE x > threshold),
xm AS (SELECT valuation_date, min(x) AS x_m, count(*) AS m FROM tail GROUP BY 1),
fit AS (SELECT valuation_date, any_value(x_m) AS x_m, any_value(m) AS m, sum(ln(x / x_m)) AS logs
        FROM tail JOIN xm USING (valuation_date) GROUP BY 1)
SELECT t.valuation_date, t.threshold, coalesce(fit.m, 0) AS m, fit.x_m,
       CASE WHEN fit.logs > 0 THEN fit.m / fit.logs END AS alpha, coalesce(fit.m, 0) / t.n AS tail_fraction
FROM t LEFT JOIN fit USING (valuation_date)
"""

WEALTH_INEQUALITY_TIMELINE_SQL = _HOLDINGS + """
, g AS (
  SELECT valuation_date, count(*) AS n, sum(x) AS total, avg(x) AS mean,
         2 * sum(i * x) / (count(*) * sum(x)) - (count(*) + 1) / count(*) AS gini
  FROM r GROUP BY 1
), m AS (SELECT valuation_date, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.99) AS p99 FROM h GROUP BY 1),
top AS (SELECT h.valuation_date, sum(x) FILTER (WHERE x >= p99) AS top_sum FROM h JOIN m USING (valuation_date) GROUP BY 1)
SELECT valuation_date, n, total, mean, median, CASE WHEN median = 0 THEN NULL ELSE mean / median END AS mean_over_median,
       CASE WHEN total = 0 THEN NULL ELSE gini END AS gini, CASE WHEN total = 0 THEN NULL ELSE top_sum / total END AS top1_share
FROM g JOIN m USING (valuation_date) JOIN top USING (valuation_date)
"""

ASSETS_TAIL_FIT_CURVE_SQL = _HOLDINGS + """
, t AS (SELECT valuation_date, quantile_cont(x, 0.8) AS threshold, max(x) AS top, count(*) AS n FROM h GROUP BY 1),
f AS (
  SELECT valuation_date, any_value(threshold) AS threshold, any_value(top) AS top, any_value(n) AS n,
         min(x) FILTER (WHERE x > threshold) AS x_m, count(*) FILTER (WHERE x > threshold) AS m,
         sum(ln(x)) FILTER (WHERE x > threshold AND x > 0) AS logs
  FROM h JOIN t USING (valuation_date) GROUP BY 1
), p AS (
  SELECT *, CASE WHEN top > x_m THEN m / (logs - m * ln(x_m)) END AS alpha, k::INTEGER AS point,
         CASE WHEN k = 200 THEN top ELSE threshold + (k - 1) * (top - threshold) / 199 END AS x
  FROM f, range(1, 201) g(k)
), c AS (
  SELECT p.valuation_date, point, count(*) FILTER (WHERE h.x > p.x) AS above FROM p JOIN h USING (valuation_date) GROUP BY 1, 2
)
SELECT valuation_date, point, x, above / n AS observed_share,
       CASE WHEN alpha IS NOT NULL THEN CASE WHEN x < x_m THEN 1.0 ELSE pow(x_m / x, alpha) END END AS fitted_survival,
       m / n * CASE WHEN alpha IS NOT NULL THEN CASE WHEN x < x_m THEN 1.0 ELSE pow(x_m / x, alpha) END END AS fitted_share
FROM p JOIN c USING (valuation_date, point)
"""

_CLIENT_HOLDINGS = _HOLDINGS.replace("SELECT valuation_date, assets_eur AS x FROM", "SELECT valuation_date, client_sk, assets_eur AS x FROM")

WEALTH_MOBILITY_SQL = _CLIENT_HOLDINGS + """
, b AS (
  SELECT a.valuation_date AS from_date, z.valuation_date AS to_date,
         ntile(5) OVER (PARTITION BY a.valuation_date ORDER BY a.x, a.client_sk) AS from_quintile,
         ntile(5) OVER (PARTITION BY a.valuation_date ORDER BY z.x, a.client_sk) AS to_quintile
  FROM h a JOIN h z ON z.client_sk = a.client_sk AND z.valuation_date = a.valuation_date + INTERVAL 1 YEAR
), g AS (
  SELECT DISTINCT from_date, to_date, i::INTEGER AS from_quintile, j::INTEGER AS to_quintile FROM b, range(1, 6) x(i), range(1, 6) y(j)
), m AS (
  SELECT from_date, to_date, from_quintile, to_quintile, count(b.one) AS clients
  FROM g LEFT JOIN (SELECT *, 1 AS one FROM b) b USING (from_date, to_date, from_quintile, to_quintile) GROUP BY ALL
)
SELECT *, clients / nullif(sum(clients) OVER (PARTITION BY from_date, from_quintile), 0) AS share FROM m
"""

ASSETS_CHANGE_BY_CHANNEL_SQL = _CLIENT_HOLDINGS + """
, steps AS (SELECT valuation_date, lag(valuation_date) OVER (ORDER BY valuation_date) AS before FROM (SELECT DISTINCT valuation_date FROM h)),
o AS (SELECT d.valuation_date, client_sk, x AS opening FROM h JOIN steps d ON h.valuation_date = d.before),
c AS (SELECT valuation_date, client_sk, x AS closing FROM h JOIN steps USING (valuation_date) WHERE before IS NOT NULL),
b AS (
  SELECT valuation_date, opening, closing, coalesce(acquisition_channel, 'unknown') AS channel
  FROM o FULL JOIN c USING (valuation_date, client_sk)
       LEFT JOIN (SELECT DISTINCT client_sk, acquisition_channel FROM client_profiles) USING (client_sk)
)
SELECT valuation_date, channel, coalesce(sum(opening), 0) AS opening, coalesce(sum(closing) FILTER (WHERE opening IS NULL), 0) AS joined_assets,
       coalesce(sum(opening) FILTER (WHERE closing IS NULL), 0) AS left_assets,
       coalesce(sum(closing - opening) FILTER (WHERE closing > opening), 0) AS gains,
       coalesce(sum(opening - closing) FILTER (WHERE closing < opening), 0) AS losses, coalesce(sum(closing), 0) AS closing
FROM b GROUP BY 1, 2
"""
