"""The premium ledger: clean rows, dunning streaks, first breach and payment delays.

The clean ledger keeps well-formed rows (known kind, recorded outcome) and one
row per payment, the earliest-received copy.  Per-contract sequences run on
``rank_rows``, so the group pension contract, with a tenth of all rows, is
spread over many tasks like any other slice of the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.operators import distributions as dist
from starledger.operators import sequences
from starledger.operators.ordered import group_table
from starledger.plans.common import tables
from starledger.session import stored

KINDS = ("premium", "withdrawal", "fee", "refund")
LEDGER_COLUMNS = ["payment_id", "contract_sk", "kind", "amount", "outcome", "due_date", "booked_at", "received_at",
                  "remittance"]
ORDER = ["booked_at", "payment_id"]
# Dunning fee: base fee in EUR, doubling per earlier consecutive return, capped exponent.
DUNNING_BASE = 5.0
DUNNING_FACTOR = 2.0
DUNNING_CAP = 10


def well_formed(payments: DataFrame):
    return F.col("outcome").isNotNull() & F.col("kind").isin(*KINDS)


def clean_ledger(payments: DataFrame, columns: list[str] = LEDGER_COLUMNS) -> DataFrame:
    """One row per payment_id among well-formed rows: the copy received first, with the wanted columns."""
    others = [c for c in columns if c not in ("payment_id", "received_at")]
    first = F.min(F.struct("received_at", *others)).alias("_r")
    return (payments.where(well_formed(payments)).groupBy("payment_id").agg(first)
            .select("payment_id", *[F.col(f"_r.{c}").alias(c) for c in others + ["received_at"]])
            .select(*columns))


def _ledger(spark: SparkSession, base_path: str) -> DataFrame:
    """The clean ledger without its free text, which no measure reads."""
    return clean_ledger(tables(spark, base_path).premium_payments, LEDGER_COLUMNS[:-1])


def returned_debit_streaks(spark: SparkSession, base_path: str) -> DataFrame:
    premiums = _ledger(spark, base_path).where(F.col("kind") == "premium").select(
        "contract_sk", "booked_at", "payment_id", (F.col("outcome") == "returned").alias("returned"))
    out = sequences.failure_streaks(premiums, ["contract_sk"], ORDER, "returned", DUNNING_BASE, DUNNING_FACTOR,
                                    DUNNING_CAP, keep=["payment_id"])
    return out.select("payment_id", "contract_sk", "step", "returned", "streak_before",
                      F.col("exposure").alias("dunning_fee"))


def ledger_path(ledger: DataFrame) -> DataFrame:
    """Running balance per contract in cents: paid rows move money, returned rows do not."""
    cents = F.when(F.col("outcome") == "paid", F.round(F.col("amount") * 100).cast("long")).otherwise(F.lit(0).cast("long"))
    rows = ledger.select("contract_sk", "booked_at", "payment_id", "amount", cents.alias("delta_cents"))
    return sequences.ledger_path(rows, ["contract_sk"], ORDER, "delta_cents", keep=["payment_id", "amount"])


def breaches(path: DataFrame) -> DataFrame:
    out = sequences.first_breach(path, ["contract_sk"], "delta_cents", 0, 0)
    return out.select("contract_sk", "breached", "steps_survived", (F.col("final_cents") / 100.0).alias("final_balance"))


def ledger_first_breach(spark: SparkSession, base_path: str) -> DataFrame:
    return breaches(ledger_path(_ledger(spark, base_path)))


def contract_categories(spark: SparkSession, base_path: str) -> DataFrame:
    t = tables(spark, base_path)
    return t.contracts.select("contract_sk", "product_sk").distinct().join(
        t.product_catalog.select("product_sk", "product_category"), "product_sk").select(
        "contract_sk", "product_category").distinct()


def breach_cohort_outcomes(spark: SparkSession, base_path: str) -> DataFrame:
    per = ledger_first_breach(spark, base_path).join(contract_categories(spark, base_path), "contract_sk")
    return sequences.cohort_outcomes(per, "product_category", "breached", "steps_survived", "final_balance")


def exemplar_ledgers(spark: SparkSession, base_path: str) -> DataFrame:
    """Every ledger row of the first 5 surviving and 3 breached contracts per category."""
    path = ledger_path(_ledger(spark, base_path))
    per = breaches(path).join(contract_categories(spark, base_path), "contract_sk")
    outcome = F.when(F.col("breached"), "breached").otherwise("survived")
    chosen = sequences.exemplar_entities(per, ["product_category"], "contract_sk", {"survived": 5, "breached": 3},
                                         outcome)
    rows = path.join(group_table(chosen), "contract_sk")
    return rows.select("product_category", "outcome", "contract_sk", F.col("rank").alias("step"), "payment_id",
                       "amount", (F.col("cum_delta_cents") / 100.0).alias("balance_after"))


def dunning_risk_report(spark: SparkSession, base_path: str) -> DataFrame:
    """Per category: contracts with returns, longest return run, share with runs of 3+, breach rate."""
    streaks = returned_debit_streaks(spark, base_path)
    runs = streaks.groupBy("contract_sk").agg(
        F.count_if("returned").alias("_returns"),
        F.coalesce(F.max(F.when(F.col("returned"), F.col("streak_before") + 1)), F.lit(0)).alias("_longest"))
    per = ledger_first_breach(spark, base_path).join(runs, "contract_sk", "left").join(
        contract_categories(spark, base_path), "contract_sk")
    longest = F.coalesce(F.col("_longest"), F.lit(0))
    return per.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("ledgers"),
        F.count_if(F.coalesce(F.col("_returns"), F.lit(0)) > 0).alias("with_returns"),
        F.max(longest).cast("long").alias("max_run"),
        (F.count_if(longest >= 3) / F.count(F.lit(1))).alias("long_run_share"),
        (F.count_if("breached") / F.count(F.lit(1))).alias("breach_rate"),
    )


def _delays(spark: SparkSession, base_path: str) -> DataFrame:
    """Arrival delay in hours (exact to the microsecond) of every distinct payment row."""
    p = tables(spark, base_path).premium_payments.distinct()
    micros = F.expr("timestampdiff(MICROSECOND, booked_at, received_at)")
    return stored(p.select((micros.cast("double") / 3.6e9).alias("delay")), "payment-delays")


def payment_delay_model_fit(spark: SparkSession, base_path: str, bins: int = 48) -> DataFrame:
    """Hourly delay bins on [0, 48] beside an exponential with the mean delay as its scale."""
    d = _delays(spark, base_path)
    in_bin = F.when((F.col("delay") >= 0) & (F.col("delay") <= bins),
                    F.least(F.floor("delay"), F.lit(bins - 1)))
    # A delay counts towards the CDF of every bin whose upper edge is at or above it.
    cdf_from = F.when(F.col("delay") <= bins, F.greatest(F.ceil("delay") - 1, F.lit(0)))
    per = d.select(in_bin.alias("bin"), cdf_from.alias("cdf_bin"), "delay")
    stats = per.agg(F.count(F.lit(1)).alias("n"), F.avg("delay").alias("s"))
    counts = per.where(F.col("bin").isNotNull()).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    cdf = per.where(F.col("cdf_bin").isNotNull()).groupBy(F.col("cdf_bin").alias("bin")).agg(
        F.count(F.lit(1)).alias("_c"))
    spine = stats.select("n", "s", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = spine.join(counts, "bin", "left").join(cdf, "bin", "left")
    running = F.sum(F.coalesce("_c", F.lit(0))).over(Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0))
    mid = F.col("bin") + 0.5
    high = (F.col("bin") + 1).cast("double")
    return full.select(
        F.col("bin").cast("int").alias("bin"), F.col("bin").cast("double").alias("bin_low"), high.alias("bin_high"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        (F.coalesce("count", F.lit(0)) / F.col("n")).alias("observed_density"),
        (running / F.col("n")).alias("observed_cdf"),
        (F.exp(-mid / F.col("s")) / F.col("s")).alias("model_pdf"),
        (F.lit(1.0) - F.exp(-high / F.col("s"))).alias("model_cdf"),
    )


def payment_delay_pit(spark: SparkSession, base_path: str, bins: int = 50) -> DataFrame:
    """Delays through the fitted exponential CDF, binned on [0, 1]; flat density near 1 means a fit."""
    d = _delays(spark, base_path)
    # The fitted scale is one number, so it travels to the driver and back as a literal.
    scale = d.agg(F.avg("delay")).first()[0]
    if scale is None:
        scale = float("nan")
    pit = dist.pit_uniformity(d.where(F.col("delay") >= 0), [], "delay", "exponential", {"scale": float(scale)}, bins)
    return pit.select(F.col("bin").cast("int").alias("bin"), "count", "density")


# Reference SQL (DuckDB) for the ledger measures.
CLEAN_LEDGER_SQL = """
WITH ok AS (
  SELECT * FROM premium_payments
  WHERE outcome IS NOT NULL AND kind IN ('premium', 'withdrawal', 'fee', 'refund')
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY received_at) AS rn FROM ok
) WHERE rn = 1
"""

RETURNED_DEBIT_STREAKS_SQL = "WITH ledger AS (" + CLEAN_LEDGER_SQL + """),
p AS (
  SELECT payment_id, contract_sk, outcome = 'returned' AS returned,
         row_number() OVER (PARTITION BY contract_sk ORDER BY booked_at, payment_id) AS step
  FROM ledger WHERE kind = 'premium'
),
lp AS (
  SELECT *, coalesce(max(CASE WHEN NOT returned THEN step END)
                     OVER (PARTITION BY contract_sk ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS last_paid
  FROM p
)
SELECT payment_id, contract_sk, step, returned, (step - 1 - last_paid)::INTEGER AS streak_before,
       5.0 * pow(2, least(step - 1 - last_paid, 10)) AS dunning_fee
FROM lp
"""

_PATH = "WITH ledger AS (" + CLEAN_LEDGER_SQL + """),
path AS (
  SELECT contract_sk, payment_id, amount,
         row_number() OVER (PARTITION BY contract_sk ORDER BY booked_at, payment_id) AS step,
         CASE WHEN outcome = 'paid' THEN CAST(round(amount * 100) AS BIGINT) ELSE 0 END AS delta
  FROM ledger
),
bal AS (
  SELECT *, sum(delta) OVER (PARTITION BY contract_sk ORDER BY step ROWS UNBOUNDED PRECEDING) AS after FROM path
),
fb AS (
  SELECT contract_sk, count(*) AS n, min(step) FILTER (WHERE after - delta < 0) AS breach_step,
         sum(delta) AS total
  FROM bal GROUP BY 1
),
breach AS (
  SELECT fb.contract_sk, fb.breach_step IS NOT NULL AS breached,
         coalesce(fb.breach_step - 1, fb.n) AS steps_survived,
         coalesce((SELECT b.after - b.delta FROM bal b WHERE b.contract_sk = fb.contract_sk AND b.step = fb.breach_step),
                  fb.total) / 100.0 AS final_balance
  FROM fb
),
cats AS (
  SELECT DISTINCT c.contract_sk, p.product_category
  FROM contracts c JOIN product_catalog p USING (product_sk)
)
"""

LEDGER_FIRST_BREACH_SQL = _PATH + "SELECT * FROM breach"

BREACH_COHORT_OUTCOMES_SQL = _PATH + """
SELECT product_category, count(*) AS ledgers, count(*) FILTER (WHERE breached) AS breached_count,
       count(*) FILTER (WHERE NOT breached) AS surviving_count, count(*) FILTER (WHERE breached) / count(*) AS breach_rate,
       coalesce(avg(steps_survived) FILTER (WHERE breached), 0) AS mean_steps_breached,
       coalesce(avg(final_balance), 0) AS mean_final_all,
       coalesce(avg(final_balance) FILTER (WHERE NOT breached), 0) AS mean_final_survivors,
       coalesce(median(final_balance), 0) AS median_final
FROM breach JOIN cats USING (contract_sk) GROUP BY 1
"""

EXEMPLAR_LEDGERS_SQL = _PATH + """
, lab AS (
  SELECT product_category, contract_sk, CASE WHEN breached THEN 'breached' ELSE 'survived' END AS outcome,
         row_number() OVER (PARTITION BY product_category, breached ORDER BY contract_sk) AS rn
  FROM breach JOIN cats USING (contract_sk)
)
SELECT lab.product_category, lab.outcome, bal.contract_sk, bal.step, bal.payment_id, bal.amount,
       bal.after / 100.0 AS balance_after
FROM lab JOIN bal USING (contract_sk)
WHERE (lab.outcome = 'survived' AND rn <= 5) OR (lab.outcome = 'breached' AND rn <= 3)
"""

DUNNING_RISK_REPORT_SQL = _PATH + """
, streaks AS (""" + RETURNED_DEBIT_STREAKS_SQL.replace("WITH ledger AS (", "WITH ledger2 AS (").replace(
    "FROM ledger WHERE", "FROM ledger2 WHERE") + """),
runs AS (
  SELECT contract_sk, count(*) FILTER (WHERE returned) AS returns,
         coalesce(max(streak_before + 1) FILTER (WHERE returned), 0) AS longest
  FROM streaks GROUP BY 1
)
SELECT product_category, count(*) AS ledgers, count(*) FILTER (WHERE coalesce(returns, 0) > 0) AS with_returns,
       max(coalesce(longest, 0)) AS max_run, count(*) FILTER (WHERE coalesce(longest, 0) >= 3) / count(*) AS long_run_share,
       count(*) FILTER (WHERE breached) / count(*) AS breach_rate
FROM breach JOIN cats USING (contract_sk) LEFT JOIN runs USING (contract_sk) GROUP BY 1
"""

_DELAYS = """
WITH d AS (SELECT (epoch_us(received_at) - epoch_us(booked_at)) / 3.6e9 AS delay FROM (SELECT DISTINCT * FROM premium_payments)),
s AS (SELECT count(*) AS n, avg(delay) AS scale FROM d)
"""

PAYMENT_DELAY_MODEL_FIT_SQL = _DELAYS + """
SELECT i::INTEGER AS bin, i::DOUBLE AS bin_low, (i + 1)::DOUBLE AS bin_high,
       (SELECT count(*) FROM d WHERE delay >= i AND (delay < i + 1 OR (i = 47 AND delay <= 48))) AS count,
       (SELECT count(*) FROM d WHERE delay >= i AND (delay < i + 1 OR (i = 47 AND delay <= 48))) / any_value(n) AS observed_density,
       (SELECT count(*) FROM d WHERE delay <= i + 1) / any_value(n) AS observed_cdf,
       exp(-(i + 0.5) / any_value(scale)) / any_value(scale) AS model_pdf,
       1 - exp(-(i + 1) / any_value(scale)) AS model_cdf
FROM range(48) t(i), s GROUP BY i
"""

PAYMENT_DELAY_PIT_SQL = _DELAYS + """
, u AS (SELECT 1 - exp(-delay / scale) AS u FROM d, s WHERE delay >= 0),
b AS (
  SELECT CASE WHEN u >= 1 THEN 49 ELSE (SELECT max(i) FROM range(50) t(i) WHERE i * 0.02 <= u) END AS bin FROM u
  WHERE u >= 0 AND u <= 1
)
SELECT i::INTEGER AS bin, count(b.bin) AS count, count(b.bin) / ((SELECT count(*) FROM b) * 0.02) AS density
FROM range(50) t(i) LEFT JOIN b ON b.bin = i GROUP BY i
"""
