"""Streaming contract ingest: validate each row against the masters and rules, quarantine failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions.calendar import is_calendar_key
from starledger.functions.cleaning import canon_status, money
from starledger.plans.common import tables
from starledger.session import durable_root
from starledger.streaming.runner import BatchLog, run_available, stream_source

FACT_OUT = T.StructType([
    T.StructField("contract_sk", T.LongType()), T.StructField("contract_id", T.StringType()),
    T.StructField("adviser_sk", T.IntegerType()), T.StructField("client_sk", T.LongType()),
    T.StructField("product_sk", T.IntegerType()), T.StructField("signing_date_sk", T.IntegerType()),
    T.StructField("contract_value", T.DecimalType(18, 2)), T.StructField("commission", T.DecimalType(18, 2)),
    T.StructField("premium_monthly", T.DecimalType(18, 2)), T.StructField("duration_months", T.ShortType()),
    T.StructField("status", T.StringType()),
])
FACT_WITH_BATCH = T.StructType(FACT_OUT.fields + [T.StructField("batch_id", T.IntegerType())])
REQUIRED = ["contract_sk", "contract_id", "adviser_sk", "client_sk", "product_sk", "signing_date_sk",
            "contract_value", "commission", "duration_months", "status"]


def validate(batch: DataFrame, advisers: DataFrame, clients: DataFrame, products: DataFrame) -> DataFrame:
    """Adds ``failed_rule``: the first rule a contract row breaks, or NULL when it is accepted."""
    flagged = (batch
               .join(advisers.select("adviser_sk").distinct().withColumn("_a", F.lit(True)), "adviser_sk", "left")
               .join(clients.select("client_sk").distinct().withColumn("_c", F.lit(True)), "client_sk", "left")
               .join(products.select("product_sk").distinct().withColumn("_p", F.lit(True)), "product_sk", "left"))
    rule = None
    checks = []
    for c in REQUIRED:
        missing = F.col(c).isNull()
        if c in ("contract_value", "commission"):
            missing = missing | F.isnan(F.col(c))
        checks.append((missing, f"not_null:{c}"))
    checks += [
        (F.char_length("contract_id") > 30, "max_length:contract_id"),
        (canon_status("status").isNull(), "status_domain"),
        (F.col("_a").isNull(), "unknown_adviser"),
        (F.col("_c").isNull(), "unknown_client"),
        (F.col("_p").isNull(), "unknown_product"),
        (~is_calendar_key("signing_date_sk"), "signing_date"),
    ]
    for cond, name in checks:
        cond = F.coalesce(cond, F.lit(False))
        rule = F.when(cond, F.lit(name)) if rule is None else rule.when(cond, F.lit(name))
    return flagged.select(*batch.columns, rule.alias("failed_rule"))


def accepted_rows(flagged: DataFrame) -> DataFrame:
    ok = flagged.where(F.col("failed_rule").isNull())
    return ok.select(
        "contract_sk", "contract_id", "adviser_sk", "client_sk", "product_sk", "signing_date_sk",
        money("contract_value").alias("contract_value"), money("commission").alias("commission"),
        money("premium_monthly").alias("premium_monthly"), "duration_months",
        canon_status("status").alias("status"))


def contract_ingest_stream(spark: SparkSession, base_path: str, root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct accepted contract rows after streaming in everything available."""
    root = root or durable_root(spark, "contract_ingest_stream", base_path)
    log = BatchLog(spark, root)
    t = tables(spark, base_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged = validate(batch, t.adviser_roster, t.client_profiles, t.product_catalog).persist()
        log.write(flagged.where(F.col("failed_rule").isNotNull()), batch_id, "quarantine")
        # A replayed batch writes its own folder again, so only other batches count as earlier.
        earlier = log.read("fact", FACT_WITH_BATCH).where(F.col("batch_id") < batch_id).drop("batch_id")
        log.write(accepted_rows(flagged).subtract(earlier), batch_id, "fact")
        flagged.unpersist()

    source = stream_source(spark, base_path, "contracts", max_files_per_trigger)
    run_available(source, f"{root}/_checkpoint", handle)
    return log.read("fact", FACT_WITH_BATCH).drop("batch_id")


# Reference SQL (DuckDB): the accepted, conformed contract rows.
CONTRACT_INGEST_SQL = """
WITH c AS (
  SELECT *, lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS s,
         try_strptime(CAST(signing_date_sk AS VARCHAR), '%Y%m%d') AS d
  FROM contracts
)
SELECT DISTINCT contract_sk, contract_id, adviser_sk, client_sk, product_sk, signing_date_sk,
       TRY_CAST(contract_value AS DECIMAL(18,2)) AS contract_value, TRY_CAST(commission AS DECIMAL(18,2)) AS commission,
       TRY_CAST(premium_monthly AS DECIMAL(18,2)) AS premium_monthly, duration_months,
       CASE s WHEN 'active' THEN 'Active' WHEN 'completed' THEN 'Completed' ELSE 'Cancelled' END AS status
FROM c
WHERE contract_sk IS NOT NULL AND contract_id IS NOT NULL AND adviser_sk IS NOT NULL AND client_sk IS NOT NULL
  AND product_sk IS NOT NULL AND signing_date_sk IS NOT NULL AND duration_months IS NOT NULL
  AND contract_value IS NOT NULL AND CAST(contract_value AS VARCHAR) NOT ILIKE '%nan%'
  AND commission IS NOT NULL AND CAST(commission AS VARCHAR) NOT ILIKE '%nan%'
  AND length(contract_id) <= 30 AND s IN ('active', 'completed', 'cancelled')
  AND adviser_sk IN (SELECT adviser_sk FROM adviser_roster WHERE adviser_sk IS NOT NULL)
  AND client_sk IN (SELECT client_sk FROM client_profiles WHERE client_sk IS NOT NULL)
  AND product_sk IN (SELECT product_sk FROM product_catalog WHERE product_sk IS NOT NULL)
  AND d IS NOT NULL AND strftime(d, '%Y%m%d') = CAST(signing_date_sk AS VARCHAR)
  AND signing_date_sk BETWEEN 20200101 AND 20261231
"""
