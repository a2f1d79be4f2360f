"""Keyed streaming state: current contract status and current buyer belief.

Spark keeps two small tables of state across micro-batches, checkpointed with
the query: the ids already applied and one row of running aggregates per key.
Each batch adds to both and emits the keys it changed.  The aggregates are
counts and greatest values, which don't depend on the order of arrival, and an
id counts once, so late, repeated or replayed rows never change a result twice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions.cleaning import canon_status, outcome_is
from starledger.plans.common import tables
from starledger.plans.conversion import BELIEF_PRIOR, P_DECLINED_BUYER, P_DECLINED_OTHER
from starledger.session import durable_root
from starledger.streaming.runner import BatchLog, run_available, state_on_disk, stream_source


def keep_current(log: BatchLog, rows: DataFrame, key: str, row_id: str, values: list[Column], name: str) -> DataFrame:
    """Stream ``rows`` into running aggregates per ``key`` and return their current values.

    Rows of a key with the same ``row_id`` count once.  ``name`` is the table in
    the log that takes what each micro-batch changed.
    """
    current = rows.dropDuplicates([key, row_id]).groupBy(key).agg(*values)
    with state_on_disk(log.spark):
        run_available(current, f"{log.root}/_checkpoint_{name}", lambda b, i: log.write(b, i, name), outputMode="update")
    changes = log.read(name, T.StructType(current.schema.fields + [T.StructField("batch_id", T.IntegerType())]))
    fields = [c for c in current.columns if c != key]
    return changes.groupBy(key).agg(F.max_by(F.struct(*fields), "batch_id").alias("_now")).select(key, "_now.*")


# --- contract status -------------------------------------------------------

def contract_status_stream(spark: SparkSession, base_path: str, root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Current status per contract as the change feed streams in; unknown contracts go to ``rejected``."""
    root = root or durable_root(spark, "contract_status_stream", base_path)
    log = BatchLog(spark, root)
    contracts = tables(spark, base_path).contracts
    known = contracts.select("contract_sk").distinct()
    feed = stream_source(spark, base_path, "contract_updates", max_files_per_trigger)

    rejected = feed.join(known, "contract_sk", "left_anti")
    run_available(rejected, f"{root}/_checkpoint_rejected",
                  lambda b, i: log.write(b, i, "rejected"))

    updates = feed.join(known, "contract_sk", "left_semi").select(
        "contract_sk", "update_id", canon_status("new_status").alias("status"),
        F.unix_micros(F.col("changed_at").cast("timestamp")).alias("changed_us"))
    last = F.max(F.struct("changed_us", "update_id", "status"))
    latest = keep_current(log, updates, "contract_sk", "update_id", [last.alias("last"), F.count("*").alias("n_updates")],
                          "current_status")
    base = contracts.distinct().select("contract_sk", canon_status("status").alias("_s")).groupBy("contract_sk").agg(
        F.count_distinct(F.coalesce(F.col("_s"), F.lit("\u0000"))).alias("_v"), F.max("_s").alias("_s"))
    out = base.join(latest, "contract_sk", "left")
    return out.select(
        "contract_sk",
        F.when(F.col("last").isNotNull(), F.col("last.status")).when(F.col("_v") == 1, F.col("_s")).alias("final_status"),
        F.timestamp_micros(F.col("last.changed_us")).cast("timestamp_ntz").alias("last_changed_at"),
        F.coalesce("n_updates", F.lit(0)).cast("long").alias("n_updates"))


# --- buyer belief -------------------------------------------------------------

LLR_DECLINED = math.log(P_DECLINED_BUYER / P_DECLINED_OTHER)
LLR_OTHER = math.log((1 - P_DECLINED_BUYER) / (1 - P_DECLINED_OTHER))


def prospect_belief_stream(spark: SparkSession, base_path: str, root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each client's current buyer belief, maintained as consultations stream in."""
    root = root or durable_root(spark, "prospect_belief_stream", base_path)
    feed = stream_source(spark, base_path, "consultations", max_files_per_trigger)
    rows = feed.where(F.col("client_sk").isNotNull()).select(
        "client_sk", "consultation_id", F.col("outcome").isNotNull().alias("has_outcome"),
        outcome_is("outcome", "declined").alias("declined"),
        F.unix_micros(F.col("held_at").cast("timestamp")).alias("held_us"))
    last = F.max(F.when(F.col("has_outcome"), F.struct("held_us", "consultation_id")))
    latest = keep_current(BatchLog(spark, root), rows, "client_sk", "consultation_id", [
        F.count_if("has_outcome").alias("n_steps"), F.count_if("declined").alias("n_declined"), last.alias("last")], "evidence")
    log_odds = (F.lit(math.log(BELIEF_PRIOR / (1 - BELIEF_PRIOR))) + F.col("n_declined") * LLR_DECLINED
                + (F.col("n_steps") - F.col("n_declined")) * LLR_OTHER)
    belief = F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds))
    return latest.select("client_sk", "n_steps", F.when(F.col("n_steps") > 0, belief).otherwise(F.lit(BELIEF_PRIOR)).alias("belief"),
                         F.col("last.consultation_id").alias("last_consultation_id"))


# Reference SQL (DuckDB): each client's final belief over the whole feed.
PROSPECT_BELIEF_SQL = """
WITH c AS (SELECT DISTINCT * FROM consultations WHERE client_sk IS NOT NULL),
s AS (
  SELECT client_sk, count(*) FILTER (WHERE outcome IS NOT NULL) AS n_steps,
         sum(CASE WHEN outcome IS NULL THEN 0
                  WHEN lower(regexp_replace(outcome, '^\\s+|\\s+$', '', 'g')) = 'declined' THEN ln(0.55 / 0.92)
                  ELSE ln(0.45 / 0.08) END) AS llr,
         arg_max(consultation_id, (held_at, consultation_id)) FILTER (WHERE outcome IS NOT NULL) AS last_consultation_id
  FROM c GROUP BY 1
)
SELECT client_sk, n_steps, CASE WHEN n_steps = 0 THEN 0.2 ELSE 1 / (1 + exp(-(ln(0.2 / 0.8) + llr))) END AS belief,
       last_consultation_id
FROM s
"""
