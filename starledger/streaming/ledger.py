"""Streaming ingest of the premium ledger and daily collection totals.

Both keep the clean ledger, one row per payment, as a table by month of booking
(see ``streaming.periods``).  A micro-batch merges its rows into the months
they belong to and reads no others.  Of a payment's copies the one received
first counts, so the result is the same for any arrival order, batch size or
number of restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.plans.ledger import KINDS, LEDGER_COLUMNS, clean_ledger, well_formed
from starledger.session import durable_root
from starledger.sources.tables import RAW_SCHEMAS
from starledger.streaming.periods import PeriodTable
from starledger.streaming.runner import BatchLog, run_available, stream_source

LEDGER_SCHEMA = RAW_SCHEMAS["premium_payments"]
#: Days from the start of a booking day until later payments for it are late.
ALLOWANCE_DAYS = 8
QUARANTINE_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("reason", T.StringType())])


def _reason() -> F.Column:
    return (F.when(F.col("outcome").isNull(), "outcome missing")
            .when(~F.col("kind").isin(*KINDS) | F.col("kind").isNull(), "unknown kind"))


def ledger_table(spark: SparkSession, root: str) -> PeriodTable:
    return PeriodTable(spark, f"{root}/ledger", LEDGER_SCHEMA, "booked_at", clean_ledger)


def ingest_ledger(spark: SparkSession, base_path: str, root: str | None = None,
                  max_files_per_trigger: int | None = None) -> PeriodTable:
    root = root or durable_root(spark, "payment_ledger", base_path)
    log, ledger = BatchLog(spark, root), ledger_table(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.where(~well_formed(batch) | F.col("kind").isNull()).withColumn("reason", _reason()),
                  batch_id, "quarantine")
        manifest, _ = ledger.merge(batch.where(well_formed(batch)), batch_id)
        ledger.commit(manifest, batch_id)

    source = stream_source(spark, base_path, "premium_payments", max_files_per_trigger)
    run_available(source, f"{root}/_checkpoint", handle)
    return ledger


def payment_ledger_ingest(spark: SparkSession, base_path: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The clean ledger after streaming in everything available."""
    ledger = ingest_ledger(spark, base_path, root, max_files_per_trigger)
    return ledger.read(ledger.manifest()["periods"]).select(*LEDGER_COLUMNS)


def _classified(ledger: DataFrame) -> DataFrame:
    booking = F.to_date("booked_at")
    deadline = F.date_add(booking, ALLOWANCE_DAYS).cast("timestamp_ntz")
    return ledger.select("payment_id", booking.alias("booking_date"), "amount", "outcome",
                         (F.col("received_at") < deadline).alias("on_time"))


def daily_totals(ledger: DataFrame) -> DataFrame:
    c = _classified(ledger)
    paid_on_time = F.col("on_time") & (F.col("outcome") == "paid")
    return c.groupBy("booking_date").agg(
        F.count_if(paid_on_time).alias("on_time_paid_count"),
        F.coalesce(F.sum(F.when(paid_on_time, F.col("amount"))), F.lit(0.0)).alias("on_time_paid_amount"),
        F.count_if(~F.col("on_time")).alias("late_count"))


DAY_SCHEMA = T.StructType([
    T.StructField("booking_date", T.DateType()), T.StructField("on_time_paid_count", T.LongType()),
    T.StructField("on_time_paid_amount", T.DoubleType()), T.StructField("late_count", T.LongType()),
    T.StructField("batch_id", T.IntegerType())])


def emitted_days(log: BatchLog) -> DataFrame:
    """The current row of every day whose allowance has passed."""
    rows = log.read("emitted_days", DAY_SCHEMA)
    last = F.max_by(F.struct(*DAY_SCHEMA.names[1:4]), "batch_id").alias("_last")
    return rows.groupBy("booking_date").agg(last).select("booking_date", "_last.*")


def payment_collections_stream(spark: SparkSession, base_path: str, root: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily on-time collections and late counts by booking day.

    The newest arrival so far is the stream's clock.  Once it passes a day's
    allowance, the day's totals are emitted.  Payments that arrive later are
    late by their own arrival time: the day is emitted again with a higher late
    count and unchanged totals.  The returned table adds the days that are
    still open.
    """
    root = root or durable_root(spark, "payment_collections", base_path)
    log, ledger = BatchLog(spark, root), ledger_table(spark, root)
    closing = F.date_add("booking_date", ALLOWANCE_DAYS).cast("timestamp_ntz")

    def handle(batch: DataFrame, batch_id: int) -> None:
        clean = batch.where(well_formed(batch))
        manifest, touched = ledger.merge(clean, batch_id)
        before = dt.datetime.fromisoformat(manifest["notes"].get("clock", "0001-01-01"))
        newest = clean.agg(F.max("received_at")).first()[0]
        clock = max(before, newest or before)
        # Days close while the clock passes them, which may be in months without new payments.
        passed = {p for p in manifest["periods"] if before <= _month_closed(p) and _month_start(p) <= clock}
        days = daily_totals(ledger.read({p: b for p, b in manifest["periods"].items() if p in touched | passed}))
        log.write(days.where(closing <= F.lit(clock)), batch_id, "emitted_days")
        manifest["notes"]["clock"] = clock.isoformat()
        ledger.commit(manifest, batch_id)

    source = stream_source(spark, base_path, "premium_payments", max_files_per_trigger)
    run_available(source, f"{root}/_checkpoint", handle)
    manifest = ledger.manifest()
    clock = dt.datetime.fromisoformat(manifest["notes"].get("clock", "0001-01-01"))
    recent = ledger.read({p: b for p, b in manifest["periods"].items() if _month_closed(p) > clock})
    return emitted_days(log).unionByName(daily_totals(recent).where(closing > F.lit(clock)))


def _month_start(period: str) -> dt.datetime:
    """When the month's first day may close."""
    return dt.datetime.fromisoformat(period)


def _month_closed(period: str) -> dt.datetime:
    """A time by which all days of the month have closed."""
    return dt.datetime.fromisoformat(period) + dt.timedelta(days=31 + ALLOWANCE_DAYS)


# Reference SQL (DuckDB): daily collections over the clean ledger.
PAYMENT_COLLECTIONS_SQL = """
WITH ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY received_at) AS rn FROM premium_payments
    WHERE outcome IS NOT NULL AND kind IN ('premium', 'withdrawal', 'fee', 'refund')) WHERE rn = 1
), c AS (
  SELECT CAST(booked_at AS DATE) AS booking_date, amount, outcome,
         received_at < CAST(CAST(booked_at AS DATE) + INTERVAL 8 DAY AS TIMESTAMP) AS on_time
  FROM ledger
)
SELECT booking_date, count(*) FILTER (WHERE on_time AND outcome = 'paid') AS on_time_paid_count,
       coalesce(sum(amount) FILTER (WHERE on_time AND outcome = 'paid'), 0) AS on_time_paid_amount,
       count(*) FILTER (WHERE NOT on_time) AS late_count
FROM c GROUP BY 1
"""
