"""Shared preparation of the raw warehouse tables for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.calendar import calendar_dim
from starledger.functions.cleaning import canon_status, money
from starledger.sources.tables import Tables


def tables(spark: SparkSession, base_path: str) -> Tables:
    return Tables(spark, base_path)


def contract_fact(raw_contracts: DataFrame) -> DataFrame:
    """Distinct contract rows with money as decimal(18,2) and a canonical status.

    Exact repeats count once; rows that differ but share a contract_sk all
    count.  NaN amounts become NULL before the decimal cast.
    """
    return raw_contracts.distinct().select(
        "contract_sk", "contract_id", "adviser_sk", "client_sk", "product_sk", "signing_date_sk",
        money("contract_value").alias("contract_value"),
        money("commission").alias("commission"),
        money("premium_monthly").alias("premium_monthly"),
        "duration_months",
        canon_status("status").alias("status"),
        F.col("status").alias("raw_status"),
    )


def business_calendar(spark: SparkSession) -> DataFrame:
    return calendar_dim(spark)
