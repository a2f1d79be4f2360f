"""The raw tables of the contract warehouse and how to read them.

Tables are Parquet datasets named ``<table>.parquet`` under one base folder.
Reads are lazy, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "adviser_roster": T.StructType([
        T.StructField("adviser_sk", T.IntegerType()),
        T.StructField("adviser_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("experience_level", T.StringType()),
        T.StructField("hire_date", T.DateType()),
        T.StructField("is_active", T.ByteType()),
    ]),
    "product_catalog": T.StructType([
        T.StructField("product_sk", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("risk_level", T.StringType()),
    ]),
    "client_profiles": T.StructType([
        T.StructField("client_sk", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
    ]),
    "contracts": T.StructType([
        T.StructField("contract_sk", T.LongType()),
        T.StructField("contract_id", T.StringType()),
        T.StructField("adviser_sk", T.IntegerType()),
        T.StructField("client_sk", T.LongType()),
        T.StructField("product_sk", T.IntegerType()),
        T.StructField("signing_date_sk", T.IntegerType()),
        T.StructField("contract_value", T.DoubleType()),
        T.StructField("commission", T.DoubleType()),
        T.StructField("premium_monthly", T.DoubleType()),
        T.StructField("duration_months", T.ShortType()),
        T.StructField("status", T.StringType()),
    ]),
    "contract_updates": T.StructType([
        T.StructField("update_id", T.LongType()),
        T.StructField("contract_sk", T.LongType()),
        T.StructField("new_status", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]),
    "premium_payments": T.StructType([
        T.StructField("payment_id", T.LongType()),
        T.StructField("contract_sk", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("booked_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("remittance", T.StringType()),
    ]),
    "consultations": T.StructType([
        T.StructField("consultation_id", T.LongType()),
        T.StructField("adviser_sk", T.IntegerType()),
        T.StructField("client_sk", T.LongType()),
        T.StructField("held_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("duration_min", T.ShortType()),
        T.StructField("notes", T.StringType()),
    ]),
    "portfolio_valuations": T.StructType([
        T.StructField("valuation_date", T.DateType()),
        T.StructField("client_sk", T.LongType()),
        T.StructField("assets_eur", T.DoubleType()),
        T.StructField("n_contracts", T.ShortType()),
        T.StructField("source", T.StringType()),
    ]),
    "screening_results": T.StructType([
        T.StructField("screening_id", T.LongType()),
        T.StructField("contract_sk", T.LongType()),
        T.StructField("rule_set", T.StringType()),
        T.StructField("screened_at", T.TimestampNTZType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("flagged", T.BooleanType()),
        T.StructField("confirmed", T.BooleanType()),
    ]),
}


def table_path(base_path: str, name: str) -> str:
    return f"{base_path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read one raw table by name; its columns come out in the declared order."""
    df = spark.read.parquet(table_path(base_path, name))
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy accessors for the raw tables under one base folder."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.base_path = base_path

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_path, name)
