"""Appending conformed tables to existing relational database tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, batchsize: int = 500, properties: dict | None = None) -> None:
    """Append rows in batches of ``batchsize``, keeping the supplied surrogate keys.

    Each partition writes through its own connection and commits on its own,
    so an append is not atomic across partitions; load into a staging table
    and switch it over inside the database when that matters.
    """
    (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
     .option("batchsize", str(batchsize)).options(**(properties or {})).save())
