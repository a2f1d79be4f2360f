"""Incremental loads: bring the published warehouse up to date with a new delivery.

The warehouse keeps every row it was ever given, the ones that break a rule in
quarantine.  So a delivery is judged together with what is stored, and earlier
deliveries are never read again.  Rows in quarantine are released once their
master row has come, and published rows are withdrawn when a new row claims
their key.  Dimensions and fact become visible together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.plans.warehouse import conform, publish_star
from starledger.plans.warehouse_spec import SOURCES
from starledger.sources import versioned


def _version_tables(spark: SparkSession, root: str, version: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The published rows of a version and those it holds back."""
    base = f"{root.rstrip('/')}/versions/{version}"
    return spark.read.parquet(f"{base}/{name}"), spark.read.parquet(f"{base}/quarantine_{name}").drop("broken_rule")


def apply_delivery(spark: SparkSession, root: str, delivery: dict[str, DataFrame]) -> str:
    """Add raw rows to the warehouse under ``root`` and publish it; returns the new version.

    ``delivery`` maps published table names (``dim_client``, ``fact_contracts``,
    ...) to raw rows; a table without new rows may be left out once the
    warehouse exists.  Rows that were delivered before change nothing, so a
    delivery can be repeated after a failure.
    """
    unknown = set(delivery) - set(SOURCES)
    if unknown:
        raise ValueError(f"not tables of the warehouse: {', '.join(sorted(unknown))}")
    version = versioned.current_version(spark, root)
    if version is None and len(delivery) < len(SOURCES):
        raise ValueError("the first delivery must hold every table")
    rows = {}
    for name in SOURCES:
        parts = [conform(delivery[name], name)] if name in delivery else []
        if version is not None:
            parts += _version_tables(spark, root, version, name)
        rows[name] = parts[0]
        for part in parts[1:]:
            rows[name] = rows[name].unionByName(part)
    return publish_star(spark, root, rows)


def compare_versions(spark: SparkSession, root: str, before: str, after: str) -> DataFrame:
    """Per table, what a delivery changed between two versions; rows are compared in all columns.

    ``released`` are those of the ``added`` rows that the earlier version held
    in quarantine.  Each table takes one grouping of its rows.
    """
    out = None
    for name in SOURCES:
        old, held = _version_tables(spark, root, before, name)
        new, _ = _version_tables(spark, root, after, name)
        sides = [df.withColumn("_side", F.lit(side)) for side, df in (("old", old), ("held", held), ("new", new))]
        is_in = lambda side: F.max(F.col("_side") == side).alias(f"_{side}")
        rows = sides[0].unionByName(sides[1]).unionByName(sides[2]).groupBy(*old.columns).agg(
            is_in("old"), is_in("held"), is_in("new"))
        part = rows.agg(
            F.count_if("_old").alias("first_rows"),
            F.count_if(F.expr("_new AND NOT _old")).alias("added"),
            F.count_if(F.expr("_new AND NOT _old AND _held")).alias("released"),
            F.count_if(F.expr("_old AND NOT _new")).alias("withdrawn"),
            F.count_if("_new").alias("final_rows")).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out
