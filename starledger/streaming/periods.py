"""A stored table that streams merge into, one period (month or day) at a time.

A micro-batch reads and rewrites only the periods that its own rows belong to,
so its cost doesn't grow with the history.  Each batch writes its periods to a
folder of its own and then a small manifest that names the current folder of
every period.  The manifest makes the batch visible all at once; a repeated
batch starts from the manifest before it and so gives the same table.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.sources.versioned import read_text, write_text


class PeriodTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, time_col: str,
                 reduce: Callable[[DataFrame], DataFrame], unit: str = "month"):
        """``reduce`` turns old and new rows of some periods into what is kept; ``unit`` is ``month`` or ``day``."""
        self.spark, self.root, self.schema, self.reduce = spark, root.rstrip("/"), schema, reduce
        day = F.to_date(time_col)
        self.period = (day if unit == "day" else F.trunc(day, unit)).cast("string")

    def manifest(self, batch_id: int | None = None) -> dict:
        """``{"periods": {period: batch}, "notes": {...}}`` after a batch, by default the last one."""
        name = read_text(self.spark, f"{self.root}/LAST") if batch_id is None else str(batch_id)
        text = read_text(self.spark, f"{self.root}/manifests/{name}") if name else None
        return json.loads(text) if text else {"periods": {}, "notes": {}}

    def read(self, periods: dict[str, int]) -> DataFrame:
        if not periods:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.root}/periods/batch_id={batch}/period={p}" for p, batch in sorted(periods.items())])

    def merge(self, rows: DataFrame, batch_id: int) -> tuple[dict, set[str]]:
        """Merge a batch; returns the manifest to ``commit`` and the periods that changed."""
        manifest = self.manifest(batch_id - 1)
        known = manifest["periods"]
        touched = {r[0] for r in rows.select(self.period).distinct().collect()}  # periods, not rows
        if touched:
            merged = self.reduce(self.read({p: known[p] for p in touched if p in known}).unionByName(rows.select(*self.schema.names)))
            # A period with most of the rows is written by several tasks.
            (merged.withColumn("period", self.period).hint("rebalance", F.col("period"))
             .write.mode("overwrite").partitionBy("period").parquet(f"{self.root}/periods/batch_id={batch_id}"))
        known.update(dict.fromkeys(touched, batch_id))
        return manifest, touched

    def commit(self, manifest: dict, batch_id: int) -> None:
        write_text(self.spark, f"{self.root}/manifests/{batch_id}", json.dumps(manifest))
        write_text(self.spark, f"{self.root}/LAST", str(batch_id))

