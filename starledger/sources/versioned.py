"""All-or-nothing publishing of a set of Parquet tables.

A set is written under ``<root>/versions/<version>/<table>``; a ``_COMPLETE``
marker is written last, then the ``CURRENT`` pointer names the version.
Readers follow ``CURRENT``, so they see the old set until the new one is whole,
and a failed run leaves the previous version readable.  One writer per root.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], version: str | None = None) -> str:
    """Write every table of the set in order, then mark the version complete and current."""
    version = version or new_version()
    base = f"{root.rstrip('/')}/versions/{version}"
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
    write_text(spark, f"{base}/_COMPLETE", version)
    write_text(spark, f"{root.rstrip('/')}/CURRENT", version)
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    version = read_text(spark, f"{root.rstrip('/')}/CURRENT")
    if not version:
        return None
    version = version.strip()
    if not exists(spark, f"{root.rstrip('/')}/versions/{version}/_COMPLETE"):
        return None
    return version


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/versions/{version}/{name}")


class VersionWriter:
    """Writes one table set step by step; nothing is visible until ``commit``."""

    def __init__(self, spark: SparkSession, root: str, version: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = version or new_version()
        self.base = f"{self.root}/versions/{self.version}"
        self.names: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of the set and return it read back from storage."""
        df.write.mode("overwrite").parquet(self.path(name))
        self.names.append(name)
        return self.spark.read.parquet(self.path(name))

    def commit(self) -> str:
        write_text(self.spark, f"{self.base}/_COMPLETE", "\n".join(self.names))
        write_text(self.spark, f"{self.root}/CURRENT", self.version)
        return self.version
