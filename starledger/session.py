"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "starledger", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for (ANSI on, AQE on, UTC)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, stream checkpoints and sinks.

    It is the cluster's ``spark.checkpoint.dir`` (or the folder set through
    ``SparkContext.setCheckpointDir``).  Only a local session without either
    gets a fresh temporary folder of its own; on a cluster the setting is
    required, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="starledger-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new folder name under the work root, deleted with all it holds when the application ends."""
    parent = f"{work_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parent)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return f"{parent}/table"


#: Where each table that ``stored`` has made lies.
_stored_at: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df`` read back from a table in the shared work folder, so that no later step computes them again.

    The shuffle files of the write are dropped when it ends, as nothing reads
    them any more; long jobs would otherwise pile them up on the executors.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _stored_at[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files behind a table that ``stored`` has just made in this process, once nothing reads it any more."""
    folder = _stored_at.pop(table, None)
    if folder:
        spark = table.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def durable_root(spark: SparkSession, job: str, base_path: str) -> str:
    """The folder in which a job keeps what later sessions must find: published tables, sinks and stream progress.

    It lies in the folder named by ``spark.starledger.output.dir``, else in the
    configured ``spark.checkpoint.dir`` itself (Spark's own checkpoint folder
    below it changes with every application).  The name depends on the job and
    its input only, so the next session on the same input goes on from there.
    """
    root = spark.conf.get("spark.starledger.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = work_root(spark).rstrip("/").rpartition("/")[0]
    tag = hashlib.sha1(base_path.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{root.rstrip('/')}/{job}-{tag}"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of a local session.

    Operators that run Python inside tasks (``mapInPandas``) send their
    functions by module name, so every worker must be able to import
    ``starledger``.  On a cluster the package is deployed with the application
    (``spark-submit --py-files`` or installed on the executors).  A local
    session, whose workers may start in any folder, gets the package as a zip
    added with ``addPyFile``, once per application.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package)
    archive = os.path.join(tempfile.mkdtemp(prefix="starledger-py-"), "starledger.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
