"""Stream sources, per-batch sinks and the run loop shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starledger.sources.tables import RAW_SCHEMAS, table_path
from starledger.sources.versioned import exists, is_dir


STATE_STORE = "spark.sql.streaming.stateStore"
DISK_STORE = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block keep their state on disk, so that it may outgrow the executors' memory.

    What the session itself has set stays.
    """
    ours = {key: value for key, value in DISK_STORE.items() if spark.conf.get(key, None) is None}
    for key, value in ours.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in ours:
            spark.conf.unset(key)


def stream_source(spark: SparkSession, base_path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over one raw table: a folder of Parquet files, or a single file."""
    path = table_path(base_path, name)
    if not is_dir(spark, path):
        head, _, tail = path.rpartition(".")
        path = f"{head}[.]{tail}"
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class BatchLog:
    """Append-only tables written one folder per micro-batch (``batch_id=<n>``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int, name: str) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        path = f"{self.root}/{name}"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)


def run_available(stream: DataFrame, checkpoint: str, handler=None, query_name: str | None = None,
                  **write_options) -> None:
    """Process everything available now, in micro-batches, then stop."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    for key, value in write_options.items():
        writer = writer.option(key, value)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    if write_options.get("outputMode"):
        writer = writer.outputMode(write_options["outputMode"])
    query = writer.start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream failed: {exc}")
