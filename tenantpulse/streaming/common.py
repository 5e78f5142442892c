"""Shared plumbing of the streaming jobs: sources, de-duplication, running
to the end of the available input, and batch-versioned state tables."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.sources import tables

DEDUP_DELAY = "7 days"
RECORD_KEY = ["shard_id", "sequence_number"]


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """A table read as a stream, whether ``<data_dir>/<name>.parquet`` is one file
    or a folder of files. The pattern in the path makes the stream accept both.

    ``options`` go to the reader, for example ``{"latestFirst": "true"}`` to
    start from the newest files; a broker source takes its own start position
    the same way (Kafka's ``startingOffsets``)."""
    schema = tables.read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(data_dir, f"{name}.parque[t]"))


def folder_stream(spark: SparkSession, folder: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file of a folder read as a stream, a file per trigger if asked."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def distinct_records(stream: DataFrame, key: list[str] | None = None,
                     delay: str = DEDUP_DELAY) -> DataFrame:
    """Drop redelivered copies of a record across micro-batches.

    The watermark that bounds the de-duplication state is on the time each
    record is processed (the micro-batch's timestamp), not on a time carried
    by the record: processing time only moves forward, so no record is ever
    behind the watermark and dropped as late, however out of order the
    stream's own times are. Copies processed within ``delay`` of each other
    are dropped; older state is evicted."""
    return (stream.withColumn("_seen_at", F.current_timestamp())
            .withWatermark("_seen_at", delay)
            .dropDuplicatesWithinWatermark(key or RECORD_KEY)
            .drop("_seen_at"))


def run_available(writer, checkpoint: str, timeout_s: int | None = None):
    """Process everything available now, then stop; return the query."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                checkpoint: str):
    """Run ``handler(batch, batch_id)`` on every micro-batch of ``stream``."""
    return run_available(stream.writeStream.foreachBatch(handler), checkpoint)


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:09d}")


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's output to its own folder, replacing a previous
    attempt of the same batch, so replays never duplicate rows."""
    df.write.mode("overwrite").format(fmt).save(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All micro-batch outputs under ``root`` (empty when there are none)."""
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).drop("batch")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class BatchVersions:
    """A state table versioned by micro-batch: ``v=0`` is the initial state,
    batch ``n`` reads ``v=n`` and writes ``v=n+1``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, version: int) -> str:
        return os.path.join(self.root, f"v={version:09d}")

    def initialise(self, df: DataFrame) -> None:
        if not exists(self.spark, self.path(0)):
            df.write.mode("overwrite").parquet(self.path(0))

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        return sorted(int(s.getPath().getName()[2:]) for s in fs.listStatus(hpath)
                      if s.getPath().getName().startswith("v="))

    def before(self, batch_id: int) -> DataFrame:
        """The state as it was before ``batch_id``: the newest version not
        newer than ``batch_id``."""
        earlier = [v for v in self._versions() if v <= batch_id]
        if not earlier:
            raise FileNotFoundError(self.root)
        return self.spark.read.parquet(self.path(earlier[-1]))

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id + 1))

    def latest(self) -> DataFrame:
        return self.spark.read.parquet(self.path(self._versions()[-1]))

