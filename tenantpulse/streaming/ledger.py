"""Ledgers of what a stream has handled, so that nothing counts twice.

Brokers deliver a record again after failures, replays and moved start positions, at times
long after its first copy. A ledger of records lets every job take each record once.

Job counts that are corrected for years can't forget which records they hold. The ledger
keeps one short row per event, in a folder for each event day. A record's event day never
changes, so a new batch is only compared with the days that it has events of, and counts
are only drawn from the days that they need.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.functions.dates import utc_date
from tenantpulse.sources import job_messages as JM
from tenantpulse.streaming import common as C

SCHEMA = ("shard_id string, sequence_number string, company_id string, nb_jobs bigint, "
          "reader string, batch int, day date")
EVENT = ["day", "shard_id", "sequence_number"]
STORED = "stored"


class EventLedger:
    """Events by the reader and micro-batch that added them; a repeated micro-batch
    replaces its first attempt."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _write(self, events: DataFrame, reader: str, batch_id: int) -> None:
        events.write.mode("overwrite").partitionBy("day").parquet(
            os.path.join(self.root, f"reader={reader}", f"batch={batch_id}"))

    @staticmethod
    def _events(messages: DataFrame) -> DataFrame:
        return JM.job_events(messages).select("shard_id", "sequence_number", "company_id", "nb_jobs",
                                              utc_date(F.col("ts")).alias("day"))

    def start(self, messages: DataFrame) -> None:
        """Fill a new ledger with the events of ``messages``; an old one stays as it is."""
        if not C.exists(self.spark, os.path.join(self.root, f"reader={STORED}", "batch=0", "_SUCCESS")):
            self._write(self._events(messages), STORED, 0)

    def add(self, messages: DataFrame, reader: str, batch_id: int) -> DataFrame:
        """Add the events of a micro-batch that the ledger lacks, and return them."""
        events = self._events(messages).persist()
        known = self.on_days_of(events).where((F.col("reader") != reader) | (F.col("batch") != batch_id))
        self._write(events.join(known, EVENT, "left_anti"), reader, batch_id)
        events.unpersist()
        return self.read().where((F.col("reader") == reader) & (F.col("batch") == batch_id))

    def read(self) -> DataFrame:
        if not C.exists(self.spark, self.root):
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).option("basePath", self.root).parquet(self.root)

    def on_days_of(self, rows: DataFrame) -> DataFrame:
        """The events on the days of ``rows``; other days are not read."""
        return self.read().where(F.col("day").isin([row[0] for row in rows.select("day").distinct().collect()]))


class RecordLedger:
    """The keys of handled records with their arrival days. Copies of a record carry its first
    arrival time, so a micro-batch is only compared with the days it has records of. Files are
    sorted by day, so that a scan skips those of other days by their statistics."""

    def __init__(self, spark: SparkSession, root: str, key: list[str]):
        self.spark = spark
        self.root = root
        self.key = key

    def _known(self, first, last, batch_id: int) -> DataFrame:
        """Keys that other micro-batches handled from day ``first`` to ``last``."""
        schema = ", ".join(f"{name} string" for name in self.key) + ", day date, batch int"
        if not C.exists(self.spark, self.root):
            return self.spark.createDataFrame([], schema).drop("batch")
        return self.spark.read.schema(schema).parquet(self.root).where(
            F.col("day").between(first, last) & (F.col("batch") != batch_id)).drop("batch")

    def new_records(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The records of ``batch`` that no other micro-batch handled, once each."""
        day = F.coalesce(utc_date(F.col("arrival_ts")), F.lit("1970-01-01").cast("date"))
        dated = batch.withColumn("day", day)
        first, last = dated.agg(F.min("day"), F.max("day")).first()
        return dated.dropDuplicates(self.key).join(self._known(first, last, batch_id),
                                                   [*self.key, "day"], "left_anti")

    def add(self, records: DataFrame, batch_id: int) -> None:
        C.write_batch(records.select(*self.key, "day").sortWithinPartitions("day"), self.root, batch_id)


def run_new_records(records: DataFrame, handler: Callable[[DataFrame, int], None], out: str,
                    key: list[str] | None = None) -> None:
    """Run ``handler(batch, batch_id)`` on every micro-batch of a record stream, without
    records that were handled before, however long ago.

    A micro-batch that failed half-way comes again under the same number. Its own entries
    don't count as known then, so the handler gets the same records and can replace what
    it wrote."""
    ledger = RecordLedger(records.sparkSession, os.path.join(out, "_records"), key or C.RECORD_KEY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = ledger.new_records(batch, batch_id).persist()
        ledger.add(new, batch_id)
        handler(new.drop("day"), batch_id)
        new.unpersist()

    C.run_batches(records, handle, os.path.join(out, "_checkpoint"))
