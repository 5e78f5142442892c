"""Replaying the job stream after an outage.

Daily job counts rest on a ledger of the events counted so far, kept by event day. A replay
reads the stream again from a chosen position and adds only events that the ledger lacks, so
it may overlap with what was counted before, stop and go on, or run twice.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.session import new_run_dir
from tenantpulse.sources.tables import job_messages
from tenantpulse.streaming import common as C
from tenantpulse.streaming.ledger import EventLedger

DEFAULT_START = "2026-06-01 00:00:00"


def start_time(spark: SparkSession, start: str | dt.datetime, path: str) -> dt.datetime | None:
    """Where a replay starts; null for the earliest record. ``latest`` is the time when the
    replay first ran, which is kept for its later runs."""
    if start == "earliest":
        return None
    if start != "latest":
        instant = start if isinstance(start, dt.datetime) else dt.datetime.fromisoformat(start)
        return instant if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)
    if not C.exists(spark, os.path.join(path, "_SUCCESS")):
        spark.range(1).select(F.unix_micros(F.current_timestamp()).alias("micros")).write.mode(
            "overwrite").parquet(path)
    return dt.datetime.fromtimestamp(spark.read.parquet(path).first()[0] / 1e6, dt.timezone.utc)


def stream_replay_daily_jobs(spark: SparkSession, data_dir: str, start: str | dt.datetime = DEFAULT_START,
                             output_dir: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Replay the job stream from ``start`` (a UTC time, ``earliest`` or ``latest``) and add
    what the daily counts lack.

    An output folder without a ledger gets one of all events that arrived before the start.
    Returns the company days that gained events in this replay: ``events_added``,
    ``jobs_added``, and ``jobs`` as now counted for the day. The same start on the same
    folder continues that replay; another start begins a new one on the same counts.
    """
    out = output_dir or new_run_dir(spark, "stream_replay_daily_jobs")
    name = re.sub(r"[^0-9A-Za-z]+", "-", str(start))
    position = start_time(spark, start, os.path.join(out, "_starts", name))
    ledger = EventLedger(spark, os.path.join(out, "ledger"))
    before = job_messages(spark, data_dir)
    ledger.start(before.where(F.lit(False) if position is None else F.col("arrival_ts") < position))
    stream = source if source is not None else C.table_stream(spark, data_dir, "job_messages")
    if position is not None:
        stream = stream.where(F.col("arrival_ts") >= position)
    C.run_batches(stream, lambda batch, batch_id: ledger.add(batch, name, batch_id), os.path.join(out, "_checkpoints", name))
    added = ledger.read().where(F.col("reader") == name).groupBy("company_id", "day").agg(
        F.count(F.lit(1)).alias("events_added"), F.sum("nb_jobs").alias("jobs_added"))
    totals = ledger.on_days_of(added).groupBy("company_id", "day").agg(F.sum("nb_jobs").alias("jobs"))
    return added.join(totals, ["company_id", "day"]).select(
        "company_id", "day", "events_added", "jobs_added", "jobs")


STREAM_REPLAY_DAILY_JOBS_SQL = """WITH events AS (
  SELECT DISTINCT shard_id, sequence_number, arrival_ts, payload ->> '$.companyID' AS company_id,
         CAST(payload ->> '$.nbJobs' AS BIGINT) AS nb_jobs,
         CAST(CASE WHEN json_type(payload, '$.creationDate') IN ('BIGINT', 'UBIGINT')
                   THEN make_timestamp(1000 * CAST(payload ->> '$.creationDate' AS BIGINT))
                   ELSE arrival_ts END AS DATE) AS day
  FROM job_messages
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.companyID') = 'VARCHAR'
    AND json_type(payload, '$.nbJobs') IN ('BIGINT', 'UBIGINT'))
SELECT company_id, day, count(*) FILTER (WHERE arrival_ts >= TIMESTAMP '2026-06-01') AS events_added,
       CAST(sum(nb_jobs) FILTER (WHERE arrival_ts >= TIMESTAMP '2026-06-01') AS BIGINT) AS jobs_added,
       CAST(sum(nb_jobs) AS BIGINT) AS jobs
FROM events GROUP BY company_id, day HAVING events_added > 0
"""
