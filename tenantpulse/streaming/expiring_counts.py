"""30- and 90-day job counters that stay true as time passes.

A day's jobs enter both counters on that day and leave them 30 and 90 days later. So each
company day with jobs makes three changes, and counters are their running sums. Companies
that fall silent expire like others, and a late event changes its day and the days on
which it leaves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantpulse.functions.dates import utc_date
from tenantpulse.session import new_run_dir
from tenantpulse.streaming import common as C
from tenantpulse.streaming.ledger import EventLedger

# Days after which a day's jobs change the 30- and the 90-day counter, and how.
CHANGES = ((0, 1, 1), (30, -1, 0), (90, 0, -1))


def counter_changes(daily: DataFrame, last_day) -> DataFrame:
    """``job30`` and ``job90`` on each day up to ``last_day`` on which one of them differs
    from the day before, from a company's ``jobs`` per ``day``."""
    steps = F.explode(F.array(*(F.struct(F.date_add("day", after).alias("day"), (F.col("jobs") * in30).alias("d30"),
                                         (F.col("jobs") * in90).alias("d90")) for after, in30, in90 in CHANGES)))
    changes = (daily.select("company_id", steps.alias("step")).select("company_id", "step.*")
               .where(F.col("day") <= last_day).groupBy("company_id", "day")
               .agg(F.sum("d30").alias("d30"), F.sum("d90").alias("d90")).where("d30 <> 0 OR d90 <> 0"))
    so_far = Window.partitionBy("company_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("company_id", "day", F.sum("d30").over(so_far).alias("job30"),
                          F.sum("d90").over(so_far).alias("job90"))


def stream_expiring_job_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                               source: DataFrame | None = None) -> DataFrame:
    """Read what is new on the job stream and return each company's counters by day, a row
    where they change, up to the day of the latest record. Events count once however often
    and late they are delivered, also when the job is stopped and started again."""
    out = output_dir or new_run_dir(spark, "stream_expiring_job_counts")
    ledger = EventLedger(spark, os.path.join(out, "ledger"))
    clock = os.path.join(out, "latest")

    def add(batch: DataFrame, batch_id: int) -> None:
        ledger.add(batch, "stream", batch_id)
        C.write_batch(batch.agg(F.max("arrival_ts").alias("arrival_ts")), clock, batch_id)

    C.run_batches(source if source is not None else C.table_stream(spark, data_dir, "job_messages"), add,
                  os.path.join(out, "_checkpoint"))
    last_day = C.read_batches(spark, clock, "arrival_ts timestamp").agg(utc_date(F.max("arrival_ts"))).first()[0]
    daily = ledger.read().groupBy("company_id", "day").agg(F.sum("nb_jobs").alias("jobs"))
    return counter_changes(daily, F.lit(last_day).cast("date"))


STREAM_EXPIRING_JOB_COUNTS_SQL = """WITH events AS (
  SELECT DISTINCT shard_id, sequence_number, payload ->> '$.companyID' AS company_id,
         CAST(payload ->> '$.nbJobs' AS BIGINT) AS nb_jobs,
         CAST(CASE WHEN json_type(payload, '$.creationDate') IN ('BIGINT', 'UBIGINT')
                   THEN make_timestamp(1000 * CAST(payload ->> '$.creationDate' AS BIGINT))
                   ELSE arrival_ts END AS DATE) AS day
  FROM job_messages
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.companyID') = 'VARCHAR'
    AND json_type(payload, '$.nbJobs') IN ('BIGINT', 'UBIGINT')),
daily AS (SELECT company_id, day, sum(nb_jobs) AS jobs FROM events GROUP BY 1, 2),
days AS (
  SELECT company_id, CAST(unnest(generate_series(min(day), (SELECT CAST(max(arrival_ts) AS DATE) FROM job_messages),
                                                 INTERVAL 1 DAY)) AS DATE) AS day FROM daily GROUP BY 1),
counters AS (
  SELECT company_id, day,
         sum(coalesce(jobs, 0)) OVER (PARTITION BY company_id ORDER BY day ROWS 29 PRECEDING) AS job30,
         sum(coalesce(jobs, 0)) OVER (PARTITION BY company_id ORDER BY day ROWS 89 PRECEDING) AS job90
  FROM days LEFT JOIN daily USING (company_id, day)),
compared AS (
  SELECT *, lag(job30, 1, 0) OVER (PARTITION BY company_id ORDER BY day) AS before30,
         lag(job90, 1, 0) OVER (PARTITION BY company_id ORDER BY day) AS before90 FROM counters)
SELECT company_id, day, CAST(job30 AS BIGINT) AS job30, CAST(job90 AS BIGINT) AS job90
FROM compared WHERE job30 <> before30 OR job90 <> before90
"""
