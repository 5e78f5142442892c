"""Dashboard metrics over the job log.

The job log is the largest dashboard input and one tenant owns a large slice
of it. Every metric here aggregates the log by company (and day) *before* it
meets the tenant table, so the shuffle carries at most one partial row per
company per task, and the join afterwards is between two company-sized sides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantpulse.operators.counters import window_sums
from tenantpulse.sources import job_log as log_source
from tenantpulse.sources import tables

DEFAULT_AS_OF = "2026-06-30"

# Job-log rows with a company and a readable MM/dd/yyyy HH:mm:ss date, in SQL.
JOB_ROWS_CTE = """job_rows AS (
  SELECT company_id, ts, CAST(ts AS DATE) AS day, coalesce(job_submitted, 0) AS jobs, data_size
  FROM (SELECT *, CASE WHEN regexp_full_match(date_text,
                    '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(date_text, '%m/%d/%Y %H:%M:%S') END AS ts
        FROM job_log)
  WHERE company_id IS NOT NULL AND ts IS NOT NULL)"""


def _dated(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_source.dated_jobs(tables.job_log(spark, data_dir))


def jobs_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company with dated log rows: all its jobs."""
    return _dated(spark, data_dir).groupBy("company_id").agg(F.sum("jobs").alias("jobs"))


def parse_job_log_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job-log row with ``ts`` and ``day`` read from its text date."""
    log = tables.job_log(spark, data_dir)
    return log_source.with_times(log).select("company_id", "userid", "date_text", "data_size",
                                             "job_submitted", "ts", "day")


PARSE_JOB_LOG_DATES_SQL = """
SELECT company_id, userid, date_text, data_size, job_submitted, ts, CAST(ts AS DATE) AS day
FROM (SELECT *, CASE WHEN regexp_full_match(date_text,
                  '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(date_text, '%m/%d/%Y %H:%M:%S') END AS ts FROM job_log)
"""


def jobs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs and log rows on each UTC day."""
    return (_dated(spark, data_dir).groupBy("day")
            .agg(F.sum("jobs").alias("jobs"), F.count(F.lit(1)).alias("log_rows")))


JOBS_PER_DAY_SQL = f"""WITH {JOB_ROWS_CTE}
SELECT day, CAST(sum(jobs) AS BIGINT) AS jobs, count(*) AS log_rows FROM job_rows GROUP BY day
"""


def jobs_per_tenant_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs per company (tenant or not) per UTC day."""
    return (_dated(spark, data_dir).groupBy("company_id", "day")
            .agg(F.sum("jobs").alias("jobs")))


JOBS_PER_TENANT_DAY_SQL = f"""WITH {JOB_ROWS_CTE}
SELECT company_id, day, CAST(sum(jobs) AS BIGINT) AS jobs FROM job_rows GROUP BY company_id, day
"""


def data_size_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: log rows and the total, mean and largest data size."""
    log = tables.job_log(spark, data_dir).where(F.col("company_id").isNotNull())
    return (log.groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("log_rows"),
                 F.sum("data_size").alias("total_size"),
                 F.avg("data_size").alias("mean_size"),
                 F.max("data_size").alias("max_size")))


DATA_SIZE_PER_TENANT_SQL = """
SELECT company_id, count(*) AS log_rows, CAST(sum(data_size) AS BIGINT) AS total_size,
       avg(data_size) AS mean_size, max(data_size) AS max_size
FROM job_log WHERE company_id IS NOT NULL GROUP BY company_id
"""


def _tenant_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tenant with its dated jobs, zero when none."""
    t = tables.tenants(spark, data_dir).select("company_id")
    return (t.join(jobs_by_company(spark, data_dir), "company_id", "left")
            .withColumn("jobs", F.coalesce(F.col("jobs"), F.lit(0)).cast("long")))


def _ranked(top: DataFrame, order) -> DataFrame:
    # The window runs over the k rows left after the limit, never the table.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def busiest_tenants(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` tenants with the most jobs and their share of all tenants' jobs."""
    per_tenant = _tenant_jobs(spark, data_dir)
    total = per_tenant.agg(F.sum("jobs")).scalar()
    order = [F.col("jobs").desc(), F.col("company_id").asc()]
    top = per_tenant.orderBy(*order).limit(k)
    return (_ranked(top, order)
            .select(F.col("rank").cast("int"), "company_id", "jobs",
                    F.when(total != 0, F.col("jobs") / total).alias("share")))


BUSIEST_TENANTS_SQL = f"""WITH {JOB_ROWS_CTE},
per_tenant AS (
  SELECT t.company_id, CAST(coalesce(sum(j.jobs), 0) AS BIGINT) AS jobs
  FROM tenants t LEFT JOIN job_rows j ON j.company_id = t.company_id GROUP BY t.company_id)
SELECT CAST(row_number() OVER (ORDER BY jobs DESC, company_id) AS INT) AS rank, company_id, jobs,
       CASE WHEN (SELECT sum(jobs) FROM per_tenant) <> 0
            THEN jobs / (SELECT sum(jobs) FROM per_tenant) END AS share
FROM per_tenant ORDER BY jobs DESC, company_id LIMIT 10
"""


def least_active_tenants(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` tenants with the fewest jobs, counting tenants with none."""
    order = [F.col("jobs").asc(), F.col("company_id").asc()]
    top = _tenant_jobs(spark, data_dir).orderBy(*order).limit(k)
    return _ranked(top, order).select(F.col("rank").cast("int"), "company_id", "jobs")


LEAST_ACTIVE_TENANTS_SQL = f"""WITH {JOB_ROWS_CTE},
per_tenant AS (
  SELECT t.company_id, CAST(coalesce(sum(j.jobs), 0) AS BIGINT) AS jobs
  FROM tenants t LEFT JOIN job_rows j ON j.company_id = t.company_id GROUP BY t.company_id)
SELECT CAST(row_number() OVER (ORDER BY jobs, company_id) AS INT) AS rank, company_id, jobs
FROM per_tenant ORDER BY jobs, company_id LIMIT 10
"""


def recomputed_counters(spark: SparkSession, data_dir: str,
                        as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every tenant's stored counters beside jobs in the 30 and 90 days to ``as_of``."""
    t = tables.tenants(spark, data_dir).select(
        "company_id", F.col("job30").alias("stored_job30"), F.col("job90").alias("stored_job90"))
    sums = window_sums(_dated(spark, data_dir), as_of)
    return (t.join(sums, "company_id", "left")
            .withColumn("job30", F.coalesce(F.col("job30"), F.lit(0)).cast("long"))
            .withColumn("job90", F.coalesce(F.col("job90"), F.lit(0)).cast("long")))


def jobs_last_30_90_days(spark: SparkSession, data_dir: str,
                         as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each tenant's jobs in the 30 and 90 calendar days ending on ``as_of``."""
    return recomputed_counters(spark, data_dir, as_of).select("company_id", "job30", "job90")


JOBS_LAST_30_90_DAYS_SQL = f"""WITH {JOB_ROWS_CTE}
SELECT t.company_id,
       CAST(coalesce(sum(j.jobs) FILTER (WHERE DATE '2026-06-30' - j.day BETWEEN 0 AND 29), 0)
            AS BIGINT) AS job30,
       CAST(coalesce(sum(j.jobs) FILTER (WHERE DATE '2026-06-30' - j.day BETWEEN 0 AND 89), 0)
            AS BIGINT) AS job90
FROM tenants t LEFT JOIN job_rows j ON j.company_id = t.company_id GROUP BY t.company_id
"""


def counter_drift_report(spark: SparkSession, data_dir: str,
                         as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Tenants whose stored counters disagree with the job log, or are null."""
    c = recomputed_counters(spark, data_dir, as_of)
    differs = (~F.col("stored_job30").eqNullSafe(F.col("job30"))
               | ~F.col("stored_job90").eqNullSafe(F.col("job90")))
    return c.where(differs).select(
        "company_id", "stored_job30", "stored_job90", "job30", "job90",
        (F.col("job30") - F.col("stored_job30")).alias("drift30"),
        (F.col("job90") - F.col("stored_job90")).alias("drift90"))


COUNTER_DRIFT_REPORT_SQL = f"""WITH {JOB_ROWS_CTE},
c AS (
  SELECT t.company_id, t.job30 AS stored_job30, t.job90 AS stored_job90,
         CAST(coalesce(sum(j.jobs) FILTER (WHERE DATE '2026-06-30' - j.day BETWEEN 0 AND 29), 0)
              AS BIGINT) AS job30,
         CAST(coalesce(sum(j.jobs) FILTER (WHERE DATE '2026-06-30' - j.day BETWEEN 0 AND 89), 0)
              AS BIGINT) AS job90
  FROM tenants t LEFT JOIN job_rows j ON j.company_id = t.company_id
  GROUP BY t.company_id, t.job30, t.job90)
SELECT company_id, stored_job30, stored_job90, job30, job90,
       job30 - stored_job30 AS drift30, job90 - stored_job90 AS drift90
FROM c WHERE stored_job30 IS DISTINCT FROM job30 OR stored_job90 IS DISTINCT FROM job90
"""


def approx_job_size_quantiles(spark: SparkSession, data_dir: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of data size per company.

    ``percentile_approx`` keeps a bounded sketch per company and merges sketches
    across tasks, so a hot company never gathers its rows in one place; with the
    default accuracy the rank error is at most rows/accuracy.
    """
    log = tables.job_log(spark, data_dir).where(
        F.col("company_id").isNotNull() & F.col("data_size").isNotNull())
    q = F.percentile_approx("data_size", [0.5, 0.95], accuracy)
    return (log.groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("company_id", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def lookup_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenant behind every distinct company id in the job log, or nulls."""
    ids = (tables.job_log(spark, data_dir).where(F.col("company_id").isNotNull())
           .select("company_id").distinct())
    t = tables.tenants(spark, data_dir).select(
        *tables.TENANT_COLUMNS, F.lit(True).alias("found"))
    return (ids.join(t, "company_id", "left")
            .withColumn("found", F.coalesce(F.col("found"), F.lit(False)))
            .select(*tables.TENANT_COLUMNS, "found"))


LOOKUP_TENANTS_SQL = """
SELECT i.company_id, t.industry, t.revenue, t.employees, t.job30, t.job90, t.monthly_fee,
       t.total_fee, t.risk_of_churn, t.company_id IS NOT NULL AS found
FROM (SELECT DISTINCT company_id FROM job_log WHERE company_id IS NOT NULL) i
LEFT JOIN tenants t ON t.company_id = i.company_id
"""
