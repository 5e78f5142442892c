"""The dashboard job log: one row per uploaded CSV line.

``date_text`` holds ``MM/dd/yyyy HH:mm:ss`` in UTC; other layouts, padding,
empty text and invalid dates do not parse. ``job_submitted`` is the number of
jobs the row stands for; a null counts as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantpulse.functions.dates import parse_job_log_time, utc_date


def with_times(log: DataFrame) -> DataFrame:
    """Add ``ts`` (null when the text cannot be read) and its UTC ``day``."""
    return (log.withColumn("ts", parse_job_log_time(F.col("date_text")))
            .withColumn("day", utc_date(F.col("ts"))))


def dated_jobs(log: DataFrame) -> DataFrame:
    """Rows with a company and a readable date: ``company_id, ts, day, jobs,
    data_size``. Repeated rows stay; each counts."""
    return (with_times(log.where(F.col("company_id").isNotNull()))
            .where(F.col("ts").isNotNull())
            .select("company_id", "ts", "day",
                    F.coalesce(F.col("job_submitted"), F.lit(0)).alias("jobs"),
                    "data_size"))
