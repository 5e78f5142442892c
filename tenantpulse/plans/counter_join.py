"""The batch counter job: add each logged job to its tenant's stored counters.

Inputs are the tenant table (the companies) and the dashboard job log (the
jobs; only ``company_id`` and ``job_submitted`` matter, dates are not parsed).
Job rows without a company or a count are rejected with a reason. Each
accepted job row joins its tenant exactly (case and spaces matter) and yields
one row whose counters are the stored ones plus that row's jobs. The result is
written as space-separated lines without a header, fees as whole numbers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantpulse.operators.counters import add_job_counts
from tenantpulse.plans.common import materialize
from tenantpulse.session import new_run_dir
from tenantpulse.sources import tables
from tenantpulse.sources.delimited import OUTPUT_COLUMNS, write_space_separated

COMPANY_SCHEMA = T.StructType([
    T.StructField("company_id", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("employees", T.LongType()),
    T.StructField("job30", T.LongType()),
    T.StructField("job90", T.LongType()),
    T.StructField("monthly_fee", T.DoubleType()),
    T.StructField("total_fee", T.DoubleType()),
])

JOB_SCHEMA = T.StructType([
    T.StructField("company_id", T.StringType()),
    T.StructField("job_submitted", T.LongType()),
])


def split_jobs(jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted job rows, rejected rows with a reason)."""
    reason = (F.when(F.col("company_id").isNull(), F.lit("missing_company"))
              .when(F.col("job_submitted").isNull(), F.lit("missing_count")))
    marked = jobs.withColumn("reason", reason)
    return (marked.where(F.col("reason").isNull()).drop("reason"),
            marked.where(F.col("reason").isNotNull()))


def counter_join(companies: DataFrame, jobs: DataFrame) -> DataFrame:
    joined = add_job_counts(companies, jobs, jobs_col="job_submitted")
    return joined.select(*OUTPUT_COLUMNS)


def batch_job_counter_join(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Run the job, write its lines and rejects, and return the joined rows."""
    out = output_dir or new_run_dir(spark, "batch_job_counter_join")
    companies = spark.read.schema(COMPANY_SCHEMA).parquet(tables.table_path(data_dir, "tenants"))
    jobs = spark.read.schema(JOB_SCHEMA).parquet(tables.table_path(data_dir, "job_log"))
    accepted, rejected = split_jobs(jobs)
    rejected.write.mode("overwrite").parquet(os.path.join(out, "rejected"))
    result = materialize(spark, counter_join(companies, accepted), os.path.join(out, "rows"))
    write_space_separated(result, os.path.join(out, "lines"))
    return result


# The joined rows, stated in SQL over the tenants and job_log tables.
COUNTER_JOIN_SQL = """
SELECT t.company_id, t.industry, t.revenue, t.employees,
       t.job30 + j.job_submitted AS job30, t.job90 + j.job_submitted AS job90,
       t.monthly_fee, t.total_fee
FROM job_log j JOIN tenants t ON t.company_id = j.company_id
WHERE j.company_id IS NOT NULL AND j.job_submitted IS NOT NULL
"""
