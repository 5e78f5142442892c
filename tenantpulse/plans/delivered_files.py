"""The batch counter job on delivered CSV files.

Companies and jobs arrive as files without a header. Every line is read once and
kept: accepted ones as typed rows, rejected ones with their text and the reason. Each
accepted job line then joins the company line with exactly its id and yields one row
whose counters are the delivered ones plus that line's jobs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.plans.common import materialize
from tenantpulse.plans.counter_join import counter_join
from tenantpulse.session import new_run_dir
from tenantpulse.sources.delimited import read_company_lines, read_job_lines, write_space_separated


def set_aside(spark: SparkSession, lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write read lines in one pass, accepted and rejected ones in folders of their own,
    and return both read back: typed rows, and ``line`` with ``reason``."""
    lines.withColumn("accepted", F.col("reason").isNull()).withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))).write.mode("overwrite").partitionBy(
        "accepted").parquet(path)
    kept = spark.read.schema(lines.schema.add("accepted", "boolean")).parquet(path)
    return (kept.where("accepted").drop("accepted", "reason", "line"),
            kept.where("NOT accepted").select("line", "reason"))


def join_delivered_files(spark: SparkSession, companies_path: str, jobs_path: str,
                         output_dir: str | None = None) -> DataFrame:
    """Add each delivered job line to its company's counters.

    Bad lines stop nothing: they are under ``companies`` and ``jobs`` of the output
    folder, which also gets the joined ``rows`` and, as space-separated ``lines`` without
    a header and with whole fees, the file that the next system reads.
    """
    out = output_dir or new_run_dir(spark, "join_delivered_files")
    companies, _ = set_aside(spark, read_company_lines(spark, companies_path), os.path.join(out, "companies"))
    jobs, _ = set_aside(spark, read_job_lines(spark, jobs_path), os.path.join(out, "jobs"))
    rows = materialize(spark, counter_join(companies, jobs.select("company_id", "job_submitted")),
                       os.path.join(out, "rows"))
    write_space_separated(rows, os.path.join(out, "lines"))
    return rows
