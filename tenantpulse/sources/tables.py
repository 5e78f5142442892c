"""Loading the platform's Parquet tables.

Each table lives in ``<data_dir>/<name>.parquet``. Reads are lazy, so column
pruning and filter push-down reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TENANT_COLUMNS = ("company_id", "industry", "revenue", "employees", "job30", "job90",
                  "monthly_fee", "total_fee", "risk_of_churn")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tenants")


def tenant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tenant_changes")


def job_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_messages")


def company_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_messages")


def activity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_events")


def job_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_log")


def training_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_companies")


def scoring_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_calls")
