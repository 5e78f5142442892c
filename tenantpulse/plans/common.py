"""Helpers shared by the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and return it read back.

    The written table cuts the lineage: later steps and the caller reread
    durable files instead of recomputing the plan, and a lost executor costs
    a file read, not a recomputation.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
