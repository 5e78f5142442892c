"""Numbering a large ordered table without gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantpulse.plans.common import materialize

ROW_BITS = 33


def number_rows(spark: SparkSession, rows: DataFrame, order: list[Column], name: str, path: str) -> DataFrame:
    """Add column ``name``: each row's place, from 1, in the given order.

    A window over the whole table would sort it in one task. Here a sort deals the rows to
    tasks by ranges; each row gets its place within its task, and the sizes of the tasks
    before, one number each, make up the rest. The sorted rows are kept under ``path``.
    """
    placed = materialize(spark, rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), path)
    task = F.shiftright("_id", ROW_BITS)
    sizes = placed.groupBy(task.alias("_task")).count()
    before = Window.partitionBy(F.lit(0)).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return (placed.withColumn("_task", task).join(F.broadcast(starts), "_task")
            .withColumn(name, F.col("_start") + F.col("_id").bitwiseAND((1 << ROW_BITS) - 1) + 1)
            .drop("_id", "_task", "_start"))
