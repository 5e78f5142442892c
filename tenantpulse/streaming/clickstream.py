"""Streaming login funnel over the clickstream.

Events arrive late and out of order, so a visit's membership can change when
an old event finally arrives. The job keeps each user's visits as state: every
micro-batch archives its events (bucketed by a hash of the username), finds
the users it touched, rebuilds only those users' visits from their full
history, and writes a new version of a per-user table of funnel counts (one
row per user and company, far smaller than one per visit). The funnel is the
sum of the latest version. Reading the history of touched users
prunes the archive to their buckets through dynamic partition pruning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.operators import visits as V
from tenantpulse.session import new_run_dir
from tenantpulse.streaming import common as C

USER_BUCKETS = 64

USER_FUNNEL_SCHEMA = ("company_id string, username string, visits bigint, lake_visits bigint, "
                      "lake_job_visits bigint")


def _bucket(username) -> F.Column:
    return F.pmod(F.xxhash64(username), F.lit(USER_BUCKETS)).cast("int")


def stream_login_funnel(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """Per-tenant visits, lake visits and lake-then-job visits, kept current."""
    out = output_dir or new_run_dir(spark, "stream_login_funnel")
    raw = source if source is not None else C.table_stream(spark, data_dir, "activity_events")
    archive_root = os.path.join(out, "archive")
    per_user = C.BatchVersions(spark, os.path.join(out, "user_funnel"))
    per_user.initialise(spark.createDataFrame([], USER_FUNNEL_SCHEMA))

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.withColumn("user_bucket", _bucket(F.col("data.username"))).persist()
        (arrived.write.mode("overwrite").partitionBy("user_bucket")
         .parquet(C.batch_path(archive_root, batch_id)))
        touched = (arrived.where(F.col("data.username").isNotNull())
                   .select("user_bucket", F.col("data.username").alias("username")).distinct())
        history = (spark.read.parquet(archive_root)
                   .join(touched, ["user_bucket"], "left_semi")
                   .where(F.col("data.username").isNotNull())
                   .join(touched.withColumnRenamed("user_bucket", "_b"),
                         F.col("data.username") == F.col("username"), "left_semi")
                   .drop("user_bucket", "batch"))
        rebuilt = (V.visits(history).groupBy("company_id", "username")
                   .agg(F.count(F.lit(1)).alias("visits"),
                        F.count_if(F.col("lake")).alias("lake_visits"),
                        F.count_if(F.col("lake_job")).alias("lake_job_visits")))
        kept = per_user.before(batch_id).join(touched.select("username"), "username", "left_anti")
        per_user.write(kept.unionByName(rebuilt.select(*kept.columns)), batch_id)
        arrived.unpersist()

    C.run_batches(raw, handle, os.path.join(out, "_checkpoint"))
    return (per_user.latest().groupBy("company_id")
            .agg(F.sum("visits").alias("visits"), F.sum("lake_visits").alias("lake_visits"),
                 F.sum("lake_job_visits").alias("lake_job_visits")))
