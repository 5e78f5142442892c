"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.plans.common import materialize


def connected_components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has long columns ``a`` and ``b``; the result has ``node`` and
    ``component``, one row for each node that has a link to another node.
    Every round ties all larger neighbours of a node to its smallest neighbour,
    then all smaller ones, which halves long chains. Each round's links are
    written to ``folder``, so a lost executor repeats one round at most.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                         F.least("a", "b").alias("v")).distinct()
    edges = materialize(spark, edges, os.path.join(folder, "links-0"))
    if edges.isEmpty():
        return edges.toDF("node", "component")
    seen = None
    step = 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen, step = state, step + 1
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"),
                                                              F.col("m").alias("v")).distinct())
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(low, "u")
        edges = (smaller.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(low.select("u", F.col("m").alias("v"))).distinct())
        edges = materialize(spark, edges, os.path.join(folder, f"links-{step}"))
    named = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return named.union(edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
                       .distinct())
