"""Column profiles of a table: summary statistics and equal-width histograms.

Exact quantiles are computed from a value histogram rather than by sorting a
column inside one task: each column's values are first counted per distinct
value (a partial aggregation). The value range is then cut into equal-width
bins; a prefix sum over the per-bin counts (a tiny table) gives each bin's
first rank, and only the bins that hold a wanted rank run a window over their
own distinct values. No task ever orders a whole column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def long_form(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, value)`` rows for the non-null values of ``columns``."""
    return (df.unpivot([], [F.col(c).cast("double").alias(c) for c in columns], "column", "value")
            .where(F.col("value").isNotNull()))


def _value_at(rank: Column) -> Column:
    """The value whose rank range holds ``rank`` (0-based)."""
    return F.max(F.when((F.col("_start") <= rank) & (rank < F.col("_end")), F.col("value")))


def _targets(q: float) -> tuple[Column, Column]:
    pos = F.lit(q) * (F.col("count") - 1)
    return F.floor(pos), F.ceil(pos)


def numeric_profile(df: DataFrame, columns: list[str],
                    quantiles: tuple[float, ...] = (0.25, 0.5, 0.75),
                    bins: int = 1024) -> DataFrame:
    """count, mean, sample stddev, min, linear-interpolated quantiles, max."""
    vals = long_form(df, columns)
    stats = vals.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    hist = vals.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    # One row per profiled column, so broadcasting it is bounded.
    bounds = F.broadcast(stats.select("column", "count", "min", "max"))
    width = (F.col("max") - F.col("min")) / bins
    which = F.when(F.col("max") == F.col("min"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("min")) / width), F.lit(bins - 1))).cast("int")
    binned = hist.join(bounds, "column").withColumn("bin", which)
    per_bin = binned.groupBy("column", "bin", "count").agg(F.sum("_n").alias("_bn"))
    before = (Window.partitionBy("column").orderBy("bin")
              .rowsBetween(Window.unboundedPreceding, -1))
    per_bin = per_bin.withColumn("_b0", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
    holds = F.lit(False)
    for q in quantiles:
        for r in _targets(q):
            holds = holds | ((F.col("_b0") <= r) & (r < F.col("_b0") + F.col("_bn")))
    wanted = per_bin.where(holds).select("column", "bin", "_b0")
    local = (Window.partitionBy("column", "bin").orderBy("value")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (binned.join(wanted, ["column", "bin"])
              .withColumn("_end", F.col("_b0") + F.sum("_n").over(local))
              .withColumn("_start", F.col("_end") - F.col("_n")))
    aggs = []
    for i, q in enumerate(quantiles):
        lo, hi = _targets(q)
        aggs += [_value_at(lo).alias(f"_lo{i}"), _value_at(hi).alias(f"_hi{i}")]
    picked = ranked.groupBy("column").agg(*aggs)
    names = {0.25: "p25", 0.5: "p50", 0.75: "p75"}
    out = stats.join(picked, "column")
    cols = [F.col("column"), F.col("count"), F.col("mean"),
            F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"), F.col("min")]
    for i, q in enumerate(quantiles):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        pos = F.lit(q) * (F.col("count") - 1)
        cols.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(names.get(q, f"p{int(q * 100)}")))
    cols.append(F.col("max"))
    return out.select(*cols)


def histograms(df: DataFrame, columns: list[str], bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins per column, empty bins included.

    Bin b spans [lo+(b-1)w, lo+bw) with w=(hi-lo)/bins; the last also holds hi.
    A constant column has a single bin with lower = upper = lo.
    """
    vals = long_form(df, columns)
    bounds = vals.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    constant = F.col("hi") == F.col("lo")
    which = F.when(constant, F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / width) + 1, F.lit(bins))).cast("int")
    # One row per column: the bounds are tiny, so this join is a broadcast.
    counts = (vals.join(F.broadcast(bounds), "column")
              .groupBy("column", which.alias("bin")).agg(F.count(F.lit(1)).alias("rows")))
    grid = bounds.select("column", "lo", "hi", F.explode(
        F.when(constant, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins))))
        .alias("bin"))
    lower = F.when(constant, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * width)
    upper = F.when(constant, F.col("lo")).otherwise(F.col("lo") + F.col("bin") * width)
    return (grid.join(counts, ["column", "bin"], "left")
            .select("column", "bin", lower.alias("lower"), upper.alias("upper"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def column_profile(df: DataFrame) -> DataFrame:
    """Type, position and non-null count of every column, in one pass."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
                     F.lit(i + 1).alias("position"), F.col(f"_nn{i}").alias("non_null"))
            for i, f in enumerate(fields)]
    return (counts.select(F.explode(F.array(*rows)).alias("c"), F.col("_rows").alias("rows"))
            .select("c.column", "c.type", "c.position", "c.non_null", "rows"))
