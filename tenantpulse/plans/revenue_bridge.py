"""How each month's recurring fees carry over into the next.

A company's fee changes with its profiles and ends when it leaves. Only its last change
in a month tells what it pays at the month's end, so its history is a row per month with
a change, never a row per month. Differences between those rows are summed per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantpulse.functions.dates import utc_date
from tenantpulse.sources import company_messages
from tenantpulse.sources.tables import read_table, tenant_changes

MONEY = "decimal(18,2)"
MOVEMENTS = ["new", "expansion", "contraction", "lost"]


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month (UTC), from the first profile's to the last's: all monthly fees at
    its start and end, and between them the fees of new and lost tenants and the rises and
    falls of the others. A tenant that was deleted pays nothing until its next profile;
    profiles without a fee are left out."""
    profiles, _ = company_messages.decode(read_table(spark, data_dir, "company_messages"))
    fees = profiles.where("monthly_fee IS NOT NULL").select(
        "company_id", F.col("arrival_ts").alias("ts"), F.lit(0).alias("left"), "sequence_number", "shard_id",
        F.col("monthly_fee").cast(MONEY).alias("fee"))
    departures = tenant_changes(spark, data_dir).where("method = 'DELETE' AND company_id IS NOT NULL").select(
        "company_id", F.col("requested_at").alias("ts"), F.lit(1).alias("left"), F.lit("").alias("sequence_number"),
        F.lit("").alias("shard_id"), F.lit(0).cast(MONEY).alias("fee"))
    monthly = (fees.unionByName(departures)
               .groupBy("company_id", F.trunc(utc_date(F.col("ts")), "month").alias("month"))
               .agg(F.max_by("fee", F.struct("ts", "left", "sequence_number", "shard_id")).alias("fee")))
    before = F.coalesce(F.lag("fee").over(Window.partitionBy("company_id").orderBy("month")), F.lit(0))
    moves = monthly.withColumn("before", before).withColumn("rise", F.col("fee") - F.col("before"))
    kinds = {"new": F.when(F.col("before") == 0, F.col("fee")),
             "lost": F.when(F.col("fee") == 0, F.col("before")),
             "expansion": F.when((F.col("before") != 0) & (F.col("fee") != 0) & (F.col("rise") > 0), F.col("rise")),
             "contraction": F.when((F.col("before") != 0) & (F.col("fee") != 0) & (F.col("rise") < 0), -F.col("rise"))}
    sums = moves.groupBy("month").agg(*(F.sum(kind).alias(name) for name, kind in kinds.items()))
    span = fees.agg(F.trunc(utc_date(F.min("ts")), "month").alias("first"),
                    F.trunc(utc_date(F.max("ts")), "month").alias("last"))
    months = span.where("first IS NOT NULL").select(
        "last", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    listed = months.join(sums, "month", "left").select(
        "month", "last", *(F.coalesce(name, F.lit(0)).cast(MONEY).alias(name) for name in MOVEMENTS))
    # Each month's change is in the opening fees of all later months.
    change = F.col("new") + F.col("expansion") - F.col("contraction") - F.col("lost")
    next_month = F.add_months("month", 1)
    openings = listed.where(next_month <= F.col("last")).select(
        change.alias("change"), F.explode(F.sequence(next_month, F.col("last"), F.expr("INTERVAL 1 MONTH")))
        .alias("month")).groupBy("month").agg(F.sum("change").alias("opening"))
    opening = F.coalesce("opening", F.lit(0)).cast(MONEY)
    return listed.join(openings, "month", "left").select(
        "month", opening.alias("opening"), *MOVEMENTS, (opening + change).cast(MONEY).alias("closing"))


MONTHLY_REVENUE_BRIDGE_SQL = """WITH profiles AS (
  SELECT DISTINCT shard_id, sequence_number, arrival_ts, payload ->> '$.companyID' AS company_id,
         CAST(payload ->> '$.monthlyFee' AS DECIMAL(18, 2)) AS fee
  FROM company_messages
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.companyID') = 'VARCHAR'
    AND coalesce(json_type(payload, '$.revenu'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(payload, '$.employees'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(payload, '$.job30'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(payload, '$.job90'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND json_type(payload, '$.monthlyFee') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND coalesce(json_type(payload, '$.totalFee'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(arrival_ts)), date_trunc('month', max(arrival_ts)),
                                     INTERVAL 1 MONTH)) AS DATE) AS month FROM profiles),
instants AS (SELECT month AS instant FROM months UNION SELECT CAST(month + INTERVAL 1 MONTH AS DATE) FROM months),
latest AS (
  SELECT instant, company_id, arrival_ts, fee FROM instants JOIN profiles ON arrival_ts < instant
  QUALIFY row_number() OVER (PARTITION BY instant, company_id
                             ORDER BY arrival_ts DESC, sequence_number DESC, shard_id DESC) = 1),
fees AS (
  SELECT instant, company_id, fee FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM tenant_changes c WHERE c.method = 'DELETE' AND c.company_id = l.company_id
                    AND c.requested_at >= l.arrival_ts AND c.requested_at < l.instant)),
pairs AS (
  SELECT m.month, coalesce(a.fee, 0) AS a, coalesce(b.fee, 0) AS b
  FROM months m CROSS JOIN (SELECT DISTINCT company_id FROM profiles) c
  LEFT JOIN fees a ON a.instant = m.month AND a.company_id = c.company_id
  LEFT JOIN fees b ON b.instant = m.month + INTERVAL 1 MONTH AND b.company_id = c.company_id)
SELECT month, sum(a) AS opening, coalesce(sum(b) FILTER (WHERE a = 0), 0) AS new,
       coalesce(sum(b - a) FILTER (WHERE a <> 0 AND b > a), 0) AS expansion,
       coalesce(sum(a - b) FILTER (WHERE b <> 0 AND b < a), 0) AS contraction,
       coalesce(sum(a) FILTER (WHERE b = 0), 0) AS lost, sum(b) AS closing
FROM pairs GROUP BY month
"""
