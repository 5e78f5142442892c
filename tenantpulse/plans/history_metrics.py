"""How tenants develop over time: fee changes and weekly retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.functions.dates import utc_date
from tenantpulse.operators.carry import neighbour
from tenantpulse.sources import activity, company_messages
from tenantpulse.sources.tables import read_table


def fee_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of each company's monthly fee, for revenue trends.

    The first profile with a fee starts the history; a return to an earlier fee
    is a change too. Of profiles that arrive at the same time the one with the
    greatest sequence number counts. ``valid_until`` is null for the fee in force.
    """
    profiles, _ = company_messages.decode(read_table(spark, data_dir, "company_messages"))
    fees = (profiles.where("monthly_fee is not null")
            .groupBy("company_id", F.col("arrival_ts").alias("changed_at"))
            .agg(F.max_by("monthly_fee", F.struct("sequence_number", "shard_id")).alias("monthly_fee")))
    changes = neighbour(fees, "company_id", "changed_at", "monthly_fee", "previous_fee").where(
        "previous_fee is null or previous_fee <> monthly_fee")
    return neighbour(changes, "company_id", "changed_at", "changed_at", "valid_until", ahead=True).select(
        "company_id", "changed_at", "monthly_fee", "previous_fee",
        (F.col("monthly_fee") - F.col("previous_fee")).alias("change"), "valid_until")


FEE_CHANGE_HISTORY_SQL = """WITH records AS (
  SELECT * FROM company_messages
  QUALIFY row_number() OVER (PARTITION BY shard_id, sequence_number) = 1),
valid AS (
  SELECT * FROM records
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.companyID') = 'VARCHAR'
    AND coalesce(json_type(payload, '$.revenu'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(payload, '$.employees'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(payload, '$.job30'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(payload, '$.job90'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND json_type(payload, '$.monthlyFee') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND coalesce(json_type(payload, '$.totalFee'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')),
fees AS (
  SELECT payload ->> '$.companyID' AS company_id, arrival_ts AS changed_at,
         CAST(payload ->> '$.monthlyFee' AS DOUBLE) AS monthly_fee
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY payload ->> '$.companyID', arrival_ts
                             ORDER BY sequence_number DESC, shard_id DESC) = 1),
compared AS (
  SELECT *, lag(monthly_fee) OVER (PARTITION BY company_id ORDER BY changed_at) AS previous_fee
  FROM fees)
SELECT company_id, changed_at, monthly_fee, previous_fee, monthly_fee - previous_fee AS change,
       lead(changed_at) OVER (PARTITION BY company_id ORDER BY changed_at) AS valid_until
FROM compared WHERE previous_fee IS NULL OR previous_fee <> monthly_fee
"""


def _week(ts: Column) -> Column:
    """The Monday of a timestamp's week in UTC."""
    day = utc_date(ts)
    return F.date_sub(day, F.weekday(day))


def tenant_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the tenants registered in each week, how many log in that week and in
    each week after it, up to the week of the latest login; weeks without
    logins are listed with 0."""
    events = activity.activity(read_table(spark, data_dir, "activity_events")).withColumn(
        "week", _week(F.col("ts")))
    logins = events.where("event_type = 'UserLogin'")
    last_week = logins.agg(F.max("week")).first()[0]
    cohorts = (events.where("event_type = 'TenantCreated' and subject is not null")
               .groupBy(F.col("subject").alias("company_id")).agg(F.min("week").alias("cohort_week")))
    weeks = F.floor(F.date_diff(F.lit(last_week).cast("date"), "cohort_week") / 7).cast("int")
    listed = (cohorts.groupBy("cohort_week").agg(F.count("*").alias("tenants"))
              .where(weeks >= 0)
              .withColumn("week_number", F.explode(F.sequence(F.lit(0), weeks))))
    active = (logins.select("company_id", "week").distinct().join(cohorts, "company_id")
              .where("week >= cohort_week")
              .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int")
                       .alias("week_number"))
              .agg(F.count("*").alias("active")))
    found = F.coalesce("active", F.lit(0))
    return listed.join(active, ["cohort_week", "week_number"], "left").select(
        "cohort_week", "week_number", "tenants", found.alias("active_tenants"),
        (found / F.col("tenants")).alias("retention"))


TENANT_RETENTION_COHORTS_SQL = """WITH events AS (
  SELECT id, subject, data.eventType AS event_type, data.username AS username,
         CAST(time AS TIMESTAMP) AS ts, CAST(date_trunc('week', CAST(time AS TIMESTAMP)) AS DATE) AS week
  FROM activity_events WHERE time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, source) = 1),
users AS (
  SELECT username, subject AS company FROM events
  WHERE event_type = 'UserAdded' AND username IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY username ORDER BY ts, id) = 1),
logins AS (
  SELECT coalesce(e.subject, u.company) AS company_id, week
  FROM events e LEFT JOIN users u USING (username) WHERE event_type = 'UserLogin'),
cohorts AS (
  SELECT subject AS company_id, min(week) AS cohort_week FROM events
  WHERE event_type = 'TenantCreated' AND subject IS NOT NULL GROUP BY 1),
listed AS (
  SELECT cohort_week, tenants, unnest(range(0, (last_week - cohort_week) // 7 + 1)) AS week_number
  FROM (SELECT cohort_week, count(*) AS tenants FROM cohorts GROUP BY 1),
       (SELECT max(week) AS last_week FROM logins)
  WHERE last_week >= cohort_week),
active AS (
  SELECT cohort_week, (week - cohort_week) // 7 AS week_number, count(DISTINCT company_id) AS active
  FROM logins JOIN cohorts USING (company_id) WHERE week >= cohort_week GROUP BY 1, 2)
SELECT cohort_week, CAST(week_number AS INT) AS week_number, tenants,
       coalesce(active, 0) AS active_tenants, coalesce(active, 0) / tenants AS retention
FROM listed LEFT JOIN active USING (cohort_week, week_number)
"""
