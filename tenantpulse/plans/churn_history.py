"""Churn from real history: labelled training rows as of a date, and the call list of
tenants that may leave next."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.functions.dates import utc_date
from tenantpulse.operators.counters import as_of_date, days_before, window_sums
from tenantpulse.operators.numbering import number_rows
from tenantpulse.session import new_run_dir
from tenantpulse.sources import activity, company_messages, job_log, scoring_calls, tables


def churn_training_snapshot(spark: SparkSession, data_dir: str, as_of: str | dt.date = "2026-03-31",
                            horizon: int = 90) -> DataFrame:
    """What was known on ``as_of`` of each company that had not left by then, and whether it
    left within ``horizon`` days. Data dated later changes nothing but ``churn``."""
    profiles, _ = company_messages.decode(tables.company_messages(spark, data_dir))
    latest = (profiles.where(utc_date(F.col("arrival_ts")) <= as_of_date(as_of)).groupBy("company_id")
              .agg(F.max_by(F.struct("arrival_ts", "industry", "revenue", "employees", "monthly_fee", "total_fee"),
                            F.struct("arrival_ts", "sequence_number", "shard_id")).alias("known")))
    left = tables.tenant_changes(spark, data_dir).where("method = 'DELETE' AND company_id IS NOT NULL")
    ago = days_before(utc_date(F.col("requested_at")), as_of)
    departures = left.groupBy("company_id").agg(
        F.max(F.when(ago >= 0, F.col("requested_at"))).alias("left_at"),
        F.max(ago.between(-horizon, -1).cast("int")).alias("churn"))
    jobs = window_sums(job_log.dated_jobs(tables.job_log(spark, data_dir)), as_of)
    stayed = F.col("left_at").isNull() | (F.col("left_at") < F.col("known.arrival_ts"))
    return (latest.join(departures, "company_id", "left").where(stayed).join(jobs, "company_id", "left")
            .select(F.col("company_id").alias("company"), "known.industry", "known.revenue", "known.employees",
                    F.coalesce("job30", F.lit(0)).alias("job30"), F.coalesce("job90", F.lit(0)).alias("job90"),
                    F.col("known.monthly_fee").alias("monthly_charge"),
                    F.col("known.total_fee").alias("total_charge"), F.coalesce("churn", F.lit(0)).alias("churn")))


def churn_watchlist(spark: SparkSession, data_dir: str, as_of: str | dt.date = "2026-06-30",
                    output_dir: str | None = None) -> DataFrame:
    """Every tenant at risk of churn as of a date, the highest monthly fee first, with its
    jobs in the last 30 days and the 30 before, and its latest login. The latest verdict of
    the external scorer decides, or the stored flag where there is none."""
    day = as_of_date(as_of)
    calls = tables.scoring_calls(spark, data_dir).where(utc_date(F.col("received_at")) <= day)
    verdicts = scoring_calls.verdicts(scoring_calls.decode(calls)).groupBy("company_id").agg(
        F.max_by("predicted_label", F.struct("received_at", "request_id")).alias("verdict"))
    at_risk = (tables.tenants(spark, data_dir).join(verdicts, "company_id", "left")
               .where(F.coalesce(F.col("verdict") == 1, F.col("risk_of_churn")))
               .select("company_id", "industry", "monthly_fee"))
    back = days_before(F.col("day"), as_of)
    jobs = job_log.dated_jobs(tables.job_log(spark, data_dir)).where(back.between(0, 59)).groupBy("company_id").agg(
        F.sum(F.when(back <= 29, F.col("jobs")).otherwise(0)).alias("jobs_30"),
        F.sum(F.when(back > 29, F.col("jobs")).otherwise(0)).alias("jobs_before"))
    events = tables.activity_events(spark, data_dir).where(
        F.col("time").isNotNull() & (utc_date(F.col("time")) <= day)
        & F.col("data.eventType").isin("UserLogin", "UserAdded")).select(
        "id", "subject", F.col("time").alias("ts"), F.col("data.eventType").alias("event_type"),
        F.col("data.username").alias("username"))
    # A login counts for its latest time only, so its copies need not be removed first.
    logins = activity.resolve_companies(events).where("event_type = 'UserLogin'").groupBy("company_id").agg(
        F.max("ts").alias("last_login"))
    rows = at_risk.join(jobs, "company_id", "left").join(logins, "company_id", "left").select(
        "company_id", "industry", "monthly_fee", F.coalesce("jobs_30", F.lit(0)).alias("jobs_30"),
        F.coalesce("jobs_before", F.lit(0)).alias("jobs_before"), "last_login")
    out = output_dir or new_run_dir(spark, "churn_watchlist")
    return number_rows(spark, rows, [F.desc_nulls_last("monthly_fee"), F.asc("company_id")], "position",
                       os.path.join(out, "sorted")).select("position", *rows.columns)


PROFILES_CTE = """profiles AS (
  SELECT DISTINCT shard_id, sequence_number, arrival_ts, payload ->> '$.companyID' AS company,
         CASE WHEN json_type(payload, '$.industry') = 'VARCHAR' THEN payload ->> '$.industry' END AS industry,
         CAST(payload ->> '$.revenu' AS BIGINT) AS revenue, CAST(payload ->> '$.employees' AS BIGINT) AS employees,
         CAST(payload ->> '$.monthlyFee' AS DOUBLE) AS monthly_charge,
         CAST(payload ->> '$.totalFee' AS DOUBLE) AS total_charge
  FROM company_messages
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.companyID') = 'VARCHAR'
    AND coalesce(json_type(payload, '$.revenu'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(payload, '$.employees'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(payload, '$.job30'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(payload, '$.job90'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(payload, '$.monthlyFee'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
    AND coalesce(json_type(payload, '$.totalFee'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))"""

JOBS_CTE = """jobs AS (
  SELECT company_id, coalesce(job_submitted, 0) AS jobs,
         CAST(CASE WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(date_text, '%m/%d/%Y %H:%M:%S') END AS DATE) AS day
  FROM job_log WHERE company_id IS NOT NULL)"""

CHURN_TRAINING_SNAPSHOT_SQL = f"""WITH {PROFILES_CTE}, {JOBS_CTE},
latest AS (
  SELECT * FROM profiles WHERE arrival_ts < TIMESTAMP '2026-04-01'
  QUALIFY row_number() OVER (PARTITION BY company ORDER BY arrival_ts DESC, sequence_number DESC, shard_id DESC) = 1),
departures AS (SELECT company_id, requested_at FROM tenant_changes WHERE method = 'DELETE')
SELECT company, industry, revenue, employees,
       CAST(coalesce((SELECT sum(jobs) FROM jobs WHERE company_id = company
                      AND DATE '2026-03-31' - day BETWEEN 0 AND 29), 0) AS BIGINT) AS job30,
       CAST(coalesce((SELECT sum(jobs) FROM jobs WHERE company_id = company
                      AND DATE '2026-03-31' - day BETWEEN 0 AND 89), 0) AS BIGINT) AS job90,
       monthly_charge, total_charge,
       CAST(EXISTS (SELECT 1 FROM departures WHERE company_id = company AND requested_at >= TIMESTAMP '2026-04-01'
                    AND requested_at < TIMESTAMP '2026-06-30') AS INT) AS churn
FROM latest WHERE NOT EXISTS (
  SELECT 1 FROM departures WHERE company_id = company AND requested_at >= arrival_ts
  AND requested_at < TIMESTAMP '2026-04-01')
"""

CHURN_WATCHLIST_SQL = f"""WITH {JOBS_CTE},
calls AS (
  SELECT received_at, request_id, request_body ->> '$.body' AS body,
         CAST(response_body ->> '$.predictions[0].predicted_label' AS INT) AS label
  FROM scoring_calls WHERE status_code = 200 AND json_valid(response_body) AND json_valid(request_body)),
verdicts AS (
  SELECT body ->> '$.companyID' AS company_id, label FROM calls WHERE label IS NOT NULL AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY body ->> '$.companyID' ORDER BY received_at DESC, request_id DESC) = 1),
events AS (
  SELECT subject, time, id, data.eventType AS event_type, data.username AS username
  FROM activity_events WHERE time IS NOT NULL),
users AS (
  SELECT username, subject AS company FROM events WHERE event_type = 'UserAdded' AND username IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY username ORDER BY time, id) = 1),
logins AS (
  SELECT coalesce(subject, company) AS company_id, max(time) AS last_login
  FROM events LEFT JOIN users USING (username) WHERE event_type = 'UserLogin' GROUP BY 1)
SELECT row_number() OVER (ORDER BY monthly_fee DESC NULLS LAST, t.company_id) AS position, t.company_id, industry,
       monthly_fee,
       CAST(coalesce((SELECT sum(jobs) FROM jobs j WHERE j.company_id = t.company_id
                      AND DATE '2026-06-30' - day BETWEEN 0 AND 29), 0) AS BIGINT) AS jobs_30,
       CAST(coalesce((SELECT sum(jobs) FROM jobs j WHERE j.company_id = t.company_id
                      AND DATE '2026-06-30' - day BETWEEN 30 AND 59), 0) AS BIGINT) AS jobs_before, last_login
FROM tenants t LEFT JOIN verdicts v ON v.company_id = t.company_id LEFT JOIN logins l ON l.company_id = t.company_id
WHERE CASE WHEN v.label IS NULL THEN risk_of_churn ELSE v.label = 1 END
"""
