"""Clickstream metrics: how tenants register, log in, use the lake and run jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.functions.dates import utc_date
from tenantpulse.operators import visits as V
from tenantpulse.operators.counters import as_of_date
from tenantpulse.sources import activity as A
from tenantpulse.sources import job_log as log_source
from tenantpulse.sources import tables
from tenantpulse.session import new_run_dir

DEFAULT_AS_OF = "2026-06-30"

# Clickstream rows once per (id, source), flattened, with companies resolved
# through each user's earliest UserAdded event, in SQL.
ACTIVITY_CTE = """dedup AS (
  SELECT * FROM activity_events QUALIFY row_number() OVER (PARTITION BY id, source) = 1),
flat AS (
  SELECT id, source, type, subject, time AS ts, data.eventType AS event_type,
         data.username AS username, data.sentiment AS sentiment
  FROM dedup WHERE time IS NOT NULL),
first_added AS (
  SELECT username, subject AS user_company FROM (
    SELECT username, subject, row_number() OVER (PARTITION BY username ORDER BY ts, id) AS rn
    FROM flat WHERE event_type = 'UserAdded' AND username IS NOT NULL) WHERE rn = 1),
activity AS (
  SELECT f.*, coalesce(f.subject, fa.user_company) AS company_id
  FROM flat f LEFT JOIN first_added fa ON f.subject IS NULL AND fa.username = f.username)"""

# Visits stated as sets: an event belongs to the latest login at or before it
# when no logoff or timeout lies strictly between the two.
VISITS_CTE = ACTIVITY_CTE + """,
seq AS (
  SELECT username, id, source, ts, event_type, subject,
         row_number() OVER (PARTITION BY username ORDER BY ts, id, source) AS pos
  FROM flat WHERE username IS NOT NULL AND event_type IN ('UserLogin', 'UserLogoff',
    'SessionTimeout', 'LakeAccess', 'JobSubmitted', 'JobTerminated', 'JobCancelled')),
logins AS (SELECT * FROM seq WHERE event_type = 'UserLogin'),
member AS (
  SELECT e.*, l.pos AS login_pos, l.subject AS login_subject, l.ts AS login_ts
  FROM seq e JOIN logins l ON l.username = e.username AND l.pos <= e.pos
  WHERE NOT EXISTS (SELECT 1 FROM logins l2 WHERE l2.username = e.username
                      AND l2.pos > l.pos AND l2.pos <= e.pos)
    AND NOT EXISTS (SELECT 1 FROM seq x WHERE x.username = e.username
                      AND x.event_type IN ('UserLogoff', 'SessionTimeout')
                      AND x.pos > l.pos AND x.pos < e.pos)),
visits AS (
  SELECT coalesce(m.login_subject, fa.user_company) AS company_id, m.username, m.login_pos,
         min(m.login_ts) AS login_ts, max(m.ts) AS last_ts,
         count(*) FILTER (WHERE m.event_type NOT IN ('UserLogin', 'UserLogoff',
                                                     'SessionTimeout')) AS actions,
         min(m.pos) FILTER (WHERE m.event_type = 'LakeAccess') AS first_lake,
         max(m.pos) FILTER (WHERE m.event_type = 'JobSubmitted') AS last_job,
         arg_max(m.event_type, m.pos) AS last_type
  FROM member m LEFT JOIN first_added fa ON fa.username = m.username
  GROUP BY coalesce(m.login_subject, fa.user_company), m.username, m.login_pos)"""


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.activity_events(spark, data_dir).where(F.col("time").isNotNull())


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.activity(tables.activity_events(spark, data_dir))


def decode_activity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened CloudEvents, once per (id, source), null times kept."""
    return A.decode(tables.activity_events(spark, data_dir)).select(*A.ACTIVITY_COLUMNS)


DECODE_ACTIVITY_EVENTS_SQL = """WITH dedup AS (
  SELECT * FROM activity_events QUALIFY row_number() OVER (PARTITION BY id, source) = 1),
first_added AS (
  SELECT username, subject AS user_company FROM (
    SELECT data.username AS username, subject,
           row_number() OVER (PARTITION BY data.username ORDER BY time NULLS LAST, id) AS rn
    FROM dedup WHERE data.eventType = 'UserAdded' AND data.username IS NOT NULL) WHERE rn = 1)
SELECT d.id, d.source, d.type, d.data.eventType AS event_type, d.data.username AS username,
       coalesce(d.subject, fa.user_company) AS company_id, d.time AS ts,
       d.data.nbJobs AS nb_jobs, d.data.dataSize AS data_size
FROM dedup d LEFT JOIN first_added fa ON d.subject IS NULL AND fa.username = d.data.username
"""


def activity_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and event type: events, active days, first and last time."""
    act = _activity(spark, data_dir).where(
        F.col("company_id").isNotNull() & F.col("event_type").isNotNull())
    # Two partial aggregations (per day, then per type) instead of a distinct
    # count, which would plan as an Expand that copies every row.
    per_day = (act.groupBy("company_id", "event_type", utc_date(F.col("ts")).alias("day"))
               .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"),
                    F.max("ts").alias("hi")))
    return (per_day.groupBy("company_id", "event_type")
            .agg(F.sum("n").alias("events"), F.count(F.lit(1)).alias("active_days"),
                 F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts")))


ACTIVITY_FREQUENCY_SQL = f"""WITH {ACTIVITY_CTE}
SELECT company_id, event_type, count(*) AS events, count(DISTINCT CAST(ts AS DATE)) AS active_days,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM activity WHERE company_id IS NOT NULL AND event_type IS NOT NULL
GROUP BY company_id, event_type
"""


def current_users(flat: DataFrame) -> DataFrame:
    """Per (company, username): current when its latest UserAdded is later
    than any UserDeleted of the pair."""
    et = F.col("event_type")
    pairs = (flat.where(et.isin("UserAdded", "UserDeleted") & F.col("subject").isNotNull()
                        & F.col("username").isNotNull())
             .groupBy(F.col("subject").alias("company_id"), "username")
             .agg(F.max(F.when(et == "UserAdded", F.col("ts"))).alias("added"),
                  F.max(F.when(et == "UserDeleted", F.col("ts"))).alias("deleted")))
    current = F.col("added").isNotNull() & (F.col("deleted").isNull()
                                            | (F.col("deleted") < F.col("added")))
    return pairs.where(current).groupBy("company_id").agg(F.count(F.lit(1)).alias("users"))


def users_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current users of each tenant, 0 if none."""
    t = tables.tenants(spark, data_dir).select("company_id")
    return (t.join(current_users(A.flat_rows(_timed(spark, data_dir))), "company_id", "left")
            .select("company_id", F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users")))


USERS_CTE = """pairs AS (
  SELECT subject AS company_id, username,
         max(ts) FILTER (WHERE event_type = 'UserAdded') AS added,
         max(ts) FILTER (WHERE event_type = 'UserDeleted') AS deleted
  FROM flat WHERE event_type IN ('UserAdded', 'UserDeleted') AND subject IS NOT NULL
    AND username IS NOT NULL GROUP BY subject, username),
users AS (
  SELECT company_id, count(*) AS users FROM pairs
  WHERE added IS NOT NULL AND (deleted IS NULL OR deleted < added) GROUP BY company_id)"""

USERS_PER_TENANT_SQL = f"""WITH {ACTIVITY_CTE}, {USERS_CTE}
SELECT t.company_id, coalesce(u.users, 0) AS users
FROM tenants t LEFT JOIN users u ON u.company_id = t.company_id
"""


def last_activity_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tenant's latest activity time (null if never active) and events."""
    per = (_activity(spark, data_dir).where(F.col("company_id").isNotNull())
           .groupBy("company_id")
           .agg(F.max("ts").alias("last_activity"), F.count(F.lit(1)).alias("events")))
    t = tables.tenants(spark, data_dir).select("company_id")
    return (t.join(per, "company_id", "left")
            .select("company_id", "last_activity",
                    F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events")))


LAST_ACTIVITY_PER_TENANT_SQL = f"""WITH {ACTIVITY_CTE}
SELECT t.company_id, max(a.ts) AS last_activity, count(a.id) AS events
FROM tenants t LEFT JOIN activity a ON a.company_id = t.company_id GROUP BY t.company_id
"""


def tenant_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sentiment recorded at tenant creation: tenants and those at risk."""
    flat = A.flat_rows(tables.activity_events(spark, data_dir))
    order = F.struct(F.col("ts").isNull(), F.col("ts"), F.col("id"))
    created = (flat.where((F.col("event_type") == "TenantCreated") & F.col("subject").isNotNull())
               .groupBy(F.col("subject").alias("company_id"))
               .agg(F.min_by("sentiment", order).alias("sentiment")))
    t = tables.tenants(spark, data_dir).select("company_id", "risk_of_churn")
    return (t.join(created, "company_id", "left").groupBy("sentiment")
            .agg(F.count(F.lit(1)).alias("tenants"),
                 F.count_if(F.col("risk_of_churn")).alias("at_risk")))


TENANT_SENTIMENT_SUMMARY_SQL = """WITH dedup AS (
  SELECT * FROM activity_events QUALIFY row_number() OVER (PARTITION BY id, source) = 1),
created AS (
  SELECT company_id, sentiment FROM (
    SELECT subject AS company_id, data.sentiment AS sentiment,
           row_number() OVER (PARTITION BY subject ORDER BY time NULLS LAST, id) AS rn
    FROM dedup WHERE data.eventType = 'TenantCreated' AND subject IS NOT NULL) WHERE rn = 1)
SELECT c.sentiment, count(*) AS tenants, count(*) FILTER (WHERE t.risk_of_churn) AS at_risk
FROM tenants t LEFT JOIN created c ON c.company_id = t.company_id GROUP BY c.sentiment
"""


def _seen(spark: SparkSession, data_dir: str, as_of: str | dt.date) -> DataFrame:
    """Per company: its latest activity or job-log time on or before ``as_of``."""
    act = A.resolve_companies(A.flat_rows(_timed(spark, data_dir))).select("company_id", "ts")
    log = log_source.dated_jobs(tables.job_log(spark, data_dir)).select("company_id", "ts")
    both = act.unionByName(log).where(F.col("company_id").isNotNull())
    return (both.where(utc_date(F.col("ts")) <= as_of_date(as_of))
            .groupBy("company_id").agg(F.max("ts").alias("last_seen")))


def dormant_tenants(spark: SparkSession, data_dir: str, as_of: str | dt.date = DEFAULT_AS_OF,
                    days: int = 30) -> DataFrame:
    """Tenants with no activity and no logged job in the ``days`` days to ``as_of``."""
    t = tables.tenants(spark, data_dir).select("company_id")
    seen = t.join(_seen(spark, data_dir, as_of), "company_id", "left")
    window_start = F.date_sub(as_of_date(as_of), days - 1)
    return seen.where(F.col("last_seen").isNull()
                      | (utc_date(F.col("last_seen")) < window_start))


DORMANT_TENANTS_SQL = f"""WITH {ACTIVITY_CTE},
job_rows AS (
  SELECT company_id, ts FROM (
    SELECT company_id, CASE WHEN regexp_full_match(date_text,
             '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime(date_text, '%m/%d/%Y %H:%M:%S') END AS ts FROM job_log)
  WHERE company_id IS NOT NULL AND ts IS NOT NULL),
seen AS (
  SELECT company_id, max(ts) AS last_seen FROM (
    SELECT company_id, ts FROM activity UNION ALL SELECT company_id, ts FROM job_rows)
  WHERE company_id IS NOT NULL AND CAST(ts AS DATE) <= DATE '2026-06-30' GROUP BY company_id)
SELECT t.company_id, s.last_seen FROM tenants t LEFT JOIN seen s ON s.company_id = t.company_id
WHERE s.last_seen IS NULL OR CAST(s.last_seen AS DATE) < DATE '2026-06-30' - 29
"""


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.visits(tables.activity_events(spark, data_dir))


def login_lake_job_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant: visits, visits with lake work, and visits with a job after it."""
    return V.funnel(_visits(spark, data_dir))


LOGIN_LAKE_JOB_FUNNEL_SQL = f"""WITH {VISITS_CTE}
SELECT company_id, count(*) AS visits, count(first_lake) AS lake_visits,
       count(*) FILTER (WHERE last_job > first_lake) AS lake_job_visits
FROM visits WHERE company_id IS NOT NULL GROUP BY company_id
"""


def idle_after_login(spark: SparkSession, data_dir: str, threshold: int = 1) -> DataFrame:
    """Per tenant: the share of visits with fewer than ``threshold`` actions."""
    return V.idle_share(_visits(spark, data_dir), threshold)


IDLE_AFTER_LOGIN_SQL = f"""WITH {VISITS_CTE}
SELECT company_id, count(*) AS visits, count(*) FILTER (WHERE actions < 1) AS idle_visits,
       (count(*) FILTER (WHERE actions < 1)) / count(*) AS idle_share
FROM visits WHERE company_id IS NOT NULL GROUP BY company_id
"""


def visit_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant: how visits end and how long they last."""
    return V.durations(_visits(spark, data_dir))


VISIT_DURATIONS_SQL = f"""WITH {VISITS_CTE}
SELECT company_id, count(*) AS visits,
       count(*) FILTER (WHERE last_type = 'UserLogoff') AS logoffs,
       count(*) FILTER (WHERE last_type = 'SessionTimeout') AS timeouts,
       count(*) FILTER (WHERE last_type NOT IN ('UserLogoff', 'SessionTimeout')) AS open_visits,
       avg(epoch_us(last_ts) - epoch_us(login_ts)) / 1e6 AS mean_seconds,
       max(epoch_us(last_ts) - epoch_us(login_ts)) / 1e6 AS max_seconds
FROM visits WHERE company_id IS NOT NULL GROUP BY company_id
"""


def approx_daily_active_users(spark: SparkSession, data_dir: str,
                              relative_error: float = 0.01) -> DataFrame:
    """Per UTC day: approximate distinct active usernames (HyperLogLog++) and
    the exact number of distinct events."""
    flat = A.flatten(_timed(spark, data_dir), A.METRIC_COLUMNS).where(F.col("username").isNotNull())
    return (flat.groupBy(utc_date(F.col("ts")).alias("day"))
            .agg(F.approx_count_distinct("username", relative_error).cast("double").alias("users"),
                 F.count(F.lit(1)).alias("events")))


def route_activity_events(spark: SparkSession, data_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Route each event to the companies or jobs stream by type, writing each
    stream to its own folder, and return the routed events read back."""
    flat = A.flatten(tables.activity_events(spark, data_dir))
    et = F.col("event_type")
    stream = (F.when(et.isin(*A.JOB_TYPES), "jobs")
              .when(et.isin(*A.COMPANY_TYPES), "companies").otherwise("unrouted"))
    routed = flat.select("id", "source", "event_type", "subject", F.col("ts").alias("time"),
                         stream.alias("stream"))
    out = output_dir or new_run_dir(spark, "route_activity_events")
    routed.write.mode("overwrite").partitionBy("stream").parquet(out)
    return spark.read.parquet(out).select("id", "source", "event_type", "subject", "time",
                                          "stream")


ROUTE_ACTIVITY_EVENTS_SQL = """
SELECT id, source, data.eventType AS event_type, subject, time,
       CASE WHEN data.eventType IN ('JobSubmitted', 'JobTerminated', 'JobCancelled') THEN 'jobs'
            WHEN data.eventType IN ('TenantCreated', 'UserAdded', 'UserDeleted', 'UserLogin',
                                    'UserLogoff', 'SessionTimeout') THEN 'companies'
            ELSE 'unrouted' END AS stream
FROM activity_events QUALIFY row_number() OVER (PARTITION BY id, source) = 1
"""


def tenant_usage_dashboard(spark: SparkSession, data_dir: str,
                           as_of: str | dt.date = DEFAULT_AS_OF,
                           output_dir: str | None = None) -> DataFrame:
    """The dashboard dataset: per tenant, users, jobs in the last 30 and 90
    days, all jobs, data size and last activity as of a date. Written as CSV
    files with a header plus a manifest listing them; returned read back."""
    from tenantpulse.sources.manifest import write_csv_with_manifest

    t = tables.tenants(spark, data_dir).select("company_id", "industry")
    flat = A.flat_rows(_timed(spark, data_dir)).where(utc_date(F.col("ts")) <= as_of_date(as_of))
    users = current_users(flat)
    log = log_source.dated_jobs(tables.job_log(spark, data_dir))
    log = log.where(F.col("day") <= as_of_date(as_of))
    back = F.datediff(as_of_date(as_of), F.col("day"))
    jobs = (log.groupBy("company_id")
            .agg(F.sum(F.when(back <= 29, F.col("jobs")).otherwise(0)).alias("jobs_30"),
                 F.sum(F.when(back <= 89, F.col("jobs")).otherwise(0)).alias("jobs_90"),
                 F.sum("jobs").alias("jobs_total"),
                 F.sum("data_size").alias("data_size"),
                 F.max("ts").alias("last_job")))
    act = (A.resolve_companies(flat).where(F.col("company_id").isNotNull())
           .groupBy("company_id").agg(F.max("ts").alias("last_act")))
    zero = F.lit(0).cast("long")
    dash = (t.join(users, "company_id", "left").join(jobs, "company_id", "left")
            .join(act, "company_id", "left")
            .select("company_id", "industry",
                    F.coalesce("users", zero).alias("users"),
                    F.coalesce("jobs_30", zero).alias("jobs_30"),
                    F.coalesce("jobs_90", zero).alias("jobs_90"),
                    F.coalesce("jobs_total", zero).alias("jobs_total"),
                    F.coalesce("data_size", zero).alias("data_size"),
                    F.greatest("last_job", "last_act").alias("last_activity")))
    out = output_dir or new_run_dir(spark, "tenant_usage_dashboard")
    return write_csv_with_manifest(spark, dash, out, DASHBOARD_SCHEMA)


DASHBOARD_SCHEMA = ("company_id string, industry string, users bigint, jobs_30 bigint, "
                    "jobs_90 bigint, jobs_total bigint, data_size bigint, "
                    "last_activity timestamp")

TENANT_USAGE_DASHBOARD_SQL = f"""WITH activity_events AS (
  SELECT * FROM activity_events WHERE CAST(time AS DATE) <= DATE '2026-06-30'),
{ACTIVITY_CTE}, {USERS_CTE},
job_rows AS (
  SELECT company_id, ts, CAST(ts AS DATE) AS day, coalesce(job_submitted, 0) AS jobs, data_size
  FROM (SELECT *, CASE WHEN regexp_full_match(date_text,
                    '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  THEN try_strptime(date_text, '%m/%d/%Y %H:%M:%S') END AS ts FROM job_log)
  WHERE company_id IS NOT NULL AND ts IS NOT NULL AND CAST(ts AS DATE) <= DATE '2026-06-30'),
jobs AS (
  SELECT company_id,
         sum(jobs) FILTER (WHERE DATE '2026-06-30' - day <= 29) AS jobs_30,
         sum(jobs) FILTER (WHERE DATE '2026-06-30' - day <= 89) AS jobs_90,
         sum(jobs) AS jobs_total, sum(data_size) AS data_size, max(ts) AS last_job
  FROM job_rows GROUP BY company_id),
act AS (SELECT company_id, max(ts) AS last_act FROM activity WHERE company_id IS NOT NULL
        GROUP BY company_id)
SELECT t.company_id, t.industry, coalesce(u.users, 0) AS users,
       CAST(coalesce(j.jobs_30, 0) AS BIGINT) AS jobs_30,
       CAST(coalesce(j.jobs_90, 0) AS BIGINT) AS jobs_90,
       CAST(coalesce(j.jobs_total, 0) AS BIGINT) AS jobs_total,
       CAST(coalesce(j.data_size, 0) AS BIGINT) AS data_size,
       greatest(j.last_job, a.last_act) AS last_activity
FROM tenants t LEFT JOIN users u ON u.company_id = t.company_id
LEFT JOIN jobs j ON j.company_id = t.company_id LEFT JOIN act a ON a.company_id = t.company_id
"""
