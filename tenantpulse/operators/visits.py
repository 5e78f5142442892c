"""Visits: one user's clickstream from a login to its end.

Per username, in order of time then id, a visit starts at a ``UserLogin`` and
ends at the next ``UserLogoff`` or ``SessionTimeout`` (included), else at the
last event before the next login or the user's last event. Events before a
user's first login, or after a visit's end, belong to no visit.

The sessionization is a set of running sums over the user's ordered events:

* ``visit_no``: logins so far - the visit an event falls in;
* ``ends_through``: logoffs and timeouts so far;
* an event belongs to its visit when no end occurred between the visit's login
  and the event itself.

Running sums are associative, so one user's timeline need not sit in one
task. Events are partitioned by (username, time bucket); each bucket computes
local running sums, a small table of per-bucket totals gives every bucket its
offsets (prefix sums over the user's earlier buckets), and local plus offset
is the user-wide value. A user with a huge share of the clickstream is thus
spread over as many tasks as it has active buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantpulse.sources.activity import VISIT_TYPES, flat_columns, user_companies

LOGIN = "UserLogin"
END_TYPES = ("UserLogoff", "SessionTimeout")
NON_ACTIONS = (LOGIN, *END_TYPES)
ORDER = ["ts", "id", "source"]
BUCKET_SECONDS = 86_400


def user_events(events: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Timed events with a username that visits or registration need, once
    per (id, source), hash-partitioned by (username, time bucket)."""
    wanted = (F.col("time").isNotNull() & F.col("data.username").isNotNull()
              & F.col("data.eventType").isin(*VISIT_TYPES, "UserAdded"))
    micros = F.lit(bucket_seconds * 1_000_000)
    return (events.where(wanted).select(*flat_columns())
            .withColumn("b", F.floor(F.unix_micros(F.col("ts")) / micros).cast("long"))
            .repartition("username", "b").distinct())


def visit_events(flat: DataFrame) -> DataFrame:
    """Events of visits, each tagged with its user-wide ``visit_no`` and
    position ``pos``."""
    seq = flat.where(F.col("event_type").isin(*VISIT_TYPES))
    local = (Window.partitionBy("username", "b").orderBy(*ORDER)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    is_login = (F.col("event_type") == LOGIN).cast("long")
    is_end = F.col("event_type").isin(*END_TYPES).cast("long")
    tagged = seq.select("username", "b", "id", "source", "ts", "event_type", "subject",
                        is_login.alias("is_login"), is_end.alias("is_end"),
                        F.sum(is_login).over(local).alias("l_logins"),
                        F.sum(is_end).over(local).alias("l_ends"),
                        F.count(F.lit(1)).over(local).alias("l_pos"))
    tagged = tagged.withColumn(
        "l_login_ends", F.last(F.when(F.col("is_login") == 1, F.col("l_ends")),
                               ignorenulls=True).over(local))
    # One row per (user, bucket): its totals and the local end count at its
    # last login. Prefix sums over a user's buckets turn these into offsets.
    per_bucket = (tagged.groupBy("username", "b")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("is_login").alias("logins"),
                       F.sum("is_end").alias("ends"),
                       F.max_by(F.when(F.col("is_login") == 1, F.col("l_ends")),
                                F.when(F.col("is_login") == 1, F.col("l_pos")))
                       .alias("last_login_ends")))
    before = (Window.partitionBy("username").orderBy("b")
              .rowsBetween(Window.unboundedPreceding, -1))
    zero = F.lit(0).cast("long")
    offsets = (per_bucket
               .withColumn("pos0", F.coalesce(F.sum("n").over(before), zero))
               .withColumn("logins0", F.coalesce(F.sum("logins").over(before), zero))
               .withColumn("ends0", F.coalesce(F.sum("ends").over(before), zero))
               .withColumn("_login_ends", F.when(F.col("last_login_ends").isNotNull(),
                                                 F.col("ends0") + F.col("last_login_ends")))
               .withColumn("carry_login_ends",
                           F.last("_login_ends", ignorenulls=True).over(before))
               .select("username", "b", "pos0", "logins0", "ends0", "carry_login_ends"))
    g = tagged.join(offsets, ["username", "b"])
    ends_through = F.col("ends0") + F.col("l_ends")
    at_login = F.coalesce(F.col("ends0") + F.col("l_login_ends"), F.col("carry_login_ends"))
    visit_no = F.col("logins0") + F.col("l_logins")
    member = (visit_no > 0) & (ends_through - F.col("is_end") == at_login)
    return g.where(member).select("username", "id", "source", "ts", "event_type", "subject",
                                  visit_no.alias("visit_no"),
                                  (F.col("pos0") + F.col("l_pos")).alias("pos"))


def visits(events: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per visit with its company, timing, actions and funnel marks.

    ``events`` is the raw clickstream. The visit's company is the login's
    subject, else the subject of the user's earliest ``UserAdded`` event;
    visits with no company are dropped.
    """
    flat = user_events(events, bucket_seconds)
    ev = visit_events(flat)
    et = F.col("event_type")
    per_visit = (ev.groupBy("username", "visit_no")
                 .agg(F.max(F.when(et == LOGIN, F.col("subject"))).alias("login_subject"),
                      F.min(F.when(et == LOGIN, F.col("ts"))).alias("login_ts"),
                      F.max("ts").alias("last_ts"),
                      F.count_if(~et.isin(*NON_ACTIONS)).alias("actions"),
                      F.min(F.when(et == "LakeAccess", F.col("pos"))).alias("first_lake"),
                      F.max(F.when(et == "JobSubmitted", F.col("pos"))).alias("last_job"),
                      F.max_by(et, F.col("pos")).alias("last_type")))
    resolved = (per_visit.join(user_companies(flat), "username", "left")
                .withColumn("company_id", F.coalesce("login_subject", "user_company")))
    ended = (F.when(F.col("last_type") == "UserLogoff", "logoff")
             .when(F.col("last_type") == "SessionTimeout", "timeout").otherwise("open"))
    return (resolved.where(F.col("company_id").isNotNull())
            .select("company_id", "username", "visit_no", "login_ts", "last_ts", "actions",
                    F.col("first_lake").isNotNull().alias("lake"),
                    F.coalesce(F.col("last_job") > F.col("first_lake"), F.lit(False)).alias("lake_job"),
                    ended.alias("ended_by"),
                    (F.unix_micros(F.col("last_ts")) - F.unix_micros(F.col("login_ts")))
                    .alias("_micros")))


def funnel(visit_rows: DataFrame) -> DataFrame:
    """Per company: visits, visits with lake work, and with a job after it."""
    return (visit_rows.groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_if(F.col("lake")).alias("lake_visits"),
                 F.count_if(F.col("lake_job")).alias("lake_job_visits")))


def idle_share(visit_rows: DataFrame, threshold: int = 1) -> DataFrame:
    """Per company: visits, visits with fewer than ``threshold`` actions, share."""
    g = (visit_rows.groupBy("company_id")
         .agg(F.count(F.lit(1)).alias("visits"),
              F.count_if(F.col("actions") < threshold).alias("idle_visits")))
    return g.withColumn("idle_share", F.col("idle_visits") / F.col("visits"))


def durations(visit_rows: DataFrame) -> DataFrame:
    """Per company: visits by how they ended and their length in seconds."""
    seconds = F.col("_micros") / 1e6
    return (visit_rows.groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_if(F.col("ended_by") == "logoff").alias("logoffs"),
                 F.count_if(F.col("ended_by") == "timeout").alias("timeouts"),
                 F.count_if(F.col("ended_by") == "open").alias("open_visits"),
                 F.avg(seconds).alias("mean_seconds"),
                 F.max(seconds).alias("max_seconds")))
