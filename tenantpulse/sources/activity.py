"""Flattening the clickstream of CloudEvents.

Redelivered events repeat the same ``(id, source)`` and count once. About a
third of login and logoff events lack ``subject``; their company is found
through the user's earliest ``UserAdded`` event (usernames are unique across
tenants). Only the events that lack a subject take part in that lookup join,
so the bulk of the stream is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_KEY = ["id", "source"]

VISIT_TYPES = ("UserLogin", "UserLogoff", "SessionTimeout", "LakeAccess", "JobSubmitted",
               "JobTerminated", "JobCancelled")
JOB_TYPES = ("JobSubmitted", "JobTerminated", "JobCancelled")
COMPANY_TYPES = ("TenantCreated", "UserAdded", "UserDeleted", "UserLogin", "UserLogoff",
                 "SessionTimeout")

ACTIVITY_COLUMNS = ["id", "source", "type", "event_type", "username", "company_id", "ts",
                    "nb_jobs", "data_size"]
METRIC_COLUMNS = ["id", "source", "event_type", "username", "subject", "ts"]


def flat_columns() -> list:
    return [F.col("id"), F.col("source"), F.col("type"), F.col("subject"),
            F.col("time").alias("ts"),
            F.col("data.eventType").alias("event_type"),
            F.col("data.username").alias("username"),
            F.col("data.tenantName").alias("tenant_name"),
            F.col("data.sentiment").alias("sentiment"),
            F.col("data.nbJobs").alias("nb_jobs"),
            F.col("data.dataSize").alias("data_size")]


def flat_rows(events: DataFrame) -> DataFrame:
    """The CloudEvents' data flattened, redelivered copies included. For results that copies
    cannot change, such as earliest and latest times: nothing is shuffled, and the scan
    reads only the columns used."""
    return events.select(*flat_columns())


def flatten(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct (id, source) with the CloudEvent's data flattened.

    Redelivered copies of an event are identical rows, so a ``distinct`` over
    the flattened columns keeps exactly one per (id, source). It plans as a
    hash aggregation that drops copies map-side, and filters applied later
    are pushed below it into the Parquet scan. Name the ``columns`` needed,
    with ``id`` and ``source`` among them, as none can be pruned later."""
    return flat_rows(events).select(*(columns or ["*"])).distinct()


def user_companies(flat: DataFrame) -> DataFrame:
    """Each username's company: the subject of its earliest UserAdded event,
    by time (nulls last), then id. A partial aggregate, so a prolific user
    never gathers its events in one place."""
    order = F.struct(F.col("ts").isNull(), F.col("ts"), F.col("id"))
    return (flat.where((F.col("event_type") == "UserAdded") & F.col("username").isNotNull())
            .groupBy("username")
            .agg(F.min_by("subject", order).alias("user_company")))


def resolve_companies(flat: DataFrame, registrations: DataFrame | None = None) -> DataFrame:
    """Add ``company_id``: the subject, else the user's registration company.

    ``registrations`` may give the same events with copies (``flat_rows``), so that the
    lookup needs no de-duplication of its own."""
    lookup = user_companies(flat if registrations is None else registrations)
    known = flat.where(F.col("subject").isNotNull()).withColumn("company_id", F.col("subject"))
    unknown = (flat.where(F.col("subject").isNull())
               .join(lookup, "username", "left")
               .withColumn("company_id", F.col("user_company"))
               .drop("user_company"))
    return known.unionByName(unknown)


def decode(events: DataFrame) -> DataFrame:
    """Typed activity rows with companies resolved."""
    return resolve_companies(flatten(events), flat_rows(events))


def activity(events: DataFrame) -> DataFrame:
    """The activity used by the usage metrics: timed events only, each with
    its resolved company (possibly null). Untimed events don't take part in
    the registration lookup either."""
    timed = events.where(F.col("time").isNotNull())
    return resolve_companies(flatten(timed, METRIC_COLUMNS), flat_rows(timed))
