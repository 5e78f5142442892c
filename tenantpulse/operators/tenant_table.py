"""Bulk changes to the tenant table.

Change requests (``POST`` register, ``PUT`` replace, ``DELETE`` remove) are
applied per company in order of ``requested_at`` then ``change_id``. Retried
requests repeat a ``change_id`` and count once.

Applying a sequence of requests is a two-state machine per company (present
or absent), and its state before any request is fully determined by the last
``POST`` or ``DELETE`` before it: after a ``POST`` the company is present
(either it was just registered, or it already was), after a ``DELETE`` it is
absent. So instead of a sequential loop, carrying the last ``POST`` or
``DELETE`` forward along each company's requests (split by company and day,
see ``operators.carry``) decides every request's fate, and a partial
aggregation picks each company's final row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantpulse.operators.carry import DAY_SECONDS, last_before

VALUE_COLUMNS = ["industry", "revenue", "employees", "job30", "job90", "monthly_fee",
                 "total_fee", "risk_of_churn"]
TENANT_COLUMNS = ["company_id", *VALUE_COLUMNS]
METHODS = ("POST", "PUT", "DELETE")


def distinct_changes(changes: DataFrame, method: str | None = None) -> DataFrame:
    """Requests once per ``change_id``, optionally of one method.

    Retries repeat whole rows, so ``distinct`` keeps one per ``change_id``
    (a hash aggregation), and the method filter reaches the scan."""
    if method:
        changes = changes.where(F.col("method") == method)
    return changes.distinct()


def registration_values() -> list[Column]:
    """A registered tenant's row: identity fields from the request, counters
    and fees zero, not at risk."""
    return [F.col("industry"), F.col("revenue"), F.col("employees"),
            F.lit(0).cast("long").alias("job30"), F.lit(0).cast("long").alias("job90"),
            F.lit(0.0).alias("monthly_fee"), F.lit(0.0).alias("total_fee"),
            F.lit(False).alias("risk_of_churn")]


def _order() -> list[Column]:
    return [F.col("requested_at"), F.col("change_id")]


def apply_changes(tenants: DataFrame, changes: DataFrame,
                  bucket_seconds: int = DAY_SECONDS) -> tuple[DataFrame, DataFrame]:
    """(new tenant table with ``updated_at``, rejected requests with reason).

    The last ``POST`` or ``DELETE`` before each request is carried forward per
    company and day bucket (see ``operators.carry``), so a company with a huge
    share of the requests is still spread over many tasks."""
    reqs = distinct_changes(changes)
    valid = F.col("company_id").isNotNull() & F.col("method").isin(*METHODS)
    invalid = reqs.where(~valid).select("change_id", "method", "company_id", "requested_at",
                                        F.lit("invalid").alias("reason"))
    present0 = tenants.select("company_id", F.lit(True).alias("_present0"))
    ordered = reqs.where(valid).join(present0, "company_id", "left")
    switches = last_before(ordered, "company_id", "requested_at", ["requested_at", "change_id"],
                           F.when(F.col("method") != "PUT", F.col("method")), "_last_switch",
                           bucket_seconds)
    present_before = F.coalesce(F.col("_last_switch") == "POST", F.col("_present0"),
                                F.lit(False))
    decided = switches.withColumn("_present", present_before).drop("_last_switch")
    accepted = F.when(F.col("method") == "POST", ~F.col("_present")).otherwise(F.col("_present"))
    decided = decided.withColumn("accepted", accepted)
    rejected = (decided.where(~F.col("accepted"))
                .select("change_id", "method", "company_id", "requested_at",
                        F.when(F.col("method") == "POST", "exists").otherwise("not_found")
                        .alias("reason")))
    values = F.struct(
        *[F.when(F.col("method") == "POST", v).otherwise(F.col(name)).alias(name)
          for name, v in zip(VALUE_COLUMNS, registration_values())],
        F.col("requested_at").alias("updated_at"))
    sets_values = F.col("accepted") & F.col("method").isin("POST", "PUT")
    order_key = F.struct(*_order())
    final = (decided.groupBy("company_id")
             .agg(F.max_by(F.when(sets_values, values), F.when(sets_values, order_key)).alias("v"),
                  F.max_by(F.col("method"), F.when(F.col("method") != "PUT", order_key))
                  .alias("_last_switch"),
                  F.first("_present0", ignorenulls=True).alias("_present0")))
    present_after = F.coalesce(F.col("_last_switch") == "POST", F.col("_present0"), F.lit(False))
    touched = final.where(present_after)
    stored = tenants.select(*TENANT_COLUMNS, "updated_at")
    new_rows = (touched.join(stored, "company_id", "left")
                .select("company_id",
                        *[F.when(F.col("v").isNotNull(), F.col(f"v.{c}")).otherwise(F.col(c)).alias(c)
                          for c in [*VALUE_COLUMNS, "updated_at"]]))
    untouched = stored.join(final.select("company_id"), "company_id", "left_anti")
    return untouched.unionByName(new_rows), invalid.unionByName(rejected)


def register(tenants: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register new tenants from POST requests: the first request (by time,
    then id) for an id no tenant has wins; the rest are rejected.

    The winner per id is a ``min`` aggregation of the request order, joined
    back to the requests, so no company's requests are sorted in one task."""
    posts = distinct_changes(changes, "POST")
    taken = tenants.select("company_id", F.lit(True).alias("_taken"))
    marked = posts.join(taken, "company_id", "left")
    order_key = F.struct(*_order())
    firsts = (marked.where(F.col("company_id").isNotNull() & F.col("_taken").isNull())
              .groupBy("company_id").agg(F.min(order_key).alias("_first")))
    ranked = marked.join(firsts, "company_id", "left")
    ok = F.coalesce(order_key == F.col("_first"), F.lit(False))
    reason = (F.when(F.col("company_id").isNull(), "invalid")
              .when(F.col("_taken").isNotNull(), "exists").otherwise("duplicate"))
    new_rows = ranked.where(ok).select("company_id", *registration_values(),
                                       F.lit(True).alias("registered"))
    old_rows = tenants.select(*TENANT_COLUMNS, F.lit(False).alias("registered"))
    rejected = ranked.where(~ok).select("change_id", "company_id", "requested_at",
                                        reason.alias("reason"))
    return old_rows.unionByName(new_rows), rejected


def update(tenants: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace whole rows from PUT requests; the latest request per tenant
    wins. Requests for absent or null ids are 'not_found', never inserted."""
    puts = distinct_changes(changes, "PUT")
    known = tenants.select("company_id", F.lit(True).alias("_known"))
    marked = puts.join(known, "company_id", "left")
    rejected = (marked.where(F.col("_known").isNull())
                .select("change_id", "company_id", "requested_at",
                        F.lit("not_found").alias("reason")))
    latest = (marked.where(F.col("_known"))
              .groupBy("company_id")
              .agg(F.max_by(F.struct(*VALUE_COLUMNS), F.struct(*_order())).alias("v")))
    out = (tenants.select(*TENANT_COLUMNS).join(latest, "company_id", "left")
           .select("company_id",
                   *[F.when(F.col("v").isNotNull(), F.col(f"v.{c}")).otherwise(F.col(c)).alias(c)
                     for c in VALUE_COLUMNS],
                   F.col("v").isNotNull().alias("updated")))
    return out, rejected


def delete(tenants: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove tenants named by DELETE requests; unknown or null ids are 'not_found'."""
    deletes = distinct_changes(changes, "DELETE")
    known = tenants.select("company_id", F.lit(True).alias("_known"))
    rejected = (deletes.join(known, "company_id", "left").where(F.col("_known").isNull())
                .select("change_id", "company_id", "requested_at",
                        F.lit("not_found").alias("reason")))
    remaining = tenants.select(*TENANT_COLUMNS).join(
        deletes.where(F.col("company_id").isNotNull()).select("company_id"),
        "company_id", "left_anti")
    return remaining, rejected
