"""Bulk maintenance of the tenant table from change requests.

Each job writes its rejected requests (with ``change_id`` and a reason) and
returns the resulting table. ``apply_tenant_changes`` also publishes the new
table as the next snapshot version, keeping the previous ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tenantpulse.operators import tenant_table as TT
from tenantpulse.session import new_run_dir
from tenantpulse.sources import snapshots, tables


def _write_rejects(rejected: DataFrame, out: str) -> None:
    rejected.write.mode("overwrite").parquet(os.path.join(out, "rejected"))


def register_tenants(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Register new tenants from POST requests; taken or null ids are rejected."""
    out = output_dir or new_run_dir(spark, "register_tenants")
    result, rejected = TT.register(tables.tenants(spark, data_dir),
                                   tables.tenant_changes(spark, data_dir))
    _write_rejects(rejected, out)
    return result


def update_tenants(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Replace whole tenant rows from PUT requests; unknown ids are not found."""
    out = output_dir or new_run_dir(spark, "update_tenants")
    result, rejected = TT.update(tables.tenants(spark, data_dir),
                                 tables.tenant_changes(spark, data_dir))
    _write_rejects(rejected, out)
    return result


def delete_tenants(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Delete tenants named by DELETE requests; unknown ids are not found."""
    out = output_dir or new_run_dir(spark, "delete_tenants")
    result, rejected = TT.delete(tables.tenants(spark, data_dir),
                                 tables.tenant_changes(spark, data_dir))
    _write_rejects(rejected, out)
    return result


def apply_tenant_changes(spark: SparkSession, data_dir: str,
                         table_root: str | None = None) -> DataFrame:
    """Merge every change request in order into a new snapshot version.

    The first run on an empty ``table_root`` publishes the input snapshot as
    version 1, then the merged table as version 2. Each version keeps the ids of
    the requests it decided, and later runs skip those: rerunning on the same
    inputs produces an identical snapshot, and a rejected request stays rejected.
    """
    root = table_root or new_run_dir(spark, "tenant_table")
    if not snapshots.versions(spark, root):
        snapshots.commit(spark, tables.tenants(spark, data_dir), root)
    current = snapshots.read_latest(spark, root)
    changes = tables.tenant_changes(spark, data_dir)
    decided = snapshots.applied(spark, root)
    if decided is not None:
        changes = changes.join(decided, "change_id", "left_anti")
    merged, rejected = TT.apply_changes(current, changes)
    # Rejects go first: once the version is there, its requests are not looked at again.
    version = snapshots.versions(spark, root)[-1] + 1
    _write_rejects(rejected, os.path.join(root, f"rejected-v={version:06d}"))
    version = snapshots.commit(spark, merged, root, changes.select("change_id").distinct())
    return spark.read.parquet(snapshots.version_path(root, version))


DEDUP_CHANGES = ("SELECT * FROM tenant_changes "
                 "QUALIFY row_number() OVER (PARTITION BY change_id) = 1")

REGISTER_TENANTS_SQL = f"""WITH posts AS (
  SELECT * FROM ({DEDUP_CHANGES}) WHERE method = 'POST'),
firsts AS (
  SELECT * FROM posts
  WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM tenants)
  QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY requested_at, change_id) = 1)
SELECT company_id, industry, revenue, employees, job30, job90, monthly_fee, total_fee,
       risk_of_churn, false AS registered FROM tenants
UNION ALL
SELECT company_id, industry, revenue, employees, 0, 0, 0.0, 0.0, false, true FROM firsts
"""

UPDATE_TENANTS_SQL = f"""WITH puts AS (
  SELECT * FROM ({DEDUP_CHANGES}) WHERE method = 'PUT'),
latest AS (
  SELECT * FROM puts
  QUALIFY row_number() OVER (PARTITION BY company_id
                             ORDER BY requested_at DESC, change_id DESC) = 1)
SELECT t.company_id,
       CASE WHEN l.company_id IS NULL THEN t.industry ELSE l.industry END,
       CASE WHEN l.company_id IS NULL THEN t.revenue ELSE l.revenue END,
       CASE WHEN l.company_id IS NULL THEN t.employees ELSE l.employees END,
       CASE WHEN l.company_id IS NULL THEN t.job30 ELSE l.job30 END,
       CASE WHEN l.company_id IS NULL THEN t.job90 ELSE l.job90 END,
       CASE WHEN l.company_id IS NULL THEN t.monthly_fee ELSE l.monthly_fee END,
       CASE WHEN l.company_id IS NULL THEN t.total_fee ELSE l.total_fee END,
       CASE WHEN l.company_id IS NULL THEN t.risk_of_churn ELSE l.risk_of_churn END,
       l.company_id IS NOT NULL AS updated
FROM tenants t LEFT JOIN latest l ON l.company_id = t.company_id
"""

DELETE_TENANTS_SQL = f"""
SELECT company_id, industry, revenue, employees, job30, job90, monthly_fee, total_fee,
       risk_of_churn
FROM tenants WHERE company_id NOT IN (
  SELECT company_id FROM ({DEDUP_CHANGES}) WHERE method = 'DELETE' AND company_id IS NOT NULL)
"""

# Requests replayed one at a time per company with a recursive query.
APPLY_TENANT_CHANGES_SQL = f"""WITH RECURSIVE ch AS (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY requested_at, change_id) AS rn
  FROM ({DEDUP_CHANGES})
  WHERE company_id IS NOT NULL AND method IN ('POST', 'PUT', 'DELETE')),
ids AS (SELECT DISTINCT company_id FROM ch),
st AS (
  SELECT i.company_id, 0 AS step, t.company_id IS NOT NULL AS present, t.industry, t.revenue,
         t.employees, t.job30, t.job90, t.monthly_fee, t.total_fee, t.risk_of_churn, t.updated_at
  FROM ids i LEFT JOIN tenants t ON t.company_id = i.company_id
  UNION ALL
  SELECT s.company_id, s.step + 1,
         CASE c.method WHEN 'POST' THEN true WHEN 'DELETE' THEN false ELSE s.present END,
         CASE WHEN c.method = 'POST' AND NOT s.present THEN c.industry
              WHEN c.method = 'PUT' AND s.present THEN c.industry ELSE s.industry END,
         CASE WHEN c.method = 'POST' AND NOT s.present THEN c.revenue
              WHEN c.method = 'PUT' AND s.present THEN c.revenue ELSE s.revenue END,
         CASE WHEN c.method = 'POST' AND NOT s.present THEN c.employees
              WHEN c.method = 'PUT' AND s.present THEN c.employees ELSE s.employees END,
         CASE WHEN c.method = 'POST' AND NOT s.present THEN 0
              WHEN c.method = 'PUT' AND s.present THEN c.job30 ELSE s.job30 END,
         CASE WHEN c.method = 'POST' AND NOT s.present THEN 0
              WHEN c.method = 'PUT' AND s.present THEN c.job90 ELSE s.job90 END,
         CASE WHEN c.method = 'POST' AND NOT s.present THEN 0.0
              WHEN c.method = 'PUT' AND s.present THEN c.monthly_fee ELSE s.monthly_fee END,
         CASE WHEN c.method = 'POST' AND NOT s.present THEN 0.0
              WHEN c.method = 'PUT' AND s.present THEN c.total_fee ELSE s.total_fee END,
         CASE WHEN c.method = 'POST' AND NOT s.present THEN false
              WHEN c.method = 'PUT' AND s.present THEN c.risk_of_churn ELSE s.risk_of_churn END,
         CASE WHEN (c.method = 'POST' AND NOT s.present) OR (c.method = 'PUT' AND s.present)
              THEN c.requested_at ELSE s.updated_at END
  FROM st s JOIN ch c ON c.company_id = s.company_id AND c.rn = s.step + 1),
final AS (
  SELECT * FROM st QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY step DESC) = 1)
SELECT company_id, industry, revenue, employees, job30, job90, monthly_fee, total_fee,
       risk_of_churn, updated_at
FROM tenants WHERE company_id NOT IN (SELECT company_id FROM ids)
UNION ALL
SELECT company_id, industry, revenue, employees, job30, job90, monthly_fee, total_fee,
       risk_of_churn, updated_at
FROM final WHERE present
"""
