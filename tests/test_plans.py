"""Plan shape: batch jobs stay JVM-side and never sort a whole table in one task."""

import re

import pytest

from tenantpulse.plans import job_log_metrics, \
    scoring_calls, tenant_changes

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = executed_plan(job_log_metrics.jobs_per_day(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<company_id:string,date_text:string,job_submitted:bigint>"]
    assert "IsNotNull(company_id)" in plan
