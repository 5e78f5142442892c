"""Histories that must not depend on the order of arrival, restarts or later data."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tenantpulse.operators.numbering import number_rows
from tenantpulse.plans import activity_metrics, churn_history, delivered_training, \
    revenue_bridge, tenant_changes
from tenantpulse.sources import snapshots, tables
from tenantpulse.streaming import expiring_counts
from tests.oracle import assert_same
from tests.tables import write_tables
from tests.test_streaming import rows, staged_stream


def day(number: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, 1, hour) + dt.timedelta(days=number)


def profile(number: int, company: str, at: dt.datetime, fee: float | None, industry: str = "gov") -> tuple:
    """A message made up for the test."""
    payload = {"companyID": company, "industry": industry, "revenu": 1, "monthlyFee": fee}
    return f"{number:05d}", "s", company, at, json.dumps(payload)


def test_revenue_bridge_adds_up(spark, tmp_path):
    messages = [profile(1, "a", day(3), 10.0), profile(2, "a", day(40), 15.5), profile(3, "b", day(5), 4.0),
                profile(4, "b", day(130), 3.0), profile(5, "c", day(70), 0.0), profile(6, "a", day(41), None)]
    gone = [(1, "DELETE", "a", *[None] * 8, day(70)), (2, "DELETE", "b", *[None] * 8, day(5)),
            (3, "DELETE", "c", *[None] * 8, day(1)), (4, "PUT", "b", *[None] * 8, day(140))]
    folder = write_tables(spark, str(tmp_path / "t"), company_messages=messages + messages[:2], tenant_changes=gone)
    found = revenue_bridge.monthly_revenue_bridge(spark, folder)
    assert_same(found, folder, revenue_bridge.MONTHLY_REVENUE_BRIDGE_SQL)
    got = [tuple(map(float, r[1:])) for r in sorted(found.collect())]
    assert got == [(0, 10, 0, 0, 0, 10), (10, 0, 5.5, 0, 0, 15.5), (15.5, 0, 0, 0, 15.5, 0), (0,) * 6,
                   (0, 3, 0, 0, 0, 3)]
    nothing = write_tables(spark, str(tmp_path / "empty"))
    assert revenue_bridge.monthly_revenue_bridge(spark, nothing).collect() == []


def test_later_data_changes_only_the_label(spark, sf001, tmp_path):
    before = {r.company: r for r in churn_history.churn_training_snapshot(spark, sf001).collect()}
    early = str(tmp_path / "early")
    cut = F.lit(dt.datetime(2026, 4, 1))
    for name, time in (("company_messages", "arrival_ts"), ("tenant_changes", "requested_at")):
        tables.read_table(spark, sf001, name).where(F.col(time) < cut).write.parquet(f"{early}/{name}.parquet")
    tables.job_log(spark, sf001).write.parquet(f"{early}/job_log.parquet")
    known = {r.company: r for r in churn_history.churn_training_snapshot(spark, early).collect()}
    assert {c: tuple(r)[:-1] for c, r in before.items()} == {c: tuple(r)[:-1] for c, r in known.items()}
    assert sum(r.churn for r in before.values()) > 0 == sum(r.churn for r in known.values())


def test_rows_are_numbered_without_gaps(spark, tmp_path):
    made = spark.range(5000).select((F.col("id") * 7 % 1000).alias("fee"), F.col("id").alias("company_id"))
    order = [F.desc("fee"), F.asc("company_id")]
    found = number_rows(spark, made.repartition(5), order, "position", str(tmp_path / "rows"))
    want = sorted((-(i * 7 % 1000), i) for i in range(5000))
    assert sorted((r.position, -r.fee, r.company_id) for r in found.collect()) == [
        (place, *row) for place, row in enumerate(want, 1)]


@pytest.mark.parametrize("header", ["Company,Industry,Revenue,Employees,#job30,#job90,MonthlyCharge,TotalCharge,Churn"])
def test_retraining_promotes_scores_and_keeps_rejects(spark, sf001, tmp_path, header):
    rng = random.Random(1)
    lines = [header]
    for number in range(600):
        jobs = rng.randint(0, 100)
        lines.append(f"c{number},{rng.choice(['gov', 'IT', ''])},{rng.randint(1, 9999)},5,{jobs},{jobs * 3},7,70,"
                     f"{int(jobs < 40)}")
    path, out = tmp_path / "train.csv", str(tmp_path / "out")
    path.write_text("\n".join([*lines, "bad1,gov,,5,1,1,1,1,1", "bad2,gov,1,5,1,1,1,1,"]))
    found = {r.model: r for r in delivered_training.retrain_churn_model(
        spark, str(path), tables.tenants(spark, sf001), out).collect()}
    assert set(found) == {"forest", "linear"} and [r.promoted for r in found.values()].count(True) == 1
    for r in found.values():
        assert r.train_rows + r.holdout_rows == 600 and r.tn + r.fp + r.fn + r.tp == r.holdout_rows
        assert r.accuracy > max(r.tn + r.fp, r.tp + r.fn) / r.holdout_rows
    scores = spark.read.parquet(os.path.join(out, "scores"))
    assert scores.count() == tables.tenants(spark, sf001).count()
    kept = spark.read.parquet(os.path.join(out, "training")).where("reason IS NOT NULL")
    assert {(r.company, r.reason) for r in kept.collect()} == {("bad1", "bad_revenue"), ("bad2", "bad_churn")}


def test_dashboard_ignores_everything_after_its_date(spark, sf001, tmp_path):
    sql = activity_metrics.TENANT_USAGE_DASHBOARD_SQL.replace("2026-06-30", "2026-03-31")
    assert sql != activity_metrics.TENANT_USAGE_DASHBOARD_SQL
    found = activity_metrics.tenant_usage_dashboard(spark, sf001, "2026-03-31", str(tmp_path / "out"))
    assert_same(found, sf001, sql)


def test_rejected_changes_survive_a_crash(spark, sf001, tmp_path, monkeypatch):
    root = str(tmp_path / "table")
    commit, calls = snapshots.commit, []

    def crash(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("made up: the job ends here")
        return commit(*args)

    monkeypatch.setattr(snapshots, "commit", crash)
    with pytest.raises(RuntimeError):
        tenant_changes.apply_tenant_changes(spark, sf001, root)
    rejects = spark.read.parquet(os.path.join(root, "rejected-v=000002", "rejected")).count()
    assert tenant_changes.apply_tenant_changes(spark, sf001, root).count() > 0
    assert spark.read.parquet(os.path.join(root, "rejected-v=000002", "rejected")).count() == rejects > 0


def job(number: int, company: str, jobs: int, at: dt.datetime, created: dt.datetime | None = None) -> tuple:
    """A job message made up for the test."""
    payload = {"companyID": company, "nbJobs": jobs}
    if created:
        payload["creationDate"] = int(created.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return f"{number:05d}", "s", "k", at, json.dumps(payload)


def test_counters_expire_day_by_day(spark, tmp_path):
    messages = [job(1, "a", 2, day(0, 5)), job(1, "a", 2, day(0, 5)), job(2, "a", -1, day(20), day(10)),
                job(3, "b", 4, day(100), day(70)), ("00004", "s", "k", day(120), "no json")]
    folder = write_tables(spark, str(tmp_path / "t"), job_messages=messages)
    found = expiring_counts.stream_expiring_job_counts(spark, folder, str(tmp_path / "out"))
    start = dt.date(2026, 1, 1)
    got = sorted((r.company_id, (r.day - start).days, r.job30, r.job90) for r in found.collect())
    assert got == [("a", 0, 2, 2), ("a", 10, 1, 1), ("a", 30, -1, 1), ("a", 40, 0, 1), ("a", 90, 0, -1),
                   ("a", 100, 0, 0), ("b", 70, 4, 4), ("b", 100, 0, 4)]
    again = expiring_counts.stream_expiring_job_counts(spark, folder, str(tmp_path / "out"))
    assert rows(again) == rows(found)


def test_expiring_counts_match_sql_over_batches(spark, sf001, tmp_path):
    source = staged_stream(spark, sf001, "job_messages", tmp_path)
    found = expiring_counts.stream_expiring_job_counts(spark, sf001, str(tmp_path / "out"), source)
    assert assert_same(found, sf001, expiring_counts.STREAM_EXPIRING_JOB_COUNTS_SQL) > 0
