"""Approximate jobs within their stated error; samples deterministic."""

import datetime
import os

from pyspark.sql import functions as F

from tenantpulse.plans import activity_metrics, job_log_metrics, training
from tests.oracle import duck


def test_daily_active_users_within_five_percent(spark, sf001):
    got = {r.day: (r.users, r.events)
           for r in activity_metrics.approx_daily_active_users(spark, sf001).collect()}
    want = duck(sf001, """
        WITH d AS (SELECT * FROM activity_events WHERE time IS NOT NULL
                   AND data.username IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY id, source) = 1)
        SELECT CAST(time AS DATE), count(DISTINCT data.username), count(*) FROM d GROUP BY 1""")
    assert len(got) == len(want)
    for day, users, events in want:
        g_users, g_events = got[day]
        assert g_events == events
        assert abs(g_users - users) <= 0.05 * users


def test_job_size_quantiles_are_values_with_close_ranks(spark, sf001):
    got = {r.company_id: r for r in job_log_metrics.approx_job_size_quantiles(spark, sf001).collect()}
    sizes = {}
    for company, size in duck(sf001, "SELECT company_id, data_size FROM job_log "
                                     "WHERE company_id IS NOT NULL AND data_size IS NOT NULL"):
        sizes.setdefault(company, []).append(size)
    assert set(got) == set(sizes)
    for company, values in sizes.items():
        values.sort()
        n = len(values)
        row = got[company]
        assert row.rows == n
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            assert v in values
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            exact = q * n
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1


def test_sample_holdout_is_deterministic_and_from_holdout(spark, sf001):
    a = [r.company for r in training.sample_holdout(spark, sf001, k=5, seed=7).collect()]
    df = spark.read.parquet(os.path.join(sf001, "training_companies.parquet")).repartition(7)
    df.createOrReplaceTempView("shuffled")
    b = [r.company for r in training.sample_holdout(spark, sf001, k=5, seed=7).collect()]
    assert sorted(a) == sorted(b) and len(set(a)) == 5
    split = training.split_train_holdout(spark, sf001).where(F.col("company").isin(a))
    assert {r.split for r in split.collect()} == {"holdout"}
    assert "churn" not in training.sample_holdout(spark, sf001).columns


def test_profile_columns(spark, sf001):
    got = {r.column: r for r in training.profile_columns(spark, sf001).collect()}
    assert list(got) == ["company", "industry", "revenue", "employees", "job30", "job90",
                         "monthly_charge", "total_charge", "churn"]
    assert got["company"].type == "string" and got["churn"].type == "bigint"
    n, churn_nn = duck(sf001, "SELECT count(*), count(churn) FROM training_companies")[0]
    assert got["churn"].non_null == churn_nn and got["churn"].rows == n
