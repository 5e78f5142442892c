"""Each job against an equivalent SQL statement, run by DuckDB over the same tables."""

import pytest

from tenantpulse.plans import churn_history as ch
from tenantpulse.plans import history_metrics as hm
from tenantpulse.plans import job_log_metrics as jl
from tenantpulse.plans import revenue_bridge as rb
from tenantpulse.plans import scoring_calls as sc
from tenantpulse.plans import tenant_metrics as tm
from tests.oracle import assert_same

CASES = [
    (tm.count_tenants, tm.COUNT_TENANTS_SQL),
    (tm.industry_summary, tm.INDUSTRY_SUMMARY_SQL),
    (tm.revenue_per_tenant, tm.REVENUE_PER_TENANT_SQL),
    (tm.industry_fee_rollup, tm.INDUSTRY_FEE_ROLLUP_SQL),
    (tm.churn_risk_by_industry, tm.CHURN_RISK_BY_INDUSTRY_SQL),
    (tm.revenue_at_risk, tm.REVENUE_AT_RISK_SQL),
    (tm.label_churn_by_rule, tm.LABEL_CHURN_BY_RULE_SQL),
    (tm.validate_tenant_rows, tm.VALIDATE_TENANT_ROWS_SQL),
    (tm.preview_tenants, tm.PREVIEW_TENANTS_SQL),
    (tm.encode_industry_fixed, tm.ENCODE_INDUSTRY_FIXED_SQL),
    (jl.parse_job_log_dates, jl.PARSE_JOB_LOG_DATES_SQL),
    (jl.jobs_per_day, jl.JOBS_PER_DAY_SQL),
    (jl.jobs_per_tenant_day, jl.JOBS_PER_TENANT_DAY_SQL),
    (jl.data_size_per_tenant, jl.DATA_SIZE_PER_TENANT_SQL),
    (jl.busiest_tenants, jl.BUSIEST_TENANTS_SQL),
    (jl.least_active_tenants, jl.LEAST_ACTIVE_TENANTS_SQL),
    (jl.jobs_last_30_90_days, jl.JOBS_LAST_30_90_DAYS_SQL),
    (jl.counter_drift_report, jl.COUNTER_DRIFT_REPORT_SQL),
    (jl.lookup_tenants, jl.LOOKUP_TENANTS_SQL),
    (sc.churn_verdict_outcomes, sc.CHURN_VERDICT_OUTCOMES_SQL),
    (hm.fee_change_history, hm.FEE_CHANGE_HISTORY_SQL),
    (hm.tenant_retention_cohorts, hm.TENANT_RETENTION_COHORTS_SQL),
    (rb.monthly_revenue_bridge, rb.MONTHLY_REVENUE_BRIDGE_SQL),
    (ch.churn_training_snapshot, ch.CHURN_TRAINING_SNAPSHOT_SQL),
    (ch.churn_watchlist, ch.CHURN_WATCHLIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


from tenantpulse.plans import activity_metrics as am

ACTIVITY_CASES = [
    (am.decode_activity_events, am.DECODE_ACTIVITY_EVENTS_SQL),
    (am.activity_frequency, am.ACTIVITY_FREQUENCY_SQL),
    (am.users_per_tenant, am.USERS_PER_TENANT_SQL),
    (am.last_activity_per_tenant, am.LAST_ACTIVITY_PER_TENANT_SQL),
    (am.tenant_sentiment_summary, am.TENANT_SENTIMENT_SUMMARY_SQL),
    (am.dormant_tenants, am.DORMANT_TENANTS_SQL),
    (am.login_lake_job_funnel, am.LOGIN_LAKE_JOB_FUNNEL_SQL),
    (am.idle_after_login, am.IDLE_AFTER_LOGIN_SQL),
    (am.visit_durations, am.VISIT_DURATIONS_SQL),
    (am.route_activity_events, am.ROUTE_ACTIVITY_EVENTS_SQL),
    (am.tenant_usage_dashboard, am.TENANT_USAGE_DASHBOARD_SQL),
]


@pytest.mark.parametrize("job,sql", ACTIVITY_CASES, ids=[c[0].__name__ for c in ACTIVITY_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_activity_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


from tenantpulse.plans import tenant_changes as tc

CHANGE_CASES = [
    (tc.register_tenants, tc.REGISTER_TENANTS_SQL),
    (tc.update_tenants, tc.UPDATE_TENANTS_SQL),
    (tc.delete_tenants, tc.DELETE_TENANTS_SQL),
    (tc.apply_tenant_changes, tc.APPLY_TENANT_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CHANGE_CASES, ids=[c[0].__name__ for c in CHANGE_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_change_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


from tenantpulse.plans import training as tr

TRAINING_CASES = [
    (tr.profile_numeric, tr.PROFILE_NUMERIC_SQL),
    (tr.label_counts, tr.LABEL_COUNTS_SQL),
    (tr.distinct_industries, tr.DISTINCT_INDUSTRIES_SQL),
    (tr.profile_histograms, tr.PROFILE_HISTOGRAMS_SQL),
    (tr.prepare_training_table, tr.PREPARE_TRAINING_TABLE_SQL),
    (tr.encode_industry_fitted, tr.ENCODE_INDUSTRY_FITTED_SQL),
    (tr.split_train_holdout, tr.SPLIT_TRAIN_HOLDOUT_SQL),
    (tr.confusion_matrix, tr.CONFUSION_MATRIX_SQL),
    (tr.sensitivity_specificity, tr.SENSITIVITY_SPECIFICITY_SQL),
    (tr.prediction_errors, tr.PREDICTION_ERRORS_SQL),
    (tr.export_training_splits, tr.EXPORT_TRAINING_SPLITS_SQL),
]


@pytest.mark.parametrize("job,sql", TRAINING_CASES, ids=[c[0].__name__ for c in TRAINING_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_training_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)
