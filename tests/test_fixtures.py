"""Small hand-built inputs with known answers, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from tenantpulse.functions.dates import parse_job_log_time
from tenantpulse.plans import activity_metrics as am
from tenantpulse.plans import job_log_metrics as jl
from tenantpulse.plans import scoring_calls as sc
from tenantpulse.plans import tenant_changes as tc
from tenantpulse.plans import tenant_metrics as tm
from tenantpulse.plans import training as tr
from tests.tables import write_tables

T0 = dt.datetime(2026, 1, 1)


def tenant(cid, industry="retail", revenue=5000, employees=40, job30=2, job90=11,
           monthly=300.0, total=900.0, flag=False):
    return (cid, industry, revenue, employees, job30, job90, monthly, total, flag, T0)


def test_churn_rule_boundaries(spark, tmp_path):
    rows = [tenant("a", "IT", 99999, job30=5, job90=20), tenant("b", "IT", 100000, job30=5, job90=20),
            tenant("c", "gov", 10, job30=5, job90=20), tenant("d", "gov", 10, job30=4, job90=20),
            tenant("e", "gov", 10, job30=5, job90=19), tenant("f", " IT", 10, job30=5, job90=20),
            tenant("g", None, None, job30=None, job90=None)]
    d = write_tables(spark, str(tmp_path), tenants=rows)
    got = {r.company_id: r.churn for r in tm.label_churn_by_rule(spark, d).collect()}
    assert got == {"a": True, "b": False, "c": False, "d": True, "e": True, "f": False,
                   "g": False}


def test_line_and_payload_formats(spark, tmp_path):
    rows = [tenant("t_a"), tenant("t,c", 'say "hi"', None, flag=None),
            tenant("t_c", "IT", 150000, 2500, 6, 45, 1000.0, 4000.0)]
    d = write_tables(spark, str(tmp_path), tenants=rows)
    lines = {r.company_id: r.line for r in tm.format_company_lines(spark, d).collect()}
    assert lines["t_a"] == "t_a,retail,5000,40,2,11,300.0,900.0,false"
    assert lines["t,c"] == '"t,c","say ""hi""",,40,2,11,300.0,900.0,'
    pay = {r.company_id: (r.payload, r.reject_reason)
           for r in tm.build_scoring_payloads(spark, d).collect()}
    assert pay["t_a"] == ("5000,40,2,11,300.0,900.0,0,1,0,0,0,0,0,0", None)
    assert pay["t_c"] == (None, "unknown_industry")
    enc = {r.company_id: r for r in tm.encode_industry_fixed(spark, d).collect()}
    assert enc["t_c"].rejected and enc["t_c"].retail is None
    assert not enc["t_a"].rejected and enc["t_a"].retail == 1 and enc["t_a"].consulting == 0


def test_published_messages_round_trip(spark, tmp_path):
    rows = [tenant("t_a"), tenant("ü", "Rétail", None, flag=None)]
    d = write_tables(spark, str(tmp_path / "in"), tenants=rows)
    msgs = tm.publish_company_messages(spark, d, str(tmp_path / "out"))
    schema = ("companyID string, industry string, revenu bigint, employees bigint, job30 bigint, "
              "job90 bigint, monthlyFee double, totalFee double, riskOfChurn boolean")
    back = msgs.select("key", F.from_json("value", schema).alias("v")).select("key", "v.*")
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted([("t_a", "t_a", "retail", 5000, 40, 2, 11, 300.0, 900.0, False),
                          ("ü", "ü", "Rétail", None, 40, 2, 11, 300.0, 900.0, None)])
    assert all('"revenu":null' in r.value for r in msgs.where("key = 'ü'").collect())


def test_job_log_dates_are_strict(spark):
    df = spark.createDataFrame([("03/04/2026 15:00:10",), ("3/4/2026 15:00:10",),
                                (" 03/04/2026 15:00:10",), ("02/30/2026 10:00:00",),
                                ("n/a",), ("",), (None,), ("2026-03-04 15:00:10",)], "t string")
    got = [r.ts for r in df.select(parse_job_log_time(F.col("t")).alias("ts")).collect()]
    assert got[0] == dt.datetime(2026, 3, 4, 15, 0, 10)
    assert got[1:] == [None] * 7


def test_counters_30_90_days(spark, tmp_path):
    as_of = dt.date(2026, 6, 30)

    def row(days_before):
        d = as_of - dt.timedelta(days=days_before)
        return ("t_a", "u1", d.strftime("%m/%d/%Y") + " 12:00:00", 1, 1)

    log = [row(b) for b in (-1, 0, 29, 30, 89, 90)] + [("t_a", "u1", "bad", 1, 5),
                                                      ("t_a", "u1", row(0)[2], None, None)]
    d = write_tables(spark, str(tmp_path), tenants=[tenant("t_a"), tenant("t_b")], job_log=log)
    got = {r.company_id: (r.job30, r.job90) for r in jl.jobs_last_30_90_days(spark, d).collect()}
    assert got == {"t_a": (2, 4), "t_b": (0, 0)}
    least = [(r.rank, r.company_id, r.jobs) for r in jl.least_active_tenants(spark, d, k=1).collect()]
    assert least == [(1, "t_b", 0)]


def event(i, etype, user, subject="t_a", minute=0, source="s"):
    return (f"e{i}", "1.0", "x", source, subject, T0 + dt.timedelta(minutes=minute),
            (etype, user, None, None, None, None))


def test_visit_funnel_example(spark, tmp_path):
    seq = ["UserLogin", "LakeAccess", "JobSubmitted", "UserLogoff", "UserLogin", "JobSubmitted",
           "LakeAccess", "UserLogin"]
    events = [event(i, t, "u1@x", subject=None if t == "UserLogin" else "t_a", minute=i)
              for i, t in enumerate(seq)]
    events.append(event(99, "UserAdded", "u1@x", minute=-5))
    events.append(events[1])  # a redelivered copy
    d = write_tables(spark, str(tmp_path), tenants=[tenant("t_a")], activity_events=events)
    row = am.login_lake_job_funnel(spark, d).collect()
    assert [(r.company_id, r.visits, r.lake_visits, r.lake_job_visits) for r in row] == \
        [("t_a", 3, 2, 1)]
    idle = am.idle_after_login(spark, d).collect()[0]
    assert (idle.visits, idle.idle_visits) == (3, 1)
    dur = am.visit_durations(spark, d).collect()[0]
    assert (dur.logoffs, dur.open_visits, dur.max_seconds) == (1, 2, 180.0)


def test_users_added_and_removed(spark, tmp_path):
    events = [event(1, "UserAdded", "a@x", minute=1), event(2, "UserAdded", "b@x", minute=1),
              event(3, "UserDeleted", "b@x", minute=2), event(4, "UserAdded", "c@x", minute=3),
              event(5, "UserDeleted", "c@x", minute=3)]
    d = write_tables(spark, str(tmp_path), tenants=[tenant("t_a"), tenant("t_b")],
                     activity_events=events)
    got = {r.company_id: r.users for r in am.users_per_tenant(spark, d).collect()}
    assert got == {"t_a": 1, "t_b": 0}


def test_profile_quartiles(spark, tmp_path):
    rows = [(f"c{i}", "IT", v, v, v, v, v, v, v % 2) for i, v in enumerate([1, 2, 3, 4])]
    rows.append(("c9", None, None, None, None, None, None, None, None))
    d = write_tables(spark, str(tmp_path), training_companies=rows)
    got = {r.column: r for r in tr.profile_numeric(spark, d).collect()}
    assert (got["revenue"].p25, got["revenue"].p50, got["revenue"].p75) == (1.75, 2.5, 3.25)
    assert got["revenue"]["count"] == 4
    hist = tr.profile_histograms(spark, d).where("column = 'revenue'").collect()
    assert len(hist) == 30 and sum(r.rows for r in hist) == 4 and hist[-1].rows == 1


def test_confusion_and_rates(spark, tmp_path):
    # labels 1,1,1,0,0 against rule predictions 1,1,0,0,1
    rows = [("a", "gov", 10, 1, 1, 30, 1, 1, 1), ("b", "gov", 10, 1, 1, 30, 1, 1, 1),
            ("c", "gov", 10, 1, 9, 30, 1, 1, 1), ("d", "gov", 10, 1, 9, 30, 1, 1, 0),
            ("e", "gov", 10, 1, 1, 30, 1, 1, 0), ("f", "gov", 10, 1, 1, 30, 1, 1, None)]
    d = write_tables(spark, str(tmp_path), training_companies=rows)
    c = tr.confusion_matrix(spark, d).collect()[0]
    assert (c.tn, c.fp, c.fn, c.tp) == (1, 1, 1, 2)
    r = tr.sensitivity_specificity(spark, d).collect()[0]
    assert abs(r.sensitivity - 2 / 3) < 1e-12 and r.specificity == 0.5 and r.accuracy == 0.6


def change(cid, method, company, at, industry="gov", revenue=10):
    return (cid, method, company, industry, revenue, 5, 1, 2, 3.0, 4.0, True,
            T0 + dt.timedelta(minutes=at))


def test_rejected_changes_leave_table_unchanged(spark, tmp_path):
    changes = [change(1, "POST", "t_a", 1), change(2, "PUT", "t_x", 2),
               change(3, "DELETE", "t_x", 3), change(3, "DELETE", "t_x", 3),
               change(4, "PATCH", "t_a", 4), change(5, "POST", None, 5)]
    d = write_tables(spark, str(tmp_path / "in"), tenants=[tenant("t_a")],
                     tenant_changes=changes)
    root = str(tmp_path / "table")
    got = tc.apply_tenant_changes(spark, d, table_root=root).collect()
    assert [tuple(r)[:9] for r in got] == [tenant("t_a")[:9]]
    rejected = spark.read.parquet(root + "/rejected-v=000002/rejected")
    assert sorted((r.change_id, r.reason) for r in rejected.collect()) == \
        [(1, "exists"), (2, "not_found"), (3, "not_found"), (4, "invalid"), (5, "invalid")]


def test_changes_apply_once_to_a_kept_table(spark, tmp_path):
    changes = [change(1, "PUT", "t_b", 1, "IT", 9), change(2, "POST", "t_b", 2, "energy", 7)]
    d = write_tables(spark, str(tmp_path / "in"), tenants=[tenant("t_a")], tenant_changes=changes)
    root = str(tmp_path / "table")
    first, second = (sorted(map(tuple, tc.apply_tenant_changes(spark, d, table_root=root).collect()))
                     for _ in range(2))
    assert first == second and [(row[1], row[2]) for row in second if row[0] == "t_b"] == [("energy", 7)]
    assert spark.read.parquet(root + "/rejected-v=000003/rejected").count() == 0

    later = [*changes, change(3, "PUT", "t_b", 3, "gov", 8)]
    d = write_tables(spark, str(tmp_path / "later"), tenants=[tenant("t_a")], tenant_changes=later)
    third = {row.company_id: row.industry for row in tc.apply_tenant_changes(spark, d, root).collect()}
    assert third["t_b"] == "gov"


def test_delete_then_post_re_registers(spark, tmp_path):
    changes = [change(1, "DELETE", "t_a", 1), change(2, "POST", "t_a", 2, "energy", 7),
               change(3, "PUT", "t_a", 2, "IT", 9)]
    d = write_tables(spark, str(tmp_path / "in"), tenants=[tenant("t_a")],
                     tenant_changes=changes)
    row = tc.apply_tenant_changes(spark, d, table_root=str(tmp_path / "t")).collect()[0]
    assert (row.industry, row.revenue, row.job30, row.risk_of_churn) == ("IT", 9, 1, True)
    assert row.updated_at == T0 + dt.timedelta(minutes=2)


def test_scoring_calls(spark, tmp_path):
    # Requests and responses made up for the test.
    body = '{"companyID":"t_a","revenu":5000,"industry":"retail","employee":40,"job30":2,' \
           '"job90":11,"monthlyFee":300.0,"totalFee":900.0}'
    req = '{"body": ' + __import__("json").dumps(body) + "}"
    ok = '{"predictions":[{"score":0.9,"predicted_label":1}]}'
    calls = [("r1", T0, req, 200, ok, 5), ("r2", T0 + dt.timedelta(1), req, 500, "boom", 5),
             ("r3", T0, '{"body": "{\\"companyID\\":\\"t_b\\""}', None, None, None)]
    d = write_tables(spark, str(tmp_path), scoring_calls=calls,
                     tenants=[tenant("t_a"), tenant("t_b", flag=True), tenant("t_c")])
    dec = {r.request_id: r for r in sc.decode_scoring_calls(spark, d).collect()}
    assert dec["r1"].employees == 40 and dec["r1"].churn is True
    assert dec["r1"].payload == "5000,40,2,11,300.0,900.0,0,1,0,0,0,0,0,0"
    assert dec["r2"].score is None and dec["r3"].company_id is None
    verdicts = {r.company_id: (r.risk_of_churn, r.score_status)
                for r in sc.apply_churn_verdicts(spark, d).collect()}
    assert verdicts == {"t_a": (True, "scored"), "t_b": (True, "not_scored"),
                        "t_c": (False, "not_scored")}


def test_visits_do_not_depend_on_bucket_width(spark, tmp_path):
    from tenantpulse.operators import visits as V
    seq = ["LakeAccess", "UserLogin", "LakeAccess", "JobSubmitted", "UserLogoff", "JobSubmitted",
           "UserLogin", "JobSubmitted", "LakeAccess", "UserLogin", "LakeAccess",
           "SessionTimeout", "UserLogin", "JobCancelled"]
    events = [event(i, t, "u1@x", minute=7 * i) for i, t in enumerate(seq)]
    events += [event(100 + i, t, "u2@x", subject="t_b", minute=3 * i)
               for i, t in enumerate(reversed(seq))]
    d = write_tables(spark, str(tmp_path), activity_events=events)
    raw = spark.read.parquet(f"{d}/activity_events.parquet")
    cols = ["company_id", "username", "visit_no", "actions", "lake", "lake_job", "ended_by"]
    results = [sorted(tuple(r) for r in V.visits(raw, w).select(*cols).collect())
               for w in (60, 600, 3600, 86_400)]
    assert all(r == results[-1] for r in results)
    assert len(results[-1]) == 8


def test_change_replay_does_not_depend_on_bucket_width(spark, sf001):
    from tenantpulse.operators import tenant_table as TT
    t = spark.read.parquet(f"{sf001}/tenants.parquet")
    c = spark.read.parquet(f"{sf001}/tenant_changes.parquet")
    results = []
    for width in (3600, 86_400, 30 * 86_400):
        table, rejected = TT.apply_changes(t, c, width)
        results.append((sorted(map(tuple, table.collect())),
                        sorted(map(tuple, rejected.collect()))))
    assert results[0] == results[1] == results[2]


def test_quantiles_do_not_depend_on_bin_count(spark, sf001):
    from tenantpulse.operators import profiling as PR
    df = spark.read.parquet(f"{sf001}/training_companies.parquet")
    cols = ["revenue", "employees", "job30", "churn"]
    results = [sorted(map(tuple, PR.numeric_profile(df, cols, bins=b).collect()))
               for b in (1, 7, 1024)]
    assert results[0] == results[1] == results[2]


def test_decimal_text(spark):
    from tenantpulse.functions.encoding import decimal_text
    values = [300.0, 12.5, 0.0, -4.0, 1e7, 123456789.25, 1e-5, float("nan"), float("inf"), None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(decimal_text(F.col("v")).alias("t")).collect()]
    assert got[:7] == ["300.0", "12.5", "0.0", "-4.0", "10000000.0", "123456789.25", "0.00001"]
    assert got[7:9] == ["NaN", "Infinity"] and got[9] is None
