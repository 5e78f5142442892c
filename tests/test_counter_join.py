import os

from pyspark.sql import functions as F

from tenantpulse.plans.counter_join import COUNTER_JOIN_SQL, batch_job_counter_join
from tenantpulse.plans.delivered_files import join_delivered_files
from tests.oracle import assert_same


def test_counter_join_matches_sql(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    result = batch_job_counter_join(spark, sf001, output_dir=out)
    n = assert_same(result, sf001, COUNTER_JOIN_SQL)
    assert n > 0
    lines = spark.read.text(os.path.join(out, "lines"))
    assert lines.count() == n
    rejected = spark.read.parquet(os.path.join(out, "rejected"))
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_delivered_files_join_and_set_bad_lines_aside(spark, tmp_path):
    companies, jobs = tmp_path / "companies", tmp_path / "jobs"
    companies.mkdir()
    jobs.mkdir()
    (companies / "1.csv").write_text("comp_4,retail,29080,14540,4,13,461,1172\n"
                                     "comp_5,finance,83590,20898,5,75,472,3735\n"
                                     "comp_9,,1,,3,4,5,6\ncomp_9,a,1,2,3,4,5\n")
    (companies / "2.csv").write_text("comp_6,retail,86080,28693,9,85,824.0,4475\n"
                                     "comp_7,,1,2,3,4,5,6\n,x,1,2,3,4,5,6\ncomp_8,a,1,2,3,4,5,6,7\n")
    (jobs / "1.csv").write_text("comp_4,user_1,1\ncomp_5,user_1,2\ncomp_6,user_2,1\ncomp_4,user_2,1\n")
    (jobs / "2.csv").write_text("comp_4,user_1,1,2022-10-30\ncomp_6,user_2,2\ncomp_7,,5\n"
                                "comp_x,user_2,2\ncomp_4,user_1,\n,user_1,1\n\n")
    out = str(tmp_path / "out")
    rows = join_delivered_files(spark, str(companies), str(jobs), out)
    assert rows.count() == 7
    assert sorted(r.value for r in spark.read.text(os.path.join(out, "lines")).collect()) == [
        "comp_4 retail 29080 14540 5 14 461 1172", "comp_4 retail 29080 14540 5 14 461 1172",
        "comp_4 retail 29080 14540 5 14 461 1172", "comp_5 finance 83590 20898 7 77 472 3735",
        "comp_6 retail 86080 28693 10 86 824 4475", "comp_6 retail 86080 28693 11 87 824 4475",
        "comp_7  1 2 8 9 5 6"]
    rejects = {name: {(r.line, r.reason) for r in spark.read.parquet(os.path.join(out, name))
                      .where("NOT accepted").collect()} for name in ("companies", "jobs")}
    assert rejects["companies"] == {("comp_9,,1,,3,4,5,6", "bad_employees"), ("comp_9,a,1,2,3,4,5", "missing_fields"),
                                    (",x,1,2,3,4,5,6", "missing_company"), ("comp_8,a,1,2,3,4,5,6,7", "extra_fields")}
    assert rejects["jobs"] == {("comp_4,user_1,", "bad_job_submitted"), (",user_1,1", "missing_company"),
                               ("", "missing_company")}
