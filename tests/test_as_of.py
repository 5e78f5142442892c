import datetime as dt

import pytest

from tenantpulse.streaming.profile_stream import as_of_profiles

T0 = dt.datetime(2026, 3, 1)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("bucket_seconds", [60, 600, 86_400])
def test_as_of_matches_brute_force(spark, bucket_seconds):
    versions = [("a", at(0), "001", "v1"), ("a", at(10), "002", "v2"),
                ("a", at(10), "003", "v3"), ("a", at(55), "004", "v4"),
                ("b", at(30), "005", "w1")]
    jobs = [("s", "j1", "a", at(-5)), ("s", "j2", "a", at(0)), ("s", "j3", "a", at(9)),
            ("s", "j4", "a", at(10)), ("s", "j5", "a", at(40)), ("s", "j6", "a", at(600)),
            ("s", "j7", "b", at(29)), ("s", "j8", "c", at(100))]
    vdf = spark.createDataFrame(
        [(c, t, s, ind, 1, 1, 1, 1, 1.0, 1.0) for c, t, s, ind in versions],
        "company_id string, arrival_ts timestamp, sequence_number string, industry string, "
        "revenue bigint, employees bigint, job30 bigint, job90 bigint, monthly_fee double, "
        "total_fee double")
    jdf = spark.createDataFrame([(sh, sq, c, t, 1) for sh, sq, c, t in jobs],
                                "shard_id string, sequence_number string, company_id string, "
                                "ts timestamp, nb_jobs bigint")
    got = {r.sequence_number: (r.p.industry if r.p else None)
           for r in as_of_profiles(jdf, vdf, bucket_seconds).collect()}

    def brute(company, ts):
        best = None
        for c, t, s, ind in versions:
            if c == company and t <= ts and (best is None or (t, s) > best[:2]):
                best = (t, s, ind)
        return best[2] if best else None

    assert got == {sq: brute(c, t) for _, sq, c, t in jobs}
