"""Streaming jobs against their batch equivalents, over several micro-batches."""

import datetime
import json
import os
import threading

import pyarrow.parquet as pq
import pytest

from tenantpulse.plans import activity_metrics
from tenantpulse.streaming import clickstream, common, external_scoring, \
    profile_stream
from tenantpulse.streaming.ledger import RecordLedger
from tests.oracle import assert_same, normalise
from tests.tables import write_tables


def stage(data_dir, name, folder, parts=3):
    """Split a table into ``parts`` files, in row order, to stream one by one."""
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    return folder


def staged_stream(spark, data_dir, name, tmp_path):
    folder = stage(data_dir, name, str(tmp_path / f"src-{name}"))
    schema = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).schema
    return common.folder_stream(spark, folder, schema, max_files_per_trigger=1)


def rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_call_scorer_marks_failures_and_timeouts(spark):
    import time

    def scorer(payload):
        if payload == "slow":
            time.sleep(2)
        if payload == "bad":
            raise ValueError("made up failure for the test")
        return 1

    df = spark.createDataFrame([("a",), ("bad",), ("slow",), (None,)], "payload string")
    out = {r.payload: r.verdict for r in
           external_scoring.call_scorer(df, scorer, max_in_flight=2, timeout_s=0.5).collect()}
    assert out == {"a": 1, "bad": None, "slow": None, None: None}


AS_OF_SQL = """WITH jobs AS (
  SELECT * FROM ({events})),
prof AS (
  SELECT * FROM company_messages
  QUALIFY row_number() OVER (PARTITION BY shard_id, sequence_number) = 1),
valid AS (
  SELECT payload ->> '$.companyID' AS company_id, arrival_ts AS pt, sequence_number AS seq,
         payload ->> '$.industry' AS industry, CAST(payload ->> '$.revenu' AS BIGINT) AS revenue,
         CAST(payload ->> '$.job30' AS BIGINT) AS job30
  FROM prof WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.companyID') = 'VARCHAR'
    AND coalesce(json_type(payload, '$.revenu'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(payload, '$.employees'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(payload, '$.job30'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(payload, '$.job90'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(payload, '$.monthlyFee'), 'NULL') IN ('BIGINT','UBIGINT','DOUBLE','NULL')
    AND coalesce(json_type(payload, '$.totalFee'), 'NULL') IN ('BIGINT','UBIGINT','DOUBLE','NULL'))
SELECT j.shard_id, j.sequence_number, j.company_id, v.revenue, v.job30 + j.nb_jobs AS job30
FROM jobs j JOIN valid v ON v.company_id = j.company_id AND v.pt <= j.ts
QUALIFY row_number() OVER (PARTITION BY j.shard_id, j.sequence_number
                           ORDER BY v.pt DESC, v.seq DESC) = 1
"""


def test_login_funnel_stream_matches_batch(spark, sf001, tmp_path):
    src = staged_stream(spark, sf001, "activity_events", tmp_path)
    got = clickstream.stream_login_funnel(spark, sf001, str(tmp_path / "run"), source=src)
    assert_same(got, sf001, activity_metrics.LOGIN_LAKE_JOB_FUNNEL_SQL)


def _two_phase(spark, data_dir, name, tmp_path):
    """A source folder holding two of three parts; returns (stream, add_rest)."""
    parts = stage(data_dir, name, str(tmp_path / f"parts-{name}"))
    live = tmp_path / f"live-{name}"
    live.mkdir()
    import shutil
    for i in (0, 1):
        shutil.copy(os.path.join(parts, f"part-{i}.parquet"), live / f"part-{i}.parquet")
    schema = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).schema

    def add_rest():
        shutil.copy(os.path.join(parts, "part-2.parquet"), live / "part-2.parquet")

    return (lambda: common.folder_stream(spark, str(live), schema, max_files_per_trigger=1)), add_rest


def test_login_funnel_resume_matches_batch(spark, sf001, tmp_path):
    source, add_rest = _two_phase(spark, sf001, "activity_events", tmp_path)
    out = str(tmp_path / "run")
    clickstream.stream_login_funnel(spark, sf001, out, source=source())
    add_rest()
    got = clickstream.stream_login_funnel(spark, sf001, out, source=source())
    assert_same(got, sf001, activity_metrics.LOGIN_LAKE_JOB_FUNNEL_SQL)


def test_calls_in_flight_stay_within_the_bound(spark, tmp_path):
    import time

    log = str(tmp_path / "calls")
    os.makedirs(log)

    def scorer(payload):
        # Each call leaves a start and an end mark; runs in executor processes.
        start = time.time()
        time.sleep(0.05)
        with open(os.path.join(log, f"{payload}.txt"), "w") as fh:
            fh.write(f"{start} {time.time()}")
        return 1

    df = spark.createDataFrame([(str(i),) for i in range(120)], "payload string")
    out = external_scoring.call_scorer(df, scorer, max_in_flight=6, tasks=3).collect()
    assert len(out) == 120 and all(r.verdict == 1 for r in out)
    spans = [tuple(map(float, open(os.path.join(log, f)).read().split())) for f in os.listdir(log)]
    events = sorted([(s, 1) for s, _ in spans] + [(e, -1) for _, e in spans])
    live = peak = 0
    for _, step in events:
        live += step
        peak = max(peak, live)
    assert peak <= 6


def test_hung_call_fails_alone():
    import threading

    def scorer(payload):
        # "hang" never answers in time; made up for the test.
        if payload == "hang":
            threading.Event().wait(5)
        return 1

    payloads = ["hang", "a", None, "b", "c"]
    assert external_scoring.bounded_calls(payloads, scorer, 1, 0.3) == [None, 1, None, 1, 1]


def test_external_scoring_needs_a_scorer(spark, sf001, tmp_path):
    with pytest.raises(ValueError):
        external_scoring.stream_score_external(spark, sf001, str(tmp_path))


@pytest.mark.parametrize("name", ["job_messages", "company_messages", "activity_events"])
def test_stream_reads_a_table_stored_as_a_folder(spark, sf001, tmp_path, name):
    stage(sf001, name, str(tmp_path / f"{name}.parquet"))
    for folder, label in ((sf001, "file"), (str(tmp_path), "folder")):
        common.run_available(common.table_stream(spark, folder, name).writeStream.format("parquet")
                             .option("path", str(tmp_path / f"out-{label}")),
                             str(tmp_path / f"check-{label}"))
    one, many = (spark.read.parquet(str(tmp_path / f"out-{label}")).count()
                 for label in ("file", "folder"))
    assert one == many == spark.read.parquet(f"{sf001}/{name}.parquet").count()


def _made_up_jobs(spark, folder, companies):
    # Messages made up for the test: a job on each of two days for every company.
    return write_tables(spark, folder, job_messages=[
        (f"{n}-{day}", "s", "k", datetime.datetime(2026, 3, day, 12),
         json.dumps({"companyID": company, "userID": "u", "nbJobs": n}))
        for n, company in enumerate(companies) for day in (1, 2)])


def test_callers_make_one_call_after_the_other():
    callers = set()

    def scorer(payload: str) -> int:
        callers.add(threading.current_thread().name)
        return int(payload) % 2

    payloads = [None if n % 7 == 0 else str(n) for n in range(100)]
    want = [None if payload is None else int(payload) % 2 for payload in payloads]
    assert external_scoring.bounded_calls(payloads, scorer, 2, 5) == want
    assert 1 <= len(callers) <= 2
    assert external_scoring.bounded_calls([], scorer, 2, 5) == []


def _score_outside(spark, folder, out, source):
    return external_scoring.stream_score_external(spark, folder, out, source=source, scorer=lambda payload: 1)


def _score_profiles(spark, folder, out, source):
    return profile_stream.stream_score_company_profiles(spark, folder, out, source=source)


@pytest.mark.parametrize("name, job", [
                                       ("job_messages", _score_outside), ("company_messages", _score_profiles)])
def test_records_delivered_again_by_a_later_run_count_once(spark, sf0001, tmp_path, name, job):
    live = stage(sf0001, name, str(tmp_path / "live"), parts=2)
    schema = spark.read.parquet(live).schema
    out = str(tmp_path / "out")
    first = rows(job(spark, sf0001, out, common.folder_stream(spark, live, schema)))
    table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
    pq.write_table(table, os.path.join(live, "again.parquet"))
    again = rows(job(spark, sf0001, out, common.folder_stream(spark, live, schema)))
    assert again == first
    assert len({row[:2] for row in first}) == len(first) > 0


def test_a_repeated_micro_batch_gets_its_records_again(spark, tmp_path):
    ledger = RecordLedger(spark, str(tmp_path / "ledger"), common.RECORD_KEY)
    batch = spark.createDataFrame(
        [("s", "1", datetime.datetime(2020, 1, 1)), ("s", "1", datetime.datetime(2020, 1, 1)),
         ("s", "2", datetime.datetime(2026, 1, 1)), ("s", "3", None)],
        "shard_id string, sequence_number string, arrival_ts timestamp")
    for _ in range(2):
        new = ledger.new_records(batch, 0)
        assert sorted(r.sequence_number for r in new.collect()) == ["1", "2", "3"]
        ledger.add(new, 0)
    assert ledger.new_records(batch, 1).count() == 0
