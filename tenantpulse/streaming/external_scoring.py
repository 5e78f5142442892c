"""Scoring enriched job events with an external scorer.

Each call sends the scorer's 14-value CSV payload and gets back a prediction.
Calls run inside ``mapInPandas`` on the executors. The bound on calls in
flight holds for the whole job: rows are spread over ``T`` tasks, each with a
pool of ``max_in_flight // T`` threads, so at most ``max_in_flight`` calls
run at once across the cluster, each with a timeout. A success sets the churn flag from the reply; a failure or
timeout keeps the stored flag and is marked 'failed'. Unknown tenants are
never sent.
"""

from __future__ import annotations

import itertools
import json
import os
import threading
import time
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantpulse.functions.encoding import scorer_payload
from tenantpulse.session import new_run_dir, ship_package
from tenantpulse.sources import job_messages as JM
from tenantpulse.sources import tables
from tenantpulse.streaming import common as C
from tenantpulse.streaming.job_stream import enrich
from tenantpulse.streaming.ledger import run_new_records

# A scorer takes one CSV payload and returns the predicted label (0 or 1);
# it raises on failure.
Scorer = Callable[[str], int]

OUTPUT_SCHEMA = ("shard_id string, sequence_number string, company_id string, job30 bigint, "
                 "job90 bigint, risk_of_churn boolean, score_status string")


def http_scorer(url: str, timeout_s: float = 30.0) -> Scorer:
    """A scorer that POSTs ``{"body": payload}`` to an HTTP endpoint and
    reads ``{"predictions": [{"predicted_label": ..}]}`` back."""
    def call(payload: str) -> int:
        data = json.dumps({"body": payload}).encode("utf-8")
        req = urllib.request.Request(url, data=data, method="POST",
                                     headers={"content-type": "application/json"})
        with urllib.request.urlopen(req, timeout=timeout_s) as resp:
            reply = json.loads(resp.read().decode("utf-8"))
        return int(reply["predictions"][0]["predicted_label"])
    return call


def bounded_calls(payloads: list[str | None], scorer: Scorer, at_once: int,
                  timeout_s: float) -> list[int | None]:
    """The scorer's labels, null where there is no payload or the call failed.

    At most ``at_once`` calls wait for an answer. A call's time runs from its
    own start, so one that hangs fails alone and frees its place. Each caller
    makes one call after the other; a new one takes the place of one that hangs.
    """
    verdicts: list[int | None] = [None] * len(payloads)
    waiting = (i for i, payload in enumerate(payloads) if isinstance(payload, str))
    begun: dict[int, float] = {}
    names = itertools.count()
    lock, finished = threading.Lock(), threading.Event()

    def call(name: int) -> None:
        number, verdict = None, None
        while True:
            with lock:
                if name not in begun:
                    return
                if number is not None:
                    verdicts[number] = verdict
                number = next(waiting, None)
                if number is None:
                    del begun[name]
                    if not begun:
                        finished.set()
                    return
                begun[name] = time.monotonic()
            try:
                verdict = int(scorer(payloads[number]))
            except Exception:
                verdict = None

    def add_callers(count: int) -> None:
        for name in itertools.islice(names, count):
            begun[name] = time.monotonic()
            threading.Thread(target=call, args=(name,), daemon=True).start()

    with lock:
        add_callers(min(at_once, len(payloads)))
        rest = timeout_s
    while begun and not finished.wait(max(rest, 0.001)):
        with lock:
            late = [name for name, start in begun.items() if start <= time.monotonic() - timeout_s]
            for name in late:
                del begun[name]
            add_callers(len(late))
            rest = min(begun.values(), default=0) + timeout_s - time.monotonic()
    return list(verdicts)


def call_scorer(rows: DataFrame, scorer: Scorer, max_in_flight: int = 20,
                timeout_s: float = 30.0, tasks: int | None = None) -> DataFrame:
    """Add ``verdict`` (0/1, null when the call failed) for rows with a
    payload, with at most ``max_in_flight`` calls running at once in total."""
    spark = rows.sparkSession
    tasks = max(1, min(max_in_flight, tasks or spark.sparkContext.defaultParallelism))
    threads = max(1, max_in_flight // tasks)

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            verdicts = bounded_calls(list(pdf["payload"]), scorer, threads, timeout_s)
            yield pdf.assign(verdict=pd.array(verdicts, dtype="Int32"))

    ship_package(spark)
    schema = T.StructType([*rows.schema.fields, T.StructField("verdict", T.IntegerType())])
    return rows.repartition(tasks).mapInPandas(per_partition, schema)


def score_external(enriched: DataFrame, scorer: Scorer, max_in_flight: int = 20,
                   timeout_s: float = 30.0, drop_failed: bool = False) -> DataFrame:
    payload = scorer_payload(F.col("revenue"), F.col("employees"), F.col("job30"),
                             F.col("job90"), F.col("monthly_fee"), F.col("total_fee"),
                             F.col("industry"))
    with_payload = enriched.select("shard_id", "sequence_number", "company_id", "job30", "job90", "stored_flag",
                                   "known", F.when(F.col("known"), payload).alias("payload"))
    called = call_scorer(with_payload, scorer, max_in_flight, timeout_s)
    status = (F.when(~F.col("known"), "unknown_tenant")
              .when(F.col("verdict").isNotNull(), "scored").otherwise("failed"))
    flag = (F.when(~F.col("known"), F.lit(None).cast("boolean"))
            .when(F.col("verdict").isNotNull(), F.col("verdict") == 1)
            .otherwise(F.col("stored_flag")))
    out = called.select("shard_id", "sequence_number", "company_id", "job30", "job90",
                        flag.alias("risk_of_churn"), status.alias("score_status"))
    if drop_failed:
        out = out.where(F.col("score_status") != "failed")
    return out


def stream_score_external(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          source: DataFrame | None = None, scorer: Scorer | None = None,
                          endpoint: str | None = None, max_in_flight: int = 20,
                          timeout_s: float = 30.0, drop_failed: bool = False) -> DataFrame:
    """Score enriched job events through an external scorer, in any order.

    ``scorer`` or an HTTP ``endpoint`` does the scoring; one of them is needed.
    """
    if not (scorer or endpoint):
        raise ValueError("name a scorer or the endpoint of one")
    out = output_dir or new_run_dir(spark, "stream_score_external")
    chosen = scorer or http_scorer(endpoint, timeout_s)

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = JM.events_of(JM.classify(batch))
        enriched = enrich(events, tables.tenants(spark, data_dir))
        C.write_batch(score_external(enriched, chosen, max_in_flight, timeout_s, drop_failed),
                      os.path.join(out, "rows"), batch_id)

    raw = source if source is not None else C.table_stream(spark, data_dir, "job_messages")
    run_new_records(raw, handle, out)
    return C.read_batches(spark, os.path.join(out, "rows"), OUTPUT_SCHEMA)


