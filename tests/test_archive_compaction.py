"""Readers get the same job events before, during and after a compaction."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tenantpulse.plans import archive_compaction as AC
from tests.oracle import normalise


def add_files(spark, root: str, numbers: range, arrived: str) -> None:
    rng = random.Random(numbers.start)
    rows = [("s", f"{n:05d}", rng.choice(["hot", "hot", "a", "b"]), "u", dt.datetime(2026, 1, 1 + n % 3, 5), n, None,
             dt.datetime(2026, 1, 9)) for n in numbers]
    (spark.createDataFrame(rows, AC.EVENT_SCHEMA).withColumn("day", F.to_date("ts")).withColumn("arrived", F.lit(arrived))
     .repartition("day").write.mode("append").partitionBy("day", "arrived").parquet(root))


def events(spark, root: str) -> list[tuple]:
    return normalise(map(tuple, AC.read_job_archive(spark, root).collect()))


def report(found) -> list[tuple]:
    return sorted((r.day.day, r.files_before, r.files_after, r.events) for r in found.collect())


def test_archive_stays_whole(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "archive")
    add_files(spark, root, range(0, 90), "1")
    add_files(spark, root, range(90, 150), "2")
    whole = events(spark, root)
    assert len(whole) == 150

    rename = AC.rename
    monkeypatch.setattr(AC, "rename", lambda *_: (_ for _ in ()).throw(RuntimeError("made up: the job ends here")))
    with pytest.raises(RuntimeError):
        AC.compact_job_archive(spark, root, 20)
    assert events(spark, root) == whole

    def late(*args):
        add_files(spark, root, range(150, 153), "3")
        rename(*args)

    monkeypatch.setattr(AC, "rename", late)
    assert report(AC.compact_job_archive(spark, root, 20)) == [(1, 2, 4, 51), (2, 2, 4, 51), (3, 2, 4, 51)]
    monkeypatch.setattr(AC, "rename", rename)
    grown = events(spark, root)
    assert len(grown) == 153 and set(whole) < set(grown)
    assert report(AC.compact_job_archive(spark, root, 20)) == [(1, 4, 3, 51), (2, 4, 3, 51), (3, 4, 3, 51)]
    files = AC.visible_files(spark, root)
    assert report(AC.compact_job_archive(spark, root, 20)) == [(1, 3, 3, 51), (2, 3, 3, 51), (3, 3, 3, 51)]
    assert AC.visible_files(spark, root) == files and events(spark, root) == grown
    assert not files & AC.replaced_files(spark, root)
    sizes = AC.read_job_archive(spark, root).groupBy(F.input_file_name()).agg(F.count("*"), F.count_distinct("company_id"))
    assert max(r[1] for r in sizes.collect()) <= 20
