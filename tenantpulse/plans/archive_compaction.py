"""Packing the job archive's many small files into few large ones.

Daily runs leave small files under ``day=<event day>`` folders, and late events keep adding
to old days. A compaction writes packed files out of sight and then publishes one list that
names them and the files they replace. Readers go by the published lists, so they see a day's
old files or its new ones. Files that arrive meanwhile are on no list and stay in view; what a
crashed run wrote is on none either and stays out of it.
"""

from __future__ import annotations

import json
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantpulse.functions.dates import utc_date
from tenantpulse.sources.manifest import write_text_file
from tenantpulse.sources.snapshots import rename
from tenantpulse.streaming.common import exists

EVENT_SCHEMA = ("shard_id string, sequence_number string, company_id string, user_id string, "
                "ts timestamp, nb_jobs bigint, data_size bigint, arrival_ts timestamp")
MAX_EVENTS = 1_000_000
SLOTS = 64
_DAY = re.compile(r"/day=(\d{4}-\d{2}-\d{2})/")


def _files(spark: SparkSession, folder: str) -> list[str]:
    if not exists(spark, folder):
        return []
    return spark.read.schema(EVENT_SCHEMA).option("recursiveFileLookup", True).parquet(folder).inputFiles()


def _lists(spark: SparkSession, root: str) -> list[dict]:
    """All published lists: the files that each added and those it replaced."""
    folder = os.path.join(root, "_lists")
    if not exists(spark, folder):
        return []
    return [json.loads(row[0]) for row in spark.read.text(folder, wholetext=True).collect()]


def visible_files(spark: SparkSession, root: str) -> set[str]:
    """The files that now make up the archive. Lists are read after the folders: a file
    replaced in between is taken from the list that names its successor."""
    loose = set(_files(spark, root))
    lists = _lists(spark, root)
    packed = {path for one in lists for path in one["added"]}
    return (loose | packed) - {path for one in lists for path in one["replaced"]}


def replaced_files(spark: SparkSession, root: str) -> set[str]:
    """Files that no new reader opens. They may be deleted once the longest job that began
    before their replacement has ended; this library leaves that to the archive's owner."""
    return {path for one in _lists(spark, root) for path in one["replaced"]}


def read_files(spark: SparkSession, paths: set[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], EVENT_SCHEMA)
    return spark.read.schema(EVENT_SCHEMA).parquet(*sorted(paths))


def read_job_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every archived job event, once."""
    return read_files(spark, visible_files(spark, root))


def _packs(events: DataFrame, max_events: int) -> DataFrame:
    """Deal each day's events to files of ``max_events``, company by company. Places are
    counted within slots of a company, so that a busy one is not numbered by one task."""
    slot = F.pmod(F.xxhash64("shard_id", "sequence_number"), F.lit(SLOTS)).cast("int")
    events = events.withColumn("day", utc_date(F.col("ts"))).withColumn("slot", slot)
    groups = ["day", "company_id", "slot"]
    before = Window.partitionBy("day").orderBy("company_id", "slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = events.groupBy(*groups).count().select(*groups, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(*groups).orderBy("sequence_number", "shard_id")) - 1
    return (events.withColumn("own", place).join(starts, groups)
            .withColumn("pack", F.floor((F.col("start") + F.col("own")) / max_events)).drop("start", "own", "slot"))


def compact_job_archive(spark: SparkSession, root: str, max_events: int = MAX_EVENTS) -> DataFrame:
    """Leave each event day in as few files as hold ``max_events`` each, and report per day
    the files before and after, the events and their jobs, read back from the archive.
    Days that are in just so many files already are left alone."""
    before = visible_files(spark, root)
    days = {path: _DAY.search(path)[1] for path in before}
    counts = {str(row[0]): row[1] for row in read_files(spark, before)
              .groupBy(utc_date(F.col("ts"))).count().collect()}
    number: dict[str, int] = {}
    for day in days.values():
        number[day] = number.get(day, 0) + 1
    scattered = {day for day, files in number.items() if files != -(-counts.get(day, 0) // max_events)}
    replaced = {path for path, day in days.items() if day in scattered}
    if replaced:
        name = uuid.uuid4().hex
        folder = os.path.join(root, "_packed", name)
        (_packs(read_files(spark, replaced), max_events).repartition("day", "pack")
         .sortWithinPartitions("day", "pack", "company_id", "ts").write.partitionBy("day", "pack").parquet(folder))
        draft = os.path.join(root, f"_draft-{name}.json")
        write_text_file(spark, draft, json.dumps({"added": _files(spark, folder), "replaced": sorted(replaced)}))
        rename(spark, draft, os.path.join(root, "_lists", f"{name}.json"))
    after = visible_files(spark, root)
    files = [(day, number.get(day, 0), sum(f"/day={day}/" in path for path in after)) for day in set(number)]
    events = read_files(spark, after).groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("nb_jobs").alias("jobs"))
    return events.join(spark.createDataFrame(files, "name string, files_before bigint, files_after bigint"),
                       F.col("day").cast("string") == F.col("name")).select(
        "day", "files_before", "files_after", "events", "jobs")
