"""Streaming jobs over the company-profile stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantpulse.operators import models as M
from tenantpulse.session import new_run_dir
from tenantpulse.sources import company_messages as CM
from tenantpulse.sources import job_messages as JM
from tenantpulse.sources import tables
from tenantpulse.streaming import common as C
from tenantpulse.streaming.job_stream import train_model
from tenantpulse.streaming.ledger import run_new_records

SCORED_SCHEMA = ("shard_id string, sequence_number string, company_id string, "
                 "arrival_ts timestamp, risk_of_churn boolean, score_status string")


def _profile_records(spark: SparkSession, data_dir: str, source: DataFrame | None) -> DataFrame:
    return source if source is not None else C.table_stream(spark, data_dir, "company_messages")


def score_profiles(model, profiles: DataFrame) -> DataFrame:
    feats = profiles.withColumnsRenamed({"monthly_fee": "monthly_charge",
                                         "total_fee": "total_charge"})
    complete = M.has_all_features()
    keep = ["shard_id", "sequence_number", "company_id", "arrival_ts"]
    scored = (M.score(model, feats.where(complete), keep)
              .select(*keep, (F.col("predicted_label") == 1).alias("risk_of_churn"),
                      F.lit("scored").alias("score_status")))
    failed = feats.where(~complete).select(*keep, F.lit(None).cast("boolean").alias("risk_of_churn"),
                                           F.lit("failed").alias("score_status"))
    return scored.unionByName(failed)


def stream_score_company_profiles(spark: SparkSession, data_dir: str,
                                  output_dir: str | None = None,
                                  source: DataFrame | None = None) -> DataFrame:
    """Score every arriving company profile with the churn model; profiles
    missing a numeric field are kept as 'failed'; undecodable records go to a
    reject output with their raw payload."""
    out = output_dir or new_run_dir(spark, "stream_score_company_profiles")
    model = train_model(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = CM.classify(batch).persist()
        C.write_batch(score_profiles(model, CM.profiles_of(classified)),
                      os.path.join(out, "rows"), batch_id)
        C.write_batch(CM.rejects_of(classified), os.path.join(out, "rejects"), batch_id)
        classified.unpersist()

    run_new_records(_profile_records(spark, data_dir, source), handle, out)
    return C.read_batches(spark, os.path.join(out, "rows"), SCORED_SCHEMA)


TENANT_STATE_COLUMNS = ["company_id", "industry", "revenue", "employees", "job30", "job90",
                        "monthly_fee", "total_fee", "risk_of_churn", "updated_at",
                        "profile_seq"]
PROFILE_VALUES = ["industry", "revenue", "employees", "job30", "job90", "monthly_fee",
                  "total_fee"]


def merge_profiles(current: DataFrame, profiles: DataFrame) -> DataFrame:
    """Upsert each company's newest profile of a batch into the tenant table.

    A profile replaces the stored values only when it is newer (by arrival
    time, then sequence number) than the profile applied before, so batches
    may arrive out of order. New companies start with risk_of_churn false.
    """
    latest = (profiles.groupBy("company_id")
              .agg(F.max_by(F.struct(*PROFILE_VALUES, "arrival_ts", "sequence_number"),
                            F.struct("arrival_ts", "sequence_number")).alias("p")))
    j = current.withColumn("_known", F.lit(True)).join(latest, "company_id", "full")
    applied = F.struct(F.col("updated_at"), F.col("profile_seq"))
    incoming = F.struct(F.col("p.arrival_ts"), F.col("p.sequence_number"))
    newer = F.col("p").isNotNull() & (
        F.col("_known").isNull() | F.col("profile_seq").isNull() | (incoming > applied))
    cols = [F.col("company_id")]
    cols += [F.when(newer, F.col(f"p.{c}")).otherwise(F.col(c)).alias(c) for c in PROFILE_VALUES]
    is_new = F.col("_known").isNull()
    cols.append(F.when(is_new, F.lit(False)).otherwise(F.col("risk_of_churn"))
                .alias("risk_of_churn"))
    cols.append(F.when(newer, F.col("p.arrival_ts")).otherwise(F.col("updated_at")).alias("updated_at"))
    cols.append(F.when(newer, F.col("p.sequence_number")).otherwise(F.col("profile_seq"))
                .alias("profile_seq"))
    return j.select(*cols)


def stream_upsert_tenant_profiles(spark: SparkSession, data_dir: str,
                                  output_dir: str | None = None,
                                  source: DataFrame | None = None) -> DataFrame:
    """Merge the company-profile stream into the tenant table, one new table
    version per micro-batch; undecodable records are rejected with a reason."""
    out = output_dir or new_run_dir(spark, "stream_upsert_tenant_profiles")
    versions = C.BatchVersions(spark, os.path.join(out, "tenants"))
    initial = tables.tenants(spark, data_dir).select(
        *TENANT_STATE_COLUMNS[:-1], F.lit(None).cast("string").alias("profile_seq"))
    versions.initialise(initial)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = CM.classify(batch)
        merged = merge_profiles(versions.before(batch_id), CM.profiles_of(classified))
        versions.write(merged, batch_id)
        C.write_batch(CM.rejects_of(classified), os.path.join(out, "rejects"), batch_id)

    run_new_records(_profile_records(spark, data_dir, source), handle, out)
    return versions.latest().drop("profile_seq")


JOINED_SCHEMA = ("shard_id string, sequence_number string, company_id string, ts timestamp, "
                 "nb_jobs bigint, industry string, revenue bigint, employees bigint, "
                 "monthly_fee double, total_fee double, job30 bigint, job90 bigint")
HELD_SCHEMA = ("shard_id string, sequence_number string, company_id string, ts timestamp, "
               "nb_jobs bigint")
VERSION_SCHEMA = ("company_id string, arrival_ts timestamp, sequence_number string, "
                  "industry string, revenue bigint, employees bigint, job30 bigint, "
                  "job90 bigint, monthly_fee double, total_fee double")


PROFILE_FIELDS = ["industry", "revenue", "employees", "job30", "job90", "monthly_fee",
                  "total_fee"]


def _carry_forward(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Within each ``keys`` group ordered by (t, kind, seq), replace ``p`` by
    the newest non-null ``p`` at or before the row."""
    w = (Window.partitionBy(*keys).orderBy("t", "kind", "seq")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn("p", F.last("p", ignorenulls=True).over(w))


def as_of_profiles(jobs: DataFrame, versions: DataFrame,
                   bucket_seconds: int = 86_400) -> DataFrame:
    """Each job with the latest profile of its company received at or before
    the job's time (a profile wins ties; ties between profiles go to the
    greater sequence number); ``p`` is null when there is none.

    Jobs and profile versions are sorted together and a running
    ``last(..., ignorenulls)`` carries the newest profile forward to each job,
    so no job is ever paired with more than one profile. To keep one busy
    company from landing in a single task, the sort is split by (company,
    time bucket): each bucket starts from the profile current at its start,
    found by the same carry-forward over only the distinct (company, bucket)
    pairs that have jobs, which is a small table.
    """
    micros = F.lit(bucket_seconds * 1_000_000)

    def bucket(c):
        return F.floor(F.unix_micros(c) / micros).cast("long")

    profile = F.struct(*[F.col(c) for c in PROFILE_FIELDS])
    ptype = profile_type(versions)
    v = versions.select("company_id", F.col("arrival_ts").alias("t"),
                        bucket(F.col("arrival_ts")).alias("b"), F.lit(1).alias("kind"),
                        F.col("sequence_number").alias("seq"), profile.alias("p"))
    j = jobs.select("company_id", F.col("ts").alias("t"), bucket(F.col("ts")).alias("b"),
                    "shard_id", "sequence_number", "nb_jobs")
    keys = j.select("company_id", "b").distinct()
    # Carry-in: the newest profile strictly before each bucket's first instant.
    starts = keys.select("company_id", F.timestamp_micros(F.col("b") * micros).alias("t"),
                         "b", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("seq"),
                         F.lit(None).cast(ptype).alias("p"))
    carried = (_carry_forward(starts.unionByName(v), ["company_id"])
               .where(F.col("kind") == 0).select("company_id", "b", "t", "p"))
    carry_rows = carried.select("company_id", "b", F.col("t"), F.lit(0).alias("kind"),
                                F.lit(None).cast("string").alias("seq"), "p",
                                *[F.lit(None).cast(t).alias(c) for c, t in
                                  (("shard_id", "string"), ("sequence_number", "string"),
                                   ("nb_jobs", "bigint"))])
    in_bucket = (v.join(keys, ["company_id", "b"], "left_semi")
                 .select("company_id", "b", "t", "kind", "seq", "p",
                         *[F.lit(None).cast(t).alias(c) for c, t in
                           (("shard_id", "string"), ("sequence_number", "string"),
                            ("nb_jobs", "bigint"))]))
    job_rows = j.select("company_id", "b", "t", F.lit(2).alias("kind"),
                        F.lit(None).cast("string").alias("seq"),
                        F.lit(None).cast(ptype).alias("p"), "shard_id", "sequence_number",
                        "nb_jobs")
    merged = _carry_forward(carry_rows.unionByName(in_bucket).unionByName(job_rows),
                            ["company_id", "b"])
    return merged.where(F.col("kind") == 2).select(
        "shard_id", "sequence_number", "company_id", F.col("t").alias("ts"), "nb_jobs", "p")


def profile_type(versions: DataFrame) -> str:
    fields = {f.name: f.dataType.simpleString() for f in versions.schema.fields}
    names = ["industry", "revenue", "employees", "job30", "job90", "monthly_fee", "total_fee"]
    return "struct<" + ",".join(f"{n}:{fields[n]}" for n in names) + ">"


def stream_join_profile_jobs(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                             job_source: DataFrame | None = None,
                             profile_source: DataFrame | None = None) -> DataFrame:
    """Join job events to the company-profile stream as of each job's time.

    Both streams are read as one union, tagged by stream. Each micro-batch
    appends its profiles to a table of versions kept across batches, then
    matches its jobs plus the jobs held from earlier batches against the
    versions of their companies. Jobs with no earlier profile are held for
    the next batch; they are never dropped. A profile that arrives after jobs
    it should have applied to (out of order) makes the batch match those jobs
    again; the result keeps, per job, the row of the newest batch.
    """
    out = output_dir or new_run_dir(spark, "stream_join_profile_jobs")
    jobs_raw = job_source if job_source is not None else \
        C.table_stream(spark, data_dir, "job_messages")
    prof_raw = profile_source if profile_source is not None else \
        C.table_stream(spark, data_dir, "company_messages")
    both = (jobs_raw.withColumn("stream", F.lit("jobs"))
            .unionByName(prof_raw.withColumn("stream", F.lit("profiles"))))
    held = C.BatchVersions(spark, os.path.join(out, "held"))
    held.initialise(spark.createDataFrame([], HELD_SCHEMA))
    versions_root = os.path.join(out, "profile_versions")

    def handle(batch: DataFrame, batch_id: int) -> None:
        profiles, _ = CM.decode(batch.where(F.col("stream") == "profiles").drop("stream"),
                                deduplicate=False)
        C.write_batch(profiles.select(*[c.split()[0] for c in VERSION_SCHEMA.split(", ")]),
                      versions_root, batch_id)
        new_jobs = JM.events_of(JM.classify(batch.where(F.col("stream") == "jobs")
                                            .drop("stream"))).select(*HELD_SCHEMA_COLS)
        rows_root = os.path.join(out, "rows")
        redo = _jobs_to_rematch(spark, rows_root, batch_id, profiles)
        pending = held.before(batch_id).unionByName(new_jobs).unionByName(redo)
        companies = pending.select("company_id").distinct()
        versions = (C.read_batches(spark, versions_root, VERSION_SCHEMA)
                    .join(companies, "company_id", "left_semi"))
        matched = as_of_profiles(pending, versions).persist()
        p = F.col("p")
        C.write_batch(matched.where(p.isNotNull()).select(
            "shard_id", "sequence_number", "company_id", "ts", "nb_jobs",
            p.industry.alias("industry"), p.revenue.alias("revenue"),
            p.employees.alias("employees"), p.monthly_fee.alias("monthly_fee"),
            p.total_fee.alias("total_fee"), (p.job30 + F.col("nb_jobs")).alias("job30"),
            (p.job90 + F.col("nb_jobs")).alias("job90")), os.path.join(out, "rows"), batch_id)
        held.write(matched.where(p.isNull()).select(*HELD_SCHEMA_COLS), batch_id)
        matched.unpersist()

    run_new_records(both, handle, out, ["stream", *C.RECORD_KEY])
    return newest_rows(spark, os.path.join(out, "rows"))


def _written_rows(spark: SparkSession, rows_root: str) -> DataFrame | None:
    if not C.exists(spark, rows_root):
        return None
    return spark.read.schema(JOINED_SCHEMA + ", batch int").parquet(rows_root)


def _jobs_to_rematch(spark: SparkSession, rows_root: str, batch_id: int,
                     profiles: DataFrame) -> DataFrame:
    """Jobs matched by earlier batches that a profile of this batch may now
    precede: same company, job time at or after the profile's time."""
    empty = spark.createDataFrame([], HELD_SCHEMA)
    written = _written_rows(spark, rows_root)
    if written is None:
        return empty
    earliest = profiles.groupBy("company_id").agg(F.min("arrival_ts").alias("_from"))
    earlier = written.where(F.col("batch") < batch_id)
    return (earlier.join(earliest, "company_id")
            .where(F.col("ts") >= F.col("_from"))
            .select(*HELD_SCHEMA_COLS).distinct())


def newest_rows(spark: SparkSession, rows_root: str) -> DataFrame:
    """Per job, the row written by the newest batch that matched it."""
    written = _written_rows(spark, rows_root)
    if written is None:
        return spark.createDataFrame([], JOINED_SCHEMA)
    cols = [c.split()[0] for c in JOINED_SCHEMA.split(", ")]
    rest = [c for c in cols if c not in ("shard_id", "sequence_number")]
    newest = F.max_by(F.struct(*rest), F.col("batch"))
    return (written.groupBy("shard_id", "sequence_number").agg(newest.alias("r"))
            .select("shard_id", "sequence_number", *[F.col(f"r.{c}").alias(c) for c in rest]))


HELD_SCHEMA_COLS = [c.split()[0] for c in HELD_SCHEMA.split(", ")]
