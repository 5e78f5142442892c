"""Versioned snapshots of a table as Parquet folders.

Plain Parquet has no in-place merge, so every change to the tenant table
writes a complete new version beside the old ones: ``<root>/v=<n>``. Readers
take the highest version; older versions stay for audit and rollback. A new
version is written under a temporary name and renamed into place, so readers
never see a half-written version.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def versions(spark: SparkSession, root: str) -> list[int]:
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            found.append(int(m.group(1)))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return os.path.join(root, f"v={version:06d}")


def _applied_path(version: str) -> str:
    """Where a version keeps the keys of the changes that led to it; readers of
    the table skip folders that begin with an underscore."""
    return os.path.join(version, "_changes", "applied")


def applied(spark: SparkSession, root: str) -> DataFrame | None:
    """The keys of all changes that the versions under ``root`` hold."""
    paths = [_applied_path(version_path(root, version)) for version in versions(spark, root)]
    kept = [path for path in paths if _exists(spark, path)]
    return spark.read.parquet(*kept) if kept else None


def commit(spark: SparkSession, df: DataFrame, root: str, changes: DataFrame | None = None) -> int:
    """Write ``df`` as the next version and return its number. The keys in
    ``changes`` are published with it, so neither is ever there without the other."""
    existing = versions(spark, root)
    version = (existing[-1] + 1) if existing else 1
    staging = os.path.join(root, f"_staging-{uuid.uuid4().hex}")
    df.write.mode("error").parquet(staging)
    if changes is not None:
        changes.write.mode("error").parquet(_applied_path(staging))
    fs, hstaging = _fs(spark, staging)
    _, hfinal = _fs(spark, version_path(root, version))
    if not fs.rename(hstaging, hfinal):
        raise RuntimeError(f"could not publish version {version} of {root}")
    return version


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    existing = versions(spark, root)
    if not existing:
        raise FileNotFoundError(f"no snapshot under {root}")
    return spark.read.parquet(version_path(root, existing[-1]))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder into place at once; fails if the target is there."""
    fs, hsource = _fs(spark, source)
    _, htarget = _fs(spark, target)
    fs.mkdirs(htarget.getParent())
    if fs.exists(htarget) or not fs.rename(hsource, htarget):
        raise RuntimeError(f"could not publish {target}")
