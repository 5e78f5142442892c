"""Deterministic hash buckets for train/holdout splits.

Membership depends only on the seed and the id, never on row order or
partitioning, so every engine and every rerun puts a company on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_FROM_BUCKET = 80


def split_bucket(company: Column, seed: int) -> Column:
    """First 8 hex digits of md5('<seed>:<id>') read as an integer, mod 100."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), company))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def is_holdout(company: Column, seed: int) -> Column:
    return split_bucket(company, seed) >= HOLDOUT_FROM_BUCKET
