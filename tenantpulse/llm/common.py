"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 23


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``limit`` bytes, so
    that working memory does not depend on the batch size. One longer text is
    a run of its own."""
    for batch in batches:
        low, held = 0, 0
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        for row, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(low, row - low)
                low, held = row, 0
            held += size
        if len(sizes) > low:
            yield batch.slice(low)


def id_remainder(column: str, parts: int) -> Column:
    """``crc32`` of a key's decimal text, modulo ``parts``: a fixed split of rows
    that does not depend on their order or number."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def small_side(rows: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """Mark one side of a join for broadcast if it has at most ``limit`` rows of
    a few numbers each (about 16 MB); larger ones are joined by a shuffle."""
    return F.broadcast(rows) if rows.count() <= limit else rows


def keep_ids(rows: DataFrame, ids: DataFrame, column: str | list[str]) -> DataFrame:
    """The rows whose ``column`` is among the distinct ``ids`` (same column); up
    to a million ids are sent to where the rows are read."""
    return rows.join(small_side(ids), column, "left_semi")


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = "_" + name
    return name
