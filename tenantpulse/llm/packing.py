"""Packing documents into training sequences of a fixed number of tokens.

Only the lengths matter for where a document goes, and there are at most
``capacity`` different lengths. So the packing is solved on the table of how
many pieces have each length, which does not grow with the corpus, by bin
completion: take the largest piece left, look for the filling that wastes least
around it, and use this pattern as often as its pieces last. The pieces are then
numbered within their length and looked up in the patterns, in parallel.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantpulse.llm.common import slices
from tenantpulse.llm.tokenizing import word_tokenizer
from tenantpulse.plans.common import materialize
from tenantpulse.session import new_run_dir, ship_package
from tenantpulse.sources.tables import read_table

CAPACITY = 4096
END_TOKEN = 1
NODES = 20_000
BUCKETS = 256


def best_filling(sizes: list[int], counts: dict[int, int], room: int) -> list[int]:
    """The pieces that leave least of ``room`` free, by branch and bound.

    ``sizes`` are the lengths left, descending. Branches take the largest piece
    first, so the first leaf is the best-fit filling, which is the incumbent. A
    filling with room for another piece is dominated and never closed, a branch
    ends where all that is left could not beat the incumbent, and the search
    ends at a filling without waste or after ``NODES`` nodes.
    """
    best: list[int] = []
    least, nodes = room, 0
    stack = [(0, room, 0, ())]
    total = sum(size * counts[size] for size in sizes if size <= room)
    while stack and least and nodes < NODES:
        at, free, used, chosen = stack.pop()
        nodes += 1
        if free < least:
            least, best = free, list(chosen)
        if free and free <= room - used and counts.get(free, 0) > chosen.count(free):
            return [*chosen, free]
        while at < len(sizes) and (sizes[at] > free or chosen.count(sizes[at]) >= counts[sizes[at]]):
            at += 1
        if at == len(sizes) or free - min(free, total - used) >= least:
            continue
        stack.append((at + 1, free, used, chosen))
        stack.append((at, free - sizes[at], used + sizes[at], (*chosen, sizes[at])))
    return best


def complete_bins(lengths: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences have each."""
    counts = {size: count for size, count in lengths.items() if count}
    sizes = sorted(counts, reverse=True)
    patterns = []
    while sizes:
        counts[sizes[0]] -= 1
        pattern = [sizes[0], *best_filling(sizes, counts, capacity - sizes[0])]
        counts[sizes[0]] += 1
        times = min(counts[size] // pattern.count(size) for size in set(pattern))
        for size in pattern:
            counts[size] -= times
        sizes = [size for size in sizes if counts[size]]
        patterns.append((pattern, times))
    return patterns


def best_fit_decreasing(lengths: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """The same without search: always add the largest piece that still fits."""
    counts = {size: count for size, count in lengths.items() if count}
    patterns = []
    while counts:
        pattern, free = [], capacity
        for size in sorted(counts, reverse=True):
            fits = min(counts[size], free // size)
            pattern += [size] * fits
            free -= size * fits
        times = min(counts[size] // pattern.count(size) for size in set(pattern))
        for size in pattern:
            counts[size] -= times
        counts = {size: count for size, count in counts.items() if count}
        patterns.append((pattern, times))
    return patterns


def pack_lengths(lengths: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """The better of bin completion and best-fit decreasing."""
    return min(complete_bins(lengths, capacity), best_fit_decreasing(lengths, capacity),
               key=lambda patterns: sum(times for _, times in patterns))


def _pieces(tokenizer_path: str, capacity: int):
    """Token ids of every document, cut into pieces of at most ``capacity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in slices(batches, "text", 1 << 21):
            ids, bounds = tokenizer.encode(batch.column("text"))
            rows = {name: [] for name in ("doc_id", "piece", "start", "length", "ids")}
            for row, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                own = np.append(ids[bounds[row]:bounds[row + 1]], np.uint32(END_TOKEN)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    for name, value in zip(rows, (doc_id, piece, start, len(part), part.tobytes())):
                        rows[name].append(value)
            yield pa.record_batch([pa.array(rows["doc_id"], pa.int64()), pa.array(rows["piece"], pa.int32()),
                                   pa.array(rows["start"], pa.int64()), pa.array(rows["length"], pa.int64()),
                                   pa.array(rows["ids"], pa.binary())], names=list(rows))

    return run


def token_pieces(spark: SparkSession, docs: DataFrame, tokenizer_path: str,
                 capacity: int = CAPACITY) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit) of every document. A document is its text's token ids and
    an end token; a null text is empty. Only longer documents are cut."""
    ship_package(spark)
    return docs.select("doc_id", "text").mapInArrow(
        _pieces(tokenizer_path, capacity),
        "doc_id long, piece int, start long, length long, ids binary")


def _place(patterns: list[tuple[list[int], int]]):
    """Look up a piece's sequence and offset by its length and its number."""
    used: dict[int, int] = {}
    slots, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for size in pattern:
            slots.append((size << 40 | used.get(size, 0), sequence, offset))
            used[size] = used.get(size, 0) + times
            offset += size
        sequence += times
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 3)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = (batch.column("length").to_numpy() << 40) + batch.column("number").to_numpy()
            slot = table[np.searchsorted(table[:, 0], keys, side="right") - 1]
            fields = {name: batch.column(name) for name in batch.schema.names if name != "number"}
            yield pa.record_batch(fields | {"sequence_id": pa.array(slot[:, 1] + keys - slot[:, 0]),
                                            "offset": pa.array(slot[:, 2])})

    return run


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece a ``sequence_id`` and an ``offset`` there.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    all columns are kept. Sequences are filled from 0 without gaps. Rows that
    repeat a ``doc_id`` or lack one are packed like others; an empty table
    gives an empty one.
    """
    folder = new_run_dir(spark, "packing")
    pieces = materialize(spark, pieces.withColumn("bucket", F.pmod(
        F.xxhash64("doc_id", "piece"), F.lit(BUCKETS))), os.path.join(folder, "pieces"))
    held = materialize(spark, pieces.groupBy("length", "bucket").count(),
                       os.path.join(folder, "lengths"))
    lengths = {row[0]: row[1] for row in held.groupBy("length").agg(F.sum("count")).collect()}
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    before = held.select("length", "bucket",
                         F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    numbered = (pieces.withColumn("own", F.row_number().over(own) - 1)
                .join(before, ["length", "bucket"])
                .withColumn("number", F.col("before") + F.col("own"))
                .drop("before", "own", "bucket"))
    kept = [field for field in numbered.schema if field.name != "number"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return numbered.mapInArrow(_place(pack_lengths(lengths, capacity)),
                               schema + ", sequence_id long, offset long")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None,
                   capacity: int = CAPACITY) -> DataFrame:
    """The token ids of each piece of each document and where they go: a
    sequence is the ``ids`` of its pieces in the order of ``offset``."""
    pieces = token_pieces(spark, docs, tokenizer_path or default_tokenizer(), capacity)
    return pack_pieces(spark, pieces, capacity).select(
        "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where all documents go in sequences of 4096 tokens, with a checksum of
    each piece's ids."""
    return pack_documents(spark, read_table(spark, data_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
