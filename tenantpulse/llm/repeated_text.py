"""Removing byte strings that repeat across a corpus.

Every byte that lies in a string of 100 bytes which also begins earlier in the
corpus goes. Suffixes are sorted in buckets, one block at a time, as in
blockwise suffix-array construction. A bucket is chosen by content: among the
32-byte strings in 100 bytes the one with the smallest hash is their anchor, so
equal strings have equal anchors and meet in one bucket. Only text around
anchors that occur twice is sent there. Within a bucket, pieces are laid out with
their anchors in step, so equal strings lie alike to the difference cover.

An anchor with more pieces than fit in a block (``CROWD``), such as one in a line
that stands in many texts, would make a bucket that grows with the corpus. Its
pieces are dealt by their content instead: copies of a piece meet their first one,
and all strings of that one are dealt again, each by its own 128-bit hash. So every
repeat still meets its first copy, while different strings go to different tasks.
Copies that stand near each other are recognized where they are read.

Exact copies of whole texts are recognized by their hash and need no sorting.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantpulse.llm.common import slices, small_side
from tenantpulse.llm.suffix_blocks import LENGTH, PERIOD, repeated
from tenantpulse.llm.words import hash_spans, mix, text_bytes
from tenantpulse.plans.common import materialize
from tenantpulse.session import new_run_dir, ship_package
from tenantpulse.sources.tables import read_table

ANCHOR = 32
PART = 1 << 18
BLOCK_BYTES = 1 << 22
CROWD = BLOCK_BYTES // (2 * LENGTH - ANCHOR)
FILTER_BITS, FILTER_BLOCK = 27, 17
_PLACE_BITS = np.uint64(20)
_FACTORS = np.random.default_rng(4).integers(1, 2**62, 4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def anchored_runs(raw: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of string starts with the same anchor: first and last start, place
    and hash of the anchor. Strings never cross the ``bounds`` of texts."""
    for low in range(0, len(raw) - LENGTH + 1, PART):
        part = raw[low:low + PART + LENGTH - 1].tobytes()
        count = len(part) - ANCHOR + 1
        eights = np.ndarray(len(part) - 7, dtype="<u8", buffer=part, strides=(1,))
        hashes = eights[:count] * _FACTORS[0]
        for block in range(1, ANCHOR // 8):
            hashes += eights[8 * block:8 * block + count] * _FACTORS[block]
        hashes = mix(hashes)
        least = hashes >> _PLACE_BITS << _PLACE_BITS | np.arange(count, dtype=np.uint64)
        width, wanted = 1, LENGTH - ANCHOR + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        starts = np.arange(len(anchor)) + low
        text = np.searchsorted(bounds, starts, side="right")
        valid = starts + LENGTH <= bounds[np.minimum(text, len(bounds) - 1)]
        begins = valid.copy()
        begins[1:] &= ~valid[:-1] | (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        ends = valid.copy()
        ends[:-1] &= ~valid[1:] | (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        yield first + low, last + low, anchor[first] + low, hashes[anchor[first]]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        for _, _, _, hashes in anchored_runs(*text_bytes(batch.column("text"))):
            yield pa.record_batch({"anchor": pa.array(hashes.view(np.int64))})


def _set_bits(table: pa.Table) -> pa.Table:
    slots = table.column("slot").to_numpy() & (1 << FILTER_BLOCK) - 1
    bits = np.zeros((2, 1 << FILTER_BLOCK), bool)
    bits[0, slots] = True
    bits[1, slots[table.column("crowded").to_numpy()]] = True
    return pa.table({"block": table.column("block").slice(0, 1),
                     "bits": pa.array([np.packbits(bits[0]).tobytes()], pa.binary()),
                     "crowded": pa.array([np.packbits(bits[1]).tobytes()], pa.binary())})


def _repeated_anchors(texts: DataFrame) -> np.ndarray:
    """Two tables of ``2**FILTER_BITS`` bits, set for anchors that occur twice
    and for those that occur more than ``CROWD`` times. Their size is fixed;
    anchors that share a bit only send some text in vain."""
    twice = (texts.select("text").mapInArrow(_anchors, "anchor long").groupBy("anchor").count()
             .where("count > 1"))
    slot = F.shiftrightunsigned("anchor", 64 - FILTER_BITS)
    blocks = (twice.select(slot.alias("slot"), F.shiftright(slot, FILTER_BLOCK).alias("block"),
                           (F.col("count") > CROWD).alias("crowded"))
              .groupBy("block").applyInArrow(_set_bits, "block long, bits binary, crowded binary")
              .collect())
    bits = np.zeros((2, 1 << FILTER_BITS - FILTER_BLOCK, 1 << FILTER_BLOCK - 3), np.uint8)
    for block, *packed in blocks:
        for table, one in zip(bits, packed):
            table[block] = np.frombuffer(one, np.uint8)
    return bits.reshape(2, -1)


def _is_set(bits: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)


def _later_copies(parts: list[bytes], places: list[tuple], some: np.ndarray) -> np.ndarray:
    """Which of ``some`` pieces have an equal one at an earlier place among them."""
    first: dict[bytes, int] = {}
    later = np.zeros(len(parts), bool)
    for row in some.tolist():
        known = first.setdefault(parts[row], row)
        if known != row:
            early, late = sorted((known, row), key=places.__getitem__)
            first[parts[row]], later[late] = early, True
    return later


def _pieces(bits: np.ndarray):
    """The text around repeated anchors. Pieces known to be copies come without
    their ``part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            raw, bounds = text_bytes(batch.column("text"))
            texts, docs = (batch.column(name).to_numpy() for name in ("text_id", "doc_id"))
            for first, last, anchor, hashes in anchored_runs(raw, bounds):
                slot = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                some = np.flatnonzero(_is_set(bits[0], slot))
                row = np.searchsorted(bounds, first[some], side="right") - 1
                parts = [raw[a:b].tobytes() for a, b in
                         zip(first[some].tolist(), (last[some] + LENGTH).tolist())]
                start, crowded = first[some] - bounds[row], _is_set(bits[1], slot[some])
                places = list(zip(docs[row].tolist(), texts[row].tolist(), start.tolist()))
                copies = _later_copies(parts, places, np.flatnonzero(crowded))
                yield pa.record_batch({
                    "anchor": pa.array(hashes[some].view(np.int64)), "doc_id": pa.array(docs[row]),
                    "text_id": pa.array(texts[row]), "start": pa.array(start.astype(np.int32)),
                    "size": pa.array((last[some] - first[some] + LENGTH).astype(np.int32)),
                    "lead": pa.array((anchor[some] - first[some]).astype(np.int32)),
                    "part": pa.array(parts, pa.binary(), mask=copies), "crowded": pa.array(crowded)})

    return run


def _sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of each bucket and report repeated strings as byte
    ranges. Rows come by anchor, then by place in the corpus. A block ends with
    a bucket; a bucket larger than a block leaves its new pieces to the next.
    A piece that the bucket has had before repeats as a whole and is not sorted. The
    strings of one piece all differ, so a bucket of copies of one piece needs no sorting."""
    held: list[tuple] = []
    anchor, known, alone = None, set(), None
    size = kept = 0
    for batch in batches:
        copies = []
        columns = [batch.column(name).to_numpy().tolist() for name in ("anchor", "text_id", "start", "lead")]
        for row in zip(batch.column("part").to_pylist(), *columns):
            part = row[0]
            if row[1] != anchor:
                anchor, known, alone = row[1], {part}, row
                continue
            if part in known:
                copies.append((row[2], row[3], row[3] + len(part)))
                continue
            known.add(part)
            for new in (row,) if alone is None else (alone, row):
                if size >= BLOCK_BYTES:
                    whole = anchor != held[-1][1]
                    ranges, firsts = _sort_block(held, kept)
                    yield ranges
                    held = [] if whole else [old for old in firsts if old[1] == anchor]
                    size, kept = 0, len(held)
                held.append(new)
                size += len(new[0])
            alone = None
        yield pa.record_batch([pa.array([copy[at] for copy in copies], pa.int64()) for at in range(3)],
                              names=["text_id", "low", "high"])
    if held:
        yield _sort_block(held, kept)[0]


def _sort_block(rows: list[tuple], kept: int) -> tuple[pa.RecordBatch, list[tuple]]:
    """Byte ranges of repeated strings in all but the first ``kept`` rows, and
    the rows that hold a string for the first time. Rows are part, anchor, text_id,
    start and lead."""
    texts, _, ids, starts, leads = zip(*rows)
    parts, places, at = [], [], 0
    for text, lead in zip(texts, leads):
        gap = -(at + lead) % PERIOD
        parts += [bytes(gap), text]
        places.append(at + gap)
        at += gap + len(text)
    counts = np.fromiter(map(len, texts), np.int64, len(rows)) - LENGTH + 1
    owner = np.repeat(np.arange(len(rows)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    found = repeated(b"".join(parts), np.array(places)[owner] + within)
    new = [rows[i] for i in np.unique(owner[~found]).tolist()]
    found &= owner >= kept
    runs = np.flatnonzero(found)
    edge = np.append(True, (np.diff(runs) > 1) | (np.diff(owner[runs]) > 0)) if len(runs) else runs
    first = runs[edge.astype(bool)]
    last = runs[np.append(edge[1:], True).astype(bool)] if len(runs) else runs
    texts, starts = np.array(ids, np.int64), np.array(starts, np.int64)
    return pa.record_batch({
        "text_id": pa.array(texts[owner[first]]), "low": pa.array(starts[owner[first]] + within[first]),
        "high": pa.array(starts[owner[last]] + within[last] + LENGTH)}), new


def _bucket() -> Column:
    """Where a piece is compared. It follows from the piece and is not sent along."""
    return F.when(F.col("part").isNull(), F.col("text_id")).when(
        F.col("crowded"), F.xxhash64("part")).otherwise(F.col("anchor"))


def _sent_pieces(texts: DataFrame) -> DataFrame:
    """All pieces of text that may hold a repeat."""
    return texts.mapInArrow(_pieces(_repeated_anchors(texts)),
                            "anchor long, doc_id long, text_id long, start int, size int, "
                            "lead int, part binary, crowded boolean")


def _strings(rows: pa.RecordBatch, before: bytes | None) -> pa.RecordBatch:
    """A range for each piece that is a copy or equals the one ahead of it
    (``before`` is ahead of the first), and every single string of the others
    with its hash."""
    parts = rows.column("part").to_pylist()
    copy = np.array([part is None or part == ahead for part, ahead in zip(parts, [before, *parts])])
    texts, docs, starts, sizes = (rows.column(name).to_numpy()
                                  for name in ("text_id", "doc_id", "start", "size"))
    counts = np.where(copy, 0, sizes - LENGTH + 1)
    owner = np.repeat(np.arange(len(parts)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    held = np.where(copy, 0, sizes)
    at = (np.cumsum(held) - held)[owner] + within
    raw = np.frombuffer(b"".join(part for part, old in zip(parts, copy) if not old), np.uint8)
    half = LENGTH // 2
    left, right = hash_spans(raw, at, at + half), hash_spans(raw, at + half, at + LENGTH)
    low = starts[owner] + within
    whole = np.flatnonzero(copy)
    return pa.record_batch([
        pa.array(np.concatenate([texts[whole], texts[owner]])),
        pa.array(np.concatenate([starts[whole], low])),
        pa.array(np.concatenate([starts[whole] + sizes[whole], low + LENGTH])),
        pa.array(np.concatenate([docs[whole], docs[owner]])),
        pa.array(np.concatenate([texts[whole], left.view(np.int64)])),
        pa.concat_arrays([pa.nulls(len(whole), pa.int64()), pa.array(right.view(np.int64))])],
        names=_FOUND)


_FOUND = ["text_id", "low", "high", "doc_id", "left", "right"]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated strings, and the strings around crowded anchors that
    are still to be compared; only those have a hash in ``right``."""
    strings: list[pa.RecordBatch] = []

    def others() -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            crowded = batch.column("crowded")
            rows = batch.filter(crowded)
            for low in range(0, len(rows), 1000):
                strings.append(_strings(rows.slice(low, 1000), before))
                before = rows.column("part")[min(low + 1000, len(rows)) - 1].as_py()
            yield batch.filter(pc.invert(crowded)).drop_columns(["crowded", "size"])

    for ranges in _sort_blocks(others()):
        yield from strings
        strings.clear()
        text, none = ranges.column("text_id"), pa.nulls(len(ranges), pa.int64())
        yield pa.record_batch([*ranges.columns, none, text, none], names=_FOUND)
    yield from strings


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the ranges out of each text."""
    for batch in slices(batches, "text"):
        rows = []
        for row in batch.to_pylist():
            text = (row["text"] or "").encode()
            ranges = sorted((one["low"], one["high"]) for one in row["ranges"] or ())
            if row["copy"] and len(text) >= LENGTH:
                ranges = [(0, len(text))]
            kept, at, spans = [], 0, 0
            for low, high in ranges:
                if low > at or not spans:
                    kept.append(text[at:low])
                    spans += 1
                at = max(at, high)
            kept = b"".join([*kept, text[at:]])
            rows.append({"doc_id": row["doc_id"], "n_bytes": len(text),
                         "n_removed": len(text) - len(kept), "n_spans": spans, "kept": kept})
        yield pa.RecordBatch.from_pylist(rows, schema=_KEPT_SCHEMA)


_KEPT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                          ("n_spans", pa.int64()), ("kept", pa.binary())])


def remove_repeated_text(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """What is left of every text: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept`` (the remaining UTF-8 bytes).

    A byte goes if it lies in 100 bytes of one text that also begin earlier: in
    a document with a smaller ``doc_id`` or further ahead in the same text.
    Repeats are judged on the input, not on what is left. Null texts are empty.
    Rows without a ``doc_id`` come first; different texts under one ``doc_id``
    count in the order of a hash, equal ones as one document. Other columns are
    ignored.
    """
    ship_package(spark)
    folder = new_run_dir(spark, "repeated-text")
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_id"))
    order = F.coalesce("doc_id", F.lit(-2**63))
    firsts = materialize(
        spark, docs.groupBy("text_id", order.alias("first")).count().groupBy("text_id")
        .agg(F.min("first").alias("first"), F.sum("count").alias("copies"),
             F.min_by("count", "first").alias("rows")).where("copies > 1").drop("copies"),
        os.path.join(folder, "copied"))
    marked = docs.join(small_side(firsts), "text_id", "left").withColumn(
        "copy", F.coalesce(order > F.col("first"), F.lit(False)))
    texts = marked.where(~F.col("copy") & (F.octet_length("text") >= LENGTH)).select(
        order.alias("doc_id"), "text_id", "text", (F.coalesce("rows", F.lit(1)) > 1).alias("repeated"))
    if firsts.where("rows > 1").limit(1).count():
        once = texts.where("repeated").dropDuplicates(["text_id"])
        texts = texts.where("NOT repeated").unionByName(once)
    texts, marked = texts.drop("repeated"), marked.drop("first", "rows")
    found = (_sent_pieces(texts).repartition(_bucket())
             .sortWithinPartitions(_bucket(), "anchor", "doc_id", "text_id", "start")
             .mapInArrow(_search, ", ".join(f"{name} long" for name in _FOUND)))
    place = Window.partitionBy("left", "right").orderBy("doc_id", "text_id", "low")
    ranges = found.withColumn("place", F.row_number().over(place)).where("right is null or place > 1")
    ranges = materialize(spark, ranges.groupBy("text_id").agg(
        F.collect_list(F.struct("low", "high")).alias("ranges")), os.path.join(folder, "ranges"))
    return marked.join(ranges, "text_id", "left").select("doc_id", "text", "copy", "ranges").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, what was removed, and a digest of the rest."""
    left = remove_repeated_text(spark, read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
