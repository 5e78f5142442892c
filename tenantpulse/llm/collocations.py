"""Phrases of two to four words that stand together more often than their parts.

Word runs form a weighted graph: every place in a text is an edge that leads from
one run of words to the next, four words long, or shorter where a piece of text
ends. Only these longest edges are counted and shuffled. What flows out of a node
is how often its shorter run occurs: the counts of its edges, those that end early
included. Where a run is only ever followed by one other word, run and
continuation are one path with one count, and such paths are kept as one row.

An edge travels as four small numbers, so words that occur less often than a
phrase must are told apart from others first: they end a run like the end of a
piece. Edges of a batch of texts are summed before they are sent, and dealt by a
hash of their first two words, so a frequent word alone makes no hot group and
those of a frequent pair arrive already summed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantpulse.llm.common import slices
from tenantpulse.llm.words import hash_spans, mix, text_bytes, word_spans
from tenantpulse.plans.common import materialize
from tenantpulse.session import new_run_dir, ship_package
from tenantpulse.sources.tables import read_table

LEAST_COUNT = 30
SHARE_INSIDE = 80
TOP = 2000
LONGEST = 4
MOST_CODES = 10_000_000
BUCKET_WORDS = 2_000_000
SALTS = 64
UNKNOWN_LANGUAGE = "und"

_LOWER = bytes(range(256)).lower()
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_WORDS = bytes(byte not in _PIECE_ENDS + b" \t" for byte in range(256))
_ENDS = bytes(byte in _PIECE_ENDS for byte in range(256))
KEYS = [f"w{place}" for place in range(1, LONGEST + 1)]


class Places:
    """All words of a batch of texts: a hash of each with its language, which is
    never 0, the number of the piece it stands in, and where its bytes are."""

    def __init__(self, batch: pa.RecordBatch):
        raw, bounds = text_bytes(batch.column("text"))
        self.raw = np.frombuffer(raw.tobytes().translate(_LOWER), np.uint8)
        languages = batch.column("lang").dictionary_encode()
        seeds = [int.from_bytes(name.encode(), "little") for name in languages.dictionary.to_pylist()]
        seeds = mix(np.array([seed % (2**61 - 1) for seed in seeds], np.uint64))
        hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for low, part, first, last in word_spans(self.raw, bounds, _WORDS):
            hashes.append(hash_spans(part, first, last))
            starts.append(first + low)
            ends.append(last + low)
        self.starts, self.ends = np.concatenate(starts), np.concatenate(ends)
        row = np.searchsorted(bounds, self.starts, side="right") - 1
        self.language = languages.indices.to_numpy()[row]
        self.names = languages.dictionary
        self.hashes = np.maximum(mix(np.concatenate(hashes) + seeds[self.language]), np.uint64(1))
        breaks = np.flatnonzero(np.frombuffer(self.raw.tobytes().translate(_ENDS), bool))
        self.pieces = np.searchsorted(breaks, self.starts) + row


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each batch of texts and how often they occur."""
    for batch in slices(batches, "text"):
        places = Places(batch)
        hashes, first, counts = np.unique(places.hashes, return_index=True, return_counts=True)
        raw = places.raw.tobytes()
        words = [raw[a:b].decode() for a, b in zip(places.starts[first].tolist(), places.ends[first].tolist())]
        yield pa.record_batch({"code": pa.array(hashes.view(np.int64)),
                               "lang": places.names.take(pa.array(places.language[first])),
                               "word": pa.array(words, pa.string()), "count": pa.array(counts)})


def _runs(codes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """The run of words from each place on, a row each: 0 after the end of its
    piece or from a word without a code. Runs of a single word are left out."""
    columns = [codes]
    for step in range(1, LONGEST):
        after = np.zeros_like(codes)
        same = (pieces[step:] == pieces[:-step]) & (columns[-1][:-step] != 0)
        after[:max(len(codes) - step, 0)] = np.where(same, codes[step:], 0)
        columns.append(after)
    rows = np.column_stack(columns)
    return rows[(rows[:, 0] != 0) & (rows[:, 1] != 0)]


def summed(rows: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different rows in ascending order and how often each occurs."""
    if not len(rows):
        return rows, np.zeros(0, np.int64)
    if rows.dtype == np.uint32:
        wide = np.ascontiguousarray(rows[:, ::-1]).view(np.uint64)
        order = np.lexsort((wide[:, 0], wide[:, 1]))
    else:
        order = np.lexsort(rows.T[::-1])
    rows = rows[order]
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1)))
    if counts is None:
        return rows[first], np.diff(np.append(first, len(rows)))
    return rows[first], np.add.reduceat(counts[order], first)


def _pack(rows: np.ndarray) -> bytes:
    """Bytes of one weight together, which compress well for small numbers."""
    return np.ascontiguousarray(rows.view(np.uint8).reshape(len(rows), -1).T).tobytes()


def _unpack(packed: bytes, kind: type, width: int) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize * width, -1)
    return np.ascontiguousarray(planes.T).view(kind)


def _edges(known: Broadcast | None, buckets: int):
    """Sum the edges of each batch of texts and deal them to buckets. ``known``
    holds the hashes of frequent enough words, ascending; a word's code is its
    place among them. Without it the hashes are the codes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            places = Places(batch)
            codes = places.hashes
            if known is not None:
                table = known.value
                at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
                codes = np.where(table[at] == codes, at + 1, 0).astype(np.uint32)
            rows, counts = summed(_runs(codes, places.pieces))
            pair = mix(rows[:, 0].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + rows[:, 1])
            bucket = (pair % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            rows, counts = rows[order], counts[order]
            used, first = np.unique(bucket[order], return_index=True)
            cuts = list(zip(first.tolist(), [*first[1:].tolist(), len(rows)]))
            yield pa.record_batch({
                "bucket": pa.array(used), "edges": pa.array([_pack(rows[a:b]) for a, b in cuts], pa.binary()),
                "counts": pa.array([_pack(counts[a:b, None]) for a, b in cuts], pa.binary())})

    return run


def paths(rows: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs that occur ``least`` times, from the sorted edges of whole nodes.

    A run's count is what flows through its node: the sum over all edges that begin
    with it. Returns runs, counts and ``shortest``: the run and all its beginnings
    of at least that many words have this count, so they are one path.
    """
    total = np.append(0, np.cumsum(counts))
    flows = np.zeros((LONGEST + 1, len(rows)), np.int64)
    for size in range(2, LONGEST + 1):
        first = np.flatnonzero(np.append(True, (rows[1:, :size] != rows[:-1, :size]).any(axis=1)))
        flow = np.diff(total[np.append(first, len(rows))])
        kept = (flow >= least) & (rows[first, size - 1] != 0)
        flows[size, first[kept]] = flow[kept]
    found = []
    for size in range(2, LONGEST + 1):
        own = flows[size] > 0
        if size < LONGEST:
            own &= flows[size + 1] != flows[size]
        at = np.flatnonzero(own)
        shortest, unary = np.full(len(at), size), np.ones(len(at), bool)
        for shorter in range(size - 1, 1, -1):
            unary &= flows[shorter, at] == flows[size, at]
            shortest -= unary
        run = rows[at].copy()
        run[:, size:] = 0
        found.append((run, flows[size, at], shortest))
    return tuple(np.concatenate(part) for part in zip(*found))


def _frequent_paths(known: Broadcast | None, least: int):
    """Add up the edges of each bucket, which arrive together, and find its paths."""
    kind = np.uint64 if known is None else np.uint32

    def finish(held: list) -> pa.RecordBatch:
        rows, counts, shortest = paths(*merge(held), least)
        codes = rows.astype(np.uint64) if known is None else np.append(np.uint64(0), known.value)[rows]
        return pa.record_batch({name: pa.array(np.ascontiguousarray(codes[:, at]).view(np.int64))
                                for at, name in enumerate(KEYS)}
                               | {"count": pa.array(counts), "shortest": pa.array(shortest.astype(np.int32))})

    def merge(held: list) -> tuple[np.ndarray, np.ndarray]:
        return summed(*(np.concatenate(part) for part in zip(*held)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, size, merged = None, [], 0, 0
        for batch in batches:
            for row in range(len(batch)):
                bucket = batch.column("bucket")[row].as_py()
                if held and bucket != current:
                    yield finish(held)
                    held, size, merged = [], 0, 0
                current = bucket
                held.append((_unpack(batch.column("edges")[row].as_py(), kind, LONGEST),
                             _unpack(batch.column("counts")[row].as_py(), np.int64, 1)[:, 0]))
                size += len(held[-1][1])
                if size > max(2 * merged, 2 * BUCKET_WORDS):
                    held = [merge(held)]
                    size = merged = len(held[0][1])
        if held:
            yield finish(held)

    return run


def _part(low: int, high: int) -> Column:
    """The key of the words from place ``low`` up to ``high``, from 0."""
    words = [F.col(name) for name in KEYS[low:high]]
    return F.struct(*(word.alias(name) for word, name in
                      zip([*words, *[F.lit(0).cast("long")] * LONGEST], KEYS)))


def _sized(size: int, parts: list[Column]) -> Column:
    return F.when(F.col("size") == size, F.array(*parts))


def score_phrases(runs: DataFrame, words: DataFrame) -> DataFrame:
    """``a``, ``l``, ``r``, ``score`` of each run: at its worst cut in two, twice its
    share in the occurrences of both parts, in millionths. Runs that lie inside a
    longer one which takes most of their occurrences are left out.

    ``runs``: ``w1`` to ``w4``, ``size``, ``a``; ``words``: ``code``, ``count``.
    """
    counts = runs.select(_part(0, LONGEST).alias("part"), F.col("a").alias("times")).unionAll(
        words.select(F.struct(F.col("code").alias("w1"), *(F.lit(0).cast("long").alias(name) for name in KEYS[1:])),
                     F.col("count")))
    cuts = F.coalesce(*(_sized(size, [F.struct(F.lit(cut).alias("k"), _part(0, cut).alias("left"),
                                               _part(cut, size).alias("right")) for cut in range(1, size)])
                        for size in range(2, LONGEST + 1)))
    share = F.expr("CAST(CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) "
                   "DIV (CAST(l AS DECIMAL(19, 0)) + CAST(r AS DECIMAL(19, 0))) AS BIGINT)")
    scored = (runs.select(*KEYS, "a", F.explode(cuts).alias("cut")).select(*KEYS, "a", "cut.*")
              .join(counts.select(F.col("part").alias("left"), F.col("times").alias("l")), "left")
              .join(counts.select(F.col("part").alias("right"), F.col("times").alias("r")), "right")
              .withColumn("score", share)
              .groupBy(*KEYS, "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("worst"))
              .select(*KEYS, "a", "worst.l", "worst.r", "worst.score"))
    inner = F.coalesce(*(_sized(size, [_part(low, low + length) for length in range(2, size)
                                       for low in range(size - length + 1)])
                         for size in range(3, LONGEST + 1)))
    around = (runs.where("size > 2").select(F.explode(inner).alias("part"), F.col("a").alias("around"))
              .groupBy("part").agg(F.max("around").alias("around")).select("part.*", "around"))
    return scored.join(around, KEYS, "left").where(
        f"around IS NULL OR CAST(around AS DECIMAL(19, 0)) * 100 < CAST(a AS DECIMAL(19, 0)) * {SHARE_INSIDE}").drop("around")


def find_collocations(spark: SparkSession, docs: DataFrame, least: int = LEAST_COUNT,
                      top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (``text``, ``lang``).

    Texts are lower-cased (A-Z), cut into pieces at ``. , ; : ! ?`` and line ends and
    those into words at spaces and tabs; phrases stay within a piece. Candidates occur
    ``least`` times. Returns ``lang``, ``rank`` (from 1; by score, count, then the phrase's
    bytes), ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its parts, the
    language's number of words ``n``, and ``score``.

    A null text is empty and a null language ``und``. Every row counts, repeated ones
    too; other columns are ignored; an empty table gives an empty result. A worker
    holds about 8 MB of texts, or one longer text, and one bucket of edges.
    """
    ship_package(spark)
    folder = new_run_dir(spark, "collocations")
    texts = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    words = materialize(
        spark, texts.mapInArrow(_words, "code long, lang string, word string, count long")
        .groupBy("code").agg(F.min("lang").alias("lang"), F.min("word").alias("word"),
                             F.sum("count").alias("count")),
        os.path.join(folder, "words"))
    frequent = words.where(F.col("count") >= least)
    total, codes = words.agg(F.coalesce(F.sum("count"), F.lit(0)),
                             F.count_if(F.col("count") >= least)).first()
    known = None
    if 0 < codes <= MOST_CODES:
        known = spark.sparkContext.broadcast(np.sort(
            frequent.select("code").toArrow().column(0).to_numpy().view(np.uint64)))
    buckets = total // BUCKET_WORDS + 1
    found = materialize(
        spark, texts.mapInArrow(_edges(known, buckets), "bucket int, edges binary, counts binary")
        .repartition(buckets, "bucket").sortWithinPartitions("bucket")
        .mapInArrow(_frequent_paths(known, least), "w1 long, w2 long, w3 long, w4 long, count long, shortest int"),
        os.path.join(folder, "paths"))
    longest = sum((F.col(name) != 0).cast("int") for name in KEYS)
    runs = found.select("*", F.explode(F.sequence("shortest", longest)).alias("size")).select(
        *(F.when(F.col("size") > at, F.col(name)).otherwise(0).alias(name) for at, name in enumerate(KEYS)),
        "size", F.col("count").alias("a"))
    scored = score_phrases(runs, frequent)
    for at, name in enumerate(KEYS):
        spelled = frequent.select(F.col("code").alias(name), F.col("word").alias(f"word{at}"),
                                  *(["lang"] if at == 0 else []))
        scored = scored.join(spelled, name, "inner" if at < 2 else "left")
    phrases = scored.select("lang", F.concat_ws(" ", *(f"word{at}" for at in range(LONGEST))).alias("phrase"),
                            "a", "l", "r", "score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
    best = phrases.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
    return ranked.where(F.col("rank") <= top).join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that most belong together, over all documents."""
    return find_collocations(spark, read_table(spark, data_dir, "documents"))
