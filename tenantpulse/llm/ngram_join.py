"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

A grouped prefix join. Two shingle sets with Jaccard similarity of at least
``t`` must share one of the first ``n - ceil(t n) + 1`` shingles of each, in any
order common to all documents. Here widespread shingles come last, so prefixes
hold rare ones. Sets with the same size and the same prefix form a group, and
only one row a prefix shingle and group is joined:

1. count how widespread shingles are, in a table of fixed size;
2. reduce each document to size, fingerprint and prefix, and copies to one set;
3. collapse sets with equal prefixes and sizes into groups and find the
   prefix shingles that several groups share;
4. verify each set against the most likely leader among its neighbours;
5. pair the groups that are not yet connected, filter the pairs by size and by
   the places of the prefix shingles they share, expand them into their members
   and verify those;
6. connected components over all links.

Step 4 only saves work: pairs that it has connected need no second check, which
keeps a group of thousands of near copies from being compared pair by pair.
Steps 4 and 5 first compare outlines, which count a set's hashes in equal ranges:
the smaller counts add up to at least what two sets share. Only sets of pairs that
this bound leaves are shuffled whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.llm.common import keep_ids, slices
from tenantpulse.llm.components import connected_components
from tenantpulse.llm.words import mix, shingle_sets
from tenantpulse.plans.common import materialize
from tenantpulse.session import new_run_dir, ship_package
from tenantpulse.sources.tables import read_table

MIN_PERCENT = 75
SPREAD_BITS = 20
BLOCK_BITS = 12


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each slot of the spread table is hit, in blocks of slots."""
    counts = np.zeros(1 << SPREAD_BITS, dtype=np.uint32)
    for batch in slices(batches, "text"):
        for shingles in shingle_sets(batch.column("text")):
            np.add.at(counts, (shingles >> np.uint64(64 - SPREAD_BITS)).astype(np.int64), 1)
    blocks = counts.reshape(-1, 1 << BLOCK_BITS)
    used = np.flatnonzero(blocks.any(axis=1))
    yield pa.record_batch({"block": pa.array(used, pa.int32()),
                           "counts": pa.array([blocks[i].tobytes() for i in used], pa.binary())})


def _add_counts(table: pa.Table) -> pa.Table:
    total = np.zeros(1 << BLOCK_BITS, dtype=np.int64)
    for counts in table.column("counts"):
        total += np.frombuffer(counts.as_py(), np.uint32)
    return pa.table({"block": table.column("block").slice(0, 1),
                     "counts": pa.array([total.tobytes()], pa.binary())})


def shingle_spread(docs: DataFrame) -> np.ndarray:
    """A class from 0 (rare) to 63 for each slot of shingle hashes, by how far
    its count over all documents exceeds the mean. The table has a fixed size;
    a rare shingle that shares a slot with a common one only sorts later."""
    blocks = (docs.select("text").mapInArrow(_count_shingles, "block int, counts binary")
              .groupBy("block").applyInArrow(_add_counts, "block int, counts binary").collect())
    counts = np.zeros((1 << SPREAD_BITS - BLOCK_BITS, 1 << BLOCK_BITS))
    for row in blocks:
        counts[row["block"]] = np.frombuffer(row["counts"], np.int64)
    counts = counts.ravel()
    mean = counts.mean()
    excess = np.maximum(counts - mean - 3 * np.sqrt(mean), 0)
    return np.minimum(4 * np.log2(1 + excess), 63).astype(np.uint8)


def prefix_length(size: int, percent: int) -> int:
    return size - -(-size * percent // 100) + 1


def _describe(spread: np.ndarray, percent: int):
    """Size, set fingerprint and prefix of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, sets, heads, prefixes, outlines = [], [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                size = len(shingles)
                rank = spread[(shingles >> np.uint64(64 - SPREAD_BITS)).astype(np.int64)]
                order = np.argsort(rank, kind="stable")
                prefix = shingles[order[:prefix_length(size, percent)]] if size else shingles
                sizes.append(size)
                sets.append(_fingerprint(shingles))
                heads.append(_fingerprint(prefix))
                prefixes.append(prefix.view(np.int64))
                outlines.append(_outline(shingles))
            bounds = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n": pa.array(sizes, pa.int64()),
                "set_id": pa.array(sets, pa.int64()),
                "head": pa.array(heads, pa.int64()),
                "outline": pa.array(outlines, pa.binary()),
                "prefix": pa.ListArray.from_arrays(
                    pa.array(bounds), pa.array(np.concatenate([np.zeros(0, np.int64), *prefixes])))})

    return run


def _fingerprint(shingles: np.ndarray) -> int:
    """An order-free 64-bit hash of a set of hashes."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _outline(shingles: np.ndarray) -> bytes:
    """How many hashes lie in each of 64 or more equal ranges. They grow in number
    with the set, so that fewer than eight hashes are expected in one."""
    bits = max(len(shingles).bit_length() - 3, 6)
    ranges = (shingles >> np.uint64(64 - bits)).astype(np.int64)
    return np.bincount(ranges, minlength=1 << bits).astype(np.uint16).tobytes()


def _shingle_blobs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = list(shingle_sets(batch.column("text")))
        yield pa.record_batch({"set_id": pa.array(map(_fingerprint, sets), pa.int64()),
                               "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})


def _shared(left: pa.Buffer, right: pa.Buffer) -> tuple[int, int]:
    """How many shingles two sets share, and the sum of their sizes."""
    both = np.sort(np.concatenate([np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)]),
                   kind="stable")
    return int((both[1:] == both[:-1]).sum()), len(both)


def _most_shared(left: pa.Buffer, right: pa.Buffer) -> tuple[int, int]:
    """The same from outlines: at most how many they share."""
    left, right = np.frombuffer(left, np.uint16), np.frombuffer(right, np.uint16)
    width = min(len(left), len(right))
    left, right = (side.reshape(width, -1).sum(axis=1, dtype=np.int64) for side in (left, right))
    return int(np.minimum(left, right).sum()), int(left.sum() + right.sum())


def _similar(pairs: DataFrame, sides: DataFrame, percent: int,
             shared: Callable[[pa.Buffer, pa.Buffer], tuple[int, int]]) -> DataFrame:
    """The pairs ``(a, b)`` of set ids whose similarity reaches ``percent`` by what
    ``shared`` finds in ``sides``, which has a ``set_id`` and a binary ``side``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (shared(left.as_buffer(), right.as_buffer())
                     for left, right in zip(batch.column("left"), batch.column("right")))
            keep = [(100 + percent) * common >= percent * total for common, total in found]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sides.toDF("a", "left"), "a").join(sides.toDF("b", "right"), "b")
            .select("a", "b", "left", "right").mapInArrow(run, "a long, b long"))


def _owners(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """One document, ``doc_id`` and ``set_id``, of each set in ``pairs``."""
    needed = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    return keep_ids(sets.select("doc_id", "set_id"), needed, "set_id")


def _verify(spark: SparkSession, docs: DataFrame, described: DataFrame, sets: DataFrame,
            pairs: DataFrame, percent: int, folder: str) -> DataFrame:
    """The pairs ``(a, b)`` of set ids that are linked: those that their outlines
    allow, checked on full sets. ``sets`` names one document of each set."""
    pairs = materialize(spark, pairs, os.path.join(folder, "pairs"))
    owners = materialize(spark, _owners(pairs, sets), os.path.join(folder, "pair-owners"))
    outlines = (keep_ids(described.select("doc_id", "set_id", "outline"), owners, ["doc_id", "set_id"])
                .select("set_id", "outline").dropDuplicates(["set_id"]))
    likely = materialize(spark, _similar(pairs, outlines, percent, _most_shared),
                         os.path.join(folder, "likely"))
    owners = materialize(spark, _owners(likely, sets).select("doc_id").distinct(),
                         os.path.join(folder, "owners"))
    blobs = materialize(spark, keep_ids(docs, owners, "doc_id").select("text")
                        .mapInArrow(_shingle_blobs, "set_id long, shingles binary")
                        .dropDuplicates(["set_id"]), os.path.join(folder, "sets"))
    return materialize(spark, _similar(likely, blobs, percent, _shared), os.path.join(folder, "links"))


def ngram_jaccard_join(spark: SparkSession, docs: DataFrame,
                       min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when the Jaccard similarity of their sets of
    distinct five-word shingles is at least ``min_percent`` / 100; documents
    with fewer words have their whole word sequence as one shingle.
    ``component_id`` is the smallest ``doc_id`` reachable by links.

    A null or empty text has no shingles and links with nothing, nor does a row
    without a ``doc_id``, whose ``component_id`` is null. Rows that repeat a
    ``doc_id`` are documents of their own that happen to share a name. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    ship_package(spark)
    folder = new_run_dir(spark, "ngram-join")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    spread = shingle_spread(docs)
    described = materialize(
        spark, docs.mapInArrow(_describe(spread, min_percent), "doc_id long, n long, set_id long, "
                               "head long, outline binary, prefix array<long>"),
        os.path.join(folder, "described"))
    linkable = described.where("n > 0 and doc_id is not null")
    sets = materialize(
        spark, linkable.groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.min("n").alias("n"), F.min("head").alias("head")),
        os.path.join(folder, "sets"))
    members = (sets.withColumn("group_id", F.min("set_id").over(_window("n", "head")))
               .select("set_id", "group_id", "doc_id", "n"))
    members = materialize(spark, members, os.path.join(folder, "members"))
    first_members = members.where("set_id = group_id").select("doc_id", "set_id")
    groups = keep_ids(linkable, first_members, ["doc_id", "set_id"])

    # Groups that share a prefix shingle; sizes within one class differ by less than 4/3.
    postings = (groups.select(F.col("set_id").alias("group_id"), "n", F.posexplode("prefix").alias("place", "shingle"))
                .withColumn("others", F.count("*").over(_window("shingle")))
                .where("others > 1")
                .select("shingle", "group_id", "n", "place", "others"))
    postings = materialize(spark, postings, os.path.join(folder, "postings"))

    # The leader is the group that shares most: the text that the others were copied from.
    shares = postings.groupBy("group_id").agg((F.sum("others") / F.first("n")).alias("share"))
    led = (postings.join(shares, "group_id")
           .withColumn("size_class", F.floor(F.log("n") / F.log(F.lit(100 / min_percent))))
           .withColumn("leader", F.max(F.struct("share", "group_id", "n"))
                       .over(_window("shingle", "size_class"))))
    led = (led.where("leader.group_id <> group_id")
           .groupBy(F.col("group_id").alias("ga"), F.col("leader.group_id").alias("gb"))
           .agg(F.count("*").alias("shared"), F.first("n").alias("na"),
                F.first("leader.n").alias("nb")))
    likely = (led.where(_enough_shared(min_percent)).groupBy("ga")
              .agg(F.max_by("gb", F.struct("shared", "gb"))).toDF("a", "b")
              .union(members.where("set_id <> group_id").select("set_id", "group_id")))
    first = _verify(spark, docs, described, sets, likely, min_percent, os.path.join(folder, "first"))
    reached = connected_components(spark, first, os.path.join(folder, "reached"))

    named = materialize(spark, members.join(reached, members["set_id"] == reached["node"], "left")
                        .select("set_id", "group_id", "doc_id",
                                F.coalesce("component", "set_id").alias("part")),
                        os.path.join(folder, "named"))
    pairs = _open_pairs(postings, named, min_percent)
    second = _verify(spark, docs, described, sets, pairs, min_percent, os.path.join(folder, "second"))
    parts = named.select("set_id", "part")
    joined = (second.join(parts.toDF("a", "pa"), "a").join(parts.toDF("b", "pb"), "b")
              .select(F.col("pa").alias("a"), F.col("pb").alias("b")))
    component = connected_components(spark, joined, os.path.join(folder, "component"))

    labelled = (named.join(component, F.col("part") == F.col("node"), "left")
                .select("set_id", "doc_id", F.coalesce("component", "part").alias("part")))
    smallest = labelled.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    names = labelled.join(smallest, "part").select("set_id", "component_id")
    alone = described.where("n = 0 or doc_id is null").select("doc_id", F.col("n").alias("n_shingles"),
                                            F.col("doc_id").alias("component_id"))
    return (linkable.select("doc_id", "n", "set_id").join(names, "set_id")
            .select("doc_id", F.col("n").alias("n_shingles"), "component_id").union(alone))


def _window(*columns: str):
    from pyspark.sql import Window

    return Window.partitionBy(*columns)


def _enough_shared(percent: int) -> str:
    """Whether two groups of ``na`` and ``nb`` shingles that share ``shared``
    prefix shingles can be similar enough: beyond those, they can share at most
    what lies behind the prefix that ends first."""
    behind = f"greatest(ceil(na * {percent} / 100), ceil(nb * {percent} / 100)) - 1"
    return f"(100 + {percent}) * (shared + {behind}) >= {percent} * (na + nb)"


def _open_pairs(postings: DataFrame, named: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that may be linked and are not yet in one component.

    A shingle matters only if its groups are in several components. Sets of
    ``na`` and ``nb`` shingles that are similar enough share ``needed`` of them,
    and so one with at least ``needed`` shingles from its place on in both sets.
    Other matches are left out of the join, so far-off copies of a widespread
    text, whose own shingles come first, do not meet all other copies. Pairs of
    groups are dropped before their members are expanded if too little follows
    their last match.
    """
    parts = named.groupBy("group_id").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    mixed = (postings.join(parts, "group_id")
             .withColumn("least", F.min("low").over(_window("shingle")))
             .withColumn("most", F.max("high").over(_window("shingle")))
             .where("least < most").select("shingle", "group_id", "n", "place", "low", "high"))
    smaller = mixed.where(f"{100 + percent} * (n - place) >= {2 * percent} * n")
    matches = smaller.alias("l").join(mixed.alias("r"), F.expr(
        f"l.shingle = r.shingle and (l.n < r.n or l.n = r.n and l.group_id < r.group_id) and "
        f"{100 + percent} * least(l.n - l.place, r.n - r.place) >= {percent} * (l.n + r.n) and "
        f"not (l.low = l.high and r.low = r.high and l.low = r.low)"))
    counted = (matches.groupBy(F.col("l.group_id").alias("ga"), F.col("r.group_id").alias("gb"))
               .agg(F.count("*").alias("shared"),
                    F.min(F.least(F.expr("l.n - l.place"), F.expr("r.n - r.place"))).alias("left"),
                    F.first(F.expr("l.n + r.n")).alias("both")))
    likely = counted.where(f"{100 + percent} * (shared + left - 1) >= {percent} * both")
    members = named.select("set_id", "group_id", "part")
    across = (likely.join(members.toDF("a", "ga", "pa"), "ga")
              .join(members.toDF("b", "gb", "pb"), "gb").where("pa <> pb").select("a", "b"))
    split = parts.where("low < high").select("group_id")
    inside = members.join(split, "group_id")
    within = (inside.toDF("g", "a", "pa").join(inside.toDF("g", "b", "pb"), "g")
              .where("pa < pb").select("a", "b"))
    return across.union(within)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return ngram_jaccard_join(spark, read_table(spark, data_dir, "documents"))
