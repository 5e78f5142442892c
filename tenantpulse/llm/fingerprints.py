"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch holds the ``k`` smallest distinct shingle hashes of a text. Sketches
of the parts of a text merge into the sketch of the whole, and two sketches
estimate how alike two texts are (resemblance), how much of one lies in the
other (containment) and how many distinct shingles a text has.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantpulse.llm.common import small_side
from tenantpulse.llm.words import SHINGLE_WORDS, distinct, shingle_hashes, words
from tenantpulse.session import ship_package
from tenantpulse.sources.tables import read_table

SKETCH_SIZE = 128
BUCKET_IDS = 256


def sketch(hashes: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The ``k`` smallest distinct hashes, ascending."""
    if len(hashes) > 8 * k:
        hashes = hashes[hashes <= np.partition(hashes, 4 * k)[4 * k]]
        if len(found := distinct(hashes)) >= k:
            return found[:k]
    return distinct(hashes)[:k]


def text_sketch(text: str, k: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of a text's five-word shingles. Repeats can leave fewer than
    ``k`` of the smallest hashes, in which case all hashes are looked at."""
    hashes = shingle_hashes(words(pa.array([text], pa.large_string()))[0], SHINGLE_WORDS)
    found = sketch(hashes, k)
    return found if len(found) == k else distinct(hashes)[:k]


def merge(left: np.ndarray, right: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of the union of two sets of shingles."""
    return distinct(np.concatenate([left, right]))[:k]


def distinct_count(found: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``k``."""
    if len(found) < k:
        return float(len(found))
    return (k - 1) * 2.0**64 / float(found[k - 1])


def resemblance(left: np.ndarray, right: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated Jaccard similarity of two texts; 1 for two texts without words."""
    union = merge(left, right, k)
    if not len(union):
        return 1.0
    both = np.intersect1d(left, right, assume_unique=True)
    return len(np.intersect1d(union, both, assume_unique=True)) / len(union)


def containment(left: np.ndarray, right: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of the left text's shingles that the right text has."""
    own = distinct_count(left, k)
    if not own:
        return 1.0
    return min(1.0, resemblance(left, right, k) * distinct_count(merge(left, right, k), k) / own)


def encode(found: np.ndarray) -> str:
    """A sketch as text; texts with equal shingles have equal fingerprints."""
    return base64.b64encode(found.astype(">u8").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), ">u8").astype(np.uint64)


def replace_tail(text: str, following: str) -> str:
    """A text whose last quarter gives way to the beginning of another text."""
    tail = len(text) // 4
    return text[:len(text) - tail] + following[:tail]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the one after it. Rows come sorted by bucket
    and id; the last row of a bucket is the first document of the next one."""
    held = None
    for batch in batches:
        rows = []
        columns = (batch.column(name).to_pylist() for name in ("bucket", "doc_id", "text", "guest"))
        for bucket, doc_id, text, guest in zip(*columns):
            own = text_sketch(text)
            if held and held[0] == bucket:
                rows.append(_row(held, text, own))
            held = None if guest else (bucket, doc_id, text, own)
        yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)


def _row(held: tuple, following: str, next_sketch: np.ndarray) -> dict:
    _, doc_id, text, own = held
    edited = replace_tail(text, following)
    edited_sketch = own if edited == text else text_sketch(edited)
    return {"doc_id": doc_id, "n_chars": len(text),
            "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
            "fingerprint": encode(own), "edited_fingerprint": encode(edited_sketch),
            "near_edited": resemblance(own, edited_sketch),
            "near_next": resemblance(own, next_sketch),
            "n_shingles": distinct_count(own),
            "contained_in_edited": containment(own, edited_sketch)}


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()),
                     ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                     ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                     ("near_next", pa.float64()), ("n_shingles", pa.float64()),
                     ("contained_in_edited", pa.float64())])


def _successors(firsts: DataFrame) -> DataFrame:
    """Each bucket with the first document of the bucket after it; the last
    bucket is followed by the first one. Buckets are numbered through a coarser
    level of buckets, so no task sorts them all."""
    coarse = F.floor(F.col("bucket") / BUCKET_IDS / 16)
    inner = Window.partitionBy("coarse").orderBy("bucket")
    firsts = firsts.withColumn("coarse", coarse)
    edges = (firsts.groupBy("coarse").agg(F.min("first").alias("edge"))
             .withColumn("next_edge", F.lead("edge").over(Window.orderBy("coarse"))))
    start = firsts.agg(F.min("first")).first()[0]
    return (firsts.withColumn("next", F.lead("first").over(inner))
            .join(edges, "coarse")
            .select("bucket", F.coalesce("next", "next_edge", F.lit(start)).alias("doc_id")))


def fingerprint_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited version, and compare each document
    with its edited version and with the next document.

    The edited version replaces the last quarter of the text with as much from
    the beginning of the next document by ascending ``doc_id``; the last
    document is followed by the first. ``near_edited`` and ``near_next`` are
    estimated resemblances from 0 to 1. A null text counts as empty, and two
    texts without words are alike. Rows without a ``doc_id`` have no place in
    the order and are left out; rows that repeat one follow each other in the
    order of their texts. Other columns are ignored.
    """
    ship_package(spark)
    rows = (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"),
                                                                 F.lit("")).alias("text"))
            .where("doc_id is not null")
            .withColumn("bucket", F.floor(F.col("doc_id") / BUCKET_IDS)))
    firsts = rows.groupBy("bucket").agg(F.min("doc_id").alias("first"))
    guests = (rows.select("doc_id", "text").join(small_side(_successors(firsts)), "doc_id")
              .groupBy("bucket").agg(F.max("doc_id").alias("doc_id"), F.min("text").alias("text")))
    return (rows.select("bucket", "doc_id", "text", F.lit(False).alias("guest"))
            .union(guests.select("bucket", "doc_id", "text", F.lit(True)))
            .repartition("bucket").sortWithinPartitions("bucket", "guest", "doc_id", "text")
            .mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, "
                        "fingerprint string, edited_fingerprint string, near_edited double, "
                        "near_next double, n_shingles double, contained_in_edited double"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return fingerprint_documents(spark, read_table(spark, data_dir, "documents"))
