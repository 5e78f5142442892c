"""Find benchmark items inside training documents.

Test items are short and documents can be a thousand times longer, so their
plain similarity says nothing; what counts is containment, the share of an
item's five-word shingles that a document has. MinHash sketches are kept of the
items only, with a length that follows from the item's size: an item of ``n``
shingles of which a document has ``t n`` always shares one of any
``n - t n + 1`` of them, so small items are never missed. Larger items keep
``SKETCH_LIMIT`` minima, which miss a leak with a probability below 10**-19.
Documents too small to hold enough of an item are not paired with it. Documents
that hit a sketch are then checked on all shingles.

Everything runs in DataFrame operations. Words are runs of letters and digits
in lower case, so punctuation around a passage does not hide it. Texts with
fewer than five words count as one shingle and match only as a whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantpulse.llm.common import free_name, small_side
from tenantpulse.plans.common import materialize
from tenantpulse.session import new_run_dir
from tenantpulse.sources.tables import read_table

MIN_PERCENT = 75
SKETCH_LIMIT = 32
SHINGLE_WORDS = 5


def _shingles(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per position: the kept columns, ``places`` (how many there are)
    and the hash of the five words that begin there."""
    found = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    places = F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(1))
    word = [F.get("words", F.col("place") + i) for i in range(SHINGLE_WORDS)]
    return (rows.select(*keep, found.alias("words")).where(F.size("words") > 0)
            .select(*keep, "words", places.alias("places"),
                    F.explode(F.sequence(F.lit(0), places - 1)).alias("place"))
            .select(*keep, "places", F.xxhash64(*word).alias("shingle")))


def find_leaks(spark: SparkSession, docs: DataFrame, items: DataFrame,
               min_percent: int = MIN_PERCENT) -> DataFrame:
    """The benchmark items that each text contains.

    ``docs`` needs ``text``, ``items`` needs ``item_id`` and ``text``. Returns
    ``text_key`` (``xxhash64`` of the text, so copies are checked once),
    ``item_id``, ``shared`` and ``n_shingles`` of the item, for every pair in
    which the text has at least ``min_percent`` of the item's distinct shingles.
    Null or wordless texts contain nothing and are contained in nothing; items
    that repeat an id count as one item with all their shingles.
    """
    folder = new_run_dir(spark, "decontamination")
    whole = _shingles(items.where("item_id is not null"), "item_id").select(
        "item_id", "shingle").distinct()
    ranked = (whole.withColumn("n", F.count("*").over(Window.partitionBy("item_id")))
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("item_id").orderBy("shingle")))
              .withColumn("needed", F.ceil(F.col("n") * min_percent / 100)))
    ranked = materialize(spark, ranked, os.path.join(folder, "items"))
    sketches = ranked.where(F.col("rank") <= F.least(F.col("n") - F.col("needed") + 1,
                                                     F.lit(SKETCH_LIMIT)))

    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
    hits = (_shingles(texts, "text_key").join(small_side(sketches), "shingle")
            .where("places >= needed").select("text_key").distinct())
    hits = materialize(spark, hits, os.path.join(folder, "hits"))
    likely = texts.join(small_side(hits), "text_key", "left_semi")
    return (_shingles(likely, "text_key").select("text_key", "shingle")
            .join(small_side(ranked.select("item_id", "shingle", "n")), "shingle")
            .distinct().groupBy("text_key", "item_id")
            .agg(F.count("*").alias("shared"), F.first("n").alias("n_shingles"))
            .where(F.col("shared") * 100 >= F.col("n_shingles") * min_percent))


def leaking_documents(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Each document with each benchmark item that it contains: ``doc_id``,
    ``item_id``, ``shared``, ``n_shingles`` and ``containment`` (0 to 1). Rows
    that repeat a ``doc_id`` or lack one are listed like others."""
    leaks = materialize(spark, find_leaks(spark, docs, items), new_run_dir(spark, "leaking-texts") + "/leaks")
    names = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    return names.join(small_side(leaks), "text_key").select(
        "doc_id", "item_id", "shared", "n_shingles",
        (F.col("shared") / F.col("n_shingles")).alias("containment"))


def drop_leaking(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, all columns kept."""
    leaks = find_leaks(spark, docs, items).select("text_key").distinct()
    leaks = materialize(spark, leaks, new_run_dir(spark, "leaking-texts") + "/keys")
    key = free_name(docs, "text_key")
    return (docs.withColumn(key, F.xxhash64("text"))
            .join(small_side(leaks.toDF(key)), key, "left_anti").select(docs.columns))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that contain a benchmark item."""
    return leaking_documents(spark, read_table(spark, data_dir, "documents"),
                             read_table(spark, data_dir, "benchmark"))
