"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last one returns the token ids of every
piece of them and where they go in the training sequences. Stages are written as Parquet and read
again before the next, so no stage repeats the work of an earlier one, and a failed run goes on
after its last finished stage if it is given the same folder again.

Documents are told apart by ``doc_id``: what a stage drops under an id goes with all rows of that
id. Rows without an id are only dropped for what their own text holds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.llm import decontamination, language_id, ngram_join, packing, secret_scan
from tenantpulse.llm.common import small_side
from tenantpulse.plans.common import materialize
from tenantpulse.session import new_run_dir
from tenantpulse.sources.tables import read_table
from tenantpulse.streaming.common import exists

LEAST_LANGUAGE_SCORE = 0.5


def _without(spark: SparkSession, docs: DataFrame, ids: DataFrame, stage: str) -> DataFrame:
    """The documents whose id is not among ``ids``; rows without an id stay."""
    ids = materialize(spark, ids.select("doc_id").where("doc_id is not null").distinct(),
                      os.path.join(new_run_dir(spark, stage), "dropped"))
    return docs.join(small_side(ids), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those for which no language is likelier
    than all others together."""
    found = language_id.identify_languages(spark, docs)
    unclear = (F.col("lang_pred") == language_id.UNDETERMINED) | (F.col("score") < LEAST_LANGUAGE_SCORE)
    return _without(spark, docs, found.where(unclear), "known-languages")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    found = ngram_join.ngram_jaccard_join(spark, docs)
    return _without(spark, docs, found.where("doc_id <> component_id"), "near-copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    return decontamination.drop_leaking(spark, docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document but replace the secrets in its text."""
    return secret_scan.mask_secrets(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packing.pack_documents(spark, docs)


STAGES = [
    ("known languages", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table; ``folder`` keeps what each returns."""
    folder = folder or new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        finished = exists(spark, os.path.join(path, "_SUCCESS"))
        docs = spark.read.parquet(path) if finished else materialize(spark, stage(spark, docs, data_dir), path)
    return docs
