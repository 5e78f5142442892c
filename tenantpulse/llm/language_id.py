"""Language identification in two steps: language family, then language.

Close relatives are what confuses a language identifier, so the family is
decided first and one-versus-one linear support vector machines then separate
the languages within it. Features are the frequencies of all byte triples of
the whole text, hashed into a fixed number of slots.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.llm.common import id_remainder, slices
from tenantpulse.llm.linear import probability, train_svm
from tenantpulse.llm.words import text_bytes
from tenantpulse.session import ship_package
from tenantpulse.sources.tables import read_table

# Language families by ISO 639-1 code; a language without an entry is its own family.
FAMILIES = {"germanic": "en de nl sv da no is", "romance": "fr es it pt ro ca gl",
            "slavic": "ru uk be pl cs sk bg sr hr sl", "uralic": "fi et hu"}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

SLOTS = 4096
TRAINING_DOCUMENTS = 600
UNDETERMINED = "und"
_LOWER = bytes(range(256)).lower()


def triple_frequencies(column: pa.Array) -> np.ndarray:
    """A row of length 1 for each text: the square roots of how often each slot's
    byte triples occur in it, with a space put around texts."""
    raw, bounds = text_bytes(column)
    rows = np.zeros((len(column), SLOTS), np.float32)
    for row, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        text = b" " + raw[low:high].tobytes().translate(_LOWER) + b" "
        part = np.frombuffer(text, np.uint8).astype(np.uint32)
        if len(part) > 2:
            codes = (part[:-2] * 40503 ^ part[1:-1] * 10007 ^ part[2:] * 977) * 2654435761
            rows[row] = np.sqrt(np.bincount(codes >> np.uint32(20), minlength=SLOTS))
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 1 << 20):
        rows = [row.tobytes() for row in triple_frequencies(batch.column("text"))]
        yield pa.record_batch({"lang": batch.column("lang"), "row": pa.array(rows, pa.binary())})


def train(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> dict:
    """Fit the family and language classifiers on ``text`` and ``lang``.

    About ``per_language`` documents of each language are used, drawn by a hash
    of ``doc_id``; with a few thousand slots more do not change the result.
    """
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 20)) / (1 << 20)
    wanted = F.lit(0.0)
    for lang, count in counts.items():
        wanted = F.when(F.col("lang") == lang, per_language / count).otherwise(wanted)
    sample = (labelled.where(drawn < wanted).select("lang", "text")
              .mapInArrow(_vectors, "lang string, row binary").toArrow())
    langs = np.array(sample.column("lang").to_pylist(), dtype=object)
    rows = np.array([np.frombuffer(row, np.float32) for row in sample.column("row").to_pylist()])
    families = np.array([FAMILY_OF.get(lang, lang) for lang in langs], dtype=object)
    model = {"families": _one_versus_one(rows, families)}
    for family in sorted(set(families)):
        inside = families == family
        model[family] = _one_versus_one(rows[inside], langs[inside])
    return model


def _one_versus_one(rows: np.ndarray, labels: np.ndarray) -> tuple[list, list]:
    names = sorted(set(labels))
    machines = []
    for first, second in combinations(range(len(names)), 2):
        pair = (labels == names[first]) | (labels == names[second])
        machines.append((first, second, train_svm(rows[pair], labels[pair] == names[first])))
    return names, machines


def _decide(rows: np.ndarray, names: list, machines: list) -> tuple[np.ndarray, np.ndarray]:
    """The label with the highest mean probability over its duels, and that mean."""
    votes = np.zeros((len(rows), len(names)))
    for first, second, weights in machines:
        chance = probability(rows @ weights[:-1] + weights[-1])
        votes[:, first] += chance
        votes[:, second] += 1 - chance
    votes = votes / max(len(names) - 1, 1) if machines else votes + 1
    best = votes.argmax(axis=1)
    return best, votes[np.arange(len(rows)), best]


def _predict(model: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            rows = triple_frequencies(batch.column("text"))
            names = np.full(len(rows), UNDETERMINED, dtype=object)
            scores = np.zeros(len(rows))
            readable = np.array([any(map(str.isalpha, text or ""))
                                 for text in batch.column("text").to_pylist()], dtype=bool)
            families, machines = model["families"]
            if families:
                family, certain = _decide(rows, families, machines)
                for number, name in enumerate(families):
                    here = np.flatnonzero((family == number) & readable)
                    langs, duels = model[name]
                    best, chance = _decide(rows[here], langs, duels)
                    names[here] = np.array(langs, dtype=object)[best]
                    scores[here] = certain[here] * chance
            fields = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            yield pa.record_batch(fields | {"lang_pred": pa.array(names, pa.string()),
                                            "score": pa.array(scores, pa.float64())})

    return run


def identify_languages(spark: SparkSession, docs: DataFrame,
                       labelled: DataFrame | None = None) -> DataFrame:
    """Predict the language of every text.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (0 to 1, the
    chance of the family times that of the language in it). The classifiers
    learn from ``labelled`` (default ``docs``), rows with a ``lang`` and a
    ``text`` outside the held-out fourth of the ids. A text that is null or has
    no letter is ``und`` with score 0, and so is every text if nothing is
    labelled. Rows without a ``doc_id`` are scored like others and never learned
    from. Other columns are ignored.
    """
    ship_package(spark)
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    known = (docs if labelled is None else labelled).where(
        F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull()
        & ~held_out).select("doc_id", "text", "lang")
    model = train(known)
    return (docs.select("doc_id", held_out.alias("held_out"), "text")
            .mapInArrow(_predict(model), "doc_id long, held_out boolean, lang_pred string, "
                        "score double"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(spark, read_table(spark, data_dir, "documents"))
