"""Toxicity scores from weak supervision.

Many simple voters, word lexicons and text patterns, say whether a document is
toxic. None is right all the time and some copy each other. A generative label
model estimates how often each fires on toxic and on clean documents and how
far they agree beyond that, and combines them into a posterior label. A linear
classifier over words and word beginnings is trained on these posteriors and
scores whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.llm.common import id_remainder, slices, small_side
from tenantpulse.llm.words import LETTERS, distinct, hash_spans, text_bytes, word_spans
from tenantpulse.session import ship_package
from tenantpulse.sources.tables import read_table

# Common insults, one voter for each language.
LEXICONS = {
    "en": "idiot moron stupid scum trash loser pathetic worthless disgusting dumb jerk",
    "de": "idiot dummkopf trottel abschaum arschloch vollidiot schwachkopf widerlich",
    "fr": "idiot imbécile crétin débile ordure connard salaud abruti",
    "es": "idiota imbécil estúpido basura asqueroso cretino tonto escoria",
}
PATTERNS = {
    "shouting": r"(?:\b[A-Z]{3,}\b\W+){5}",
    "exclaiming": r"!{2,}",
    "addressing": r"(?i)\b(?:you are|you're|du bist|tu es|eres)\s+(?:such |so |an? |ein |un |una |une )",
}
SLOT_BITS = 31
BEGINNINGS = (4, 5, 6)
TRAINING_DOCUMENTS = 12_000
MOST_FEATURES = 2_000
LEARNED_LEXICONS = 24
THRESHOLD = 0.7
LEAST_LIFT = 20
_LOWER = bytes(range(256)).lower()


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of every word and of its first four to six bytes, with the row of
    the text that each is from."""
    raw, bounds = text_bytes(column)
    slots, rows = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for low, part, starts, ends in word_spans(raw, bounds, LETTERS):
        lower = np.frombuffer(part.tobytes().translate(_LOWER), np.uint8)
        row = np.searchsorted(bounds, starts + low, side="right") - 1
        slots.append(_slot(hash_spans(lower, starts, ends), 0))
        rows.append(row)
        for length in BEGINNINGS:
            longer = np.flatnonzero(ends - starts >= length)
            begin = starts[longer]
            slots.append(_slot(hash_spans(lower, begin, begin + length), length))
            rows.append(row[longer])
    return np.concatenate(slots), np.concatenate(rows)


def _slot(hashes: np.ndarray, kind: int) -> np.ndarray:
    return ((hashes + np.uint64(kind << 60)) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def _word_slots(words: str) -> np.ndarray:
    return text_features(pa.array([words]))[0][:len(words.split())]


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    patterns = [re.compile(pattern) for pattern in PATTERNS.values()]
    for batch in slices(batches, "text", 1 << 21):
        slots, rows = text_features(batch.column("text"))
        found = distinct(rows << SLOT_BITS | slots)
        bounds = np.searchsorted(found, np.arange(batch.num_rows + 1) << SLOT_BITS)
        own = (found & (1 << SLOT_BITS) - 1).astype(np.int32)
        fired = [[bool(pattern.search(text or "")) for pattern in patterns]
                 for text in batch.column("text").to_pylist()]
        yield pa.record_batch({
            "toxic": batch.column("toxic"),
            "slots": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(own)),
            "patterns": pa.array(fired, pa.list_(pa.bool_()))})


def telling_features(slots: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Slots, ascending, that toxic documents have ``LEAST_LIFT`` times as often
    as clean ones and too often for chance (likelihood ratio over 25); the
    strongest ``MOST_FEATURES``."""
    bad = toxic[rows]
    used, inside = np.unique(slots[bad], return_counts=True)
    used, inside = used[inside > 2], inside[inside > 2].astype(float)
    if not len(used):
        return used
    outside = np.bincount(_positions(used, slots[~bad])[1], minlength=len(used)).astype(float)
    share, total = toxic.mean(), inside + outside
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (inside * np.log(inside / (total * share)) + np.where(
            outside > 0, outside * np.log(outside / (total * (1 - share))), 0))
    ratio[inside * (1 - share) < LEAST_LIFT * (outside + 0.1) * share] = 0
    best = np.argsort(-ratio, kind="stable")[:MOST_FEATURES]
    return np.sort(used[best[ratio[best] > 25]])


def _positions(chosen: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``slots`` are among the ascending ``chosen``, and where there. A
    small table of the last 16 bits rules most of them out."""
    if not len(chosen):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    possible = np.zeros(1 << 16, bool)
    possible[chosen & 0xFFFF] = True
    some = np.flatnonzero(possible[slots & 0xFFFF])
    place = np.minimum(np.searchsorted(chosen, slots[some]), len(chosen) - 1)
    same = chosen[place] == slots[some]
    return some[same], place[same]


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 25) -> np.ndarray:
    """The chance that each document is toxic, from voters that fire or not.

    Expectation maximization over how often each voter fires on toxic and on
    clean documents. Voters that fire together more than the labels explain are
    correlated; each one's evidence is divided by the sum of its correlations,
    so that copies of one voter count once.
    """
    votes, chance = votes.astype(float), start.astype(float)
    for _ in range(rounds):
        on_toxic = (chance @ votes + 0.1) / (chance.sum() + 0.2)
        on_clean = ((1 - chance) @ votes + 0.1) / ((1 - chance).sum() + 0.2)
        rest = votes - np.outer(chance, on_toxic) - np.outer(1 - chance, on_clean)
        rest /= np.sqrt((rest**2).sum(axis=0)) + 1e-9
        weight = 1 / np.maximum(np.maximum(rest.T @ rest, 0).sum(axis=0), 1)
        fired = np.log(on_toxic / on_clean) * weight
        silent = np.log((1 - on_toxic) / (1 - on_clean)) * weight
        prior = np.clip(chance.mean(), 1e-4, 1 - 1e-4)
        odds = np.log(prior / (1 - prior)) + votes @ fired + (1 - votes) @ silent
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def _logistic(rows: np.ndarray, target: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Non-negative weights and a bias for probabilities ``target``; both
    classes weigh the same (Adam on the logistic loss)."""
    share = target / max(target.sum(), 1e-9) + (1 - target) / max((1 - target).sum(), 1e-9)
    weights = np.zeros(rows.shape[1] + 1, np.float32)
    weights[-1] = -2
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights[:-1] + weights[-1], -30, 30)))
        error = (share * (chance - target)).astype(np.float32)
        slope = np.append(error @ rows, error.sum()) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame,
          documents: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, np.ndarray, float]:
    """Slots, weights and bias of the classifier.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``. At most about ``documents`` labels are used, a third of them toxic
    where there are enough, drawn by a hash of ``doc_id`` before any text is read.
    """
    counts = {row[0]: row[1] for row in labels.groupBy("toxic").count().collect()}
    if not counts.get(1) or not counts.get(0):
        return np.zeros(0, np.int64), np.zeros(0, np.float32), -5.0
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 20)) / (1 << 20)
    limit = F.when(F.col("toxic") == 1, documents / 3 / counts[1]).otherwise(
        documents * 2 / 3 / counts[0])
    sample = (docs.select("doc_id", "text").join(small_side(labels.where(drawn < limit)), "doc_id")
              .select("toxic", "text").mapInArrow(
        _training_rows, "toxic int, slots array<int>, patterns array<boolean>")
        .toArrow().combine_chunks())
    toxic = sample.column("toxic").to_numpy() == 1
    if toxic.all() or not toxic.any():
        return np.zeros(0, np.int64), np.zeros(0, np.float32), -5.0
    lists = sample.column("slots").combine_chunks()
    slots = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(toxic)), np.diff(lists.offsets.to_numpy()))
    chosen = telling_features(slots, rows, toxic)

    hit, place = _positions(chosen, slots)
    fired = np.zeros((len(toxic), LEARNED_LEXICONS + len(LEXICONS)), bool)
    fired[rows[hit], place % LEARNED_LEXICONS] = True
    for number, words in enumerate(LEXICONS.values()):
        known = _positions(np.sort(_word_slots(words)), slots)[0]
        fired[rows[known], LEARNED_LEXICONS + number] = True
    patterns = np.array(sample.column("patterns").to_pylist(), bool)
    chance = label_model(np.hstack([fired, patterns, toxic[:, None]]), toxic)

    features = np.zeros((len(toxic), len(chosen)), np.float32)
    features[rows[hit], place] = 1
    return chosen, *_logistic(features, chance)


def _score(chosen: np.ndarray, weights: np.ndarray, bias: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 21):
            slots, rows = text_features(batch.column("text"))
            hit, place = _positions(chosen, slots)
            found = distinct(rows[hit] * len(chosen) + place)
            total = np.bincount(found // max(len(chosen), 1), weights[found % max(len(chosen), 1)],
                                minlength=batch.num_rows)
            score = 1 / (1 + np.exp(-np.clip(total + bias, -30, 30)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                                   "score": pa.array(score, pa.float64()),
                                   "predicted": pa.array((score >= THRESHOLD).astype(np.int32))})

    return run


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher for
    toxic) and ``predicted`` (1 from ``THRESHOLD``).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); labels of the held-out
    third of the ids and null labels are not used. Null and empty texts have no
    words and get the lowest score. Without labels of both kinds all texts
    score near 0. Other columns are ignored.
    """
    ship_package(spark)
    held_out = F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False))
    known = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out).select(
        "doc_id", F.col("toxic").cast("int"))
    model = train(docs, known)
    return docs.select("doc_id", held_out.alias("held_out"), "text").mapInArrow(
        _score(*model), "doc_id long, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return score_toxicity(spark, read_table(spark, data_dir, "documents"),
                          read_table(spark, data_dir, "labels"))
