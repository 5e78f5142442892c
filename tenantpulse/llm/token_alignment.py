"""Which tokens of one tokenizer cover the same text as which of another.

Two tokenizers cut a text at different places. Here a byte-level tokenizer (A)
and a SentencePiece one (B) are laid over the same bytes: places where tokens of
both end cut the text into groups, and every pair of tokens that share a byte is
a link. Counts of linked ids over a whole corpus say which tokens stand for each
other, for example to carry embeddings over to a new vocabulary.

Where a token ends comes from the tokenizers' own spans: character offsets of A
and the spans in B's SentencePieceText. Spans only tell whole characters, so the
ends of tokens inside a character (and of byte tokens) are set by counting the
bytes that each token stands for.

No token reaches over the start of a spaced word, so each different word of a
batch is aligned once. Each batch of texts is kept as lists of its words and of
the words' links, without the texts. Corpus-wide counts then go back to the
batches by a join on id pairs, of which a batch names each once, so frequent
pairs are no hot keys and nothing passes through the driver. A batch is kept in
many short rows, and one batch at a time is put together again, so memory does
not grow with the number of batches that a task reads or writes.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.llm.common import slices
from tenantpulse.llm.spaced_words import spaced_words
from tenantpulse.plans.common import materialize
from tenantpulse.session import new_run_dir, ship_package
from tenantpulse.sources.tables import read_table

SPACE = "▁"
RUN = 64
ANCHOR = "x"
ALIGNED_AT_ONCE = 1 << 19
ROW_VALUES = 1 << 13


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the other bytes for characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(byte): byte for byte in plain} | {chr(256 + at): byte for at, byte in enumerate(rest)}


class Side:
    """Tokens laid over a run of bytes: their ids, and where each ends."""

    def __init__(self, ids: list[int], ends: np.ndarray, inside: np.ndarray, bytes_of: list[bytes]):
        """``ends`` are those of whole characters; where ``inside`` is set, the
        token ends within a character and its own bytes are counted instead."""
        self.ids = np.array(ids, np.int64)
        parts = [bytes_of[i] for i in ids]
        counted = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        self.ends = np.where(inside, counted, ends)
        self.text = b"".join(parts)


def word_runs(words: list[str]) -> list[str]:
    """Words joined to runs that encode like the words alone. A word that ends in
    white space would join the next one, so it ends its run."""
    cuts = {at for at, word in enumerate(words, 1) if word[-1].isspace()}
    cuts = sorted(cuts.union(range(0, len(words), RUN), [len(words)]))
    return ["".join(words[start:end]) for start, end in zip(cuts, cuts[1:])]


def write_groups(a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray) -> list[str]:
    """Each group's ids in writing; pairs of single tokens are written once each."""
    groups = np.empty(len(to_a) - 1, object)
    single = (np.diff(to_a) == 1) & (np.diff(to_b) == 1)
    pairs, which = np.unique(a[to_a[:-1][single]] << 32 | b[to_b[:-1][single]], return_inverse=True)
    groups[single] = np.array([f"{pair >> 32}|{pair & 0xFFFFFFFF}" for pair in pairs.tolist()], object)[which]
    names_a, names_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
    rest = ~single
    groups[rest] = [",".join(names_a[i:j]) + "|" + ",".join(names_b[k:m]) for i, j, k, m in zip(
        *(cut.tolist() for cut in (to_a[:-1][rest], to_a[1:][rest], to_b[:-1][rest], to_b[1:][rest])))]
    return groups.tolist()


class Aligner:
    """Aligns words with their leading space under both tokenizers."""

    def __init__(self, byte_level_path: str, pieces_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_level_path)
        self.a.encode_special_tokens = True
        alphabet = byte_alphabet()
        with open(byte_level_path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            if all(char in alphabet for char in token):
                self.a_bytes[number] = bytes(alphabet[char] for char in token)
        self.b = SentencePieceProcessor(model_file=pieces_path)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(number) else piece.replace(SPACE, " ").encode()
            for number, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.anchor = len(self.b.encode(ANCHOR))

    def byte_level(self, runs: list[str], raw: bytes) -> Side:
        """Tokens of A; offsets count characters from the start of each run."""
        found = self.a.encode_batch(runs, add_special_tokens=False)
        ids = [number for tokens in found for number in tokens.ids]
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(tokens.offsets for tokens in found)),
                            np.int64, 2 * len(ids)).reshape(-1, 2)
        lows = np.cumsum([0, *map(len, runs)])[:-1]
        spans += np.repeat(lows, np.fromiter(map(len, found), np.int64, len(found)))[:, None]
        data = np.frombuffer(raw, np.uint8)
        places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        inside = np.append(spans[1:, 0] < spans[:-1, 1], False)
        return Side(ids, places[spans[:, 1]], inside[:len(ids)], self.a_bytes)

    def pieces(self, runs: list[str]) -> Side:
        """Tokens of B; spans count bytes. Each run stands behind a word of its own,
        so that all its spaces are in the text."""
        ids, ends, low = [], [np.zeros(1, np.int64)], 0
        for run in runs:
            found = self.b.encode(ANCHOR + run, return_type="proto").pieces
            ids += [piece.id for piece in found][self.anchor:]
            ends.append(np.array([piece.end for piece in found][self.anchor:], np.int64) + low - len(ANCHOR))
            low = int(ends[-1][-1])
        ends = np.concatenate(ends)
        return Side(ids, ends[1:], ends[1:] == ends[:-1], self.b_bytes)

    def align(self, words: list[str]) -> dict[str, np.ndarray | list[str]]:
        """For each word its number of tokens, groups and links and its groups in
        writing; the links of all words in order, and which words can't be aligned
        because their tokens stand for other bytes."""
        raw = "".join(words).encode()
        bounds = np.cumsum([0, *(len(word.encode()) for word in words)])
        runs = word_runs(words)
        a, b = self.byte_level(runs, raw), self.pieces(runs)
        if a.text != raw or b.text != raw:
            return self._without_misfits(words)
        ends = np.union1d(a.ends, b.ends)
        of_a, of_b = np.searchsorted(a.ends, ends), np.searchsorted(b.ends, ends)
        cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
        to_a = np.append(0, np.searchsorted(a.ends, cuts) + 1)
        to_b = np.append(0, np.searchsorted(b.ends, cuts) + 1)
        groups = write_groups(a.ids, b.ids, to_a, to_b)
        of_word = np.searchsorted(cuts, bounds, side="right").tolist()
        return {"n_a": np.diff(np.searchsorted(a.ends, bounds, side="right")),
                "n_b": np.diff(np.searchsorted(b.ends, bounds, side="right")),
                "n_groups": np.diff(of_word),
                "n_links": np.diff(np.searchsorted(ends, bounds, side="right")),
                "groups": [";".join(groups[i:j]) for i, j in zip(of_word, of_word[1:])],
                "links": a.ids[of_a] << 32 | b.ids[of_b],
                "misfit": np.zeros(len(words), bool)}

    def align_all(self, words: list[str]) -> dict[str, np.ndarray | list[str]]:
        """``align`` for any number of words, about ``ALIGNED_AT_ONCE`` characters at a
        time, as the tokenizers' own results take far more memory than what is kept."""
        part = np.cumsum([0, *map(len, words)])[:-1] // ALIGNED_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(words)]
        found = [self.align(words[start:end]) for start, end in zip(cuts, cuts[1:])]
        return {name: list(chain.from_iterable(one[name] for one in found)) if name == "groups"
                else np.concatenate([one[name] for one in found]) for name in found[0]}

    def _without_misfits(self, words: list[str]) -> dict[str, np.ndarray | list[str]]:
        """Align the other words; those whose tokens stand for other bytes get none."""
        fits = np.array([self._fits(word) for word in words])
        found = self.align([word for word, fit in zip(words, fits) if fit])
        full = {"links": found["links"], "misfit": ~fits}
        for name in ("n_a", "n_b", "n_groups", "n_links"):
            full[name] = np.zeros(len(words), np.int64)
            full[name][fits] = found[name]
        groups = iter(found["groups"])
        full["groups"] = [next(groups) if fit else "" for fit in fits]
        return full

    def _fits(self, word: str) -> bool:
        raw = word.encode()
        a = self.a.encode(word, add_special_tokens=False).ids
        b = self.b.encode(ANCHOR + word)[self.anchor:]
        return (b"".join(map(self.a_bytes.__getitem__, a)) == raw
                and b"".join(map(self.b_bytes.__getitem__, b)) == raw)


@lru_cache(maxsize=1)
def load_aligner(byte_level_path: str, pieces_path: str) -> Aligner:
    """The worker's aligner for two tokenizer files, loaded once."""
    return Aligner(byte_level_path, pieces_path)


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` that end before ``ends``."""
    total = np.concatenate([[0], np.cumsum(values)])
    return np.diff(total[np.concatenate([[0], ends])])


PER_TEXT = ("n_a", "n_b", "n_groups", "n_links")
LISTS = {"words": pa.int32(), "links": pa.int32(), "sizes": pa.int32(), "pairs": pa.int64(), "counts": pa.int64()}
BATCH_SCHEMA = ("batch long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, "
                "groups_sha256 string, start int, words array<int>, links array<int>, sizes array<int>, "
                "pairs array<long>, counts array<long>")


def _rows(batch: int, kind: pa.DataType, cells: dict[str, pa.Array]) -> pa.RecordBatch:
    """Rows of a batch that have only some of the columns."""
    schema = pa.schema([("batch", pa.int64()), ("doc_id", kind), *((name, pa.int64()) for name in PER_TEXT),
                        ("groups_sha256", pa.string()), ("start", pa.int32()),
                        *((name, pa.list_(values)) for name, values in LISTS.items())])
    size = len(next(iter(cells.values())))
    cells = {"batch": pa.array(np.full(size, batch)), **cells}
    return pa.record_batch([cells.get(field.name, pa.nulls(size, field.type)) for field in schema], schema=schema)


def _lists(name: str, bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, LISTS[name]))


def _align_batch(aligner: Aligner, batch: int, doc_ids: pa.Array,
                 texts: list[str | None]) -> Iterator[pa.RecordBatch]:
    """A row per text with its words as numbers, then the links of these words and the
    batch's linked pairs, each in rows of at most ``ROW_VALUES`` words or pairs."""
    numbers: dict[str, int] = {}
    rows = [np.array([numbers.setdefault(word, len(numbers)) for words in (spaced_words(text) if text else ())
                      for word in words], np.int32) for text in texts]
    found = aligner.align_all(list(numbers))
    groups, digests = found["groups"], []
    for at, words in enumerate(rows):
        if found["misfit"][words].any():
            rows[at] = words[:0]
        written = ";".join(map(groups.__getitem__, rows[at].tolist()))
        digests.append(hashlib.sha256(written.encode()).hexdigest() if written else "")
    words, word_ends = np.concatenate(rows), np.cumsum(list(map(len, rows)))
    yield _rows(batch, doc_ids.type, {
        "doc_id": doc_ids, **{name: pa.array(_sums(found[name][words], word_ends)) for name in PER_TEXT},
        "groups_sha256": pa.array(digests, pa.string()), "words": _lists("words", np.append(0, word_ends), words)})
    pairs, links = np.unique(found["links"], return_inverse=True)
    times = np.bincount(words, minlength=len(numbers))
    counts = np.zeros(len(pairs), np.int64)
    np.add.at(counts, links, np.repeat(times, found["n_links"]))
    cuts = np.append(np.arange(0, len(numbers), ROW_VALUES), len(numbers))
    yield _rows(batch, doc_ids.type, {
        "start": pa.array(cuts[:-1], pa.int32()), "sizes": _lists("sizes", cuts, found["n_links"]),
        "links": _lists("links", np.append(0, np.cumsum(found["n_links"]))[cuts], links)})
    cuts = np.append(np.arange(0, len(pairs), ROW_VALUES), len(pairs))
    yield _rows(batch, doc_ids.type, {
        "start": pa.array(cuts[:-1], pa.int32()), "pairs": _lists("pairs", cuts, pairs),
        "counts": _lists("counts", cuts, counts)})


def _aligned(byte_level_path: str, pieces_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(byte_level_path, pieces_path)
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in slices(batches, "text"):
            yield from _align_batch(aligner, next(numbers), batch.column("doc_id"), batch.column("text").to_pylist())

    return run


def _values(column: pa.ChunkedArray) -> np.ndarray:
    """The values of a list column in one array."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _text_totals(rows: pa.Table, known: pa.Table) -> pa.Table:
    """Put a batch together again: a row per text, with sums of its links' counts.
    ``known`` has these by the place of each pair; other pairs count nothing."""
    texts = rows.filter(pc.is_valid(rows["words"]))
    parts = rows.filter(pc.is_valid(rows["links"])).sort_by("start")
    links, link_ends = _values(parts["links"]), np.cumsum(_values(parts["sizes"]), dtype=np.int64)
    words, word_ends = _values(texts["words"]), np.cumsum(pc.list_value_length(texts["words"]).to_numpy(), dtype=np.int64)
    out = {name: texts[name] for name in ("doc_id", *PER_TEXT)}
    for name, field in (("n_best", "best"), ("count_sum", "total")):
        values = np.zeros(links.max(initial=-1) + 1, np.int64)
        values[known["place"].to_numpy()] = known[field].to_numpy()
        out[name] = pa.array(_sums(_sums(values[links], link_ends)[words], word_ends))
    return pa.table(out | {"groups_sha256": texts["groups_sha256"]})


def align_tokenizers(spark: SparkSession, docs: DataFrame, byte_level_path: str | None = None,
                     pieces_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Align both tokenizers on every text of ``docs`` (``doc_id``, ``text``).

    Returns a row per text and the corpus-wide table of linked ids (``a_id``,
    ``b_id``, ``total``, and ``best`` where no other A id is linked more often with
    this B id). A text's row has ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links``, the number ``n_best`` of its links that are best, the sum
    ``count_sum`` of its links' totals, and a SHA-256 of its groups as written in
    decimal ids (``a1,a2|b1;a3|b2,b3``).

    Null and empty texts, and texts whose tokens stand for other bytes than a space
    and the text (such as those with a U+2581), have no tokens: zeros and an empty
    string. Each row is counted, so repeated rows and null ids are too; other
    columns are ignored; an empty table gives empty ones. A worker holds about
    8 MB of texts, or one longer text, at a time.
    """
    ship_package(spark)
    folder = new_run_dir(spark, "token-alignment")
    kind = docs.schema["doc_id"].dataType.simpleString()
    batches = materialize(
        spark, docs.select("doc_id", "text").mapInArrow(
            _aligned(byte_level_path or default_tokenizer("byte_bpe_50k.json"),
                     pieces_path or default_tokenizer("piece_bpe_32k.model")),
            BATCH_SCHEMA.format(kind=kind)),
        os.path.join(folder, "batches"))
    named = batches.where(F.col("pairs").isNotNull()).select(
        "batch", "start", F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "own")).select(
        "batch", (F.col("start") + F.col("at")).alias("place"), F.col("own.pairs").alias("pair"),
        F.col("own.counts").alias("count"))
    totals = (named.groupBy("pair").agg(F.sum("count").alias("total")).where("total > 0")
              .withColumn("b_id", F.col("pair").bitwiseAND(0xFFFFFFFF)))
    highest = totals.groupBy("b_id").agg(F.max("total").alias("highest"))
    links = materialize(
        spark, totals.join(highest, "b_id").select(
            "pair", F.shiftright("pair", 32).alias("a_id"), "b_id", "total",
            (F.col("total") == F.col("highest")).alias("best")),
        os.path.join(folder, "links"))
    known = named.join(links, "pair").select(
        F.col("batch").alias("of_batch"), "place", "total", F.col("best").cast("int").alias("best"))
    per_text = batches.where(F.col("pairs").isNull()).drop("pairs", "counts").groupBy("batch").cogroup(
        known.groupBy("of_batch")).applyInArrow(
        _text_totals, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                      "count_sum long, groups_sha256 string")
    return per_text, links.drop("pair")


def default_tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokenizer cut every document."""
    return align_tokenizers(spark, read_table(spark, data_dir, "documents"))[0]
