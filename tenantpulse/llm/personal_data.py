"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact patterns find what is written as expected. A character-level
bidirectional LSTM with CRF transitions, trained on those spans, adds what is
written a little differently. It reads overlapping windows; each character takes
its tag from the window in whose middle it lies, and runs of equal tags become
spans across window borders. No kind can do without a digit or an ``@``, so only
windows that have one are decoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.llm.common import slices
from tenantpulse.llm.tagger import decode, fit, new_model
from tenantpulse.session import ship_package
from tenantpulse.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# An address is looked for around each @, and numbers from where their digits begin,
# so that long unbroken texts take no longer than others of their size.
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
NEEDED = r"[0-9@]"
WINDOW, STEP = 64, 32
LEAST_LENGTH = 7
TRAINING_DOCUMENTS = 20_000
TRAINING_WINDOWS = 6_000
SPANS = "array<struct<start:int,order:int,end:int,base:boolean>>"

# Symbols the tagger tells apart: these characters, then digits, letters a-f,
# other small letters, capitals, other characters, and places outside the text.
_MARKS = "@.-+() _%:=/\"'\n"
_SYMBOLS = np.full(256, len(_MARKS) + 4, np.uint8)
for _code in range(128):
    _char = chr(_code)
    _SYMBOLS[_code] = (_MARKS.index(_char) if _char in _MARKS else len(_MARKS) + (
        0 if _char.isdigit() else 1 if _char in "abcdef" else 2 if _char.islower()
        else 3 if _char.isupper() else 4))
OUTSIDE = len(_MARKS) + 5


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _valid(kind: str, match: str) -> bool:
    digits = re.sub(r"[^0-9]", "", match)
    if kind == "ip":
        return all(int(part.lstrip("0")[:4] or 0) <= 255 for part in match.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return 10 <= len(digits) <= 15


def _email_spans(text: str) -> Iterator[tuple[int, int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(MAILBOX))
        host = MAIL_HOST.match(text, at) if start < at else None
        free = host.end() if host else at + 1
        if host:
            yield start, KINDS.index("email"), free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, order of the kind, end)`` of every valid match, in order."""
    numbers = ((match.start(), KINDS.index(kind), match.end()) for kind, pattern in PATTERNS.items()
               for match in pattern.finditer(text) if _valid(kind, match[0]))
    return sorted([*_email_spans(text), *numbers])


def _windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """First characters of the windows that hold a digit or ``@``, and their
    symbols. Windows begin half a step before the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _SYMBOLS[np.minimum(codes, 255)]
    telling = np.flatnonzero((symbols == 0) | (symbols == len(_MARKS))) + STEP // 2
    numbers = np.unique(np.concatenate([telling // STEP, telling // STEP - 1]))
    starts = numbers * STEP - STEP // 2
    padded = np.pad(symbols, (WINDOW, WINDOW), constant_values=OUTSIDE)
    return starts, padded[starts[:, None] + np.arange(WINDOW) + WINDOW]


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = []
        for text in batch.column("text").filter(
                pc.match_substring_regex(batch.column("text"), NEEDED)).to_pylist():
            tags = np.zeros(len(text) + 2 * WINDOW, np.uint8)
            for start, order, end in reversed(pattern_spans(text)):
                tags[start + WINDOW:end + WINDOW] = order + 1
            starts, symbols = _windows(text)
            rows += [(one.tobytes(), tags[start + WINDOW:start + 2 * WINDOW].tobytes())
                     for start, one in zip(starts.tolist(), symbols)]
        yield pa.record_batch({"symbols": pa.array([row[0] for row in rows], pa.binary()),
                               "tags": pa.array([row[1] for row in rows], pa.binary())})


def train_tagger(docs: DataFrame, documents: int = TRAINING_DOCUMENTS,
                 windows: int = TRAINING_WINDOWS) -> dict | None:
    """Fit the tagger to the pattern spans of about ``documents`` texts, drawn by
    a hash, and at most ``windows`` windows of them; None if they have none."""
    share = documents / max(docs.count(), 1)
    drawn = F.pmod(F.xxhash64("text", F.lit(3)), F.lit(1 << 20)) / (1 << 20) < share
    sample = (docs.where(F.col("text").isNotNull() & drawn).select("text")
              .mapInArrow(_training_windows, "symbols binary, tags binary")
              .orderBy(F.xxhash64("symbols", "tags")).limit(windows).toArrow())
    if not sample.num_rows:
        return None
    symbols, tags = (np.frombuffer(b"".join(sample.column(name).to_pylist()), np.uint8)
                     .reshape(-1, WINDOW).astype(np.int64) for name in ("symbols", "tags"))
    return fit(new_model(OUTSIDE + 1, len(KINDS) + 1, 16), symbols, tags)


def _tag_runs(tags: np.ndarray) -> list[tuple[int, int, int]]:
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    return [(int(a), int(tags[a]) - 1, int(b)) for a, b in zip(edges[:-1], edges[1:]) if tags[a]]


def _find(model: dict | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 22):
            texts = batch.column("text")
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            rows = np.flatnonzero(pc.match_substring_regex(texts, NEEDED).fill_null(False)
                                  .to_numpy(zero_copy_only=False))
            held = [(row, texts[row].as_py()) for row in rows.tolist()]
            views = [_windows(text) for _, text in held]
            tags = _decode_all(model, [symbols for _, symbols in views])
            for (row, text), (starts, _), own in zip(held, views, tags):
                base = pattern_spans(text)
                spans = [(*span, True) for span in base]
                if len(own):
                    spans += [(*span, False) for span in _added(text, starts, own, base)]
                found[row] = [dict(zip(("start", "order", "end", "base"), span))
                              for span in sorted(spans)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "spans": pa.array(found, _SPAN_TYPE)})

    return run


_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("order", pa.int32()),
                                 ("end", pa.int32()), ("base", pa.bool_())]))


def _decode_all(model: dict | None, symbols: list[np.ndarray], most: int = 4096) -> list[np.ndarray]:
    """Tags of all texts' windows, ``most`` windows at a time."""
    if model is None or not symbols:
        return [np.zeros((0, WINDOW), np.int64)] * len(symbols)
    together = np.concatenate(symbols)
    tags = np.concatenate([decode(model, together[at:at + most])
                           for at in range(0, len(together), most)])
    return np.split(tags, np.cumsum([len(one) for one in symbols])[:-1])


def _added(text: str, starts: np.ndarray, tags: np.ndarray, base: list) -> list[tuple]:
    """Tagged spans that no pattern span touches, without blanks at their ends."""
    whole = np.zeros(len(text) + 2 * WINDOW, np.int64)
    middle = np.arange(STEP // 2, STEP // 2 + STEP)
    whole[starts[:, None] + middle + WINDOW] = tags[:, middle]
    taken = np.zeros(len(text) + 1, bool)
    for start, _, end in base:
        taken[start:end] = True
    spans = []
    for start, order, end in _tag_runs(whole[WINDOW:WINDOW + len(text)]):
        part = text[start:end]
        start += len(part) - len(part.lstrip())
        end -= len(part) - len(part.rstrip())
        if end - start >= LEAST_LENGTH and not taken[start:end].any() and re.search(NEEDED, part):
            spans.append((start, order, end))
    return spans


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document, ordered by position. A span
    has ``start`` and ``end`` in code points, the ``order`` of its kind in
    ``KINDS``, and ``base`` if a pattern found it. Null and empty texts have no
    spans; repeated or missing ids are kept; other columns are ignored."""
    ship_package(spark)
    model = train_tagger(docs)
    return docs.select("doc_id", "text").mapInArrow(_find(model), f"doc_id long, spans {SPANS}")


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(names, span["order"]), span["start"].cast("string"),
        span["end"].cast("string"))), ",")


def _count(order: int) -> Column:
    return F.size(F.filter("spans", lambda span: span["base"] & (span["order"] == order))).cast("long")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the number of pattern spans of each kind, a digest of
    their positions, and all spans as ``kind:start:end``."""
    found = find_personal_data(spark, read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda span: span["base"])
    return found.select("doc_id", *[_count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
                        F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))
