"""Words and word shingles of whole text columns as 64-bit hashes.

Python steps of the operators receive Arrow batches. A text column is one run
of UTF-8 bytes, so all its words are found and hashed together with numpy,
without a Python object for each word. Words are runs of anything but ASCII
white space; A-Z count as a-z. Two different words (or shingles) share a hash
with a probability of about 2**-60.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WINDOW = 1 << 18
SHINGLE_WORDS = 5

_RANDOM = np.random.default_rng(20260101)
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACES = b"\t\n\x0b\x0c\r "
NOT_SPACE = bytes(byte not in _SPACES for byte in range(256))
LETTERS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LOWER = bytes(range(256)).lower()
_FIRST_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)
_BLOCKS = 8


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its ``len + 1`` text offsets;
    a null counts as an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def _letters(part: np.ndarray, alphabet: bytes) -> np.ndarray:
    """Which bytes belong to words."""
    return np.frombuffer(part.tobytes().translate(alphabet), dtype=bool)


def _cut(raw: np.ndarray, low: int, bounds: np.ndarray, alphabet: bytes) -> int:
    """Where a window that begins at ``low`` may end without splitting a word."""
    high = min(low + WINDOW, len(raw))
    while high < len(raw):
        inside = bounds[np.searchsorted(bounds, high, side="right") - 1]
        if inside > low:
            return int(inside)
        begin = max(low, high - WINDOW)
        spaces = np.flatnonzero(~_letters(raw[begin:high], alphabet))
        if len(spaces):
            return int(begin + spaces[-1] + 1)
        high = min(high + WINDOW, len(raw))
    return high


def word_spans(raw: np.ndarray, bounds: np.ndarray,
               alphabet: bytes = NOT_SPACE) -> Iterator[tuple]:
    """Windows of the bytes with the words in them: ``(low, bytes, starts, ends)``.
    ``alphabet`` says for each byte whether it belongs to words."""
    low = 0
    while low < len(raw):
        high = _cut(raw, low, bounds, alphabet)
        part = raw[low:high]
        inner = bounds[np.searchsorted(bounds, low):np.searchsorted(bounds, high, side="right")]
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[inner - low] = True
        edge[0] = edge[-1] = True
        letter = _letters(part, alphabet)
        starts = letter.copy()
        starts[1:] &= ~letter[:-1] | edge[1:-1]
        ends = letter.copy()
        ends[:-1] &= ~letter[1:] | edge[1:-1]
        yield low, part, np.flatnonzero(starts), np.flatnonzero(ends) + 1
        low = high


def hash_spans(part: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the given spans of ``part``, eight bytes of all spans at a time."""
    padded = part.tobytes() + bytes(8)
    eights = np.ndarray(len(part) + 1, dtype="<u8", buffer=padded, strides=(1,))
    rest = ends - starts
    hashes = mix((eights[starts] & _FIRST_BYTES[np.minimum(rest, 8)]) * _PLACES[0]
                 + rest.astype(np.uint64))
    more = np.flatnonzero(rest > 8)
    for block in range(1, _BLOCKS):
        if not len(more):
            return hashes
        left = rest[more] - 8 * block
        value = eights[starts[more] + 8 * block] & _FIRST_BYTES[np.minimum(left, 8)]
        hashes[more] = mix(hashes[more] + value * _PLACES[block])
        more = more[left > 8]
    for span in more.tolist():
        digest = hashlib.blake2b(padded[starts[span]:ends[span]], digest_size=8).digest()
        hashes[span] = int.from_bytes(digest, "little")
    return hashes


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in a string column, in order, and the bounds of
    each text's words among them."""
    raw, bounds = text_bytes(column)
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low, part, starts, ends in word_spans(raw, bounds):
        lower = np.frombuffer(part.tobytes().translate(_LOWER), dtype=np.uint8)
        hashes.append(hash_spans(lower, starts, ends))
        places.append(starts + low)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), bounds)


def shingle_hashes(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The hashes of all runs of ``size`` words; with fewer words, of the whole
    sequence; without words, none."""
    count = len(hashes)
    if count == 0:
        return hashes
    if count < size:
        return mix((hashes * _PLACES[:count]).sum(dtype=np.uint64, keepdims=True)
                   + _PLACES[-count:-count + 1 or None])
    total = hashes[:count - size + 1] * _PLACES[0]
    for place in range(1, size):
        total += hashes[place:count - size + 1 + place] * _PLACES[place]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, ascending."""
    hashes, bounds = words(column)
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield distinct(shingle_hashes(hashes[low:high], size))
