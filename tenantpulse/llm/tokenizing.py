"""Token ids of whole texts from a tokenizer file that splits at white space.

A tokenizer of this kind gives a word the same ids wherever it stands. Each
Python worker therefore keeps the ids of the words it has met, in sorted numpy
tables, and asks the tokenizer only about new ones, which saves most of the work
on long corpora.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa

from tenantpulse.llm.words import hash_spans, text_bytes, word_spans

MOST_WORDS = 1_000_000
RUN = 64
WORD_END = "</w>"
_LOWER = bytes(range(256)).lower()
_DIGIT, _ODD = 2, 0


def _kind(byte: int) -> int:
    """Letters, digits and signs are cut apart; other bytes, apostrophes (which
    cut off endings) and angle brackets (special tokens) need the whole tokenizer."""
    if not 0x20 < byte < 0x7F or chr(byte) in "'<":
        return _ODD
    return 1 if chr(byte).isalpha() else _DIGIT if chr(byte).isdigit() else 3


_KINDS = np.array([_kind(byte) for byte in range(256)], np.uint8)


def split_words(part: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut words where the tokenizer does, between letters, signs and single digits.
    Odd words stay whole; the third result tells them."""
    kinds = _KINDS[part]
    odd_bytes = np.append(0, np.cumsum(kinds == _ODD))
    odd = odd_bytes[ends] > odd_bytes[starts]
    cuts = np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)) + 1
    word = np.searchsorted(starts, cuts, side="right") - 1
    cuts = cuts[(word >= 0) & (cuts > starts[word]) & (cuts < ends[word]) & ~odd[word]]
    begins = np.sort(np.concatenate([starts, cuts]))
    word = np.searchsorted(starts, begins, side="right") - 1
    return begins, np.minimum(ends[word], np.append(begins[1:], len(part))), odd[word]


class WordTokenizer:
    """Ids of words by their hash; begins anew after ``MOST_WORDS`` words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[number for token, number in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.rows = np.zeros(0, np.int32)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.array([number for ids in found for number in ids], np.uint32), sizes

    def spell(self, words: list[bytes], odd: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and the number of each word's. All but odd
        words are encoded many at a time and told apart by their last tokens."""
        plain = [words[at] for at in np.flatnonzero(~odd).tolist()]
        ids, _ = self._ids([b" ".join(plain[at:at + RUN]).decode() for at in range(0, len(plain), RUN)])
        odd_ids, odd_sizes = self._ids([words[at].decode() for at in np.flatnonzero(odd).tolist()])
        sizes = np.zeros(len(words), np.int64)
        sizes[~odd] = np.diff(np.flatnonzero(self.last[ids]) + 1, prepend=0)
        sizes[odd] = odd_sizes
        everything = np.zeros(int(sizes.sum()), np.uint32)
        is_odd = np.repeat(odd, sizes)
        everything[~is_odd], everything[is_odd] = ids, odd_ids
        return everything, sizes

    def learn(self, hashes: np.ndarray, at: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Keep new words; ``at`` is where their hashes belong among the known ones."""
        used = int(self.starts[-1])
        if used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:used], np.zeros(used + 2 * len(ids), np.uint32)])
        self.ids[used:used + len(ids)] = ids
        rows = np.arange(len(self.starts) - 1, len(self.starts) - 1 + len(hashes), dtype=np.int32)
        self.starts = np.concatenate([self.starts, used + np.cumsum(sizes)])
        self.known, self.rows = np.insert(self.known, at, hashes), np.insert(self.rows, at, rows)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a string column and the bounds of each text's ids."""
        if len(self.known) > MOST_WORDS:
            self.forget()
        raw, bounds = text_bytes(column)
        ids, sizes, places = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for low, part, starts, ends in word_spans(raw, bounds):
            if not len(starts):
                continue
            lower = part.tobytes().translate(_LOWER)
            starts, ends, odd = split_words(np.frombuffer(lower, np.uint8), starts, ends)
            hashes, first, which = np.unique(
                hash_spans(np.frombuffer(lower, np.uint8), starts, ends),
                return_index=True, return_inverse=True)
            at = np.searchsorted(self.known, hashes)
            new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != hashes)
            new = np.union1d(new, np.flatnonzero(at == len(self.known)))
            if len(new):
                some = first[new]
                spelled = [lower[i:j] for i, j in zip(starts[some].tolist(), ends[some].tolist())]
                self.learn(hashes[new], at[new], *self.spell(spelled, odd[some]))
                at = np.searchsorted(self.known, hashes)
            row = self.rows[at][which]
            begin, size = self.starts[row], self.starts[row + 1] - self.starts[row]
            before = np.cumsum(size) - size
            ids.append(self.ids[np.repeat(begin - before, size) + np.arange(size.sum())])
            sizes.append(size)
            places.append(starts + low)
        total = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        return np.concatenate(ids), total[np.searchsorted(np.concatenate(places), bounds)]


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a file, loaded once."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
