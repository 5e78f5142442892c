"""Finding repeated byte strings in a block of text by sorting its suffixes.

Suffixes that begin with the same ``LENGTH`` bytes are neighbours in suffix
order. Comparing so many bytes for every pair of neighbours is slow in repeated
text, so the text is sampled at a difference cover modulo 7, the samples are
ranked once by their first ``RANKED`` bytes, and suffixes are then ordered by a
few bytes and the rank of the next sample.
"""

from __future__ import annotations

import numpy as np

LENGTH = 100
PERIOD = 7
COVER = (0, 1, 3)
RANKED = 92
_TO_COVER = np.array([min((place - at) % PERIOD for place in COVER) for at in range(PERIOD)])


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def cover_ranks(text: bytes) -> np.ndarray:
    """For every sampled position the rank of the ``RANKED`` bytes there.

    Ranks of 8 bytes are combined pairwise over distances that are multiples of
    the period, which lead from sample to sample: 8, 15, 29, 57, 92 bytes.
    """
    padded = text + bytes(RANKED + PERIOD)
    eights = np.ndarray(len(text) + 1, dtype=">u8", buffer=padded, strides=(1,))
    at = np.flatnonzero(np.isin(np.arange(len(text)) % PERIOD, COVER))
    ranks = np.zeros(len(text) + RANKED, dtype=np.int64)
    ranks[at] = _ranks(eights[at].astype(np.uint64)) + 1
    for distance in (7, 14, 28, 35):
        ranks[at] = _ranks(ranks[at] << 32 | ranks[at + distance]) + 1
    return ranks


def repeated(text: bytes, starts: np.ndarray) -> np.ndarray:
    """Which of the ascending ``starts`` begin ``LENGTH`` bytes that an earlier
    one at the same place modulo ``PERIOD`` begins too. Every start must have
    ``LENGTH`` bytes."""
    ranks = cover_ranks(text)
    eights = np.ndarray(len(text) - 7, dtype="<u8", buffer=text, strides=(1,))
    keys = (ranks[starts + _TO_COVER[starts % PERIOD]], eights[starts],
            eights[starts + LENGTH - 8], starts % PERIOD)
    order = np.lexsort(keys)
    same = np.ones(len(starts) - 1, dtype=bool)
    for key in keys:
        same &= key[order[1:]] == key[order[:-1]]
    found = np.zeros(len(starts), dtype=bool)
    found[order[1:]] = same
    return found
