"""Word-shingle sets of texts as arrays of 64-bit hashes, and circulant MinHash signatures of them."""

from __future__ import annotations

import numpy as np
import xxhash

REMEMBERED_WORDS = 500_000
#: Places that shingles are permuted over; a signature reads ``size`` neighbouring ones.
PLACES = 1 << 22


class WordHashes(dict):
    """A word's 64-bit hash, worked out when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, hashes: WordHashes, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words, with A-Z in lower case.

    Words are runs of anything but ASCII white space.  A text with fewer words is one
    shingle, and one without any has none.
    """
    own = (text or "").encode().lower().split()
    if not own:
        return np.array([], np.uint64)
    one = np.fromiter(map(hashes.__getitem__, own), np.uint64, len(own))
    count = max(len(own) - words + 1, 1)
    total = np.full(count, min(len(own), words), np.uint64)
    for place in range(min(len(own), words)):
        total = mix(total + one[place : place + count])
    return np.unique(total)


class CirculantMinHash:
    """All signature coordinates from two permutations.

    The first sends a shingle to a place on a circle, the second gives each place a rank.
    Coordinate ``k`` is the least rank among the shingles' places after a shift by ``k``, so
    one shingle reads ``size`` neighbouring ranks at once.
    """

    def __init__(self, size: int):
        ranks = np.random.default_rng(7).permutation(PLACES).astype(np.uint32)
        self.after = np.lib.stride_tricks.sliding_window_view(np.append(ranks, ranks[:size]), size)

    def signature(self, shingles: np.ndarray, block: int = 2048) -> np.ndarray:
        places = (mix(shingles) % np.uint64(PLACES)).astype(np.int64)
        parts = [self.after[places[i : i + block]].min(axis=0) for i in range(0, len(places), block)]
        return np.minimum.reduce(parts)
