"""Words of whole Arrow text columns as NumPy arrays, without a Python object per word.

A word is a run of bytes other than ASCII white space (space and U+0009 to U+000D).
UTF-8 never uses those bytes inside other characters, so the words are those of the
decoded text. Word hashes are polynomials over the word's bytes, modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# One random 64-bit number per byte value; the same numbers in every process.
_BYTES = np.random.default_rng(20260301).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 12), base, np.uint64)
        have[0] = 1
        _powers[int(base)] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of some consecutive documents.

    ``data``: their bytes; ``starts``, ``ends``: byte range of each word in ``data``;
    ``first``: for document i, its words are ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = ~_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        self.starts = np.flatnonzero(solid[1:] & (~solid[:-1] | cut))
        self.ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cut))
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """64-bit hash of each word; fold_case takes A-Z as a-z."""
        if not len(self):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        begin = np.cumsum(lengths) - lengths
        place = np.arange(begin[-1] + lengths[-1]) - np.repeat(begin, lengths)
        values = (_FOLDED if fold_case else _BYTES)[self.data[place + np.repeat(self.starts, lengths)]]
        values *= powers(BASE, int(lengths.max()))[place]
        return mix(np.add.reduceat(values, begin))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the document offsets in them; null as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_batches(texts: pa.Array, max_bytes: int = 4_000_000) -> Iterator[tuple[int, int, Words]]:
    """(first document, end document, their words), of about max_bytes text each so that
    temporary arrays stay small; a longer document comes alone."""
    data, offsets = text_buffers(texts)
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        to = min(to, n)
        yield at, to, Words(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hash of every window of ``width`` consecutive words of one document,
    with the position of its first word; documents with fewer words have none."""
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, n), out=sums[1:])
    rolled = (sums[width:] - sums[:-width]) * powers(INVERSE, n - width + 1)
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(n)
    at = np.flatnonzero(left[:n - width + 1] >= width)
    return mix(rolled[at]), at
