"""Encode texts by way of their distinct pieces.

Byte-level BPE splits a text before it merges, and never merges across a space that is
followed by a visible character. A text can therefore be cut at those spaces, each
distinct piece encoded once per task, and the ids put together again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space that does not simply begin a word: white space or the end follows.
_IRREGULAR = re.compile(r" (?:\s|\Z)")
_BOUNDARY = re.compile(r" (?=\S)")


class PieceEncoder:
    """``encode(pieces)`` gives the ids of each piece, which begins with its space, as
    little-endian uint32 bytes; ``encode_text`` those of any text. Up to ``limit`` pieces
    are remembered. Texts with one of ``whole`` (strings that the tokenizer takes out
    before splitting) are encoded uncut."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], encode_text: Callable[[str], bytes],
                 whole: Iterable[str] = (), limit: int = 1_000_000):
        self.encode, self.encode_text, self.whole, self.limit = encode, encode_text, tuple(whole), limit
        self.known: dict[str, bytes] = {}  # by piece, without the space before it

    def __call__(self, texts: list[str]) -> list[bytes]:
        cut = [self._cut(t) for t in texts]
        new = list(set().union(*(c[1:] for c in cut)).difference(self.known))
        if len(self.known) + len(new) > self.limit:
            self.known = {}
            new = list(set().union(*(c[1:] for c in cut)))
        self.known.update(zip(new, self.encode([" " + p for p in new])))
        get = self.known.__getitem__
        return [self.encode_text(c[0]) + b"".join(map(get, c[1:])) for c in cut]

    def _cut(self, text: str) -> list[str]:
        if any(w in text for w in self.whole):
            return [text]
        return _BOUNDARY.split(text) if _IRREGULAR.search(text) else text.split(" ")


def encoded(encoder: PieceEncoder, texts: pa.Array, max_chars: int = 2_000_000) -> Iterator[bytes]:
    """Ids of each text of a column, null as empty, a bounded number of characters at a time."""
    at, chars = 0, np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False))
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(chars, (chars[at - 1] if at else 0) + max_chars, "right")))
        yield from encoder([t or "" for t in texts.slice(at, to - at).to_pylist()])
        at = to
