"""Byte-pair encoding by traversing the trie of distinct words.

The encoding of a word ends in one token, and what stands before that token is encoded as
if it stood alone. So each node of a trie of words needs only its last token, which
follows from its ancestors' last tokens: it is the token before which the shorter prefix's
last token can stand without being merged with it. Sorted words pass the trie depth first;
the path to the current word is kept, and a prefix shared with the word before it is not
computed again.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from chanlake.llm.token_pieces import PieceEncoder, encoded

# How byte-level BPE splits a text into words before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_of_character() -> dict[str, int]:
    """In vocabulary files a printable Latin-1 character stands for its own byte, and the
    characters from U+0100 stand for the other bytes in turn."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TrieTokenizer:
    """Encoder and decoder for the byte-level BPE tokenizer file at ``path``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte = byte_of_character()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.added}
        self.bytes = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.added.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.rank = {tuple(bytes(byte[c] for c in side) for side in pair): i for i, pair in enumerate(pairs)}
        # Lengths of the tokens that end in given four bytes; every shorter length may occur.
        ends: dict[bytes, set[int]] = {}
        for token in self.ids:
            ends.setdefault(token[-4:], set()).add(len(token))
        self.lengths = {e: (*sorted(n, reverse=True), 3, 2, 1) for e, n in ends.items() if len(e) == 4}
        self.stands: dict[tuple[int, int], bool] = {}  # whether two tokens stay apart
        self.whole: dict[int, bool] = {}  # whether a token's own text is encoded as that token
        self.encoder = PieceEncoder(self._encode_pieces, self._encode_text, self.added)

    def merge(self, text: bytes) -> list[bytes]:
        """Plain BPE: merge the pair of lowest rank until none is left."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, pair = min((self.rank.get(p, len(self.rank)), p) for p in zip(parts, parts[1:]))
            if rank == len(self.rank):
                break
            merged, i = [], 0
            while i < len(parts):
                both = tuple(parts[i:i + 2]) == pair
                merged.append(parts[i] + parts[i + 1] if both else parts[i])
                i += 1 + both
            parts = merged
        return parts

    def _may_follow(self, before: int | None, token: int) -> bool:
        if before is None:
            if token not in self.whole:
                self.whole[token] = len(self.merge(self.bytes[token])) == 1
            return self.whole[token]
        if (before, token) not in self.stands:
            a, b = self.bytes[before], self.bytes[token]
            self.stands[before, token] = self._may_follow(None, token) and self.merge(a + b) == [a, b]
        return self.stands[before, token]

    def encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each distinct word, little-endian uint32. A word is at least one byte."""
        ids, lengths, stands = self.ids, self.lengths, self.stands
        last: list[int | None] = [None]  # last token of each prefix of the current path
        begin, path, out = [0], b"", {}  # where that token begins
        for word in sorted(words):
            shared, most = 0, min(len(path), len(word))
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], begin[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for n in lengths.get(word[end - 4:end], (3, 2, 1)) if end > 3 else range(end, 0, -1):
                    start = end - n
                    token = ids.get(word[start:end]) if start >= 0 else None
                    if token is not None:
                        fits = stands.get((last[start], token))
                        if self._may_follow(last[start], token) if fits is None else fits:
                            last.append(token)
                            begin.append(start)
                            break
            found, at = [], len(word)
            while at:
                found.append(last[at])
                at = begin[at]
            out[word] = np.array(found[::-1], "<u4").tobytes()
            path = word
        return out

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        words = [WORD.findall(p) for p in pieces]
        ids = {w: w.encode() for w in set().union(*words)}
        known = self.encode_words(list(ids.values()))
        ids = {w: known[b] for w, b in ids.items()}
        return [b"".join(map(ids.__getitem__, w)) for w in words]

    def _encode_text(self, text: str) -> bytes:
        if not self.added or not any(t in text for t in self.added):
            return self._encode_pieces([text])[0]
        parts = regex.split("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")", text)
        return b"".join(np.array([self.added[p]], "<u4").tobytes() if p in self.added else self._encode_pieces([p])[0] for p in parts)

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_and_decode(docs: DataFrame, tokenizer: str, decode: bool = True) -> DataFrame:
    """Per row of docs (doc_id, text; other columns are ignored), in one pass without a
    shuffle: doc_id, n_tokens, ids (binary, little-endian uint32) and the text decoded from
    them (null without ``decode``). A null text is empty."""
    def run(batches):
        coder = TrieTokenizer(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                ids = list(encoded(coder.encoder, rows.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([coder.decode(x) if decode else None for x in ids], pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])

    read = docs.select("doc_id", "text")
    kind = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary, decoded string")
