"""Token ids of whole text columns as NumPy arrays.

BPE tokenizers of both common kinds never merge across a space that stands between other
characters: it begins the next token. So texts are cut there, each distinct piece is encoded
once, and the ids are put together again without a Python object per word.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CUT = re.compile(r"(?<! ) (?=\S)")
# A space before white space or the end (for RE2, whose \s knows ASCII only).
_IRREGULAR = r" (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|\z)"


def places(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its count says."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


@dataclass
class Vocabulary:
    """A tokenizer: ``encode`` gives the ids of each of some texts, ``tokens`` the bytes of
    each id."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]
    n_bytes: np.ndarray = field(init=False)

    def __post_init__(self):
        self.n_bytes = np.array([len(t) for t in self.tokens], np.int64)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that each follow a space, one after another, and how many each has.
        Many pieces are encoded as one text, whose ids are dealt out by their bytes."""
        ids, counts = [], []
        for at in range(0, len(pieces), 100):
            part = [" " + p for p in pieces[at:at + 100]]
            got = np.array(self.encode(["".join(part)])[0], np.int32)
            ends, own = np.cumsum(self.n_bytes[got]), np.cumsum([len(p.encode()) for p in part])
            last = np.searchsorted(ends, own)
            if last[-1] + 1 != len(ends) or (ends[last] != own).any():  # not all of a text is in its tokens
                each = self.encode(part)
                got, last = np.array([i for x in each for i in x], np.int32), np.cumsum([len(x) for x in each]) - 1
            ids.append(got)
            counts.append(np.diff(last, prepend=-1))
        return np.concatenate([np.zeros(0, np.int32), *ids]), np.concatenate([np.zeros(0, np.int64), *counts])


def _vocabulary_file(path: str) -> tuple[dict[int, str], dict[int, bytes]]:
    """Added tokens and the bytes of all others, by id, from a byte-level BPE file."""
    from chanlake.llm.bpe_trie import byte_of_character

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte, added = byte_of_character(), {t["id"]: t["content"] for t in spec["added_tokens"]}
    return added, {i: bytes(byte[c] for c in token) for token, i in spec["model"]["vocab"].items() if i not in added}


def byte_level(path: str) -> Vocabulary:
    """The tokenizers library with the byte-level BPE file at ``path``, without truncation,
    padding or added special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added, tokens = _vocabulary_file(path)
    tokens |= {i: token.encode() for i, token in added.items()}
    return Vocabulary(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)],
                      [tokens.get(i, b"") for i in range(max(tokens) + 1)])


def plain_byte_level(path: str) -> Vocabulary:
    """The vocabulary of the file at ``path``, in which tokens are numbered in the order of
    their merges, with strings of special tokens as ordinary text. The tiktoken library
    gives the same ids in less than half the time."""
    from tiktoken import Encoding

    from chanlake.llm.bpe_trie import WORD

    _, tokens = _vocabulary_file(path)
    encoding = Encoding("plain", pat_str=WORD.pattern, mergeable_ranks={token: i for i, token in tokens.items()}, special_tokens={})
    return Vocabulary(lambda texts: [encoding.encode_ordinary(t) for t in texts], [tokens.get(i, b"") for i in range(max(tokens) + 1)])


def sentence_pieces(path: str) -> Vocabulary:
    """The sentencepiece library with the model at ``path``. Texts begin with the space that
    the library would put before them."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    tokens = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        tokens.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return Vocabulary(lambda texts: model.encode([t[1:] for t in texts], num_threads=1), tokens)


class ColumnEncoder:
    """Encodes text columns with one or more vocabularies. Up to ``limit`` pieces are
    remembered with their ids."""

    def __init__(self, *vocabularies: Vocabulary, limit: int = 1_000_000):
        self.vocabularies, self.limit = vocabularies, limit
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = [np.zeros(0, np.int32) for _ in self.vocabularies]
        self.counts = [np.zeros(0, np.int64) for _ in self.vocabularies]

    def _learn(self, pieces: list[str]) -> None:
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > self.limit:
            self._forget()
            new = pieces
        # White space at an end would meet that of the next piece.
        new = [p for p in new if p and not p[0].isspace() and not p[-1].isspace()]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        more = [v.encode_pieces(new) for v in self.vocabularies]
        self.ids = [np.concatenate([old, ids]) for old, (ids, _) in zip(self.ids, more)]
        self.counts = [np.concatenate([old, counts]) for old, (_, counts) in zip(self.counts, more)]

    def __call__(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vocabulary the ids of all texts, none of them null, and where each text's
        begin (with their number at the end)."""
        lists = pc.split_pattern(texts, " ")
        odd = np.flatnonzero(pc.match_substring_regex(texts, _IRREGULAR))
        if len(odd):
            order = np.arange(len(texts))
            order[odd] = len(texts) + np.arange(len(odd))
            own = pa.array([_CUT.split(t) for t in texts.take(pa.array(odd)).to_pylist()], lists.type)
            lists = pa.concat_arrays([lists, own]).take(pa.array(order))
        first = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
        coded = lists.flatten().dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        self._learn(pieces)
        row, place = np.array([self.known.get(p, -1) for p in pieces], np.int64), coded.indices.to_numpy()
        rows = row[place]
        # Pieces that begin a text have no space before them; they and odd ones are encoded one by one.
        alone = np.flatnonzero(rows < 0)
        alone = np.union1d(alone, first[:-1][np.diff(first) > 0])
        starts = np.zeros(len(rows), bool)
        starts[first[:-1]] = True
        strings = [("" if begins else " ") + pieces[p] for p, begins in zip(place[alone].tolist(), starts[alone].tolist())]
        rows[alone] = len(self.known) + np.arange(len(alone))
        out = []
        for vocabulary, ids, counts in zip(self.vocabularies, self.ids, self.counts):
            each = iter(vocabulary.encode([s for s in strings if s]))
            each = [next(each) if s else [] for s in strings]
            ids = np.concatenate([ids, np.array([i for x in each for i in x], np.int32)])
            counts = np.concatenate([counts, np.array([len(x) for x in each], np.int64)])
            found = counts[rows]
            out.append((ids[places((np.cumsum(counts) - counts)[rows], found)], np.append(0, np.cumsum(found))[first]))
        return out


@lru_cache(maxsize=1)
def byte_level_encoder(path: str) -> ColumnEncoder:
    """Encoder with the tokenizer file at ``path``. A Python worker keeps it, with the pieces
    it knows, for its next task."""
    return ColumnEncoder(byte_level(path))


def slices(texts: pa.Array, max_bytes: int = 4_000_000) -> Iterator[tuple[int, pa.Array]]:
    """(first row, some rows) of about max_bytes each, null as empty; a longer text comes alone."""
    texts = texts.fill_null("")
    ends, at = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)), 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + max_bytes, "right")))
        yield at, texts.slice(at, to - at)
        at = to
