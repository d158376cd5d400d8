"""Remove word windows that an earlier document holds already.

Every window of consecutive words gets a Rabin-Karp hash. Documents are dealt into chunks
of neighbouring doc_ids. A chunk sends each distinct hash once, in sorted blocks by hash
range, so a passage that very many documents share costs a few rows, and a block tells by
one bit per hash whether an earlier chunk has it. Repeated windows that touch merge into
maximal intervals.

Hashes have 64 bits: among n windows about n * n / 2**65 pairs are taken for equal by
chance, 0.0005 at 10**8 windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm.words import windows, word_batches


def by_doc_id_range(docs: DataFrame, chunks: int) -> DataFrame:
    """docs with ``chunk``: 0, 1, ... for rising ranges of doc_id of about equal size,
    null doc_ids in the last."""
    shares = [i / chunks for i in range(1, chunks)]
    bounds = sorted(set(docs.approxQuantile("doc_id", shares, min(0.01, 0.2 / chunks)))) if shares else []
    if not bounds:
        return docs.withColumn("chunk", F.lit(0))
    ranges = Bucketizer(splits=[-np.inf, *bounds, np.inf], inputCol="_at", outputCol="_chunk", handleInvalid="keep")
    return (ranges.transform(docs.withColumn("_at", F.col("doc_id").cast("double")))
            .withColumn("chunk", F.col("_chunk").cast("int")).drop("_at", "_chunk"))


class ChunkWindows:
    """The windows of one chunk's documents, which are taken in the order of their ids."""

    def __init__(self, table: pa.Table, width: int):
        self.table = table = table.combine_chunks().sort_by("doc_id")
        ids = table.column("doc_id")
        order = pc.rank(ids, "ascending", tiebreaker="dense").to_numpy().astype(np.int64) if len(ids) else np.zeros(0, int)
        self.batches, hashes, owners = [], [], []
        for at, to, words in word_batches(table.column("text")):
            found, places = windows(words.hashes(), words.first, width)
            self.batches.append((at, to, words, places))
            hashes.append(found)
            owners.append(order[at:to][np.searchsorted(words.first, places, "right") - 1])
        hashes, owners = np.concatenate([*hashes, np.zeros(0, np.uint64)]), np.concatenate([*owners, np.zeros(0, np.int64)])
        sort = np.argsort(hashes, kind="stable")
        ranked = hashes[sort]
        new = np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)]
        self.distinct = ranked[new]
        self.of = np.empty(len(sort), np.int64)  # by window: its place in distinct
        self.of[sort] = np.cumsum(new) - 1
        self.again = owners > owners[sort[new]][self.of] if len(sort) else np.zeros(0, bool)  # in an earlier document here

    def blocks(self, n: int) -> np.ndarray:
        """Bounds in distinct of n equal ranges of hashes."""
        edges = np.array([(i << 64) // n for i in range(1, n)], np.uint64)
        return np.concatenate([[0], np.searchsorted(self.distinct, edges), [len(self.distinct)]])


def remove_repeated_windows(docs: DataFrame, width: int = 13, chunks: int | None = None) -> DataFrame:
    """Per row of docs (doc_id, text; other columns are ignored): doc_id, n_words,
    n_removed, removed (intervals of words, end exclusive) and text (the words that stay,
    joined by a space).

    A word goes if a window of ``width`` words over it also starts in a document with a
    smaller doc_id; null counts as the largest. Rows that share a doc_id don't remove each
    other's words. A null text has no words. ``chunks`` defaults to four for each
    partition of the input; a chunk is worked on in memory."""
    read = docs.select("doc_id", "text")
    chunks = chunks or max(1, 4 * read.rdd.getNumPartitions())
    dealt = by_doc_id_range(read, chunks).repartition("chunk")

    def send(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = ChunkWindows(table, width)
        at = found.blocks(chunks)
        full = np.flatnonzero(np.diff(at))
        # Byte by byte: the leading bytes of sorted hashes hardly vary and compress well.
        data = [found.distinct[at[b]:at[b + 1]].byteswap().view(np.uint8).reshape(-1, 8).T.tobytes() for b in full]
        return pa.table({"block": pa.array(full, pa.int32()), "chunk": pa.array([key[0].as_py()] * len(full), pa.int32()),
                         "hashes": pa.array(data, pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        sent = [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel().byteswap() for x in table.column("hashes").to_pylist()]
        every = np.concatenate(sent)
        sort = np.argsort(every, kind="stable")
        seen = np.zeros(len(every), bool)
        seen[sort[1:]] = every[sort[1:]] == every[sort[:-1]]
        bits = [np.packbits(x).tobytes() for x in np.split(seen, np.cumsum([len(x) for x in sent])[:-1])]
        return table.drop_columns("hashes").append_column("seen", pa.array(bits, pa.binary()))

    def remove(table: pa.Table, marks: pa.Table) -> pa.Table:
        found = ChunkWindows(table, width)
        at, seen = found.blocks(chunks), np.zeros(len(found.distinct), bool)
        for block, bits in zip(marks.column("block").to_pylist(), marks.column("seen").to_pylist()):
            seen[at[block]:at[block + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=at[block + 1] - at[block])
        repeated = found.again | seen[found.of]
        out, done = [], 0
        for first, to, words, places in found.batches:
            start = places[repeated[done:done + len(places)]]
            done += len(places)
            depth = np.zeros(len(words) + width + 1, np.int64)
            depth[start] += 1
            depth[start + width] -= 1
            out.append(_kept(found.table.column("doc_id").slice(first, to - first), words, np.cumsum(depth)[:len(words)] > 0))
        return pa.concat_tables(out)

    kind = read.schema["doc_id"].dataType.simpleString()
    sent = dealt.groupBy("chunk").applyInArrow(send, "block int, chunk int, hashes binary")
    marks = sent.groupBy("block").applyInArrow(compare, "block int, chunk int, seen binary")
    return dealt.groupBy("chunk").cogroup(marks.groupBy("chunk")).applyInArrow(
        remove, f"doc_id {kind}, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string")


def _kept(ids: pa.ChunkedArray, words, gone: np.ndarray) -> pa.Table:
    """The result rows of some documents, given which of their words go."""
    counts, first = words.counts, words.first
    edge = np.zeros(len(words) + 1, bool)
    edge[first] = True
    start = np.flatnonzero(gone & (~np.append(False, gone)[:-1] | edge[:-1]))
    end = np.flatnonzero(gone & (~np.append(gone, False)[1:] | edge[1:])) + 1
    owner = np.searchsorted(first, start, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(start - first[owner]), pa.array(end - first[owner])], ["start", "end"])
    removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first).astype(np.int32)), spans)

    # Copy each kept word and, except after a document's last, a space.
    stay = np.flatnonzero(~gone)
    bounds = np.searchsorted(stay, first)
    inner = np.ones(len(stay), bool)
    inner[bounds[1:][np.diff(bounds) > 0] - 1] = False
    lengths = words.ends[stay] - words.starts[stay] + inner
    to = np.cumsum(lengths)
    text = words.data[np.arange(lengths.sum()) + np.repeat(words.starts[stay] - (to - lengths), lengths)]
    text[to[inner] - 1] = 0x20
    offsets = np.append(0, to)[bounds]
    texts = pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text))
    return pa.table({"doc_id": ids, "n_words": counts, "n_removed": counts - np.diff(bounds), "removed": removed, "text": texts.cast(pa.string())})
