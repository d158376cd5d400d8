"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes. The tokenizer with fewer tokens looks up each of its
ends among the other's: by steps that double from where it would be if tokens were spread
evenly, and then by halving. Ends that both have cut the tokens into groups, and the places
found for neighbouring ends bound the tokens that a token overlaps.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm.token_columns import ColumnEncoder, Vocabulary, places, plain_byte_level, sentence_pieces, slices
from chanlake.llm.words import text_buffers
from chanlake.session import written

_DOC = "doc_id {}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def gallop(ends: np.ndarray, wanted: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Place of the first of the rising ``ends`` that is not below each wanted value, which
    is at most the last end. The search goes out from ``start``."""
    low, high = start.copy(), start.copy()
    above = ends[start] >= wanted
    todo, step = np.flatnonzero(above), 1
    while len(todo):
        high[todo] = low[todo]
        low[todo] = np.maximum(low[todo] - step, -1)
        todo, step = todo[(low[todo] >= 0) & (ends[low[todo]] >= wanted[todo])], 2 * step
    todo, step = np.flatnonzero(~above), 1
    while len(todo):
        low[todo] = high[todo]
        high[todo] = np.minimum(high[todo] + step, len(ends) - 1)
        todo, step = todo[ends[high[todo]] < wanted[todo]], 2 * step
    todo = np.flatnonzero(high - low > 1)
    while len(todo):
        middle = (low[todo] + high[todo]) // 2
        reached = ends[middle] >= wanted[todo]
        high[todo[reached]], low[todo[~reached]] = middle[reached], middle[~reached]
        todo = todo[high[todo] - low[todo] > 1]
    return high


def overlaps(short: np.ndarray, short_first: np.ndarray, long: np.ndarray, long_first: np.ndarray):
    """For tokens given by their ends, and where each document's begin: the pairs of
    overlapping tokens (places in short and in long), and for both which of their ends the
    other has as well."""
    counts = np.diff(short_first)
    share = np.diff(long_first) / np.maximum(counts, 1)
    inside = np.arange(len(short)) - np.repeat(short_first[:-1], counts)
    found = gallop(long, short, np.repeat(long_first[:-1], counts) + (inside * np.repeat(share, counts)).astype(np.int64))
    common = long[found] == short
    first = np.append(0, (found + common)[:-1]) if len(short) else found
    many = found - first + 1
    other = np.zeros(len(long), bool)
    other[found[common]] = True
    return np.repeat(np.arange(len(short)), many), places(first, many), common, other


def _spelled(vocabulary: Vocabulary, ids: np.ndarray, first: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each document, whether its tokens' bytes are those of its text."""
    table = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
    begins, sizes = np.cumsum(vocabulary.n_bytes) - vocabulary.n_bytes, vocabulary.n_bytes[ids]
    got = np.append(0, np.cumsum(sizes))[first]
    same = np.diff(got) == np.diff(offsets)
    own = table[places(begins[ids], sizes)]
    if not same.all():
        length = np.diff(offsets)[same]
        own, data = own[places(got[:-1][same], length)], data[places(offsets[:-1][same], length)]
        offsets = np.append(0, np.cumsum(length))
    wrong = np.append(0, np.cumsum(own != data))
    same[same] = np.diff(wrong[offsets]) == 0
    return same


def _group_digests(a: np.ndarray, b: np.ndarray, common_a: np.ndarray, common_b: np.ndarray, first: np.ndarray) -> list[str]:
    """SHA-256 of each document's groups, written as ``a1,a2|b1;a3|b2,b3``; ``first`` is where
    its tokens of both kinds begin. A document without tokens has an empty one."""
    text = np.zeros((len(a) + len(b), 11), np.uint8)  # an id has up to 10 digits
    before_b, through_a = np.append(0, np.flatnonzero(common_b) + 1), np.flatnonzero(common_a) + 1
    for ids, common, place, end in ((a, common_a, np.arange(len(a)) + before_b[np.cumsum(common_a) - common_a], b"|"),
                                    (b, common_b, np.arange(len(b)) + through_a[np.cumsum(common_b) - common_b], b";")):
        names = np.array([b"%d" % i for i in range(int(ids.max(initial=0)) + 1)])
        width = names.dtype.itemsize
        text[place, :width] = names.view(np.uint8).reshape(-1, width)[ids]
        text[place, 10] = np.where(common, end[0], ord(","))
    written_chars = np.append(0, np.cumsum((text > 0).sum(1)))[first].tolist()
    flat = text[text > 0].tobytes()
    return [hashlib.sha256(flat[i:j - 1]).hexdigest() if i < j else "" for i, j in zip(written_chars, written_chars[1:])]


@lru_cache(maxsize=1)
def _encoder(byte_level_file: str, piece_file: str) -> ColumnEncoder:
    """Kept, with the pieces it knows, for the next task of a Python worker."""
    return ColumnEncoder(plain_byte_level(byte_level_file), sentence_pieces(piece_file), limit=300_000)


def _aligned(encoder: ColumnEncoder, ids: pa.Array, texts: pa.Array) -> dict:
    """One row for some documents: each one's counts, all links as places in ``pairs`` (the
    different pairs of ids, packed into a number), and how many documents hold each pair."""
    spaced = pc.binary_join_element_wise(pa.scalar(""), texts, " ")
    data, offsets = text_buffers(spaced)
    sides, fine = encoder(spaced), pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    for vocabulary, (tokens, first) in zip(encoder.vocabularies, sides):
        fine = fine & _spelled(vocabulary, tokens, first, data, offsets)
    sides = [(tokens[np.repeat(fine, np.diff(first))], np.append(0, np.cumsum(np.diff(first) * fine))) for tokens, first in sides]
    (a, first_a), (b, first_b) = sides
    ends_a, ends_b = (np.cumsum(v.n_bytes[t]) for v, (t, _) in zip(encoder.vocabularies, sides))
    if len(a) <= len(b):
        of_a, of_b, common_a, common_b = overlaps(ends_a, first_a, ends_b, first_b)
    else:
        of_b, of_a, common_b, common_a = overlaps(ends_b, first_b, ends_a, first_a)
    coded = pa.array(a[of_a].astype(np.int64) << 32 | b[of_b]).dictionary_encode()
    pairs, links = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    n_groups = np.diff(np.append(0, np.cumsum(common_a))[first_a])
    n_a, n_b = np.diff(first_a), np.diff(first_b)
    n_links = n_a + n_b - n_groups  # every end but the first begins a new pair
    holding = np.unique(np.repeat(np.arange(len(texts)), n_links) * max(len(pairs), 1) + links) % max(len(pairs), 1)
    digests = _group_digests(a, b, common_a, common_b, first_a + first_b)
    return {"docs": pa.StructArray.from_arrays([ids, *map(pa.array, (n_a, n_b, n_groups, n_links, digests))],
                                               ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]),
            "pairs": pairs, "holding": np.bincount(holding, minlength=len(pairs)),
            "links": pa.compress(links.astype("<u4").reshape(-1, 1).view(np.uint8).T.tobytes(), "zstd", asbytes=True)}


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Per row of docs (doc_id, text; other columns are ignored): doc_id, tokens n_a of the
    first and n_b of the second tokenizer for a space and the text, n_groups between common
    ends, n_links (pairs of overlapping tokens), groups_sha256 of the groups' ids, and how
    usual the links are: a pair of ids counts as often as documents of the corpus hold it
    linked. count_sum adds up the counts of a document's links, n_best is the number of links
    whose count is the highest of their first id.

    Null and empty texts, and those that a tokenizer changes, have no tokens: all is 0 and
    the digest is empty. Rows that share a doc_id are documents of their own. Needs a
    checkpoint folder."""
    read = docs.select("doc_id", "text")
    doc = _DOC.format(read.schema["doc_id"].dataType.simpleString())
    struct = "struct<" + doc.replace(" ", ":").replace(",:", ",") + ">"

    def align(batches):
        encoder, task, number = _encoder(byte_level_file, piece_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, texts in slices(batch.column("text"), 2_000_000):
                row = _aligned(encoder, batch.column("doc_id").slice(at, len(texts)), texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([task << 32 | number]), pa.ListArray.from_arrays([0, len(texts)], row["docs"]), pa.array([row["links"]], pa.binary()),
                     pa.array([row["pairs"]], pa.list_(pa.int64())), pa.array([row["holding"]], pa.list_(pa.int64()))],
                    ["part", "docs", "links", "pairs", "holding"])
                number += 1

    parts = written(read.mapInArrow(align, f"part long, docs array<{struct}>, links binary, pairs array<long>, holding array<long>"), "alignment")
    counts = (parts.select(F.explode(F.arrays_zip("pairs", "holding")).alias("of")).groupBy(F.col("of.pairs").alias("pair")).agg(F.sum("of.holding").alias("count"))
              .withColumn("a", F.shiftright("pair", 32)))
    counts = counts.join(counts.groupBy("a").agg(F.max("count").alias("most")), "a")
    # A part has far fewer different pairs than links, and only those meet their counts.
    known = (parts.select("part", F.posexplode("pairs").alias("place", "pair")).join(counts, "pair")
             .groupBy("part").agg(F.sort_array(F.collect_list(F.struct("place", "count", (F.col("count") == F.col("most")).alias("best")))).alias("known")))

    def add(batches):
        for batch in batches:
            for i in range(len(batch)):
                docs = batch.column("docs")[i].values
                n_links, known = docs.field("n_links").to_numpy(), batch.column("known")[i].values
                raw = batch.column("links")[i].as_buffer()
                links = np.frombuffer(pa.decompress(raw, int(4 * n_links.sum()), "zstd"), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel() if n_links.any() else np.zeros(0, int)
                total = lambda values: np.diff(np.append(0, np.cumsum(values[links]))[np.append(0, np.cumsum(n_links))])
                count, best = (known.field(c).to_numpy(zero_copy_only=False).astype(np.int64) if known is not None else np.zeros(0, np.int64) for c in ("count", "best"))
                yield pa.RecordBatch.from_arrays([*docs.flatten(), pa.array(total(count)), pa.array(total(best))],
                                                 [f.name for f in docs.type] + ["count_sum", "n_best"])

    return parts.select("part", "docs", "links").join(known, "part", "left").mapInArrow(add, f"{doc}, count_sum long, n_best long")
