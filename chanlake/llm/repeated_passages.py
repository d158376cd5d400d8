"""Find passages that repeat within and across documents, by a sparse suffix array.

A suffix is kept where its first words are a minimiser: the least hash among neighbouring
word sequences. Every window of ``min_words`` words holds the begin of a kept suffix and
some words after it, at the same place in equal windows. Sorting the suffixes brings equal
ones together. Only windows around a suffix that has an equal one can repeat; these are
compared as a whole, and repeated windows that touch merge into passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.llm.words import Words, windows, word_batches

SEED_WORDS = 8
BATCH_BYTES = 500_000  # of text, so that its arrays stay in the processor's cache


def minimisers(hashes: np.ndarray, places: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """The first place of every ``gap`` neighbouring ones, and which of them has the least
    hash; the first of equals."""
    least, at, span = hashes, np.arange(len(hashes)), 1
    while span < gap:  # the least of span neighbours, then of up to twice as many
        step = min(span, gap - span)
        at = np.where(least[step:] < least[:-step], at[step:], at[:-step])
        least = np.minimum(least[step:], least[:-step])
        span += step
    run = np.flatnonzero(places[gap - 1:] - places[:len(at)] == gap - 1)  # within one document
    return places[run], places[at[run]]


def kept_suffixes(docs: DataFrame, gap: int, equal: int) -> DataFrame:
    """key (hash of the next ``equal`` words), doc_id and place (of its first word)."""
    def find(batches):
        for batch in batches:
            for at, to, words in word_batches(batch.column("text"), BATCH_BYTES):
                hashes = words.hashes()
                places = np.unique(minimisers(*windows(hashes, words.first, SEED_WORDS), gap)[1])
                keys, starts = windows(hashes, words.first, equal)
                own = np.isin(starts, places, assume_unique=True)
                owner = np.searchsorted(words.first, starts[own], "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[own].view(np.int64)), batch.column("doc_id").take(pa.array(owner + at)),
                     pa.array((starts[own] - words.first[owner]).astype(np.int32))], ["key", "doc_id", "place"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "key long, doc_id long, place int")


def sorted_neighbours(suffixes: DataFrame) -> DataFrame:
    """Pairs of suffixes with one key that follow each other when sorted by key, doc_id and
    place: doc_id, place, of_doc_id, of_place (the earlier one). A frequent key may span
    many tasks; the last suffix of each is compared with the first of the next."""
    def compare(batches):
        part, last = TaskContext.get().partitionId(), None
        for batch in batches:
            if not len(batch):
                continue
            here = pa.Table.from_batches([batch])
            first = last is None
            both = pa.concat_tables([here.slice(0, 1) if first else last, here]).combine_chunks()
            now, before = both.slice(1), both.slice(0, len(here))
            equal = np.asarray(now.column("key")) == np.asarray(before.column("key"))
            equal[0] &= not first
            if first:
                yield from _links(here.slice(0, 1), here.slice(0, 1), part, "first")
            yield from _links(now.filter(pa.array(equal)), before.filter(pa.array(equal)), part, "pair")
            last = here.slice(len(here) - 1)
        if last is not None:
            yield from _links(last, last, part, "last")

    links = (suffixes.repartitionByRange("key", "doc_id", "place").sortWithinPartitions("key", "doc_id", "place")
             .mapInArrow(compare, "kind string, part int, key long, doc_id long, place int, of_doc_id long, of_place int")
             .checkpoint())
    ends = links.filter("kind = 'last'").select("key", F.col("part").alias("of_part"), "of_doc_id", "of_place")
    across = (links.filter("kind = 'first'").drop("of_doc_id", "of_place").join(ends, "key").filter("of_part < part")
              .groupBy("doc_id", "place").agg(F.max(F.struct("of_part", "of_doc_id", "of_place")).alias("of"))
              .select("doc_id", "place", "of.of_doc_id", "of.of_place"))
    return links.filter("kind = 'pair'").select("doc_id", "place", "of_doc_id", "of_place").union(across)


def _links(now: pa.Table, before: pa.Table, part: int, kind: str) -> list[pa.RecordBatch]:
    n = len(now)
    return pa.table({"kind": [kind] * n, "part": pa.array([part] * n, pa.int32()), "key": now["key"], "doc_id": now["doc_id"], "place": now["place"],
                     "of_doc_id": before["doc_id"], "of_place": before["place"]}).to_batches()


def windows_around(batch: pa.RecordBatch, min_words: int, gap: int):
    """For some documents at a time of batch (text, suffixes: places of kept suffixes):
    (first document, end document, their words, hashes and places of the windows of
    ``min_words`` words whose minimiser is one of the suffixes)."""
    suffixes = batch.column("suffixes")
    for at, to, words in word_batches(batch.column("text"), BATCH_BYTES):
        hashes = words.hashes()
        chosen, least = np.zeros(len(words), bool), np.zeros(len(words), np.int64)
        chosen[places_in(words, suffixes.slice(at, to - at))[0]] = True
        begins, of = minimisers(*windows(hashes, words.first, SEED_WORDS), gap)
        least[begins] = of
        found, places = windows(hashes, words.first, min_words)
        own = chosen[least[places]]
        yield at, to, words, found[own].view(np.int64), places[own]


def places_in(words: Words, lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places that each document's list names, counted over all words, and which
    entries of the lists they are; places after a document's end are left out."""
    places = lists.flatten()
    places = (places.field("place") if pa.types.is_struct(places.type) else places).to_numpy()
    doc = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
    inside = np.flatnonzero(places < words.counts[doc])  # rows that repeat a doc_id may differ in length
    return words.first[doc[inside]] + places[inside], inside


def find_repeated_passages(docs: DataFrame, min_words: int = 50, gap: int = 16) -> DataFrame:
    """Every passage of docs (doc_id, text; other columns are ignored) that occurs before,
    in a smaller doc_id or earlier in the same document: doc_id, start, end (words, end
    exclusive), of_doc_id and of_start, the first occurrence of its first ``min_words``
    words. The passages of a document don't overlap.

    A word belongs to a passage exactly if some ``min_words`` consecutive words around it
    occur before. Words are runs of anything but ASCII white space. Null and short texts
    have no passages, nor do rows without a doc_id; rows that repeat a doc_id are taken as
    one document's. Needs a checkpoint folder."""
    read = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    pairs = sorted_neighbours(kept_suffixes(read, gap, min_words - gap + 1))
    both = F.explode(F.array(F.struct("doc_id", "place"), F.struct(F.col("of_doc_id").alias("doc_id"), F.col("of_place").alias("place"))))
    suffixes = pairs.select(both.alias("at")).groupBy("at.doc_id").agg(F.collect_set("at.place").alias("suffixes"))
    around = read.join(suffixes, "doc_id")

    def send(batches):
        for batch in batches:
            for at, _, words, found, places in windows_around(batch, min_words, gap):
                owner = np.searchsorted(words.first, places, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), batch.column("doc_id").take(pa.array(owner + at)),
                     pa.array((places - words.first[owner]).astype(np.int32))], ["key", "doc_id", "place"])

    # The join on key below needs this filter; with it here too, both uses of first share one shuffle.
    first = (around.mapInArrow(send, "key long, doc_id long, place int").filter("key is not null").groupBy("key")
             .agg(F.min(F.struct("doc_id", "place")).alias("at")).select("key", "at.doc_id", "at.place"))
    new = first.groupBy("doc_id").agg(F.collect_list(F.struct("place", "key")).alias("new"))

    def merge(batches):
        for batch in batches:
            for at, to, words, found, places in windows_around(batch, min_words, gap):
                keys, again = np.zeros(len(words), np.int64), np.zeros(len(words), bool)
                keys[places], again[places] = found, True
                lists = batch.column("new").slice(at, to - at)
                firsts, entries = places_in(words, lists)
                again[firsts[keys[firsts] == lists.flatten().field("key").to_numpy()[entries]]] = False
                start = np.flatnonzero(again)
                owner = np.searchsorted(words.first, start, "right") - 1
                apart = np.append(True, (np.diff(start) > min_words) | (np.diff(owner) > 0))[:len(start)]
                begin, last = start[apart], start[np.append(apart[1:], True)[:len(start)]]
                owner = owner[apart]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner + at)), pa.array((begin - words.first[owner]).astype(np.int32)),
                     pa.array((last - words.first[owner] + min_words).astype(np.int32)), pa.array(keys[begin])], ["doc_id", "start", "end", "key"])

    found = (around.join(new, "doc_id", "left").mapInArrow(merge, "doc_id long, start int, end int, key long")
             .join(first.select("key", F.col("doc_id").alias("of_doc_id"), F.col("place").alias("of_start")), "key"))

    # Rows that repeat a doc_id have their passages in common.
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    apart = F.col("start") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("group", F.sum("apart").over(order))
            .groupBy("doc_id", "group").agg(F.min(F.struct("start", "of_doc_id", "of_start")).alias("at"), F.max("end").alias("end"))
            .select("doc_id", "at.start", "end", "at.of_doc_id", "at.of_start"))
