"""Near-duplicate documents by MinHash bands, odd sketches and exact checks.

Documents are sets of word shingles. Equal sets are taken once. A document's MinHash
samples are grouped into bands, which similar documents share, and folded into an odd
sketch: one bit per position, flipped by each sample that falls there. The number of bits
in which two sketches differ tells how many samples differ.

Documents that share a band are not paired with each other. One of them, the pivot, is
compared with the others by sketch. Whatever is at all similar joins its cluster, and what
is close to it is done with: by the triangle inequality of the Jaccard distance its links
have joined as well. This goes on with another pivot while documents of one band are in
different clusters, so linked documents end in one cluster. Clusters are cut into tiles, in which sketches rule
out most pairs and the full sets decide the others.

With the default bands a pair with a similarity of exactly 0.8 shares none with a
probability of about 10**-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm.words import Words, mix, windows, word_batches
from chanlake.operators.components import connected
from chanlake.session import written

BANDS, ROWS, BITS = 45, 6, 1024
_FACTORS = np.random.default_rng(11).integers(0, 2**31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
BUCKETS = 1 << 20
NEAR, CLOSE = 0.2, 0.55  # estimated similarity to a pivot to join its cluster and to be done


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and for each document where its first one is. A document
    with fewer than ``width`` words has one, of all its words; without words it has none."""
    hashes, counts = words.hashes(fold_case=True), words.counts
    found, places = windows(hashes, words.first, width)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = [windows(hashes[a:b], np.array([0, b - a]), b - a)[0][0] ^ np.uint64(b - a)
                 for a, b in zip(words.first[short], words.first[short + 1])]
        at = np.searchsorted(places, words.first[short])
        found = np.insert(found, at, whole)
    sizes = np.where(counts >= width, counts - width + 1, counts > 0)
    return found, np.append(0, np.cumsum(sizes))


def sketches(found: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For documents with at least one shingle each: a hash per band, and the odd sketch."""
    low, buffer = (found >> np.uint64(32)).astype(np.uint32), np.empty(len(found), np.uint32)
    samples = np.empty((BANDS * ROWS, len(first)), np.uint32)
    for sample, factor in zip(samples, _FACTORS):
        np.minimum.reduceat(np.multiply(low, factor, out=buffer), first, out=sample)
    number = np.arange(len(samples), dtype=np.uint64)[:, None]
    marked = mix(samples.astype(np.uint64) | (number + np.uint64(1)) << np.uint64(32))
    bands = mix(marked.reshape(BANDS, ROWS, -1).sum(1))
    cells = (marked % np.uint64(BITS)).astype(np.int64) + BITS * np.arange(len(first))
    odd = np.bincount(cells.ravel(), minlength=BITS * len(first)) % 2
    return bands.T.view(np.int64), np.packbits(odd.astype(np.uint8).reshape(len(first), BITS), axis=1).view(np.int64)


def estimate(different_bits):
    """Jaccard similarity of two sets from the number of bits in which their sketches
    differ, as a column or an array."""
    n = BANDS * ROWS
    if isinstance(different_bits, np.ndarray):
        return 1 + BITS / 4 / n * np.log(np.maximum(1 - 2 * different_bits / BITS, 1e-9))
    return 1 + BITS / 4 / n * F.log(F.greatest(1 - 2 * different_bits / BITS, F.lit(1e-9)))


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, size, set (two sums over the distinct shingles, which stand for the set),
    bands and sketch of each document with words."""
    def describe(batches):
        for batch in batches:
            for at, to, words in word_batches(batch.column("text")):
                found, first = shingles(words, width)
                full = np.flatnonzero(np.diff(first))
                if not len(full):
                    continue
                bands, sketch = sketches(found, first[full])
                sets = [np.unique(found[a:b]) for a, b in zip(first[full], first[full + 1])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(full + at)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([s.sum().tobytes() + mix(s).sum().tobytes() for s in sets], pa.binary()),
                     pa.array(list(bands)), pa.array(list(sketch), pa.list_(pa.int64()))],
                    ["doc_id", "size", "set", "bands", "sketch"])

    return docs.mapInArrow(describe, "doc_id long, size long, set binary, bands array<long>, sketch array<long>")


def cluster(different: DataFrame) -> DataFrame:
    """id and cluster for the documents of different (id, bands, sketch) that may have a
    link; linked documents are in one cluster."""
    rows = different.select("id", F.explode("bands").alias("key"))
    # Most documents share no band: only the others' bands and sketches are dealt out in each round.
    shared = written(rows.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key"), "shared")
    rows = written(rows.join(shared, "key").withColumn("cluster", F.col("id")), "bands")
    sketch = written(different.select("id", "sketch").join(rows.select("id").distinct(), "id", "left_semi"), "sketches")
    clusters = different.select("id", F.col("id").alias("cluster")).limit(0)
    while True:
        # The pivot is from the last cluster: a large one tends to have a small number.
        pivots = (rows.groupBy("key").agg(F.max(F.struct("cluster", "id")).alias("pivot"), F.min("cluster").alias("first"))
                  .filter("pivot.cluster <> first").select("key", "pivot"))
        rows = written(rows.join(pivots, "key").filter("id <> pivot.id"), "bands")
        if rows.isEmpty():
            return clusters
        bits = F.aggregate(F.zip_with("sketch", "pivot_sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)
        pairs = written(rows.select("id", "cluster", F.col("pivot.id").alias("by"), F.col("pivot.cluster").alias("by_cluster")).distinct().join(sketch, "id")
                        .join(sketch.select(F.col("id").alias("by"), F.col("sketch").alias("pivot_sketch")), "by")
                        .select("id", "cluster", "by", "by_cluster", estimate(bits).alias("alike")).filter(F.col("alike") >= NEAR), "pairs")
        merged = connected(pairs, "cluster", "by_cluster").toDF("cluster", "into")
        moved = F.coalesce("into", "cluster").alias("cluster")
        alone = merged.join(clusters.select(F.col("id").alias("cluster")), "cluster", "left_anti")
        clusters = written(clusters.join(merged, "cluster", "left").select("id", moved).union(alone), "clusters")
        done = pairs.filter(F.col("alike") >= CLOSE).select("id", "by")
        rows = (rows.select("key", "id", "cluster", F.col("pivot.id").alias("by")).join(done, ["id", "by"], "left_anti")
                .join(merged, "cluster", "left").select("key", "id", moved))


def _links(sets: list[np.ndarray], sketch: np.ndarray, low: np.ndarray, high: np.ndarray, percent: int) -> np.ndarray:
    """For each document the least one reachable by links between low and high."""
    n, root = len(sets), np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    numbers = np.split(numbers, np.cumsum(sizes)[:-1])
    mark = np.zeros(sum(sizes), np.int64)
    for u in low:
        others = high[(root[high] != root[u]) & ~((low[0] == high[0]) & (high <= u))]
        others = others[100 * np.minimum(sizes[u], sizes[others]) >= percent * np.maximum(sizes[u], sizes[others])]
        bits = np.bitwise_count(sketch[others] ^ sketch[u]).sum(1)
        others = others[estimate(bits) >= percent / 100 - 0.2]
        if not len(others):
            continue
        mark[numbers[u]] = 1
        common = np.add.reduceat(mark[np.concatenate([numbers[v] for v in others])], np.cumsum(sizes[others]) - sizes[others])
        mark[numbers[u]] = 0
        for r in set(root[others[100 * common >= percent * (sizes[u] + sizes[others] - common)]].tolist()):
            a, b = sorted((r, root[u]))
            root[root == b] = a
    return root


def link_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, tile_docs: int = 1000) -> DataFrame:
    """Per row of docs (doc_id, text; other columns are ignored): doc_id, n_shingles,
    component_id (the smallest doc_id reachable by links, itself included) and kept
    (doc_id = component_id).

    Two documents are linked if ``percent`` (80 or more) of all their different shingles
    are in both. A-Z count as a-z, words are runs of anything but ASCII white space; a text
    with too few words is one shingle. Null, empty and blank texts have no shingles and no
    links; rows without a doc_id have none either. Rows that repeat a doc_id are one
    document if their texts are equal. Needs a checkpoint folder."""
    read = docs.select(F.col("doc_id").cast("long"), "text")
    described = describe_sets(read.filter("doc_id is not null"), shingle_words).checkpoint()
    different = described.groupBy("size", "set").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    members = described.select("doc_id", "size", "set").join(different.select("size", "set", "id"), ["size", "set"]).drop("set").checkpoint()

    clusters = cluster(different.drop("size", "set").checkpoint())
    tiles = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / tile_docs).cast("int").alias("tiles"))
    groups = clusters.count() // tile_docs + 1  # small clusters are worked on together
    small = F.col("tiles") == 1
    dealt = (clusters.join(tiles, "cluster").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
             .select("id", "cluster", "tile", F.when(small, F.pmod(F.xxhash64("cluster"), F.lit(groups))).otherwise(F.col("cluster")).alias("part"),
                     F.when(small, F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("others")))

    def sets(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words in word_batches(batch.column("text")):
                found, first = shingles(words, shingle_words)
                own = [np.unique(found[a:b]) for a, b in zip(first, first[1:])]
                some = np.flatnonzero(np.diff(first))
                part = batch.slice(at, to - at).take(pa.array(some))
                sketch = sketches(found, first[some])[1] if len(some) else []
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("id", "cluster", "tile", "part", "others")), pa.array([own[i].tobytes() for i in some], pa.binary()),
                     pa.array(list(sketch), pa.list_(pa.int64()))],
                    ["id", "cluster", "tile", "part", "others", "members", "sketch"])

    def check(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("id", "ascending")])
        ids, cluster_of, tile = (table.column(c).to_numpy() for c in ("id", "cluster", "tile"))
        found = [np.frombuffer(x, np.uint64) for x in table.column("members").to_pylist()]
        sketch = table.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
        out = []
        for a, b in zip(bounds := np.flatnonzero(np.append(True, cluster_of[1:] != cluster_of[:-1])), [*bounds[1:], len(ids)]):
            every = np.arange(b - a)
            low, high = (every if key[1].as_py() < 0 else every[tile[a:b] == k.as_py()] for k in key[1:])
            out.append(ids[a:b][_links(found[a:b], sketch[a:b], low, high, percent)] if len(low) and len(high) else ids[a:b])
        return pa.table({"id": ids, "root": np.concatenate(out)}).filter(pa.array(np.concatenate(out) != ids))

    # Most texts are in no cluster; those whose bucket has no clustered document need not be shuffled.
    bucket = F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).alias("bucket")
    used = F.broadcast(clusters.select(bucket).distinct())  # at most BUCKETS numbers
    pairs = (read.select(F.col("doc_id").alias("id"), "text").withColumn("bucket", bucket).join(used, "bucket", "left_semi").drop("bucket").join(dealt, "id")
             .mapInArrow(sets, "id long, cluster long, tile int, part long, others array<int>, members binary, sketch array<long>")
             .select("*", F.explode("others").alias("other")).drop("others")
             .withColumn("low", F.when(F.col("other") < 0, -1).otherwise(F.least("tile", "other")))
             .withColumn("high", F.when(F.col("other") < 0, -1).otherwise(F.greatest("tile", "other"))))
    links = pairs.groupBy("part", "low", "high").applyInArrow(check, "id long, root long")
    components = connected(links, "id", "root").withColumnRenamed("node", "id")
    found = members.join(components, "id", "left").select("doc_id", "size", F.coalesce("component", "id").alias("component_id"))
    return read.select("doc_id").join(found.distinct(), "doc_id", "left").select(
        "doc_id", F.coalesce("size", F.lit(0)).alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"))
