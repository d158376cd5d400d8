"""Set similarity, near-duplicate detection and connected components, as joins and
aggregations.

* Topic similarity counts co-occurrences of distinct (topic, channel) pairs through a
  join on the channel, pre-aggregated per topic pair. A channel's fan-out is bounded
  by the number of distinct topics, not by the number of hits.
* Near-duplicate descriptions use MinHash signatures on word 3-shingles, banded into
  an equi-join that proposes candidate pairs, which are then checked exactly.
* Components link each channel with the first channel of its topics, then follow the
  links until no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.operators.components import connected
from chanlake.session import written


def jaccard_top_k(pairs: DataFrame, item: str, member: str, k: int = 5) -> DataFrame:
    """For each ``item``, the ``k`` most similar other items by Jaccard similarity of
    their ``member`` sets (ties: other item ascending). Only item pairs that share a
    member are considered. Pairs are counted once for both directions and by hashes of the
    items, as a task may hold a count for every pair."""
    s = pairs.select(item, member).distinct()
    sizes = s.groupBy(item).agg(F.count(F.lit(1)).alias("size")).select(F.xxhash64(item).alias("key"), F.struct(F.col(item).alias("name"), "size").alias("item"))
    keyed = s.filter(F.col(item).isNotNull()).select(F.xxhash64(item).alias("x"), F.col(member).alias("_m"))
    common = keyed.join(keyed.withColumnRenamed("x", "y"), "_m").filter("x < y").groupBy("x", "y").agg(F.count(F.lit(1)).alias("common"))
    j = common.join(sizes.select(F.col("key").alias("x"), F.col("item").alias("_x")), "x").join(
        sizes.select(F.col("key").alias("y"), F.col("item").alias("_y")), "y").withColumn(
        "jaccard", F.col("common") / (F.col("_x.size") + F.col("_y.size") - F.col("common")))
    way = lambda a, b: F.struct(F.col(f"{a}.name").alias("a"), F.col(f"{b}.name").alias("b"))
    both = j.select(F.explode(F.array(way("_x", "_y"), way("_y", "_x"))).alias("_p"), "common", "jaccard").select("_p.*", "common", "jaccard")
    w = Window.partitionBy("a").orderBy(F.col("jaccard").desc(), F.col("b").asc())
    return both.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "a", "rank", "b", "common", "jaccard"
    )


_P = 2147483647  # the prime 2^31 - 1, modulus of the MinHash permutations


def _hash_params(n: int, seed: int = 7) -> list[tuple[int, int]]:
    import random
    rnd = random.Random(seed)
    return [(rnd.randrange(1, _P), rnd.randrange(0, _P)) for _ in range(n)]


def _permutation(a: int, b: int):
    """h -> (a*h + b) mod p; with h and a below 2^31 the product fits in 64 bits."""
    return lambda h: (h * F.lit(a) + F.lit(b)) % F.lit(_P)


def words_of(text: F.Column) -> F.Column:
    """Words: maximal runs of letters or digits, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), 1)


def word_shingles(words: F.Column, n: int = 3) -> F.Column:
    """Distinct runs of ``n`` consecutive words. ``words`` should be a column already
    computed in an earlier projection: the shingles are built by zipping the word
    array with its shifted copies, so nothing is re-evaluated per element."""
    shifted = [F.slice(words, k + 1, F.greatest(F.size(words) - k, F.lit(1))) for k in range(n)]
    zipped = F.slice(F.arrays_zip(*shifted), 1, F.greatest(F.size(words) - (n - 1), F.lit(1)))
    grams = F.transform(zipped, lambda z: F.concat_ws(" ", *[z[str(k)] for k in range(n)]))
    return F.when(F.size(words) >= n, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8,
                    min_words: int = 20, bands: int = 16, rows: int = 4) -> DataFrame:
    """Pairs (id_a < id_b) of documents whose word 3-shingle sets have Jaccard
    similarity at least ``threshold``, with the exact similarity. Candidates come from
    MinHash banding (``bands`` x ``rows`` hash functions); a pair at similarity 0.8
    shares a band with probability above 0.999. Needs a checkpoint folder.

    Texts with equal sets are compared once, by 64-bit hashes of their shingles. Only pairs
    of sets that are alike are joined with the documents that hold them, so however often a
    text is copied, its shingles are moved once."""
    words = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("_w")).filter(
        F.col("_w").isNotNull() & (F.size("_w") >= min_words)
    )
    shingles = words.select("id", F.sort_array(F.transform(word_shingles(F.col("_w")), lambda s: F.xxhash64(s))).alias("sh"))
    d = written(shingles.select("id", F.xxhash64("sh").alias("set"), "sh"), "shingles")
    sets = written(d.groupBy("set").agg(F.first("sh").alias("sh")), "sets")
    # MinHash signature: one row per shingle, then one grouped aggregate computes every
    # permutation's minimum in a single codegen'd pass.
    hashed = sets.select("set", F.explode("sh").alias("_s")).select("set", F.col("_s").bitwiseAND(F.lit(0x7FFFFFFF)).alias("_h"))
    mins = hashed.groupBy("set").agg(*[
        F.min(_permutation(a, b)(F.col("_h"))).alias(f"_m{i}") for i, (a, b) in enumerate(_hash_params(bands * rows))
    ])
    buckets = mins.select("set", F.explode(F.array(*[
        F.xxhash64(F.lit(i), *[f"_m{j}" for j in range(i * rows, (i + 1) * rows)]) for i in range(bands)
    ])).alias("bucket"))
    near = buckets.withColumnRenamed("set", "set_a").join(buckets.withColumnRenamed("set", "set_b"), "bucket").filter(
        F.col("set_a") < F.col("set_b")).select("set_a", "set_b").distinct()
    common = F.size(F.array_intersect("_sa", "_sb"))
    alike = near.join(sets.select(F.col("set").alias("set_a"), F.col("sh").alias("_sa")), "set_a").join(
        sets.select(F.col("set").alias("set_b"), F.col("sh").alias("_sb")), "set_b").select(
        "set_a", "set_b", (common / (F.size("_sa") + F.size("_sb") - common)).alias("jaccard")).filter(F.col("jaccard") >= threshold)
    same = sets.select(F.col("set").alias("set_a"), F.col("set").alias("set_b"), F.lit(1.0).alias("jaccard"))
    x = d.select(F.col("id").alias("id_x"), F.col("set").alias("set_a"))
    y = d.select(F.col("id").alias("id_y"), F.col("set").alias("set_b"))
    pairs = alike.unionByName(same).join(x, "set_a").join(y, "set_b").filter(
        (F.col("id_x") < F.col("id_y")) | ((F.col("set_a") != F.col("set_b")) & (F.col("id_x") != F.col("id_y"))))
    return pairs.select(F.least("id_x", "id_y").alias("id_a"), F.greatest("id_x", "id_y").alias("id_b"), "jaccard")


def connected_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Components of a bipartite graph given as (node, via) edges: nodes are joined
    when they share a ``via`` value, transitively. Returns node, component (smallest
    node id in it) and size. Each node is linked with the smallest node of its via
    value only, so a value shared by many nodes gives one link for each."""
    e = edges.select(node, via).distinct()
    first = e.groupBy(via).agg(F.min(node).alias("_first"))
    found = connected(e.join(first, via), node, "_first")
    labels = e.select(node).distinct().join(found.withColumnRenamed("node", node), node, "left").select(
        node, F.coalesce("component", node).alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(node, "component", "size")
