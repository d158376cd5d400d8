"""Mix sources to target weights by hash thresholds, without sorting documents.

Each document has a fixed random place between 0 and 2**60. A source is taken up to a
threshold place. Words are summed by source and range of places, the range in which the
budget ends is found, and only that range is divided again until one place is left.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm.words import word_batches

PLACE_BITS, STEP_BITS = 60, 12


def count_words(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` and ``size``: words in the whole text, 0 if it is null."""
    def count(batches):
        for batch in batches:
            sizes = [w.counts for _, _, w in word_batches(batch.column("text"))]
            column = pa.array(np.concatenate([*sizes, np.zeros(0, np.int64)]), pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), column], [*keep, "size"])

    read = docs.select(*keep, "text")
    return read.mapInArrow(count, read.select(*keep, F.lit(0).cast("long").alias("size")).schema)


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], most: float) -> dict[str | None, float]:
    """Words to take from each source: shares of the total by weight, which repeat over the
    sources by code point (null last). No source gives more than ``most`` times its size;
    what it can't give is shared again by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target: dict[str | None, float] = {}
    free, left = set(order), float(sum(sizes.values()))
    while free:
        unit = left / sum(weight[s] for s in sorted(free, key=order.index))
        full = [s for s in order if s in free and unit * weight[s] > most * sizes[s]]
        if not full:
            return target | {s: unit * weight[s] for s in free}
        target |= {s: float(most * sizes[s]) for s in full}
        free -= set(full)
        left = sum(sizes.values()) - sum(target.values())
    return target


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Per row of docs (doc_id, source, text; other columns are ignored): doc_id, size
    (words), source, source_size, target (words to take from its source), copies (how
    often the mix holds the document) and taken (size times copies).

    A source's taken words miss its target by half a document at most, unless rows share
    a doc_id, which are taken together. A document is repeated ``most`` times at most.
    Documents without words have copies like others of their place. The driver sees one
    row per source. Needs a checkpoint folder."""
    spark = docs.sparkSession
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - PLACE_BITS)
    sized = count_words(docs, ["doc_id", "source"]).withColumn("place", place).checkpoint()
    sizes = {r.source: r.n for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    target = source_targets(sizes, weights, most)
    whole = {s: min(most, int(target[s] // n)) if n else 0 for s, n in sizes.items()}

    cut = {s: 0 for s in sizes}  # places below are taken once more
    rest = {s: target[s] - whole[s] * n for s, n in sizes.items()}
    open_, bits = {s for s in sizes if rest[s] > 0}, PLACE_BITS
    while open_ and bits:
        bits -= STEP_BITS
        bounds = spark.createDataFrame([(s, cut[s], cut[s] + (1 << bits + STEP_BITS)) for s in open_], "of string, low long, high long")
        within = sized.join(bounds, F.col("source").eqNullSafe(F.col("of")) & (F.col("place") >= F.col("low")) & (F.col("place") < F.col("high")))
        sums = within.groupBy("of", F.shiftright(F.col("place") - F.col("low"), bits).alias("step")).agg(F.sum("size").alias("n"))
        so_far = F.expr("sum(n) over (partition by of order by step)")
        over = (sums.join(spark.createDataFrame([(s, rest[s]) for s in open_], "source string, rest double"), F.col("of").eqNullSafe(F.col("source")))
                .select("of", "step", "n", "rest", so_far.alias("to")).filter("to > rest")
                .groupBy("of").agg(F.min(F.struct("step", "n", "to")).alias("at")))
        found = {r.of: r["at"] for r in over.collect()}
        for s in list(open_):
            if s not in found:  # all of the range fits
                cut[s] += 1 << bits + STEP_BITS
                open_.discard(s)
                continue
            cut[s] += found[s]["step"] << bits
            rest[s] -= found[s]["to"] - found[s]["n"]
            if not bits and found[s]["n"] < 2 * rest[s]:
                cut[s] += 1
    plan = spark.createDataFrame([(s, n, target[s], whole[s], cut[s]) for s, n in sizes.items()],
                                 "of string, source_size long, target double, whole int, cut long")
    copies = F.col("whole") + (F.col("place") < F.col("cut")).cast("int")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")))
