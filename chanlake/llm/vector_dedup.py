"""Near-duplicate vectors by products of 8-bit tiles.

Vectors are scaled to length 1 and rounded to 8-bit integers. The product of two rounded
vectors misses their cosine by no more than the lengths of what rounding took away allow.
Only pairs for which that leaves the answer open are computed in double precision. Equal
vectors are compared once, and a pair of tiles returns counts and a spanning forest of its
links, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.operators.components import connected


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision without overflow."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows, their scales, and the length of each row's rounding error."""
    scale = np.abs(units).max(1) / 127
    rows = np.rint(units / scale[:, None]).astype(np.int8)
    return rows, scale, np.sqrt(((units - rows * scale[:, None]) ** 2).sum(1))


def linked(a: np.ndarray, b: np.ndarray, threshold: float, rows: int = 512):
    """(rows of a, rows of b) with a cosine of at least the threshold, a block of a at a time."""
    (qa, sa, ea), (qb, sb, eb) = quantised(a), quantised(b)
    # Products of up to 1,000 8-bit numbers are exact in single precision.
    kind = np.float32 if a.shape[1] <= 1000 else np.float64
    right = np.ascontiguousarray(qb.T.astype(kind))
    for at in range(0, len(a), rows):
        part = slice(at, at + rows)
        product = qa[part].astype(kind) @ right
        # |cosine - product * scales| <= ea + eb + ea * eb; a little more for this very sum.
        error = ea[part].max() + eb.max() + ea[part].max() * eb.max() + 1e-9
        least = (threshold - error) / (sa[part].max() * sb.max())
        i, j = np.divmod(np.flatnonzero(product > least * (1 - 1e-6)), len(b))
        about = product[i, j].astype(np.float64) * sa[at + i] * sb[j]
        error = ea[at + i] + eb[j] + ea[at + i] * eb[j] + 1e-9
        sure = about - error >= threshold
        unsure = np.flatnonzero(~sure & (about + error >= threshold))
        for some in np.array_split(unsure, len(unsure) // 100_000 + 1):
            sure[some] = np.einsum("ij,ij->i", a[at + i[some]], b[j[some]]) >= threshold
        yield at + i[sure], j[sure]


def _roots(n: int, i: np.ndarray, j: np.ndarray, root: np.ndarray) -> np.ndarray:
    """root, the least node reachable so far, after adding the links i-j."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def link_vectors(vectors: DataFrame, threshold: float = 0.9, tile_rows: int = 8192) -> DataFrame:
    """Per row of vectors (vec_id, embedding; other columns are ignored): vec_id, n_links
    (other rows with a cosine of at least the threshold, which is above 0), component_id
    (the smallest vec_id reachable by links) and kept (vec_id = component_id).

    A vector that is null, empty or zero, or holds a null, NaN or infinity, has no links;
    nor have vectors of different lengths. All tiles are compared with all, so the work
    grows with the square of the number of different vectors. Rows that repeat a vec_id
    and vector count as links of each other. Needs a checkpoint folder."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = ~bad & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", F.when(F.coalesce(valid, F.lit(False)), F.col("embedding")).alias("embedding"))
    different = (rows.filter("embedding is not null").groupBy("embedding")
                 .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint())
    tiles = -(-different.count() // tile_rows) or 1
    tile, other = F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int"), F.col("other")
    pairs = (different.select("*", F.size("embedding").alias("width"), tile.alias("tile"))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("other"))
             .withColumn("low", F.least("tile", other)).withColumn("high", F.greatest("tile", other)))

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        ids, copies, tile = (table.column(c).to_numpy() for c in ("id", "copies", "tile"))
        data = unit(table.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1))
        low, high = np.flatnonzero(tile == key[1].as_py()), np.flatnonzero(tile == key[2].as_py())
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        same = key[1] == key[2]
        for i, j in linked(data[low], data[high], threshold) if len(low) and len(high) else ():
            i, j = low[i], high[j]
            if same:
                i, j = i[i < j], j[i < j]
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
            root = _roots(len(ids), i, j, root)
        some = np.flatnonzero(links)
        return pa.table({"id": ids[some], "links": links[some], "root": ids[root[some]]})

    found = (pairs.groupBy("width", "low", "high").applyInArrow(compare, "id long, links long, root long").checkpoint())
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected(found, "id", "root").withColumnRenamed("node", "id")
    different = different.join(links, "id", "left").join(groups, "id", "left")
    # Embeddings can be null here, which keeps those rows without a match.
    return rows.join(different, "embedding", "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "id", "vec_id").alias("component_id"),
        (F.coalesce("component", "id", "vec_id") == F.col("vec_id")).alias("kept"))
