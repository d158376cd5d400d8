"""Whitening of embeddings: uncorrelated components of variance 1.

Spark reduces the centred vectors to one triangular matrix: every task keeps the R of a QR
factorisation of the rows it has seen, and tasks' matrices are stacked and factorised again
until one is left. It has the singular values and directions of all rows together, without
products that would square their errors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm.bidiagonal import right_singular_vectors
from chanlake.session import written

STACK = 64  # triangular matrices that one task joins


@dataclass
class Whitening:
    """How to whiten vectors of ``len(sums)`` entries; ``directions`` has a column for each
    component, ``variances`` and ``explained`` (share of all variance) an entry."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    steps: int


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows whose vector has entries, all of them finite."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", "embedding").filter(F.coalesce(~bad & (F.size("embedding") > 0), F.lit(False)))


def _whole(batch: pa.RecordBatch, width: int, steps: int, rows: int = 4096):
    """(first row, vectors as whole numbers of 1/steps, rounded down), some rows at a time."""
    for at in range(0, len(batch), rows):
        entries = batch.column("embedding").slice(at, rows).flatten().to_numpy(zero_copy_only=False)
        yield at, np.floor(steps * entries.astype(float)).astype(np.int64).reshape(-1, width)


def _added(parts: DataFrame, column: str) -> np.ndarray:
    """Sum of arrays, place by place."""
    rows = parts.select(F.posexplode(column).alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(rows)])


def fit_whitening(vectors: DataFrame, components: int = 32, steps: int = 64) -> Whitening | None:
    """Whitening learned from all of vectors (see :func:`valid_vectors`); None if there are
    none. Entries count as whole numbers of 1/steps, so that sums are exact. If lengths
    differ, the most frequent one counts (of equally frequent ones, the greatest). Has fewer
    components than asked for if the vectors vary in fewer directions."""
    lengths = vectors.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if not lengths:
        return None
    width, n = lengths
    rows = vectors.filter(F.size("embedding") == width)

    def add(batches):
        for batch in batches:
            for _, x in _whole(batch, width, steps):
                yield pa.RecordBatch.from_pydict({"sums": [x.sum(0)]})

    sums = _added(rows.mapInArrow(add, "sums array<long>"), "sums")

    def factor(batches):
        r = np.zeros((0, width))
        for batch in batches:
            for _, x in _whole(batch, width, steps):
                r = np.linalg.qr(np.vstack([r, (n * x - sums) / n]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "r": [r.ravel()]}, schema=kind)

    def join(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        stack = table.sort_by("part")["r"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        return pa.table({"part": [key[0].as_py()], "r": [np.linalg.qr(stack, mode="r").ravel()]}, schema=kind)

    kind = pa.schema([("part", pa.int64()), ("r", pa.list_(pa.float64()))])
    factors = written(rows.mapInArrow(factor, "part long, r array<double>"), "factors")
    while factors.agg(F.max("part")).first()[0] > 0:
        factors = factors.groupBy(F.floor(F.col("part") / STACK).alias("into")).applyInArrow(join, "part long, r array<double>")
        factors = written(factors, "factors")
    r = np.array(factors.first().r).reshape(-1, width)
    r = np.vstack([r, np.zeros((width - len(r), width))])
    squares, directions = right_singular_vectors(r, components)
    varied = squares > 1e-16 * squares.max()
    return Whitening(n, sums, directions[:, varied], squares[varied] / n, squares[varied] / (r * r).sum(), steps)


def whiten(vectors: DataFrame, how: Whitening) -> DataFrame:
    """Per row of vectors (vec_id, embedding) of the right length: vec_id, whitened (an entry
    per component) and deviation, the exact sum of (n * x - sum of all x)**2 over the entries
    x, counted in 1/steps; null if it needs more than 64 bits."""
    width = len(how.sums)

    def project(batches):
        for batch in batches:
            for at, x in _whole(batch, width, how.steps):
                apart = how.n * x - how.sums
                fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
                white = apart / how.n @ how.directions / np.sqrt(how.variances)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").slice(at, len(x)), pa.array(list(white), pa.list_(pa.float64())),
                     pa.array((apart * apart).sum(1), mask=~fits)], ["vec_id", "whitened", "deviation"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.filter(F.size("embedding") == width).mapInArrow(project, f"vec_id {kind}, whitened array<double>, deviation long")


def identity_error(white: DataFrame, components: int) -> float:
    """Largest entry of the covariance of ``whitened``, less the identity; 0 without entries."""
    if not components:
        return 0.0

    def multiply(batches):
        total, rows = np.zeros((components, components)), 0
        for batch in batches:
            x = batch.column("whitened").flatten().to_numpy().reshape(-1, components)
            total, rows = total + x.T @ x, rows + len(x)
        if rows:
            yield pa.RecordBatch.from_pydict({"products": [np.append(total, rows)]})

    found = _added(white.select("whitened").mapInArrow(multiply, "products array<double>"), "products")
    return float(np.abs(found[:-1].reshape(components, components) / found[-1] - np.eye(components)).max())
