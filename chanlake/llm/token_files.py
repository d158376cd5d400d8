"""Token ids of documents in ORC files.

The files hold the documents in ascending doc_id order, ids as integers that ORC run-length
encodes. Stripes are read in parallel; row indexes and a Bloom filter on doc_id let a read
of a few documents skip the others.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.token_columns import byte_level_encoder, places, slices

SCHEMA = "doc_id long, part int, place long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      stripe_bytes: int = 64 << 20, index_rows: int = 1000) -> None:
    """Encode docs (doc_id, text; other columns are ignored) with the tokenizer file named by
    ``tokenizer``, end each document with ``end_id`` and write ORC files to ``path``, which
    must not exist.

    A null text is empty and gives the end id alone. Rows with a null doc_id come first;
    rows that share a doc_id follow each other."""
    def encode(batches):
        encoder, part, place = byte_level_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                (ids, first), = encoder(texts)
                offsets = first + np.arange(len(first))  # each document has one id more
                ended = np.full(offsets[-1], end_id, np.int32)
                ended[places(offsets[:-1], np.diff(first))] = ids
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(np.full(len(texts), part, np.int32)), pa.array(place + offsets[:-1]),
                     pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ended))],
                    ["doc_id", "part", "place", "n_tokens", "ids"])
                place += int(offsets[-1])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(encode, SCHEMA).write.option("compression", "zstd")
     .option("orc.stripe.size", stripe_bytes).option("orc.row.index.stride", index_rows)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of every document.
    Filters on doc_id reach the files' indexes."""
    rows = spark.read.schema(SCHEMA).orc(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", F.expr("sum(n) over (order by part) - n").alias("before"))
    # One row of two numbers per writing task: small enough to broadcast, and the ids stay where they are.
    return rows.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the unsigned CRC-32 of the ids as little-endian 32-bit numbers."""
    def checksum(batches):
        for batch in batches:
            ids = batch.column("ids")
            values, at = np.asarray(ids.values, "<i4"), ids.offsets.to_numpy().tolist()
            crc = [zlib.crc32(values[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
