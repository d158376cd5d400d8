"""Good and rejected rows of a job, kept side by side.

A job that sets bad rows aside judges every row once and writes all of them in one go, so
that both sides come from the same computation and together hold exactly its input. Each
write is an attempt of its own. What counts for a key (a run, an object) is its last
attempt, so a rerun replaces the rows of the keys that it worked on, also where nothing is
rejected any more, and no earlier file is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class JudgedRows:
    """Rows of ``schema`` under ``root``, a folder that all executors share; ``key`` names the
    column whose rows a rerun replaces together. A null key counts as a key."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str):
        self.spark, self.root, self.columns, self.key = spark, root.rstrip("/"), schema.fieldNames(), key
        self.schema = T.StructType([*schema.fields, T.StructField("attempt", T.StringType()), T.StructField("side", T.StringType())])

    def write(self, rows: DataFrame, rejected: Column) -> None:
        """Add the rows of one run; those for which ``rejected`` is true or null are rejects.
        Without rows nothing changes."""
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        side = F.when(~rejected, "good").otherwise("rejected")
        (rows.select(*self.columns, F.lit(attempt).alias("attempt"), side.alias("side"))
         .write.mode("append").partitionBy("attempt", "side").parquet(self.root))

    def _last(self) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(self.root)
        last = rows.groupBy(F.col(self.key).alias("of_key")).agg(F.max("attempt").alias("of_attempt"))
        return rows.join(last, F.col(self.key).eqNullSafe(F.col("of_key")) & (F.col("attempt") == F.col("of_attempt")), "left_semi")

    def read(self) -> DataFrame:
        """Good and rejected rows together."""
        return self._last().select(*self.columns)

    def good(self) -> DataFrame:
        return self._last().filter("side = 'good'").select(*self.columns)

    def rejected(self) -> DataFrame:
        return self._last().filter("side = 'rejected'").select(*self.columns)
