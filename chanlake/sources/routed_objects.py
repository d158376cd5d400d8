"""Where loaded and failed inbox objects go.

An object leaves the inbox in three steps that can be repeated: its lines are copied to a
folder of this very move, the copy is compared with the object, and a row in the list of
moved objects makes the copy count. A move that stops before the last step leaves the
object in the inbox. Objects are told apart by file_id, so an upload under a key that was
moved before is moved as well, and what a key holds is its last upload. An object at the
failure location can still move to the success location, but not back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.session import written

MOVED = "file_id long, object_key string, location string, lines long, copy string"


class RoutedObjects:
    """Objects taken out of an inbox, under ``root``: a folder that all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        spark.createDataFrame([], MOVED).write.mode("append").parquet(f"{self.root}/moved")

    def moved(self) -> DataFrame:
        """One row per object that has left the inbox, with its location."""
        moves = self.spark.read.schema(MOVED).parquet(f"{self.root}/moved")
        last = F.max(F.struct("location", "object_key", "lines", "copy")).alias("last")  # success comes after failure
        return moves.groupBy("file_id").agg(last).select("file_id", "last.object_key", "last.location", "last.lines", "last.copy")

    def waiting(self, files: DataFrame, location: str | None = None) -> DataFrame:
        """The objects of ``files`` (file_id and more) that are still in the inbox, or, given a
        location, those that aren't there."""
        moved = self.moved() if location is None else self.moved().filter(F.col("location") == location)
        return files.join(moved.select("file_id"), "file_id", "left_anti")

    def move(self, routes: DataFrame, lines: DataFrame) -> None:
        """Take the objects of ``routes`` (file_id, object_key, location) out of the inbox;
        ``lines`` has their content (file_id, line_no, line)."""
        copy, routes = uuid.uuid4().hex, routes.select("file_id", "object_key", "location")
        routes = self.waiting(routes).union(self.waiting(routes.filter("location = 'success'").join(self.moved(), "file_id", "left_semi"), "success"))
        routes = written(routes, "moving")  # Spark knows its size, so the lines aren't shuffled to find those that move
        content = lines.select("file_id", "line_no", "line").join(routes, "file_id")
        hashed = lambda rows: rows.select("file_id", F.xxhash64("line_no", "line").alias("hash"))
        once = hashed(content).groupBy("file_id", "hash").agg(F.count("*").alias("n"))
        source = written(once.groupBy("file_id").agg(F.count("*").alias("lines"), F.bit_xor("hash").alias("digest"), F.max("n").alias("n")), "moving")
        repeated = source.filter("n > 1").select("file_id")  # only these have to be freed of repeated lines
        if not repeated.isEmpty():
            content = content.join(repeated, "file_id", "left_anti").union(content.join(repeated, "file_id", "left_semi").distinct())
        folder = f"{self.root}/copies/copy={copy}"
        content.write.partitionBy("location").parquet(folder)
        copied = hashed(self.spark.read.schema("file_id long, line_no int, line string").parquet(folder))
        arrived = copied.groupBy("file_id").agg(F.count("*").alias("got"), F.bit_xor("hash").alias("got_digest"))
        whole = (routes.join(source, "file_id", "left").join(arrived, "file_id", "left")
                 .filter(F.col("lines").eqNullSafe(F.col("got")) & F.col("digest").eqNullSafe(F.col("got_digest"))))
        (whole.select("file_id", "object_key", "location", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), F.lit(copy).alias("copy"))
         .write.mode("append").parquet(f"{self.root}/moved"))

    def read(self, location: str) -> DataFrame:
        """object_key, file_id, line_no and line of what each key at a location holds."""
        last = (self.moved().filter(F.col("location") == location).groupBy("object_key")
                .agg(F.max(F.struct("file_id", "copy")).alias("of")).select("object_key", "of.*"))
        rows = self.spark.read.schema("file_id long, object_key string, line_no int, line string, copy string, location string").parquet(f"{self.root}/copies")
        return rows.join(last, ["object_key", "file_id", "copy"]).select("object_key", "file_id", "line_no", "line")
