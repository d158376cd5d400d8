"""The published channel table: Parquet versions with an atomic commit marker.

Plain Parquet cannot be merged in place, nor overwritten while it is being read. The
table therefore lives as numbered versions under one root::

    <root>/v-00000001/data/       the 15 columns
    <root>/v-00000001/ledger/     every object loaded so far, with its outcome
    <root>/v-00000001/_COMMITTED  written last

Readers take the highest committed version, so a version becomes visible only
after all its files are in place, and a failed write leaves the previous one current.
The ledger is committed together with the data, so "was this object merged?" and the
table never disagree, which is what makes restarts exactly-once. One writer at a time.
Versions are never deleted by the jobs; older ones serve as history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chanlake import schemas as S

LEDGER = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)

_MARKER = "_COMMITTED"


class ChannelTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = S.FLAT):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._known: int | None = None

    # -- storage helpers (Hadoop FileSystem, so any cluster file system works) --
    def _fs_path(self, p: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, path

    def versions(self) -> list[int]:
        fs, _ = self._fs_path(self.root)
        found = fs.globStatus(self._fs_path(f"{self.root}/v-*/{_MARKER}")[1])
        return sorted(int(st.getPath().getParent().getName().split("-", 1)[1]) for st in found or [])

    def current_version(self) -> int | None:
        """The highest committed version. The listing is done once per object; this
        object's own commits keep it current (one writer at a time)."""
        if self._known is None:
            v = self.versions()
            self._known = v[-1] if v else 0
        return self._known or None

    def refresh(self) -> int | None:
        self._known = None
        return self.current_version()

    def exists(self) -> bool:
        return self.current_version() is not None

    def _dir(self, version: int) -> str:
        return f"{self.root}/v-{version:08d}"

    # -- reading --
    def read(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.schema(self.schema).parquet(f"{self._dir(v)}/data")

    def ledger(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], LEDGER)
        return self.spark.read.schema(LEDGER).parquet(f"{self._dir(v)}/ledger")

    # -- writing --
    def publish(self, data: DataFrame, new_ledger: DataFrame | None = None) -> int:
        """Write ``data`` (and the ledger extended by ``new_ledger``) as the next
        version, then commit it. Returns the new version number."""
        cur = self.current_version()
        nxt = (cur or 0) + 1
        d = self._dir(nxt)
        ledger = self.ledger(cur)
        if new_ledger is not None:
            ledger = ledger.unionByName(new_ledger.select(*LEDGER.names))
        # A merge's output partitions add up those of its inputs; rebalancing gives files of
        # about the advisory partition size, however many rows this version has.
        data.select(*self.schema.names).hint("rebalance").write.mode("errorifexists").parquet(f"{d}/data")
        ledger.hint("rebalance").write.mode("errorifexists").parquet(f"{d}/ledger")
        fs, marker = self._fs_path(f"{d}/{_MARKER}")
        fs.create(marker, False).close()
        self._known = nxt
        return nxt

    def ensure(self) -> bool:
        """Create the table empty if it has no version; keep it as it is otherwise.
        Returns True when it was created."""
        if self.exists():
            return False
        self.publish(self.spark.createDataFrame([], self.schema))
        return True


def ensure_table(spark: SparkSession, root: str, schema: T.StructType = S.FLAT) -> ChannelTable:
    """Open the channel table at ``root``, creating it empty when absent."""
    t = ChannelTable(spark, root, schema)
    t.ensure()
    return t


def new_table(spark: SparkSession, root: str, rows: DataFrame) -> ChannelTable:
    """A table at ``root`` that starts with ``rows``."""
    table = ChannelTable(spark, root)
    table.publish(rows)
    return table


class StagedBatch:
    """One load's curated batch, written under a name unique to the load run. It is
    removed after the merge, also when the merge fails; only a folder this object
    wrote itself is ever removed."""

    def __init__(self, spark: SparkSession, staging_root: str, run_id: str):
        self.spark = spark
        self.path = f"{staging_root.rstrip('/')}/{run_id}"
        self._written = False

    def write(self, batch: DataFrame) -> "StagedBatch":
        batch.write.mode("overwrite").parquet(self.path)
        self._written = True
        return self

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def drop(self) -> None:
        if not self._written:
            return
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
        self._written = False

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return bool(p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def stage_batch(spark: SparkSession, batch: DataFrame, staging_root: str, run_id: str) -> StagedBatch:
    """Write a load's curated batch to a run-scoped staging location."""
    return StagedBatch(spark, staging_root, run_id).write(batch)
