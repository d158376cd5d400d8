"""Load jobs: arrived snapshot objects -> curated rows -> merge -> published table.

``load_object`` is the per-arrival job: one object, one staged batch, one merge, one
atomic publish. ``load_objects`` loads many arrived objects at once (a backfill, a
replay or a catch-up after downtime). Merges of this kind compose: merging objects
one after another in arrival order leaves, per key, the row of the last object that
holds the key, and keeps every null-key row. ``load_objects`` computes that result in
one pass over all objects and publishes it once, instead of rewriting the whole table
once per object; ``mode="per_object"`` replays them one merge at a time.

Every load records each object's outcome: merged objects in the table's own ledger
(committed with the data), failures in an outcome log beside it. Objects already
recorded are skipped, so a restarted load neither repeats nor loses an object.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.functions.columns import is_json_key
from chanlake.operators.merge import merge_compacted, merge_upsert
from chanlake.operators.routing import LOCATIONS
from chanlake.operators.transforms import curate_channels, filter_ascii
from chanlake.session import written
from chanlake.sources.channel_table import ChannelTable, stage_batch
from chanlake.sources.routed_objects import RoutedObjects
from chanlake.sources.snapshots import exploded_records, object_status, parse_records, with_object_records

ARRIVAL = ["arrived_at", "file_id"]


def outcome_log_path(table: ChannelTable) -> str:
    return f"{table.root}/_outcomes"


def processed_objects(table: ChannelTable) -> DataFrame:
    """file_id and state of every object that loads have handled; one that failed before it
    was loaded has SUCCEEDED."""
    spark = table.spark
    done = table.ledger().select("file_id", "state")
    fs, p = table._fs_path(outcome_log_path(table))
    if fs.exists(p):
        done = done.unionByName(spark.read.parquet(outcome_log_path(table)).select("file_id", "state"))
    return done.groupBy("file_id").agg(F.max("state").alias("state"))


def _record_failures(table: ChannelTable, failed: DataFrame, batch: int) -> None:
    failed.select(
        F.col("file_id").cast("long"), "object_key", F.lit("FAILED").alias("state"),
        F.lit(batch).cast("long").alias("batch"),
    ).write.mode("append").parquet(outcome_log_path(table))


def candidate_objects(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Arrived objects a load job is started for: keys ending in '.json'. Each gets
    ``loadable`` (layout array or lines, and every record a JSON object)."""
    st = object_status(files, lines)
    return st.filter(F.col("object_key").endswith(".json"))


def load_objects(spark: SparkSession, table: ChannelTable, files: DataFrame, lines: DataFrame,
                 staging_root: str, mode: str = "compacted", run_id: str | None = None,
                 accept: Callable[[DataFrame], DataFrame] = filter_ascii, retry: bool = False) -> DataFrame:
    """Load every arrived '.json' object of ``files`` (its records in ``lines``) into
    ``table`` in arrival order, skipping objects already recorded: only the lines of new
    objects are parsed. With ``retry``, those whose load failed are tried again. ``accept`` keeps the flat rows to load, by default those with an
    ASCII description. Returns a row per object of this run: file_id, object_key, state,
    records (lines read) and curated (rows kept; null in mode "per_object")."""
    table.ensure()
    run_id = run_id or uuid.uuid4().hex
    batch = (table.current_version() or 0) + 1
    done = processed_objects(table).filter(F.col("state") != "FAILED") if retry else processed_objects(table)
    new = files.filter(is_json_key("object_key")).join(done, "file_id", "left_anti")
    todo = candidate_objects(new, lines.join(new.select("file_id"), "file_id", "left_semi"))
    # Written, so Spark knows how small it is and doesn't shuffle the lines to join them with it.
    todo = written(todo.select("file_id", "object_key", "arrived_at", "loadable", "lines"), "todo")
    good = todo.filter("loadable")
    failed = todo.filter(~F.col("loadable"))
    if mode == "per_object":
        order = [r.file_id for r in good.orderBy(*ARRIVAL).select("file_id").toLocalIterator()]
        for fid in order:
            one = good.filter(F.col("file_id") == fid)
            recs = parse_records(lines.join(one.select("file_id"), "file_id", "left_semi"))
            load_object(spark, table, recs, one, staging_root, f"{run_id}-{fid}", accept)
    elif mode == "compacted":
        if not good.limit(1).count():
            return _finish(table, todo, failed, batch)
        # As the parsing needs the object's own column, Spark can't move it ahead of the join, to the lines of all objects.
        recs = parse_records(lines.join(good.select("file_id", "arrived_at", "loadable"), "file_id"), checked="loadable")
        curated = curate_channels(recs, tuple(ARRIVAL), accept)
        staged = stage_batch(spark, curated, staging_root, run_id)
        try:
            merged = merge_compacted(table.read(), staged.read(), ARRIVAL)
            ledger = good.select("file_id", "object_key", F.lit("SUCCEEDED").alias("state"),
                                 F.lit(batch).cast("long").alias("batch"))
            table.publish(merged, ledger)
            todo = todo.join(staged.read().groupBy("file_id").agg(F.count("*").alias("curated")), "file_id", "left").fillna(0, ["curated"]).checkpoint()
        finally:
            staged.drop()
    else:
        raise ValueError(f"mode must be 'compacted' or 'per_object', not {mode!r}")
    return _finish(table, todo, failed, batch)


def load_and_route(spark: SparkSession, table: ChannelTable, store: RoutedObjects, files: DataFrame, lines: DataFrame,
                   staging_root: str, retry: bool = False) -> DataFrame:
    """Load every '.json' object that waits in the inbox, then move each to the success or
    failure location by the outcome of its own load, whatever became of other uploads of its
    key. Returns what :func:`load_objects` does. An object that an earlier run loaded, but
    didn't get to move, is moved now without loading it again. With ``retry``, objects at the
    failure location are loaded once more as well."""
    waiting = store.waiting(files, "success") if retry else store.waiting(files)
    loaded = load_objects(spark, table, waiting, lines, staging_root, retry=retry)
    location = F.create_map(*(F.lit(x) for pair in LOCATIONS.items() for x in pair))[F.col("state")]
    store.move(waiting.join(processed_objects(table), "file_id").withColumn("location", location), lines)
    return loaded


def _finish(table: ChannelTable, todo: DataFrame, failed: DataFrame, batch: int) -> DataFrame:
    """Record this run's failures and return its ledger rows."""
    if failed.limit(1).count():
        _record_failures(table, failed, batch)
    curated = F.col("curated") if "curated" in todo.columns else F.when(~F.col("loadable"), 0)
    return todo.select("file_id", "object_key", F.when(F.col("loadable"), "SUCCEEDED").otherwise("FAILED").alias("state"),
                       F.when(F.col("loadable"), F.col("lines")).otherwise(0).alias("records"), curated.cast("long").alias("curated"))


def load_object(spark: SparkSession, table: ChannelTable, records: DataFrame, obj: DataFrame,
                staging_root: str, run_id: str, accept: Callable[[DataFrame], DataFrame] = filter_ascii) -> str:
    """Merge one well-formed object's parsed records into ``table``: curate, stage
    under ``run_id``, merge in resolve mode, publish atomically with its ledger entry,
    and drop the staging location whatever happens."""
    curated = curate_channels(records, accept=accept)
    staged = stage_batch(spark, curated, staging_root, run_id)
    try:
        merged = merge_upsert(table.read(), staged.read())
        batch = (table.current_version() or 0) + 1
        ledger = obj.select("file_id", "object_key", F.lit("SUCCEEDED").alias("state"),
                            F.lit(batch).cast("long").alias("batch"))
        table.publish(merged, ledger)
    finally:
        staged.drop()
    return "SUCCEEDED"


def load_snapshot(spark: SparkSession, table: ChannelTable, path: str, file_id: int,
                  object_key: str, staging_root: str) -> str:
    """The per-arrival entry point: load the object stored at ``path`` (its bucket
    and key) into ``table``. A malformed object leaves the table unchanged. Returns the
    outcome, SUCCEEDED or FAILED, which is also recorded."""
    table.ensure()
    raw = spark.read.text(path, wholetext=True).select(F.lit(file_id).alias("file_id"), "value")
    objs = with_object_records(raw).persist()
    obj = spark.createDataFrame([(file_id, object_key)], "file_id long, object_key string")
    try:
        ok = all(r.ok for r in objs.select("ok").collect())
        if not ok:
            _record_failures(table, obj, (table.current_version() or 0) + 1)
            return "FAILED"
        recs = exploded_records(objs, ("file_id",))
        return load_object(spark, table, recs, obj, staging_root, f"{uuid.uuid4().hex}-{file_id}")
    finally:
        objs.unpersist()


def curated_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Curated rows of well-formed '.json' objects, with file_id, line_no and the
    object's arrived_at and object_key."""
    st = candidate_objects(files, lines).filter("loadable").select("file_id", "object_key", "arrived_at")
    recs = parse_records(lines.join(st, "file_id"))
    return curate_channels(recs, keep=("file_id", "line_no", "object_key", "arrived_at"))

