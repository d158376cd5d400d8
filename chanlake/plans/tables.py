"""Jobs that build, merge and report on the channel table. Each takes
``(spark, folder)``, writes under the session's shared folder and returns the
resulting rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake import schemas as S
from chanlake.functions.columns import total
from chanlake.operators.merge import MergeCardinalityError, merge_upsert as merge_op
from chanlake.plans.cycle import collect_and_load
from chanlake.plans.loading import ARRIVAL, candidate_objects, curated_rows, load_and_route, load_object, load_objects
from chanlake.session import run_dir, written
from chanlake.sources import snapshots as sn
from chanlake.sources import tables as tb
from chanlake.sources.channel_table import ChannelTable, ensure_table as open_table, stage_batch as stage
from chanlake.sources.routed_objects import RoutedObjects
from chanlake.sources.snapshot_writer import (
    archive_records, read_archive, read_written_snapshots, write_snapshot as write_days,
)


def _new_table(spark: SparkSession, seed: DataFrame | None) -> ChannelTable:
    t = ChannelTable(spark, run_dir(spark, "table"))
    t.publish(seed if seed is not None else spark.createDataFrame([], S.FLAT))
    return t


def ensure_table(spark: SparkSession, folder: str) -> DataFrame:
    """Open an existing table holding the warehouse rows: nothing changes, twice."""
    t = _new_table(spark, tb.warehouse(spark, folder))
    open_table(spark, t.root)
    open_table(spark, t.root)
    return t.read()


def _first_object(spark: SparkSession, folder: str, with_rows: bool) -> DataFrame:
    """The earliest-arriving loadable '.json' object (optionally: with curated rows)."""
    files, lines = tb.files(spark, folder), tb.lines(spark, folder)
    objs = candidate_objects(files, lines).filter("loadable")
    if with_rows:
        cur = curated_rows(files, lines).select("file_id").distinct()
        objs = objs.join(cur, "file_id", "left_semi")
    return objs.orderBy(*ARRIVAL).limit(1).select("file_id", "object_key", "arrived_at")


def _object_records(spark: SparkSession, folder: str, obj: DataFrame) -> DataFrame:
    lines = tb.lines(spark, folder).join(obj.select("file_id"), "file_id", "left_semi")
    return sn.parse_records(lines).drop("good")


def stage_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The first loadable object's curated rows, staged under a run id and read back
    before the merge; the staging location is dropped after the merge."""
    from chanlake.operators.transforms import curate_channels
    obj = _first_object(spark, folder, with_rows=False)
    curated = curate_channels(_object_records(spark, folder, obj))
    staged = stage(spark, curated, run_dir(spark, "staging"), uuid.uuid4().hex)
    target = _new_table(spark, tb.warehouse(spark, folder))
    try:
        seen = staged.read().checkpoint()
        target.publish(merge_op(target.read(), staged.read()))
    finally:
        staged.drop()
    return seen


def load_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Load the first arrived object holding curated rows into the warehouse table."""
    t = _new_table(spark, tb.warehouse(spark, folder))
    obj = _first_object(spark, folder, with_rows=True).checkpoint()
    load_object(spark, t, _object_records(spark, folder, obj), obj.select("file_id", "object_key"),
                run_dir(spark, "staging"), uuid.uuid4().hex)
    return t.read()


def _loaded_table(spark: SparkSession, folder: str, seed: bool = True,
                  arrived_before: str | None = None) -> ChannelTable:
    t = _new_table(spark, tb.warehouse(spark, folder) if seed else None)
    files = tb.files(spark, folder)
    if arrived_before is not None:
        files = files.filter(F.col("arrived_at") < F.lit(arrived_before).cast("timestamp"))
    load_objects(spark, t, files, tb.lines(spark, folder), run_dir(spark, "staging"))
    return t


def load_inbox_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every arrived object loaded in arrival order into the warehouse table."""
    return _loaded_table(spark, folder).read()


def load_and_route_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Every object of the inbox after loading what can be loaded into the warehouse table:
    the state of its load, where it lies now, and how many records were read and kept."""
    files, store = tb.files(spark, folder), RoutedObjects(spark, run_dir(spark, "objects"))
    loaded = load_and_route(spark, _new_table(spark, tb.warehouse(spark, folder)), store, files, tb.lines(spark, folder), run_dir(spark, "staging"))
    return (files.select("file_id", "object_key").join(loaded.drop("object_key"), "file_id", "left")
            .join(store.moved().select("file_id", "location"), "file_id", "left")
            .select("file_id", "object_key", "state", F.coalesce("location", F.lit("inbox")).alias("location"),
                    *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("records", "curated"))))


def rebuild_channel_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table rebuilt from nothing by replaying every arrived object."""
    return _loaded_table(spark, folder, seed=False).read()


def resume_inbox_load(spark: SparkSession, folder: str, stop_at: str = "2026-04-15T00:00:00Z") -> DataFrame:
    """A load stopped after the objects that arrived before ``stop_at``, then
    restarted: the restart reads the ledger and loads only the remaining objects."""
    t = _new_table(spark, tb.warehouse(spark, folder))
    files, lines = tb.files(spark, folder), tb.lines(spark, folder)
    staging = run_dir(spark, "staging")
    first = files.filter(F.col("arrived_at") < F.lit(stop_at).cast("timestamp"))
    load_objects(spark, t, first, lines, staging)
    load_objects(spark, t, files, lines, staging)
    return t.read()


def _merge_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    obj = _first_object(spark, folder, with_rows=True).checkpoint()
    files, lines = tb.files(spark, folder), tb.lines(spark, folder)
    src = curated_rows(*(t.join(obj.select("file_id"), "file_id", "left_semi") for t in (files, lines)))
    return tb.warehouse(spark, folder), src.select(*S.FLAT_COLUMNS)


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The first arrived batch merged into the warehouse table, duplicates resolved."""
    target, source = _merge_inputs(spark, folder)
    t = _new_table(spark, target)
    t.publish(merge_op(t.read(), source))
    return t.read()


def merge_upsert_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The same merge under the standard rule; on a cardinality error the target is
    unchanged and every row says ``failed``."""
    target, source = _merge_inputs(spark, folder)
    t = _new_table(spark, target)
    try:
        t.publish(merge_op(t.read(), source, duplicates="strict"))
        failed = False
    except MergeCardinalityError:
        failed = True
    return t.read().withColumn("failed", F.lit(failed))


def totals_by_country(table: DataFrame, by: str = "country") -> DataFrame:
    """Rows, videos and views per ``by`` value (country by default) over the table as
    loaded, every version counted; null is a group of its own."""
    return table.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        total("videoCount").alias("videos"),
        total("viewCount").alias("views"),
    )


def leading_countries(totals: DataFrame, k: int = 1) -> DataFrame:
    """Per metric (videos, views): the k leading non-null countries."""
    long = totals.filter(F.col("country").isNotNull()).select(
        "country", F.explode(F.array(
            F.struct(F.lit("videos").alias("metric"), F.col("videos").alias("total")),
            F.struct(F.lit("views").alias("metric"), F.col("views").alias("total")),
        )).alias("_m")
    ).select("_m.metric", "country", "_m.total").filter(F.col("total").isNotNull())
    w = Window.partitionBy("metric").orderBy(F.col("total").desc(), F.col("country").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "metric", "rank", "country", "total"
    )


def country_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per country over the loaded channel table."""
    return totals_by_country(load_inbox_batch(spark, folder))


def top_country(spark: SparkSession, folder: str) -> DataFrame:
    """The leading country by videos and by views."""
    return leading_countries(country_totals(spark, folder), 1)


def country_leaders(spark: SparkSession, folder: str, week_end: str = "2026-03-08T00:00:00Z") -> DataFrame:
    """After loading the first week of snapshots into an empty table: the leading
    country by total videos and by total views."""
    table = _loaded_table(spark, folder, seed=False, arrived_before=week_end).read()
    leaders = leading_countries(totals_by_country(table), 1).select("metric", "country", "total")
    metrics = table.sparkSession.createDataFrame([("videos",), ("views",)], "metric string")
    return metrics.join(leaders, "metric", "left")


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Merge keys occurring more than once in the loaded table (nulls grouped)."""
    table = load_inbox_batch(spark, folder)
    g = table.groupBy(*S.MERGE_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct(*S.FLAT_COLUMNS)).alias("distinct_rows"),
    ).filter(F.col("rows") >= 2)
    return g.withColumn(
        "has_null_key", F.col("kind").isNull() | F.col("etag").isNull() | F.col("id").isNull()
    )


def write_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's collected records written as dated snapshots and read back."""
    from chanlake.plans.collection import collected_records
    root = run_dir(spark, "snapshots")
    write_days(spark, collected_records(spark, folder), root)
    return read_written_snapshots(spark, root)


def archive_raw_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed objects archived as Parquet by snapshot date; malformed objects'
    lines go to a quarantine folder beside it."""
    root = run_dir(spark, "archive")
    files, lines = tb.files(spark, folder), tb.lines(spark, folder)
    # Written, so lines are judged once, and not shuffled to join them with their objects.
    objects = written(candidate_objects(files, lines), "objects")
    recs = sn.read_records(files, lines, require_json_key=True, status=objects)
    archive_records(recs, f"{root}/records")
    st = objects.filter(~F.col("loadable")).select("file_id")
    lines.join(st, "file_id", "left_semi").write.mode("overwrite").parquet(f"{root}/quarantine")
    return read_archive(spark, f"{root}/records").select(
        "file_id", "line_no", "object_key", "snapshot_date", "arrived_at", *S.RAW_COLUMNS
    )


def run_daily_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """The channel table after the daily job has worked through every run's topics, from an
    empty table. Topics are searched in the channel listings."""
    table = _new_table(spark, None)
    collect_and_load(spark, table, tb.runs(spark, folder), tb.listings(spark, folder), tb.catalog(spark, folder), run_dir(spark, "cycle"))
    return table.read()


def loaded_table_history(spark: SparkSession, folder: str) -> DataFrame:
    """How the channel table grows: version 0 is the warehouse table, and each well-formed
    object, in order of arrival, makes the next. Per version the object merged into it and
    the table's rows, distinct keys and rows with a null in the key.

    A merge adds a row for each key it sees first and for each row without a whole key, so
    the counts follow from one pass over all objects, without making the versions. Only
    one row per object is put in order in a single task."""
    files, lines, old = tb.files(spark, folder), tb.lines(spark, folder), tb.warehouse(spark, folder)
    key, whole = list(S.MERGE_KEY), F.expr(" and ".join(f"{c} is not null" for c in S.MERGE_KEY))
    rows = curated_rows(files, lines).select("arrived_at", "file_id", *key)
    first = (rows.filter(whole).join(old.select(*key).distinct(), key, "left_anti")
             .groupBy(*key).agg(F.min(F.struct("arrived_at", "file_id")).alias("first"))
             .groupBy(F.col("first.file_id").alias("file_id")).agg(F.count("*").alias("keys")))
    partial = rows.filter(~whole).groupBy("file_id").agg(F.count("*").alias("nulls"))
    steps = (candidate_objects(files, lines).filter("loadable").select("file_id", "object_key", "arrived_at")
             .join(first, "file_id", "left").join(partial, "file_id", "left").fillna(0, ["keys", "nulls"])
             .select("file_id", "object_key", "arrived_at", (F.col("keys") + F.col("nulls")).alias("rows"), "keys", "nulls"))
    start = old.agg(F.count("*").alias("rows"), F.countDistinct(*key).alias("keys"), F.count_if(~whole).alias("nulls"))
    order = Window.orderBy(F.col("arrived_at").asc_nulls_first(), "file_id").rowsBetween(Window.unboundedPreceding, 0)
    return steps.unionByName(start, allowMissingColumns=True).select(
        (F.count("*").over(order) - 1).alias("version"), "file_id", "object_key", "arrived_at", F.sum("rows").over(order).alias("rows"),
        F.sum("keys").over(order).alias("distinct_keys"), F.sum("nulls").over(order).alias("null_key_rows"))
