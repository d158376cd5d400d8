"""Jobs that mend and follow the channel table: retries of failed loads, snapshots that never
arrived, fresh records of stored channels, and a feed of what each load changed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake import schemas as S
from chanlake.operators import routing
from chanlake.operators import transforms as T
from chanlake.operators.merge import merge_compacted, merge_upsert
from chanlake.plans.collection import collected_records
from chanlake.plans.loading import ARRIVAL, curated_rows, load_and_route, load_objects
from chanlake.session import run_dir, written
from chanlake.sources import tables as tb
from chanlake.sources.channel_table import ChannelTable, new_table, stage_batch
from chanlake.sources.routed_objects import RoutedObjects
from chanlake.sources.snapshot_writer import write_snapshot
from chanlake.sources.snapshots import well_formed_objects

WHOLE_KEY = " and ".join(f"{c} is not null" for c in S.MERGE_KEY)


def recover_failed_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The channel table after every load that failed, was stopped or never reported was
    tried again. What is loaded last wins, so a retried record overwrites rows of objects
    that arrived later. Objects that load now move to the success location."""
    files, lines, staging = tb.files(spark, folder), tb.lines(spark, folder), run_dir(spark, "staging")
    routes = written(routing.decide_outcomes(files, tb.outcomes(spark, folder)), "routes")
    table, store = new_table(spark, run_dir(spark, "table"), tb.warehouse(spark, folder)), RoutedObjects(spark, run_dir(spark, "objects"))
    load_objects(spark, table, files.join(routes.filter("location = 'success'"), "file_id", "left_semi"), lines, staging)
    store.move(routes.filter("location <> 'inbox'"), lines)
    load_and_route(spark, table, store, files, lines, staging, retry=True)
    return table.read()


def refresh_channels(spark: SparkSession, table: ChannelTable, catalog: DataFrame, staging_root: str) -> DataFrame:
    """Look every stored channel up in the catalog again and merge its current record, tagged
    with the greatest topic among its rows. Older versions stay, and so do channels that the
    catalog doesn't hold any more; their ids are returned."""
    stored = written(table.read().filter("id is not null").groupBy("id").agg(F.max("query").alias("query")), "stored")
    current = T.curate_channels(stored.join(catalog.drop("query"), "id"))
    staged = stage_batch(spark, current, staging_root, uuid.uuid4().hex)
    try:
        table.publish(merge_upsert(table.read(), staged.read()))
    finally:
        staged.drop()
    return stored.select("id").join(catalog, "id", "left_anti")


def refresh_stored_channels(spark: SparkSession, folder: str) -> DataFrame:
    """The channel table after all snapshots were loaded and every stored channel was looked
    up again. Ids that the catalog no longer holds are written beside the table."""
    table = _after_all_loads(spark, folder)
    gone = refresh_channels(spark, table, tb.catalog(spark, folder), run_dir(spark, "staging"))
    gone.write.parquet(f"{table.root}/_gone/version={table.current_version()}")
    return table.read()


def restore_snapshots(spark: SparkSession, table: ChannelTable, runs: DataFrame, records: DataFrame, files: DataFrame,
                      lines: DataFrame, root: str) -> None:
    """Publish under ``root`` and load the snapshots of ``runs`` (run_id) without a readable
    object among ``files``, made anew from the runs' ``records`` (run_id, collector,
    snapshot_date and the raw columns). They are merged by date, then run, and committed with
    the list of restored runs, which a second call skips."""
    arrived = files.join(well_formed_objects(files, lines).select("file_id"), "file_id", "left_semi").select("run_id")
    before = table.ledger().filter("state = 'RESTORED'").select(F.expr("cast(substring(object_key, 5) as long)").alias("run_id"))
    lost = written(runs.select("run_id").distinct().join(arrived, "run_id", "left_anti").join(before, "run_id", "left_anti"), "lost")
    if lost.isEmpty():
        return
    rebuilt = written(records.join(lost, "run_id"), "rebuilt")
    if not rebuilt.isEmpty():
        write_snapshot(spark, rebuilt, root)
    order = ["snapshot_date", "run_id"]
    # Objects and runs are numbered apart, so a restored run has no file_id.
    done = lost.select(F.lit(None).cast("long").alias("file_id"), F.concat(F.lit("run/"), "run_id").alias("object_key"),
                       F.lit("RESTORED").alias("state"), F.lit((table.current_version() or 0) + 1).cast("long").alias("batch"))
    table.publish(merge_compacted(table.read(), T.curate_channels(rebuilt, keep=tuple(order)), order), done)


def restore_lost_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The channel table after all snapshots were loaded, and then those that never arrived
    or arrived broken, made anew from the recorded hits of their runs."""
    table = _after_all_loads(spark, folder)
    restore_snapshots(spark, table, tb.runs(spark, folder), collected_records(spark, folder), tb.files(spark, folder),
                      tb.lines(spark, folder), run_dir(spark, "restored"))
    return table.read()


def changes_by_load(before: DataFrame, rows: DataFrame) -> DataFrame:
    """What each load inserts or changes in a table that starts as ``before``; ``rows`` has the
    loads' curated rows with file_id and arrived_at. Per load: a row for each new key, each key
    with a row that differs from the merged record, and each row without a whole key.

    After a merge all rows of a key equal the merged record, so a load is compared with the
    one before it that held the key, and only a key's first load with the table."""
    record, key = F.struct(*S.FLAT_COLUMNS), list(S.MERGE_KEY)
    merged = rows.filter(WHOLE_KEY).groupBy(*ARRIVAL, *key).agg(F.max(record).alias("new"))
    stored = before.filter(WHOLE_KEY).groupBy(*key).agg(F.min(record).alias("least"), F.max(record).alias("most"))
    order = Window.partitionBy(*key).orderBy(*ARRIVAL)
    steps = (merged.withColumn("place", F.row_number().over(order)).withColumn("last", F.lag("new").over(order))
             .join(stored.withColumn("held", F.lit(True)), key, "left"))
    first = F.col("place") == 1
    same = F.when(first, F.col("new").eqNullSafe(F.col("least")) & F.col("new").eqNullSafe(F.col("most"))).otherwise(F.col("new").eqNullSafe(F.col("last")))
    change = F.when(first & F.col("held").isNull(), "insert").when(~same, "update")
    keyed = steps.select("file_id", change.alias("change"), "new.*").filter("change is not null")
    return keyed.union(rows.filter(f"not ({WHOLE_KEY})").select("file_id", F.lit("insert"), *S.FLAT_COLUMNS))


def channel_table_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Feed of the rows that each snapshot's load inserts into the warehouse table or changes."""
    return changes_by_load(tb.warehouse(spark, folder), curated_rows(tb.files(spark, folder), tb.lines(spark, folder)))


def _after_all_loads(spark: SparkSession, folder: str) -> ChannelTable:
    table = new_table(spark, run_dir(spark, "table"), tb.warehouse(spark, folder))
    load_objects(spark, table, tb.files(spark, folder), tb.lines(spark, folder), run_dir(spark, "staging"))
    return table
