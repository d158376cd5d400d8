"""Routing of inbox objects by the outcome of their load.

Each object follows its own outcome: the deciding event is the latest SUCCEEDED or
FAILED event for the object's key inside the object's time window (from its arrival,
less a clock-skew allowance, to the next upload of the same key, less the same
allowance). Objects without a deciding event stay in the inbox, as do objects that
are never loaded (keys not ending in '.json').

Deciding is a join of objects to events on the key with a range condition, then a
partial ``max`` per object, so duplicate and out-of-order deliveries do not matter.
Copying files is done by the executors, one file at a time, and is safe to repeat;
the routes record which objects have left the inbox.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DECIDING_STATES = ("SUCCEEDED", "FAILED")
LOCATIONS = {"SUCCEEDED": "success", "FAILED": "failure"}


def object_windows(files: DataFrame, skew_minutes: int = 10) -> DataFrame:
    """Adds ``_from`` and ``_to`` (exclusive, null for the last upload of a key)."""
    w = Window.partitionBy("object_key").orderBy("arrived_at", "file_id")
    skew = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(skew_minutes))
    return files.withColumn("_from", F.col("arrived_at") - skew).withColumn(
        "_to", F.lead("arrived_at").over(w) - skew
    )


def decide_outcomes(files: DataFrame, events: DataFrame, skew_minutes: int = 10) -> DataFrame:
    """One row per object: file_id, object_key, location and the deciding state."""
    objs = object_windows(files.select("file_id", "object_key", "arrived_at"), skew_minutes)
    ev = events.filter(F.col("state").isin(*DECIDING_STATES)).select(
        F.col("object_key").alias("_key"), "event_time", "event_id", "state"
    )
    cand = objs.filter(F.col("object_key").endswith(".json")).join(
        ev,
        (F.col("object_key") == F.col("_key"))
        & (F.col("event_time") >= F.col("_from"))
        & (F.col("_to").isNull() | (F.col("event_time") < F.col("_to"))),
    )
    best = cand.groupBy("file_id").agg(F.max(F.struct("event_time", "event_id", "state")).alias("_b"))
    out = objs.join(best, "file_id", "left")
    state = F.col("_b.state")
    return out.select(
        "file_id", "object_key",
        F.when(state == "SUCCEEDED", "success").when(state == "FAILED", "failure").otherwise("inbox").alias("location"),
        state.alias("state"),
    )


def latest_outcomes(events: DataFrame) -> DataFrame:
    """One final state per object key, despite duplicate, late and out-of-order
    delivery: the latest event (ties: greatest event_id); repeated deliveries count
    once."""
    g = events.groupBy("object_key").agg(
        F.max(F.struct("event_time", "event_id", "state")).alias("_b"),
        F.countDistinct("job_run_id", "state", "event_time").alias("events"),
        F.countDistinct("job_run_id").alias("runs"),
    )
    return g.select("object_key", F.col("_b.state").alias("final_state"),
                    F.col("_b.event_time").alias("final_time"), "events", "runs")


def conflicting_outcomes(events: DataFrame) -> DataFrame:
    """Object keys reported both SUCCEEDED and FAILED, with counts and the last one."""
    ev = events.filter(F.col("state").isin(*DECIDING_STATES))
    g = ev.groupBy("object_key").agg(
        F.count(F.when(F.col("state") == "SUCCEEDED", 1)).alias("succeeded"),
        F.count(F.when(F.col("state") == "FAILED", 1)).alias("failed"),
        F.max(F.struct("event_time", "event_id", "state")).alias("_b"),
    )
    return g.filter((F.col("succeeded") > 0) & (F.col("failed") > 0)).select(
        "object_key", "succeeded", "failed", F.col("_b.state").alias("last_state")
    )


def unrouted(routes: DataFrame, events: DataFrame) -> DataFrame:
    """Objects left in the inbox, with why: not_json, no_outcome or undecided."""
    keys = events.select(F.col("object_key").alias("_k")).distinct().withColumn("_has", F.lit(True))
    inbox = routes.filter(F.col("location") == "inbox")
    j = inbox.join(keys, inbox["object_key"] == keys["_k"], "left")
    reason = (
        F.when(~F.col("object_key").endswith(".json"), "not_json")
        .when(F.col("_has").isNull(), "no_outcome")
        .otherwise("undecided")
    )
    return j.select("file_id", "object_key", reason.alias("reason"))


def copy_routed_files(routes: DataFrame, inbox: str, success: str, failure: str) -> None:
    """Copy each decided object from ``inbox`` to the success or failure folder under
    the same key. Runs on the executors, one file at a time; a file already copied is
    skipped, so a retried task does no harm. Undecided files stay. The inbox copy is
    not deleted here (the routes, written beside the inbox, record which objects left
    it); removing routed objects from the inbox is left to the store's own
    lifecycle rules."""
    decided = routes.filter(F.col("location").isin("success", "failure")).select("object_key", "location")
    roots = {"inbox": inbox.rstrip("/"), "success": success.rstrip("/"), "failure": failure.rstrip("/")}

    def copy(rows):
        from pyarrow import fs as pafs

        def fs_of(uri):
            if "://" not in uri:
                return pafs.LocalFileSystem(), uri
            return pafs.FileSystem.from_uri(uri)

        for r in rows:
            sfs, src = fs_of(f"{roots['inbox']}/{r.object_key}")
            dfs, dst = fs_of(f"{roots[r.location]}/{r.object_key}")
            if sfs.get_file_info(src).type == pafs.FileType.NotFound:
                continue
            if dfs.get_file_info(dst).type != pafs.FileType.NotFound:
                continue
            dfs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
            part = f"{dst}.partial"
            pafs.copy_files(src, part, source_filesystem=sfs, destination_filesystem=dfs)
            dfs.move(part, dst)

    decided.foreachPartition(copy)


def still_in_inbox(listing: DataFrame, routes: DataFrame) -> DataFrame:
    """Uploads of an inbox listing (``file_id``) that no route has taken out yet. An upload
    waits even when an earlier one under the same key is gone."""
    gone = routes.filter(F.col("location").isin("success", "failure")).select("file_id")
    return listing.join(gone, "file_id", "left_anti")
