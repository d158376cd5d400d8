"""Streamed routing: inbox arrivals and load-outcome events arrive as two streams, and
every object is routed by its own outcome as soon as it is decided.

Both streams are unioned into one stream keyed by object key. Per key, the state in
the checkpoint holds the key's uploads (file id, arrival time) and its SUCCEEDED or
FAILED events; each new arrival or event re-decides that key's objects, exactly as
the batch routing does: the latest candidate event inside an object's window (from
its arrival, less a clock-skew allowance, to the next upload of the key, less the same
allowance). Duplicate deliveries and late events cannot override a later-timed event,
because the decision always takes the latest event time. A key's state holds only its
own uploads and events, so it stays small whatever the stream's size.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.operators.routing import DECIDING_STATES, copy_routed_files

ROUTE = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("state", T.StringType()),
])
STATE = T.StructType([
    T.StructField("uploads", T.StringType()),
    T.StructField("events", T.StringType()),
])
_MICROS_PER_MINUTE = 60_000_000


def routing_input(arrivals: DataFrame, events: DataFrame) -> DataFrame:
    """One stream of arrivals and deciding events, with times as epoch microseconds.
    Ids are never null (``kind`` tells the rows apart), so they stay 64-bit integers
    when handed to pandas."""
    a = arrivals.select(
        "object_key", F.lit("upload").alias("kind"), F.col("file_id").cast("long").alias("id"),
        F.unix_micros("arrived_at").alias("t"), F.lit("").alias("state"),
    )
    e = events.filter(F.col("state").isin(*DECIDING_STATES)).select(
        "object_key", F.lit("event").alias("kind"), F.col("event_id").cast("long").alias("id"),
        F.unix_micros("event_time").alias("t"), "state",
    )
    return a.unionByName(e)


def _decider(skew_minutes: int):
    skew = skew_minutes * _MICROS_PER_MINUTE

    def route_key(key, batches, group_state):
        import pandas as pd

        uploads, events = {}, {}
        if group_state.exists:
            up, ev = group_state.get
            uploads = {int(k): v for k, v in json.loads(up).items()}
            events = {int(k): tuple(v) for k, v in json.loads(ev).items()}
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                if r.kind == "upload":
                    uploads[int(r.id)] = int(r.t)
                else:
                    events[int(r.id)] = (int(r.t), r.state)
        group_state.update((json.dumps(uploads), json.dumps(events)))
        order = sorted(uploads.items(), key=lambda kv: (kv[1], kv[0]))
        rows = []
        json_key = key[0].endswith(".json")
        for i, (fid, arrived) in enumerate(order):
            lo = arrived - skew
            hi = order[i + 1][1] - skew if i + 1 < len(order) else None
            best = None
            if json_key:
                for eid, (t, st) in events.items():
                    if t >= lo and (hi is None or t < hi) and (best is None or (t, eid) > best[:2]):
                        best = (t, eid, st)
            state = best[2] if best else None
            loc = {"SUCCEEDED": "success", "FAILED": "failure"}.get(state, "inbox")
            rows.append((fid, key[0], loc, state))
        yield pd.DataFrame(rows, columns=["file_id", "object_key", "location", "state"])

    return route_key


def routing_stream(inputs: DataFrame, skew_minutes: int = 10) -> DataFrame:
    """Current route of every object of each key touched by the micro-batch."""
    return inputs.groupBy("object_key").applyInPandasWithState(
        _decider(skew_minutes), ROUTE, STATE, "update", "NoTimeout"
    )


def run_outcome_routing(spark: SparkSession, arrivals: DataFrame, events: DataFrame, out: str,
                        checkpoint: str, inbox: str | None = None, success: str | None = None,
                        failure: str | None = None, skew_minutes: int = 10) -> None:
    """Route objects as arrivals and events stream in. Each micro-batch's changed
    routes are written to ``out`` under the batch id (a replay rewrites the same
    partition); when folders are given, decided files are copied to their location, a
    copy that already happened being skipped."""
    routes = routing_stream(routing_input(arrivals, events), skew_minutes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (batch.withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch").parquet(out))
        if inbox and success and failure:
            copy_routed_files(batch, inbox, success, failure)
        batch.unpersist()

    q = (routes.writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def current_routes(spark: SparkSession, out: str) -> DataFrame:
    """Each object's route from the latest micro-batch that decided it."""
    df = spark.read.parquet(out)
    best = df.groupBy("file_id").agg(F.max(F.struct("batch", "object_key", "location", "state")).alias("_b"))
    return best.select("file_id", "_b.object_key", "_b.location", "_b.state")
