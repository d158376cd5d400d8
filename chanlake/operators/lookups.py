"""Which search hits need a lookup of their channel, and which can reuse a recent one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.session import written


def plan_lookups(hits: DataFrame, max_age: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """The hits (run_id, topic_pos, rank, channel_id, searched_at) whose channel has to be
    looked up, with looked_up_at and the number of later hits that reuse the lookup.

    A channel's first hit is looked up; so is its first hit after each lookup has reached
    ``max_age``. Each round finds the next lookup of all channels at once and leaves the hits
    that it doesn't serve, so there are as many rounds as ages in the time that the hits span,
    and a channel with very many hits is never gathered in one task. Needs a checkpoint folder."""
    if max_age <= dt.timedelta(0):
        raise ValueError("max_age must be positive")
    left, found = written(hits.select("channel_id", "searched_at", "run_id", "topic_pos", "rank"), "hits"), None
    while found is None or not left.isEmpty():
        next_one = left.groupBy("channel_id").agg(F.min(F.struct("searched_at", "run_id", "topic_pos", "rank")).alias("lookup"))
        joined = left.join(next_one, "channel_id")
        served = F.col("searched_at") < F.col("lookup.searched_at") + F.lit(max_age)
        lookups = written(joined.filter(served).groupBy("channel_id", "lookup").agg((F.count("*") - 1).alias("reused")), "lookups")
        found = lookups if found is None else found.union(lookups)
        left = written(joined.filter(~served).select(*left.columns), "hits")
    return found.select("lookup.run_id", "lookup.topic_pos", "lookup.rank", "channel_id", F.col("lookup.searched_at").alias("looked_up_at"), "reused")
