"""Routing and run-health jobs over the arrival and outcome tables. Each takes
``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.functions.columns import utc_date
from chanlake.operators import routing as R
from chanlake.sources import tables as tb


def route_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Final location of every inbox object: success, failure or inbox."""
    return R.decide_outcomes(tb.files(spark, folder), tb.outcomes(spark, folder))


def outcome_ledger_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One final load state per object key."""
    return R.latest_outcomes(tb.outcomes(spark, folder))


def conflicting_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Object keys with both SUCCEEDED and FAILED events."""
    return R.conflicting_outcomes(tb.outcomes(spark, folder))


def unrouted_files(spark: SparkSession, folder: str) -> DataFrame:
    """Objects that stay in the inbox after routing, with the reason."""
    ev = tb.outcomes(spark, folder)
    return R.unrouted(R.decide_outcomes(tb.files(spark, folder), ev), ev)


def run_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: failed topic suggestion, crash, uploads, late upload, loaded."""
    runs = tb.runs(spark, folder).select("run_id", "collector", "run_date", "topics_text", "finished_at")
    files = tb.files(spark, folder).filter(F.col("object_key").endswith(".json"))
    routes = R.decide_outcomes(tb.files(spark, folder), tb.outcomes(spark, folder)).select("file_id", "location")
    f = files.select("file_id", "run_id", "arrived_at").join(routes, "file_id", "left")
    per = f.join(runs.select("run_id", "run_date"), "run_id").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.max((utc_date("arrived_at") > F.col("run_date")).cast("int")).alias("_late"),
        F.max((F.col("location") == "success").cast("int")).alias("_ok"),
    )
    out = runs.join(per, "run_id", "left")
    return out.select(
        "run_id", "collector", "run_date",
        F.col("topics_text").isNull().alias("no_topics"),
        F.col("finished_at").isNull().alias("crashed"),
        F.coalesce(F.col("uploads"), F.lit(0)).cast("long").alias("uploads"),
        F.coalesce(F.col("_late") == 1, F.lit(False)).alias("late"),
        F.coalesce(F.col("_ok") == 1, F.lit(False)).alias("loaded_ok"),
    )
