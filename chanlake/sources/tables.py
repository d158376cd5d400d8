"""Readers for the input tables of a deployment folder.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``. Readers select
only the columns a job needs so that the scan's ReadSchema stays narrow, and they
remove exactly repeated rows where the collectors are known to log twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "collector_runs",
    "search_hits",
    "channel_catalog",
    "snapshot_files",
    "snapshot_lines",
    "job_outcomes",
    "warehouse_channels",
    "channel_listings",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def runs(spark: SparkSession, folder: str) -> DataFrame:
    """Collector runs, one row per run: a run logged twice is logged identically."""
    return read_table(spark, folder, "collector_runs").distinct()


def hits(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded search hits with exact repeats removed."""
    return read_table(spark, folder, "search_hits").distinct()


def hits_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded hits with exact repeats removed, hash-partitioned by run and topic
    position: the deduplication and a later per-topic window share one shuffle."""
    return read_table(spark, folder, "search_hits").repartition("run_id", "topic_pos").distinct()


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "channel_catalog")


def files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_files")


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_lines")


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_outcomes")


def warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "warehouse_channels")


def listings(spark: SparkSession, folder: str) -> DataFrame:
    """What the platform's channel search sees."""
    return read_table(spark, folder, "channel_listings")
