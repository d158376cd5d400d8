"""Session settings and the shared work folder.

Jobs that publish tables, stage batches or keep stream checkpoints write under the
folder the cluster names in ``spark.checkpoint.dir``: a shared, fault-tolerant location
that every executor and a restarted driver can see. The library never invents a
machine-local folder; callers that run without a cluster setting (tests, a laptop)
set one first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC for every date derived from a timestamp, adaptive
# execution so joins against small sides become broadcasts only after their measured
# size is below the threshold, and skew handling for the hot channel id.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "chanlake", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (used by the command line and tests)."""
    b = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store) before running table jobs"
        )
    return d.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/chanlake/{purpose}/{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str = "step") -> DataFrame:
    """df written to the shared folder and read again. Unlike a checkpoint, the result
    carries no constraints from the plan that made it, which in loops grow with each round
    until planning takes longer than the work."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
